"""Threshold sweeps, the signal backtest and the dated shop history against plain versions.

All shops, cashiers and dates here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import os
import random
import tempfile
from collections import Counter
from dataclasses import asdict

import pytest

from tests.conftest import sorted_rows, spark_rows
from tests.helpers import cashier, shops, tp, tx
from tillwatch.operators import history, signals, sweeps
from tillwatch.operators.shop_history import update_shop_history
from tillwatch.plans import jobs

COUNTS = ["check_rate_flags", "pass_rate_flags", "recent_fail_flags", "category_check_flags", "any_flags", "total_users"]


def _counts(spark, facts, cfg) -> list[int]:
    """Counts under one set of thresholds, from the flags themselves."""
    rows = signals.training_flags(*facts, cfg, persist=False).collect()
    trips = [
        (r.check_rate_flag.startswith("Very"), "pass rate" in r.pass_rate_flag, r.has_recent_test_purchase_fail, r.has_category_check_issue)
        for r in rows
    ]
    return [*(sum(t[i] for t in trips) for i in range(4)), sum(map(any, trips)), len(rows)]


def test_default_sweep_holds_the_standard_counts(spark, odd_dir):
    facts = jobs._facts(spark, odd_dir)
    rows = {tuple(r[n] for n in sweeps.DEFAULT_GRID): r for r in jobs.signal_threshold_sweep(spark, odd_dir).collect()}
    assert len(rows) == 243
    standard = rows[0.05, 0.85, 0.80, 90, 0.15]
    want = jobs.training_flag_counts(spark, odd_dir).first().asDict()
    assert {n: standard[n] for n in want} == want
    for cfg in random.Random(4).sample(sweeps.threshold_grid(sweeps.DEFAULT_GRID), 3):
        row = rows[tuple(getattr(cfg, n) for n in sweeps.DEFAULT_GRID)]
        assert [row[c] for c in COUNTS] == _counts(spark, facts, cfg)
        assert {n: row[n] for n in asdict(cfg)} == asdict(cfg)


def test_sweep_over_the_other_thresholds(spark):
    sales = []
    for i in range(14):
        sales += cashier(f"U{i}", i % 7, 8 + i, passes=(i % 7) * 3 // 4, category="alcohol" if i % 2 else "tobacco")
        sales += cashier(f"U{i}", i % 3, 4 + i % 5, category="lottery", store="002" if i % 5 == 0 else "001")
    sales += cashier(None, 3, 20) + cashier("U1", 0, 16, category=None)
    facts = tx(spark, sales), tp(spark, [{"user_id": "U3", "test_purchase_pass": "false"}, {"user_id": None, "test_purchase_pass": "false"}])
    values = {"check_min_tx": [12, 3, 900, 3], "pass_min_checks": [0, 5], "absolute_min_tx": [6, 15], "category_min_tx": [2], "high_ceiling": [0.2, 1]}
    rows = sweeps.signal_threshold_sweep(*facts, values).collect()
    grid = sweeps.threshold_grid(values)
    assert len(rows) == len(grid) == 24
    found = {tuple(r[n] for n in asdict(grid[0])): [r[c] for c in COUNTS] for r in rows}
    for cfg in grid[::5] + [c for c in grid if c.check_min_tx == 900][:1]:
        assert found[tuple(asdict(cfg).values())] == _counts(spark, facts, cfg)
    with pytest.raises(ValueError, match="no such thresholds: typo"):
        sweeps.threshold_grid({"typo": [1]})


def test_sweep_without_sales_counts_nothing(spark):
    rows = sweeps.signal_threshold_sweep(tx(spark, []), tp(spark, [{}]), {"recent_days": [10, 20]}).collect()
    assert [[r[c] for c in COUNTS] for r in rows] == [[0] * 6] * 2


def test_backtest_equals_a_loop_over_visits(spark, odd_dir):
    _, tests = jobs._facts(spark, odd_dir)
    at = {(r.as_of, r.store_number, r.user_id): r for r in jobs.monthly_flag_history(spark, odd_dir).collect()}
    visits, fails = Counter(), Counter()
    for v in tests.collect():
        if v.test_purchase_pass is None or None in (v.test_purchase_date, v.store_number, v.user_id):
            continue
        flags = at.get((v.test_purchase_date.replace(day=1) - dt.timedelta(days=1), v.store_number, v.user_id))
        if flags is None:
            continue
        trips = {
            "check_rate": flags.check_rate_flag.startswith("Very"),
            "pass_rate": "pass rate" in flags.pass_rate_flag,
            "recent_fail": flags.has_recent_test_purchase_fail,
            "category_check": flags.has_category_check_issue,
        }
        for key in (trips | {"any": any(trips.values())}).items():
            visits[key] += 1
            fails[key] += not v.test_purchase_pass
    want = [(signal, trip, n, fails[signal, trip], fails[signal, trip] / n) for (signal, trip), n in visits.items()]
    got = spark_rows(jobs.training_signal_backtest(spark, odd_dir))
    assert want and sorted_rows(got) == sorted_rows(want)


def test_backtest_without_earlier_flags_is_empty(spark):
    assert history.training_signal_backtest(tx(spark, cashier("U1", 1, 12)), tp(spark, [{}])).count() == 0


DAY = dt.date(2026, 7, 1)
HISTORY = "store_number string, shop_name string, region string, format string, valid_from date, valid_to date"


def test_shop_history_closes_and_opens_versions(spark):
    start, past = dt.date(2024, 7, 1), dt.date(2025, 1, 31)
    rows = [
        ("7", "Quay", "North", "Local", start, None),  # still listed, under a padded code
        ("008", "Hill", None, "Local", start, None),  # still listed, with a NULL region
        ("009", "Mill", "North", "Local", start, past),
        ("009", "Mill", "South", "Local", past, None),  # moved north again
        ("010", "Gone", "South", "Local", start, None),
        ("010", "Gone", "South", "Local", start, None),  # a repeated row
    ]
    listed = [("7", "Quay", "North"), ("8", "Hill", None), ("9", "Mill", "North"), ("9", "Mill", "North"), (None, "New", "East")]
    shop_list = shops(spark, [{"store_number": s, "shop_name": n, "region": r} for s, n, r in listed])
    once = update_shop_history(spark.createDataFrame(rows, HISTORY), shop_list, DAY)
    before = DAY - dt.timedelta(days=1)
    want = [
        ("007", *rows[0][1:]), *rows[1:3], (*rows[3][:5], before), (*rows[4][:5], before), (*rows[5][:5], before),
        ("009", "Mill", "North", "Local", DAY, None), (None, "New", "East", "Local", DAY, None),
    ]
    assert sorted_rows(spark_rows(once)) == sorted_rows(want)
    assert sorted_rows(spark_rows(update_shop_history(once, shop_list, DAY))) == sorted_rows(want)


def test_stored_shop_history_is_continued(spark, odd_dir):
    path = os.path.join(tempfile.mkdtemp(prefix="history-"), "shops")
    first = sorted_rows(spark_rows(jobs.update_shop_history(spark, odd_dir, path)))
    assert sorted_rows(spark_rows(jobs.update_shop_history(spark, odd_dir, path))) == first
