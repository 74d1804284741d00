"""Reports compared with plain Python over the collected rows they are made from."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter, defaultdict

import pytest

from tests.helpers import cashier, shops as shop_list, tp, tx
from tillwatch.operators import reports, signals
from tillwatch.plans import jobs


@pytest.fixture(scope="module")
def visits(spark, odd_dir):
    return jobs.test_purchases_processed(spark, odd_dir).collect()


@pytest.fixture(scope="module")
def flags(spark, odd_dir):
    """The flag rows, each with the set of signals it trips, and the frame itself."""
    frame = jobs.training_flags(spark, odd_dir)
    rows = []
    for r in frame.collect():
        tripped = (
            r.check_rate_flag is not None and r.check_rate_flag.startswith("Very"),
            r.pass_rate_flag is not None and r.pass_rate_flag.split()[0] in ("Low", "High"),
            bool(r.has_recent_test_purchase_fail),
            bool(r.has_category_check_issue),
        )
        rows.append((r.store_number, r.user_id, tripped))
    return frame, rows


def _rates(visits, key):
    groups = defaultdict(list)
    for v in visits:
        for k in key(v):
            groups[k].append(v.test_purchase_pass is True)
    return {k: (len(g), sum(g) / len(g)) for k, g in groups.items()}


def _found(df, *keys):
    return {tuple(r[k] for k in keys): (r.test_purchases, r.pass_rate) for r in df.collect()}


def test_pass_rate_breakdowns(spark, odd_dir, visits):
    dimensions = ("category", "day_of_week", "time_of_day_band")
    assert _found(jobs.pass_rate_breakdown(spark, odd_dir), "dimension", "value") == _rates(visits, lambda v: [(d, v[d]) for d in dimensions])
    assert _found(jobs.shop_pass_rate_breakdown(spark, odd_dir), "store_number", "dimension", "value") == _rates(
        visits, lambda v: [(v.store_number, d, v[d]) for d in dimensions]
    )
    heat = ("day_of_week_num", "day_of_week", "time_of_day_band")
    assert _found(jobs.weekday_time_band_pass_rates(spark, odd_dir), *heat) == _rates(visits, lambda v: [tuple(v[h] for h in heat)])


def test_signal_overlaps_and_shop_needs(flags):
    frame, rows = flags
    overlaps = {tuple(r)[:4]: r["rows"] for r in reports.signal_overlap_counts(frame).collect()}
    assert overlaps == Counter(t for *_, t in rows)
    per_shop = defaultdict(list)
    for store, _, tripped in rows:
        per_shop[store].append(tripped)
    want = {s: (len(t), *map(sum, zip(*t)), sum(map(any, t)), sum(map(any, t)) / len(t)) for s, t in per_shop.items()}
    needs = reports.shop_training_needs(frame)
    assert {r.store_number: tuple(r)[1:] for r in needs.collect()} == want
    ranked = [r.store_number for r in sorted(reports.shop_risk_ranking(needs).collect(), key=lambda r: r.risk_rank)]
    assert ranked == sorted((s for s in want if s is not None), key=lambda s: (-want[s][-1], -want[s][3], -want[s][0], s))
    counts = signals.training_flag_counts(frame).first()
    assert sorted(counts) == sorted([*map(sum, zip(*(t for *_, t in rows))), len(rows)])


def test_percent_ranks_and_lowest_rates(spark):
    sales = tx(spark, [s for i in range(12) for s in cashier(f"U{i:02d}", i // 2, 11)] + cashier("few", 1, 10))
    ranks = {r.user_id: r.percent_rank for r in reports.check_rate_percentile_ranks(signals.user_check_rate_stats(sales)).collect()}
    assert ranks == pytest.approx({f"U{i:02d}": (i // 2 * 2) / 11 for i in range(12)})
    lowest = reports.lowest_check_rate_cashiers_by_region(signals.user_check_rate_flags(sales), shop_list(spark, [{}]), k=3).collect()
    assert sorted((r["rank"], r.user_id) for r in lowest) == [(1, "U00"), (2, "U01"), (3, "U02")]


def test_dormant_and_untested_cashiers(spark):
    sales = tx(spark, cashier("old", 0, 2, date="2024-03-02") + cashier("edge", 0, 1, date="2024-03-03") + cashier("new", 0, 1))
    today = signals.reference_date(sales)  # 2024-06-01
    dormant = reports.dormant_cashiers(reports.cashier_activity_span(sales), today).collect()
    assert [(r.user_id, r.days_since_last) for r in dormant] == [("old", 91)]
    tests = tp(spark, [{"user_id": "new", "store_number": "009"}, {"user_id": None}])
    never = reports.cashiers_never_tested(signals.user_check_rate_stats(sales), tests).collect()
    assert sorted(r.user_id for r in never) == ["edge", "old"]


def test_dashboard_puts_the_reports_side_by_side(spark, odd_dir, flags):
    needs = {r.store_number: r.flagged_share for r in reports.shop_training_needs(flags[0]).collect()}
    sales = {r.store_number: r.check_complete_rate for r in jobs.shop_check_rate_summary(spark, odd_dir).collect()}
    table = jobs.shop_dashboard_table(spark, odd_dir).collect()
    assert len(table) == jobs.shop_overall_performance(spark, odd_dir).count()
    assert all((r.flagged_share, r.check_complete_rate) == (needs.get(r.store_number), sales.get(r.store_number)) for r in table)


def test_load_audit_counts_rows(spark, odd_dir):
    listed = {r.store_number for r in jobs.typed_shops(spark, odd_dir).collect()} - {None}
    sales = jobs.typed_transactions(spark, odd_dir).select("store_number", "id_check_complete").collect()
    want = [
        jobs.typed_shops(spark, odd_dir).count(), len(sales), jobs.typed_test_purchases(spark, odd_dir).count(),
        sum(s.id_check_complete is True for s in sales), sum(s.store_number not in listed for s in sales),
    ]
    assert sorted(r.row_count for r in jobs.load_audit(spark, odd_dir).collect()) == sorted(want)
