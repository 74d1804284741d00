"""Hand-computed cases for each threshold, rule and quirk of the jobs."""

from __future__ import annotations

import datetime as dt
import os
import tempfile

import pytest

from tests.helpers import by_key, cashier, raw_tx, shops, tp, tx
from tillwatch.config import (
    CATEGORY_HIGH,
    CATEGORY_LOW,
    CHECK_RATE_HIGH,
    CHECK_RATE_LOW,
    NORMAL,
    PASS_RATE_HIGH,
    PASS_RATE_LOW,
    UNSCORED,
)
from tillwatch.operators import quality, signals

# ---------------------------------------------------------------- loading


def test_shop_codes_are_padded_and_cut(spark):
    df = shops(spark, [{"store_number": "7"}, {"store_number": "1234"}, {"store_number": None}, {"store_number": " 14"}])
    assert sorted(r.store_number or "" for r in df.collect()) == ["", " 14", "007", "123"]


def test_missing_time_gives_null_datetime(spark):
    row = tx(spark, [{"transaction_date": "2024-01-07", "transaction_time": None}]).first()
    assert row.transaction_date == dt.date(2024, 1, 7)
    assert row.transaction_time is None and row.transaction_datetime is None


def test_booleans_in_any_case(spark):
    rows = tx(spark, [{"id_check_complete": "TRUE", "id_check_passed": "False"}]).first()
    assert rows.id_check_complete is True and rows.id_check_passed is False


def test_orphans_include_null_codes(spark):
    sales = tx(spark, [{"store_number": "999"}, {"store_number": "999"}, {"store_number": None}, {"store_number": "1"}])
    shop_list = shops(spark, [{"store_number": "1"}])
    assert quality.orphan_transactions(sales, shop_list).count() == 3
    audit = dict(quality.load_audit(shop_list, sales, tp(spark, [{}])).collect())
    assert audit["  -> orphaned stores"] == 3
    assert list(audit) == ["shop_dimensions", "transactions", "  -> check rows", "  -> orphaned stores", "test_purchases"]


# ---------------------------------------------------------------- Signal 1


def _check_flags(spark, rows):
    return by_key(signals.user_check_rate_flags(tx(spark, rows)), "user_id")


def test_signal1_percentile_cutoffs(spark):
    rows = cashier("A", 2, 20) + cashier("B", 4, 20) + cashier("C", 8, 20) + cashier("D", 18, 20)
    flags = _check_flags(spark, rows)
    assert flags["A"]["low_cutoff"] == pytest.approx(0.115, abs=1e-12)
    assert flags["A"]["high_cutoff"] == 0.5
    assert [flags[u]["check_rate_flag"] for u in "ABCD"] == [CHECK_RATE_LOW, NORMAL, NORMAL, CHECK_RATE_HIGH]


def test_signal1_exactly_ten_sales_feeds_cutoffs_but_is_unscored(spark):
    flags = _check_flags(spark, cashier("A", 3, 10))
    assert flags["A"]["low_cutoff"] == pytest.approx(0.3) and flags["A"]["high_cutoff"] == pytest.approx(0.3)
    assert flags["A"]["check_rate_flag"] == UNSCORED


def test_signal1_meeting_cutoffs_is_low(spark):
    assert _check_flags(spark, cashier("A", 6, 20))["A"]["check_rate_flag"] == CHECK_RATE_LOW


def test_signal1_no_population_gives_no_rows(spark):
    sales = tx(spark, cashier("A", 3, 9) + cashier("B", 1, 5))
    tests = tp(spark, [{"user_id": "A", "test_purchase_pass": "false"}])
    assert signals.check_rate_bounds(signals.user_check_rate_stats(sales)).count() == 0
    flags = signals.training_flags(sales, tests)
    assert flags.count() == 0
    counts = signals.training_flag_counts(flags).collect()
    assert [tuple(r) for r in counts] == [(0, 0, 0, 0, 0)]


def test_signal1_null_rates_are_normal_with_default_cutoffs(spark):
    flags = _check_flags(spark, cashier("A", 0, 11, outcome=None))
    assert flags["A"]["check_complete_rate"] is None
    assert (flags["A"]["low_cutoff"], flags["A"]["high_cutoff"]) == (0.05, 0.5)
    assert flags["A"]["check_rate_flag"] == NORMAL


# ---------------------------------------------------------------- Signal 2


def test_signal2_rules(spark):
    rows = (
        cashier("A", 5, 5, passes=0)
        + cashier("B", 6, 6, passes=4)
        + cashier("C", 10, 10, passes=8)
        + cashier("D", 29, 29)
        + cashier("E", 30, 30)
        + cashier("F", 40, 40, passes=38)
    )
    flags = by_key(signals.user_pass_rate_flags(tx(spark, rows)), "user_id")
    assert [flags[u]["pass_rate_flag"] for u in "ABCDEF"] == [
        UNSCORED, PASS_RATE_LOW, NORMAL, NORMAL, PASS_RATE_HIGH, PASS_RATE_HIGH,
    ]
    assert flags["A"]["low_pass_rate"] == 0.8 and flags["A"]["high_pass_rate"] == 0.95


def test_signal2_cashier_without_checks(spark):
    sales = tx(spark, cashier("A", 0, 12) + cashier("B", 3, 12))
    assert "A" not in by_key(signals.user_pass_rate_stats(sales), "user_id")
    flags = by_key(signals.training_flags(sales, tp(spark, [])), "user_id")
    assert (flags["A"]["checks_completed"], flags["A"]["check_pass_rate"], flags["A"]["pass_rate_flag"]) == (
        0, None, UNSCORED,
    )


# ---------------------------------------------------------------- Signal 3


def test_signal3_window_includes_day_90_and_future_visits(spark):
    sales = tx(spark, [{"transaction_date": "2024-06-30"}])
    visits = tp(
        spark,
        [
            {"test_purchase_date": d, "test_purchase_pass": "false", "test_purchase_id": f"TP{i}"}
            for i, d in enumerate(["2024-04-01", "2024-03-31", "2024-07-03"])
        ]
        + [{"test_purchase_date": "2024-06-01", "test_purchase_pass": None, "test_purchase_id": "TPnull"}],
    )
    fails = by_key(signals.recent_test_purchase_fails(visits, sales), "test_purchase_id")
    assert {k: v["days_since_fail"] for k, v in fails.items()} == {"TP0": 90, "TP2": -3}


# ---------------------------------------------------------------- Signal 4


def _category_flags(spark, rows):
    return by_key(signals.user_category_check_rate_flags(tx(spark, rows)), "user_id", "category")


def test_signal4_low_volume_is_unscored(spark):
    flags = _category_flags(spark, cashier("A", 0, 5, category="lottery") + cashier("A", 5, 10))
    assert flags[("A", "lottery")]["category_check_rate_flag"] == UNSCORED


def test_signal4_low_and_high_against_baseline(spark):
    flags = _category_flags(spark, cashier("A", 1, 10, category="beer") + cashier("A", 4, 10, category="wine"))
    assert flags[("A", "beer")]["baseline_check_rate"] == pytest.approx(0.25)
    assert flags[("A", "beer")]["category_check_rate_flag"] == CATEGORY_LOW
    assert flags[("A", "wine")]["category_check_rate_flag"] == CATEGORY_HIGH
    issues = by_key(signals.category_issues(signals.user_category_check_rate_flags(
        tx(spark, cashier("A", 1, 10, category="beer") + cashier("A", 4, 10, category="wine")))), "user_id")
    assert issues["A"]["flagged_categories"] == "beer"


def test_signal4_gap_compared_in_binary_floating_point(spark):
    flags = _category_flags(spark, cashier("A", 2, 10, category="beer") + cashier("A", 5, 10, category="wine"))
    assert flags[("A", "beer")]["category_check_rate_flag"] == NORMAL
    assert flags[("A", "wine")]["category_check_rate_flag"] == CATEGORY_HIGH
    assert flags[("A", "beer")]["gap_vs_baseline"] == 0.15
    assert flags[("A", "wine")]["gap_vs_baseline"] == -0.15


def test_signal4_never_checked_category(spark):
    flags = _category_flags(spark, cashier("A", 0, 15) + cashier("B", 0, 14))
    assert flags[("A", "alcohol")]["category_check_rate_flag"] == CATEGORY_LOW
    assert flags[("B", "alcohol")]["category_check_rate_flag"] == NORMAL


# ---------------------------------------------------------------- consolidation


def test_failed_categories_sorted_with_duplicates(spark):
    sales = tx(spark, cashier("A", 3, 12, date="2024-06-30"))
    visits = tp(spark, [{"user_id": "A", "category": c, "test_purchase_pass": "false", "test_purchase_date": "2024-06-20"}
                        for c in ["tobacco", "alcohol", "tobacco"]])
    lists = by_key(signals.recent_fail_categories(signals.recent_test_purchase_fails(visits, sales)), "user_id")
    assert lists["A"]["failed_categories"] == "alcohol, tobacco, tobacco"


def test_two_shop_cashier_carries_signals_on_both_rows(spark):
    sales = tx(spark, cashier("A", 3, 12, store="001", date="2024-06-30") + cashier("A", 3, 12, store="002"))
    visits = tp(spark, [{"user_id": "A", "store_number": "001", "test_purchase_pass": "false", "test_purchase_date": "2024-06-10"}])
    flags = by_key(signals.training_flags(sales, visits), "store_number", "user_id")
    assert flags[("001", "A")]["has_recent_test_purchase_fail"] and flags[("002", "A")]["has_recent_test_purchase_fail"]


def test_tested_cashier_without_sales_is_not_flagged(spark):
    sales = tx(spark, cashier("A", 3, 12, date="2024-06-30"))
    visits = tp(spark, [{"user_id": "Z", "test_purchase_pass": "false", "test_purchase_date": "2024-06-10"}])
    assert signals.recent_test_purchase_fails(visits, sales).count() == 1
    assert [r.user_id for r in signals.training_flags(sales, visits).collect()] == ["A"]


def test_null_cashier_has_no_category_rows_and_no_pass_match(spark):
    sales = tx(spark, cashier(None, 8, 12) + cashier("A", 3, 12))
    assert None in by_key(signals.user_check_rate_stats(sales), "user_id")
    assert None in by_key(signals.user_pass_rate_flags(sales), "user_id")
    assert all(r.user_id is not None for r in signals.user_category_check_rate_stats(sales).collect())
    flags = by_key(signals.training_flags(sales, tp(spark, [])), "user_id")
    assert flags[None]["checks_completed"] == 0 and flags[None]["pass_rate_flag"] == UNSCORED


def test_null_category_fail_and_issue(spark):
    sales = tx(spark, cashier("A", 0, 15, category=None, date="2024-06-30") + cashier("A", 12, 15, category="wine"))
    visits = tp(spark, [{"user_id": "A", "category": None, "test_purchase_pass": "false", "test_purchase_date": "2024-06-10"}])
    flags = by_key(signals.training_flags(sales, visits), "user_id")["A"]
    assert flags["has_recent_test_purchase_fail"] is True and flags["failed_categories"] is None
    assert flags["has_category_check_issue"] is False and flags["flagged_categories"] is None


def test_rates_round_half_away_from_zero_on_the_binary_value(spark):
    sales = tx(spark, cashier("A", 57, 800))
    flags = signals.training_flags(sales, tp(spark, [])).first()
    assert flags.check_complete_rate == 0.0712


# ---------------------------------------------------------------- shops and bands


def test_results_do_not_depend_on_session_time_zone(spark):
    rows = cashier("A", 3, 20) + cashier("B", 9, 20)
    baseline = sorted(map(tuple, signals.training_flags(tx(spark, rows), tp(spark, [])).collect()))
    lateness = sorted(map(tuple, quality.arrival_lateness_profile(tx(spark, rows)).collect()))
    previous = spark.conf.get("spark.sql.session.timeZone")
    try:
        spark.conf.set("spark.sql.session.timeZone", "America/Los_Angeles")
        assert sorted(map(tuple, signals.training_flags(tx(spark, rows), tp(spark, [])).collect())) == baseline
        assert sorted(map(tuple, quality.arrival_lateness_profile(tx(spark, rows)).collect())) == lateness
    finally:
        spark.conf.set("spark.sql.session.timeZone", previous)


def test_validation_reasons(spark):
    raw = raw_tx(spark, [
        {"store_number": "999", "id_check_complete": "false", "id_check_passed": "true"},
        {"id_check_complete": "TRUE", "id_check_passed": None, "transaction_date": "2024-02-30"},
        {},
    ])
    out = quality.validate_transactions(raw, shops(spark, [{}])).collect()
    reasons = sorted(tuple(r.reasons) for r in out)
    assert reasons == [("check_without_outcome", "malformed_value"), ("outcome_without_check", "unknown_store")]


def test_load_rejects_a_delivery_missing_a_column(spark):
    from tillwatch.plans import jobs

    folder = tempfile.mkdtemp(prefix="raw-")
    raw_tx(spark, [{}]).drop("id_check_passed").write.parquet(os.path.join(folder, "transactions.parquet"))
    with pytest.raises(ValueError):
        jobs.load_transactions(spark, folder, os.path.join(folder, "typed"))
