"""Jobs without reference SQL, checked against brute-force versions, round trips or accuracy laws."""

from __future__ import annotations

import datetime as dt
import math
import os
import tempfile
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from tests.conftest import sorted_rows, spark_rows
from tests.helpers import cashier, raw_tx, tp, tx
from tillwatch.config import Thresholds
from tillwatch.operators import graph, quality, sampling, signals
from tillwatch.plans import jobs
from tillwatch.sources.sinks import export_csv, read_csv_extract


def _flags_as_of_brute(spark, data_dir, as_of):
    sales, visits = jobs._facts(spark, data_dir)
    sales = sales.where(F.col("transaction_date") <= F.lit(as_of))
    visits = visits.where(F.col("test_purchase_date") <= F.lit(as_of))
    return signals.training_flags(sales, visits, persist=False)


@pytest.mark.parametrize("as_of", [dt.date(2025, 9, 30), dt.date(2025, 9, 17), dt.date(2024, 7, 1)])
def test_training_flags_as_of_equals_flags_on_restricted_input(spark, sf01, as_of):
    got = jobs.training_flags_as_of(spark, sf01, as_of)
    want = _flags_as_of_brute(spark, sf01, as_of)
    assert sorted_rows(spark_rows(got.drop("as_of"))) == sorted_rows(spark_rows(want))
    assert {r.as_of for r in got.select("as_of").distinct().collect()} <= {as_of}


def test_monthly_history_matches_each_month_end(spark, sf01):
    hist = jobs.monthly_flag_history(spark, sf01)
    ends = sorted(r.as_of for r in hist.select("as_of").distinct().collect())
    assert ends[-1] == dt.date(2026, 6, 30) and len(ends) >= 20
    cols = ["store_number", "user_id", "check_rate_flag", "pass_rate_flag",
            "has_recent_test_purchase_fail", "has_category_check_issue"]
    for as_of in (ends[0], ends[len(ends) // 2], ends[-1]):
        got = hist.where(F.col("as_of") == F.lit(as_of)).select(*cols)
        want = _flags_as_of_brute(spark, sf01, as_of).select(*cols)
        assert sorted_rows(spark_rows(got)) == sorted_rows(spark_rows(want))


def test_flag_changes_match_two_snapshots(spark, sf01):
    earlier, later = dt.date(2025, 6, 30), dt.date(2026, 6, 30)
    got = jobs.training_flag_changes(spark, sf01, earlier, later)
    cols = ["check_rate_flag", "pass_rate_flag", "has_recent_test_purchase_fail", "has_category_check_issue"]
    before = {(r.store_number, r.user_id): tuple(r[c] for c in cols) for r in _flags_as_of_brute(spark, sf01, earlier).collect()}
    after = {(r.store_number, r.user_id): tuple(r[c] for c in cols) for r in _flags_as_of_brute(spark, sf01, later).collect()}
    empty = (None,) * 4
    want = set()
    for key in set(before) | set(after):
        b, a = before.get(key, empty), after.get(key, empty)
        if b != a or (key in before) != (key in after):
            want.add((*key, *[x for pair in zip(b, a) for x in pair]))
    assert set(map(tuple, got.collect())) == want


def test_flag_episodes_are_maximal_runs(spark, sf01):
    hist = jobs.monthly_flag_history(spark, sf01).collect()
    flagged = defaultdict(list)
    for r in hist:
        if (r.check_rate_flag in ("Very low - rarely checking ID", "Very high - checking almost everyone")
                or r.pass_rate_flag in ("Low pass rate - possible mislogging", "High pass rate")
                or r.has_recent_test_purchase_fail or r.has_category_check_issue):
            flagged[(r.store_number, r.user_id)].append(r.as_of.year * 12 + r.as_of.month)
    want = set()
    for key, months in flagged.items():
        months.sort()
        start = prev = months[0]
        for m in months[1:] + [None]:
            if m is not None and m == prev + 1:
                prev = m
                continue
            want.add((*key, start, prev, prev - start + 1))
            if m is not None:
                start = prev = m
    got = {(r.store_number, r.user_id, r.first_month_end.year * 12 + r.first_month_end.month,
            r.last_month_end.year * 12 + r.last_month_end.month, r.months)
           for r in jobs.flag_episodes(spark, sf01).collect()}
    assert got == want


def test_approximate_distinct_cashiers_within_five_percent(spark, sf01):
    got = {(r.store_number, r.month): r for r in jobs.approx_distinct_cashiers_by_shop_month(spark, sf01).collect()}
    sales = jobs.typed_transactions(spark, sf01).where(F.col("transaction_date").isNotNull())
    exact = sales.groupBy("store_number", F.trunc("transaction_date", "month").alias("month")).agg(
        F.count(F.lit(1)).alias("n"), F.count_distinct("user_id").alias("d"))
    for r in exact.collect():
        est = got[(r.store_number, r.month)]
        assert est.transactions == r.n
        assert abs(est.cashiers - r.d) <= 0.05 * r.d


def test_approximate_quantiles_and_bounds_within_rank_error(spark, sf01):
    stats = jobs.user_check_rate_stats(spark, sf01)
    pop = sorted(r.check_complete_rate for r in stats.collect()
                 if r.total_transactions >= 10 and r.check_complete_rate is not None)
    n = len(pop)

    def rank_ok(q, v):
        positions = [i + 1 for i, x in enumerate(pop) if x == v]
        return any(abs(p - q * n) <= 0.01 * n + 1 for p in positions)

    rows = jobs.approx_check_rate_quantiles(spark, sf01).collect()
    assert [r.quantile for r in rows] == [0.05, 0.25, 0.5, 0.75, 0.85, 0.95]
    assert all(rank_ok(r.quantile, r.check_complete_rate) for r in rows)
    assert [r.check_complete_rate for r in rows] == sorted(r.check_complete_rate for r in rows)
    b = jobs.approx_check_rate_bounds(spark, sf01).first()
    assert b.low_cutoff >= 0.05 and b.high_cutoff <= 0.5


def test_busiest_cashiers(spark, sf01):
    got = jobs.approx_busiest_cashiers(spark, sf01).collect()
    counts = sorted((r["count"] for r in jobs.typed_transactions(spark, sf01).groupBy("store_number", "user_id").count().collect()), reverse=True)
    c100 = counts[min(99, len(counts) - 1)]
    assert len(got) == min(100, len(counts))
    assert all(r.transactions >= 0.99 * c100 for r in got)
    assert len({(r.store_number, r.user_id) for r in got}) == len(got)


def test_target_sample_membership_weights_and_seed(spark, sf01):
    flags = jobs.training_flags(spark, sf01)
    population = {(r.store_number, r.user_id): r for r in flags.collect() if r.store_number is not None}
    a = sampling.test_purchase_target_sample(flags, seed=3).collect()
    b = sampling.test_purchase_target_sample(flags, seed=3).collect()
    assert sorted_rows(a) == sorted_rows(b)
    per_shop = defaultdict(int)
    for key in population:
        per_shop[key[0]] += 1
    drawn = defaultdict(int)
    for r in a:
        assert (r.store_number, r.user_id) in population
        p = population[(r.store_number, r.user_id)]
        tripped = sum([
            p.check_rate_flag in ("Very low - rarely checking ID", "Very high - checking almost everyone"),
            p.pass_rate_flag in ("Low pass rate - possible mislogging", "High pass rate"),
            bool(p.has_recent_test_purchase_fail), bool(p.has_category_check_issue)])
        assert r.weight == 1 + tripped
        drawn[r.store_number] += 1
    assert dict(drawn) == {s: min(3, m) for s, m in per_shop.items()}


def test_target_sample_frequencies_follow_weights(spark):
    # Made-up shop with one heavy cashier (weight 5) and four light ones (weight 1), one draw each.
    rows = [("001", f"U{i}", "Normal", "Normal", False, False) for i in range(4)]
    rows.append(("001", "HEAVY", "Very low - rarely checking ID", "High pass rate", True, True))
    flags = spark.createDataFrame(rows, "store_number string, user_id string, check_rate_flag string, "
                                        "pass_rate_flag string, has_recent_test_purchase_fail boolean, "
                                        "has_category_check_issue boolean")
    hits = 0
    trials = 300
    for seed in range(trials):
        pick = sampling.test_purchase_target_sample(flags, per_shop=1, seed=seed).first()
        hits += pick.user_id == "HEAVY"
    # P(heavy first) = 5 / 9; allow four standard errors.
    p = 5 / 9
    assert abs(hits / trials - p) < 4 * math.sqrt(p * (1 - p) / trials)


def test_shop_groups_match_union_find(spark, sf01):
    sales = jobs.typed_transactions(spark, sf01)
    pairs = {(r.user_id, r.store_number) for r in sales.select("user_id", "store_number").distinct().collect()
             if r.user_id is not None and r.store_number is not None}
    parent = {s: s for _, s in pairs}

    def find(x):
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    shops_of = defaultdict(set)
    for u, s in pairs:
        shops_of[u].add(s)
    for group in shops_of.values():
        first, *rest = sorted(group)
        for s in rest:
            ra, rb = find(first), find(s)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    comps = defaultdict(list)
    for s in parent:
        comps[find(s)].append(s)
    want = {s: (min(c), len(c)) for c in comps.values() for s in c}
    got = {r.store_number: (r.group_id, r.group_size) for r in graph.shared_staff_shop_groups(sales).collect()}
    assert got == want


def test_fail_risk_model_separates_held_out_visits(spark, sf01):
    sales, visits = jobs._facts(spark, sf01)
    scores = jobs.test_fail_risk_model(spark, sf01)
    assert scores.count() == jobs.training_flags(spark, sf01).count()
    assert all(0.0 <= r.fail_risk <= 1.0 for r in scores.collect())
    today = signals.reference_date(sales).first().today
    cutoff = today - dt.timedelta(days=180)
    held = (visits.where((F.col("test_purchase_date") >= F.lit(cutoff)) & F.col("test_purchase_pass").isNotNull())
            .join(scores, ["store_number", "user_id"]).select("test_purchase_pass", "fail_risk").collect())
    fails = [r.fail_risk for r in held if not r.test_purchase_pass]
    passes = [r.fail_risk for r in held if r.test_purchase_pass]
    assert fails and passes
    wins = sum((f > p) + 0.5 * (f == p) for f in fails for p in passes)
    auc = wins / (len(fails) * len(passes))
    assert auc >= 0.6


def test_behaviour_clusters_cover_every_keyed_pair(spark, sf01):
    out = jobs.cashier_behaviour_clusters(spark, sf01)
    stats = jobs.user_check_rate_stats(spark, sf01).where(F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
    assert out.count() == stats.count()
    first = {(r.store_number, r.user_id): r.cluster for r in out.collect()}
    again = {(r.store_number, r.user_id): r.cluster for r in jobs.cashier_behaviour_clusters(spark, sf01).collect()}
    assert first == again
    assert set(first.values()) == set(range(4))
    # Profiles differ in behaviour: their mean check rates are not all equal.
    means = [r.m for r in out.groupBy("cluster").agg(F.avg("check_rate").alias("m")).collect()]
    assert max(means) - min(means) > 0.05


def test_extracts_survive_a_write_and_a_text_read(spark):
    # Made-up rows with a leading-zero code, a comma, a quote and NULLs.
    df = spark.createDataFrame(
        [("007", 'Shop "North", Unit 1', 0.0005, True, dt.datetime(2024, 1, 7, 18, 5, 0), dt.date(2024, 1, 7)),
         ("008", "Two\nlines", 1.0, False, dt.datetime(2024, 1, 8, 9, 0, 0), dt.date(2024, 1, 8)),
         (None, None, None, None, None, None)],
        "store_number string, name string, rate double, flag boolean, at timestamp_ntz, day date",
    )
    path = os.path.join(tempfile.mkdtemp(prefix="csv-"), "extract")
    assert export_csv(df, path) == 3
    header = [open(os.path.join(path, f)).readline().strip() for f in os.listdir(path) if f.endswith(".csv")]
    assert all(h == "store_number,name,rate,flag,at,day" for h in header if h)
    text = " ".join(open(os.path.join(path, f)).read() for f in os.listdir(path) if f.endswith(".csv"))
    assert "5.0E-4" not in text and "0.0005" in text and "2024-01-07 18:05:00" in text
    back = read_csv_extract(spark, path, df.schema)
    assert sorted_rows(spark_rows(back)) == sorted_rows(spark_rows(df))


def test_doubles_are_written_in_plain_notation_and_read_back_exactly(spark):
    from tillwatch.sources.sinks import plain_double_text

    values = [0.0005, 1e-9, 0.8666666666666667, 12345678.123456789, 1e7, -2.5e12, 1.0, 0.0, -0.0003]
    df = spark.createDataFrame([(v,) for v in values], "x double")
    for r in df.select("x", plain_double_text(F.col("x")).alias("t")).collect():
        assert "E" not in r.t and float(r.t) == r.x


def test_post_fail_and_rolling_counts_small_case(spark):
    sales = tx(spark, cashier("A", 2, 4, date="2024-03-01") + cashier("A", 4, 4, date="2024-05-01")
               + cashier("A", 1, 1, date="2024-04-01"))
    visits = tp(spark, [
        {"user_id": "A", "test_purchase_date": "2024-04-01", "test_purchase_pass": "false", "test_purchase_id": "F1"},
        {"user_id": "A", "test_purchase_date": "2024-04-20", "test_purchase_pass": "true", "test_purchase_id": "P1"},
    ])
    from tillwatch.operators import reports
    change = reports.post_fail_check_rate_change(visits, sales).first()
    assert (change.before_transactions, change.before_check_rate) == (4, 0.5)
    assert (change.after_transactions, change.after_check_rate, change.change) == (4, 1.0, 0.5)
    rolling = {r.test_purchase_id: r.prior_fails_90_days for r in reports.rolling_90_day_fail_counts(visits).collect()}
    assert rolling == {"F1": 0, "P1": 1}


def test_a_long_chain_of_shops_is_one_component(spark):
    edges = spark.createDataFrame([(f"{i:03d}", f"{i + 1:03d}") for i in range(300)] + [("x", "y"), ("y", "y"), (None, "z")], "src string, dst string")
    found = {r.node: r.component for r in graph.connected_components(edges).collect()}
    assert found == {**{f"{i:03d}": "000" for i in range(301)}, "x": "x", "y": "x"}


def _part_files(path: str) -> int:
    return sum(name.startswith("part-") for _, _, names in os.walk(path) for name in names)


def test_profile_of_empty_tables_names_every_column(spark):
    profile = quality.column_null_profile({"transactions": raw_tx(spark, [])}).collect()
    assert len(profile) == 9 and {(r.rows, r.null_rows, r.distinct_values) for r in profile} == {(0, 0, 0)}


def test_thresholds_change_the_flags(spark):
    sales = tx(spark, cashier("U1", 2, 20) + cashier("U2", 18, 20))
    low = {r.user_id: r.check_rate_flag for r in signals.training_flags(sales, tp(spark, []), persist=False).collect()}
    cfg = Thresholds(check_min_tx=20)
    few = {r.user_id: r.check_rate_flag for r in signals.training_flags(sales, tp(spark, []), cfg, persist=False).collect()}
    assert low["U1"] != few["U1"] and len(set(few.values())) == 1
