"""Reports on sales, cashiers and shops built from the typed tables and the flags.

Each report aggregates before it joins: sales are reduced to check counters per
the report's keys (partial aggregation runs map-side, so a shop holding a tenth
of all sales costs no more than any other) and only those counters meet the
shop list or another table. Rankings within a group use a two-step top-k so that
no group - a region holding a third of all cashiers, say - is sorted in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import UNSCORED
from tillwatch.functions.columns import (
    check_complete_rate,
    check_counters,
    check_pass_rate,
    count_true,
    days_between,
    iso_weekday,
    month_start,
    ratio,
    sum_counters,
    time_band,
)
from tillwatch.functions.ranks import percent_ranks
from tillwatch.operators.quality import with_known_shop
from tillwatch.operators.signals import PAIR, signal_indicators, signals_tripped

# ---------------------------------------------------------------- helpers


def top_k_per_group(
    df: DataFrame,
    group: Sequence[str],
    order: Sequence[Column],
    k: int,
    rank_name: str = "rank",
    spread: int = 64,
) -> DataFrame:
    """The first ``k`` rows of each group under ``order``, with their 1-based rank.

    Rows are first ranked inside (group, hash bucket) slices and only each
    slice's first k survive; the final ranking per group then sorts at most
    k * ``spread`` rows. The result is exact: a group's first k rows are among
    the first k of their slices. ``order`` must be a total order.
    """
    group = list(group)
    slice_key = F.pmod(F.xxhash64(*[F.col(c) for c in df.columns]), F.lit(spread))
    local = Window.partitionBy(*group, "_slice").orderBy(*order)
    trimmed = (
        df.withColumn("_slice", slice_key)
        .withColumn("_local", F.row_number().over(local))
        .where(F.col("_local") <= k)
        .drop("_slice", "_local")
    )
    final = Window.partitionBy(*group).orderBy(*order)
    ranked = trimmed.withColumn(rank_name, F.row_number().over(final).cast("bigint"))
    return ranked.where(F.col(rank_name) <= k)


def _with_rates(df: DataFrame, keys: Sequence[str], extra: Sequence[Column] = ()) -> DataFrame:
    return df.select(
        *keys,
        F.col("rows").alias("transactions"),
        F.col("checks_completed"),
        check_complete_rate().alias("check_complete_rate"),
        *extra,
    )


# ---------------------------------------------------------------- shops


def shop_check_rate_summary(tx: DataFrame, shops: DataFrame) -> DataFrame:
    """Per shop code: sales, distinct cashiers, check and pass rates, and whether it is listed."""
    per_pair = tx.groupBy(*PAIR).agg(*check_counters())
    per_shop = per_pair.groupBy("store_number").agg(
        *sum_counters(), F.count("user_id").cast("bigint").alias("cashiers")
    )
    summary = per_shop.select(
        "store_number",
        F.col("rows").alias("transactions"),
        "cashiers",
        check_complete_rate().alias("check_complete_rate"),
        check_pass_rate().alias("check_pass_rate"),
    )
    return with_known_shop(summary, shops)


def shop_sales_from_pairs(pairs: DataFrame) -> DataFrame:
    """Per shop code: sales and check rate, from shop-cashier check counters."""
    per_shop = pairs.groupBy("store_number").agg(*sum_counters(("rows", "check_known", "checks_completed")))
    return per_shop.select(
        "store_number", F.col("rows").alias("transactions"), check_complete_rate().alias("check_complete_rate")
    )


def category_check_rate_by_shop(tx: DataFrame) -> DataFrame:
    """Per shop code and category: sales, checks, check rate and share of the shop's sales."""
    grouped = tx.groupBy("store_number", "category").agg(*check_counters()[:3])
    shop_total = F.sum("rows").over(Window.partitionBy("store_number"))
    return grouped.select(
        "store_number",
        "category",
        F.col("rows").alias("transactions"),
        "checks_completed",
        check_complete_rate().alias("check_complete_rate"),
        (F.col("rows") / shop_total).alias("share_of_shop"),
    )


def category_mix_by_format(tx: DataFrame, shops: DataFrame) -> DataFrame:
    """Category mix of sales per shop format (sales at listed shops, per matching shop row)."""
    per_shop = tx.where(F.col("store_number").isNotNull()).groupBy("store_number", "category").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    joined = per_shop.join(shops.select("store_number", "format"), "store_number", "inner")
    grouped = joined.groupBy("format", "category").agg(F.sum("_rows").cast("bigint").alias("transactions"))
    format_total = F.sum("transactions").over(Window.partitionBy("format"))
    return grouped.select("format", "category", "transactions", (F.col("transactions") / format_total).alias("share_of_format"))


def region_format_check_rates(tx: DataFrame, shops: DataFrame) -> DataFrame:
    """ID-check completion rate of sales rolled up from region and format, to region, to the estate.

    The till-side companion of the test purchase rollup: sales at listed shops
    count once per matching shop row; a NULL region or format is its own group,
    told apart from a rolled-up NULL by ``level``.
    """
    per_shop = tx.where(F.col("store_number").isNotNull()).groupBy("store_number").agg(*check_counters()[:3])
    joined = per_shop.join(shops.select("store_number", "region", "format"), "store_number", "inner")
    rolled = joined.rollup("region", "format").agg(
        F.grouping_id().alias("_level"),
        F.count_distinct("store_number").cast("bigint").alias("shops"),
        *sum_counters(("rows", "check_known", "checks_completed")),
    )
    level = F.when(F.col("_level") == 0, "region_format").when(F.col("_level") == 1, "region").otherwise("estate")
    return rolled.select(
        level.alias("level"),
        "region",
        "format",
        "shops",
        F.col("rows").alias("transactions"),
        check_complete_rate().alias("check_complete_rate"),
    )


def regional_monthly_check_rates(tx: DataFrame, shops: DataFrame) -> DataFrame:
    """Monthly check and pass rates per region (sales at listed shops, per matching shop row)."""
    per_shop = (
        tx.where(F.col("transaction_date").isNotNull() & F.col("store_number").isNotNull())
        .groupBy("store_number", month_start("transaction_date").alias("month"))
        .agg(*check_counters())
    )
    joined = per_shop.join(shops.select("store_number", "region"), "store_number", "inner")
    grouped = joined.groupBy("region", "month").agg(*sum_counters())
    return grouped.select(
        "region",
        "month",
        F.col("rows").alias("transactions"),
        check_complete_rate().alias("check_complete_rate"),
        check_pass_rate().alias("check_pass_rate"),
    )


# ---------------------------------------------------------------- time


def weekday_hour_check_profile(tx: DataFrame) -> DataFrame:
    """Check and pass rates by ISO weekday and hour of the sale."""
    grouped = (
        tx.where(F.col("transaction_datetime").isNotNull())
        .groupBy(
            iso_weekday("transaction_date").alias("day_of_week_num"),
            F.hour("transaction_datetime").cast("bigint").alias("hour"),
        )
        .agg(*check_counters())
    )
    return grouped.select(
        "day_of_week_num",
        "hour",
        F.col("rows").alias("transactions"),
        check_complete_rate().alias("check_complete_rate"),
        check_pass_rate().alias("check_pass_rate"),
    )


def time_band_check_rates(tx: DataFrame) -> DataFrame:
    """Check rate of sales by time-of-day band and category."""
    grouped = tx.groupBy(time_band("transaction_datetime").alias("time_of_day_band"), "category").agg(
        *check_counters()[:3]
    )
    return _with_rates(grouped, ["time_of_day_band", "category"])


def category_check_rate_trend(tx: DataFrame) -> DataFrame:
    """Per product category (raw text, NULL its own group) and sale month: sales, checks and check rate.

    Follows whether category-specific training moves the ID-check rate.
    """
    grouped = (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy("category", month_start("transaction_date").alias("month"))
        .agg(*check_counters()[:3])
    )
    return _with_rates(grouped, ["category", "month"])


def daily_estate_kpis(tx: DataFrame, tests: DataFrame) -> DataFrame:
    """Per date: sales, checks, check rate, visits and passes."""
    sales = (
        tx.where(F.col("transaction_date").isNotNull())
        .groupBy(F.col("transaction_date").alias("date"))
        .agg(*check_counters()[:3])
    )
    visits = (
        tests.where(F.col("test_purchase_date").isNotNull())
        .groupBy(F.col("test_purchase_date").alias("date"))
        .agg(F.count(F.lit(1)).alias("_tests"), count_true("test_purchase_pass").alias("_passes"))
    )
    joined = sales.join(visits, "date", "full")
    return joined.select(
        "date",
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("transactions"),
        F.coalesce(F.col("checks_completed"), F.lit(0)).cast("bigint").alias("checks_completed"),
        check_complete_rate().alias("check_complete_rate"),
        F.coalesce(F.col("_tests"), F.lit(0)).cast("bigint").alias("test_purchases"),
        F.coalesce(F.col("_passes"), F.lit(0)).cast("bigint").alias("test_passes"),
    )


def category_audit_vs_check_rates(tx: DataFrame, tests: DataFrame) -> DataFrame:
    """Per category (NULL included): till check rate beside test purchase pass rate."""
    sales = tx.groupBy(F.col("category").alias("_c1")).agg(*check_counters()[:3])
    visits = tests.groupBy(F.col("category").alias("_c2")).agg(
        F.count(F.lit(1)).alias("_tests"), count_true("test_purchase_pass").alias("_passes")
    )
    joined = sales.join(visits, F.col("_c1").eqNullSafe(F.col("_c2")), "full")
    return joined.select(
        F.coalesce(F.col("_c1"), F.col("_c2")).alias("category"),
        F.coalesce(F.col("rows"), F.lit(0)).cast("bigint").alias("transactions"),
        check_complete_rate().alias("check_complete_rate"),
        F.coalesce(F.col("_tests"), F.lit(0)).cast("bigint").alias("test_purchases"),
        ratio("_passes", "_tests").alias("test_pass_rate"),
    )


# ---------------------------------------------------------------- cashiers


def cashier_activity_span(tx: DataFrame) -> DataFrame:
    """Per shop and cashier: sales, first and last date and active days."""
    daily = tx.groupBy(*PAIR, "transaction_date").agg(F.count(F.lit(1)).alias("_rows"))
    return daily.groupBy(*PAIR).agg(
        F.sum("_rows").cast("bigint").alias("transactions"),
        F.min("transaction_date").alias("first_date"),
        F.max("transaction_date").alias("last_date"),
        F.count("transaction_date").cast("bigint").alias("active_days"),
    )


def dormant_cashiers(span: DataFrame, today: DataFrame, days: int = 90) -> DataFrame:
    """Cashiers whose last sale is more than ``days`` days before today."""
    keyed = span.where(F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
    return (
        keyed.join(F.broadcast(today), F.col("last_date") < F.date_sub(F.col("today"), days), "inner")
        .select(*PAIR, "last_date", days_between("today", "last_date").alias("days_since_last"))
    )


def multi_shop_cashiers(tx: DataFrame) -> DataFrame:
    """Cashiers selling in two or more shops, with their shop codes and all their sales."""
    per_shop = tx.where(F.col("user_id").isNotNull()).groupBy("user_id", "store_number").agg(
        F.count(F.lit(1)).alias("_rows")
    )
    grouped = per_shop.groupBy("user_id").agg(
        F.count("store_number").cast("bigint").alias("shops"),
        F.array_sort(F.collect_list("store_number")).alias("store_numbers"),
        F.sum("_rows").cast("bigint").alias("transactions"),
    )
    return grouped.where(F.col("shops") >= 2)


def cashier_test_history(tests: DataFrame) -> DataFrame:
    """Per shop and cashier: visits, outcomes and first, last and last failed visit dates."""
    outcome = F.col("test_purchase_pass")
    return tests.groupBy(*PAIR).agg(
        F.count(F.lit(1)).cast("bigint").alias("tests"),
        count_true(outcome).alias("passes"),
        count_true(~outcome).alias("fails"),
        count_true(outcome.isNull()).alias("unknown"),
        F.min("test_purchase_date").alias("first_test_date"),
        F.max("test_purchase_date").alias("last_test_date"),
        F.max(F.when(~outcome, F.col("test_purchase_date"))).alias("last_fail_date"),
    )


def cashiers_never_tested(stats: DataFrame, tests: DataFrame) -> DataFrame:
    """Shop-cashier stats rows whose cashier never faced a test purchase anywhere."""
    tested = tests.where(F.col("user_id").isNotNull()).select("user_id").distinct()
    keyed = stats.where(F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
    return keyed.join(tested, "user_id", "left_anti").select(*stats.columns)


def rolling_90_day_fail_counts(tests: DataFrame, days: int = 90) -> DataFrame:
    """Per visit: the cashier's failed visits in the ``days`` days before it (same day excluded).

    Fails are first counted per cashier and day; a cashier has at most one row
    per calendar day, so the range window per cashier stays small however many
    visits the cashier has.
    """
    keyed = tests.where(F.col("user_id").isNotNull() & F.col("test_purchase_date").isNotNull())
    daily = keyed.groupBy("user_id", "test_purchase_date").agg(
        count_true(F.col("test_purchase_pass") == F.lit(False)).alias("_fails")
    )
    by_day = Window.partitionBy("user_id").orderBy(F.unix_date("test_purchase_date")).rangeBetween(-days, -1)
    prior = daily.select(
        "user_id",
        "test_purchase_date",
        F.coalesce(F.sum("_fails").over(by_day), F.lit(0)).cast("bigint").alias("prior_fails_90_days"),
    )
    return keyed.join(prior, ["user_id", "test_purchase_date"], "inner").select(
        "test_purchase_id", "user_id", "test_purchase_date", "test_purchase_pass", "prior_fails_90_days"
    )


def post_fail_check_rate_change(tests: DataFrame, tx: DataFrame, days: int = 90) -> DataFrame:
    """Per failed visit: the cashier's check rate in the ``days`` days before and after it.

    Sales are reduced to daily counters per shop and cashier, and each fail's
    date is added as an empty day; two range windows over a pair's days (at
    most one row per calendar day) then sum the counters before and after
    every date. Nothing is joined row by row, so a busy cashier with many fails
    costs one sort of its days. Identical fail rows are handled once and
    repeated at the end.
    """
    fails = (
        tests.where(
            (F.col("test_purchase_pass") == F.lit(False))
            & F.col("store_number").isNotNull()
            & F.col("user_id").isNotNull()
            & F.col("test_purchase_date").isNotNull()
        )
        .groupBy("test_purchase_id", *PAIR, "test_purchase_date")
        .agg(F.count(F.lit(1)).alias("_copies"))
    )
    daily = (
        tx.where(F.col("transaction_date").isNotNull() & F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
        .groupBy(*PAIR, F.col("transaction_date").alias("day"))
        .agg(*check_counters()[:3])
    )
    fail_days = fails.select(*PAIR, F.col("test_purchase_date").alias("day")).distinct()
    zero = [F.lit(0).cast("bigint").alias(c) for c in ("rows", "check_known", "checks_completed")]
    days_of_pair = (
        daily.unionByName(fail_days.select(*PAIR, "day", *zero))
        .groupBy(*PAIR, "day")
        .agg(*[F.sum(c).alias(c) for c in ("rows", "check_known", "checks_completed")])
    )
    order = Window.partitionBy(*PAIR).orderBy(F.unix_date("day"))
    before = order.rangeBetween(-days, -1)
    after = order.rangeBetween(1, days)

    def total(name: str, frame) -> Column:
        return F.coalesce(F.sum(name).over(frame), F.lit(0)).cast("bigint")

    windows = days_of_pair.select(
        *PAIR,
        "day",
        total("rows", before).alias("before_transactions"),
        total("check_known", before).alias("_b_known"),
        total("checks_completed", before).alias("_b_done"),
        total("rows", after).alias("after_transactions"),
        total("check_known", after).alias("_a_known"),
        total("checks_completed", after).alias("_a_done"),
    )
    joined = fails.join(
        windows.withColumnRenamed("day", "test_purchase_date"), [*PAIR, "test_purchase_date"], "inner"
    )
    before_rate = ratio("_b_done", "_b_known")
    after_rate = ratio("_a_done", "_a_known")
    return joined.select(
        "test_purchase_id",
        "store_number",
        "user_id",
        "test_purchase_date",
        "before_transactions",
        before_rate.alias("before_check_rate"),
        "after_transactions",
        after_rate.alias("after_check_rate"),
        (after_rate - before_rate).alias("change"),
        F.explode(F.array_repeat(F.lit(1), F.col("_copies").cast("int"))).alias("_copy"),
    ).drop("_copy")


def check_rate_percentile_ranks(stats: DataFrame, min_tx: int = 10) -> DataFrame:
    """Percent rank of each scored cashier's check rate in the estate distribution."""
    population = stats.where((F.col("total_transactions") > min_tx) & F.col("check_complete_rate").isNotNull())
    ranks = percent_ranks(population, "check_complete_rate")
    return population.join(ranks, "check_complete_rate", "inner").select(
        *PAIR, "check_complete_rate", "percent_rank"
    )


def lowest_check_rate_cashiers_by_region(check_flags: DataFrame, shops: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` scored cashiers with the lowest check rate in each region of their shop."""
    candidates = check_flags.where(
        (F.col("check_rate_flag") != UNSCORED) & F.col("check_complete_rate").isNotNull()
    ).select(*PAIR, "total_transactions", "check_complete_rate")
    regions = shops.where(F.col("store_number").isNotNull()).select("store_number", "region").distinct()
    placed = candidates.join(regions, "store_number", "inner")
    order = [
        F.col("check_complete_rate").asc(),
        F.col("total_transactions").desc(),
        F.col("store_number").asc(),
        F.col("user_id").asc(),
    ]
    ranked = top_k_per_group(placed, ["region"], order, k)
    return ranked.select("region", "rank", *PAIR, "total_transactions", "check_complete_rate")


# ---------------------------------------------------------------- training flags


def signal_overlap_counts(flags: DataFrame) -> DataFrame:
    """Rows of training_flags per combination of tripped signals."""
    return flags.groupBy(*signal_indicators()).agg(F.count(F.lit(1)).cast("bigint").alias("rows"))


def shop_training_needs(flags: DataFrame) -> DataFrame:
    """Per shop code: cashiers scored, how many trip each signal, and the share flagged."""
    marks = flags.select("store_number", *signal_indicators(), (signals_tripped() > 0).alias("_any"))
    grouped = marks.groupBy("store_number").agg(
        F.count(F.lit(1)).cast("bigint").alias("cashiers"),
        count_true("check_rate_outlier").alias("check_rate_outliers"),
        count_true("pass_rate_outlier").alias("pass_rate_outliers"),
        count_true("recent_fail").alias("recent_fails"),
        count_true("category_issue").alias("category_issues"),
        count_true("_any").alias("flagged_any"),
    )
    return grouped.select("*", (F.col("flagged_any") / F.col("cashiers")).alias("flagged_share"))


def shop_risk_ranking(needs: DataFrame) -> DataFrame:
    """Shops ranked by share of flagged cashiers, then recent fails, then size.

    One row per shop code, and padded codes have three characters, so the
    single ranking sort handles a bounded number of rows.
    """
    keyed = needs.where(F.col("store_number").isNotNull())
    order = Window.orderBy(
        F.col("flagged_share").desc(),
        F.col("recent_fails").desc(),
        F.col("cashiers").desc(),
        F.col("store_number").asc(),
    )
    return keyed.select(
        "store_number",
        "cashiers",
        "flagged_share",
        "recent_fails",
        F.row_number().over(order).cast("bigint").alias("risk_rank"),
    )
