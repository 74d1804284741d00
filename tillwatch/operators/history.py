"""Training flags as past runs would have seen them, and how they changed.

All of these run the signal pipeline once with a small table of snapshot dates
(``signals.training_flags_at``): daily counters of the sales are replicated to
the snapshots they precede, so a backfill of every month end costs one pass
over the sales and one shuffle per stage, not one pipeline per month.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from tillwatch.config import DEFAULT_THRESHOLDS, Thresholds
from tillwatch.functions.columns import ratio
from tillwatch.operators.signals import (
    PAIR,
    TRAINING_FLAG_COLUMNS,
    signal_conditions,
    signals_tripped,
    training_flags,
    training_flags_at,
)

FLAG_VALUES = ["check_rate_flag", "pass_rate_flag", "has_recent_test_purchase_fail", "has_category_check_issue"]


def snapshot_dates(spark: SparkSession, dates: Sequence[dt.date]) -> DataFrame:
    """A snapshot table (one ``as_of`` date per row) from given dates."""
    return spark.createDataFrame([(d,) for d in dates], "as_of date")


def month_end_snapshots(tx: DataFrame) -> DataFrame:
    """Last day of every month from the earliest to the latest sale month."""
    span = tx.agg(
        F.trunc(F.min("transaction_date"), "month").alias("_first"),
        F.trunc(F.max("transaction_date"), "month").alias("_last"),
    ).where(F.col("_first").isNotNull())
    months = span.select(F.explode(F.sequence("_first", "_last", F.expr("INTERVAL 1 MONTH"))).alias("_month"))
    return months.select(F.last_day("_month").alias("as_of"))


def training_flags_as_of(
    tx: DataFrame, tests: DataFrame, as_of: dt.date, cfg: Thresholds = DEFAULT_THRESHOLDS
) -> DataFrame:
    """training_flags over sales and visits dated on or before ``as_of``.

    One date needs no snapshot table: the inputs are filtered and the flags
    computed as usual, in one pass over the sales.
    """
    day = F.lit(as_of)
    kept_tx = tx.where(F.col("transaction_date") <= day)
    kept_tests = tests.where(F.col("test_purchase_date") <= day)
    flags = training_flags(kept_tx, kept_tests, cfg)
    return flags.select(day.alias("as_of"), *TRAINING_FLAG_COLUMNS)


def training_flag_changes(
    tx: DataFrame,
    tests: DataFrame,
    earlier: dt.date,
    later: dt.date,
    cfg: Thresholds = DEFAULT_THRESHOLDS,
) -> DataFrame:
    """Shop-cashier pairs whose signals differ between two as-of dates, before and after.

    Both snapshots come from one pass; pairs present on one side only count as
    changed, with NULLs on the other side. Pairs match NULL-safely.
    """
    snaps = snapshot_dates(tx.sparkSession, [earlier, later])
    flags = training_flags_at(tx, tests, snaps, cfg).select("as_of", *PAIR, *FLAG_VALUES)
    marked = flags.withColumn("_present", F.lit(True))
    before = marked.where(F.col("as_of") == F.lit(earlier)).drop("as_of").alias("b")
    after = marked.where(F.col("as_of") == F.lit(later)).drop("as_of").alias("a")
    on = F.col("b.store_number").eqNullSafe(F.col("a.store_number")) & F.col("b.user_id").eqNullSafe(
        F.col("a.user_id")
    )
    joined = before.join(after, on, "full")
    present_b = F.col("b._present").isNotNull()
    present_a = F.col("a._present").isNotNull()
    changed = None
    for c in FLAG_VALUES:
        diff = ~F.col(f"b.{c}").eqNullSafe(F.col(f"a.{c}"))
        changed = diff if changed is None else (changed | diff)
    changed = changed | (present_b != present_a)
    return joined.where(changed).select(
        F.when(present_b, F.col("b.store_number")).otherwise(F.col("a.store_number")).alias("store_number"),
        F.when(present_b, F.col("b.user_id")).otherwise(F.col("a.user_id")).alias("user_id"),
        F.col("b.check_rate_flag").alias("check_rate_flag_before"),
        F.col("a.check_rate_flag").alias("check_rate_flag_after"),
        F.col("b.pass_rate_flag").alias("pass_rate_flag_before"),
        F.col("a.pass_rate_flag").alias("pass_rate_flag_after"),
        F.col("b.has_recent_test_purchase_fail").alias("recent_fail_before"),
        F.col("a.has_recent_test_purchase_fail").alias("recent_fail_after"),
        F.col("b.has_category_check_issue").alias("category_issue_before"),
        F.col("a.has_category_check_issue").alias("category_issue_after"),
    )


def monthly_flag_history(tx: DataFrame, tests: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Training flags at every month end of the sales history, in one pass."""
    flags = training_flags_at(tx, tests, month_end_snapshots(tx), cfg, month_ends=True)
    return flags.select("as_of", *PAIR, *FLAG_VALUES)


def flag_episodes(history: DataFrame) -> DataFrame:
    """Runs of consecutive month ends during which a pair carried any signal.

    Gaps and islands: for flagged rows of a pair ordered by month, month index
    minus row number is constant along a run. A pair has at most one row per
    month end, so each window partition is small.
    """
    flagged = history.where(signals_tripped() > 0).select(
        *PAIR,
        "as_of",
        (F.year("as_of") * 12 + F.month("as_of")).alias("_month"),
    )
    order = Window.partitionBy(*PAIR).orderBy("_month")
    islands = flagged.withColumn("_run", F.col("_month") - F.row_number().over(order))
    return islands.groupBy(*PAIR, "_run").agg(
        F.min("as_of").alias("first_month_end"),
        F.max("as_of").alias("last_month_end"),
        F.count(F.lit(1)).cast("bigint").alias("months"),
    ).drop("_run")


SIGNALS = ("check_rate", "pass_rate", "recent_fail", "category_check")


def training_signal_backtest(tx: DataFrame, tests: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Fail rates of test purchases by what the cashier's signals said at the month end before.

    One row per signal, and 'any' of them, for visits whose cashier tripped it and for
    the others. Visits without an outcome, or whose cashier had no flags yet in that shop, are
    left out, so every signal has the same totals. Only month ends before a visit
    are computed. The few sums by signal pattern are all that is shuffled after the join.
    """
    visits = tests.where(F.col("test_purchase_pass").isNotNull() & F.col("test_purchase_date").isNotNull())
    visits = visits.groupBy(F.date_sub(F.trunc("test_purchase_date", "month"), 1).alias("as_of"), *PAIR).agg(
        F.count(F.lit(1)).alias("visits"), F.count_if(~F.col("test_purchase_pass")).alias("fails")
    )
    snapshots = month_end_snapshots(tx).join(visits.select("as_of").distinct(), "as_of", "left_semi")
    flags = training_flags_at(tx, tests, snapshots, cfg, month_ends=True)
    tripped = dict(zip(SIGNALS, signal_conditions()))
    flags = flags.select("as_of", *PAIR, *[c.alias(s) for s, c in tripped.items()], (signals_tripped() > 0).alias("any"))
    patterns = visits.join(flags, ["as_of", *PAIR]).groupBy(*SIGNALS, "any").agg(F.sum("visits").alias("visits"), F.sum("fails").alias("fails"))
    each = F.explode(F.array(*[F.struct(F.lit(s).alias("signal"), F.col(s).alias("tripped")) for s in (*SIGNALS, "any")]))
    return (
        patterns.select(each.alias("of"), "visits", "fails")
        .groupBy("of.signal", "of.tripped")
        .agg(F.sum("visits").cast("bigint").alias("test_purchases"), F.sum("fails").cast("bigint").alias("fails"))
        .withColumn("fail_rate", ratio("fails", "test_purchases"))
    )
