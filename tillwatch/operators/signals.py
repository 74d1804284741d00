"""The four cashier training signals and the flagship table that joins them.

Signal 1  check-rate outliers against estate-wide percentile cut-offs.
Signal 2  implausibly low or high pass rates of completed ID checks.
Signal 3  failed test purchases in the last ``recent_days`` days.
Signal 4  categories a cashier checks far less (or more) often than their own
          baseline, or never checks.

Plan shape. The sales are read once and reduced to additive counters per
(store_number, user_id, category) - partial aggregation absorbs busy shops and
cashiers before the shuffle. Every signal is computed from these counters,
which are persisted (memory, spilling to disk) so the sales are scanned once
however many branches read them. Later shuffles move counters, not sales: the
per shop-and-cashier sums, the category baselines (a window partitioned by shop
and cashier) and the per-cashier lists. Estate-wide scalars (cut-offs, today)
are one-row frames joined by broadcast; per-cashier lists are joined on user_id
and broadcast by AQE when small.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.config import (
    CATEGORY_HIGH,
    CATEGORY_LOW,
    CHECK_RATE_HIGH,
    CHECK_RATE_LOW,
    CHECK_RATE_OUTLIERS,
    DEFAULT_THRESHOLDS,
    NORMAL,
    PASS_RATE_HIGH,
    PASS_RATE_LOW,
    PASS_RATE_OUTLIERS,
    UNSCORED,
    Thresholds,
)
from tillwatch.functions.columns import (
    check_complete_rate,
    check_counters,
    check_pass_rate,
    days_between,
    ratio,
    round4,
    sum_counters,
)
from tillwatch.functions.ranks import exact_percentiles

PAIR = ["store_number", "user_id"]
_COUNTERS = ["rows", "check_known", "checks_completed", "pass_known", "passes"]

# ---------------------------------------------------------------- counters


def cashier_counters(tx: DataFrame, snapshots: DataFrame | None = None, month_ends: bool = False) -> DataFrame:
    """Check counters and latest sale date per (store_number, user_id, category).

    NULL keys form their own groups.

    With ``snapshots`` (a frame with one ``as_of`` date per row) the counters
    are computed once per snapshot over the sales dated on or before it, and
    carry an ``as_of`` column. Sales are first reduced per month (and per day
    for the month a snapshot falls in), and only those counters are replicated
    to the snapshots they belong to. With ``month_ends`` the caller promises
    that every snapshot is the last day of a month. Each key then has a running
    total per active month, which stands until its next active month, so rows
    grow with keys times months.
    """
    if snapshots is None:
        return tx.groupBy("store_number", "user_id", "category").agg(
            *check_counters(), F.max("transaction_date").alias("latest_date")
        )
    keys = ["store_number", "user_id", "category"]
    dated = tx.where(F.col("transaction_date").isNotNull())
    # Whole months before a snapshot's month come from monthly counters; only
    # the snapshot's own month needs daily counters. A month-end backfill thus
    # replicates one row per key and month, not one per key and day.
    monthly = dated.groupBy(*keys, F.last_day("transaction_date").alias("_month_end")).agg(
        *check_counters(), F.max("transaction_date").alias("transaction_date")
    )
    snaps = F.broadcast(snapshots.select("as_of", F.last_day("as_of").alias("_snap_month_end")))
    # Snapshots are a handful of dates (bounded by the calendar span).
    if month_ends:
        by_month = Window.partitionBy(*keys).orderBy("_month_end")
        running = monthly.select(
            *keys,
            "_month_end",
            F.lead("_month_end").over(by_month).alias("_next"),
            *[F.sum(c).over(by_month).alias(c) for c in _COUNTERS],
            F.col("transaction_date").alias("latest_date"),
        )
        stands = (F.col("as_of") >= F.col("_month_end")) & (F.col("_next").isNull() | (F.col("as_of") < F.col("_next")))
        return running.join(snaps, stands).select("as_of", *keys, *_COUNTERS, "latest_date")
    whole = monthly.join(snaps, F.col("_month_end") <= F.col("as_of")).select(*keys, "as_of", *_COUNTERS, "transaction_date")
    daily = dated.groupBy(*keys, "transaction_date").agg(*check_counters())
    partial = daily.join(
        snaps,
        (F.last_day("transaction_date") == F.col("_snap_month_end"))
        & (F.col("transaction_date") <= F.col("as_of"))
        & (F.col("_snap_month_end") > F.col("as_of")),
    ).select(*keys, "as_of", *_COUNTERS, "transaction_date")
    spread = whole.unionByName(partial)
    return spread.groupBy("as_of", "store_number", "user_id", "category").agg(
        *sum_counters(), F.max("transaction_date").alias("latest_date")
    )


def pair_counters(counters: DataFrame, snap: list[str] | tuple = ()) -> DataFrame:
    """Counters summed per (store_number, user_id)."""
    return counters.groupBy(*snap, *PAIR).agg(*sum_counters())


def _stats_from_pairs(pairs: DataFrame, snap: list[str] | tuple = ()) -> DataFrame:
    return pairs.select(
        *snap,
        *PAIR,
        F.col("rows").alias("total_transactions"),
        check_complete_rate().alias("check_complete_rate"),
    )


# ---------------------------------------------------------------- Signal 1


def user_check_rate_stats(tx: DataFrame) -> DataFrame:
    """Sales volume and ID-check completion rate per shop and cashier."""
    pairs = tx.groupBy(*PAIR).agg(*check_counters()[:3])
    return _stats_from_pairs(pairs)


def check_rate_bounds(
    stats: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS, snap: list[str] | tuple = ()
) -> DataFrame:
    """Estate-wide low and high cut-offs of the cashier check rate.

    Percentiles are exact and interpolated over the rates of shop-cashier pairs
    with at least ``check_min_tx`` sales, then clamped by the floor and
    ceiling. No row when no pair qualifies; 0.05 / 0.50 when every qualifying
    rate is NULL.
    """
    snap = list(snap)
    population = stats.where(F.col("total_transactions") >= cfg.check_min_tx)
    size = population.groupBy(*snap).agg(F.count(F.lit(1)).alias("_n")).where(F.col("_n") > 0)
    pct = exact_percentiles(
        population, "check_complete_rate", [cfg.low_quantile, cfg.high_quantile], ["_p_low", "_p_high"], keys=snap
    )
    joined = size.join(pct, snap, "left") if snap else size.join(pct, F.lit(True), "left")
    return joined.select(
        *snap,
        F.greatest(F.col("_p_low"), F.lit(float(cfg.low_floor))).alias("low_cutoff"),
        F.least(F.col("_p_high"), F.lit(float(cfg.high_ceiling))).alias("high_cutoff"),
    )


def check_rate_flag(cfg: Thresholds, low_cutoff: F.Column, high_cutoff: F.Column) -> F.Column:
    """Signal 1 label of a row with total_transactions and check_complete_rate."""
    rate = F.col("check_complete_rate")
    return (
        F.when(F.col("total_transactions") <= cfg.check_min_tx, UNSCORED)
        .when(rate <= low_cutoff, CHECK_RATE_LOW)
        .when(rate >= high_cutoff, CHECK_RATE_HIGH)
        .otherwise(NORMAL)
    )


def flag_check_rates(
    stats: DataFrame, bounds: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS, snap: list[str] | tuple = ()
) -> DataFrame:
    """Signal 1 over given stats and cut-offs; empty when there are no cut-offs."""
    # bounds has one row per snapshot at most, so broadcasting it is safe at any scale.
    snap = list(snap)
    cond = snap if snap else F.lit(True)
    return stats.join(F.broadcast(bounds), cond, "inner").select(
        *stats.columns,
        "low_cutoff",
        "high_cutoff",
        check_rate_flag(cfg, F.col("low_cutoff"), F.col("high_cutoff")).alias("check_rate_flag"),
    )


def shared_stats(tx: DataFrame) -> DataFrame:
    """user_check_rate_stats kept in memory (spilling to disk) for jobs that read it several times.

    The cut-offs read the stats three times and the flags once more; keeping
    the shop-cashier rows means the sales are scanned once.
    """
    return user_check_rate_stats(tx).persist(StorageLevel.MEMORY_AND_DISK)


def user_check_rate_flags(tx: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Signal 1: label each cashier whose check rate is unusually low or high."""
    stats = shared_stats(tx)
    return flag_check_rates(stats, check_rate_bounds(stats, cfg), cfg)


# ---------------------------------------------------------------- Signal 2


def _pass_stats_from_pairs(pairs: DataFrame) -> DataFrame:
    return pairs.where(F.col("checks_completed") > 0).select(
        *PAIR,
        F.col("checks_completed"),
        check_pass_rate().alias("check_pass_rate"),
    )


def user_pass_rate_stats(tx: DataFrame) -> DataFrame:
    """Completed checks and their pass rate per shop and cashier with any check."""
    done = F.col("id_check_complete")
    ok = F.col("id_check_passed")
    pairs = tx.groupBy(*PAIR).agg(
        F.count_if(done).cast("bigint").alias("checks_completed"),
        F.count_if(done & ok.isNotNull()).cast("bigint").alias("pass_known"),
        F.count_if(done & ok).cast("bigint").alias("passes"),
    )
    return _pass_stats_from_pairs(pairs)


def matched_pair() -> F.Column:
    """Whether Signal 2 applies to a pair: on equal shop and cashier, where NULL never matches, with any check."""
    return F.col("store_number").isNotNull() & F.col("user_id").isNotNull() & (F.col("checks_completed") > 0)


def pass_rate_flag(cfg: Thresholds, checks: F.Column, rate: F.Column) -> F.Column:
    """Signal 2 label for a number of completed checks and their pass rate."""
    return (
        F.when(checks <= cfg.pass_min_checks, UNSCORED)
        .when(rate < F.lit(float(cfg.low_pass_rate)), PASS_RATE_LOW)
        .when(
            (rate >= F.lit(float(cfg.high_pass_rate))) & (checks >= cfg.high_pass_min_checks),
            PASS_RATE_HIGH,
        )
        .otherwise(NORMAL)
    )


def flag_pass_rates(stats: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    return stats.select(
        *stats.columns,
        F.lit(float(cfg.low_pass_rate)).alias("low_pass_rate"),
        F.lit(float(cfg.high_pass_rate)).alias("high_pass_rate"),
        pass_rate_flag(cfg, F.col("checks_completed"), F.col("check_pass_rate")).alias("pass_rate_flag"),
    )


def user_pass_rate_flags(tx: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Signal 2: label cashiers whose logged pass rate is implausibly low or high."""
    return flag_pass_rates(user_pass_rate_stats(tx), cfg)


# ---------------------------------------------------------------- Signal 3


def reference_date(tx: DataFrame) -> DataFrame:
    """One row: today, the latest non-NULL sale date (NULL without sales)."""
    return tx.agg(F.max("transaction_date").alias("today"))


def recent_fails_since(
    tests: DataFrame, today: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS, snap: list[str] | tuple = ()
) -> DataFrame:
    """Failed visits dated on or after today - recent_days, with their age in days.

    ``today`` has one row (or one per snapshot, with ``as_of``; then only
    visits dated on or before the snapshot count).
    """
    snap = list(snap)
    recent = F.col("test_purchase_date") >= F.date_sub(F.col("today"), cfg.recent_days)
    if snap:
        recent = recent & (F.col("test_purchase_date") <= F.col("as_of"))
    # `today` is a one-row aggregate per snapshot: a broadcast of proven size.
    return (
        tests.where(F.col("test_purchase_pass") == F.lit(False))
        .join(F.broadcast(today), recent, "inner")
        .select(
            *snap,
            "store_number",
            "user_id",
            "test_purchase_id",
            "test_purchase_date",
            "category",
            days_between("today", "test_purchase_date").alias("days_since_fail"),
        )
    )


def recent_test_purchase_fails(tests: DataFrame, tx: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Signal 3: failed test purchases in the recent window up to today."""
    return recent_fails_since(tests, reference_date(tx), cfg)


# ---------------------------------------------------------------- Signal 4


def category_stats_from_counters(counters: DataFrame, snap: list[str] | tuple = ()) -> DataFrame:
    """Per shop, cashier and category: volume, check rate and the pair's baseline."""
    pair = Window.partitionBy(*snap, *PAIR)
    keyed = counters.where(F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
    return keyed.select(
        *snap,
        *PAIR,
        "category",
        F.col("rows").alias("category_transactions"),
        check_complete_rate().alias("category_check_rate"),
        ratio(F.sum("checks_completed").over(pair), F.sum("check_known").over(pair)).alias("baseline_check_rate"),
    )


def user_category_check_rate_stats(tx: DataFrame) -> DataFrame:
    """Check rate per shop, cashier and category beside the cashier's overall rate."""
    counters = tx.groupBy("store_number", "user_id", "category").agg(*check_counters()[:3])
    return category_stats_from_counters(counters)


def category_flag(cfg: Thresholds) -> F.Column:
    """Signal 4 label of a row of category stats."""
    gap = F.col("baseline_check_rate") - F.col("category_check_rate")
    rate = F.col("category_check_rate")
    volume = F.col("category_transactions")
    threshold = F.lit(float(cfg.gap_threshold))
    return (
        F.when(volume <= cfg.category_min_tx, UNSCORED)
        .when(
            (gap >= threshold) | ((rate <= F.lit(float(cfg.absolute_floor))) & (volume >= cfg.absolute_min_tx)),
            CATEGORY_LOW,
        )
        .when((rate - F.col("baseline_check_rate")) >= threshold, CATEGORY_HIGH)
        .otherwise(NORMAL)
    )


def flag_categories(stats: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    gap = F.col("baseline_check_rate") - F.col("category_check_rate")
    return stats.select(
        *stats.columns,
        round4(gap).alias("gap_vs_baseline"),
        category_flag(cfg).alias("category_check_rate_flag"),
    )


def user_category_check_rate_flags(tx: DataFrame, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Signal 4: label categories far from the cashier's own baseline."""
    return flag_categories(user_category_check_rate_stats(tx), cfg)


# ---------------------------------------------------------------- per-cashier lists


def sorted_value_list(df: DataFrame, key: str, item: str, name: str, snap: list[str] | tuple = ()) -> DataFrame:
    """One row per key: the non-NULL item values, duplicates kept, sorted, joined by ', '.

    NULL when the key has only NULL items. Items are first counted per
    (key, item), so a key's aggregation buffer holds its distinct items, not
    all of its rows.
    """
    per_item = df.groupBy(*snap, key, item).agg(F.count(F.lit(1)).alias("_n"))
    entry = F.when(F.col(item).isNotNull(), F.struct(F.col(item).alias("v"), F.col("_n").alias("n")))
    grouped = per_item.groupBy(*snap, key).agg(F.sort_array(F.collect_list(entry)).alias("_items"))
    repeated = F.flatten(F.transform("_items", lambda s: F.array_repeat(s["v"], s["n"].cast("int"))))
    return grouped.select(
        *snap,
        key,
        F.when(F.size("_items") > 0, F.array_join(repeated, ", ")).alias(name),
    )


def category_issues(category_flags: DataFrame, snap: list[str] | tuple = ()) -> DataFrame:
    """One row per cashier listing the categories flagged low against their baseline."""
    low = category_flags.where(F.col("category_check_rate_flag") == CATEGORY_LOW)
    return sorted_value_list(low, "user_id", "category", "flagged_categories", snap)


def recent_fail_categories(fails: DataFrame, snap: list[str] | tuple = ()) -> DataFrame:
    """One row per cashier (NULL included) listing their recently failed categories."""
    return sorted_value_list(fails, "user_id", "category", "failed_categories", snap)


# ---------------------------------------------------------------- flagship


TRAINING_FLAG_COLUMNS = [
    "store_number",
    "user_id",
    "total_transactions",
    "check_complete_rate",
    "check_rate_flag",
    "checks_completed",
    "check_pass_rate",
    "pass_rate_flag",
    "has_recent_test_purchase_fail",
    "failed_categories",
    "has_category_check_issue",
    "flagged_categories",
]


def signal_tables(
    tx: DataFrame,
    tests: DataFrame,
    cfg: Thresholds = DEFAULT_THRESHOLDS,
    persist: bool = True,
    snapshots: DataFrame | None = None,
    counters: DataFrame | None = None,
    month_ends: bool = False,
) -> dict[str, DataFrame]:
    """All signal frames from one pass over the sales.

    Returns counters, pairs, bounds, today, check_flags, fails, category_flags,
    fail_lists and issue_lists. With ``persist`` the counters are kept
    (memory, spilling to disk) so that every branch reads them once; call
    ``release(tables)`` when done.

    With ``snapshots`` (one ``as_of`` date per row) every frame is computed
    per snapshot, as a run on that date would have seen it: only sales and
    visits dated on or before as_of count, and every frame gains an ``as_of``
    column that all groupings and joins include.

    ``counters`` may be given instead of ``tx``: a table of
    ``cashier_counters`` kept up to date elsewhere (for example by a stream).
    """
    snap = [] if snapshots is None else ["as_of"]
    if snapshots is not None:
        tests = tests.where(F.col("test_purchase_date").isNotNull())
    if counters is None:
        counters = cashier_counters(tx, snapshots, month_ends)
    if persist:
        counters = counters.persist(StorageLevel.MEMORY_AND_DISK)
    pairs = pair_counters(counters, snap)
    if persist:
        # Read by the Signal 1 anchor and three times by the cut-off ranking.
        pairs = pairs.persist(StorageLevel.MEMORY_AND_DISK)
    stats = _stats_from_pairs(pairs, snap)
    bounds = check_rate_bounds(stats, cfg, snap)
    today = counters.groupBy(*snap).agg(F.max("latest_date").alias("today"))
    check_flags = flag_check_rates(
        pairs.select(
            *snap,
            *PAIR,
            "checks_completed",
            "pass_known",
            "passes",
            F.col("rows").alias("total_transactions"),
            check_complete_rate().alias("check_complete_rate"),
        ),
        bounds,
        cfg,
        snap,
    )
    fails = recent_fails_since(tests, today, cfg, snap)
    category_flags = flag_categories(category_stats_from_counters(counters, snap), cfg)
    return {
        "snap": snap,
        "counters": counters,
        "pairs": pairs,
        "bounds": bounds,
        "today": today,
        "check_flags": check_flags,
        "fails": fails,
        "category_flags": category_flags,
        "fail_lists": recent_fail_categories(fails, snap),
        "issue_lists": category_issues(category_flags, snap),
    }


def release(tables: dict[str, DataFrame]) -> None:
    """Drop the persisted counters of ``signal_tables``."""
    tables["pairs"].unpersist()
    tables["counters"].unpersist()


def assemble_training_flags(tables: dict, cfg: Thresholds = DEFAULT_THRESHOLDS) -> DataFrame:
    """Signal 1 rows with Signals 2, 3 and 4 attached."""
    snap = tables["snap"]
    flags = tables["check_flags"]
    matched = matched_pair()
    pass_rate = check_pass_rate()
    fail_lists = tables["fail_lists"].withColumn("_has_fail", F.lit(True))
    keys = [*snap, "user_id"]
    return (
        flags.join(fail_lists, keys, "left")
        .join(tables["issue_lists"], keys, "left")
        .select(
            *snap,
            "store_number",
            "user_id",
            "total_transactions",
            round4("check_complete_rate").alias("check_complete_rate"),
            "check_rate_flag",
            F.when(matched, F.col("checks_completed")).otherwise(F.lit(0)).cast("bigint").alias("checks_completed"),
            F.when(matched, round4(pass_rate)).alias("check_pass_rate"),
            F.when(matched, pass_rate_flag(cfg, F.col("checks_completed"), pass_rate))
            .otherwise(UNSCORED)
            .alias("pass_rate_flag"),
            F.coalesce(F.col("_has_fail"), F.lit(False)).alias("has_recent_test_purchase_fail"),
            "failed_categories",
            F.col("flagged_categories").isNotNull().alias("has_category_check_issue"),
            "flagged_categories",
        )
    )


def training_flags(
    tx: DataFrame,
    tests: DataFrame,
    cfg: Thresholds = DEFAULT_THRESHOLDS,
    persist: bool = True,
) -> DataFrame:
    """Flagship: one row per shop and cashier with all four training signals."""
    return assemble_training_flags(signal_tables(tx, tests, cfg, persist), cfg)


def training_flags_at(
    tx: DataFrame,
    tests: DataFrame,
    snapshots: DataFrame,
    cfg: Thresholds = DEFAULT_THRESHOLDS,
    persist: bool = True,
    month_ends: bool = False,
) -> DataFrame:
    """training_flags as runs on each ``as_of`` date of ``snapshots`` would have seen them.

    Sales and visits with a NULL date are left out. One pass over the data
    serves every snapshot.
    """
    tables = signal_tables(tx, tests, cfg, persist, snapshots, month_ends=month_ends)
    return assemble_training_flags(tables, cfg)


def training_flag_counts(flags: DataFrame) -> DataFrame:
    """One row: rows tripping each signal, and all rows (0s when empty)."""
    return flags.agg(
        F.count_if(F.col("check_rate_flag").isin(*CHECK_RATE_OUTLIERS)).cast("bigint").alias("check_rate_flags"),
        F.count_if(F.col("pass_rate_flag").isin(*PASS_RATE_OUTLIERS)).cast("bigint").alias("pass_rate_flags"),
        F.count_if(F.col("has_recent_test_purchase_fail")).cast("bigint").alias("recent_fail_flags"),
        F.count_if(F.col("has_category_check_issue")).cast("bigint").alias("category_check_flags"),
        F.count(F.lit(1)).cast("bigint").alias("total_users"),
    )


SIGNAL_NAMES = ["check_rate_outlier", "pass_rate_outlier", "recent_fail", "category_issue"]


def signal_conditions() -> list[F.Column]:
    """Four conditions: which training signals a training_flags row trips."""
    return [
        F.col("check_rate_flag").isin(*CHECK_RATE_OUTLIERS),
        F.col("pass_rate_flag").isin(*PASS_RATE_OUTLIERS),
        F.col("has_recent_test_purchase_fail"),
        F.col("has_category_check_issue"),
    ]


def signal_indicators(flags: DataFrame | None = None) -> list[F.Column]:
    """The four signal conditions as named boolean columns."""
    return [cond.alias(name) for cond, name in zip(signal_conditions(), SIGNAL_NAMES)]


def signals_tripped() -> F.Column:
    """Number of training signals a training_flags row trips (0 to 4)."""
    total = F.lit(0)
    for cond in signal_conditions():
        total = total + F.when(cond, F.lit(1)).otherwise(F.lit(0))
    return total
