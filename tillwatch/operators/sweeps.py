"""Training flag counts for many sets of thresholds from one pass over the sales.

A signal depends on a few thresholds only, so it has far fewer different settings than
the grid has combinations. Each cashier gets one list per signal that tells under which
settings they trip it. Cashiers with the same lists count alike: there are no more
different lists than the thresholds allow, however many cashiers there are, and every
combination of the grid is counted from this short table.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import asdict, fields, replace
from itertools import product

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.config import CATEGORY_LOW, CHECK_RATE_OUTLIERS, DEFAULT_THRESHOLDS, PASS_RATE_OUTLIERS, Thresholds
from tillwatch.functions.columns import check_complete_rate, check_pass_rate
from tillwatch.functions.ranks import exact_percentiles
from tillwatch.operators import signals
from tillwatch.sources.sinks import checkpoint_table

# Values around the standard ones; every other threshold keeps its standard value.
DEFAULT_GRID = {
    "low_floor": (0.03, 0.05, 0.10),
    "high_quantile": (0.80, 0.85, 0.90),
    "low_pass_rate": (0.75, 0.80, 0.85),
    "recent_days": (30, 60, 90),
    "gap_threshold": (0.10, 0.15, 0.20),
}
# The thresholds that each signal depends on.
SIGNAL_THRESHOLDS = {
    "check_rate": ("check_min_tx", "low_quantile", "high_quantile", "low_floor", "high_ceiling"),
    "pass_rate": ("low_pass_rate", "high_pass_rate", "pass_min_checks", "high_pass_min_checks"),
    "recent_fail": ("recent_days",),
    "category_check": ("category_min_tx", "gap_threshold", "absolute_floor", "absolute_min_tx"),
}
_KINDS = {f.name: type(f.default) for f in fields(Thresholds)}
_SQL_KINDS = {int: "bigint", float: "double"}


def threshold_grid(values: Mapping[str, Sequence[float]]) -> list[Thresholds]:
    """All combinations of the listed values; thresholds that are not listed keep their standard value."""
    unknown = set(values) - set(_KINDS)
    if unknown:
        raise ValueError(f"no such thresholds: {', '.join(sorted(unknown))}")
    listed = {name: dict.fromkeys(map(_KINDS[name], own)) for name, own in values.items()}
    return [replace(DEFAULT_THRESHOLDS, **dict(zip(listed, combination))) for combination in product(*listed.values())]


def _settings(grid: list[Thresholds], signal: str) -> dict[tuple, Thresholds]:
    """One of the grid's thresholds for each different setting of a signal."""
    names = SIGNAL_THRESHOLDS[signal]
    return {tuple(getattr(cfg, n) for n in names): cfg for cfg in grid}


def _cut_offs(stats: DataFrame, grid: list[Thresholds]) -> dict[tuple, tuple[float, float]]:
    """Low and high cut-off of the check rate by setting; none where no cashier has enough sales."""
    settings = _settings(grid, "check_rate")
    quantiles = sorted({q for cfg in grid for q in (cfg.low_quantile, cfg.high_quantile)})
    names = [f"q{i}" for i in range(len(quantiles))]
    least = F.explode(F.array(*[F.lit(n) for n in sorted({cfg.check_min_tx for cfg in grid})]))
    population = stats.withColumn("check_min_tx", least).where(F.col("total_transactions") >= F.col("check_min_tx"))
    found = population.groupBy("check_min_tx").agg(F.count(F.lit(1)).alias("size")).join(
        exact_percentiles(population, "check_complete_rate", quantiles, names, keys=["check_min_tx"]), "check_min_tx", "left"
    )
    rows = {r["check_min_tx"]: dict(zip(quantiles, [r[n] for n in names])) for r in found.collect()}
    cuts = {}
    for key, cfg in settings.items():
        if cfg.check_min_tx in rows:
            low, high = (rows[cfg.check_min_tx][q] for q in (cfg.low_quantile, cfg.high_quantile))
            cuts[key] = (
                cfg.low_floor if low is None else max(low, cfg.low_floor),
                cfg.high_ceiling if high is None else min(high, cfg.high_ceiling),
            )
    return cuts


def _marks(conditions: list[Column]) -> Column:
    """The conditions as text of 0s and 1s, one character each."""
    return F.concat(*[F.when(c, "1").otherwise("0") for c in conditions])


def signal_threshold_sweep(
    tx: DataFrame, tests: DataFrame, values: Mapping[str, Sequence[float]] = DEFAULT_GRID
) -> DataFrame:
    """Training flag counts under every combination of the listed threshold values.

    One row per combination: the fourteen thresholds, the counts of
    ``training_flag_counts`` under them, and any_flags, the rows that trip any signal.
    All counts are 0 where no cashier has the sales that the cut-offs need.
    """
    grid = threshold_grid(values)
    settings = {signal: _settings(grid, signal) for signal in SIGNAL_THRESHOLDS}
    counters = signals.cashier_counters(tx).persist(StorageLevel.MEMORY_AND_DISK)
    pairs = signals.pair_counters(counters).persist(StorageLevel.MEMORY_AND_DISK)
    stats = pairs.select(
        *signals.PAIR, "checks_completed", F.col("rows").alias("total_transactions"),
        check_complete_rate().alias("check_complete_rate"), check_pass_rate().alias("pass_rate"),
    )
    cuts = _cut_offs(stats, grid)

    # Signals 3 and 4 belong to a cashier, whatever the shop.
    today = counters.agg(F.max("latest_date").alias("today"))
    fails = tests.where(F.col("test_purchase_pass") == F.lit(False)).groupBy("user_id").agg(F.max("test_purchase_date").alias("last_fail"))
    recent = [F.col("last_fail") >= F.date_sub("today", cfg.recent_days) for cfg in settings["recent_fail"].values()]
    fail_marks = fails.join(F.broadcast(today)).select("user_id", _marks(recent).alias("recent_fail"))
    low = [signals.category_flag(cfg) == CATEGORY_LOW for cfg in settings["category_check"].values()]
    categories = signals.category_stats_from_counters(counters).where(F.col("category").isNotNull())
    issues = categories.groupBy("user_id").agg(*[F.max(c).alias(f"c{i}") for i, c in enumerate(low)])
    issue_marks = issues.select("user_id", _marks([F.col(f"c{i}") for i in range(len(low))]).alias("category_check"))

    nowhere = (0.0, 0.0)  # never used: without cut-offs no row counts
    check = [
        signals.check_rate_flag(cfg, *map(F.lit, cuts.get(key, nowhere))).isin(*CHECK_RATE_OUTLIERS)
        for key, cfg in settings["check_rate"].items()
    ]
    passed = [
        signals.matched_pair() & signals.pass_rate_flag(cfg, F.col("checks_completed"), F.col("pass_rate")).isin(*PASS_RATE_OUTLIERS)
        for cfg in settings["pass_rate"].values()
    ]
    marked = (
        stats.withColumn("check_rate", _marks(check))
        .withColumn("pass_rate", _marks(passed))
        .join(fail_marks, "user_id", "left")
        .join(issue_marks, "user_id", "left")
        .groupBy(*settings)
        .agg(F.count(F.lit(1)).alias("cashiers"))
    )
    marked = checkpoint_table(marked, "threshold-marks")
    pairs.unpersist()
    counters.unpersist()

    names = list(_KINDS)
    places = {signal: {key: i + 1 for i, key in enumerate(own)} for signal, own in settings.items()}
    rows = []
    for cfg in grid:
        keys = {signal: tuple(getattr(cfg, n) for n in own) for signal, own in SIGNAL_THRESHOLDS.items()}
        rows.append((*asdict(cfg).values(), *[places[s][k] for s, k in keys.items()], keys["check_rate"] in cuts))
    schema = ", ".join([f"{n} {_SQL_KINDS[_KINDS[n]]}" for n in names] + [f"at_{s} int" for s in settings] + ["scored boolean"])
    combinations = tx.sparkSession.createDataFrame(rows, schema)
    trips = {s: F.coalesce(F.substring(F.col(s), F.col(f"at_{s}"), F.lit(1)) == "1", F.lit(False)) for s in settings}
    any_trip = trips["check_rate"] | trips["pass_rate"] | trips["recent_fail"] | trips["category_check"]

    def count(condition: Column, name: str) -> Column:
        return F.coalesce(F.sum(F.when(condition, F.col("cashiers"))), F.lit(0)).cast("bigint").alias(name)

    # Both sides have a size that the thresholds bound: the grid, and the lists it can tell apart.
    return (
        combinations.join(F.broadcast(marked), F.col("scored"), "left")
        .groupBy(*names)
        .agg(
            *[count(condition, f"{signal}_flags") for signal, condition in trips.items()],
            count(any_trip, "any_flags"),
            count(F.lit(True), "total_users"),
        )
    )
