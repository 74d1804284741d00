"""Exact ranks and percentiles of values in [0, 1], computed across the cluster.

Spark's ``percentile`` aggregate is exact but merges every distinct value in a
single task, and a window without PARTITION BY sorts the whole input in one
task. Neither holds up when the population grows with the data. These helpers
rank values in two levels instead:

1. Values are counted per distinct value (partial aggregation absorbs a value
   shared by a third of the rows) and the distinct values are put in one of
   ``buckets`` equal-width buckets of [0, 1].
2. A running total over the bucket totals (at most ``buckets`` rows, a proven
   bound) gives each bucket's offset; a window partitioned by bucket gives each
   distinct value's offset inside its bucket.

The result has one row per distinct value with the number of population values
strictly below it, from which exact percentiles and percent ranks follow.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

DEFAULT_BUCKETS = 4096


def _bucket(value: F.Column, buckets: int) -> F.Column:
    b = F.floor(value * F.lit(float(buckets))).cast("int")
    return F.least(F.greatest(b, F.lit(0)), F.lit(buckets - 1))


def value_ranks(df: DataFrame, value: str, keys: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct values with their multiplicity and rank, per group of ``keys``.

    ``df`` holds one row per population member; NULL values are ignored.
    Returns ``keys..., value, cnt, below, n`` where ``below`` counts the
    group's values strictly smaller than ``value`` and ``n`` is the group's
    population size.
    """
    keys = list(keys)
    counts = (
        df.where(F.col(value).isNotNull())
        .groupBy(*keys, value)
        .agg(F.count(F.lit(1)).alias("cnt"))
        .withColumn("_bucket", _bucket(F.col(value), buckets))
    )
    bucket_totals = counts.groupBy(*keys, "_bucket").agg(F.sum("cnt").alias("_bucket_cnt"))
    # At most `buckets` rows per group, so the running total is cheap; with
    # group keys the window is partitioned by them.
    order = Window.partitionBy(*keys).orderBy("_bucket") if keys else Window.orderBy("_bucket")
    bucket_offsets = bucket_totals.select(
        *keys,
        "_bucket",
        (F.sum("_bucket_cnt").over(order.rowsBetween(Window.unboundedPreceding, -1))).alias("_bucket_below"),
        F.sum("_bucket_cnt").over(Window.partitionBy(*keys) if keys else Window.partitionBy()).alias("n"),
    ).fillna(0, subset=["_bucket_below"])
    inside = Window.partitionBy(*keys, "_bucket").orderBy(value).rowsBetween(Window.unboundedPreceding, -1)
    ranked = counts.withColumn("_inside_below", F.coalesce(F.sum("cnt").over(inside), F.lit(0)))
    return ranked.join(F.broadcast(bucket_offsets), [*keys, "_bucket"]).select(
        *keys,
        value,
        "cnt",
        (F.col("_bucket_below") + F.col("_inside_below")).cast("bigint").alias("below"),
        F.col("n").cast("bigint").alias("n"),
    )


def exact_percentiles(
    df: DataFrame,
    value: str,
    quantiles: Sequence[float],
    names: Sequence[str],
    keys: Sequence[str] = (),
    buckets: int = DEFAULT_BUCKETS,
) -> DataFrame:
    """Continuous percentiles, linearly interpolated, like ``percentile_cont``.

    With the n values sorted ascending, quantile q sits at position q*(n-1)
    (0-based); between neighbours lo and hi the result is lo + (hi - lo) * d.
    One row per group that has at least one non-NULL value, with one column per
    name.
    """
    ranks = value_ranks(df, value, keys, buckets)
    picks = []
    for q in quantiles:
        pos = F.lit(float(q)) * (F.col("n") - 1).cast("double")
        picks.append((pos, F.floor(pos).cast("bigint"), F.ceil(pos).cast("bigint")))

    def holds(idx: F.Column) -> F.Column:
        return (F.col("below") <= idx) & (idx < F.col("below") + F.col("cnt"))

    wanted = None
    for _, lo, hi in picks:
        cond = holds(lo) | holds(hi)
        wanted = cond if wanted is None else (wanted | cond)
    # Only the rows holding the wanted positions survive: at most 2 per quantile.
    hits = ranks.where(wanted)
    aggs = []
    for (pos, lo, hi), name in zip(picks, names):
        lo_v = F.max(F.when(holds(lo), F.col(value)))
        hi_v = F.max(F.when(holds(hi), F.col(value)))
        frac = F.first(pos - F.floor(pos))
        aggs.append((lo_v + (hi_v - lo_v) * frac).alias(name))
    return hits.groupBy(*keys).agg(*aggs)


def percent_ranks(df: DataFrame, value: str, keys: Sequence[str] = (), buckets: int = DEFAULT_BUCKETS) -> DataFrame:
    """Distinct values with percent_rank = (values strictly below) / (n - 1); 0 when n = 1."""
    ranks = value_ranks(df, value, keys, buckets)
    return ranks.select(
        *keys,
        value,
        F.when(F.col("n") > 1, F.col("below").cast("double") / (F.col("n") - 1).cast("double"))
        .otherwise(F.lit(0.0))
        .alias("percent_rank"),
    )
