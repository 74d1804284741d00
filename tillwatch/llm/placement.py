"""Running totals inside groups of any size, without one task per group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F


def running_start(
    df: DataFrame, key: str, size: str | Column, order: list[str], name: str, slices: int = 512, tie: tuple[str, ...] = ()
) -> DataFrame:
    """Add ``name``: the sum of ``size`` over the rows before this one in its ``key`` group.

    ``key`` must not be NULL. Rows are dealt into ``slices`` hash slices of each
    group; slice totals are summed first, so a window never holds more than one
    slice of a group (or one row per slice). ``order`` sorts the rows within a
    slice; rows equal in all of it are interchangeable, and ``tie`` can keep the
    order among them stable within a run.
    """
    rows = df.withColumn("_slice", F.pmod(F.xxhash64(*order), F.lit(slices)).cast("int"))
    rows = rows.withColumn("_size", size if isinstance(size, Column) else F.col(size))
    before = (Window.unboundedPreceding, -1)
    bases = (
        rows.groupBy(key, "_slice")
        .agg(F.sum("_size").alias("_total"))
        .select(
            key,
            "_slice",
            F.coalesce(F.sum("_total").over(Window.partitionBy(key).orderBy("_slice").rowsBetween(*before)), F.lit(0)).alias("_base"),
        )
    )
    inside = F.sum("_size").over(Window.partitionBy(key, "_slice").orderBy(*order, *tie).rowsBetween(*before))
    return (
        rows.withColumn("_inside", F.coalesce(inside, F.lit(0)))
        .join(bases, [key, "_slice"])
        .withColumn(name, (F.col("_base") + F.col("_inside")).cast("bigint"))
        .drop("_slice", "_size", "_inside", "_base")
    )
