"""Keeping the dated history of shop attributes in step with the shop list."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.functions.columns import pad_code

ATTRIBUTES = ["store_number", "shop_name", "region", "format"]


def _same(left: str, right: str) -> Column:
    """All attributes equal, NULL equal to NULL."""
    equal = [F.col(f"{left}.{c}").eqNullSafe(F.col(f"{right}.{c}")) for c in ATTRIBUTES]
    return equal[0] & equal[1] & equal[2] & equal[3]


def update_shop_history(history: DataFrame, shop_list: DataFrame, effective_date: dt.date) -> DataFrame:
    """The whole history after ``shop_list`` came into force on ``effective_date``.

    ``shop_list`` is typed, with padded codes. A version in force, one without
    ``valid_to``, that no listed shop equals ends the day before; a listed shop that
    equals no such version begins one. All other rows stay as they are, repeats
    included. Updating again with the same list and date changes nothing.
    """
    old = history.withColumn("store_number", pad_code("store_number")).select(*ATTRIBUTES, "valid_from", "valid_to").alias("old")
    listed = shop_list.select(*ATTRIBUTES).distinct().withColumn("listed", F.lit(True)).alias("new")
    in_force = F.col("old.valid_to").isNull()
    ends = F.when(in_force & F.col("listed").isNull(), F.lit(effective_date - dt.timedelta(days=1)))
    kept = old.join(listed, in_force & _same("old", "new"), "left").select(
        *[f"old.{c}" for c in ATTRIBUTES], "old.valid_from", F.coalesce(ends, F.col("old.valid_to")).alias("valid_to")
    )
    begun = listed.join(old.where(in_force), _same("old", "new"), "left_anti").select(
        *ATTRIBUTES, F.lit(effective_date).alias("valid_from"), F.lit(None).cast("date").alias("valid_to")
    )
    return kept.unionByName(begun)
