"""Weighted choice of cashiers for the next mystery-shopper round."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.operators.reports import top_k_per_group
from tillwatch.operators.signals import signals_tripped


def seeded_uniform(seed: int, *cols: str) -> F.Column:
    """A uniform draw in (0, 1) from a hash of the seed and the row's key.

    Unlike ``rand``, it does not depend on how rows are partitioned, so a
    recomputed task or a rerun with the same seed draws the same values.
    """
    h = F.xxhash64(F.lit(seed), *[F.col(c) for c in cols])
    top53 = F.shiftrightunsigned(h, 11).cast("double")
    return (top53 + F.lit(0.5)) / F.lit(float(2**53))


def test_purchase_target_sample(flags: DataFrame, per_shop: int = 3, seed: int = 17) -> DataFrame:
    """Up to ``per_shop`` cashiers per shop, drawn without replacement by weight.

    weight = 1 + signals tripped. Weighted sampling without replacement is done
    with exponential keys (Efraimidis-Spirakis): each row gets log(u) / weight
    and the largest keys of each shop are drawn, which selects rows exactly
    as successive weighted draws would.
    """
    population = flags.where(F.col("store_number").isNotNull()).select(
        "store_number", "user_id", (F.lit(1) + signals_tripped()).cast("bigint").alias("weight")
    )
    keyed = population.withColumn(
        "_key", F.log(seeded_uniform(seed, "store_number", "user_id")) / F.col("weight")
    )
    order = [F.col("_key").desc(), F.col("user_id").asc_nulls_last()]
    drawn = top_k_per_group(keyed, ["store_number"], order, per_shop, rank_name="_draw")
    return drawn.select("store_number", "user_id", "weight")
