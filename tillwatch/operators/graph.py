"""Connected components, and groups of shops linked by shared cashiers.

Components are found by alternating star contractions: every node's larger
neighbours, then its smaller ones, are linked to the smallest node it knows. The
longest path shrinks by a constant factor each time, so chains of any length
need few rounds, and links only ever decrease. Each round is written to the
shared checkpoint folder, so a lost executor recomputes at most one round.

Shops are nodes; a cashier selling in several shops links them. Each cashier
contributes a star of edges from its smallest shop code to its other shops,
which preserves connectivity with fewer edges than all pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.sinks import shared_folder


def cashier_shop_edges(tx: DataFrame) -> DataFrame:
    """Edges (src, dst) from the smallest shop code of each cashier to its other shops."""
    pairs = (
        tx.where(F.col("store_number").isNotNull() & F.col("user_id").isNotNull())
        .select("user_id", "store_number")
        .distinct()
    )
    hub = pairs.groupBy("user_id").agg(F.min("store_number").alias("_hub"))
    star = pairs.join(hub, "user_id").where(F.col("store_number") != F.col("_hub"))
    return star.select(F.col("_hub").alias("src"), F.col("store_number").alias("dst")).distinct()


def connected_components(edges: DataFrame) -> DataFrame:
    """Rows (node, component): the smallest node that each linked node is connected with.

    ``edges`` has src and dst of one type, each edge in either direction;
    repeated edges, loops and edges with a NULL end are allowed and change
    nothing. Nodes without an edge to another node are not returned.
    """
    shared_folder(edges.sparkSession)  # makes sure a checkpoint folder is set
    state = lambda df: df.agg(F.count(F.lit(1)), F.sum(F.xxhash64("high", "low").cast("decimal(38,0)"))).first()
    links = (
        edges.where(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("high"), F.least("src", "dst").alias("low"))
        .distinct()
        .checkpoint()
    )
    before = state(links)
    while True:
        up = links.select(F.col("low").alias("node"), F.col("high").alias("other"))
        both = links.select(F.col("high").alias("node"), F.col("low").alias("other")).unionByName(up)
        smallest = both.groupBy("node").agg(F.least("node", F.min("other")).alias("low"))
        links = up.join(smallest, "node").select(F.col("other").alias("high"), "low").distinct()

        smallest = links.groupBy("high").agg(F.min("low").alias("_least"))
        moved = links.join(smallest, "high").where(F.col("low") != F.col("_least")).select(F.col("low").alias("high"), F.col("_least").alias("low"))
        links = moved.unionByName(smallest.select("high", F.col("_least").alias("low"))).distinct().checkpoint()
        after = state(links)
        if after == before:
            roots = links.select(F.col("low").alias("node"), F.col("low").alias("component")).distinct()
            return links.select(F.col("high").alias("node"), F.col("low").alias("component")).unionByName(roots)
        before = after


def shared_staff_shop_groups(tx: DataFrame) -> DataFrame:
    """Per shop code: its group (smallest code in the component) and the group's size."""
    nodes = tx.where(F.col("store_number").isNotNull()).select(F.col("store_number").alias("node")).distinct()
    groups = nodes.join(connected_components(cashier_shop_edges(tx)), "node", "left").withColumn(
        "group_id", F.coalesce("component", "node")
    )
    sizes = groups.groupBy("group_id").agg(F.count(F.lit(1)).cast("bigint").alias("group_size"))
    return groups.join(sizes, "group_id").select(F.col("node").alias("store_number"), "group_id", "group_size")
