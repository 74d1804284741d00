"""Approximate nearest neighbours by inner product, from a forest of random-projection trees.

Trees are grown on a bounded sample: each node splits its vectors at the median
of their projections on a random direction. Every vector is then sent to its leaf
in every tree. A query walks all trees through one priority queue, which always
opens the node whose boundaries are nearest to the query, until it has visited a
given number of leaves; the vectors in these leaves are ranked by exact inner
product. That number is the least with which a bounded set of queries, compared with
all vectors, finds the wanted share of its true neighbours.

Equal vectors are indexed once, with as many of their ids as a result can hold,
so a vector shared by a third of the rows costs no more than any other.
"""

from __future__ import annotations

import heapq
import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.sinks import shared_folder

_FEWEST_LEAVES = 64  # in a tree, if there are enough vectors
_ROWS_PER_RESULT = 64  # passing on one result of a leaf takes about as long as comparing this many vectors


@dataclass
class Forest:
    """All trees' nodes in common arrays: a split has two children, a leaf has its own number as ``leaf``."""

    directions: np.ndarray
    cuts: np.ndarray
    children: np.ndarray
    leaf: np.ndarray
    roots: list[int]

    def leaves_of(self, vectors: np.ndarray) -> np.ndarray:
        """Leaf number of each vector in each tree."""
        out = np.empty((len(vectors), len(self.roots)), np.int64)
        for tree, root in enumerate(self.roots):
            node = np.full(len(vectors), root)
            while (inner := np.flatnonzero(self.leaf[node] < 0)).size:
                at = node[inner]
                right = np.einsum("ij,ij->i", vectors[inner], self.directions[at]) > self.cuts[at]
                node[inner] = self.children[at, right.astype(int)]
            out[:, tree] = self.leaf[node]
        return out

    def nearest_leaves(self, query: np.ndarray, count: int | None = None) -> list[int]:
        """The first ``count`` leaves that the shared priority queue reaches, or all in this order."""
        margins = self.directions @ query - self.cuts
        queue = [(0.0, root) for root in self.roots]
        found: list[int] = []
        while queue and (count is None or len(found) < count):
            distance, node = heapq.heappop(queue)
            while self.leaf[node] < 0:
                side = int(margins[node] > 0)
                heapq.heappush(queue, (max(distance, abs(margins[node])), int(self.children[node, 1 - side])))
                node = int(self.children[node, side])
            found.append(int(self.leaf[node]))
        return found


def grow_forest(sample: np.ndarray, trees: int, leaf_size: int, seed: int = 11) -> Forest:
    """Grow ``trees`` trees until no leaf holds more than ``leaf_size`` sample vectors."""
    rng = np.random.default_rng(seed)
    directions, cuts, children, leaf, roots = [], [], [], [], []
    leaves = 0

    def add() -> int:
        directions.append(np.zeros(sample.shape[1]))
        cuts.append(0.0)
        children.append([-1, -1])
        leaf.append(-1)
        return len(leaf) - 1

    for _ in range(trees):
        roots.append(add())
        waiting = [(roots[-1], np.arange(len(sample)))]
        while waiting:
            node, rows = waiting.pop()
            if len(rows) > leaf_size:
                pair = sample[rng.choice(rows, 2, replace=False)]
                direction = pair[0] - pair[1]
                direction /= max(np.linalg.norm(direction), 1e-12)
                places = sample[rows] @ direction
                cut = float(np.median(places))
                right = places > cut
                if right.any() and not right.all():
                    directions[node], cuts[node] = direction, cut
                    children[node] = [add(), add()]
                    waiting += [(children[node][0], rows[~right]), (children[node][1], rows[right])]
                    continue
            leaf[node] = leaves
            leaves += 1
    return Forest(np.array(directions), np.array(cuts), np.array(children), np.array(leaf), roots)


def _matrix(frame: pd.DataFrame) -> np.ndarray:
    return np.stack(frame["vector"].to_numpy()).astype(np.float64)


def _collected(df: DataFrame) -> tuple[np.ndarray, np.ndarray]:
    """Nodes and vectors of a bounded number of rows."""
    table = df.select("node", "vector").toArrow()
    if not table.num_rows:
        return np.empty(0, np.int64), np.empty((0, 0))
    vectors = pa.concat_arrays([c.flatten() for c in table["vector"].chunks])
    return table["node"].to_numpy(), vectors.to_numpy().astype(np.float64).reshape(table.num_rows, -1)


def _lifted(vectors: np.ndarray, longest: float, query: bool) -> np.ndarray:
    """Vectors with one more component, so that the largest inner product is the smallest angle."""
    extra = np.zeros(len(vectors)) if query else np.sqrt(np.maximum(longest**2 - (vectors**2).sum(1), 0))
    return np.column_stack([vectors, extra])


def _in_leaves(forest: Forest, longest: float, visits: int | None):
    """Rows (node, vector) to rows (leaf, node, vector): each tree's leaf, or the leaves that a query visits."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            if not len(frame):
                continue
            lifted = _lifted(_matrix(frame), longest, query=visits is not None)
            leaves = [forest.nearest_leaves(q, visits) for q in lifted] if visits else list(forest.leaves_of(lifted))
            yield frame.assign(leaf=leaves).explode("leaf")[["leaf", "node", "vector"]].astype({"leaf": "int64"})

    return run


def _ranked(k: int):
    """Best ``k`` vectors of one leaf's block for each query that visits it."""

    def run(queries: pd.DataFrame, rows: pd.DataFrame) -> pd.DataFrame:
        empty = pd.DataFrame({"query": [], "node": [], "score": []}).astype({"query": "int64", "node": "int64", "score": float})
        if not len(queries) or not len(rows):
            return empty
        rows = rows.sort_values("node")
        nodes, vectors = rows["node"].to_numpy(), _matrix(rows)
        found = []
        for at in range(0, len(queries), 1024):
            part = queries.iloc[at : at + 1024]
            scores = _matrix(part) @ vectors.T
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            found.append(
                pd.DataFrame(
                    {
                        "query": np.repeat(part["node"].to_numpy(), best.shape[1]),
                        "node": nodes[best].ravel(),
                        "score": np.take_along_axis(scores, best, 1).ravel(),
                    }
                )
            )
        return pd.concat(found)

    return run


def _task_best(asked: np.ndarray, queries: np.ndarray, k: int):
    """Best ``k`` other vectors of a task for each of a few queries."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        nodes, scores = np.empty((len(asked), 0), np.int64), np.empty((len(asked), 0))
        for frame in frames:
            if not len(frame):
                continue
            own = frame["node"].to_numpy()
            new = queries @ _matrix(frame).T
            new[asked[:, None] == own] = -np.inf
            nodes, scores = np.hstack([nodes, np.broadcast_to(own, new.shape)]), np.hstack([scores, new])
            best = np.argsort(-scores, axis=1, kind="stable")[:, :k]
            nodes, scores = np.take_along_axis(nodes, best, 1), np.take_along_axis(scores, best, 1)
        found = pd.DataFrame({"query": np.repeat(asked, nodes.shape[1]), "node": nodes.ravel(), "score": scores.ravel()})
        yield found[found["score"] > -np.inf]

    return run


def true_neighbours(nodes: DataFrame, queries: DataFrame, k: int, measured: int = 200) -> list[tuple[np.ndarray, np.ndarray]]:
    """Vectors of up to ``measured`` queries, each with those of its ``k`` nearest among all nodes."""
    asked, vectors = _collected(queries.orderBy(F.xxhash64("node"), "node").limit(measured))
    if not len(asked):
        return []
    best = nodes.mapInPandas(_task_best(asked, vectors, k), "query bigint, node bigint, score double")
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    best = best.withColumn("_place", place).where(F.col("_place") <= k).select("query", "node")
    near = best.groupBy("query").agg(F.collect_list("node").alias("nodes")).toPandas()  # k for each measured query
    found, near_vectors = _collected(nodes.join(F.broadcast(best.select("node").distinct()), "node"))
    row = {node: i for i, node in enumerate(found.tolist())}
    query = {node: i for i, node in enumerate(asked.tolist())}
    return [(vectors[query[q]], near_vectors[[row[n] for n in own]]) for q, own in zip(near["query"], near["nodes"])]


def visits_for_recall(forest: Forest, longest: float, truth: list[tuple[np.ndarray, np.ndarray]], recall: float) -> int:
    """The least number of leaves that queries must visit to find a share ``recall`` of their true neighbours."""
    needed = []
    for query, near in truth:
        order = forest.nearest_leaves(_lifted(query[None], longest, query=True)[0])
        visit = np.empty(len(order), np.int64)
        visit[order] = np.arange(1, len(order) + 1)
        needed += visit[forest.leaves_of(_lifted(near, longest, query=False))].min(1).tolist()
    return sorted(needed)[math.ceil(recall * len(needed)) - 1] if needed else 1


def cheapest_forest(
    sample: np.ndarray, count: int, longest: float, truth: list[tuple[np.ndarray, np.ndarray]], k: int, recall: float, trees: int, leaf_rows: int
) -> tuple[Forest, int]:
    """A forest for ``count`` vectors and its leaves to visit, with as many leaves as make a query cheapest.

    Smaller leaves spare clustered vectors most comparisons. Without clusters a query
    sees the same share of all vectors either way, and only pays for more visits.
    """
    lifted, best, leaves = _lifted(sample, longest, query=False), None, _FEWEST_LEAVES
    while best is None or min(count / leaves / leaf_rows, len(sample) / leaves / 8) >= 1:
        size = max(8, math.ceil(len(sample) / leaves), math.ceil(leaf_rows * len(sample) / count))
        forest = grow_forest(lifted, trees, size)
        visits = visits_for_recall(forest, longest, truth, recall)
        cost = visits * (count / leaves + _ROWS_PER_RESULT * k)
        if best is not None and cost >= best[0]:
            break
        best, leaves = (cost, forest, visits), 4 * leaves
    return best[1:]


def nearest_by_inner_product(
    vectors: DataFrame,
    is_query: Column,
    k: int = 20,
    trees: int = 4,
    recall: float = 0.95,
    leaf_rows: int = 256,
    max_sample: int = 50_000,
    block: int = 8192,
) -> DataFrame:
    """The ``k`` rows with the largest inner product for each query row: query_id, rank, vec_id and score.

    ``vectors`` has vec_id and embedding. Vectors that are NULL, empty, zero or
    hold NULL or non-finite components take no part, nor do those of another
    length than most. Ties go to the smaller vec_id; a row never finds itself.
    Fewer than ``k`` candidates give fewer rows, and none an empty result. Repeated
    rows count once; of different vectors with one vec_id, the greatest counts.

    ``recall`` is the share of true neighbours to find, from which the number of
    leaves that a query visits is measured. Vectors without any clusters make it see
    about half of the rows, clustered ones far fewer. Trees have as many leaves as
    make queries cheapest, each for at least ``leaf_rows`` vectors. ``max_sample``
    bounds the vectors that the trees are grown on, and with them the leaves: one for
    every 8 in each tree.
    """
    shared_folder(vectors.sparkSession)
    v = F.col("vector")
    usable = vectors.select("vec_id", F.col("embedding").alias("vector"), is_query.alias("_asks")).where(
        F.col("vec_id").isNotNull() & ~F.exists(v, lambda x: x.isNull() | F.isnan(x) | (F.abs(x) == float("inf"))) & F.exists(v, lambda x: x != 0)
    )
    common = usable.groupBy(F.size("vector").alias("n")).count().orderBy(F.desc("count"), "n").first()
    if common is None:
        return usable.select(F.col("vec_id").alias("query_id"), F.lit(0).alias("rank"), "vec_id", F.lit(0.0).alias("score"))
    usable = usable.where(F.size("vector") == common["n"])
    usable = usable.groupBy("vec_id").agg(F.max("vector").alias("vector"), F.max("_asks").alias("_asks")).checkpoint()

    # One node per distinct vector, named by its smallest id; k + 1 ids are enough for any result.
    same = Window.partitionBy("vector")
    copies = usable.withColumn("_copy", F.row_number().over(same.orderBy("vec_id"))).where(F.col("_copy") <= k + 1)
    copies = copies.withColumn("node", F.min("vec_id").over(same)).checkpoint()
    nodes = copies.where("_copy = 1").select("node", "vector")
    asking = usable.where("_asks").select("vec_id", "vector").join(nodes, "vector").select(F.col("vec_id").alias("query_id"), "node")
    queries = nodes.join(asking.select("node").distinct(), "node", "left_semi")

    _, sample = _collected(nodes.orderBy(F.xxhash64("node"), "node").limit(max_sample))
    longest = float(usable.agg(F.max(F.sqrt(F.aggregate(v, F.lit(0.0), lambda a, x: a + x.cast("double") * x)))).first()[0])
    count = nodes.count()
    truth = true_neighbours(nodes, queries, k)
    forest, visits = cheapest_forest(sample, count, longest, truth, k, recall, trees, leaf_rows)

    columns = f"leaf bigint, node bigint, vector {usable.schema['vector'].dataType.simpleString()}"
    placed = nodes.mapInPandas(_in_leaves(forest, longest, None), columns)
    visited = queries.mapInPandas(_in_leaves(forest, longest, visits), columns)
    # Large leaves, and leaves that many queries visit, are cut into blocks; the table of leaves is bounded by the sample.
    blocks = lambda df, name: df.groupBy("leaf").agg(F.ceil(F.count(F.lit(1)) / block).cast("int").alias(name))
    sizes = F.broadcast(blocks(placed, "_rows").join(blocks(visited, "_queries"), "leaf").checkpoint())
    own = lambda n: F.pmod(F.xxhash64("node"), F.col(n)).cast("int")
    every = lambda n: F.explode(F.sequence(F.lit(0), F.col(n) - 1))
    rows = placed.join(sizes, "leaf").withColumn("a", own("_rows")).withColumn("b", every("_queries")).select("leaf", "a", "b", "node", "vector")
    asks = visited.join(sizes, "leaf").withColumn("b", own("_queries")).withColumn("a", every("_rows")).select("leaf", "a", "b", "node", "vector")
    found = (
        asks.groupBy("leaf", "a", "b")
        .cogroup(rows.groupBy("leaf", "a", "b"))
        .applyInPandas(_ranked(k + 1), "query bigint, node bigint, score double")
    )
    near = found.groupBy("query", "node").agg(F.max("score").alias("score"))
    place = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "node"))
    near = near.withColumn("_place", place).where(F.col("_place") <= k + 1).drop("_place")

    ids = near.join(copies.select("node", "vec_id"), "node")
    rank = F.row_number().over(Window.partitionBy("query").orderBy(F.desc("score"), "vec_id"))
    ids = ids.withColumn("_place", rank).where(F.col("_place") <= k + 1)
    results = asking.join(ids.drop("node"), asking["node"] == ids["query"]).where(F.col("vec_id") != F.col("query_id"))
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return results.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")
