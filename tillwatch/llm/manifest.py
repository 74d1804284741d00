"""Merkle manifest of a document table: one digest for the whole table, a proof for each document.

The documents of a source are the leaves of a tree in which every 16 neighbouring
nodes become one; the sources' roots are the leaves of another such tree. Whoever
knows the last root can check a single document with the digests beside its way up.

A tree is cut into superblocks, subtrees of 4,096 neighbouring leaves. A first
exchange gives each superblock's digest, and these few digests form a tree of their
own. A second exchange brings the leaves of a superblock together with the outer nodes
that its leaves need, which are the same for all of them. Its task then reduces the
subtree, joins the proofs and folds every document up to the root at once. No task
ever holds more than one superblock, whatever share of the rows a source has.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.sinks import checkpoint_table

FAN_OUT = 16
_DIGEST_CHARS = 64
# A way up from a superblock: the digests left and right of it on each level, then the roots it leads to.
_WAY = "lefts array<string>, rights array<string>, subroot string, root string"


def _hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def fields_digest(fields: list[Column]) -> Column:
    """SHA-256 of the fields in order, each '-' for NULL, else its UTF-8 byte count, ':' and its value."""
    values = [f.cast("string") for f in fields]
    written = [F.coalesce(F.concat(F.octet_length(v).cast("string"), F.lit(":"), v), F.lit("-")) for v in values]
    return F.sha2(F.concat(*written), 256)


def _numbered(rows: DataFrame, order: list[str]) -> DataFrame:
    """Add ``index``, a row's place in its ``tree`` from 0 on, and ``size``, the tree's rows.

    Rows are sorted in ranges, so a tree with most of the rows spreads over many tasks.
    """
    rows = rows.repartitionByRange("tree", *order).sortWithinPartitions("tree", *order)
    rows = checkpoint_table(rows.withColumn("row", F.monotonically_increasing_id()), "sorted-nodes")
    rows = rows.withColumn("part", F.shiftright("row", 33))
    # A row for each tree in each range: at most one more than ranges and trees together.
    parts = rows.groupBy("tree", "part").agg(F.count(F.lit(1)).alias("rows"), F.min("row").alias("first"))
    before = Window.partitionBy("tree").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select(
        "tree",
        "part",
        (F.coalesce(F.sum("rows").over(before), F.lit(0)) - F.col("first")).alias("shift"),
        F.sum("rows").over(Window.partitionBy("tree")).alias("size"),
    )
    return rows.join(starts, ["tree", "part"]).withColumn("index", F.col("row") + F.col("shift")).drop("part", "row", "shift")


def _levels(digests: list[str], size: int, height: int) -> list[list[str]]:
    """All nodes of a superblock of a tree with ``size`` leaves, level by level up to its own digest."""
    levels = [digests]
    alone = size <= FAN_OUT**height
    while len(levels[-1]) > 1 if alone else len(levels) <= height:
        nodes = levels[-1]
        levels.append([_hash("".join(nodes[at : at + FAN_OUT])) for at in range(0, len(nodes), FAN_OUT)])
    return levels


def _beside(levels: list[list[str]]) -> Iterator[list[tuple[str, str]]]:
    """For each leaf of a superblock, the digests left and right of its way up, level by level."""
    runs = [["".join(nodes[at : at + FAN_OUT]) for at in range(0, len(nodes), FAN_OUT)] for nodes in levels[:-1]]
    for leaf in range(len(levels[0])):
        way, at = [], leaf
        for level in runs:
            at, place = divmod(at, FAN_OUT)
            start = place * _DIGEST_CHARS
            way.append((level[at][:start], level[at][start + _DIGEST_CHARS :]))
        yield way


def _reduced(height: int):
    def run(nodes: pd.DataFrame) -> pd.DataFrame:
        nodes = nodes.sort_values("index")
        tree, size, index = nodes["tree"].iloc[0], int(nodes["size"].iloc[0]), int(nodes["index"].iloc[0])
        span = FAN_OUT**height
        (digest,) = _levels(nodes["digest"].tolist(), size, height)[-1]
        return pd.DataFrame({"tree": [tree], "name": [tree], "index": [index // span], "size": [-(-size // span)], "digest": [digest]})

    return run


def _extended(height: int):
    def run(nodes: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        nodes, above = nodes.sort_values("index"), outer.iloc[0]
        ways = list(_beside(_levels(nodes["digest"].tolist(), int(nodes["size"].iloc[0]), height)))
        return pd.DataFrame(
            {
                "tree": nodes["name"].tolist(),
                "block": nodes["index"].tolist(),
                "digest": nodes["digest"].tolist(),
                "lefts": [[left for left, _ in way] + list(above["lefts"]) for way in ways],
                "rights": [[right for _, right in way] + list(above["rights"]) for way in ways],
                "subroot": above["subroot"],
                "root": above["root"],
            }
        )

    return run


def _checked(height: int):
    def run(leaves: pd.DataFrame, outer: pd.DataFrame) -> pd.DataFrame:
        leaves, above = leaves.sort_values("index"), outer.iloc[0]
        outer_way = list(zip(above["lefts"], above["rights"]))
        proofs, folded = [], []
        levels = _levels(leaves["digest"].tolist(), int(leaves["size"].iloc[0]), height)
        for node, way in zip(leaves["found"], _beside(levels)):
            way += outer_way
            proofs.append(_hash("".join(left + right for left, right in way)))
            for left, right in way:
                node = _hash(left + node + right)
            folded.append(node)
        out = leaves[["doc_id", "digest"]].assign(subroot=above["subroot"], root=above["root"])
        return out.assign(proof_sha256=proofs, folded_root=folded)

    return run


def _exchange(nodes: DataFrame, outer: DataFrame, finish: Callable, schema: str, height: int) -> DataFrame:
    """Bring every superblock of ``nodes`` together with its way up, and finish it there."""
    keyed = nodes.withColumn("block", F.floor(F.col("index") / FAN_OUT**height))
    return keyed.groupBy("tree", "block").cogroup(outer.groupBy("tree", "block")).applyInPandas(finish(height), schema)


def _ways(nodes: DataFrame, height: int, above_trees: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """The way up from each superblock of ``nodes``: one row per tree and block.

    ``above_trees`` gives the ways up from whole trees, whose digests it is given.
    """
    block = F.floor(F.col("index") / FAN_OUT**height)
    columns = "tree string, name string, index bigint, size bigint, digest string"
    reduced = nodes.select("tree", "index", "size", "digest").groupBy("tree", block).applyInPandas(_reduced(height), columns)
    blocks = checkpoint_table(reduced, "superblocks")
    if (blocks.agg(F.max("size")).first()[0] or 1) == 1:
        return above_trees(blocks)
    # Trees of many superblocks: the superblocks are the leaves of a tree that is handled alike.
    schema = f"tree string, block bigint, digest string, {_WAY}"
    return _exchange(blocks, _ways(blocks, height, above_trees), _extended, schema, height).drop("digest")


def _from_root(roots: DataFrame) -> DataFrame:
    nowhere = F.array().cast("array<string>")
    return roots.select(
        "tree", F.lit(0).cast("bigint").alias("block"), nowhere.alias("lefts"), nowhere.alias("rights"),
        F.lit(None).cast("string").alias("subroot"), F.col("digest").alias("root"),
    )


def _from_sources(height: int):
    def ways(subroots: DataFrame) -> DataFrame:
        """Ways up from the sources' trees, which are the leaves of one more tree, in order of their names."""
        leaves = _numbered(subroots.select(F.lit("").alias("tree"), F.col("tree").alias("name"), "digest"), ["name"])
        schema = f"tree string, block bigint, digest string, {_WAY}"
        found = _exchange(leaves, _ways(leaves, height, _from_root), _extended, schema, height)
        return found.select("tree", F.lit(0).cast("bigint").alias("block"), "lefts", "rights", F.col("digest").alias("subroot"), "root")

    return ways


def check_documents(docs: DataFrame, text_found: str = "text", height: int = 3) -> DataFrame:
    """Build the manifest of ``docs`` and check each document, with the text found now, against it.

    A leaf is the digest of doc_id, source, lang, n_chars and text. Column
    ``text_found`` holds the text as it is now; by default it is the text itself.
    Returns doc_id, leaf, subroot (of the document's source), root (of the table),
    proof_sha256 (of all digests beside the way up, joined), folded_root (what the text
    found leads to) and verified (whether that is the root). ``height`` is the number
    of levels in a superblock.

    NULL fields are leaves' fields like any other, and rows without a source form a
    source of their own, the first. Leaves ascend by doc_id (NULL first), then by
    digest; rows equal in both are interchangeable, and each has a place of its own.
    An empty table gives an empty result. Other columns are ignored.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    text, found = F.col("text"), F.col(text_found)
    fields = [F.col(c) for c in ("doc_id", "source", "lang", "n_chars")]
    digest = fields_digest([*fields, text])
    leaves = docs.select(
        # Sorts like the source in UTF-8, NULL first, and is never NULL.
        F.coalesce(F.concat(F.lit("="), F.col("source")), F.lit("")).alias("tree"),
        "doc_id",
        digest.alias("digest"),
        F.when(found.eqNullSafe(text), digest).otherwise(fields_digest([*fields, found])).alias("found"),
    )
    # Digests are written first, so that sorting them doesn't read the texts again.
    leaves = _numbered(checkpoint_table(leaves, "leaves"), ["doc_id", "digest"])
    # Ids pass through Python as text, which keeps NULL and large numbers exact.
    leaves = leaves.withColumn("doc_id", F.col("doc_id").cast("string"))
    schema = "doc_id string, digest string, subroot string, root string, proof_sha256 string, folded_root string"
    checked = _exchange(leaves, _ways(leaves, height, _from_sources(height)), _checked, schema, height)
    return checked.select(
        F.col("doc_id").cast(id_type).alias("doc_id"),
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        "proof_sha256",
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
