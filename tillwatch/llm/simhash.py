"""Near duplicates by SimHash: a binary trie self-join within a Hamming budget.

A text's fingerprint has each bit that is set in over half of the 64-bit hashes
of its word shingles. Texts link when their fingerprints differ in few bits; a
near-duplicate group is a connected component of these links.

Links are found on a trie of the distinct fingerprints, whose node pairs are
traversed together from the root: each pair carries the number of bits in which
its paths differ and is dropped as soon as that exceeds the budget. To spread the
trie over tasks, fingerprints are also stored with their bits in other orders.
Two fingerprints that differ in few bits agree on whole groups of bits, so in one
of these orders they share all leading bits, and only subtrees below such a
shared path need to be joined with themselves.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from itertools import combinations

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.memory import releasing
from tillwatch.operators.graph import connected_components
from tillwatch.sources.sinks import shared_folder

_WORD = re.compile(rb"[^\x20\x09-\x0D]+")
_HASH_SEED = 42
_SHARED_GROUPS = 3


def fingerprint(text: str | None, shingle_words: int) -> int:
    """SimHash of a text's word shingles (XXH64); 0 without words."""
    words = _WORD.findall((text or "").encode().lower())  # bytes.lower() changes A-Z only
    if not words:
        return 0
    shingles = map(b" ".join, zip(*(words[i:] for i in range(shingle_words)))) if len(words) > shingle_words else [b" ".join(words)]
    hashes = np.fromiter((xxhash.xxh64_intdigest(s, _HASH_SEED) for s in shingles), np.uint64)
    total = np.zeros(64, np.int64)
    for at in range(0, len(hashes), 65_536):
        total += np.unpackbits(hashes[at : at + 65_536].astype(">u8").view(np.uint8).reshape(-1, 8), axis=1).sum(0, dtype=np.int64)
    return int.from_bytes(np.packbits(total * 2 > len(hashes)).tobytes(), "big")


def _fingerprints(shingle_words: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = np.array([fingerprint(t.as_py(), shingle_words) for t in batch.column(2)], np.uint64)
            columns = [batch.column(0), batch.column(1), pa.array(found.view(np.int64))]
            yield pa.RecordBatch.from_arrays(columns, names=["doc_id", "text_hash", "fingerprint"])

    return run


def bit_orders(max_bits: int) -> tuple[list[np.ndarray], int]:
    """Orders of the 64 bits, and how many bits lead: any two values within ``max_bits`` share the lead in one.

    The bits are cut into ``max_bits`` + 3 groups. Two such values agree on at
    least three whole groups, so every choice of three groups leads one order.
    """
    groups = np.array_split(np.arange(64), max_bits + _SHARED_GROUPS)
    orders = []
    for lead in combinations(range(len(groups)), _SHARED_GROUPS):
        rest = [g for i, g in enumerate(groups) if i not in lead]
        orders.append(np.concatenate([*(groups[i] for i in lead), *rest]))
    return orders, min(sum(len(groups[i]) for i in lead) for lead in combinations(range(len(groups)), _SHARED_GROUPS))


def _reordered(values: np.ndarray, order: np.ndarray) -> np.ndarray:
    out = np.zeros_like(values)
    for place, bit in enumerate(order):
        out |= ((values >> np.uint64(63 - bit)) & np.uint64(1)) << np.uint64(63 - place)
    return out


def trie_links(values: np.ndarray, lead: int, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Index pairs of sorted distinct 64-bit ``values`` that share ``lead`` bits and differ in at most ``max_bits``.

    A trie node is a range of the sorted values; ``a`` and ``b`` hold the ranges
    of the node pairs at one depth.
    """
    paths = values >> np.uint64(64 - lead)
    starts = np.flatnonzero(np.append(True, paths[1:] != paths[:-1]))
    ends = np.append(starts[1:], len(values))
    wide = ends - starts > 1
    a0, a1 = starts[wide], ends[wide]
    b0, b1, spent = a0, a1, np.zeros(len(a0), np.int64)
    for depth in range(lead, 64):
        # Within each node, the values whose next bit is 0 come first.
        ones = np.append(0, np.cumsum((values >> np.uint64(63 - depth)) & np.uint64(1)).astype(np.int64))
        a_cut, b_cut = a1 - (ones[a1] - ones[a0]), b1 - (ones[b1] - ones[b0])
        same = a0 == b0
        children = [(a0, a_cut, b0, b_cut, spent), (a_cut, a1, b_cut, b1, spent), (a0, a_cut, b_cut, b1, spent + 1)]
        children.append(tuple(x[~same] for x in (a_cut, a1, b0, b_cut, spent + 1)))
        a0, a1, b0, b1, spent = (np.concatenate(x) for x in zip(*children))
        # A node paired with itself needs two values; any other pair needs one on each side.
        alive = (spent <= max_bits) & (a1 > a0) & (b1 > b0) & ((a0 != b0) | (a1 - a0 > 1))
        a0, a1, b0, b1, spent = (x[alive] for x in (a0, a1, b0, b1, spent))
    return a0, b0


def _spanning(a: np.ndarray, b: np.ndarray, n: int) -> np.ndarray:
    """For each of n values the smallest value that the links (a, b) connect it with."""
    labels = np.arange(n)
    while True:
        low = np.minimum(labels[a], labels[b])
        before = labels.copy()
        for side in (a, b):
            np.minimum.at(labels, labels[side], low)
            np.minimum.at(labels, side, low)
        labels = labels[labels]
        if (labels == before).all():
            return labels


def _links(lead: int, max_bits: int):
    """Sorted rows (order, path, placed, fingerprint) to links that connect what the trie join connects."""

    def join(batch: pa.RecordBatch | pa.Table) -> pa.RecordBatch:
        placed = batch.column("placed").to_numpy().view(np.uint64) ^ np.uint64(1 << 63)
        prints = batch.column("fingerprint").to_numpy()
        roots = _spanning(*trie_links(placed, lead, max_bits), len(placed))
        linked = np.flatnonzero(roots != np.arange(len(roots)))
        return pa.RecordBatch.from_arrays([pa.array(prints[linked]), pa.array(prints[roots[linked]])], names=["src", "dst"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting = None
        for batch in batches:
            # A subtree can go on in the next batch: hold back the last one.
            table = pa.Table.from_batches([batch]) if waiting is None else pa.concat_tables([waiting, pa.Table.from_batches([batch])])
            table = table.combine_chunks()
            order, path = table.column("order").to_numpy(), table.column("path").to_numpy()
            changes = np.flatnonzero((order[1:] != order[:-1]) | (path[1:] != path[:-1]))
            cut = int(changes[-1]) + 1 if len(changes) else 0
            waiting = table.slice(cut)
            yield from joined(table.slice(0, cut), order[:cut])
        if waiting is not None:
            yield from joined(waiting, waiting.column("order").to_numpy())

    def joined(table: pa.Table, order: np.ndarray) -> Iterator[pa.RecordBatch]:
        edges = np.append(np.flatnonzero(np.append(True, order[1:] != order[:-1])), len(order)) if len(order) else []
        for start, end in zip(edges[:-1], edges[1:]):
            yield join(table.slice(start, end - start).combine_chunks())

    return run


def _placements(orders: list[np.ndarray], lead: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            values = batch.column(0).to_numpy().view(np.uint64)
            for number, order in enumerate(orders):
                placed = _reordered(values, order)
                yield pa.RecordBatch.from_arrays(
                    [
                        pa.array(np.full(len(values), number, np.int32)),
                        pa.array((placed >> np.uint64(64 - lead)).astype(np.int64)),
                        pa.array((placed ^ np.uint64(1 << 63)).view(np.int64)),  # sorts like the unsigned value
                        batch.column(0),
                    ],
                    names=["order", "path", "placed", "fingerprint"],
                )

    return run


def near_duplicate_components(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """Per document: doc_id, fingerprint (16 hexadecimal digits), component_id and text_hash (XXH64 of its text).

    ``component_id`` is the smallest doc_id that can be reached over links of at
    most ``max_bits`` differing bits. Texts of fewer words than a shingle are one
    shingle. Texts that are NULL or hold no words have fingerprint zero and link
    like any other. Rows without doc_id take part; their component is named by
    the others, or NULL if there are none. An empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    prints = (
        docs.select("doc_id", F.xxhash64("text").alias("text_hash"), "text")
        .mapInArrow(releasing(_fingerprints(shingle_words)), f"doc_id {id_type}, text_hash bigint, fingerprint bigint")
        .checkpoint()
    )
    distinct = prints.groupBy("fingerprint").agg(F.min("doc_id").alias("_first")).checkpoint()
    orders, lead = bit_orders(max_bits)
    placed = distinct.select("fingerprint").mapInArrow(
        _placements(orders, lead), "order int, path bigint, placed bigint, fingerprint bigint"
    )
    links = (
        placed.repartition("order", "path")
        .sortWithinPartitions("order", "placed")
        .mapInArrow(releasing(_links(lead, max_bits)), "src bigint, dst bigint")
    )
    groups = connected_components(links).join(distinct, F.col("node") == F.col("fingerprint"))
    smallest = groups.groupBy("component").agg(F.min("_first").alias("component_id"))
    linked = groups.join(smallest, "component").select("fingerprint", "component_id")
    named = distinct.join(linked, "fingerprint", "left").select("fingerprint", F.coalesce("component_id", "_first").alias("component_id"))
    return prints.join(named, "fingerprint").select(
        "doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id", "text_hash"
    )


def one_per_component(docs: DataFrame, shingle_words: int = 3, max_bits: int = 2) -> DataFrame:
    """The documents of ``docs`` without near duplicates: the smallest doc_id of each component stays.

    A row is known by its doc_id and its text, so an id that two texts share takes
    away only the near duplicate. Rows without doc_id give way to those with one;
    a component of such rows alone stays as it is.
    """
    found = near_duplicate_components(docs, shingle_words, max_bits)
    smallest = F.col("doc_id").eqNullSafe(F.col("component_id"))
    dropped = found.where(~smallest).select(F.col("doc_id").alias("_id"), F.col("text_hash").alias("_hash"))
    return docs.join(dropped, F.col("doc_id").eqNullSafe(F.col("_id")) & (F.xxhash64("text") == F.col("_hash")), "left_anti")
