"""Exact duplicates by counting quotient filters and byte verification.

Two texts are equal when they are identical after lower-casing A-Z. Every
partition builds a counting quotient filter of its documents' 64-bit
fingerprints: the leading bits (the quotient) name a run, which holds the sorted
remainders and a counter for each. Filters merge without loss, run by run.
Fingerprints counted once belong to unique texts. All others are routed to a
comparison of the whole texts, so a shared fingerprint never removes a document.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from string import ascii_lowercase, ascii_uppercase

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.memory import releasing
from tillwatch.sources.sinks import shared_folder

QUOTIENT_BITS = 12


def _digests(with_text: bool):
    """Arrow batches of (doc_id, text) to fingerprint and text_sha256, with the compared text if asked for."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = [(t or "").encode().lower() for t in batch.column(1).to_pylist()]  # bytes.lower() changes A-Z only
            shas = [hashlib.sha256(t) for t in texts]
            prints = pa.array([int.from_bytes(s.digest()[:8], "big", signed=True) for s in shas], pa.int64())
            columns = {"doc_id": batch.column(0), "fingerprint": prints, "text_sha256": [s.hexdigest() for s in shas]}
            yield pa.RecordBatch.from_pydict(columns | ({"compared": texts} if with_text else {}))

    return run


def _runs(prints: np.ndarray, counts: np.ndarray) -> Iterator[pa.RecordBatch]:
    """A filter's runs, from unsigned fingerprints with counters, in any order and with repeats."""
    if not len(prints):
        return
    order = np.argsort(prints, kind="stable")
    prints, counts = prints[order], counts[order]
    starts = np.flatnonzero(np.append(True, prints[1:] != prints[:-1]))
    prints, counts = prints[starts], np.add.reduceat(counts, starts)
    rest = np.uint64(64 - QUOTIENT_BITS)
    quotients = (prints >> rest).astype(np.int32)
    remainders = (prints & ((np.uint64(1) << rest) - np.uint64(1))).astype(np.int64)
    first = np.flatnonzero(np.append(True, quotients[1:] != quotients[:-1]))
    offsets = pa.array(np.append(first, len(prints)), pa.int32())
    yield pa.RecordBatch.from_arrays(
        [
            pa.array(quotients[first]),
            pa.ListArray.from_arrays(offsets, pa.array(remainders)),
            pa.ListArray.from_arrays(offsets, pa.array(counts)),
        ],
        names=["quotient", "remainders", "counts"],
    )


def _build_filter(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    prints = [b.column(0).to_numpy(zero_copy_only=False).view(np.uint64) for b in batches]
    if prints:
        prints = np.concatenate(prints)
        yield from _runs(prints, np.ones(len(prints), np.int64))


def _merge_runs(table: pa.Table) -> pa.Table:
    """Merge the runs of one quotient; return its fingerprints counted more than once."""
    flat = lambda name: table.column(name).combine_chunks().flatten().to_numpy(zero_copy_only=False)
    quotient = table.column("quotient")[0].as_py() << (64 - QUOTIENT_BITS)
    remainders, counts = flat("remainders"), flat("counts")
    order = np.argsort(remainders, kind="stable")
    remainders, counts = remainders[order], counts[order]
    starts = np.flatnonzero(np.append(True, remainders[1:] != remainders[:-1]))
    repeated = np.add.reduceat(counts, starts) > 1
    prints = remainders[starts][repeated].astype(np.uint64) | np.uint64(quotient)
    return pa.table({"fingerprint": prints.view(np.int64)})


def repeated_fingerprints(prints: DataFrame) -> DataFrame:
    """Fingerprints held by two or more rows, from one filter per partition of ``prints``."""
    filters = prints.select("fingerprint").mapInArrow(
        _build_filter, "quotient int, remainders array<bigint>, counts array<bigint>"
    )
    return filters.groupBy("quotient").applyInArrow(_merge_runs, "fingerprint bigint")


def duplicate_groups(docs: DataFrame) -> DataFrame:
    """Per document: doc_id, keep_id, group_size, kept and text_sha256 of its group of equal texts.

    The row with the largest doc_id stays. A NULL text counts as empty, so all
    empty texts are one group. Rows that share the largest doc_id and the text
    are one document and are all marked as kept; a row without doc_id stays only
    if its whole group has none. An empty table gives an empty result.
    """
    shared_folder(docs.sparkSession)
    texts = docs.select("doc_id", "text")
    columns = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, fingerprint bigint, text_sha256 string"
    prints = texts.mapInArrow(releasing(_digests(False)), columns).checkpoint()
    repeated = repeated_fingerprints(prints)
    # Copies meet as one row per partition before any text is moved for the comparison.
    routed = texts.mapInArrow(releasing(_digests(True)), f"{columns}, compared binary").join(repeated, "fingerprint", "left_semi")
    groups = (
        routed.groupBy("text_sha256", "compared")
        .agg(F.max("doc_id").alias("_keep"), F.count(F.lit(1)).alias("_size"))
        .drop("compared")
    )
    keep = F.when(F.col("_size").isNull(), F.col("doc_id")).otherwise(F.col("_keep"))
    return prints.join(groups, "text_sha256", "left").select(
        "doc_id",
        keep.alias("keep_id"),
        F.coalesce("_size", F.lit(1)).alias("group_size"),
        F.col("doc_id").eqNullSafe(keep).alias("kept"),
        "text_sha256",
    )


def without_duplicates(docs: DataFrame) -> DataFrame:
    """One row of each group of equal texts, with its columns: one with the largest doc_id.

    A row is known by its doc_id and its text, so an id that two texts share never
    takes both away. Of rows that repeat both, one stays. Rows without doc_id give
    way to those with one.
    """
    sha = F.sha2(F.translate(F.coalesce("text", F.lit("")), ascii_uppercase, ascii_lowercase), 256)
    known_by = lambda text_sha256: F.concat_ws(":", text_sha256, F.col("doc_id").cast("string"))
    dropped = duplicate_groups(docs).where(~F.col("kept")).select(known_by(F.col("text_sha256")).alias("_known_by"))
    # The join has brought equal rows together, so the last step moves no text.
    kept = docs.withColumn("_known_by", known_by(sha)).join(dropped, "_known_by", "left_anti")
    return kept.dropDuplicates(["_known_by"]).select(*docs.columns)
