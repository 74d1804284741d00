"""Pack documents into training sequences by joining all of them and cutting the result.

Read one after the other, the documents are one long run of tokens, which is cut at
every multiple of the sequence length. Two passes find the cuts without bringing the
run together anywhere:

1. Each task encodes its documents and notes where each starts among its own tokens.
   One row per task then holds the task's total, and running totals of these rows
   say where a task's tokens start in the whole run.
2. Each task cuts its documents where they cross the end of a sequence. A document
   that does so leaves one record on either side of the cut.

The tokens left after the last full sequence form a few sequences whose lengths are
powers of two, which need no padding.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.llm.encoders import ByteLevelEncoder
from tillwatch.sources.sinks import checkpoint_table

SEPARATOR_ID = 0
_ROWS_AT_ONCE = 500


@lru_cache(maxsize=1)
def _encoder(path: str) -> ByteLevelEncoder:
    """One encoder for all tasks of a Python worker."""
    return ByteLevelEncoder.from_file(path)


def _slices(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for at in range(0, batch.num_rows, _ROWS_AT_ONCE):
            yield batch.slice(at, _ROWS_AT_ONCE)


def _encoded(path: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder, task, start = _encoder(path), TaskContext.get().partitionId(), 0
        for batch in _slices(batches):
            ids = [np.append(encoder.encode(t or ""), SEPARATOR_ID).astype(encoder.id_type) for t in batch["text"].to_pylist()]
            lengths = np.array([len(i) for i in ids], np.int64)
            starts = start + np.cumsum(lengths) - lengths
            start += int(lengths.sum())
            columns = [
                batch["doc_id"],
                pa.array(np.full(len(ids), task, np.int32)),
                pa.array(starts),
                pa.array(lengths),
                pa.array([i.tobytes() for i in ids], pa.binary()),
            ]
            yield pa.RecordBatch.from_arrays(columns, ["doc_id", "task", "start_in_task", "doc_tokens", "ids"])

    return run


def sequence_ends(total: int, capacity: int) -> np.ndarray:
    """Where the sequences after the last full one end, for a run of ``total`` tokens; first, where they begin."""
    rest = total % capacity
    powers = [1 << b for b in reversed(range(rest.bit_length())) if rest >> b & 1]
    return total - rest + np.cumsum([0, *powers])


def _cut(capacity: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in _slices(batches):
            rows, pieces = [], []
            ends = sequence_ends(batch["total"][0].as_py(), capacity).tolist()
            full = ends[0]
            firsts, sizes = batch["first"].to_pylist(), batch["doc_tokens"].to_pylist()
            for row, (first, size, ids) in enumerate(zip(firsts, sizes, batch["ids"].to_pylist())):
                words = np.frombuffer(ids, f"<u{len(ids) // size}").astype("<u4")
                start = 0
                while start < size:
                    at = first + start
                    if at < full:
                        sequence, begin = divmod(at, capacity)[0], at - at % capacity
                        end = begin + capacity
                    else:
                        tail = int(np.searchsorted(ends, at, "right"))
                        sequence, begin, end = full // capacity + tail - 1, ends[tail - 1], ends[tail]
                    length = min(size - start, end - at)
                    rows.append(row)
                    pieces.append((start, length, zlib.crc32(words[start : start + length]), size, sequence, at - begin))
                    start += length
            columns = [batch["doc_id"].take(pa.array(rows, pa.int32())), *map(pa.array, np.array(pieces, np.int64).T)]
            yield pa.RecordBatch.from_arrays(
                columns, ["doc_id", "start", "length", "ids_crc32", "doc_tokens", "sequence_id", "offset"]
            )

    return run


def pack_joined(docs: DataFrame, tokenizer_file: str, capacity: int = 1024) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens without padding.

    A document is its token ids and a separator; strings of the vocabulary's special
    tokens in a text become these tokens. Returns one row per piece: doc_id, start
    (its document's ids before it), length, ids_crc32, doc_tokens, sequence_id and
    offset. All sequences but the last few are full, and the lengths of those are
    powers of two.

    NULL and empty texts are a lone separator. Repeated rows, and rows without a
    doc_id, are packed once each. An empty table gives an empty result, and columns
    besides doc_id and text are ignored. ``tokenizer_file``, a byte-level vocabulary
    of the ``tokenizers`` library, must be readable on every executor.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    encoded = docs.select("doc_id", "text").mapInArrow(
        _encoded(tokenizer_file), f"doc_id {id_type}, task int, start_in_task bigint, doc_tokens bigint, ids binary"
    )
    encoded = checkpoint_table(encoded, "encoded")
    # One row per task of the first pass, however many documents there are.
    totals = encoded.groupBy("task").agg(F.sum("doc_tokens").alias("tokens"))
    before = Window.orderBy("task").rowsBetween(Window.unboundedPreceding, -1)
    tasks = totals.select(
        "task",
        F.coalesce(F.sum("tokens").over(before), F.lit(0)).alias("before"),
        F.sum("tokens").over(Window.partitionBy()).alias("total"),
    )
    placed = encoded.join(F.broadcast(tasks), "task").select(
        "doc_id", "ids", "doc_tokens", (F.col("before") + F.col("start_in_task")).alias("first"), "total"
    )
    return placed.mapInArrow(
        _cut(capacity),
        f"doc_id {id_type}, start bigint, length bigint, ids_crc32 bigint, doc_tokens bigint, sequence_id bigint, offset bigint",
    )
