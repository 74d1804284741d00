"""Pack documents into as few fixed-length token sequences as possible.

Documents are tokenized and, only where they are longer than a sequence, cut.
Since pieces of one length are interchangeable, the packing problem is a table of
lengths and their counts, which has at most ``capacity`` rows for any corpus. It
is solved on that table: a dominance reduction fixes bins that some best packing
must contain, and the rest goes to the fullest bin that has room, longest pieces
first. The solution is a bounded list of runs ("the next n pieces of this length
go to these bins"), by which every task places its own pieces.
"""

from __future__ import annotations

import zlib
from bisect import bisect_left, bisect_right, insort
from collections import Counter
from collections.abc import Iterator
from functools import lru_cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.encoders import WordEndEncoder
from tillwatch.llm.memory import releasing
from tillwatch.llm.placement import running_start
from tillwatch.sources.sinks import shared_folder

SEPARATOR_ID = 1
_ROWS_AT_ONCE = 500


@lru_cache(maxsize=1)
def _encoder(path: str) -> WordEndEncoder:
    """One encoder for all tasks of a Python worker."""
    return WordEndEncoder(path)


def _pieces(tokenizer_file: str, capacity: int):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder = _encoder(tokenizer_file)
        for frame in (f[at : at + _ROWS_AT_ONCE] for f in frames for at in range(0, len(f), _ROWS_AT_ONCE)):
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                ids = np.append(encoder.encode(text or ""), SEPARATOR_ID).astype("<u4")
                for piece, start in enumerate(range(0, len(ids), capacity)):
                    part = ids[start : start + capacity]
                    rows.append((doc_id, piece, start, len(part), zlib.crc32(part)))
            yield pd.DataFrame(rows, columns=["doc_id", "piece", "start", "length", "ids_crc32"])

    return run


def _best_bin(x: int, lengths: list[int], left: dict[int, int], capacity: int) -> list[int] | None:
    """Lengths of a bin with a piece of ``x`` that some best packing must contain, if that can be told.

    ``lengths`` are those with pieces left, ascending.
    """
    room = capacity - x

    def longest(limit: int, *taken: int) -> int:
        """The longest piece up to ``limit`` that is not in ``taken``; 0 if there is none."""
        at = bisect_right(lengths, limit) - 1
        while at >= 0 and left[lengths[at]] <= taken.count(lengths[at]):
            at -= 1
        return lengths[at] if at >= 0 else 0

    y = longest(room, x)
    if not y:
        return [x]
    if y == room:
        return [x, y]
    shortest = []
    for n in lengths[:4]:
        shortest += [n] * min(3, left[n] - (n == x))
    if len(shortest) < 2 or sum(shortest[:2]) > room:
        return [x, y]
    if len(shortest) > 2 and sum(shortest[:3]) <= room:
        return None
    # At most two pieces fit beside x: look at each shorter one with the longest that fits beside it.
    pairs = [(n, longest(room - n, x, n)) for n in lengths[: bisect_right(lengths, room // 2)] if left[n] > (n == x)]
    pairs = [(n, other) for n, other in pairs if other >= n]
    if max(map(sum, pairs)) <= y:
        return [x, y]
    z = longest(room - y, x, y)
    return [x, y, z] if z and max(pairs)[0] <= z else None


def plan_bins(counts: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Pack ``counts[length]`` pieces of each length into bins of ``capacity``.

    Returns runs (length, first, per_bin, bin, offset): from the ``first`` piece
    of that length on, each bin from number ``bin`` takes ``per_bin`` of them, one
    after the other from ``offset``. A run ends where the next of its length begins.
    """
    left = {n: c for n, c in sorted(counts.items()) if c}
    used = dict.fromkeys(left, 0)
    runs: list[tuple[int, int, int, int, int]] = []
    bins = 0

    def place(length: int, per_bin: int, first_bin: int, offset: int, amount: int) -> None:
        runs.append((length, used[length], per_bin, first_bin, offset))
        used[length] += amount
        left[length] -= amount

    # Dominance: for each length x, longest first, take the longest y that fits beside it, and the longest z
    # beside both. A bin that holds x is best if no other bin with x could do more with its place:
    # {x} if nothing fits; {x, y} if y fills it, or no two pieces fit beside x; where two fit but not three,
    # {x, y} if y is as long as any two that fit, and {x, y, z} if no two that fit are both longer than z. Any
    # other bin with x could exchange its other pieces for these. What a fixed bin holds leaves the
    # instance, which may settle lengths that were open, so all are tried again until none can be settled.
    lengths, settled = sorted(left), True
    while settled:
        settled = False
        for x in reversed(lengths):
            while left[x] and (found := _best_bin(x, lengths, left, capacity)):
                pieces, settled = Counter(found), True
                amount = min(left[n] // k for n, k in pieces.items())
                offset = 0
                for n, k in pieces.items():
                    place(n, k, bins, offset, amount * k)
                    offset += n * k
                bins += amount
                if any(not left[n] for n in pieces):
                    lengths = [n for n in lengths if left[n]]

    # Best fit, longest first, on groups of bins with equal room: (room, first bin, number of bins).
    groups: list[tuple[int, int, int]] = []
    for x in reversed(lengths):
        while left[x]:
            at = bisect_left(groups, (x, -1, -1))
            if at == len(groups):
                per_bin = capacity // x
                amount = -(-left[x] // per_bin)
                groups.append((capacity, bins, amount))
                bins += amount
                continue
            room, first, number = groups.pop(at)
            per_bin = room // x
            full = min(number, left[x] // per_bin)
            if full:
                place(x, per_bin, first, capacity - room, full * per_bin)
                insort(groups, (room - per_bin * x, first, full))
            if full < number and left[x]:
                rest = left[x]
                place(x, rest, first + full, capacity - room, rest)
                insort(groups, (room - rest * x, first + full, 1))
                full += 1
            if full < number:
                insort(groups, (room, first + full, number - full))
    return runs


def _placed(runs: list[tuple[int, int, int, int, int]]):
    plan = np.array(sorted(runs), np.int64).reshape(-1, 5)
    keys = plan[:, 0] << 48 | plan[:, 1]

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            length, rank = frame["length"].to_numpy(np.int64), frame.pop("_rank").to_numpy(np.int64)
            _, first, per_bin, first_bin, offset = plan[np.searchsorted(keys, length << 48 | rank, "right") - 1].T
            yield frame.assign(
                sequence_id=first_bin + (rank - first) // per_bin, offset=offset + (rank - first) % per_bin * length
            )

    return run


def pack_documents(docs: DataFrame, tokenizer_file: str, capacity: int = 4096) -> DataFrame:
    """Place every document's tokens in sequences of at most ``capacity`` tokens.

    A document is its token ids and a separator. Returns one row per piece:
    doc_id, piece, start, length, ids_crc32, sequence_id and offset. NULL and
    empty texts are a lone separator. Repeated rows are packed once each. An
    empty table gives an empty result. ``tokenizer_file`` must be readable on
    every executor; its tokens must ignore case and mark where words end.
    """
    shared_folder(docs.sparkSession)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    columns = f"doc_id {id_type}, piece int, start bigint, length bigint, ids_crc32 bigint"
    pieces = docs.select("doc_id", "text").mapInPandas(releasing(_pieces(tokenizer_file, capacity)), columns).checkpoint()
    counts = {r["length"]: r["count"] for r in pieces.groupBy("length").count().collect()}  # at most `capacity` rows
    order = ["doc_id", "piece", "ids_crc32"]
    ranked = running_start(pieces, "length", F.lit(1), order, "_rank", slices=128)
    return ranked.select(*pieces.columns, "_rank").mapInPandas(
        _placed(plan_bins(counts, capacity)), f"{columns}, sequence_id bigint, offset bigint"
    )
