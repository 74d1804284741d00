"""Repeated passages across documents, by a distributed merge sort of suffixes.

Every position with ``length`` bytes after it is a suffix, compared by these bytes.
Most suffixes occur once, and most others lie inside long passages that repeat
unchanged. Both are settled before the sort. A suffix has an anchor: of the shorter
strings in it, the one with the smallest hash. Neighbouring suffixes with one anchor
form a segment. Equal suffixes have equal anchors, so

* a segment whose whole text occurs earlier is repeated as a whole, and
* a segment whose anchor occurs in no other segment's text has no repeated suffix.

What remains, mostly the edges of repeated passages, is sorted. Tasks sort their
suffixes into runs and front-code them: each is stored as the length of the prefix it
shares with the one before, and the bytes that follow. A loser tree merges all runs of
a bucket. It keeps with every waiting suffix how many bytes it shares with the last
one that left the tree. Mostly these numbers alone decide a match; bytes are compared
only from there on, so no known prefix is read twice. Equal suffixes leave the tree one
after the other, and all but the earliest start a repeated passage.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tillwatch.sources.sinks import shared_folder

_BATCH_BYTES = 32 << 20
_BLOCK = 1 << 20
_RUN_SUFFIXES = 200_000
_NO_ID = np.iinfo(np.int64).max
_PLACE = {"doc": np.int64, "text": np.int64, "start": np.int32}
_SEGMENT = _PLACE | {"more": np.int32, "ahead": np.int32, "anchor": np.uint64, "print": np.uint64}
_MARK = "doc bigint, text bigint, start int, more int, ahead int, anchor bigint"


def _packed(columns: dict[str, np.ndarray]) -> bytes:
    return pa.compress(b"".join(c.tobytes() for c in columns.values()), "zstd", asbytes=True)


def _unpacked(data: bytes, rows: int, types: dict[str, type]) -> dict[str, np.ndarray]:
    """Columns of ``rows`` values that ``_packed`` wrote in the order of ``types``."""
    widths = [rows * np.dtype(t).itemsize for t in types.values()]
    plain = pa.decompress(data, sum(widths), "zstd", asbytes=True)
    starts = np.cumsum([0, *widths])
    return {name: np.frombuffer(plain, t, rows, int(at)) for (name, t), at in zip(types.items(), starts)}


def anchors(data: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """For each suffix of ``length`` bytes: the smallest hash of the shorter strings in it, and where that first occurs."""
    short = max(1, length // 2)
    hashes, width = data.astype(np.uint64) + np.uint64(1), 1
    while width < short:
        step = min(width, short - width)
        left, right = hashes[:-step], hashes[step:]
        hashes = (left ^ left >> np.uint64(29)) * np.uint64(0x9E3779B97F4A7C15) + right * np.uint64(0xC2B2AE3D27D4EB4F)
        width += step
    hashes ^= hashes >> np.uint64(32)
    places, width, choices = np.arange(len(hashes), dtype=np.int32), 1, length - short + 1
    while width < choices:
        step = min(width, choices - width)
        places = np.where(hashes[step:] < hashes[:-step], places[step:], places[:-step])
        hashes = np.minimum(hashes[step:], hashes[:-step])
        width += step
    return hashes, places


def _changes(*columns: np.ndarray) -> np.ndarray:
    """Whether each row differs from the one before in any column."""
    out = np.ones(len(columns[0]), bool)
    if len(out):
        out[1:] = np.logical_or.reduce([c[1:] != c[:-1] for c in columns])
    return out


def _segments(buckets: int, length: int):
    """Documents (doc, text_hash, text) to packed segments, each in the bucket of its anchor."""

    def cut(docs: list[tuple[int, int, bytes]]) -> Iterator[pa.RecordBatch]:
        parts = []
        for doc, text_hash, text in sorted(set(docs)):
            for at in range(0, len(text) - length + 1, _BLOCK):
                part = text[at : at + _BLOCK + length - 1]
                values, places = anchors(np.frombuffer(part, np.uint8), length)
                first = np.flatnonzero(_changes(places))
                last = np.append(first[1:], len(places)) - 1
                prints = [xxhash.xxh3_64_intdigest(part[a : b + length]) for a, b in zip(first.tolist(), last.tolist())]
                own = np.full(len(first), doc), np.full(len(first), text_hash), first + at
                parts.append((*own, last - first, places[first] - first, values[first], np.array(prints, np.uint64)))
        if not parts:
            return
        rows = {name: np.concatenate(c).astype(t) for (name, t), c in zip(_SEGMENT.items(), zip(*parts))}
        # Of segments with equal text only the first leaves as such: a passage in very many documents is no hot key.
        order = np.lexsort((rows["print"], rows["anchor"]))
        again = np.zeros(len(order), bool)
        again[order] = ~_changes(rows["anchor"][order], rows["print"][order])
        known = _joined({k: rows[k][again] for k in (*_PLACE, "more")})
        if len(known["doc"]):
            yield piece(int(rows["print"][0] % np.uint64(buckets)), True, known)
        rows = {k: c[~again] for k, c in rows.items()}
        bucket = (rows["anchor"] % np.uint64(buckets)).astype(np.int32)
        order = np.argsort(bucket, kind="stable")
        edges = np.append(np.flatnonzero(_changes(bucket[order])), len(order))
        for low, high in zip(edges[:-1], edges[1:]):
            yield piece(int(bucket[order[low]]), False, {k: c[order[low:high]] for k, c in rows.items()})

    def piece(bucket: int, known: bool, rows: dict[str, np.ndarray]) -> pa.RecordBatch:
        columns = {"bucket": pa.array([bucket], pa.int32()), "known": [known], "n": pa.array([len(rows["doc"])], pa.int32())}
        return pa.RecordBatch.from_pydict(columns | {"packed": [_packed(rows)]})

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        docs, held = [], 0
        for batch in batches:
            for doc, text_hash, text in zip(*(c.to_pylist() for c in batch.columns)):
                docs.append((doc, text_hash, (text or "").encode()))
                held += len(docs[-1][2])
                if held >= _BATCH_BYTES:
                    yield from cut(docs)
                    docs, held = [], 0
        yield from cut(docs)

    return run


def _joined(rows: dict[str, np.ndarray]) -> dict[str, np.ndarray]:
    """Ranges of positions (from ``start``, and ``more`` after it) with those that follow each other made one."""
    order = np.lexsort((rows["start"], rows["text"], rows["doc"]))
    doc, text, start, more = (rows[k][order] for k in (*_PLACE, "more"))
    new = _changes(doc, text)
    new[1:] |= start[1:] != start[:-1] + more[:-1] + 1
    first = np.flatnonzero(new)
    last = np.append(first[1:], len(doc))[: len(first)] - 1
    return {"doc": doc[first], "text": text[first], "start": start[first], "more": start[last] + more[last] - start[first]}


def _marked(table: pa.Table) -> pa.Table:
    """All segments of a bucket to those that repeat as a whole (without anchor) and those to be sorted (with it)."""
    pieces = list(zip(*(table.column(c).to_pylist() for c in ("known", "n", "packed"))))
    ranges = _PLACE | {"more": np.int32}
    known = [_unpacked(data, n, ranges) for is_known, n, data in pieces if is_known]
    found = [_unpacked(data, n, _SEGMENT) for is_known, n, data in pieces if not is_known]
    sort = {k: np.zeros(0, t) for k, t in _SEGMENT.items()}
    if found:
        rows = {k: np.concatenate([f[k] for f in found]) for k in _SEGMENT}
        order = np.lexsort([rows[k] for k in ("start", "text", "doc", "print", "anchor")])
        rows = {k: c[order] for k, c in rows.items()}
        # A row that comes twice is one document, not a repeat of itself.
        once = _changes(*(rows[k] for k in ("anchor", "print", *_PLACE)))
        rows = {k: c[once] for k, c in rows.items()}
        first = _changes(rows["anchor"], rows["print"])
        known.append({k: rows[k][~first] for k in ranges})
        rows = {k: c[first] for k, c in rows.items()}
        alone = _changes(rows["anchor"])
        alone &= np.append(alone[1:], True)
        sort = {k: c[~alone] for k, c in rows.items()}
    known = _joined({k: np.concatenate([f[k] for f in known]) for k in ranges})
    columns = {k: np.concatenate([known[k], sort[k]]) for k in ranges}
    none = pa.nulls(len(known["doc"]))
    ahead = pa.chunked_array([none.cast(pa.int32()), pa.array(sort["ahead"])])
    return pa.table(columns | {"ahead": ahead, "anchor": pa.chunked_array([none.cast(pa.int64()), pa.array(sort["anchor"].view(np.int64))])})


def sorted_suffixes(suffixes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Order of the rows of a byte matrix, and whether each equals the one before in that order."""
    order = np.argsort(np.ascontiguousarray(suffixes).view(f"S{suffixes.shape[1]}").ravel(), kind="stable")
    again = np.zeros(len(order), bool)
    again[1:] = (suffixes[order[1:]] == suffixes[order[:-1]]).all(1)
    return order, again


def front_coded(suffixes: np.ndarray) -> tuple[bytes, bytes]:
    """Lengths of the prefixes that sorted rows share with the row before, and all bytes after these prefixes."""
    shared = np.zeros(len(suffixes), np.uint16)
    shared[1:] = np.minimum.accumulate(suffixes[1:] == suffixes[:-1], axis=1).sum(1)
    return shared.tobytes(), suffixes[np.arange(suffixes.shape[1]) >= shared[:, None]].tobytes()


def _runs(buckets: int, length: int):
    """Documents (doc_id, doc, text_hash, text, marks) to front-coded sorted runs of their marked suffixes, cut into buckets."""

    def sort(held: list[tuple[np.ndarray, ...]]) -> Iterator[pa.RecordBatch]:
        suffixes, bucket, *place = (np.concatenate(c) for c in zip(*held))
        order = np.lexsort(place[::-1])  # by place, so that the first of equal suffixes is the earliest
        order = order[_changes(*(c[order] for c in place))]  # rows that come twice are one document
        by_text, again = sorted_suffixes(suffixes[order])
        order = order[by_text]
        split = np.lexsort((again, bucket[order]))
        order, again = order[split], again[split]
        edges = np.append(np.flatnonzero(_changes(bucket[order], again)), len(order))
        for low, high in zip(edges[:-1], edges[1:]):
            rows = order[low:high]
            shared, tails = (b"", b"") if again[low] else front_coded(suffixes[rows])
            columns = {
                "bucket": pa.array([bucket[rows[0]]], pa.int32()),
                "n": pa.array([len(rows)], pa.int32()),
                "places": [_packed({k: c[rows].astype(t) for (k, t), c in zip(_PLACE.items(), place)})],
                "shared": [shared],
                "size": pa.array([len(tails)], pa.int32()),
                "tails": [pa.compress(tails, "zstd", asbytes=True)],
            }
            yield pa.RecordBatch.from_pydict(columns)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, count = [], 0
        for batch in batches:
            for row in range(batch.num_rows):
                marks = [m for m in batch.column(4)[row].as_py() or [] if m["anchor"] is not None]
                if not marks:
                    continue
                doc, text_hash = batch.column(1)[row].as_py(), batch.column(2)[row].as_py()
                data = np.frombuffer(batch.column(3)[row].as_py().encode(), np.uint8)
                start, more, ahead = (np.array([m[k] for m in marks]) for k in ("start", "more", "ahead"))
                anchor = np.array([m["anchor"] for m in marks], np.int64).view(np.uint64)
                which = np.repeat(np.arange(len(marks)), more + 1)
                offset = np.arange(len(which)) - np.repeat(np.cumsum(more + 1) - more - 1, more + 1)
                # Equal suffixes have their anchor at the same distance, which spreads frequent anchors.
                spread = ((ahead[which] - offset) // 16).astype(np.uint64) * np.uint64(0x9E3779B97F4A7C15)
                bucket = (((anchor[which] ^ spread) >> np.uint64(7)) % np.uint64(buckets)).astype(np.int32)
                at = start[which] + offset
                for low in range(0, len(at), _RUN_SUFFIXES):
                    part = at[low : low + _RUN_SUFFIXES]
                    suffixes = np.lib.stride_tricks.sliding_window_view(data, length)[part]
                    held.append((suffixes, bucket[low : low + len(part)], np.full(len(part), doc), np.full(len(part), text_hash), part))
                    count += len(part)
                    if count >= _RUN_SUFFIXES:
                        yield from sort(held)
                        held, count = [], 0
        if held:
            yield from sort(held)

    return run


def merge_runs(runs: list[tuple[bytes, bytes]], length: int) -> Iterator[tuple[int, int, bool]]:
    """Merge front-coded runs: yields (run, place in the run, equal to the one before) in sorted order."""

    def read(shared: bytes, tails: bytes) -> Iterator[tuple[int, bytes]]:
        at, text = 0, b""
        for known in np.frombuffer(shared, np.uint16).tolist():
            text = text[:known] + tails[at : at + length - known]
            at += length - known
            yield known, text
        while True:
            yield -1, b""  # an ended run shares less than nothing, so it loses every match

    size = 1
    while size < len(runs):
        size *= 2
    readers = [read(*run) for run in [*runs, *[(b"", b"")] * (size - len(runs))]]
    known, text = map(list, zip(*map(next, readers)))
    taken = [0] * size

    def loser(a: int, b: int) -> tuple[int, int]:
        """Winner and loser of a match. Both know how much they share with the last suffix that left."""
        if known[a] != known[b]:
            return (a, b) if known[a] > known[b] else (b, a)
        at = known[a]
        if at < 0 or at == length:
            return a, b
        x, y = text[a][at:], text[b][at:]
        if x > y:
            a, b = b, a
        differing = (int.from_bytes(x, "big") ^ int.from_bytes(y, "big")).bit_length()
        known[b] = length - (differing + 7) // 8  # the loser now waits for the winner to leave
        return a, b

    losers, winners = [0] * size, [*[0] * size, *range(size)]
    for node in range(size - 1, 0, -1):
        winners[node], losers[node] = loser(winners[2 * node], winners[2 * node + 1])
    top = winners[1]
    while known[top] >= 0:
        yield top, taken[top], known[top] == length
        taken[top] += 1
        known[top], text[top] = next(readers[top])
        node = (size + top) // 2
        while node:
            top, losers[node] = loser(top, losers[node])
            node //= 2


def _merged(length: int):
    """All runs of one bucket to the ranges of positions whose suffix also starts earlier."""

    def run(table: pa.Table) -> pa.Table:
        pieces = table.to_pylist()
        places = [_unpacked(p["places"], p["n"], _PLACE) for p in pieces]
        found = [p for p, piece in zip(places, pieces) if not piece["size"]]
        places = [p for p, piece in zip(places, pieces) if piece["size"]]
        runs = [(p["shared"], pa.decompress(p["tails"], p["size"], "zstd", asbytes=True)) for p in pieces if p["size"]]
        place = lambda run, at: tuple(int(c[at]) for c in places[run].values())
        repeated, earliest, before = [], None, None
        for run, at, same in merge_runs(runs, length) if runs else ():
            if same:
                here, earliest = place(run, at), earliest or place(*before)
                if here != earliest:
                    repeated.append(max(here, earliest))
                    earliest = min(here, earliest)
            else:
                earliest, before = None, (run, at)
        if repeated:
            found.append(dict(zip(_PLACE, np.array(repeated, np.int64).T)))
        rows = {k: np.concatenate([np.zeros(0, t), *(f[k] for f in found)]).astype(t) for k, t in _PLACE.items()}
        return pa.table(_joined(rows | {"more": np.zeros(len(rows["doc"]), np.int32)}))

    return run


def _cleaned(length: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for text, *ranges in zip(*(c.to_pylist() for c in batch.columns[1:])):
                data = (text or "").encode()
                change = np.zeros(len(data) + 1, np.int64)
                for span in chain.from_iterable(r or [] for r in ranges):
                    if span.get("anchor") is None:
                        change[span["start"]] += 1
                        change[span["start"] + span["more"] + length] -= 1
                removed = np.cumsum(change)[:-1] > 0
                kept = np.frombuffer(data, np.uint8)[~removed].tobytes()
                spans = int((np.diff(np.append(0, removed.astype(np.int8))) == 1).sum())
                rows.append((len(data), len(data) - len(kept), spans, hashlib.sha256(kept).hexdigest(), kept))
            columns = [list(c) for c in zip(*rows)] or [[]] * 5
            names = ["n_bytes", "n_removed", "n_spans", "kept_sha256", "kept"]
            yield pa.RecordBatch.from_pydict({"doc_id": batch.column(0)} | dict(zip(names, columns)))

    return run


def without_repeats(docs: DataFrame, length: int = 100, bucket_bytes: int = 16 << 20) -> DataFrame:
    """Per document: doc_id, n_bytes, n_removed, n_spans, kept_sha256 and kept (the bytes that stay).

    A byte is removed if a string of ``length`` bytes over it also starts earlier:
    in a document with a smaller doc_id, or before in the same one. Strings are
    judged on the input and never cross documents. NULL and short texts lose
    nothing. Rows without doc_id come last; rows that repeat doc_id and text are
    one document and lose the same. An empty table gives an empty result.
    Work is dealt into one bucket for every ``bucket_bytes`` of text.
    """
    shared_folder(docs.sparkSession)
    doc = F.coalesce(F.col("doc_id").cast("bigint"), F.lit(_NO_ID)).alias("doc")
    texts = docs.select("doc_id", doc, F.xxhash64("text").alias("text_hash"), "text")
    total = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    buckets = total // bucket_bytes + 1

    def by_document(ranges: DataFrame, name: str) -> DataFrame:
        fields = [c for c in ranges.columns if c not in ("doc", "text")]
        return ranges.groupBy("doc", F.col("text").alias("text_hash")).agg(F.collect_list(F.struct(*fields)).alias(name))

    segments = texts.select("doc", "text_hash", "text").mapInArrow(
        _segments(buckets, length), "bucket int, known boolean, n int, packed binary"
    )
    marks = by_document(segments.groupBy("bucket").applyInArrow(_marked, _MARK), "marks").checkpoint()
    # Both uses of this join need the same columns, so that they share one shuffle of the texts.
    marked = texts.join(marks, ["doc", "text_hash"], "left").select("doc_id", "doc", "text_hash", "text", "marks")
    runs = marked.mapInArrow(
        _runs(buckets, length), "bucket int, n int, places binary, shared binary, size int, tails binary"
    )
    edges = runs.groupBy("bucket").applyInArrow(_merged(length), "doc bigint, text bigint, start int, more int")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return (
        marked.join(by_document(edges, "edges"), ["doc", "text_hash"], "left")
        .select("doc_id", "text", "marks", "edges")
        .mapInArrow(
            _cleaned(length), f"doc_id {id_type}, n_bytes bigint, n_removed bigint, n_spans bigint, kept_sha256 string, kept binary"
        )
    )
