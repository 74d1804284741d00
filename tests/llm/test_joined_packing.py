"""Joined packing against the tokenizer itself. All texts are made up for the tests."""

from __future__ import annotations

import os
import zlib
from collections import defaultdict

import numpy as np
from tokenizers import Tokenizer

from tests.llm.test_corpus_jobs import documents, odd_rows
from tillwatch.llm.joined_packing import pack_joined, sequence_ends

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.json")


def _crc(ids) -> int:
    return zlib.crc32(np.array(ids, "<u4").tobytes())


def test_pieces_cover_documents_and_sequences(spark, odd_rows):
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = defaultdict(list)
    for doc, text, _ in odd_rows:
        ids[doc].append(tokenizer.encode(text or "", add_special_tokens=False).ids + [0])
    capacity = 64
    pieces = pack_joined(documents(spark, odd_rows), VOCABULARY, capacity).collect()
    of_document, of_sequence = defaultdict(list), defaultdict(list)
    for p in pieces:
        of_document[p.doc_id].append(p)
        of_sequence[p.sequence_id].append(p)
    assert of_document.keys() == ids.keys()
    for doc, found in of_document.items():
        copies = ids[doc]  # rows with one id have equal texts here, so their pieces are only counted
        assert sum(p.length for p in found) == sum(map(len, copies))
        assert all(p.doc_tokens == len(copies[0]) for p in found)
        assert all(p.ids_crc32 == _crc(copies[0][p.start : p.start + p.length]) for p in found)
    lengths = []
    for _, found in sorted(of_sequence.items()):
        found.sort(key=lambda p: p.offset)
        ends = np.cumsum([p.length for p in found])
        assert [p.offset for p in found] == [0, *ends[:-1]]
        lengths.append(int(ends[-1]))
    full = sum(map(len, sum(ids.values(), []))) // capacity
    assert lengths[:full] == [capacity] * full
    assert all(n < capacity and n & (n - 1) == 0 for n in lengths[full:])


def test_short_and_empty_tables(spark):
    assert pack_joined(documents(spark, []), VOCABULARY).count() == 0
    (piece,) = pack_joined(documents(spark, [(1, None, "a")]), VOCABULARY).collect()
    assert tuple(piece) == (1, 0, 1, _crc([0]), 1, 0, 0)
    assert sequence_ends(2048 + 700, 1024).tolist() == [2048, 2560, 2688, 2720, 2736, 2744, 2748]
    assert sequence_ends(2048, 1024).tolist() == [2048]
