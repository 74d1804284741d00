"""Token counts of a document's sections from one encoding of the whole text.

Tokens at the edge of a section depend on what follows it, so encoding sections
one by one gives other tokens than the model will see. Here each text is encoded
once; the tokens' character spans are joined with the sections' spans, and a
token that crosses a boundary goes to one section by a stated rule.
"""

from __future__ import annotations

import base64
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame

from tillwatch.llm.encoders import ByteLevelEncoder

RULES = ("start", "end", "largest")


def load_encoder(rank_file: str) -> tuple[ByteLevelEncoder, np.ndarray]:
    """The encoder for a file of base64 tokens and ranks, and the byte length of each token."""
    with open(rank_file, "rb") as lines:
        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
    sizes = np.zeros(max(ranks.values()) + 1, np.int64)
    for token, rank in ranks.items():
        sizes[rank] = len(token)
    return ByteLevelEncoder(ranks, {}), sizes


def token_spans(text: str, ids: np.ndarray, sizes: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """First and last character of each token. Tokens that share the bytes of a character share it."""
    data = np.frombuffer(text.encode(), np.uint8)
    ends = np.cumsum(sizes[ids])
    if len(data) == len(text):
        return ends - sizes[ids], ends - 1
    character = np.cumsum((data & 0xC0) != 0x80) - 1
    return character[ends - sizes[ids]], character[ends - 1]


def section_of_tokens(first: np.ndarray, last: np.ndarray, starts: np.ndarray, rule: str) -> np.ndarray:
    """Section of each token, for sections that begin at ``starts`` and follow each other without a gap.

    ``start`` gives a token to the section of its first character, ``end`` to that
    of its last, ``largest`` to the one with most of its characters (the earliest
    of equals).
    """
    low, high = (np.searchsorted(starts, at, "right") - 1 for at in (first, last))
    if rule == "start":
        return low
    if rule == "end":
        return high
    chosen = low.copy()
    for token in np.flatnonzero(low != high):
        sections = np.arange(low[token], high[token] + 1)
        edges = np.append(starts[sections], last[token] + 1)
        edges[0] = first[token]
        chosen[token] = sections[np.diff(edges).argmax()]
    return chosen


def _counted(rank_file: str, rule: str):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encoder, sizes = load_encoder(rank_file)
        for frame in frames:
            rows = []
            for doc_id, text in zip(frame["doc_id"], frame["text"]):
                text = text or ""
                lengths = np.array([len(line) for line in text.split("\n")]) + 1
                lengths[-1] -= 1
                ends = np.cumsum(lengths)
                ids = encoder.encode(text)
                tokens = np.zeros(len(ends), np.int64)
                if len(ids):
                    # A text that ends with a line break has an empty last section, which no character is in.
                    section = section_of_tokens(*token_spans(text, ids, sizes), ends - lengths, rule)
                    tokens = np.bincount(section, minlength=len(ends))
                rows.append((doc_id, np.arange(len(ends)), ends - lengths, ends, tokens))
            parts = [np.concatenate(column) for column in list(zip(*rows))[1:]] if rows else [[]] * 4
            ids = np.repeat(np.arange(len(rows)), [len(r[1]) for r in rows])
            yield pd.DataFrame(
                {"doc_id": frame["doc_id"].to_numpy()[ids], "section": parts[0], "start": parts[1], "end": parts[2], "tokens": parts[3]}
            )

    return run


def section_token_counts(docs: DataFrame, rank_file: str, rule: str = "largest") -> DataFrame:
    """Tokens of each line of each document: doc_id, section (from 0), start, end (in characters) and tokens.

    A section is a line with its line break. The sections of a document cover its
    text, and their tokens add up to those of the whole text. NULL and empty texts
    have one empty section. Repeated rows are counted once each; an empty table
    gives an empty result. ``rank_file`` must be readable on every executor.
    """
    if rule not in RULES:
        raise ValueError(f"rule must be one of {RULES}")
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        _counted(rank_file, rule), f"doc_id {id_type}, section int, start bigint, end bigint, tokens bigint"
    )
