"""Toxic spans and document scores from a linear-chain conditional random field.

Training labels are per document, so tokens are labelled first: a word counts as
toxic where it, or its stem, occurs in significantly more different contexts of
toxic documents than their share explains. (Contexts, not documents, so that
copies of one labelled text prove nothing.) The field has two states and a weight
per word and per transition; rare and unseen words have the weight of their stem. Forward-backward marginals give each token's probability of
being toxic. A document's score weighs its highest marginal and the number of
toxic tokens expected in it, as fits the labels best; its spans are the runs of
tokens at 0.5 or more.

Spark counts the words and contexts of the labelled texts. Only those counts and
the texts' word numbers reach the driver, which fits the weights on them.
"""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillwatch.llm.memory import releasing
from tillwatch.sources.sinks import remove_folders, temporary_table

_TOKEN = re.compile(r"\w+")
_OTHER = 0
_STEM = 4
_TEXTS_AT_ONCE = 2000
_WINDOWS_AT_ONCE = 4096


def _stem(word: str) -> str:
    """The word's first letters, marked so that no word is equal to a stem."""
    return word[:_STEM] + "*"


@dataclass
class SpanField:
    """Word weights (for the toxic state; index 0 is any other word) and potentials of the transitions."""

    words: dict[str, int]
    weights: np.ndarray
    start: np.ndarray
    moves: np.ndarray
    evidence: np.ndarray  # weights of 1, the highest marginal's log-odds and the log of the expected toxic tokens

    def marginals(self, words: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Probability of the toxic state for each word of sequences that lie end to end in ``words``."""
        return self._passes(words, lengths)[0]

    def _passes(self, words: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
        # Both passes keep the ratio of the two states' messages and step through all sequences at once.
        pull = np.exp(self.weights)[words]
        order = np.argsort(-lengths, kind="stable")
        ends = np.cumsum(lengths)[order]
        lengths = lengths[order]
        firsts = ends - lengths
        longest = int(lengths[0]) if len(lengths) else 0
        running = np.searchsorted(-lengths, -np.arange(longest), "left")  # sequences longer than each step
        (m00, m01), (m10, m11) = self.moves
        ahead, behind = np.empty(len(words)), np.empty(len(words))
        ratio = np.full(len(lengths), self.start[1] / self.start[0])
        for step, n in enumerate(running):
            at = firsts[:n] + step
            r = ratio[:n]
            ahead[at] = ratio[:n] = pull[at] * (r if step == 0 else (m01 + r * m11) / (m00 + r * m10))
        ratio = np.ones(len(lengths))
        for step, n in enumerate(running):
            at = ends[:n] - 1 - step
            behind[at] = ratio[:n]
            r = pull[at] * ratio[:n]
            ratio[:n] = (m10 + m11 * r) / (m00 + m01 * r)
        odds = ahead * behind
        return odds / (1 + odds), ahead, behind, pull

    def scores(self, marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Document scores, 0 for documents without words."""
        out = np.zeros(len(lengths))
        if lengths.any():
            out[lengths > 0] = 1 / (1 + np.exp(-(_evidence(marginals, lengths) @ self.evidence)))
        return out

    def refine(self, words: np.ndarray, tags: np.ndarray, width: int, steps: int, rate: float = 0.3) -> None:
        """Raise the likelihood of ``tags`` by gradient steps, on windows of ``width`` words."""
        n = len(words) // width * width
        if not n:
            return
        used = np.bincount(words[:n], minlength=len(self.weights)) + 1.0
        for _ in range(steps):
            missing, seen, expected = np.zeros(len(self.weights)), np.zeros((2, 2)), np.zeros((2, 2))
            for at in range(0, n, width * _WINDOWS_AT_ONCE):
                part = slice(at, min(n, at + width * _WINDOWS_AT_ONCE))
                for total, more in zip((missing, seen, expected), self._differences(words[part], tags[part].astype(float), width)):
                    total += more
            self.weights += rate * np.clip((missing - 0.01 * self.weights) / np.sqrt(used), -1, 1)
            self.moves *= np.exp(rate * np.clip((seen - expected) / np.sqrt(seen + 1), -1, 1))

    def _differences(self, words: np.ndarray, tags: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """By word, how much ``tags`` exceed the marginals; and the transitions seen and expected."""
        inner = np.flatnonzero(np.arange(len(words)) % width != width - 1)
        now, then = tags[inner], tags[inner + 1]
        seen = np.array([[((1 - then) * (1 - now)).sum(), (then * (1 - now)).sum()], [((1 - then) * now).sum(), (then * now).sum()]])
        p, ahead, behind, pull = self._passes(words, np.full(len(words) // width, width))
        pairs = np.empty((4, len(inner)))
        later = pull[inner + 1] * behind[inner + 1]
        pairs[0], pairs[1] = self.moves[0, 0], self.moves[0, 1] * later
        pairs[2], pairs[3] = ahead[inner] * self.moves[1, 0], ahead[inner] * self.moves[1, 1] * later
        return np.bincount(words, tags - p, len(self.weights)), seen, (pairs / pairs.sum(0)).sum(1).reshape(2, 2)


def _evidence(marginals: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """What a document's score weighs, for each document that has words."""
    starts = (np.cumsum(lengths) - lengths)[lengths > 0]
    highest = np.clip(np.maximum.reduceat(marginals, starts), 1e-4, 1 - 1e-4)
    expected = np.add.reduceat(np.where(marginals < 0.01, 0, marginals), starts)
    return np.column_stack([np.ones(len(starts)), np.log(highest / (1 - highest)), np.log(expected + 0.1)])


def _fit_logistic(x: np.ndarray, y: np.ndarray, rounds: int = 25) -> np.ndarray:
    """Weights of a logistic regression, by damped Newton steps."""
    w = np.zeros(x.shape[1])
    for _ in range(rounds):
        p = 1 / (1 + np.exp(-np.clip(x @ w, -30, 30)))
        curve = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(w))
        w += np.clip(np.linalg.solve(curve, x.T @ (y - p) - 0.1 * w), -2, 2)
    return w


def telling_units(k: np.ndarray, total: np.ndarray) -> np.ndarray:
    """Which words (or stems) have contexts in toxic texts far more often than chance allows.

    ``k`` and ``total`` hold, for every word, its different contexts in toxic texts and in all.
    """
    share = np.clip(k.sum() / max(1, total.sum()), 1e-9, 1 - 1e-9)
    rate = k / np.maximum(total, 1)
    with np.errstate(divide="ignore", invalid="ignore"):
        surprise = np.where(k > 0, k * np.log(rate / share), 0) + np.where(total > k, (total - k) * np.log((1 - rate) / (1 - share)), 0)
    return (rate > max(share, 0.8)) & (surprise > math.log(max(1, len(k))) + 5)


def _spaced_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = [" ".join(_TOKEN.findall((t or "").lower())) for t in batch.column(2).to_pylist()]
        yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), pa.array(words, pa.string())], ["doc_id", "toxic", "words"])


def unit_counts(texts: DataFrame) -> DataFrame:
    """Per word and per stem of ``texts`` (toxic, words): uses, contexts in toxic texts (k) and in all (total)."""
    split = texts.select("toxic", F.split("words", " ").alias("word"))
    split = split.select(
        "toxic", "word", F.concat(F.array(F.lit("")), "word").alias("before"), F.slice("word", 2, F.size("word")).alias("after")
    )
    tokens = split.select("toxic", F.inline(F.arrays_zip("word", "before", "after"))).where("word != ''")
    stem = F.concat(F.substring("word", 1, _STEM), F.lit("*"))
    units = tokens.select("toxic", F.xxhash64("before", "after").alias("context"), F.explode(F.array("word", stem)).alias("unit"))
    contexts = units.groupBy("unit", "context", "toxic").agg(F.count("*").alias("uses"))
    return contexts.groupBy("unit").agg(F.sum("uses").alias("uses"), F.sum("toxic").alias("k"), F.count("*").alias("total"))


def _vocabulary(counts: pa.Table, min_count: int) -> tuple[dict[str, int], set[str]]:
    """Numbers of the words and stems that get a weight, and those that are toxic."""
    counts = counts.sort_by("unit")
    units = np.array(counts["unit"].to_pylist(), object)
    uses, k, total = (counts[c].to_numpy() for c in ("uses", "k", "total"))
    is_stem = np.array([u.endswith("*") for u in units], bool)
    telling = np.zeros(len(units), bool)
    for kind in (is_stem, ~is_stem):
        telling[kind] = telling_units(k[kind], total[kind])
    own = ~is_stem & ((uses >= min_count) | telling)
    rare = Counter(map(_stem, units[~is_stem & ~own]))
    shared = [u for u, bad in zip(units[is_stem], telling[is_stem]) if bad or rare[u] >= min_count]
    return {u: i for i, u in enumerate([*units[own], *shared], _OTHER + 1)}, set(units[telling])


def _numbered(known: dict[str, int], bad: set[str]):
    """Each text's words as twice their number, plus 1 where they are labelled toxic."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for toxic, words in zip(batch.column(1).to_pylist(), batch.column(2).to_pylist()):
                # A toxic word in a text labelled clean is taken as said there: clean.
                found.append([
                    2 * (known.get(w) or known.get(_stem(w), _OTHER)) + (toxic and (w in bad or _stem(w) in bad)) for w in words.split()
                ])
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), batch.column(1), pa.array(found, pa.list_(pa.int32()))], ["doc_id", "toxic", "numbers"]
            )

    return run


def fit_spans(
    known: dict[str, int], words: np.ndarray, tags: np.ndarray, lengths: np.ndarray, toxic: np.ndarray, width: int = 64, steps: int = 20
) -> SpanField:
    """Fit the field on labelled texts that lie end to end; without a toxic word, every token scores near 0."""
    hits, all_words = np.bincount(words, tags, len(known) + 1), np.bincount(words, minlength=len(known) + 1)
    rate = (tags.sum() + 0.5) / (len(tags) + 1000)
    weights = np.log((hits + rate) / (all_words - hits + 1 - rate)) - math.log(rate / (1 - rate))
    moves = np.array([[1 - rate, rate], [1 - rate, rate]])
    field = SpanField(known, weights, np.array([1 - rate, rate]), moves, np.array([0.0, 1.0, 0.0]))
    if tags.any():
        field.refine(words, tags, width, steps)
        ends = np.append(0, np.cumsum(lengths))
        evidence = []
        for at in range(0, len(lengths), _TEXTS_AT_ONCE):
            own = lengths[at : at + _TEXTS_AT_ONCE]
            if own.any():
                evidence.append(_evidence(field.marginals(words[ends[at] : ends[at + len(own)]], own), own))
        field.evidence = _fit_logistic(np.vstack(evidence), toxic[lengths > 0].astype(float))
    return field


def _marginals(field: SpanField, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
    """Marginals of all words of ``texts``, end to end, and the number of words in each."""
    index = field.words.get
    found = [[index(w) or index(_stem(w), _OTHER) for w in _TOKEN.findall(t)] for t in texts]
    lengths = np.array([len(f) for f in found], np.int64)
    words = np.fromiter((w for f in found for w in f), np.int64, int(lengths.sum()))
    return field.marginals(words, lengths), lengths


def _scored(field: SpanField):
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in (f[at : at + _TEXTS_AT_ONCE] for f in frames for at in range(0, len(f), _TEXTS_AT_ONCE)):
            texts = [(t or "").lower() for t in frame["text"]]
            p, lengths = _marginals(field, texts)
            ends = np.cumsum(lengths)
            spans = [
                _spans(text, p[start:end] >= 0.5) if (p[start:end] >= 0.5).any() else []
                for text, start, end in zip(texts, ends - lengths, ends)
            ]
            yield pd.DataFrame({"doc_id": frame["doc_id"], "score": field.scores(p, lengths), "spans": spans})

    return run


def _passed(field: SpanField, text_column: int, below: float):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in (b.slice(at, _TEXTS_AT_ONCE) for b in batches for at in range(0, b.num_rows, _TEXTS_AT_ONCE)):
            texts = [(t or "").lower() for t in batch.column(text_column).to_pylist()]
            yield batch.filter(pa.array(field.scores(*_marginals(field, texts)) < below))

    return run


def _spans(text: str, toxic: np.ndarray) -> list[dict[str, int]]:
    """Character offsets of the runs of toxic tokens."""
    spans: list[dict[str, int]] = []
    before = False
    for match, hit in zip(_TOKEN.finditer(text), toxic):
        if hit and before:
            spans[-1]["end"] = match.end()
        elif hit:
            spans.append({"start": match.start(), "end": match.end()})
        before = hit
    return spans


def learn_spans(docs: DataFrame, labels: DataFrame, may_learn: Column, max_texts: int = 4000, min_count: int = 5) -> SpanField:
    """Fit a field on at most ``max_texts`` texts of each label.

    ``labels`` has doc_id and toxic. Texts are chosen by a hash of doc_id among the
    rows of ``labels`` that meet ``may_learn``. Words used less than ``min_count``
    times share the weight of their stem. The driver holds one number per word of
    the chosen texts, and the counts of their different words.
    """
    usable = labels.where(may_learn & F.col("doc_id").isNotNull()).select("doc_id", F.col("toxic").cast("int").alias("toxic"))
    chosen = [usable.where(F.col("toxic") == flag).orderBy(F.xxhash64("doc_id")).limit(max_texts) for flag in (0, 1)]
    sample = docs.select("doc_id", "text").join(F.broadcast(chosen[0].unionByName(chosen[1])), "doc_id")
    sample = sample.groupBy("doc_id").agg(F.max("toxic").alias("toxic"), F.min("text").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    texts, folder = temporary_table(
        sample.mapInArrow(releasing(_spaced_words), f"doc_id {id_type}, toxic int, words string"), "labelled-texts"
    )
    known, bad = _vocabulary(unit_counts(texts).toArrow(), min_count)
    found = texts.mapInArrow(releasing(_numbered(known, bad)), f"doc_id {id_type}, toxic int, numbers array<int>").toArrow().sort_by("doc_id")
    remove_folders(docs.sparkSession, [folder])
    lengths = pc.list_value_length(found["numbers"]).to_numpy().astype(np.int64)
    numbers = pc.list_flatten(found["numbers"]).to_numpy()
    return fit_spans(known, numbers >> 1, (numbers & 1).astype(bool), lengths, found["toxic"].to_numpy() == 1)


def score_toxicity(docs: DataFrame, field: SpanField) -> DataFrame:
    """Per document: doc_id, score (0 to 1) and spans (start and end of each toxic run of words).

    Texts that are NULL or hold no words score 0. Span offsets count characters
    of the text in lower case. Repeated rows are scored alike; an empty table
    gives an empty result.
    """
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(
        releasing(_scored(field)), f"doc_id {id_type}, score double, spans array<struct<start: int, end: int>>"
    )


def without_toxic(docs: DataFrame, labels: DataFrame, may_learn: Column, below: float) -> DataFrame:
    """The rows of ``docs`` that score less than ``below``, with all their columns."""
    field = learn_spans(docs, labels, may_learn)
    return docs.mapInArrow(releasing(_passed(field, docs.columns.index("text"), below)), docs.schema)
