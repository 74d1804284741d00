"""Language of a text by nearest centroid over TF-IDF character n-grams.

A text becomes a vector of hashed byte n-grams of its letters, weighted by
inverse document frequency and normalised. Each language has several centroids,
found by clustering its sample texts, so that different kinds of text in one
language keep their own. The language of the centroid with the highest cosine
wins; a text further away than ``max_distance`` from all of them is rejected.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import regex
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tillwatch.sources.sinks import remove_folders, temporary_table

REJECTED = "und"
_LETTER = regex.compile(r"\p{L}")
_SIZES = (1, 2, 3)
_BUCKETS = 1 << 13
_INSIDE = 0.99  # share of a language's held-back texts that measure how far its texts may lie
_SLICES = 64
_KEEP = np.array([c if chr(c).isalpha() or c >= 128 else 32 for c in range(256)], np.uint8)


def ngram_counts(texts: list[str]) -> np.ndarray:
    """Hashed n-gram counts, one row per text. Anything but a letter is a space."""
    out = np.zeros((len(texts), _BUCKETS), np.float32)
    for row, text in enumerate(texts):
        data = f" {text.lower()} ".encode()
        for at in range(0, len(data), 1 << 20):
            codes = _KEEP[np.frombuffer(data[at : at + (1 << 20) + max(_SIZES) - 1], np.uint8)].astype(np.uint32)
            gram = np.zeros(len(codes), np.uint32)
            for size in range(1, max(_SIZES) + 1):
                gram = gram[: len(codes) - size + 1] * np.uint32(257) + codes[size - 1 :]
                if size in _SIZES:
                    places = (gram + np.uint32(size)) * np.uint32(2654435761) >> np.uint32(32 - 13)
                    out[row] += np.bincount(places, minlength=_BUCKETS)
    return out


@dataclass
class Centroids:
    languages: list[str]
    idf: np.ndarray
    vectors: np.ndarray  # one column per centroid
    max_distance: float  # beyond which a text is in none of the languages

    def nearest(self, texts: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Index of the nearest centroid of each text, and the cosine with it."""
        cosines = _normalised(ngram_counts(texts), self.idf) @ self.vectors
        best = cosines.argmax(1)
        return best, cosines[np.arange(len(best)), best]


def _normalised(counts: np.ndarray, idf: np.ndarray) -> np.ndarray:
    weighted = np.log1p(counts) * idf
    return weighted / np.maximum(np.linalg.norm(weighted, axis=1, keepdims=True), 1e-9)


def fit_centroids(vectors: np.ndarray, clusters: int = 3, rounds: int = 8) -> np.ndarray:
    """Cluster the vectors of one language by cosine; one row per cluster mean."""
    # Start from the text nearest to the mean, then from texts far from the centres so far.
    centre = vectors[[int((vectors @ vectors.mean(0)).argmax())]]
    while len(centre) < min(clusters, len(vectors)):
        centre = np.vstack([centre, vectors[int((vectors @ centre.T).max(1).argmin())]])
    for _ in range(rounds):
        nearest = (vectors @ centre.T).argmax(1)
        means = [vectors[nearest == i].mean(0) if (nearest == i).any() else centre[i] for i in range(len(centre))]
        centre = np.array([m / max(np.linalg.norm(m), 1e-9) for m in means], np.float32)
    return centre


def _texts_with(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """In how many texts each n-gram bucket occurs; the place after the last bucket counts the texts."""
    found = np.zeros(_BUCKETS + 1, np.int64)
    for frame in frames:
        for at in range(0, len(frame), 256):
            texts = list(frame["text"].iloc[at : at + 256])
            found += np.append((ngram_counts(texts) > 0).sum(0), len(texts))
    yield pd.DataFrame({"bucket": np.flatnonzero(found), "texts": found[found > 0]})


def _fitted(idf: np.ndarray):
    def run(frame: pd.DataFrame) -> pd.DataFrame:
        vectors = _normalised(ngram_counts(list(frame.sort_values(["doc_id", "text"])["text"])), idf)
        # How far texts of this language may lie: every second one, from centroids of the others.
        held_back, others = vectors[1::2], vectors[::2]
        away = 1 - (held_back @ fit_centroids(others).T).max(1) if len(held_back) else np.ones(1)
        centres = [c.astype("<f4").tobytes() for c in fit_centroids(vectors)]
        return pd.DataFrame({"lang": frame["_lang"].iat[0], "centre": centres, "away": float(np.quantile(away, _INSIDE))})

    return run


def learn_languages(docs: DataFrame, may_learn: Column, texts_per_language: int = 400) -> Centroids | None:
    """Centroids of every value of ``lang``, each fitted in a Spark task of its own; None without labelled texts.

    At most ``texts_per_language`` texts are used of each, chosen by a hash of
    doc_id among rows that meet ``may_learn`` and hold letters. The driver and
    every Python worker hold the centroids, about 100 KB a language.
    """
    has_letters = F.col("text").rlike(r"\p{L}")
    usable = docs.where(may_learn & F.col("lang").isNotNull() & F.col("doc_id").isNotNull() & has_letters)
    chosen = usable.select("doc_id", "lang", F.pmod(F.hash("doc_id"), F.lit(_SLICES)).alias("_slice"))
    for group in (["lang", "_slice"], ["lang"]):  # slices first, so that no task ranks a whole language
        place = F.row_number().over(Window.partitionBy(*group).orderBy(F.xxhash64("doc_id"), "doc_id"))
        chosen = chosen.withColumn("_place", place).where(F.col("_place") <= texts_per_language)
    chosen = chosen.select("doc_id", F.col("lang").alias("_lang")).distinct()
    sample, folder = temporary_table(
        usable.select("doc_id", "lang", "text").join(F.broadcast(chosen), "doc_id").where("lang = _lang").select("doc_id", "_lang", "text"),
        "labelled-texts",
    )
    counts = sample.select("text").mapInPandas(_texts_with, "bucket int, texts long").groupBy("bucket").agg(F.sum("texts").alias("texts"))
    texts_with = np.zeros(_BUCKETS + 1)
    for row in counts.collect():
        texts_with[row["bucket"]] = row["texts"]
    idf = (np.log((1 + texts_with[-1]) / (1 + texts_with[:-1])) + 0.1).astype(np.float32)
    found = sample.groupBy("_lang").applyInPandas(_fitted(idf), "lang string, centre binary, away double").toArrow().to_pylist()
    remove_folders(docs.sparkSession, [folder])
    if not found:
        return None
    found.sort(key=lambda x: (x["lang"], x["centre"]))
    centres = np.array([np.frombuffer(x["centre"], "<f4") for x in found]).T
    # Midway between the languages' own texts and texts that share nothing with any of them.
    max_distance = (1 + max(x["away"] for x in found)) / 2
    return Centroids([x["lang"] for x in found], idf, centres, max_distance)


def _identified(model: Centroids | None, max_distance: float | None):
    limit = model.max_distance if model and max_distance is None else max_distance

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            found, scores = [REJECTED] * len(frame), np.zeros(len(frame))
            written = [i for i, t in enumerate(frame["text"]) if model and t and _LETTER.search(t)]
            for at in range(0, len(written), 256):
                rows = written[at : at + 256]
                best, cosine = model.nearest([frame["text"].iat[i] for i in rows])
                for i, centre, score in zip(rows, best, cosine):
                    if 1 - score <= limit:
                        found[i], scores[i] = model.languages[centre], min(1.0, max(0.0, float(score)))
            yield pd.DataFrame({"doc_id": frame["doc_id"], "lang_pred": found, "score": scores})

    return run


def identify_languages(
    docs: DataFrame, may_learn: Column, texts_per_language: int = 400, max_distance: float | None = None
) -> DataFrame:
    """Per document: doc_id, lang_pred and score (cosine with the nearest centroid, 0 to 1).

    Every value of ``lang`` is learned, from at most ``texts_per_language`` texts
    among rows that meet ``may_learn``. Texts that are NULL or hold no letters are
    'und' with score 0, as are texts further than ``max_distance`` from every
    centroid (1.0: none). By default that distance is learned: it lies midway between
    that of 99 in 100 texts held back while fitting and that of texts with no n-gram
    in common. Of equally near centroids, that of
    the language first in the alphabet counts; repeated rows get equal results. Without
    any labelled text all are 'und'.
    """
    model = learn_languages(docs, may_learn, texts_per_language)
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return docs.select("doc_id", "text").mapInPandas(_identified(model, max_distance), f"doc_id {id_type}, lang_pred string, score double")
