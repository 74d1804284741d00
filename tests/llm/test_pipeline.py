"""The whole pipeline on a small corpus with odd rows. All texts are made up for the test."""

from __future__ import annotations

import os
import random
import tempfile
from collections import Counter, defaultdict

import corpus_pipeline
from tillwatch.llm import simhash

SCHEMA = "doc_id long, text string, lang string, source string, n_chars int, score double"


def test_every_stage_keeps_what_it_should(spark):
    r = random.Random(12)
    common = [f"word{i}" for i in range(300)]
    insults = ["blarg", "snerk", "vloop"]  # stand-ins
    rows, labels = [], []
    for i in range(600):
        words = [r.choice(common) for _ in range(r.randint(20, 80))]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = r.choice(insults)
        rows.append((i, " ".join(words)))
        labels.append((i, 1, int(toxic)))
    long = " ".join(r.choice(common) for _ in range(4000))
    near = long + " word7"
    prints = [simhash.fingerprint(t, 3) for t in (long, near)]
    assert (prints[0] ^ prints[1]).bit_count() <= 2
    rows += [(1000, rows[1][1].upper()), (1001, rows[1][1]), (1002, long), (1003, near)]
    rows += [(1010, None), (1011, ""), (None, "a text without an id"), (1012, "épée 世界 " * 50)]
    docs = spark.createDataFrame([(i, t, "en", f"s{(i or 0) % 3}" if i != 7 else None, len(t or ""), 0.5) for i, t in rows], SCHEMA)
    folder = tempfile.mkdtemp(prefix="corpus-")
    docs.repartition(3).write.parquet(os.path.join(folder, "documents.parquet"))
    spark.createDataFrame(labels, "doc_id long, quality int, toxic int").write.parquet(os.path.join(folder, "labels.parquet"))

    kept = {}
    current = spark.read.parquet(os.path.join(folder, "documents.parquet"))
    for name, stage in corpus_pipeline.STAGES[:4]:
        current = stage(spark, current, folder).cache()
        assert current.columns == docs.columns
        kept[name] = Counter(row.doc_id for row in current.collect())
    clean = {i for i, t in rows if not any(w in (t or "") for w in insults)}
    assert set(kept["toxicity"]) == clean
    after_copies = clean - {1, 1000, 1010}  # of equal texts, the last id stays; NULL equals an empty text
    assert set(kept["exact duplicates"]) == after_copies
    left = set(kept["near duplicates"])
    assert left <= after_copies and len(left & {1002, 1003}) == 1 and len(after_copies - left) == 1
    assert set(kept["source mix"]) <= left

    pieces = corpus_pipeline.run(spark, folder).collect()
    assert Counter(p.doc_id for p in pieces if p.piece == 0) == kept["source mix"]
    places = defaultdict(list)
    for p in pieces:
        places[p.sequence_id].append((p.offset, p.length))
    for own in places.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= 4096
