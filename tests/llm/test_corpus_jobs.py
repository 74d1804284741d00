"""Corpus jobs against brute-force versions, exact round trips and held-out accuracy.

All texts, pages and vectors here are made up for the tests.
"""

from __future__ import annotations

import base64
import gzip
import hashlib
import json
import os
import random
import zipfile
from collections import Counter, defaultdict

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from tillwatch.llm import archives, exact_dedup, language, mixing, neighbours, packing, repeats, simhash, token_counts, toxicity

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
RANKS = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "byte_bpe_50k.tiktoken")
SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, length int, fingerprint string, rank int"


def documents(spark, rows):
    """Documents with further columns, some named like columns that the jobs make."""
    return spark.createDataFrame([(i, t, "en", s, len(t or ""), 1, "x", 0) for i, t, s in rows], SCHEMA).repartition(3)


@pytest.fixture(scope="module")
def odd_rows():
    """NULLs, empty, long, repeated and accented texts, and a NULL and a repeated id."""
    r = random.Random(3)
    words = ["alpha", "Beta", "gamma,", "delta.", "épée", "ΣΑΣ", "x", "don't"]
    text = lambda n: " ".join(r.choice(words) for _ in range(n))
    rows = [(i, text(r.randint(0, 60)), r.choice(["a", "b", "c", None])) for i in range(60)]
    rows += [(60, None, "a"), (61, "", "b"), (62, " \n\t", None), (63, text(5000), "a"), (None, "alpha x", "b")]
    rows += [(70 + i, rows[5][1].upper() if i % 2 else rows[5][1], "c") for i in range(6)]
    return rows + [rows[7], rows[7]]


def test_exact_duplicates(spark, odd_rows):
    lower = lambda t: (t or "").encode().lower()
    groups = defaultdict(list)
    for i, t, _ in odd_rows:
        groups[lower(t)].append(i)
    want = Counter()
    for i, t, _ in odd_rows:
        own = groups[lower(t)]
        keep = max((x for x in own if x is not None), default=None)
        want[(i, keep, len(own), i == keep, hashlib.sha256(lower(t)).hexdigest())] += 1
    assert Counter(map(tuple, exact_dedup.duplicate_groups(documents(spark, odd_rows)).collect())) == want
    assert exact_dedup.duplicate_groups(documents(spark, [])).count() == 0


def test_simhash_components(spark, odd_rows):
    def brute(text):
        words = [w for w in (text or "").encode().lower().replace(b"\n", b" ").replace(b"\t", b" ").split(b" ") if w]
        shingles = [b" ".join(words[i : i + 3]) for i in range(max(1, len(words) - 2))] if words else []
        hashes = [xxhash.xxh64_intdigest(s, 42) for s in shingles]
        return sum(1 << b for b in range(64) if sum(h >> b & 1 for h in hashes) * 2 > len(hashes))

    rows = [r for r in odd_rows if r[0] is not None]
    prints = {i: brute(t) for i, t, _ in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[a] < component[b] and (prints[a] ^ prints[b]).bit_count() <= 2:
                    component[b], changed = component[a], True
    got = {r.doc_id: (r.fingerprint, r.component_id) for r in simhash.near_duplicate_components(documents(spark, rows)).collect()}
    assert got == {i: (f"{prints[i]:016x}", component[i]) for i in prints}
    assert simhash.near_duplicate_components(documents(spark, [])).count() == 0


def test_one_document_of_each_group_stays(spark):
    long = " ".join(f"word{i}" for i in range(400))
    rows = [(1, "Same", "a"), (2, "same", "a"), (2, "other words", "a"), (None, "SAME", "a"), (3, None, "b"), (3, None, "b"), (None, "alone", "b")]
    kept = exact_dedup.without_duplicates(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert Counter((r.doc_id, r.text) for r in kept.collect()) == Counter([(2, "same"), (2, "other words"), (3, None), (None, "alone")])
    assert exact_dedup.without_duplicates(documents(spark, [])).count() == 0

    # The second and third text have one id; only the one that repeats the first goes.
    rows = [(1, long, "a"), (2, long.upper(), "a"), (2, "quite another text", "a"), (None, long, "b"), (None, "a text without id", "b")]
    kept = simhash.one_per_component(documents(spark, rows))
    assert kept.columns == documents(spark, rows).columns
    assert sorted(r.text for r in kept.collect()) == sorted([long, "quite another text", "a text without id"])


def test_trie_join_finds_every_close_pair():
    r = random.Random(5)
    values = {r.getrandbits(64) for _ in range(30)}
    for v in list(values):
        values |= {v ^ 1 << r.randrange(64) ^ 1 << r.randrange(64) ^ (1 << r.randrange(64)) * (k % 2) for k in range(12)}
    values = np.array(sorted(values), np.uint64)
    want = {(int(a), int(b)) for i, a in enumerate(values) for b in values[i + 1 :] if (int(a) ^ int(b)).bit_count() <= 2}
    orders, lead = simhash.bit_orders(2)
    found = set()
    for order in orders:
        placed = simhash._reordered(values, order)
        by = np.argsort(placed)
        found |= {tuple(sorted((int(values[by[a]]), int(values[by[b]])))) for a, b in zip(*simhash.trie_links(placed[by], lead, 2))}
    assert found == want


def test_repeated_passages(spark, odd_rows, monkeypatch):
    rows = [r for r in odd_rows if r[0] is not None]
    rows += [(90, "ab" * 300, "a"), (91, "b" + "ab" * 100 + "c" * 70, "a"), (92, rows[63][1][500:9000] + "!", "b")]
    seen, want = set(), {}
    for i, text in sorted({(i, t or "") for i, t, _ in rows}):
        data, gone = text.encode(), bytearray(len(text.encode()))
        for at in range(len(data) - 19):
            if data[at : at + 20] in seen:
                gone[at : at + 20] = b"\1" * 20
            seen.add(data[at : at + 20])
        kept = bytes(b for b, g in zip(data, gone) if not g)
        want[i] = (len(data), sum(gone), len(bytes(gone).replace(b"\0", b" ").split()), kept)
    found = repeats.without_repeats(documents(spark, rows), 20, bucket_bytes=4000).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in found} == want
    assert repeats.without_repeats(documents(spark, [])).count() == 0

    # Rows that come twice lose no more than one would, also where a run ends inside of them.
    monkeypatch.setattr(repeats, "_RUN_SUFFIXES", 7)
    text = "one passage that two texts share"
    marks = [{"start": 0, "more": 12, "ahead": 3, "anchor": 5}]
    kind = repeats.pa.list_(repeats.pa.struct([(k, repeats.pa.int64() if k == "anchor" else repeats.pa.int32()) for k in marks[0]]))
    twice = repeats.pa.RecordBatch.from_arrays(
        [*(repeats.pa.array([v, v]) for v in (1, 1, 9)), repeats.pa.array([text] * 2), repeats.pa.array([marks] * 2, kind)],
        names=["doc_id", "doc", "text_hash", "text", "marks"],
    )
    runs = repeats.pa.Table.from_batches(repeats._runs(1, 20)([twice]))
    assert repeats._merged(20)(runs).num_rows == 0


def test_packing_places_every_token_once(spark, odd_rows):
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_file(VOCABULARY)
    want = Counter()
    for i, t, _ in odd_rows:
        ids = [*tokenizer.encode(t or "", add_special_tokens=False).ids, 1]
        for piece, at in enumerate(range(0, len(ids), 256)):
            part = np.array(ids[at : at + 256], "<u4").tobytes()
            want[(i, piece, at, len(part) // 4, packing.zlib.crc32(part))] += 1
    rows = packing.pack_documents(documents(spark, odd_rows), VOCABULARY, 256).collect()
    assert Counter(tuple(r)[:5] for r in rows) == want
    sequences = defaultdict(list)
    for r in rows:
        sequences[r.sequence_id].append((r.offset, r.length))
    for places in sequences.values():
        ends = [0, *np.cumsum([n for _, n in sorted(places)])]
        assert [at for at, _ in sorted(places)] == ends[:-1] and ends[-1] <= 256
    assert len(sequences) <= sum(r.length for r in rows) / 256 + 2
    assert packing.pack_documents(documents(spark, []), VOCABULARY).count() == 0


def test_packing_settles_shorter_pieces_too():
    """Best fit alone needs a fourth sequence: it puts 9 and 7 together, where 9 + 6 + 5 and 7 + 6 + 5 fit."""
    runs = packing.plan_bins({5: 2, 6: 2, 7: 1, 9: 1, 17: 1}, 20)
    assert {bin for _, _, _, bin, _ in runs} == {0, 1, 2}


def test_mix_meets_its_targets(spark, odd_rows):
    rows = mixing.words_taken(documents(spark, odd_rows), block_words=4).collect()
    assert sorted((r.doc_id or -1, r.size) for r in rows) == sorted((i or -1, len((t or "").split())) for i, t, _ in odd_rows)
    total = sum(r.size for r in rows)
    assert sum({r.source_size: r.target for r in rows}.values()) == pytest.approx(total)
    for size, target in {(r.source_size, r.target) for r in rows}:
        assert abs(sum(r.taken for r in rows if r.source_size == size) - target) <= 4
    assert all(r.taken <= 3 * r.size for r in rows)
    again = mixing.words_taken(documents(spark, odd_rows).repartition(7), block_words=4).collect()
    assert Counter(map(tuple, again)) == Counter(map(tuple, rows))
    mixed = mixing.mixed_documents(documents(spark, odd_rows[:60]), block_words=4)
    assert mixed.columns == SCHEMA.replace(" long", "").replace(" string", "").replace(" int", "").split(", ")
    taken = mixing.words_taken(documents(spark, odd_rows[:60]), block_words=4).agg(F.sum("taken")).first()[0]
    assert sum(len(r.text.split()) for r in mixed.collect()) == taken
    assert mixing.words_taken(documents(spark, [])).count() == 0


def test_mix_draws_source_counts_for_each_shard(spark):
    sizes = {"a": 9000, "b": 3000, "c": 600, None: 5000}
    rows = [(i, "w " * 100, s) for i, s in enumerate(s for s, n in sizes.items() for _ in range(n // 100))]
    docs = documents(spark, rows)
    # Targets by weight 1, 2, 3, 1, level by level: what a source can't give is shared by the others.
    left, open_sources, targets = sum(sizes.values()), dict(zip(sizes, (1, 2, 3, 1))), {}
    while open_sources:
        share = {s: left * w / sum(open_sources.values()) for s, w in open_sources.items()}
        full = {s: 3 * sizes[s] for s in share if share[s] > 3 * sizes[s]} or share
        targets |= full
        left -= sum(full.values())
        open_sources = {s: w for s, w in open_sources.items() if s not in full}
    table, mix = mixing.mix_sources(docs, block_words=5, shard_slots=50)
    found = {(r.source, r.source_size): r.target for r in table.collect()}
    assert found == {(s, sizes[s]): pytest.approx(targets[s]) for s in sizes}

    slots = {(r.shard, r.slot): r.source for r in mix.join(table.select("row", "source"), "row").collect()}
    shards = {shard for shard, _ in slots}
    assert len(shards) == -(-len(slots) // 50)
    assert all(sorted(slot for s, slot in slots if s == shard) == list(range(sum(s == shard for s, _ in slots))) for shard in list(shards)[:5])
    counts = Counter((shard, source) for (shard, _), source in slots.items())
    for source in sizes:
        own = np.array([counts[shard, source] for shard in shards])
        # Draws vary by about their mean; an even spread would hardly vary at all.
        assert 0.4 < own.var() / own.mean() < 1.8


def test_archives_return_what_was_written(spark):
    page = "<p>" + "é" * 60 + "</p>"
    rows = [(1, "http://a", page), (2, None, page), (3, "http://b c", "short"), (4, "x", "short"), (5, "y", None), (6, "z", page + "\r\n\r\n")]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string")
    found = {r.page_id: tuple(r)[1:] for r in archives.archive_round_trip(pages).collect()}
    for i, _, html in rows:
        data = (html or "").encode()
        first = 1 if i == 2 else None
        assert found[i] == (len(data), hashlib.sha256(data).hexdigest(), "revisit" if first else "response", first)
    assert archives.archive_round_trip(pages.limit(0)).count() == 0


def test_archives_with_odd_pages_in_several_packages(spark, tmp_path):
    r = random.Random(8)
    long_page = "".join(r.choice("abcdefgh é") for _ in range(300_000))
    rows = [(i, f"http://a/{i}", f"<p>{i} " + "".join(r.choice("xyz ") for _ in range(500)), 1) for i in range(200)]
    rows += [(None, None, long_page, 2), (None, "b", "", 3), (500, "c", long_page, 4), (501, "d", long_page, 5), rows[3], rows[3]]
    pages = spark.createDataFrame(rows, "page_id long, url string, html string, bytes long").repartition(2)
    folder = tmp_path.as_uri()
    packages = archives.write_packages(archives.with_first_copies(pages), folder, package_bytes=20_000)
    assert packages.count() > 3
    found = archives.read_packages(packages, folder, range_bytes=4_000).collect()
    want = Counter()
    for i, _, html, _ in rows:
        revisit = html == long_page and i != 500
        want[None if i is None else str(i), len(html.encode()), None if revisit else html, "500" if revisit else None] += 1
    assert Counter((r.page_id, r.payload_bytes, r.html, r.refers_to) for r in found) == want


def test_packages_of_other_tools_are_read(spark, tmp_path):
    """Two archives, a gzipped and a plain index, SHA-1 digests, and records that no index lists; all made up here."""

    def record(kind, name, payload, digest):
        http = b"HTTP/1.1 200 OK\r\ncontent-type:text/html\r\n\r\n" + payload
        head = f"WARC/1.0\r\nWARC-Type: {kind}\r\nWARC-Record-ID: <urn:uuid:{name}>\r\n{digest}Content-Length: {len(http)}\r\n\r\n"
        return gzip.compress(head.encode() + http + b"\r\n\r\n")

    want, members, lines = {}, {}, {"a.warc.gz": [], "b.warc.gz": []}
    for archive in lines:
        data = record("warcinfo", "info", b"", "")
        for i in range(40):
            payload = f"{archive} {i} ".encode() * 20 + b"\xff"
            sha1 = base64.b32encode(hashlib.sha1(payload).digest()).decode()
            made = record("response", f"{archive}-{i}", payload, f"WARC-Payload-Digest: sha1:{sha1}\r\n")
            if i % 7:
                entry = {"url": "http://x/", "offset": str(len(data)), "length": str(len(made)), "filename": archive}
                lines[archive].append(f"x)/ 20200101000000 {json.dumps(entry)}")
            data += made
            want[f"urn:uuid:{archive}-{i}"] = (hashlib.sha256(payload).hexdigest(), payload.decode(errors="replace"))
        members[archive] = data
    path = str(tmp_path / "other.wacz")
    with zipfile.ZipFile(path, "w") as zipped:
        zipped.writestr("datapackage.json", "{}")
        zipped.writestr("archive/a.warc.gz", members["a.warc.gz"])
        zipped.writestr("archive/b.warc.gz", members["b.warc.gz"])
        zipped.writestr("indexes/a.cdx.gz", gzip.compress("\n".join(lines["a.warc.gz"]).encode()))
        zipped.writestr("indexes/b.cdxj", "\n".join(lines["b.warc.gz"]), zipfile.ZIP_DEFLATED)
    packages = spark.createDataFrame([(path, os.path.getsize(path))], "package string, bytes long")
    found = archives.read_packages(packages, tmp_path.as_uri(), range_bytes=500).collect()
    assert len(found) == len(want)
    assert {r.page_id: (r.payload_digest, r.html) for r in found} == want


def test_nearest_neighbours_match_brute_force(spark):
    rng = np.random.default_rng(1)
    vectors = rng.normal(size=(300, 8)).astype(np.float32)
    vectors[50:90] = vectors[0]
    rows = [(i, [float(x) for x in v], 0) for i, v in enumerate(vectors)]
    rows += [(300, None, 0), (320, [0.0] * 8, 0), (340, [1.0, None] * 4, 0), (360, [float("nan")] * 8, 0), (380, [1.0], 0)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>, score int")
    found = neighbours.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, k=5, recall=1.0).collect()
    scores = vectors.astype(float) @ vectors.astype(float).T
    for query in range(0, 300, 20):
        best = sorted((i for i in range(300) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:5]
        own = sorted((r for r in found if r.query_id == query), key=lambda r: r.rank)
        assert [r.vec_id for r in own] == best
        assert [r.score for r in own] == pytest.approx([scores[query, i] for i in best])
    assert {r.query_id for r in found} == set(range(0, 300, 20))
    assert neighbours.nearest_by_inner_product(table.limit(0), F.lit(True)).count() == 0


def test_clustered_neighbours_are_found_in_few_leaves(spark):
    rng = np.random.default_rng(4)
    vectors = (rng.normal(size=(60, 1, 16)) + 0.15 * rng.normal(size=(60, 100, 16))).reshape(-1, 16)
    vectors /= np.linalg.norm(vectors, axis=1, keepdims=True)
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)]
    # A repeated row counts once; of two vectors with one id, the greater does.
    rows += [rows[0], rows[7], (3, [-9.0] + [0.0] * 15)]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    found = defaultdict(list)
    for r in neighbours.nearest_by_inner_product(table, F.col("vec_id") % 20 == 0, k=10, leaf_rows=50).collect():
        found[r.query_id].append(r.vec_id)
    hits = 0
    for query in range(0, 6000, 20):
        scores = vectors @ vectors[query]
        scores[query] = -9
        assert len(found[query]) == len(set(found[query])) == 10
        hits += len(set(found[query]) & set(np.argsort(-scores)[:10].tolist()))
    assert hits >= 0.9 * 3000

    nodes = table.limit(6000).select(F.col("vec_id").alias("node"), F.col("embedding").alias("vector"))
    truth = neighbours.true_neighbours(nodes, nodes.where("node % 20 = 0"), 10)
    assert len(truth) == 200 and all(len(near) == 10 for _, near in truth)
    leaves = []
    for count in (6000, 6_000_000):  # the same vectors as a sample of more
        forest, visits = neighbours.cheapest_forest(vectors, count, 1.0, truth, 10, 0.95, 4, 50)
        leaves.append((forest.leaf >= 0).sum())
        assert visits < leaves[-1] / 5
    assert leaves[1] >= 4 * leaves[0]


def test_section_tokens_add_up(spark, odd_rows):
    encoder, _ = token_counts.load_encoder(RANKS)
    rows = [(i, (t or "").replace(" x", "\n\n\nx").replace("alpha", "a\r\n"), s) for i, t, s in odd_rows[:66] if i is not None]
    rows.append((900, "a\n" + " " * 1_000_000 + "b\nc", "a"))
    for rule in token_counts.RULES:
        found = defaultdict(list)
        for r in token_counts.section_token_counts(documents(spark, rows), RANKS, rule).collect():
            found[r.doc_id].append((r.section, r.start, r.end, r.tokens))
        for i, text, _ in rows:
            own = sorted(found[i])
            assert [text[a:b] for _, a, b, _ in own] == [*(x + "\n" for x in text.split("\n")[:-1]), text.split("\n")[-1]]
            assert sum(n for *_, n in own) == len(encoder.encode(text))
    first, last, starts = np.array([0, 2, 6]), np.array([1, 6, 7]), np.array([0, 4, 7])
    assert [list(token_counts.section_of_tokens(first, last, starts, r)) for r in token_counts.RULES] == [[0, 0, 1], [0, 1, 2], [0, 1, 1]]
    assert token_counts.section_token_counts(documents(spark, []), RANKS).count() == 0


def test_toxic_texts_are_found(spark):
    r = random.Random(9)
    clean = [f"word{i}" for i in range(300)]
    rows, labels = [], []
    for i in range(600):
        words = [r.choice(clean) for _ in range(r.randint(5, 80))]
        toxic = i % 5 == 0
        for _ in range(3 * toxic):
            words[r.randrange(len(words))] = r.choice(["blarg", "snerk", "vloop"])  # stand-ins for insults
        rows.append((i, " ".join(words), "a"))
        labels.append((i, int(toxic)))
    docs = documents(spark, [*rows, (900, None, "a"), (901, "", "a"), (None, "word1", "a")])
    table = spark.createDataFrame(labels, "doc_id long, toxic int")
    field = toxicity.learn_spans(docs, table, F.col("doc_id") % 2 == 0)
    found = {x.doc_id: x for x in toxicity.score_toxicity(docs, field).collect()}
    assert len(found) == 603 and found[900].score == found[901].score == 0
    wrong = [i for i, toxic in labels if i % 2 and (found[i].score >= 0.7) != bool(toxic)]
    assert len(wrong) <= 6
    assert all(rows[i][1][s.start : s.end].split()[0] in ("blarg", "snerk", "vloop") for i in range(5, 600, 10) for s in found[i].spans)
    none = toxicity.learn_spans(docs, table.limit(0), F.lit(True))
    assert max(x.score for x in toxicity.score_toxicity(docs, none).collect()) < 0.7


def test_every_labelled_text_counts(spark):
    """A word that few of several thousand clean texts hold is learned from all of them."""
    rows = [(i, "plain words here" + " seldom" * (i % 500 == 0), "a") for i in range(3000)]
    labels = spark.createDataFrame([(i, 0) for i, _, _ in rows], "doc_id long, toxic int")
    field = toxicity.learn_spans(documents(spark, rows), labels, F.lit(True))
    assert "seldom" in field.words  # used 6 times in all, and a word needs 5 uses for a weight of its own


def test_languages_are_told_apart(spark):
    r = random.Random(4)
    parts = {"aa": "the and ing ion er".split(), "bb": "der und ung ß ich".split(), "cc": "que les é eau oi".split()}
    rows = []
    for i in range(240):
        lang = r.choice(list(parts))
        rows.append((i, " ".join("".join(r.choices(parts[lang], k=3)) for _ in range(30)), lang))
    rows += [(300, None, "aa"), (301, "12 -- ?", "aa"), (302, "世界", None), (303, "", None), (304, "½ ² Ⅷ ①", "aa")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {x.doc_id: x for x in language.identify_languages(docs, F.col("doc_id") % 2 == 0, max_distance=1.0).collect()}
    assert sum(found[i].lang_pred != lang for i, _, lang in rows[1:240:2]) <= 2
    assert {found[i].lang_pred for i in (300, 301, 303, 304)} == {"und"} and found[302].lang_pred in parts
    assert all(0 <= x.score <= 1 for x in found.values())
    assert language.identify_languages(docs.limit(0), F.lit(True)).count() == 0
    # By default, texts unlike all that was learned have no language.
    found = {x.doc_id: x.lang_pred for x in language.identify_languages(docs, F.col("doc_id") % 2 == 0).collect()}
    assert found[302] == "und"
    assert sum(found[i] != lang for i, _, lang in rows[1:240:2]) <= 2


def test_every_labelled_language_is_learned(spark):
    r = random.Random(6)
    letters = "abcdefghijklmnopqrstuvwxyz"
    parts = {f"l{i:02}": ["".join(r.choices(letters, k=4)) for _ in range(5)] for i in range(60)}
    rows = [(i, " ".join(r.choices(parts[f"l{i % 60:02}"], k=30)), f"l{i % 60:02}") for i in range(360)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string")
    found = {x.doc_id: x.lang_pred for x in language.identify_languages(docs, F.col("doc_id") < 240).collect()}
    assert all(found[i] == lang for i, _, lang in rows[240:])
