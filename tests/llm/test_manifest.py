"""The Merkle manifest against a plain recursive version. All texts are made up for the tests."""

from __future__ import annotations

import hashlib
from collections import Counter

import pytest
from pyspark.sql import functions as F

from tillwatch.llm.manifest import check_documents


def _h(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def _leaf(row, text) -> str:
    fields = [row[0], row[1], row[2], row[3], text]
    return _h("".join("-" if f is None else f"{len(str(f).encode())}:{f}" for f in fields))


def _climb(nodes: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root over ``nodes`` and each node's neighbours (left, right), level by level."""
    ways, own = [[] for _ in nodes], list(range(len(nodes)))
    while len(nodes) > 1:
        for leaf, at in enumerate(own):
            run = at // 16 * 16
            ways[leaf].append(("".join(nodes[run:at]), "".join(nodes[at + 1 : run + 16])))
            own[leaf] = at // 16
        nodes = [_h("".join(nodes[i : i + 16])) for i in range(0, len(nodes), 16)]
    return nodes[0], ways


def _expected(rows) -> Counter:
    sources = sorted({r[1] for r in rows}, key=lambda s: (s is not None, (s or "").encode()))
    trees = {}
    for s in sources:
        own = [(r[0] is not None, r[0] or 0, _leaf(r, r[4]), r) for r in rows if r[1] == s]
        own.sort(key=lambda x: x[:3])
        trees[s] = own, *_climb([leaf for _, _, leaf, _ in own])
    root, tops = _climb([trees[s][1] for s in sources])
    out = Counter()
    for s, top in zip(sources, tops):
        own, subroot, ways = trees[s]
        for (_, _, leaf, row), way in zip(own, ways):
            node = _leaf(row, row[5])
            for left, right in way + top:
                node = _h(left + node + right)
            proof = _h("".join(left + right for left, right in way + top))
            out[(row[0], leaf, subroot, root, proof, node, node == root)] += 1
    return out


def _documents(spark, rows):
    schema = "doc_id long, source string, lang string, n_chars int, text string, now string, tree int, block string"
    return spark.createDataFrame([(*r, 1, "x") for r in rows], schema).repartition(5)


@pytest.mark.parametrize("height", [1, 3])
def test_equals_plain_version(spark, height):
    rows = []
    for i in range(700):  # one source holds most rows; with a height of 1 its tree has three tiers
        text = f"Text {i} épée" if i % 9 else None
        source = "big" if i % 10 else [None, "", "Z", "é", "a"][i // 10 % 5]
        rows.append((i * 7, source, "en" if i % 4 else None, i if i % 3 else None, text, text.lower() if text and i % 5 == 0 else text))
    rows += [rows[11]] * 3 + [(None, "big", "en", 1, "x", "x"), (None, "big", None, None, None, None), (1 << 60, "one", "en", 5, "Y" * 5000, "y")]
    got = Counter(map(tuple, check_documents(_documents(spark, rows), "now", height).collect()))
    assert got == _expected(rows)
    assert {verified for *_, verified in got} == {True, False}


def test_many_sources_and_few_rows(spark):
    rows = [(i, f"source {i % 40}", "en", 1, "same text", "same text") for i in range(90)]
    assert Counter(map(tuple, check_documents(_documents(spark, rows), "now", 1).collect())) == _expected(rows)
    one = [(5, None, None, None, "Alone", "Alone")]
    (row,) = check_documents(_documents(spark, one).withColumn("now", F.col("text"))).collect()
    assert row.leaf == row.subroot == row.root == row.folded_root and row.proof_sha256 == _h("") and row.verified
    assert check_documents(_documents(spark, [])).count() == 0
