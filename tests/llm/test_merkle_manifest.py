"""The manifest against a plain recursive version."""

import hashlib
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F

from shelfcast.llm.merkle_manifest import build_manifest

SCHEMA = "doc_id long, source string, lang string, n_chars long, text string, place string, root string"


def digest(text):
    return hashlib.sha256(text.encode()).hexdigest()


def leaf(row):
    return digest("".join("-" if v is None else f"{len(str(v).encode())}:{v}" for v in row[:5]))


def tree(nodes):
    """The top of a tree and, for each leaf, the sibling digests level by level."""
    proofs, groups = [""] * len(nodes), [[i] for i in range(len(nodes))]
    while len(nodes) > 1:
        runs = range(0, len(nodes), 8)
        for i, members in enumerate(groups):
            start = i - i % 8
            for m in members:
                proofs[m] += "".join(nodes[start:i] + nodes[i + 1 : start + 8])
        nodes = [digest("".join(nodes[i : i + 8])) for i in runs]
        groups = [sum(groups[i : i + 8], []) for i in runs]
    return nodes[0], proofs


def brute(rows):
    trees = defaultdict(list)
    for row in rows:
        trees[row[2]].append((row[0] is not None, row[0] or 0, leaf(row), row))
    langs = sorted(trees, key=lambda x: (x is not None, (x or "").encode()))
    tops = [tree([x[2] for x in sorted(trees[lang], key=lambda x: x[:3])]) for lang in langs]
    root, upper = tree([top for top, _ in tops])
    out = []
    for lang, (top, proofs), above in zip(langs, tops, upper):
        for (_, _, own, row), proof in zip(sorted(trees[lang], key=lambda x: x[:3]), proofs):
            out.append((row[0], own, top, root, proof + above))
    return out


def invented_rows(count, langs, seed=1):
    """Made-up rows with nulls, equal ids and repeated rows."""
    rng = random.Random(seed)
    rows = []
    for i in range(count):
        text = rng.choice([None, "", "É a\n", "Same", f"text {i}"])
        rows.append((rng.choice([i, i, i, i // 2, None]), rng.choice(["web", None]), rng.choice(langs), rng.choice([i, None]), text, "x", "y"))
    return rows + rows[:3]


@pytest.mark.parametrize(
    "count, langs",
    [(1, ["en"]), (3, ["en", "", None]), (9, ["en"]), (90, ["en"]), (400, ["en"] * 20 + ["", None, "é", "z"]), (300, [str(i) for i in range(99)])],
)
def test_matches_plain_version(spark, count, langs):
    rows = invented_rows(count, langs)
    # Two levels a block make several tiers of a few hundred rows.
    got = build_manifest(spark.createDataFrame(rows, SCHEMA), height=2).collect()
    assert all(r.verified and r.folded_root == r.root for r in got)
    assert sorted([tuple(r)[:5] for r in got], key=str) == sorted(brute(rows), key=str)


def test_changed_texts_fail(spark):
    rows = [(i, "web", "en", 1, f"Text {i}", "x", "y") for i in range(30)]
    docs = spark.createDataFrame(rows, SCHEMA)
    now = F.when(F.col("doc_id") == 11, F.lit("other")).when(F.col("doc_id") == 12, F.lower("text")).otherwise(F.col("text"))
    got = {r.doc_id: r for r in build_manifest(docs, now).collect()}
    assert sorted(i for i, r in got.items() if not r.verified) == [11, 12]
    changed = [(*r[:4], "other" if r[0] == 11 else r[4]) for r in rows]
    assert got[11].folded_root == brute(changed)[0][3]


def test_empty_table(spark):
    assert build_manifest(spark.createDataFrame([], SCHEMA)).collect() == []
