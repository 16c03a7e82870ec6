"""Passage and byte-string removal against brute-force versions on small invented texts."""

import hashlib
import random
from collections import defaultdict

import pytest

from shelfcast.llm.repeated_bytes import remove_repeated_bytes
from shelfcast.llm.shared_passages import remove_shared_passages


def invented_texts(seed, count, words):
    """Made-up texts of few different words, with copies, shared passages and odd rows."""
    rng = random.Random(seed)
    vocabulary = ["a", "B", "b", "é", "日本", "word", "x" * 30, "to"]
    shared = [" ".join(rng.choices(vocabulary, k=rng.randint(12, 40))) for _ in range(4)]
    texts = [None, "", " \n\t ", "a " * 60, "one"]
    while len(texts) < count:
        parts = [" ".join(rng.choices(vocabulary, k=rng.randint(0, words))) for _ in range(3)]
        parts.insert(rng.randint(0, 3), rng.choice(shared) if rng.random() < 0.6 else "")
        texts.append(rng.choice([" ", "\n", "\t "]).join(parts) if rng.random() < 0.8 else rng.choice(texts))
    return list(enumerate(texts))


def brute_passages(rows, window):
    first = {}
    for i, text in sorted(rows):
        words = (text or "").split()
        for k in range(len(words) - window + 1):
            first.setdefault(tuple(words[k : k + window]), i)
    out = {}
    for i, text in rows:
        words = (text or "").split()
        gone = set()
        for k in range(len(words) - window + 1):
            if first[tuple(words[k : k + window])] < i:
                gone.update(range(k, k + window))
        out[i] = (len(words), len(gone), " ".join(w for k, w in enumerate(words) if k not in gone))
    return out


def test_shared_passages_match_brute_force(spark):
    rows = invented_texts(3, 150, 30)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {r.doc_id: (r.n_words, r.n_removed, r.kept_text) for r in remove_shared_passages(docs).collect()}
    want = brute_passages(rows, 13)
    assert got == want
    assert sum(n for _, n, _ in want.values()) > 500


def test_passages_of_rows_with_null_or_equal_ids(spark):
    text = " ".join(map(str, range(20)))
    docs = spark.createDataFrame([(1, text), (1, text), (None, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 9, r.n_removed) for r in remove_shared_passages(docs).collect())
    assert got == [(1, 0), (1, 0), (9, 20)]


def brute_bytes(rows, window):
    seen = defaultdict(int)
    texts = {i: (t or "").encode() for i, t in rows}
    for t in texts.values():
        for k in range(len(t) - window + 1):
            seen[t[k : k + window]] += 1
    out = {}
    for i, t in texts.items():
        gone = [False] * len(t)
        for k in range(len(t) - window + 1):
            if seen[t[k : k + window]] > 1:
                gone[k : k + window] = [True] * window
        spans = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        kept = bytes(b for b, g in zip(t, gone) if not g)
        out[i] = (len(t), sum(gone), spans, hashlib.sha256(kept).hexdigest())
    return out


@pytest.mark.parametrize("window", [40, 100])
def test_repeated_bytes_match_brute_force(spark, window):
    rows = invented_texts(window, 120, 25)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(5)
    got = {
        r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, hashlib.sha256(r.kept).hexdigest())
        for r in remove_repeated_bytes(docs, window).collect()
    }
    want = brute_bytes(rows, window)
    assert got == want
    assert sum(x[1] for x in want.values()) > 500


@pytest.mark.parametrize("operator", [remove_shared_passages, remove_repeated_bytes])
def test_empty_table_and_clashing_columns(spark, operator):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert operator(empty).count() == 0
    more = spark.createDataFrame([(1, "a b", 5, "x")], "doc_id long, text string, shard int, keys string")
    assert operator(more).count() == 1
