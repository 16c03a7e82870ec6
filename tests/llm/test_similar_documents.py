"""The shingle join against brute force on small invented texts."""

import random

import pytest

from shelfcast.llm.components import components
from shelfcast.llm.similar_documents import find_similar_documents


def least_reachable(ids, linked):
    """Smallest id reachable from each, by brute force."""
    label = {i: i for i in ids}
    changed = True
    while changed:
        changed = False
        for a, b in linked:
            low = min(label[a], label[b])
            if label[a] != low or label[b] != low:
                label[a] = label[b] = low
                changed = True
    return label


def test_components_of_chains_and_stars(spark):
    rng = random.Random(4)
    links = [(i, i + 1) for i in range(100, 160)] + [(999, i) for i in range(5)] + [(7, 7)]
    links += [(rng.randrange(1000, 1200), rng.randrange(1000, 1200)) for _ in range(90)]
    want = least_reachable({x for p in links for x in p}, links)
    got = {r.id: r.component for r in components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {i: c for i, c in want.items() if i != 7 and (i in got or c != i)}
    assert components(spark.createDataFrame([], "a long, b long")).count() == 0


@pytest.mark.parametrize("seed", [1, 2])
def test_join_matches_brute_force(spark, seed):
    rng = random.Random(seed)
    passage = [f"Common{i}" for i in range(30)]
    bases = [[f"w{b}x{i}" for i in range(rng.randint(3, 80))] for b in range(12)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "two words"), (4, "TWO  words"), (5, "two wordz")]
    for i in range(6, 200):
        words = list(rng.choice(bases))
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            words[rng.randrange(len(words))] = rng.choice(["new", f"n{i}"])
        if rng.random() < 0.4:
            words = passage + words
        rows.append((i, " ".join(words)))
    sets = {}
    for i, text in rows:
        words = (text or "").lower().split()
        sets[i] = {tuple(words[k : k + 5]) for k in range(max(1, len(words) - 4))} if words else set()
    linked = [
        (a, b) for a in sets for b in sets
        if a < b and sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b])
    ]
    label = least_reachable(sets, linked)
    docs = spark.createDataFrame(rows, "doc_id long, text string").repartition(3)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in find_similar_documents(docs).collect()}
    assert got == {i: (len(sets[i]), label[i]) for i in sets}


def test_empty_table_and_missing_ids(spark):
    assert find_similar_documents(spark.createDataFrame([], "doc_id long, text string")).count() == 0
    docs = spark.createDataFrame([(None, "a b c"), (1, "a b c"), (2, "a b c"), (2, "a b c")], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.component_id or 0) for r in find_similar_documents(docs).collect())
    assert got == [(0, 0), (1, 1), (2, 1), (2, 1)]
