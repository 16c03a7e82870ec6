"""Near words, forms and roots against a comparison of all pairs."""

import random
import re
from collections import Counter

import pytest

from shelfcast.llm.spelling_variants import Acceptor, group_spellings, near_words


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(a) == len(b):
        return sum(x != y for x, y in zip(a, b)) == 1
    return len(a) + 1 == len(b) and any(b[:i] + b[i + 1 :] == a for i in range(len(b)))


def brute(texts, least_length, least_count):
    counts = Counter(w for t in texts if t for w in re.findall("[a-zÀ-ÿ]+", re.sub("[A-Z]", lambda m: m[0].lower(), t)))
    counts = {w: n for w, n in counts.items() if len(w) >= least_length and n >= least_count}
    forms, near = {}, {}
    for word, n in counts.items():
        others = sorted((-m, w) for w, m in counts.items() if one_edit(word, w))
        near[word] = len(others)
        forms[word] = others[0][1] if others and -others[0][0] >= 5 * n else None
    rows = []
    for word, n in counts.items():
        root = word
        while forms[root]:
            root = forms[root]
        rows.append((word, forms[word], root, n, near[word], counts.get(forms[word])))
    return sorted(rows)


def test_acceptor_pairs():
    rng = random.Random(3)
    for _ in range(50):
        words = {"".join(rng.choices("abc", k=rng.randint(0, 6))) for _ in range(60)}
        got = [tuple(sorted(p)) for p in Acceptor(list(words)).one_edit_apart()]
        assert len(got) == len(set(got))
        assert set(got) == {(a, b) for a in words for b in words if a < b and one_edit(a, b)}


@pytest.mark.parametrize("seed", [1, 2])
def test_matches_all_pairs(spark, seed):
    rng = random.Random(seed)
    words = ["".join(rng.choices("abé", k=rng.randint(1, 9))) for _ in range(300)] + ["A" * 2000, "a" * 2001]
    # Made-up texts in which few words are frequent, so that forms lead to other forms.
    texts = [None, "", "1 2 -", *(" ".join(rng.choices(words, [1 / (i + 1) ** 1.5 for i in range(302)], k=200)) for _ in range(40))]
    texts += ["A" * 2000 + "-" + "a" * 2001] * 7 + [" ".join([w] * n) for w, n in [("stairs", 3), ("stairz", 15), ("stairzz", 75), ("staiirzz", 375)]]
    docs = spark.createDataFrame([(t, "x", 1) for t in texts], "text string, word string, n long")
    got = group_spellings(docs, least_length=3, least_count=2).collect()
    assert sorted(map(tuple, got), key=lambda r: r[0]) == brute(texts, 3, 2)
    roots = {r.word: r.root for r in got}
    assert roots["stairs"] == "staiirzz"


def test_empty_tables(spark):
    assert near_words(spark.createDataFrame([], "word string, n long")).collect() == []
    assert group_spellings(spark.createDataFrame([], "text string")).collect() == []
