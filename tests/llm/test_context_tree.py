"""The context-tree model: a true distribution that has learnt the structure of held-out text."""

import random

import numpy as np
import pytest

from shelfcast.llm.context_tree import DEPTH, code_lengths, grams, log_gamma, score_texts, shallow_estimates


def test_log_gamma():
    from math import lgamma

    x = np.array([0.5, 1, 1.5, 7, 100, 1e6])
    assert np.allclose(log_gamma(x), [lgamma(v) for v in x], rtol=1e-7, atol=1e-7)


def test_next_byte_probabilities_sum_to_one():
    data = np.frombuffer(b"abracadabra abracadabra the cat" * 5, np.uint8)
    gram, _ = grams(data, np.array([0, len(data)]))
    pairs = np.zeros((256, 256), int)
    np.add.at(pairs, ((gram >> np.uint64(8 * DEPTH)).astype(int), (gram & np.uint64(255)).astype(int)), 1)
    shallow = shallow_estimates(pairs)
    trained, counts = np.unique(gram, return_counts=True)
    for context in (gram[40], gram[0], np.uint64(0x7A << 40)):
        asked = (context & ~np.uint64(255)) | np.arange(256, dtype=np.uint64)
        keys = np.union1d(trained, asked)
        known = np.zeros(len(keys), int)
        known[np.searchsorted(keys, trained)] = counts
        lengths = code_lengths(keys, known, shallow)
        assert 10 ** lengths[np.searchsorted(keys, asked)] @ np.ones(256) == pytest.approx(1, abs=1e-9)


def test_scores_of_held_out_and_odd_texts(spark):
    rng = random.Random(3)
    stems = ["ver", "lich", "keit", "ung", "ab", "ein", "schl"]
    text = lambda: " ".join("".join(rng.choices(stems, k=rng.randint(5, 8))) for _ in range(80))
    rows = [(i, text(), i % 5 > 0) for i in range(200)] + [(900, None, True), (901, "", False), (902, "zq", False)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, train boolean").repartition(3)
    got = {r.doc_id: r for r in score_texts(docs).collect()}
    held = [got[i] for i in range(0, 200, 5)]
    # The words are drawn evenly from seven stems: below one bit a byte, if the model has learnt them.
    assert max(r.bits_per_byte for r in held) < 1.3
    assert got[900].n_tokens == got[901].n_tokens == 1 and got[901].bits_per_byte is None
    assert (got[902].n_tokens, got[902].n_known) == (2, 1)
    assert score_texts(docs.limit(0)).count() == 0
