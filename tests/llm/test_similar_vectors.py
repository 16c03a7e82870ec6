"""Vector links against brute force on small invented vectors."""

import numpy as np
import pytest

from shelfcast.llm import similar_vectors
from shelfcast.llm.similar_vectors import find_similar_vectors


def test_links_match_brute_force(spark):
    rng = np.random.default_rng(6)
    centres = rng.standard_normal((300, 24))
    rows = []
    for k in range(700):
        x = centres[0 if k % 3 == 0 else k % 300] + rng.standard_normal(24) * rng.choice([0, 0.2, 0.3])
        rows.append((k, x.astype(np.float32).tolist(), k % 2))
    rows += [(800, None, 1), (801, [0.0] * 24, 1), (802, [None] * 24, 1), (803, [float("nan")] * 24, 1), (804, rows[0][1], None), (805, [1.0], 1)]
    good = [r for r in rows if r[0] < 700]
    units = np.array([x for _, x, _ in good], np.float64)
    units /= np.linalg.norm(units, axis=1, keepdims=True)
    same = np.array([c for _, _, c in good])
    near = (units @ units.T >= 0.93) & (same[:, None] == same) & ~np.eye(len(good), dtype=bool)
    label = np.arange(len(good))
    for _ in range(len(good)):
        label = np.minimum(label, np.where(near, label, len(good)).min(axis=1))
    docs = spark.createDataFrame(rows, "vec_id long, embedding array<float>, label int").repartition(3)
    got = {r.vec_id: r for r in find_similar_vectors(docs).collect()}
    assert len(got) == len(rows)
    found = np.array([got[k].n_links for k in range(len(good))])
    assert found.sum() >= 0.97 * near.sum() and (found <= near.sum(axis=1)).all()
    assert np.mean([got[k].component_id == label[k] for k in range(len(good))]) > 0.97
    assert all(got[k].n_links == 0 and got[k].component_id == k and got[k].kept for k in range(800, 806))
    assert find_similar_vectors(docs.limit(0)).count() == 0


def test_full_neighbour_lists_hide_no_other_group(spark):
    rng = np.random.default_rng(3)
    x, y = np.linalg.qr(rng.standard_normal((24, 2)))[0].T
    ends = [x, 0.95 * x + np.sqrt(1 - 0.95**2) * y]
    for noise in (0, 0.002):  # equal copies, and copies that differ a little
        rows = [(k, (ends[k % 2] + noise * rng.standard_normal(24)).tolist(), 1) for k in range(40)]
        rows += [(k, rng.standard_normal(24).tolist(), 1) for k in range(40, 400)]
        got = find_similar_vectors(spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")).where("vec_id < 40").collect()
        assert {(r.n_links, r.component_id, r.kept) for r in got} == {(39, 0, True), (39, 0, False)}


def test_a_large_group_does_not_hide_lost_pairs(spark, monkeypatch):
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((31, 24))
    rows = [(k, (centres[0 if k < 300 else k % 30 + 1] + 0.01 * rng.standard_normal(24)).tolist(), 1) for k in range(360)]
    vectors = spark.createDataFrame(rows, "vec_id long, embedding array<double>, label int")
    points = similar_vectors.unit_vectors(vectors.withColumnRenamed("vec_id", "id")).selectExpr("*", "1L as copies")
    found = spark.range(300).selectExpr("id", "299L as n_links")
    assert similar_vectors.audit(points, found, 0.93) == (0, True)
    whole = found.union(spark.range(300, 360).selectExpr("id", "1L"))
    assert similar_vectors.audit(points, whole, 0.93) == (1, True)
    monkeypatch.setattr(similar_vectors, "ATTEMPTS", 1)
    monkeypatch.setattr(similar_vectors, "neighbour_graph", lambda points, known=None: points.selectExpr("id as a", "id as b").limit(0))
    with pytest.raises(RuntimeError, match="recall 0.000"):
        find_similar_vectors(vectors)
