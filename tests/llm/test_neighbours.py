"""Nearest vectors against brute force, with every list searched."""

from __future__ import annotations

import numpy as np

from tessera.llm.neighbours import nearest_neighbours


def test_searching_every_list_finds_the_nearest(spark):
    vectors = np.random.default_rng(3).normal(size=(300, 8))
    unusable = [(900, None), (901, [0.0] * 8), (902, [float("nan")] + [1.0] * 7), (None, [1.0] * 8)]
    rows = spark.createDataFrame([(k, v) for k, v in enumerate(vectors.tolist())] + unusable, "vec_id long, embedding array<double>")
    found = nearest_neighbours(rows, rows.where("vec_id % 50 = 0"), k=5, list_size=40, ratio=100.0).collect()
    unit = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    cosine = unit @ unit.T
    np.fill_diagonal(cosine, -np.inf)
    expected = {(q, r + 1): int(v) for q in range(0, 300, 50) for r, v in enumerate(np.argsort(-cosine[q])[:5])}
    assert {(r.query_id, r.rank): r.vec_id for r in found} == expected
    assert all(abs(r.score - cosine[r.query_id, r.vec_id]) < 1e-12 for r in found)


def test_repeated_rows_take_one_place(spark):
    rows = [(k, [1.0, k / 10]) for k in range(8)]
    vectors = spark.createDataFrame(rows + [rows[1]] * 9, "vec_id long, embedding array<double>")
    found = nearest_neighbours(vectors, vectors.where("vec_id = 0"), k=5).orderBy("rank").collect()
    assert [r.vec_id for r in found] == [1, 2, 3, 4, 5]
