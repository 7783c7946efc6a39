"""Nearest neighbours against brute force."""

import numpy as np

from tidewater.llm import neighbours


def brute_force(vectors, queries, k=5):
    ids, table = np.array([v for v, _ in vectors]), np.array([x for _, x in vectors], float)
    out = {}
    for query_id, query in queries:
        score = (table * query).sum(axis=1) / np.linalg.norm(table, axis=1) / np.linalg.norm(query)
        order = [i for i in np.lexsort((ids, -score.round(12))) if ids[i] != query_id][:k]
        out[query_id] = [int(ids[i]) for i in order]
    return out


def test_recall_and_order(spark, monkeypatch):
    monkeypatch.setattr(neighbours, "BLOCK_VECTORS", 100)
    rng = np.random.default_rng(4)
    centres = rng.standard_normal((30, 16))
    rows = [(i, (centres[i % 30] + 0.4 * rng.standard_normal(16)).tolist()) for i in range(1500)]
    rows += [(2000 + i, rows[7][1]) for i in range(300)]  # one very common vector
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = {}
    for r in neighbours.nearest_neighbours(frame, frame.where("vec_id % 50 = 0")).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append(r.vec_id)
    want = brute_force(rows, [r for r in rows if r[0] % 50 == 0])
    assert got[2000] == want[2000] == [7, 2001, 2002, 2003, 2004]
    assert np.mean([len(set(got[q]) & set(want[q])) / 5 for q in want]) >= 0.9


def test_odd_vectors_take_no_part(spark):
    rows = [(0, [1.0, 0.0]), (1, [1.0, 1.0]), (2, None), (3, [0.0, 0.0]), (4, [None, 1.0]), (5, [float("nan"), 1.0]), (None, [1.0, 0.0]), (6, [2.0, 0.1]), (6, [2.0, 0.1]), (7, []), (8, [1e-200, 1e-200])]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = [(r.query_id, r.rank, r.vec_id) for r in neighbours.nearest_neighbours(frame, frame.where("vec_id = 0 or vec_id = 3")).orderBy("rank").collect()]
    assert got == [(0, 1, 6), (0, 2, 1), (0, 3, 8)]
    empty = frame.where("vec_id = 2")
    assert neighbours.nearest_neighbours(empty, empty).count() == 0
