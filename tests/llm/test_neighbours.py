"""Recall of the vector search against brute force, ties and odd vectors."""

import numpy as np

from logweave.llm import neighbours

SCHEMA = "id long, v array<float>"


def test_recall_against_brute_force(spark):
    rng = np.random.default_rng(3)
    centres = rng.normal(size=(30, 32))
    vectors = (centres[rng.integers(0, 30, 3000)] + 0.7 * rng.normal(size=(3000, 32))).astype(np.float32)
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(vectors)], SCHEMA)
    found = {}
    for r in neighbours.nearest(df, "id", "v", "id % 50 = 0", 5).collect():
        found.setdefault(r.query_id, set()).add(r.id)
    units = vectors / np.linalg.norm(vectors, axis=1, keepdims=True)
    near = units[::50] @ units.T
    near[np.arange(60), np.arange(0, 3000, 50)] = -2
    hits = sum(len(found[50 * q] & set(np.argsort(-row)[:5].tolist())) for q, row in enumerate(near))
    assert hits / 300 >= 0.9


def test_ties_odd_vectors_and_few_rows(spark):
    rows = [(0, [1.0, 0.0]), (3, [2.0, 0.0]), (2, [1.0, 0.0]), (4, [0.0, 0.0]), (5, None), (6, [float("nan"), 1.0]), (7, [0.0, 1.0])]
    got = neighbours.nearest(spark.createDataFrame(rows, SCHEMA), "id", "v", "id = 0", 5).orderBy("rank").collect()
    assert [(r["rank"], r.id, r.score) for r in got] == [(1, 2, 1.0), (2, 3, 1.0), (3, 7, 0.0)]
    assert neighbours.nearest(spark.createDataFrame([], SCHEMA), "id", "v", "id = 0", 5).count() == 0


def test_queries_without_clusters_visit_few_leaves():
    rng = np.random.default_rng(4)
    for rows in (2000, 8000):
        tree, visits = neighbours.fit(neighbours.unit(rng.normal(size=(rows, 64))), 8, 5)
        assert 1 < visits <= min(neighbours.MOST_VISITS, tree.leaves)
