"""Recall of the neighbour search against all cosines."""

import numpy as np

from linestats.llm.neighbours import nearest_neighbours


def test_recall_and_exact_scores(spark):
    rng = np.random.default_rng(3)
    x = rng.normal(size=(3000, 24)) + 2 * rng.normal(size=(12, 24))[rng.integers(0, 12, 3000)]
    x[100:400] = x[100]
    rows = [(i, v.tolist()) for i, v in enumerate(x)]
    rows += [(9000, None), (9001, [0.0] * 24), (9002, [float("nan")] * 24), (9003, [None] * 24), (9004, [1.0]), (None, x[0].tolist())]
    df = spark.createDataFrame([(*r, 0) for r in rows], "vec_id long, embedding array<double>, node int")
    queries = df.filter("vec_id % 25 = 0")
    got = {}
    for r in nearest_neighbours(df, queries).orderBy("query_id", "rank").collect():
        got.setdefault(r.query_id, []).append((r.vec_id, r.score))
    assert sorted(got) == list(range(0, 3000, 25))
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    hits = 0
    for q, found in got.items():
        near = unit @ unit[q]
        near[q] = -2
        exact = np.lexsort((np.arange(3000), -np.round(near, 12)))[:5]
        assert len(found) == 5 and all(abs(near[i] - s) < 1e-9 for i, s in found)
        hits += len(set(exact) & {i for i, _ in found})
    assert hits / (5 * len(got)) >= 0.9


def test_poor_first_edges_are_made_good(spark):
    """Few links, narrow steps and two sets of planes: the search must go on until it settles."""
    x = np.random.default_rng(5).normal(size=(12_000, 24))
    df = spark.createDataFrame([(i, v.tolist()) for i, v in enumerate(x)], "vec_id long, embedding array<double>")
    found = nearest_neighbours(df, df.filter("vec_id % 100 = 0"), degree=12, beam=16, tables=2).collect()
    unit = x / np.linalg.norm(x, axis=1, keepdims=True)
    exact = {q: set(np.argsort(-(unit @ unit[q]))[1:6]) for q in range(0, 12_000, 100)}
    assert sum(r.vec_id in exact[r.query_id] for r in found) / (5 * len(exact)) >= 0.8


def test_negative_and_repeated_ids(spark):
    rows = [(-50, [1.0, 0.1]), (0, [1.0, 0.0]), (0, [0.0, 1.0]), (0, [0.0, 1.0]), (7, [0.1, 1.0])]
    df = spark.createDataFrame(rows, "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(-50, 1, 7), (-50, 2, 0), (0, 1, 7), (0, 2, -50), (7, 1, 0), (7, 2, -50)]


def test_few_and_no_vectors(spark):
    df = spark.createDataFrame([(1, [1.0, 0.0]), (2, [1.0, 1.0]), (3, [2.0, 0.0])], "vec_id long, embedding array<double>")
    got = nearest_neighbours(df, df).collect()
    assert sorted((r.query_id, r.rank, r.vec_id) for r in got) == [(1, 1, 3), (1, 2, 2), (2, 1, 1), (2, 2, 3), (3, 1, 1), (3, 2, 2)]
    assert nearest_neighbours(df.limit(0), df).count() == 0
