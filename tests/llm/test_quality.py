"""Quality scores on held-out documents made for the test."""

import random
import tracemalloc

import numpy as np
import pyarrow as pa

from linestats.llm.quality import FEATURES, fit, leading_directions, score_quality, vote


def made(n, seed):
    """Plain sentences (label 1) and symbol noise (label 0), invented for the test."""
    rng = random.Random(seed)
    for i in range(n):
        good = rng.random() < 0.6
        words = ["".join(rng.choice("aeinrst" if good else "#%&*$") for _ in range(rng.randint(2, 7))) for _ in range(60)]
        yield i, " ".join(words), int(good)


def test_held_out_accuracy(spark):
    train = spark.createDataFrame(list(made(120, 1)), "doc_id long, text string, quality int")
    labels = train.select("doc_id", "quality").filter("doc_id % 2 = 0")
    got = score_quality(train.drop("quality"), labels).join(train.select("doc_id", "quality"), "doc_id").filter("doc_id % 2 = 1").collect()
    assert len(got) == 60
    assert sum((r.score >= 0.5) == bool(r.quality) for r in got) >= 59


def test_odd_rows_keep_their_columns(spark):
    rows = [(1, "plain words here", 5.0, "a"), (2, None, 1.0, "b"), (None, "", 2.0, None), (4, "x" * 3_000_000, None, "c"), (1, "plain words here", 5.0, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, score double, _id string")
    labels = spark.createDataFrame([(1, 1), (1, 0), (2, None), (None, 1)], "doc_id long, quality int")
    got = score_quality(docs, labels)
    assert sorted(got.columns) == ["_id", "doc_id", "score", "text"]
    assert got.count() == 5 and all(0 <= r.score <= 1 for r in got.collect())
    unlabelled = score_quality(docs, labels.limit(0)).collect()
    assert {r.score for r in unlabelled} == {0.5}
    assert score_quality(docs.limit(0), labels).count() == 0


def test_leading_directions_are_those_of_a_full_decomposition():
    rng = np.random.default_rng(1)
    x = (rng.standard_normal((900, 500)) * 0.98 ** np.arange(500)).astype(np.float32)
    gram = x.T @ x
    found, wanted = leading_directions(gram, 20), np.linalg.eigh(gram)[1][:, ::-1][:, :20]
    assert np.allclose(found @ found.T, wanted @ wanted.T, atol=1e-3)


def test_the_sample_takes_little_memory_where_it_is_fitted(spark):
    """The vectors of 6,000 documents would take 49 MB if they were unpacked at once."""
    docs = spark.range(6000).selectExpr("id AS doc_id", "concat_ws(' ', sha2(string(id), 256), id) AS text", "int(id % 2) AS quality")
    tracemalloc.start()
    try:
        _, known, marks = fit(docs, docs, "doc_id", "text", "quality", 6000, 64)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert known.shape == (6000, 64) and marks.sum() == 3000
    assert peak < 60e6


def test_texts_are_compared_with_the_sample_in_little_memory():
    rng = np.random.default_rng(2)
    projection, known = (rng.standard_normal((n, 64)).astype(np.float32) for n in (FEATURES, 6000))
    texts = pa.array([f"text number {i}" for i in range(1000)])
    tracemalloc.start()
    try:
        score = vote(texts, projection, known, np.ones(6000, np.float32), 15)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert np.allclose(score, 1)
    assert peak < 25e6
