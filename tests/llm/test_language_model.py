"""Counts against plain ones; the network must beat word counts on held-out texts."""

import math
import random
import re
from collections import Counter

import numpy as np

from linestats.llm.language_model import END, class_scores, score_documents, train


def test_counts_and_held_out_gain(spark):
    rng = random.Random(6)
    tongues = [[f"w{i}{e}" for i in range(40)] for e in ("ing", "ung", "eau", "os")]
    texts = [" ".join(rng.choices(rng.choice(tongues), k=rng.randint(1, 90))) for _ in range(400)] + ["", None, "A a B", "z " * 20_000]
    rows = [(i, t, 0) for i, t in enumerate(texts)] + [(3, texts[3], 0)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string, score int"), "doc_id % 5 <> 1", block_bytes=20_000).collect()
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", (t or "").lower()) + [None]
    counts = Counter(w for i, t, _ in rows if i % 5 != 1 for w in split(t))
    total = sum(counts.values())
    assert len(got) == len(rows)
    for r in got:
        own = [counts[w] for w in split(texts[r.doc_id])]
        base = sum(math.log10((c + 0.5) / (total + 0.5 * (len(counts) + 1))) for c in own)
        assert (r.n_tokens, r.n_known, r.train_tokens) == (len(own), sum(c > 0 for c in own), total)
        assert abs(r.base_score - base) < 1e-6 * abs(base) and r.score < 0
    held = [r for r in got if r.doc_id % 5 == 1 and r.doc_id < 400]
    assert sum(r.score for r in held) > sum(r.base_score for r in held)


def test_network_learns_from_all_documents(spark):
    """The first fit sees one text only; the rest must come from all others."""
    rng = random.Random(8)
    tongues = [[f"w{i}{e}" for i in range(40)] for e in ("ing", "ung", "eau", "os")]
    rows = [(i, " ".join(rng.choices(rng.choice(tongues), k=60))) for i in range(4000)]
    got = score_documents(spark.createDataFrame(rows, "doc_id long, text string"), "doc_id % 5 <> 1", sampled=1).filter("doc_id % 5 = 1").collect()
    assert sum(r.score for r in got) > sum(r.base_score for r in got)


def test_state_runs_through_whole_texts():
    rng = np.random.default_rng(0)
    texts = [np.append(rng.integers(0, 5, n), END) for n in (0, 1, 31, 32, 33, 200, 7)]
    model = train(texts)
    alone = [class_scores(model, [t])[0] for t in texts]
    assert np.allclose(class_scores(model, texts, together=3), alone, atol=1e-3)


def test_empty_table(spark):
    assert score_documents(spark.createDataFrame([], "doc_id long, text string"), "true").count() == 0


def test_counting_and_scoring_share_one_shuffle_of_the_texts(spark):
    docs = spark.createDataFrame([(i, f"one two w{i}") for i in range(50)], "doc_id long, text string")
    scores = score_documents(docs, "doc_id % 5 <> 1", block_bytes=1000)
    assert len(scores.collect()) == 50
    plan = scores._jdf.queryExecution().executedPlan().toString().split("== Initial Plan ==")[0]
    shared = [line for line in plan.splitlines() if "ReusedExchange" in line]
    assert "FlatMapCoGroupsInArrow" in plan and any("text#" in line for line in shared) and any("word#" in line for line in shared)


def test_more_blocks_than_texts(spark):
    rows = [(1, "a b"), (1, "a b"), (None, "b"), (2, None), (3, "")]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    one, many = (sorted(map(str, score_documents(docs, "true", block_bytes=b).drop("score").collect())) for b in (1 << 20, 10))
    assert one == many and len(many) == len(rows)
