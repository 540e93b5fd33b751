"""Shards: every row once, gapless slots, nearly equal sizes."""

import random
from collections import defaultdict

import pytest

from linestats.llm.sharding import assign_shards


@pytest.mark.parametrize("kind", ["even", "one key", "few large"])
def test_sizes_are_near_equal(spark, kind):
    rng = random.Random(1)
    rows = [(i if kind != "one key" or i % 3 else 7, rng.randint(1, 90), i) for i in range(20_000)]
    if kind == "few large":
        rows += [(50, 60_000, 1), (None, 30_000, 2), (51, 70, None)]
    got = assign_shards(spark.createDataFrame(rows, "k long, size int, shard int").withColumnRenamed("shard", "id"), "k", "size", 8).collect()
    assert sorted((r.k or 0, r["size"], r.id or 0) for r in got) == sorted((k or 0, s, i or 0) for k, s, i in rows)
    by = defaultdict(list)
    for r in got:
        by[r.shard].append(r)
    assert sorted(by) == list(range(8))
    assert all(sorted(r.slot for r in own) == list(range(len(own))) for own in by.values())
    sums = [sum(r["size"] for r in own) for own in by.values()]
    assert max(sums) - min(sums) <= 0.01 * sum(sums) / 8


def test_odd_and_empty_tables(spark):
    df = spark.createDataFrame([(None, None), (1, 0), (1, 0), (1, -5), (2, 9)], "k long, size long")
    got = assign_shards(df, "k", "size", 3).collect()
    assert len(got) == 5 and all(0 <= r.shard < 3 for r in got)
    assert assign_shards(df.limit(0), "k", "size", 3).count() == 0
