"""Overlaps of member sets, positions and running maxima against plain Python,
with one member or group that holds a large share of the rows."""

import random
from collections import Counter, defaultdict
from itertools import combinations

from pyspark.sql import functions as F

from linestats.operators import similarity
from linestats.operators.aggregate import byte_order_position, maximum_before


def test_overlaps_with_a_member_of_every_item(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PART", 8)
    rng = random.Random(1)
    rows = [("all", i) for i in range(90)] + [(f"m{k}", rng.randrange(90)) for k in range(60) for _ in range(rng.choice([1, 3, 20]))]
    items = defaultdict(set)
    for member, item in rows:
        items[member].add(item)
    want = Counter(pair for own in items.values() for pair in combinations(sorted(own), 2))
    df = spark.createDataFrame([*rows, (None, 1), ("x", None), *rows[:5]], "member string, item long")
    got = similarity.overlaps(df, "item", "member").collect()
    assert {(r.a, r.b): r.n_both for r in got} == want and len(got) == len(want)


def test_no_task_meets_all_pairs_of_one_member(spark, monkeypatch):
    monkeypatch.setattr(similarity, "PART", 16)
    df = spark.range(320).select(F.pmod("id", F.lit(1)).alias("member"), F.col("id").alias("item"))
    plan = similarity.overlaps(df, "item", "member")._jdf.queryExecution().executedPlan().toString()
    assert "partial_count" in plan and "CartesianProduct" not in plan and "BroadcastNestedLoopJoin" not in plan
    assert similarity.overlaps(df, "item", "member").count() == 320 * 319 // 2


def test_positions_and_maxima_of_one_large_group(spark):
    rng = random.Random(3)
    rows = [(rng.choice("aaaaaaaab"), i, rng.choice([None, rng.randrange(1000)])) for i in range(2000)]
    df = spark.createDataFrame(rows, "g string, i long, v long").repartition(4)
    place, most, want = Counter(), {}, {}
    for g, i, v in rows:
        place[g] += 1
        want[i] = (place[g], most.get(g))
        if v is not None:
            most[g] = max(v, most.get(g, v))
    assert {r.i: r.position for r in byte_order_position(df, "i", within="g").collect()} == {i: p for i, (p, _) in want.items()}
    assert {r.i: r.before for r in maximum_before(df, "g", [F.col("i")], "v", "before").collect()} == {i: m for i, (_, m) in want.items()}


def test_memory_of_a_task_is_bounded_by_the_shuffle_partitions(spark):
    """Few bytes can make many pairs and scores, so small partitions aren't merged."""
    sets = spark.range(400).select(F.pmod("id", F.lit(40)).alias("member"), F.pmod(F.xxhash64("id"), F.lit(60)).alias("item"))
    plan = similarity.overlaps(sets, "item", "member")._jdf.queryExecution().executedPlan().toString()
    assert plan.count("REPARTITION_BY_NUM") == 2
    best = similarity.closest(sets, "item", "member", 5)
    plan = similarity.recommend(sets, best, "item", "member", 5)._jdf.queryExecution().executedPlan().toString()
    # From the top: the sums come after the shuffle by member, with none before it.
    above, below = plan.split("REPARTITION_BY_NUM", 1)
    assert "sum(score" in above and "partial_sum(score" not in below
