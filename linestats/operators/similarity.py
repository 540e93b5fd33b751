"""How much the member sets of items overlap, for all items that share a member.

A member of many items would put all pairs of them into one task. Its items are dealt
over parts of about ``PART`` instead, and every pair of parts is a join key of its own,
so a task meets at most ``PART`` squared pairs of one member at a time. Pairs are counted
inside each task before they are shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.operators.aggregate import best_of_each

PART = 256


def _spread(df: DataFrame, *keys: str) -> DataFrame:
    """The rows shuffled by ``keys`` into all of the session's shuffle partitions. Spark
    would merge those with few bytes, though a task that pairs or sums up their rows
    needs many times that in memory."""
    return df.repartition(int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")), *keys)


def overlaps(sets: DataFrame, item: str, member: str) -> DataFrame:
    """``a, b, n_both`` for every pair of items (``a < b``) with common members.
    Repeated rows count once; rows without item or member don't count."""
    rows = sets.select(F.col(item).alias("item"), F.col(member).alias("member")).dropna().distinct()
    parts = rows.groupBy("member").agg(F.ceil(F.count("*") / PART).alias("parts")).filter("parts > 1")
    dealt = rows.join(parts, "member", "left").withColumn("parts", F.coalesce("parts", F.lit(1)))
    dealt = dealt.withColumn("part", F.pmod(F.xxhash64("item"), "parts"))
    one = dealt.select("member", F.col("part").alias("i"), F.explode(F.expr("sequence(part, parts - 1)")).alias("j"), F.col("item").alias("x"))
    other = dealt.select("member", F.explode(F.expr("sequence(0, part)")).alias("i"), F.col("part").alias("j"), F.col("item").alias("y"))
    keys = ["member", "i", "j"]
    pairs = _spread(one, *keys).join(_spread(other, *keys), keys).filter("i < j OR x < y")
    return pairs.groupBy(F.least("x", "y").alias("a"), F.greatest("x", "y").alias("b")).agg(F.count("*").alias("n_both"))


def most_similar(sets: DataFrame, item: str, member: str) -> DataFrame:
    """``item, other, n_both, score`` in both directions, where the score is the share
    of common members among the members of either item."""
    sizes = sets.select(item, member).dropna().distinct().groupBy(item).agg(F.count("*").alias("size"))
    pairs = overlaps(sets, item, member)
    for side in ("a", "b"):
        pairs = pairs.join(sizes.select(F.col(item).alias(side), F.col("size").alias(f"n_{side}")), side)
    score = F.col("n_both") / (F.col("n_a") + F.col("n_b") - F.col("n_both"))
    ways = F.array(F.struct(F.col("a").alias("item"), F.col("b").alias("other")), F.struct(F.col("b").alias("item"), F.col("a").alias("other")))
    return pairs.select(F.inline(ways), "n_both", score.alias("score"))


def closest(sets: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """The ``k`` most similar others of each item: ``item, rank, other, n_both, score``.
    Ties go to the smaller one."""
    return best_of_each(most_similar(sets, item, member), "item", [F.col("score").desc(), F.col("other").asc()], k)


def recommend(sets: DataFrame, similar: DataFrame, item: str, member: str, k: int) -> DataFrame:
    """Up to ``k`` items for each member that has them not yet: ``member, rank, item, score``.

    ``similar`` is what ``closest`` returns. An item's score is the sum of its scores in the
    lists of all items the member has, to 6 decimals; ties go to the smaller item. What a
    member has goes into the same sum as a mark, which saves a second join. Rows are summed
    up only once they are shuffled by member: before, hardly any two belong together, and
    a task would hold all that its part of the join gives.
    """
    own = sets.select(F.col(member).alias("member"), F.col(item).alias("item")).dropna().distinct()
    found = own.join(similar.select("item", "other", "score"), "item").select("member", F.col("other").alias("item"), "score", F.lit(False).alias("has"))
    rows = found.union(own.select("member", "item", F.lit(0.0), F.lit(True)))
    scored = _spread(rows, "member").groupBy("member", "item").agg(F.round(F.sum("score"), 6).alias("score"), F.max("has").alias("has")).filter("NOT has")
    best = best_of_each(scored, "member", [F.col("score").desc(), F.col("item").asc()], k)
    return best.select("member", "rank", "item", "score")
