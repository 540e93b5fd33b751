"""Graph algorithms over edge tables: connected components and PageRank.

Both iterate DataFrame joins and aggregations, cutting the lineage after
every round with ``checkpoint`` into the session's shared checkpoint folder,
so a lost executor recomputes one round, not the whole history. A node with
very many edges is dealt over several join keys; aggregations are partial
before their shuffles.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.sources.scratch import ensure_checkpoint_dir


def _canonical(df: DataFrame, a: str, b: str) -> DataFrame:
    return df.select(F.least(a, b).alias("u"), F.greatest(a, b).alias("v")).filter(F.col("u") != F.col("v")).distinct()


#: A node's edges are dealt over this many join keys.
SALTS = 16


def _with_least(pairs: DataFrame) -> DataFrame:
    """Rows (x, y) with ``m``, the least y of each x. A node with very many
    neighbours is spread over ``SALTS`` join keys, so no task gets all of them."""
    salted = pairs.withColumn("salt", F.pmod(F.xxhash64("y"), F.lit(SALTS)))
    least = salted.groupBy("x", "salt").agg(F.min("y").alias("m")).groupBy("x").agg(F.min("m").alias("m"), F.collect_list("salt").alias("salts"))
    return salted.join(least.select("x", "m", F.explode("salts").alias("salt")), ["x", "salt"]).select("x", "y", "m")


def connected_components(edges: DataFrame, src: str = "src", dst: str = "dst", max_rounds: int = 200) -> DataFrame:
    """Weakly connected components: ``node, component, size``.

    ``component`` is the smallest node of the component in the nodes' natural
    order (UTF-8 bytes for strings). Runs the alternating large-star and
    small-star rounds of Kiveris et al. (2014) until the edge set stops
    changing; the result is a star per component around its smallest node.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    given = edges.select(F.col(src).alias("u"), F.col(dst).alias("v"))
    loops = given.select(F.col("u").alias("node")).union(given.select(F.col("v").alias("node")))
    e = _canonical(given, "u", "v").checkpoint()
    state = F.struct(F.count("*"), F.sum(F.xxhash64("u", "v").cast("decimal(38,0)")))
    before = e.agg(state).first()[0]
    for _ in range(max_rounds):
        both = e.select(F.col("u").alias("x"), F.col("v").alias("y")).union(e.select(F.col("v").alias("x"), F.col("u").alias("y")))
        large = _with_least(both).filter(F.col("y") > F.col("x")).select(F.least("x", "m").alias("y"), F.col("y").alias("x")).distinct()
        small = _with_least(large)
        ends = F.explode(F.array(F.struct("m", F.col("x").alias("o")), F.struct("m", F.col("y").alias("o"))))
        e = _canonical(small.select(ends.alias("e")).select("e.m", "e.o"), "m", "o").checkpoint()
        after = e.agg(state).first()[0]
        if after == before:
            break
        before = after
    else:
        raise RuntimeError(f"components did not settle in {max_rounds} rounds")
    stars = e.select(F.col("v").alias("node"), F.col("u").alias("component"))
    labelled = loops.select("node", F.col("node").alias("component")).union(stars).groupBy("node").agg(F.min("component").alias("component"))
    sizes = labelled.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labelled.join(sizes, "component").select("node", "component", "size")


def pagerank(
    edges: DataFrame,
    src: str = "src",
    dst: str = "dst",
    damping: float = 0.85,
    tolerance: float = 1e-9,
    memory: int = 4,
    max_rounds: int = 1000,
) -> DataFrame:
    """PageRank of every node of a directed edge table: ``node, rank``.

    Edges are taken once per distinct (src, dst). Each round computes
    ``g(p) = (1 - d) / N + d * (sum of r(q) / outdeg(q) over edges q -> p
    + mass of nodes without out-edges / N)``. The next round starts from the mix of
    the last ``memory + 1`` results whose changes cancel out best (Anderson
    acceleration), which takes far fewer rounds than starting from the last result.
    It ends when the total absolute change of a round is below ``tolerance``. Ranks
    are positive and sum to 1 within that tolerance.

    A round's results are checkpointed, so the next one reads them from storage.
    The edges of a node with very many are dealt over ``SALTS`` join keys.
    """
    ensure_checkpoint_dir(edges.sparkSession)
    links = edges.select(F.col(src).alias("s"), F.col(dst).alias("t")).distinct()
    links = links.withColumn("salt", F.pmod(F.xxhash64("t"), F.lit(SALTS))).checkpoint()
    nodes = links.select(F.col("s").alias("node")).union(links.select(F.col("t").alias("node"))).distinct()
    out = links.groupBy("s", "salt").agg(F.count(F.lit(1)).alias("n")).groupBy(F.col("s").alias("node"))
    out = out.agg(F.sum("n").alias("degree"), F.collect_list("salt").alias("salts"))
    state = nodes.join(out, "node", "left").checkpoint()
    n, dangling = state.agg(F.count(F.lit(1)), F.count_if(F.col("degree").isNull())).first()
    if n == 0:
        return nodes.withColumn("rank", F.lit(None).cast("double"))
    base = (1.0 - damping) / n
    start, mass = F.lit(1.0 / n), dangling / n
    kept: list[str] = []  # numbers of the results that the state holds, newest first
    for done in range(max_rounds):
        state = state.withColumn("r", start)
        shares = state.select(F.col("node").alias("s"), (F.col("r") / F.col("degree")).alias("share"), F.explode("salts").alias("salt"))
        flow = links.join(shares, ["s", "salt"]).groupBy(F.col("t").alias("node")).agg(F.sum("share").alias("_in"))
        result = F.lit(base) + F.lit(damping) * (F.coalesce("_in", F.lit(0.0)) + F.lit(mass / n))
        earlier = [c + k for k in kept[:memory] for c in ("g", "f")]
        state = state.join(flow, "node", "left").select(
            "node", "degree", "salts", result.alias(f"g{done}"), (result - F.col("r")).alias(f"f{done}"), *earlier
        ).checkpoint()
        kept = [str(done), *kept[:memory]]

        g, f = F.col(f"g{done}"), F.col(f"f{done}")
        moved = [F.col(f"f{k}") - f for k in kept[1:]]
        products = [F.sum(a * b) for a in moved for b in (*moved, f)]
        masses = [F.coalesce(F.sum(F.when(F.col("degree").isNull(), F.col(f"g{k}"))), F.lit(0.0)) for k in kept]
        change, *sums = state.agg(F.sum(F.abs(f)), *masses, *products).first()
        if change < tolerance:
            # No rank can be below the base; a mix may have put one there by rounding.
            return state.select("node", F.greatest(g, F.lit(base)).alias("rank"))
        table = np.array(sums[len(kept) :]).reshape(len(moved), len(moved) + 1)
        mix = np.linalg.lstsq(table[:, :-1], -table[:, -1], rcond=None)[0].tolist() if moved else []
        start, mass = g, sums[0]
        for k, part, held in zip(kept[1:], mix, sums[1:]):
            start = start + F.lit(part) * (F.col(f"g{k}") - g)
            mass += part * (held - sums[0])
    raise RuntimeError(f"ranks did not settle in {max_rounds} rounds")
