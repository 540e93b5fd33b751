"""Approximate nearest neighbours by a neighbour graph (NN-descent).

Each vector starts with the best neighbours from a few blocks of vectors that
lie on the same sides of random planes. Then neighbours introduce their
neighbours to each other: all vectors around one are compared, and each keeps the
best it has met, until hardly any learns of a better one. Queries walk the finished
graph greedily, from their own place towards ever nearer vectors, until a further
step leaves their answers as they are. Equal vectors are one node of the graph.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.sources.scratch import ensure_checkpoint_dir

BLOCK = 1024
_EDGE = "node long, other long, near float"


def _matrix(column: pa.Array) -> np.ndarray:
    """Unit vectors; they travel in half precision, as only final scores need more."""
    return np.frombuffer(b"".join(column.to_pylist()), np.float16).reshape(len(column), -1).astype(np.float32)


def _edges(node: np.ndarray, other: np.ndarray, near: np.ndarray) -> pa.RecordBatch:
    return pa.record_batch([pa.array(node), pa.array(other), pa.array(near.astype(np.float32))], ["node", "other", "near"])


def _best(nodes: np.ndarray, near: np.ndarray, k: int) -> pa.RecordBatch:
    """The ``k`` best partners of every node, from groups (first axis) of nodes
    and their similarities."""
    near = np.where(nodes[:, :, None] == nodes[:, None, :], -np.inf, near)
    k = min(k, near.shape[2])
    top = np.argpartition(-near, k - 1, axis=2)[:, :, :k]
    value = np.take_along_axis(near, top, 2)
    other = np.take_along_axis(np.broadcast_to(nodes[:, None, :], near.shape), top, 2)
    good = np.isfinite(value)
    return _edges(np.broadcast_to(nodes[:, :, None], value.shape)[good], other[good], value[good])


def _nearest(edges: DataFrame, k: int) -> DataFrame:
    """The ``k`` best edges of each node; ``fresh`` are those not seen before."""
    order = Window.partitionBy("node").orderBy(F.desc("near"), "other")
    return edges.groupBy("node", "other").agg(F.max("near").alias("near"), F.min("fresh").alias("fresh")).withColumn("_r", F.row_number().over(order)).filter(F.col("_r") <= k).drop("_r")


def _first_edges(nodes: DataFrame, tables: int, k: int) -> DataFrame:
    """Edges within blocks of vectors sorted by the sides of 16 random planes,
    for several sets of planes."""

    def sided(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = _matrix(b.column("unit")) if b.num_rows else np.zeros((0, 1))
            for table in range(tables):
                planes = np.random.default_rng(table).normal(size=(x.shape[1], 16))
                side = (x @ planes > 0) @ (1 << np.arange(16)) + (table << 16)
                yield pa.record_batch([pa.array(side), b.column("node"), b.column("unit")], ["side", "node", "unit"])

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kept: list[pa.RecordBatch] = []
        rows = 0
        for b in batches:
            kept, rows = [*kept, b], rows + b.num_rows
            if rows >= BLOCK:
                whole = pa.Table.from_batches(kept).combine_chunks()
                for lo in range(0, rows - BLOCK + 1, BLOCK):
                    yield block(whole.slice(lo, BLOCK))
                kept = whole.slice(rows - rows % BLOCK).to_batches()
                rows %= BLOCK
        if rows:
            yield block(pa.Table.from_batches(kept))

    def block(part: pa.Table) -> pa.RecordBatch:
        x = _matrix(part["unit"])
        return _best(part["node"].to_numpy()[None], (x @ x.T)[None], k)

    sorted_rows = nodes.mapInArrow(sided, "side long, node long, unit binary").repartitionByRange("side", "node").sortWithinPartitions("side", "node")
    return sorted_rows.mapInArrow(compared, _EDGE)


def _introduced(edges: DataFrame, nodes: DataFrame, k: int) -> DataFrame:
    """Edges between vectors that share a neighbour, where they beat the worst of a
    node's ``k``. Of the vectors that count a node among their neighbours at most ``k``
    meet there; nodes without fresh edges are left out, as all around them have met."""
    back = edges.select(F.col("other").alias("at"), F.col("node").alias("other"), F.xxhash64("node", "other").alias("_h"))
    back = back.withColumn("_r", F.row_number().over(Window.partitionBy("at").orderBy("_h", "other"))).filter(F.col("_r") <= k)
    around = edges.select(F.col("node").alias("at"), "other").union(back.select("at", "other"))
    around = around.union(nodes.select(F.col("node").alias("at"), F.col("node").alias("other"))).distinct()
    fresh = edges.filter("fresh")
    around = around.join(fresh.select(F.col("node").alias("at")).union(fresh.select("other")).distinct(), "at", "left_semi")
    worst = edges.groupBy("node").agg(F.when(F.count("*") >= k, F.min("near")).alias("worst"))
    known = nodes.join(worst, "node", "left").select(F.col("node").alias("other"), "unit", F.coalesce("worst", F.lit(-2.0).cast("float")).alias("worst"))
    around = around.join(known, "other").repartition("at").sortWithinPartitions("at")

    def met(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rest = None
        for b in batches:
            part = pa.Table.from_batches([b]) if rest is None else pa.concat_tables([rest, pa.Table.from_batches([b])])
            at = part["at"].to_numpy()
            cut = int(np.searchsorted(at, at[-1])) if len(at) else 0
            if cut:
                yield from groups(part.slice(0, cut))
            rest = part.slice(cut)
        if rest is not None and rest.num_rows:
            yield from groups(rest)

    def groups(part: pa.Table) -> Iterator[pa.RecordBatch]:
        at, other, worst = (part[c].to_numpy() for c in ("at", "other", "worst"))
        x = _matrix(part["unit"].combine_chunks())
        first = np.flatnonzero(np.append(True, at[1:] != at[:-1]))
        size = np.diff(np.append(first, len(at)))
        for lo in range(0, len(first), 512):
            f, s = first[lo : lo + 512], size[lo : lo + 512]
            place = f[:, None] + np.arange(s.max())
            real = np.arange(s.max()) < s[:, None]
            place = np.where(real, place, 0)
            y = x[place]
            near = y @ y.transpose(0, 2, 1)
            better = (near > worst[place][:, :, None]) & real[:, :, None] & real[:, None, :] & ~np.eye(s.max(), dtype=bool)
            group, one, two = np.nonzero(better)
            yield _edges(other[place[group, one]], other[place[group, two]], near[better])

    return around.mapInArrow(met, _EDGE)


def nearest_neighbours(
    vectors: DataFrame, queries: DataFrame, id_col: str = "vec_id", vector_col: str = "embedding", k: int = 5, degree: int = 26, beam: int = 96, tables: int = 20, settled: float = 0.01
) -> DataFrame:
    """The ``k`` rows of ``vectors`` nearest by cosine to each row named in
    ``queries``, without itself: ``query_id, rank, id_col, score``.

    ``queries`` holds ids of ``vectors``; ids are whole numbers. Of several
    vectors with one id, the smallest by its components counts. Scores
    are in double precision on the given vectors; ties go to the smaller id. Vectors that
    are null, zero, hold null or non-finite values, or differ in length from most,
    take no part, neither do null ids. ``degree`` neighbours are kept for each vector,
    ``beam`` candidates are asked for each query in a step; ``tables`` sets of planes give the first ones. The
    graph is done when a round changes at most the share ``settled`` of its edges.
    """
    ensure_checkpoint_dir(vectors.sparkSession)
    rows = vectors.select(F.col(id_col).cast("long").alias("id"), F.col(vector_col).cast("array<double>").alias("v")).filter("id IS NOT NULL")
    rows = rows.filter(F.forall("v", lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < float("inf"))) & F.exists("v", lambda x: x != 0))
    usual = rows.groupBy(F.size("v").alias("n")).count().orderBy(F.desc("count"), "n").first()
    rows = rows.filter(F.size("v") == (usual.n if usual else 0)).groupBy("id").agg(F.min("v").alias("v"))
    copies = Window.partitionBy("v").orderBy("id")
    first = rows.withColumn("_r", F.row_number().over(copies)).filter(F.col("_r") <= k + 1)
    members = first.groupBy("v").agg(F.min("id").alias("node"), F.collect_list("id").alias("ids")).checkpoint()

    def scaled(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            x = np.array(b.column("v").flatten()).reshape(b.num_rows, -1)
            x = x / np.abs(x).max(1, keepdims=True)
            x = (x / np.linalg.norm(x, axis=1, keepdims=True)).astype(np.float16)
            yield pa.record_batch([b.column("node"), pa.array([r.tobytes() for r in x], pa.binary())], ["node", "unit"])

    nodes = members.select("node", "v").mapInArrow(scaled, "node long, unit binary").checkpoint()
    # A few from each block are enough, as every vector is in one block of each set of planes.
    edges = _nearest(_first_edges(nodes, tables, max(k + 1, degree // 3)).withColumn("fresh", F.lit(True)), degree).checkpoint()
    while edges.filter("fresh").count() > settled * edges.count():
        met = _introduced(edges, nodes, degree).withColumn("fresh", F.lit(True))
        edges = _nearest(edges.withColumn("fresh", F.lit(False)).union(met), degree).checkpoint()
    edges = edges.drop("fresh")

    # Each query starts at its own node and repeatedly asks its best candidates for theirs.
    asked = rows.join(queries.select(F.col(id_col).cast("long").alias("id")).distinct(), "id").join(members.select("v", "node"), "v")
    start = asked.select("node").distinct().join(nodes, "node").select(F.col("node").alias("query"), F.col("unit").alias("own"))
    found = start.select("query", F.col("query").alias("other"), F.lit(1.0).cast("float").alias("near"), F.lit(0).alias("seen"), F.lit(False).alias("asked"))
    # Links lead both ways, or vectors that are nobody's best would never be reached.
    back = _nearest(edges.select(F.col("other").alias("node"), F.col("node").alias("other"), "near", F.lit(False).alias("fresh")), degree)
    links = edges.union(back.drop("fresh")).select(F.col("node").alias("via"), F.col("other").alias("next")).distinct().checkpoint()
    best = Window.partitionBy("query").orderBy(F.desc("near"), "other")

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            if b.num_rows:
                near = np.einsum("ij,ij->i", _matrix(b.column("own")), _matrix(b.column("unit")))
                yield pa.record_batch([b.column("query"), b.column("other"), pa.array(near)], ["query", "other", "near"])

    unasked = Window.partitionBy("query", "asked").orderBy(F.desc("near"), "other")
    step = 0
    while True:
        # A query goes on until its best candidates are asked and the last step brought none of its k best.
        found = found.withColumn("_r", F.row_number().over(best)).withColumn("_u", F.row_number().over(unasked))
        moved = F.max((F.col("_r") <= k + 1) & (F.col("seen") == step)).over(Window.partitionBy("query"))
        found = found.withColumn("turn", ~F.col("asked") & ((F.col("_r") <= beam) | moved & (F.col("_u") <= beam))).filter(F.col("asked") | (F.col("_u") <= 4 * beam))
        found = found.select("query", "other", "near", "seen", (F.col("asked") | F.col("turn")).alias("asked"), "turn", "_r").checkpoint()
        turn = found.filter("turn")
        if turn.isEmpty():
            break
        step += 1
        reached = turn.join(links, turn["other"] == links["via"]).select("query", F.col("next").alias("other")).distinct()
        reached = reached.join(found.select("query", "other"), ["query", "other"], "left_anti")
        pairs = reached.join(start, "query").join(nodes.withColumnRenamed("node", "other"), "other").select("query", "other", "own", "unit")
        new = pairs.mapInArrow(measured, "query long, other long, near float").select("*", F.lit(step).alias("seen"), F.lit(False).alias("asked"))
        found = found.drop("turn", "_r").union(new)
    found = found.filter(F.col("_r") <= beam)

    dot = lambda a, b: F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda s, x: s + x)
    answers = found.join(members.select(F.col("node").alias("other"), F.col("v").alias("w"), "ids"), "other")
    answers = asked.select(F.col("id").alias("query_id"), F.col("node").alias("query"), "v").join(answers, "query")
    score = dot("v", "w") / (F.sqrt(dot("v", "v")) * F.sqrt(dot("w", "w")))
    answers = answers.withColumn("score", score).select("query_id", "score", F.explode("ids").alias(id_col)).filter(F.col(id_col) != F.col("query_id"))
    order = Window.partitionBy("query_id").orderBy(F.desc("score"), id_col)
    return answers.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= k).select("query_id", "rank", id_col, "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The five nearest embeddings of every fiftieth one."""
    vectors = spark.read.parquet(f"{tables_dir}/embeddings.parquet")
    return nearest_neighbours(vectors, vectors.filter("vec_id % 50 = 0"))
