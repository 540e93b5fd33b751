"""Rows dealt into shards of nearly equal size by ranges of their key.

A sample of keys, drawn in proportion to row size, gives splitters that cut the
table into many ranges of about equal size. The ranges are then measured; those
that came out too full, such as one key with very many rows, are subdivided.
Running totals within the ranges place every row exactly, so that the shards'
sizes do not depend on the luck of the sample. Rows that are large against a
shard are placed first, each into the emptiest shard.
"""

from __future__ import annotations

import heapq

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.sources.scratch import ensure_checkpoint_dir

#: Ranges and sampled keys for each shard, and the part of a shard from which a row is large.
RANGES, SAMPLES, LARGE = 16, 128, 256


def _looked_up(column: Column | str, edges: np.ndarray) -> Column:
    """How many of the sorted edges are at most the column's value."""

    @F.pandas_udf("long")
    def place(values: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, values.to_numpy(), "right"))

    return place(column)


def assign_shards(rows: DataFrame, key_col: str, size_col: str, shards: int) -> DataFrame:
    """All rows and columns with ``shard`` (from 0) and ``slot``, the row's place
    in its shard, gapless from 0.

    Shards have the same total of ``size_col`` up to about a 256th of a shard, unless one row
    alone is larger than a shard. ``key_col`` holds whole numbers, a null counting
    as the smallest; neighbouring keys mostly share a shard. A null or negative
    size counts as 0. The rows are held in the checkpoint folder, so keep to narrow
    columns and join the shard to wide ones.
    """
    spark = rows.sparkSession
    ensure_checkpoint_dir(spark)
    rows = rows.drop("shard", "slot")
    own = rows.columns
    size = F.greatest(F.coalesce(F.col(size_col).cast("long"), F.lit(0)), F.lit(0))
    key = F.coalesce(F.col(key_col).cast("long"), F.lit(-(1 << 63)))
    held = rows.select("*", key.alias("_key"), size.alias("_size"), F.monotonically_increasing_id().alias("_row")).checkpoint()
    total = held.agg(F.coalesce(F.sum("_size"), F.lit(0))).first()[0]

    # At most LARGE * shards rows can be this large.
    is_large = F.col("_size") * (LARGE * shards) > total
    large = held.filter(is_large).select("_row", "_size").toPandas().sort_values(["_size", "_row"], ascending=[False, True])
    filled = [(0, s) for s in range(shards)]
    count, placed = [0] * shards, []
    for row, n in zip(large["_row"].tolist(), large["_size"].tolist()):
        used, s = heapq.heappop(filled)
        placed.append((row, s, count[s]))
        count[s] += 1
        heapq.heappush(filled, (used + n, s))
    used = dict((s, n) for n, s in filled)

    small = held.filter(~is_large)
    chance = F.pmod(F.xxhash64("_row"), F.lit(1 << 40)) / F.lit(float(1 << 40))
    drawn = small.filter(chance * total < F.col("_size") * (SAMPLES * shards)).select("_key").toPandas()["_key"].to_numpy(np.int64)
    splitters = np.unique(np.quantile(drawn, np.linspace(0, 1, RANGES * shards + 1)[1:-1], method="lower")) if len(drawn) else np.zeros(0, np.int64)
    ranged = small.withColumn("_range", _looked_up("_key", splitters))
    full = {r[0]: r[1] for r in ranged.groupBy("_range").agg(F.sum("_size")).collect()}
    parts = np.array([1 + full.get(i, 0) * RANGES * shards // max(total, 1) for i in range(len(splitters) + 1)], np.int64)
    first = np.cumsum(parts) - parts

    @F.pandas_udf("long")
    def divided(place: pd.Series, row: pd.Series) -> pd.Series:
        at = place.to_numpy()
        return pd.Series(first[at] + row.to_numpy() % parts[at])

    order = Window.partitionBy("_part").orderBy("_key", "_row")
    running = ranged.withColumn("_part", divided("_range", F.xxhash64("_row").bitwiseAND(F.lit((1 << 62) - 1))))
    running = running.withColumn("_upto", F.sum("_size").over(order.rowsBetween(Window.unboundedPreceding, 0))).withColumn("_nth", F.row_number().over(order) - 1)
    running = running.checkpoint()
    sums = np.zeros(int(parts.sum()) + 1, np.int64)
    for r in running.groupBy("_part").agg(F.sum("_size")).collect():
        sums[r[0] + 1] = r[1]
    before = np.cumsum(sums)

    # Where the small rows' running total passes what each shard still takes.
    left = before[-1]
    level = sorted(used.values())
    height = max(level, default=0)
    for k in range(1, shards + 1):  # fill the emptiest shards up to one height
        height = (left + sum(level[:k])) / k
        if k == shards or height <= level[k]:
            break
    edges = np.cumsum([max(0.0, height - used[s]) for s in range(shards)])[:-1]

    @F.pandas_udf("long")
    def shard_of(part: pd.Series, upto: pd.Series, size: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(edges, before[part.to_numpy()] + upto.to_numpy() - size.to_numpy() / 2, "right"))

    sharded = running.withColumn("shard", shard_of("_part", "_upto", "_size").cast("int"))
    shift = []
    for r in sharded.groupBy("_part", "shard").agg(F.min("_nth").alias("nth"), F.count("*").alias("n")).orderBy("_part", "shard").collect():
        shift.append((r["_part"], r["shard"], count[r["shard"]] - r["nth"]))
        count[r["shard"]] += r["n"]
    shifts = F.broadcast(spark.createDataFrame(shift, "_part long, shard int, _shift long"))
    sharded = sharded.join(shifts, ["_part", "shard"]).select(*own, "shard", (F.col("_nth") + F.col("_shift")).alias("slot"))
    alone = F.broadcast(spark.createDataFrame(placed, "_row long, shard int, slot long"))
    return sharded.unionByName(held.filter(is_large).join(alone, "_row").select(*own, "shard", "slot"))


def document_shards(spark: SparkSession, tables_dir: str, shards: int = 40) -> DataFrame:
    """All documents in 40 shards of nearly equal bytes, with each text's checksum."""
    text = F.coalesce(F.col("text"), F.lit("")).cast("binary")
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet")
    sizes = documents.select("doc_id", (F.octet_length(text) + 16).cast("long").alias("size"), F.crc32(text).alias("text_crc32"))
    placed = assign_shards(sizes, "doc_id", "size", shards)
    return placed.select("doc_id", "size", "text_crc32", F.lit("bytes").alias("law"), "shard", "slot", F.lit(None).cast("int").alias("grown_shard"))
