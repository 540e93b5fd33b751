"""Fixed-memory summaries: frequent items, distinct counts, count-min
estimates and relative-error quantiles.

Each summary is built with partial aggregation, so every task keeps a state
of bounded size and only those states are shuffled.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Frequent-items sketch capacity. Its count error is at most about
# 3.5 / capacity of all items, small enough to give words above 0.05% of all
# tokens their counts within 1%.
TOP_ITEMS_CAPACITY = 1_000_000

# Relative standard deviation asked of the HyperLogLog++ distinct counts
# (registers grow as 1 / rsd^2, about 64 KiB per group at 0.005).
DISTINCT_RSD = 0.005

# Count-min sketch shape: the estimate never undercounts, and overcounts by
# more than 0.1% of all rows with probability below (1000 / WIDTH) ** DEPTH.
CMS_WIDTH = 1 << 15
CMS_DEPTH = 8

# Relative accuracy of the log-bucket quantile sketch.
QUANTILE_ACCURACY = 0.01


def heavy_hitters(
    df: DataFrame, key: str, share: float, capacity: int = TOP_ITEMS_CAPACITY, groups: int = 64
) -> DataFrame:
    """Keys whose estimated count is at least ``share`` of all rows:
    ``<key>, n_est``, from one pass with frequent-items sketches.

    Keys are split into ``groups`` by hash and each group gets its own
    sketch; a key lives in exactly one group, so the groups' frequent items
    are simply put together. Each task keeps one sketch per group it sees,
    and the sketches of a group are merged in parallel with the other groups
    rather than all in one task. At most ``1 / share`` keys can qualify, so
    asking each sketch for that many loses none.
    """
    k = int(math.ceil(1.0 / share)) + 1
    per_group = df.groupBy(F.pmod(F.xxhash64(key), F.lit(groups)).alias("_g")).agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(`{key}`, {k}, {capacity})").alias("_top"),
    )
    # The total is taken over the group rows before they are exploded; the
    # window sees at most ``groups`` rows.
    with_total = per_group.withColumn("_total", F.sum("_n").over(Window.partitionBy(F.lit(0))))
    items = with_total.select("_total", F.explode("_top").alias("_t"))
    return items.filter(F.col("_t.count") >= F.lit(share) * F.col("_total")).select(
        F.col("_t.item").alias(key), F.col("_t.count").cast("double").alias("n_est")
    )


def approx_distinct_total(
    df: DataFrame, key: str, count_name: str = "n", estimate_name: str = "n_distinct_est", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """One row: the exact row count and a HyperLogLog estimate of distinct keys."""
    return df.agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(key, rsd).cast("double").alias(estimate_name),
    )


def approx_distinct_by(
    df: DataFrame, group: str | list[str], key: str, estimate_name: str, count_name: str = "n", rsd: float = DISTINCT_RSD
) -> DataFrame:
    """Per group: exact row count and a HyperLogLog estimate of distinct keys."""
    groups = [group] if isinstance(group, str) else group
    return df.groupBy(*groups).agg(
        F.count(F.lit(1)).alias(count_name),
        F.approx_count_distinct(key, rsd).cast("double").alias(estimate_name),
    )


def _cells(key: Column, width: int, depth: int) -> Column:
    # One independent hash per sketch row: the row number is hashed with the key.
    return F.array(*[F.pmod(F.xxhash64(F.lit(i), key), F.lit(width)) for i in range(depth)])


def count_min_estimates(df: DataFrame, key: str, width: int = CMS_WIDTH, depth: int = CMS_DEPTH) -> DataFrame:
    """Estimated rows per distinct key from a count-min sketch: ``<key>, n_est``.

    The sketch is ``depth x width`` counters built by partial aggregation, so
    its size is fixed whatever the data; it is broadcast (at most
    ``depth * width`` rows) to read the estimate of every distinct key as the
    smallest of its counters. Estimates never fall below the true count.
    """
    k = F.col(key)
    sketch = (
        df.select(F.posexplode(_cells(k, width, depth)).alias("_row", "_cell"))
        .groupBy("_row", "_cell")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    keys = df.select(key).distinct()
    probes = keys.select(key, F.posexplode(_cells(k, width, depth)).alias("_row", "_cell"))
    joined = probes.join(F.broadcast(sketch), ["_row", "_cell"])
    return joined.groupBy(key).agg(F.min("_c").cast("double").alias("n_est"))


def log_bucket(value: Column, accuracy: float = QUANTILE_ACCURACY) -> Column:
    """Bucket index of a positive value on a log scale of ratio
    ``(1 + a) / (1 - a)``; zero and negatives share bucket ``-2^31``."""
    gamma = (1.0 + accuracy) / (1.0 - accuracy)
    return F.when(value > 0, F.ceil(F.log(gamma, value))).otherwise(F.lit(-(1 << 31))).cast("int")


def bucket_value(bucket: Column, accuracy: float = QUANTILE_ACCURACY) -> Column:
    """The representative value of a log bucket, within ``accuracy`` of every
    value in it."""
    gamma = (1.0 + accuracy) / (1.0 - accuracy)
    return F.when(bucket == -(1 << 31), F.lit(0.0)).otherwise(
        F.lit(2.0) * F.pow(F.lit(gamma), bucket) / F.lit(gamma + 1.0)
    )


def quantiles_by(
    df: DataFrame, group: str, value: str, percents: dict[str, int], accuracy: float = QUANTILE_ACCURACY
) -> DataFrame:
    """Nearest-rank quantiles per group, each within ``accuracy`` relative.

    Values are counted per (group, log bucket); the number of buckets per
    group depends only on the value range, not on the row count. The rank of
    quantile q over n values is ceil(q * n), computed in integers; its value
    is the representative of the first bucket whose running count reaches it.
    Output: ``<group>, n`` and one column per entry of ``percents``.
    """
    cells = df.select(group, log_bucket(F.col(value), accuracy).alias("_b")).groupBy(group, "_b").agg(
        F.count(F.lit(1)).alias("_c")
    )
    w = Window.partitionBy(group)
    running = cells.select(
        group,
        "_b",
        F.sum("_c").over(w.orderBy("_b").rowsBetween(Window.unboundedPreceding, 0)).alias("_cum"),
        F.sum("_c").over(w).alias("_n"),
    )
    aggs = [F.count(F.lit(1)).alias("_k"), F.first("_n").alias("n")]
    for name, pct in percents.items():
        rank = F.floor((F.col("_n") * pct + 99) / 100)
        aggs.append(F.min(F.when(F.col("_cum") >= rank, F.col("_b"))).alias(name))
    out = running.groupBy(group).agg(*aggs)
    return out.select(group, F.col("n").cast("bigint"), *[bucket_value(F.col(p), accuracy).alias(p) for p in percents])
