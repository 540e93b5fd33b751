"""Grouped totals, top-k reports and byte-order positions.

Sums and counts run as partial aggregation inside each task, then one
shuffle on the key and a final merge, so a hot key costs one row per task
on the wire. Top-k uses Spark's take-ordered plan (a bounded heap per task).
Positions and running values over a whole result are computed without a window
over all of its rows: the result is range-partitioned and materialized once, each
slice is handled apart, and what earlier slices add comes from a table with one row
per slice and group.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from linestats.sources.scratch import ensure_checkpoint_dir


def sum_by_key(df: DataFrame, key: str | list[str], value: str, total: str = "total") -> DataFrame:
    """64-bit sum of ``value`` per key; overflow is an error, not a wrap,
    whether the session is in ANSI mode or not."""
    keys = [key] if isinstance(key, str) else key
    amount = F.col(value).cast("bigint")
    sums = df.groupBy(*keys).agg(F.try_sum(amount).alias(total), F.count(amount).alias("_n"))
    overflow = F.raise_error(F.lit(f"the sum of {value} leaves the 64-bit range")).cast("bigint")
    checked = F.when(F.col(total).isNotNull() | (F.col("_n") == 0), F.col(total)).otherwise(overflow)
    return sums.select(*keys, checked.alias(total))


def count_by_key(df: DataFrame, key: str | list[str], name: str = "n") -> DataFrame:
    """Number of rows per key."""
    keys = [key] if isinstance(key, str) else key
    return df.groupBy(*keys).agg(F.count(F.lit(1)).alias(name))


def sort_by_key(df: DataFrame, key: str, bucket: str | None = None) -> DataFrame:
    """Order rows by the UTF-8 bytes of ``key``, overall or within each
    ``bucket``. The sort range-partitions the rows, so each task sorts one
    slice of the key space and no task holds the whole result."""
    order = ([F.col(bucket).asc()] if bucket else []) + [F.col(key).asc()]
    return df.orderBy(*order)


def top_k(df: DataFrame, key: str, count: str, k: int, rank: str = "rank") -> DataFrame:
    """The ``k`` rows with the largest ``count``, ties broken by the UTF-8
    bytes of ``key``, with ``rank`` from 1. Fewer rows if there are fewer keys.

    The ordering plus limit becomes a take-ordered plan: each task keeps only
    its best ``k`` rows, so the final ranking sees at most ``k`` per task.
    """
    order = [F.col(count).desc(), F.col(key).asc()]
    best = df.orderBy(*order).limit(k)
    return best.withColumn(rank, F.row_number().over(Window.orderBy(*order)).cast("int"))


def best_of_each(df: DataFrame, group: str, order: list[Column], k: int, rank: str = "rank") -> DataFrame:
    """The first ``k`` rows of every ``group`` by ``order``, with ``rank`` from 1.
    Tasks drop all but their own first ``k`` before the shuffle."""
    placed = df.withColumn(rank, F.row_number().over(Window.partitionBy(group).orderBy(*order)).cast("int"))
    return placed.filter(F.col(rank) <= k)


def _in_slices(df: DataFrame, order: list[Column]) -> DataFrame:
    """The rows range-partitioned and sorted by ``order``, with their slice
    (``_part``) and a number rising within it (``_row``). Checkpointed, so that
    slices stay as they are for every later use."""
    ensure_checkpoint_dir(df.sparkSession)
    ordered = df.repartitionByRange(*order).sortWithinPartitions(*order)
    return ordered.withColumn("_part", F.spark_partition_id()).withColumn("_row", F.monotonically_increasing_id()).checkpoint()


def byte_order_position(df: DataFrame, key: str, position: str = "position", within: str | None = None) -> DataFrame:
    """Add the 1-based rank of each row in UTF-8 byte order of ``key``, which is
    unique, among all rows or those of the same group ``within``.

    A row's position is its index inside its slice plus what earlier slices
    hold. That takes one row for each slice and group, so a group with most of
    the rows is spread over as many tasks as it fills.
    """
    groups = [within] if within else []
    ordered = _in_slices(df, [F.col(c).asc() for c in (*groups, key)])
    sizes = ordered.groupBy("_part", *groups).agg(F.count(F.lit(1)).alias("_size"), F.min("_row").alias("_first"))
    earlier = Window.partitionBy(*groups).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.select("_part", *groups, "_first", F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    pos: Column = F.col("_before") + (F.col("_row") - F.col("_first")) + 1
    return (
        ordered.join(offsets if within else F.broadcast(offsets), ["_part", *groups])
        .withColumn(position, pos.cast("bigint"))
        .drop("_part", "_row", "_first", "_before")
    )


def maximum_before(df: DataFrame, group: str, order: list[Column], value: str, name: str) -> DataFrame:
    """Add the largest ``value`` among the rows of the same ``group`` that come
    earlier by ``order``, null if there is none. A group is spread over as many
    tasks as it fills; slices hand on their maximum only."""
    ordered = _in_slices(df, [F.col(group).asc(), *order])
    earlier = Window.partitionBy(group).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    slices = ordered.groupBy("_part", group).agg(F.max(value).alias("_most"))
    slices = slices.select("_part", group, F.max("_most").over(earlier).alias("_carried"))
    here = Window.partitionBy("_part", group).orderBy("_row").rowsBetween(Window.unboundedPreceding, -1)
    joined = ordered.join(slices, ["_part", group]).withColumn(name, F.greatest("_carried", F.max(value).over(here)))
    return joined.drop("_part", "_row", "_carried")
