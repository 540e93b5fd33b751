"""A filter of fixed size that tells which rows may belong to a table of ids.

Joining texts with a table of ids sends every text over the network, also those that
no id names. Rows that are surely not named can be told beforehand: each id sets one
bit of a bitmap, and a row whose bit isn't set has no match. Only the others need the
join.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: 16 MB. With more ids than bits most rows pass, and the join after it does the work.
BITS = 1 << 27


def mark_possible(rows: DataFrame, key: str, ids: DataFrame, mark: str, bits: int = BITS) -> DataFrame:
    """``rows`` with the boolean column ``mark``: false if ``key`` is surely not in the
    column of the same name in ``ids``. A null key counts as a value of its own."""

    def place(name: str) -> Column:
        return F.pmod(F.xxhash64(name), F.lit(bits))

    maps = ids.select(place(key).alias("_bit")).groupBy(F.bitmap_bucket_number("_bit").alias("_bucket"))
    maps = maps.agg(F.bitmap_construct_agg(F.bitmap_bit_position("_bit")).alias("_map"))
    bit = F.bitmap_bit_position(place(key))
    byte = F.conv(F.hex(F.substring("_map", (F.floor(bit / 8) + 1).cast("int"), F.lit(1))), 16, 10).cast("int")
    is_set = F.getbit(byte, (bit % 8).cast("int")) == 1
    joined = rows.withColumn("_bucket", F.bitmap_bucket_number(place(key))).join(F.broadcast(maps), "_bucket", "left")
    return joined.select(*rows.columns, F.coalesce(is_set, F.lit(False)).alias(mark))


def possible_members(rows: DataFrame, key: str, ids: DataFrame, bits: int = BITS) -> DataFrame:
    """Those ``rows`` whose ``key`` may be in ``ids``: all that are, and few others."""
    return mark_possible(rows, key, ids, "_possible", bits).filter("_possible").drop("_possible")


def without_members(rows: DataFrame, key: str, ids: DataFrame, bits: int = BITS) -> DataFrame:
    """Those ``rows`` whose ``key`` isn't in ``ids``. Most of them stay where they are."""
    marked = mark_possible(rows, key, ids, "_possible", bits)
    unsure = marked.filter("_possible").join(ids.select(key), key, "left_anti")
    return marked.filter("NOT _possible").unionByName(unsure).select(rows.columns)
