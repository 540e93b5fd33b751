"""Codes that stand for a value and that only the holder of a key can tie to it.

A code is the HMAC-SHA256 of the value, put together from Spark's own SHA-2. The
key reaches the tasks as the result of a subquery, so plans and logs don't show it.
"""

from __future__ import annotations

import hashlib

from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

_BLOCK = 64


def keyed_code(spark: SparkSession, value: Column, key: bytes) -> Column:
    """64 hex digits for every text: the same for equal texts under one key. Null stays null."""
    if not key:
        raise ValueError("an empty key protects nothing")
    block = (hashlib.sha256(key).digest() if len(key) > _BLOCK else key).ljust(_BLOCK, b"\0")
    pads = tuple(bytearray(b ^ mark for b in block) for mark in (0x36, 0x5C))
    inner, outer = (spark.createDataFrame([(pad,)], "pad binary").scalar() for pad in pads)
    return F.sha2(F.concat(outer, F.unhex(F.sha2(F.concat(inner, value.cast("binary")), 256))), 256)
