"""Passages that repeat within or across documents, removed but for the first.

Equal strings of 100 bytes share their minimizer, the 16 bytes in them with the
lowest hash. Stretches of text are therefore gathered by minimizer, those whose
minimizer is unique dropped, and the rest compared: their strings are brought
into suffix order, where equal ones are neighbours, and a string with a smaller
position before or after it among its equals has an earlier match. This is the
test on the longest previous factor that a suffix array of all texts would
give, without one array for the whole corpus.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.llm.words import DOWN, UP, blocks, mix, text_bytes
from linestats.sources.scratch import ensure_checkpoint_dir

GRAM = 16
_STEP = 1 << 17
_VALUES = mix(np.arange(300, 556, dtype=np.uint64))
_PLACE = np.uint64((1 << 22) - 1)


def stretches(texts: pa.Array, length: int) -> tuple[np.ndarray, ...]:
    """Runs of neighbouring strings of ``length`` bytes with one minimizer: the
    text's index, the first string's start there, how many, and the minimizer's hash."""
    data, at = text_bytes(texts)
    out = []
    for lo in range(0, len(data) - length + 1, _STEP):
        part = data[lo : lo + _STEP + length - 1]
        n = len(part) - length + 1
        eight = part.astype(np.uint64)
        for s in (1, 2, 4):
            eight = eight[:-s] | eight[s:] << np.uint64(8 * s)
        grams = len(part) - GRAM + 1
        h = mix(sum(mix(eight[s : s + grams] + np.uint64(s)) * np.uint64(2 * s + 1) for s in range(0, GRAM, 8)))
        low, width, wanted = (h & ~_PLACE) | np.arange(grams, dtype=np.uint64), 1, length - GRAM + 1
        while width < wanted:
            s = min(width, wanted - width)
            low, width = np.minimum(low[:-s], low[s:]), width + s
        place = (low[:n] & _PLACE).astype(np.int64)
        doc = np.searchsorted(at, np.arange(lo, lo + n), "right") - 1 if len(at) < 3 else np.repeat(np.arange(len(at) - 1), np.diff(np.clip(at, lo, lo + n)))
        whole = np.arange(lo, lo + n) + length <= at[doc + 1]
        new = np.append(True, (place[1:] != place[:-1]) | (doc[1:] != doc[:-1]) | (whole[1:] != whole[:-1]))
        first = np.flatnonzero(new)
        count = np.diff(np.append(first, n))
        keep = whole[first]
        first, count = first[keep], count[keep]
        total = np.append(np.uint64(0), np.cumsum(_VALUES[part] * UP[: len(part)]))
        whole = mix((total[first + count + length - 1] - total[first]) * DOWN[first])
        out.append((doc[first], lo + first - at[doc[first]], count, h[place[first]].view(np.int64), whole.view(np.int64)))
    return tuple(np.concatenate(c) for c in zip(*out)) if out else tuple(np.zeros(0, np.int64) for _ in range(5))


def with_earlier_match(parts: list[bytes], length: int) -> list[np.ndarray]:
    """For each part, given in text order: which of its strings of ``length``
    bytes occur in an earlier part or place."""
    data = np.frombuffer(b"".join(parts), np.uint8)
    sizes = np.array([len(p) for p in parts])
    starts = np.cumsum(sizes) - sizes
    counts = sizes - length + 1
    ends = np.cumsum(counts)
    place = np.arange(ends[-1]) + np.repeat(starts - (ends - counts), counts)
    strings = np.lib.stride_tricks.sliding_window_view(data, length)[place]
    order = np.argsort(np.ascontiguousarray(strings).view(f"S{length}").ravel(), kind="stable")
    # Equal neighbours in suffix order form runs; only a run's smallest position has none before it.
    differs = np.append(True, (strings[order[1:]] != strings[order[:-1]]).any(1))
    runs = np.flatnonzero(differs)
    smallest = np.repeat(np.minimum.reduceat(order, runs), np.diff(np.append(runs, len(order))))
    earlier = np.zeros(len(order), bool)
    earlier[order] = order > smallest
    return np.split(earlier, ends[:-1])


def _compared(batches: Iterator[pa.RecordBatch], length: int, most: int = 1 << 17) -> Iterator[pa.RecordBatch]:
    """Spans with earlier matches, from distinct stretches sorted by minimizer.
    All stretches of one minimizer are compared together."""
    waiting: list[tuple] = []
    held, key = 0, None

    def settled() -> Iterator[pa.RecordBatch]:
        rows = sorted(waiting, key=lambda r: (r[0], r[2], r[1]))
        spans = []
        for (i, h, start, _), hit in zip(rows, with_earlier_match([r[3] for r in rows], length) if rows else ()):
            edges = np.flatnonzero(np.diff(np.concatenate([[False], hit, [False]])))
            spans += [(i, h, start + int(a), start + int(b) - 1 + length) for a, b in edges.reshape(-1, 2)]
        if spans:
            yield pa.record_batch([pa.array(c, pa.int64()) for c in zip(*spans)], ["id", "text_hash", "start", "end"])

    for b in batches:
        for i, h, start, k, part in zip(*(b.column(c).to_pylist() for c in ("id", "text_hash", "start", "key", "part"))):
            if k != key and held > most:
                yield from settled()
                waiting.clear()
                held = 0
            key, held = k, held + len(part)
            waiting.append((i, h, start, part))
    yield from settled()


def remove_repeats(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", length: int = 100) -> DataFrame:
    """What is left of every text without the bytes of any string of ``length``
    bytes that also starts earlier: ``id_col, n_bytes, n_removed, n_spans, kept``.

    Earlier is a smaller id, or a smaller start in the same text. ``kept`` is binary,
    since a removed passage may begin or end inside a character. Null and short texts stay as
    they are (null as empty). Ids are whole numbers. A row without an id is left
    alone and matches nothing, and rows equal in id and text count as one document.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    text = F.coalesce(F.col(text_col).cast("string"), F.lit(""))
    docs = documents.select(F.col(id_col).cast("long").alias("id"), F.xxhash64(text).alias("text_hash"), text.alias("text"))

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            doc, *numbers = stretches(b.column("text"), length)
            own = [b.column(c).take(pa.array(doc)) for c in ("id", "text_hash")]
            yield pa.record_batch([*own, *(pa.array(n) for n in numbers)], ["id", "text_hash", "start", "n", "key", "whole"])

    found = docs.filter("id IS NOT NULL").mapInArrow(listed, "id long, text_hash long, start long, n long, key long, whole long")
    group = Window.partitionBy("key")
    met = found.withColumn("times", F.count("*").over(group)).filter("times > 1")
    met = met.withColumn("mixed", F.min("whole").over(group) != F.max("whole").over(group))
    # Of equal stretches all but the first go; the first of each kind are compared string by string.
    order = Window.partitionBy("key", "whole").orderBy("id", "start", "text_hash")
    ranked = met.withColumn("nth", F.rank().over(order))
    equal = F.when(F.col("nth") > 1, F.struct("start", (F.col("start") + F.col("n") + length - 1).alias("end")))
    unsure = F.when((F.col("nth") == 1) & F.col("mixed"), F.struct("start", "n", "key"))
    places = ranked.filter("nth > 1 OR mixed").groupBy("id", "text_hash").agg(F.collect_set(equal).alias("equal"), F.collect_set(unsure).alias("places"))
    places = places.checkpoint()

    def sliced(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text", 1 << 20):
            rows = []
            data, at = text_bytes(b.column("text"))
            for i, h, lo, own in zip(b.column("id").to_pylist(), b.column("text_hash").to_pylist(), at.tolist(), b.column("places").to_pylist()):
                rows += [(i, h, p["start"], p["key"], data[lo + p["start"] : lo + p["start"] + p["n"] + length - 1].tobytes()) for p in own or ()]
            if rows:
                kinds = [pa.int64()] * 4 + [pa.binary()]
                yield pa.record_batch([pa.array(c, k) for c, k in zip(zip(*rows), kinds)], ["id", "text_hash", "start", "key", "part"])

    # Both joins with the texts are outer, so that Spark moves the texts once for both.
    parts = docs.join(places.select("id", "text_hash", "places"), ["id", "text_hash"], "left")
    parts = parts.mapInArrow(sliced, "id long, text_hash long, start long, key long, part binary").distinct()
    parts = parts.repartition("key").sortWithinPartitions("key")
    spans = parts.mapInArrow(lambda batches: _compared(batches, length), "id long, text_hash long, start long, end long")
    spans = spans.union(places.select("id", "text_hash", F.inline("equal")))
    cuts = spans.groupBy("id", "text_hash").agg(F.collect_set(F.struct("start", "end")).alias("cuts"))

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            data, at = text_bytes(b.column("text"))
            rows = []
            for lo, hi, own in zip(at[:-1], at[1:], b.column("cuts").to_pylist()):
                gone = np.zeros(hi - lo + 2, np.int32)
                for c in own or ():
                    gone[c["start"] + 1] += 1
                    gone[c["end"] + 1] -= 1
                gone = np.cumsum(gone) > 0
                rows.append((hi - lo, int(gone.sum()), int((gone[1:] & ~gone[:-1]).sum()), data[lo:hi][~gone[1:-1]].tobytes()))
            kinds = [pa.int64()] * 3 + [pa.binary()]
            yield pa.record_batch([b.column("id"), *(pa.array(c, k) for c, k in zip(zip(*rows), kinds))], [id_col, "n_bytes", "n_removed", "n_spans", "kept"])

    return docs.join(cuts, ["id", "text_hash"], "left").mapInArrow(cut, f"`{id_col}` long, n_bytes long, n_removed long, n_spans long, kept binary")


def document_repeats(spark: SparkSession, tables_dir: str) -> DataFrame:
    """What every document loses to earlier passages, and a digest of the rest."""
    left = remove_repeats(spark.read.parquet(f"{tables_dir}/documents.parquet"))
    return left.select("doc_id", "n_bytes", "n_removed", "n_spans", F.sha2("kept", 256).alias("kept_sha256"))
