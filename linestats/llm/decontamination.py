"""Benchmark passages in documents, by a prefix-filtered join of shingles.

A benchmark item is cut into windows of consecutive words, and a window into
three-word shingles. A document can only hold a window if it holds every one of
its shingles, so it is enough to look up the one that is rarest in the
documents. Where that occurs, the window's place follows; windows that would
reach past the text are dropped, and the others are compared word for word by
their hashes.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.words import ALPHANUMERIC, Words, blocks, find_words, shingles
from linestats.sources.scratch import ensure_checkpoint_dir

SHINGLE = 3


def _windows(benchmark: DataFrame, item_col: str, text_col: str, size: int) -> DataFrame:
    """One row per distinct window and item: its length, its hash and those of
    its shingles in order."""

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            words = find_words(b.column("text"), ALPHANUMERIC)
            rows = []
            for item, lo, hi in zip(b.column("item").to_pylist(), words.bounds[:-1], words.bounds[1:]):
                n = min(size, hi - lo)
                for at in range(lo, hi - n + 1) if n else ():
                    window = Words(words.data, None, None, words.hashes[at : at + n], np.array([0, n]))
                    rows.append((item, n, *(shingles(window, k)[0].view(np.int64).tolist() for k in (n, min(SHINGLE, n)))))
            yield pa.RecordBatch.from_arrays(
                [pa.array([r[0] for r in rows], pa.string()), pa.array([int(r[1]) for r in rows], pa.int32()), pa.array([r[2][0] for r in rows], pa.int64()), pa.array([r[3] for r in rows], pa.list_(pa.int64()))],
                ["item", "length", "window", "shingles"],
            )

    items = benchmark.select(F.coalesce(F.col(item_col).cast("string"), F.lit("")).alias("item"), F.col(text_col).cast("string").alias("text"))
    return items.mapInArrow(cut, "item string, length int, window long, shingles array<long>").distinct()


def _lookup(values: np.ndarray, table: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Indexes of the values found in the sorted table, and their places there.
    A table of flags by the lowest bits rules out most values first."""
    flags = np.zeros(1 << 20, bool)
    flags[table & np.uint64(0xFFFFF)] = True
    maybe = np.flatnonzero(flags[values & np.uint64(0xFFFFF)])
    place = np.minimum(np.searchsorted(table, values[maybe]), len(table) - 1)
    hit = table[place] == values[maybe]
    return maybe[hit], place[hit]


def _counts(documents: DataFrame, text_col: str, tables: dict[int, np.ndarray]) -> dict[tuple[int, int], int]:
    """How often each listed shingle occurs in all documents."""
    shared = documents.sparkSession.sparkContext.broadcast(tables)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        sums = {k: np.zeros(len(t), np.int64) for k, t in shared.value.items()}
        for b in blocks(batches, "text"):
            words = find_words(b.column("text"), ALPHANUMERIC)
            for k, table in shared.value.items():
                _, place = _lookup(shingles(words, k, False)[0], table)
                sums[k] += np.bincount(place, minlength=len(table))
        for k, n in sums.items():
            seen = np.flatnonzero(n)
            yield pa.record_batch([pa.array(np.full(len(seen), k, np.int32)), pa.array(seen), pa.array(n[seen])], ["size", "place", "n"])

    rows = documents.select(F.col(text_col).cast("string").alias("text")).mapInArrow(counted, "size int, place long, n long")
    return {(r.size, r.place): r.n for r in rows.groupBy("size", "place").agg(F.sum("n").alias("n")).collect()}


def _index(windows: pa.Table, documents: DataFrame, text_col: str) -> dict[int, tuple[np.ndarray, ...]]:
    """By shingle size, sorted by each window's rarest shingle: that shingle,
    its place in the window, the window's length and hash, and its item."""
    by_size: dict[int, list] = {}
    for row in windows.to_pylist():
        by_size.setdefault(min(SHINGLE, row["length"]), []).append(row)
    tables = {k: np.unique(np.array([s for r in rows for s in r["shingles"]], np.int64).view(np.uint64)) for k, rows in by_size.items()}
    counts = _counts(documents, text_col, tables)
    out = {}
    for k, rows in by_size.items():
        picked = []
        for r in rows:
            own = np.array(r["shingles"], np.int64).view(np.uint64)
            rarity = [counts.get((k, p), 0) for p in np.searchsorted(tables[k], own).tolist()]
            at = int(np.argmin(rarity))
            if rarity[at]:  # else no document holds the window
                picked.append((int(own[at]), at, r["length"], r["window"] % (1 << 64), r["item"]))
        picked.sort()
        if picked:
            key, at, length, window, item = zip(*picked)
            out[k] = (np.array(key, np.uint64), np.array(at), np.array(length), np.array(window, np.uint64), np.array(item, object))
    return out


def _occurrences(words: Words, index: dict[int, tuple[np.ndarray, ...]]) -> Iterator[tuple[np.ndarray, int, np.ndarray]]:
    """First words, length and items of the windows that occur."""
    for k, (key, at, length, window, item) in index.items():
        values, first = shingles(words, k, False)
        table, runs = np.unique(key, return_index=True)
        found, place = _lookup(values, table)
        n = np.diff(np.append(runs, len(key)))[place]
        # one candidate for each window that has this rarest shingle
        which = np.repeat(runs[place] - np.append(0, np.cumsum(n)[:-1]), n) + np.arange(n.sum())
        spot = np.repeat(first[found], n)
        doc = np.searchsorted(words.bounds, spot, "right") - 1
        start = spot - at[which]
        fits = (start >= words.bounds[doc]) & (start + length[which] <= words.bounds[doc + 1])
        start, which = start[fits], which[fits]
        for size in np.unique(length[which]):
            s, w = start[length[which] == size], which[length[which] == size]
            grid = words.hashes[s[:, None] + np.arange(size)]
            flat = Words(words.data, None, None, grid.ravel(), np.arange(0, grid.size + 1, size))
            same = shingles(flat, int(size))[0] == window[w]
            yield s[same], int(size), item[w[same]]


def _replaced(batch: pa.RecordBatch, name: str, values: pa.Array) -> pa.RecordBatch:
    """The batch with new values in a column; its schema stays as it is."""
    at = batch.schema.get_field_index(name)
    return batch.set_column(at, batch.schema.field(at), values)


def find_benchmark_text(
    documents: DataFrame,
    benchmark: DataFrame,
    text_col: str = "text",
    item_col: str = "item_id",
    item_text_col: str = "text",
    size: int = 10,
    max_windows: int = 200_000,
) -> DataFrame:
    """All rows and columns of ``documents`` and what they share with the
    benchmark: ``n_words``, ``n_hit`` (words inside any shared window),
    ``items`` (ids of items with a shared window, as text, sorted) and ``contaminated``.

    Words are runs of letters, digits and characters beyond ASCII; ASCII
    capitals count as small letters. A window is ``size`` consecutive words of
    an item, or the whole item if it has fewer. Null and empty texts have no words.
    An item without an id counts under the empty text. Columns of ``documents``
    with one of the new names are replaced. Tasks hold about ``max_windows``
    windows at a time; a larger benchmark is searched for in several passes.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    sc = documents.sparkSession.sparkContext
    windows = _windows(benchmark, item_col, item_text_col, size).checkpoint()
    passes = max(1, math.ceil(windows.count() / max_windows))
    new = ("n_words", "n_hit", "items", "contaminated", "_hits")
    out = documents.drop(*new).withColumn("_hits", F.array().cast("array<long>")).withColumn("items", F.array().cast("array<string>"))
    out = out.withColumn("n_words", F.lit(0).cast("long"))
    for i in range(passes):
        part = windows.filter(F.pmod(F.xxhash64("window", "item"), F.lit(passes)) == i).toArrow()
        shared = sc.broadcast(_index(part, documents, text_col))

        def searched(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for b in blocks(batches, text_col):
                words = find_words(b.column(text_col), ALPHANUMERIC)
                hits, items = ({} for _ in range(2))
                for start, length, item in _occurrences(words, shared.value):
                    doc = np.searchsorted(words.bounds, start, "right") - 1
                    for d, s, name in zip(doc.tolist(), (start - words.bounds[doc]).tolist(), item):
                        hits.setdefault(d, set()).update(range(s, s + length))
                        items.setdefault(d, set()).add(name)
                for d, name in ((hits, "_hits"), (items, "items")):
                    old = b.column(name)
                    if d:
                        values = old.to_pylist()
                        for k, v in d.items():
                            values[k] = sorted(v.union(values[k]))
                        b = _replaced(b, name, pa.array(values, old.type))
                yield _replaced(b, "n_words", pa.array(np.diff(words.bounds)))

        out = out.mapInArrow(searched, out.schema)
        if i + 1 < passes:
            out = out.checkpoint()
    return out.withColumn("n_hit", F.size("_hits").cast("long")).withColumn("contaminated", F.col("n_hit") > 0).drop("_hits")


def document_contamination(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Benchmark passages in every document, with a digest of the items' ids."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    found = find_benchmark_text(documents, spark.read.parquet(f"{tables_dir}/benchmark.parquet"))
    digest = F.sha2(F.concat_ws(",", "items"), 256)
    return found.select("doc_id", "n_words", "n_hit", F.size("items").cast("long").alias("n_items"), digest.alias("items_sha256"), "contaminated")
