"""Removal of lines that many documents share, found with two Bloom filters.

Each line of a document is reduced to a 128-bit digest. One filter notes the
digests seen once, the other those seen again. Only lines that the second filter
knows can repeat, so only their digests are shuffled, to be counted exactly and to
choose the document that keeps the line. Ordinary lines never leave their task.

The filters are built in slices: a task notes which bits its documents set once and
more often, and the notes of one slice are merged in turn. Their size is fixed. With
more lines than they can tell apart, more digests are counted for nothing, and the
result stays the same.
"""

from __future__ import annotations

from collections.abc import Iterator
from hashlib import blake2b

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.words import blocks
from linestats.sources.scratch import ensure_checkpoint_dir

_SLICE = 1 << 16
#: Documents that share a line are counted under this many keys.
SALTS = 32


def line_keys(text: bytes, min_chars: int) -> list[bytes | None]:
    """A digest for every line of at least ``min_chars`` characters, white space
    at its ends left out; None for shorter lines."""
    keys: list[bytes | None] = []
    for line in text.split(b"\n"):
        line = line.strip().lower()
        long = len(line) >= min_chars and (line.isascii() or len(line.decode("utf-8", "replace")) >= min_chars)
        keys.append(blake2b(line, digest_size=16).digest() if long else None)
    return keys


def _texts(batch: pa.RecordBatch, column: str) -> list[bytes]:
    return batch.column(column).cast(pa.large_binary()).fill_null(b"").to_pylist()


def _bits(keys: list[bytes], size: int) -> np.ndarray:
    """The two filter bits of every key, one row each."""
    return np.frombuffer(b"".join(keys), np.uint64).reshape(-1, 2) % np.uint64(size)


def _seen_again(documents: DataFrame, text_col: str, min_chars: int, size: int) -> np.ndarray:
    """The filter of lines seen again, as packed bits."""

    def noted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting: list[np.ndarray] = []

        def notes() -> pa.RecordBatch:
            bits, n = np.unique(np.concatenate(waiting), return_counts=True)
            waiting.clear()
            slices, first = np.unique(bits // _SLICE, return_index=True)
            ends = np.append(first[1:], len(bits))
            low = (bits % _SLICE).astype(np.uint16)
            once = [low[a:b].tobytes() for a, b in zip(first, ends)]
            again = [low[a:b][n[a:b] > 1].tobytes() for a, b in zip(first, ends)]
            return pa.record_batch([pa.array(slices.astype(np.int32)), pa.array(once), pa.array(again)], ["slice", "once", "again"])

        for b in blocks(batches, text_col):
            for text in _texts(b, text_col):
                keys = list({k for k in line_keys(text, min_chars) if k})
                if keys:
                    waiting.append(_bits(keys, size).ravel())
            if sum(map(len, waiting)) > 1 << 22:
                yield notes()
        if waiting:
            yield notes()

    def merged(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        at, once, again = None, np.zeros(_SLICE, bool), np.zeros(_SLICE, bool)

        def row() -> pa.RecordBatch:
            return pa.record_batch([pa.array([at], pa.int32()), pa.array([np.packbits(again, bitorder="little").tobytes()])], ["slice", "again"])

        for b in batches:
            for slice_, *notes in zip(*(b.column(c).to_pylist() for c in ("slice", "once", "again"))):
                if slice_ != at:
                    if again.any():
                        yield row()
                    at = slice_
                    once[:] = again[:] = False
                here, twice = (np.frombuffer(x, np.uint16) for x in notes)
                again[twice] = True
                again[here[once[here]]] = True
                once[here] = True
        if again.any():
            yield row()

    notes = documents.select(text_col).mapInArrow(noted, "slice int, once binary, again binary")
    slices = notes.repartition("slice").sortWithinPartitions("slice").mapInArrow(merged, "slice int, again binary").toArrow()
    out = np.zeros((size // _SLICE, _SLICE // 8), np.uint8)
    for slice_, again in zip(*(slices.column(c).to_pylist() for c in ("slice", "again"))):
        out[slice_] = np.frombuffer(again, np.uint8)
    return out.ravel()


def drop_repeated_lines(
    documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", min_chars: int = 20, min_documents: int = 3, filter_mb: int = 16
) -> DataFrame:
    """All rows of ``documents``, their texts without repeated lines, with ``n_lines``
    (lines before) and ``n_dropped``.

    A line of at least ``min_chars`` characters that ``min_documents`` (at least two)
    documents hold stays only in the document with the largest id among them, as often
    as it stands there. White space at a line's ends and ASCII capitals make no
    difference. Lines end with a line feed. A null or empty text is one empty line and
    comes back empty.
    Rows that share an id are one document. Rows without an id count for nothing and
    stay as they are. Columns of ``documents`` with one of the new names are replaced.
    The filters take ``filter_mb`` megabytes each, on the driver and in every task.
    """
    spark = documents.sparkSession
    ensure_checkpoint_dir(spark)
    size = filter_mb << 23
    known = spark.sparkContext.broadcast(_seen_again(documents, text_col, min_chars, size))

    def suspected(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, text_col):
            rows, found = [], []
            for i, text in enumerate(_texts(b, text_col)):
                keys = list({k for k in line_keys(text, min_chars) if k})
                if keys:
                    bits = _bits(keys, size)
                    hit = (known.value[bits >> np.uint64(3)] >> (bits & np.uint64(7)).astype(np.uint8) & 1).all(axis=1)
                    found += [keys[j] for j in np.flatnonzero(hit)]
                    rows += [i] * int(hit.sum())
            if rows:
                yield pa.record_batch([b.column("doc").take(pa.array(rows)), pa.array(found)], ["doc", "line"])

    id_type = documents.schema[id_col].dataType.simpleString()
    named = documents.filter(F.col(id_col).isNotNull()).select(F.col(id_col).alias("doc"), text_col)
    suspects = named.mapInArrow(suspected, f"doc {id_type}, line binary").withColumn("salt", F.pmod(F.xxhash64("doc"), F.lit(SALTS))).checkpoint()
    counted = suspects.groupBy("line", "salt").agg(F.count_distinct("doc").alias("n"), F.max("doc").alias("last"))
    repeated = counted.groupBy("line").agg(F.sum("n").alias("n"), F.max("last").alias("last"), F.collect_list("salt").alias("salts"))
    repeated = repeated.filter(F.col("n") >= min_documents).select("line", "last", F.explode("salts").alias("salt"))
    gone = suspects.join(repeated, ["line", "salt"]).filter("doc < last").groupBy("doc").agg(F.collect_set("line").alias("_gone"))

    def shortened(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, text_col):
            texts, n_lines, n_dropped = _texts(b, text_col), [], []
            for i, (text, lost) in enumerate(zip(texts, b.column("_gone").to_pylist())):
                lost, lines = set(lost or ()), text.split(b"\n")
                kept = [line for line, key in zip(lines, line_keys(text, min_chars)) if key not in lost] if lost else lines
                n_lines.append(len(lines))
                n_dropped.append(len(lines) - len(kept))
                if len(kept) < len(lines):
                    texts[i] = b"\n".join(kept)
            changed = {text_col: pa.array(texts, pa.large_binary()), "n_lines": pa.array(n_lines), "n_dropped": pa.array(n_dropped)}
            for name, values in changed.items():
                at = b.schema.get_field_index(name)
                b = b.set_column(at, b.schema.field(at), values.cast(b.schema.field(at).type))
            yield b

    columns = [c for c in documents.columns if c not in ("n_lines", "n_dropped", "_gone")]
    zero = F.lit(0).cast("long")
    out = documents.select(columns).join(gone.withColumnRenamed("doc", id_col), id_col, "left")
    out = out.select(*columns, "_gone", zero.alias("n_lines"), zero.alias("n_dropped"))
    return out.mapInArrow(shortened, out.schema).drop("_gone")


def document_lines(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Lines dropped from every document, with a digest of what stays."""
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    return drop_repeated_lines(documents).select("doc_id", "n_lines", "n_dropped", F.sha2("text", 256).alias("kept_sha256"))
