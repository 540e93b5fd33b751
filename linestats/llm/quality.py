"""Quality scores by a vote of the most similar labelled documents.

A document becomes a vector of how often pairs of neighbouring bytes occur in
its whole text, and of how many words repeat the word before them. The vectors of a bounded sample of labelled documents are
weighted by rarity and reduced to their leading singular directions (latent
semantic analysis). Every document is projected onto these, compared with all
sampled documents by exact cosine, and takes the mean label of the nearest
ones, weighted by similarity.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.words import SPACED, blocks, find_words, mix, text_bytes

#: Byte pairs are counted in this many buckets; one more feature is for words
#: that repeat the word before them.
BUCKETS = 2048
FEATURES = BUCKETS + 1
#: Comparing a text with the sample takes about 100 KB, so this many are compared at a time.
SCORED_AT_ONCE = 128
_BUCKET = (mix(np.arange(1 << 16, dtype=np.uint64)) % np.uint64(BUCKETS)).astype(np.int64)


def features(texts: pa.Array) -> np.ndarray:
    """One row per text: the logarithm of one plus the count in each bucket,
    scaled to a length of one, and the root of the share of repeating words.
    Texts of under two bytes give zeros."""
    data, at = text_bytes(texts)
    out = np.zeros((len(at) - 1, FEATURES), np.float32)
    for i, (a, b) in enumerate(zip(at[:-1], at[1:])):
        for lo in range(a, b - 1, 1 << 20):
            part = data[lo : min(b, lo + (1 << 20) + 1)].astype(np.int64)
            out[i, :BUCKETS] += np.bincount(_BUCKET[part[:-1] << 8 | part[1:]], minlength=BUCKETS)
    np.log1p(out, out=out)
    out = _unit(out)
    words = find_words(texts, SPACED)
    as_before = np.append(False, words.hashes[1:] == words.hashes[:-1])[: len(words.hashes)]
    same = np.append(0, np.cumsum(as_before))
    first, last = words.bounds[:-1], words.bounds[1:]
    repeats = np.where(last > first, same[last] - same[np.minimum(first + 1, last)], 0)
    out[:, BUCKETS] = np.sqrt(repeats / np.maximum(last - first, 1))
    return out


def _unit(x: np.ndarray) -> np.ndarray:
    return x / np.maximum(np.linalg.norm(x, axis=1, keepdims=True), 1e-12)


def leading_directions(gram: np.ndarray, count: int, spare: int = 128, rounds: int = 30) -> np.ndarray:
    """The ``count`` eigenvectors of a symmetric, non-negative matrix with the largest
    eigenvalues, as columns, by subspace iteration. A full decomposition would take
    the memory of several such matrices; ``spare`` more columns speed up the rounds."""
    start = np.random.default_rng(0).standard_normal((len(gram), min(len(gram), count + spare)))
    basis = start.astype(np.float32)
    for _ in range(rounds):
        basis, _ = np.linalg.qr(gram @ basis)
    _, turned = np.linalg.eigh(basis.T @ (gram @ basis))
    return basis @ turned[:, ::-1][:, :count]


def fit(
    documents: DataFrame, labels: DataFrame, id_col: str, text_col: str, label_col: str, max_labelled: int, dimensions: int
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The projection, the sampled documents' vectors and their labels.

    ``labels`` has one row per labelled document; with more than
    ``max_labelled`` rows, those with the smallest hashes of their ids are
    taken, which is the same choice on every run.
    """
    chosen = (
        labels.select(F.col(id_col).alias("_id"), F.col(label_col).cast("double").alias("_label"))
        .dropna()
        .groupBy("_id")
        .agg(F.max("_label").alias("_label"))
        .orderBy(F.xxhash64("_id"), "_id")
        .limit(max_labelled)
    )
    rows = documents.select(F.col(id_col).alias("_id"), F.col(text_col).cast("string").alias("_text"))
    rows = rows.join(F.broadcast(chosen), "_id").select("_id", "_label", "_text")

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "_text"):
            x = features(b.column("_text")).astype(np.float16)
            yield pa.record_batch([b.column("_id"), b.column("_label"), pa.array([r.tobytes() for r in x], pa.binary())], ["_id", "_label", "x"])

    kind = rows.schema["_id"].dataType.simpleString()
    got = rows.mapInArrow(counted, f"_id {kind}, _label double, x binary").toArrow().sort_by("_id")
    if not got.num_rows:
        return np.zeros((FEATURES, 1), np.float32), np.zeros((0, 1), np.float32), np.zeros(0, np.float32)
    marks = got["_label"].to_numpy().astype(np.float32)

    def counts() -> Iterator[np.ndarray]:
        for lo in range(0, len(marks), 512):
            yield np.array([np.frombuffer(x.as_buffer(), np.float16) for x in got["x"].slice(lo, 512)], np.float32)

    # The sample stays packed but for a part at a time: the session may have a small driver.
    gram, filled = np.zeros((FEATURES, FEATURES), np.float32), np.zeros(FEATURES, np.int64)
    for x in counts():
        gram += x.T @ x
        filled += np.count_nonzero(x, axis=0)
    rarity = np.log((1 + len(marks)) / (1 + filled)).astype(np.float32) + 1
    gram *= rarity
    gram *= rarity[:, None]
    projection = rarity[:, None] * leading_directions(gram, dimensions)
    return projection, _unit(np.concatenate([x @ projection for x in counts()])), marks


def vote(texts: pa.Array, projection: np.ndarray, known: np.ndarray, marks: np.ndarray, neighbours: int) -> np.ndarray:
    """The score of each text by the labels (``marks``) of the nearest ``known`` vectors."""
    usual = float(marks.mean()) if len(marks) else 0.5
    score = np.full(len(texts), usual)
    if len(marks):
        for lo in range(0, len(texts), SCORED_AT_ONCE):
            x = _unit(features(texts[lo : lo + SCORED_AT_ONCE]) @ projection)
            near = x @ known.T
            k = min(neighbours, len(marks))
            best = np.argpartition(-near, k - 1, axis=1)[:, :k]
            weight = np.maximum(np.take_along_axis(near, best, 1), 0).astype(np.float64) ** 8
            total = weight.sum(1)
            votes = (weight * marks[best]).sum(1) / np.maximum(total, 1e-300)
            score[lo : lo + SCORED_AT_ONCE] = np.where(total > 0, np.clip(votes, 0, 1), usual)
    return score


def score_quality(
    documents: DataFrame,
    labels: DataFrame,
    id_col: str = "doc_id",
    text_col: str = "text",
    label_col: str = "quality",
    score_col: str = "score",
    max_labelled: int = 6000,
    dimensions: int = 64,
    neighbours: int = 15,
) -> DataFrame:
    """All rows and columns of ``documents`` and ``score_col``, from 0 to 1:
    the higher, the likelier the label 1.

    ``labels`` names labelled documents by ``id_col``; rows with a null id or
    label are left out, and of several labels for one id the largest counts.
    At most ``max_labelled`` of them are compared with (about 260 bytes each
    in every task). An empty or null text resembles nothing and gets the
    sample's mean label; so does every text when there are no labels (0.5). A
    column already called ``score_col`` is replaced.
    """
    fitted = documents.sparkSession.sparkContext.broadcast(fit(documents, labels, id_col, text_col, label_col, max_labelled, dimensions))
    kept = documents.drop(score_col)
    schema = kept.withColumn(score_col, F.lit(0.0)).schema

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, text_col):
            score = vote(b.column(text_col), *fitted.value, neighbours)
            yield pa.record_batch([*b.columns, pa.array(score)], [*b.schema.names, score_col])

    return kept.mapInArrow(scored, schema)


def bucket(id_col: str = "doc_id"):
    """Documents fall into five equal parts by the checksum of their id."""
    return F.crc32(F.col(id_col).cast("string").cast("binary")) % 5


def document_quality(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Quality of every document: ``doc_id, held_out, score, predicted``.

    A fifth of the documents is held out: their labels are never learnt from.
    """
    documents = spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text")
    labels = spark.read.parquet(f"{tables_dir}/labels.parquet").filter(bucket() != 0)
    scored = score_quality(documents, labels)
    return scored.select(
        "doc_id", (bucket() == 0).alias("held_out"), "score", F.when(F.col("score") >= 0.3, 1).otherwise(0).alias("predicted")
    )
