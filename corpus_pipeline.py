"""From raw documents to training sequences, stage by stage.

``STAGES`` lists the stages in order. Each takes the session, the documents left
by the stage before and the folder of the side tables (``labels``, ``benchmark``),
and returns documents with the same columns; the last returns the packed
sequences. ``run`` applies them to the table ``documents``, writing what each
returns to the session's shared folder, so that a lost executor repeats work of
one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.decontamination import find_benchmark_text
from linestats.llm.membership import possible_members, without_members
from linestats.llm.near_duplicates import near_duplicates
from linestats.llm.packing import pack_documents
from linestats.llm.quality import score_quality
from linestats.llm.secrets import find_secrets, mask_secrets
from linestats.sources.scratch import fresh_path, written


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents whose quality score is at least 0.3."""
    scored = score_quality(docs, spark.read.parquet(f"{sf_dir}/labels.parquet"), score_col="_score")
    return scored.filter("_score >= 0.3").select(docs.columns)


def keep_first_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group of near duplicates: the one with the smallest id.

    Rows without an id count as documents named by a hash of their text, behind all
    others. Of rows with the same id and text, one stays.
    """
    unnamed = F.lit(1 << 62) + F.xxhash64("text").bitwiseAND(F.lit((1 << 62) - 1))
    columns = docs.columns
    docs = docs.toDF(*(f"_{i}" if c == "_id" else c for i, c in enumerate(columns)))
    named = docs.withColumn("_id", F.coalesce(F.col("doc_id").cast("long"), unnamed))
    copies = written(near_duplicates(named, id_col="_id").filter("NOT kept").select("_id").distinct(), "copies")
    again = written(named.groupBy("_id").count().filter("count > 1").select("_id"), "repeated")
    single = without_members(named, "_id", copies.union(again))
    once = possible_members(named, "_id", again).join(again, "_id", "left_semi").join(copies, "_id", "left_anti")
    return single.union(once.dropDuplicates(["_id", "text"]).select(single.columns)).select(docs.columns).toDF(*columns)


def drop_contaminated(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without a benchmark passage of ten words."""
    found = find_benchmark_text(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))
    return found.filter("NOT contaminated").select(docs.columns)


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, with secrets replaced by a mark and their length brought up to date."""
    masked = mask_secrets(find_secrets(docs, spans_col="_spans"), spans_col="_spans")
    return masked.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType)).select(docs.columns)


def pack(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Where each document's tokens lie in the training sequences."""
    return pack_documents(docs)


STAGES = [
    ("quality", keep_good),
    ("near_duplicates", keep_first_copies),
    ("decontamination", drop_contaminated),
    ("secrets", hide_secrets),
    ("packing", pack),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The packed sequences of all documents that pass every stage."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = fresh_path(spark, name)
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
