"""Reading tables and text files, and writing key-value text outputs.

Outputs are unquoted ``key<TAB>value`` lines written by Spark's text writer
(the CSV writer would quote empty keys and escape quotes). Keys may hold
tabs, so they are read back by splitting on the last tab. Every writer
refuses a target that is, or lies inside, one of its inputs: overwriting such
a path would delete the input before it is read.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_table(spark: SparkSession, tables_dir: str, name: str, columns: list[str] | None = None) -> DataFrame:
    """A Parquet table ``<tables_dir>/<name>.parquet``, or some of its columns."""
    df = spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")
    return df.select(*columns) if columns else df


def read_lines(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """One row per line of text files: a file, a directory or a glob.

    LF, CR and CRLF end a line; files starting with ``_`` or ``.`` are
    skipped; compressed files are decoded by extension. Invalid UTF-8 becomes
    U+FFFD so that one word is never split into several keys by stray bytes.
    """
    paths = [path] if isinstance(path, str) else path
    return spark.read.text(paths).select(F.make_valid_utf8("value").alias("line"))


def qualified(spark: SparkSession, path: str) -> str:
    """A path made absolute and given its file-system scheme, without a
    trailing slash, so that two spellings of one place compare equal."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).makeQualified(p).toString().rstrip("/")


def _inside(child: str, parent: str) -> bool:
    return child == parent or child.startswith(parent + "/")


def check_target(spark: SparkSession, target: str, inputs: list[str]) -> None:
    """Refuse a target equal to or inside any input path, or an input inside
    the target (overwriting the target would delete it)."""
    t = qualified(spark, target)
    for src in inputs:
        s = qualified(spark, src)
        if _inside(t, s) or _inside(s, t):
            raise ValueError(f"output {target!r} overlaps input {src!r}")


def _pairs(df: DataFrame, key: str, value: str) -> Column:
    return F.concat_ws("\t", F.col(key).cast("string"), F.col(value).cast("string")).alias("value")


def write_pairs(
    df: DataFrame, path: str, key: str, value: str, mode: str = "errorifexists", *, inputs: list[str]
) -> None:
    """Write ``key<TAB>value`` lines sorted by the UTF-8 bytes of ``key``.

    The sort range-partitions the rows, so part files are in key order and
    each is sorted; no single task has to hold the whole result. ``mode`` is
    ``errorifexists`` (an existing target is an error and is left untouched)
    or ``overwrite`` (the whole earlier output at the target is replaced).
    ``inputs`` names the paths ``df`` is read from, none of which may overlap
    the target.
    """
    if mode not in ("errorifexists", "overwrite"):
        raise ValueError("mode must be 'errorifexists' or 'overwrite'")
    spark = df.sparkSession
    check_target(spark, path, inputs)
    df.orderBy(F.col(key).asc()).select(_pairs(df, key, value)).write.mode(mode).text(path)


def overwrite_pairs(df: DataFrame, path: str, key: str, value: str, *, inputs: list[str]) -> None:
    """``write_pairs`` that replaces any earlier output, so a job can be re-run."""
    write_pairs(df, path, key, value, mode="overwrite", inputs=inputs)


def write_routed(
    df: DataFrame,
    path: str,
    key: str,
    value: str,
    bucket: str = "bucket",
    mode: str = "overwrite",
    *,
    inputs: list[str],
) -> None:
    """Write each bucket to its own folder ``<path>/<bucket>=N`` of
    ``key<TAB>value`` lines sorted by ``key``.

    Rows are range-partitioned on (bucket, key), so a large bucket is spread
    over many tasks while every part file stays sorted, and part files of a
    bucket follow each other in key order. Only non-empty buckets get a
    folder. Overwriting is static: the whole target is replaced, so buckets
    left from an earlier run do not survive. ``inputs`` is as in ``write_pairs``.
    """
    spark = df.sparkSession
    check_target(spark, path, inputs)
    out = df.orderBy(F.col(bucket).asc(), F.col(key).asc()).select(bucket, _pairs(df, key, value))
    out.write.mode(mode).option("partitionOverwriteMode", "static").partitionBy(bucket).text(path)


def read_pairs(spark: SparkSession, path: str, key: str = "key", value: str = "value", value_type: str = "bigint") -> DataFrame:
    """Read ``key<TAB>value`` lines back, splitting on the last tab.

    Lines are separated by LF only, exactly as written, so a carriage return
    inside a key stays part of the key.
    """
    raw = spark.read.option("lineSep", "\n").text(path)
    cols = [c for c in raw.columns if c != "value"]
    k = F.regexp_extract("value", r"(?s)\A(.*)\t[^\t]*\z", 1)
    v = F.regexp_extract("value", r"([^\t]*)\z", 1).cast(value_type)
    return raw.select(*cols, k.alias(key), v.alias(value))


def file_manifest(spark: SparkSession, path: str | list[str]) -> DataFrame:
    """Size and line count of each data file under a path.

    One row per non-empty file: ``file_path, file_name, file_size, n_lines``.
    Directories and zero-byte files give no rows, as a scan reads no lines
    from them.
    """
    paths = [path] if isinstance(path, str) else path
    raw = spark.read.text(paths).select("_metadata.file_path", "_metadata.file_name", "_metadata.file_size")
    return raw.groupBy("file_path", "file_name", "file_size").agg(F.count(F.lit(1)).alias("n_lines"))
