"""Queries over ``phone_sales``: one row per uploaded ``brand amount`` line,
``line_id, source_file, line, uploaded_at``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.operators.aggregate import byte_order_position, sort_by_key, sum_by_key
from linestats.operators.records import BRAND_ROUTES, route_by_key, with_sales_fields
from linestats.sources.files import read_table

TABLE = "phone_sales"


def _parsed(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    sales = read_table(spark, tables, TABLE).select("line_id", "line", *cols)
    return with_sales_fields(sales, "line")


def _good(df: DataFrame) -> DataFrame:
    return df.filter(F.col("reason").isNull())


def parsed_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed lines as typed rows: ``line_id, brand, amount``."""
    return _good(_parsed(spark, tables)).select("line_id", "brand", "amount")


def rejected_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that cannot be parsed: ``line_id, source_file, line, reason``.

    Reasons are ``null``, ``missing_amount`` (fewer than two tokens, blank
    lines included) and ``bad_amount``. With ``parsed_sales`` every line_id
    appears exactly once.
    """
    return _parsed(spark, tables, "source_file").filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line", "reason"
    )


def routed_sales(spark: SparkSession, tables: str) -> DataFrame:
    """Each parsed sale with its output bucket: ``line_id, brand, amount, bucket``."""
    return route_by_key(parsed_sales(spark, tables), "brand", BRAND_ROUTES)


def amount_by_brand(spark: SparkSession, tables: str) -> DataFrame:
    """Grouped 64-bit sum of amounts per brand: ``brand, total``."""
    return sum_by_key(_good(_parsed(spark, tables)), "brand", "amount")


def brand_totals(spark: SparkSession, tables: str) -> DataFrame:
    """Total per brand with its bucket: ``bucket, brand, total``."""
    totals = sum_by_key(_good(_parsed(spark, tables)), "brand", "amount")
    return route_by_key(totals, "brand", BRAND_ROUTES).select("bucket", "brand", "total")


def brand_totals_ranked(spark: SparkSession, tables: str) -> DataFrame:
    """``bucket, brand, total, position``: position is the brand's rank inside
    its bucket by UTF-8 bytes, the order of the bucket's output file.

    Brands are numbered in slices, as nearly all of them share a bucket.
    """
    ranked = byte_order_position(brand_totals(spark, tables), "brand", within="bucket")
    return sort_by_key(ranked.select("bucket", "brand", "total", F.col("position").cast("int")), "brand", "bucket")


def store_brand_totals(spark: SparkSession, tables: str) -> DataFrame:
    """``store, brand, n_lines, total`` per store folder and brand."""
    good = _good(_parsed(spark, tables, "source_file"))
    store = F.get(F.split("source_file", "/", -1), 1)
    return good.withColumn("store", store).groupBy("store", "brand").agg(
        F.count(F.lit(1)).alias("n_lines"), F.sum("amount").alias("total")
    )


def daily_brand_totals(spark: SparkSession, tables: str) -> DataFrame:
    """``day, brand, total`` by the calendar date of ``uploaded_at`` as stored."""
    good = _good(_parsed(spark, tables, "uploaded_at"))
    day = F.to_date(F.col("uploaded_at").cast("timestamp_ntz"))
    return sum_by_key(good.withColumn("day", day), ["day", "brand"], "amount")


def brand_totals_first_uploads(spark: SparkSession, tables: str) -> DataFrame:
    """Brand totals leaving out second uploads: ``bucket, brand, total``.

    A row is a second upload when its file ends in ``.bak`` and a file of the
    same name without the suffix exists. Amounts are first summed per (file,
    brand) inside each task, so even a file holding a third of all lines
    reaches the anti-join as a handful of rows; only distinct file names
    take part in finding second uploads.
    """
    good = _good(_parsed(spark, tables, "source_file"))
    per_file = sum_by_key(good, ["source_file", "brand"], "amount", "_t")
    files = read_table(spark, tables, TABLE).select("source_file").distinct()
    originals = files.select(F.col("source_file").alias("_orig"))
    is_bak = F.col("source_file").endswith(".bak")
    stem = F.expr("substring(source_file, 1, length(source_file) - 4)")
    second = files.filter(is_bak).join(originals, stem == F.col("_orig"), "left_semi")
    kept = per_file.join(second, "source_file", "left_anti")
    totals = sum_by_key(kept, "brand", "_t")
    return route_by_key(totals, "brand", BRAND_ROUTES).select("bucket", "brand", "total")


# SQL for DuckDB over a view named ``phone_sales``, stating
# the same results in a second engine; the tests compare the queries with it.
PARSED_SQL_CTE = r"""
WITH cut AS (
    SELECT line_id, source_file, line, uploaded_at, rtrim(line, ' ') AS t FROM phone_sales
), parts AS (
    SELECT *, string_split(t, ' ') AS p, contains(t, ' ') AS has_two FROM cut
), parsed AS (
    SELECT line_id, source_file, line, uploaded_at,
           CASE WHEN line IS NULL THEN 'null'
                WHEN NOT has_two THEN 'missing_amount'
                WHEN NOT regexp_full_match(p[2], '[+-]?[0-9]+') OR TRY_CAST(p[2] AS BIGINT) IS NULL THEN 'bad_amount'
           END AS reason,
           p[1] AS brand, TRY_CAST(p[2] AS BIGINT) AS amount
    FROM parts
), good AS (
    SELECT * FROM parsed WHERE reason IS NULL
)
"""

BUCKET_CASE = "CAST(CASE brand WHEN 'xiaomi' THEN 1 WHEN 'iphone' THEN 2 WHEN 'huawei' THEN 3 ELSE 0 END AS INTEGER)"

PARSED_SALES_SQL = PARSED_SQL_CTE + "SELECT line_id, brand, amount FROM good"

REJECTED_SALES_SQL = PARSED_SQL_CTE + "SELECT line_id, source_file, line, reason FROM parsed WHERE reason IS NOT NULL"

ROUTED_SALES_SQL = PARSED_SQL_CTE + f"SELECT line_id, brand, amount, {BUCKET_CASE} AS bucket FROM good"

AMOUNT_BY_BRAND_SQL = PARSED_SQL_CTE + "SELECT brand, CAST(sum(amount) AS BIGINT) AS total FROM good GROUP BY brand"

BRAND_TOTALS_SQL = PARSED_SQL_CTE + (
    f"SELECT {BUCKET_CASE} AS bucket, brand, CAST(sum(amount) AS BIGINT) AS total FROM good GROUP BY brand"
)

BRAND_TOTALS_RANKED_SQL = (
    "SELECT *, CAST(row_number() OVER (PARTITION BY bucket ORDER BY brand) AS INTEGER) AS position FROM ("
    + BRAND_TOTALS_SQL
    + ")"
)

STORE_TOTALS_SQL = PARSED_SQL_CTE + (
    "SELECT string_split(source_file, '/')[2] AS store, brand, count(*) AS n_lines, "
    "CAST(sum(amount) AS BIGINT) AS total FROM good GROUP BY ALL"
)

DAILY_TOTALS_SQL = PARSED_SQL_CTE + (
    "SELECT CAST(uploaded_at AS DATE) AS day, brand, CAST(sum(amount) AS BIGINT) AS total FROM good GROUP BY ALL"
)

FIRST_UPLOAD_TOTALS_SQL = PARSED_SQL_CTE + (
    f"SELECT {BUCKET_CASE} AS bucket, brand, CAST(sum(amount) AS BIGINT) AS total FROM good "
    "WHERE NOT (ends_with(source_file, '.bak') AND substr(source_file, 1, length(source_file) - 4) IN "
    "(SELECT source_file FROM phone_sales)) GROUP BY brand"
)
