"""Queries over ``movie_ratings``: one row per exported rating line,
``line_id, source_file, line``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.operators.aggregate import count_by_key, top_k
from linestats.operators.records import rating_summary, with_field, with_rating_fields
from linestats.operators.similarity import closest
from linestats.operators.sketches import count_min_estimates
from linestats.sources.files import read_table

TABLE = "movie_ratings"


def _keyed(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return with_field(read_table(spark, tables, TABLE).select(*cols, "line"), "line")


def movie_keys(spark: SparkSession, tables: str) -> DataFrame:
    """Every well-formed line with its key: ``line_id, line, field``."""
    return _keyed(spark, tables, "line_id").filter(F.col("reason").isNull()).select("line_id", "line", "field")


def keyless_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines without a second field: ``line_id, source_file, line, reason``."""
    return _keyed(spark, tables, "line_id", "source_file").filter(F.col("reason").isNotNull()).select(
        "line_id", "source_file", "line", "reason"
    )


def movie_key_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per key: ``field, n``."""
    return count_by_key(_keyed(spark, tables).filter(F.col("reason").isNull()), "field")


def top_movie_keys(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` keys with most lines: ``rank, field, n``."""
    return top_k(movie_key_counts(spark, tables), "field", "n", k).select("rank", "field", "n")


def movie_key_estimates(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per key from a count-min sketch: ``field, n_est``."""
    keyed = _keyed(spark, tables).filter(F.col("reason").isNull()).select("field")
    return count_min_estimates(keyed, "field")


def field_profile(spark: SparkSession, tables: str) -> DataFrame:
    """What each comma-separated field position of the lines holds, to choose
    the one to count by: ``field_index, n, n_empty, n_distinct, top_value, top_n``.

    Trailing commas are dropped first. An empty line has one empty field; null
    lines and lines of only commas have none. The most frequent value wins ties
    by its UTF-8 bytes. Lines are first counted per position and value, so a
    popular value is one row per task.
    """
    line = F.col("line")
    body = F.regexp_replace(line, r",+\z", "")
    fields = F.when((line == "") | (body != ""), F.split(body, ",", -1))
    values = read_table(spark, tables, TABLE, ["line"]).select(F.posexplode(fields).alias("field_index", "value"))
    counts = count_by_key(values, ["field_index", "value"])
    top = F.min(F.struct((-F.col("n")).alias("less"), "value")).alias("top")
    profile = counts.groupBy("field_index").agg(
        F.sum("n").alias("n"),
        F.sum(F.when(F.col("value") == "", F.col("n")).otherwise(0)).alias("n_empty"),
        F.count("*").alias("n_distinct"),
        top,
    )
    return profile.select("field_index", "n", "n_empty", "n_distinct", F.col("top.value").alias("top_value"), (-F.col("top.less")).alias("top_n"))


def typed_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Well-formed rating lines: ``line_id, user_id, movie_id, rating, rated_at``."""
    parsed = with_rating_fields(read_table(spark, tables, TABLE).select("line_id", "line"), "line")
    return parsed.filter(F.col("reason").isNull()).select("line_id", "user_id", "movie_id", "rating", "rated_at")


def rejected_ratings(spark: SparkSession, tables: str) -> DataFrame:
    """Headers and malformed lines: ``line_id, source_file, line, reason``."""
    parsed = with_rating_fields(read_table(spark, tables, TABLE).select("line_id", "source_file", "line"), "line")
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")


def movie_summary(spark: SparkSession, tables: str) -> DataFrame:
    """``movie_id, n_ratings, n_users, avg_rating`` over well-formed ratings."""
    return rating_summary(typed_ratings(spark, tables))


def similar_movies(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` movies most often rated by the same users as each movie:
    ``movie_id, rank, similar_id, n_both, score``.

    ``n_both`` users rated both, and ``score`` is their share of those who rated either.
    Repeated ratings count once and their values don't matter. Ties go to the smaller id.
    """
    best = closest(typed_ratings(spark, tables), "movie_id", "user_id", k)
    return best.select(F.col("item").alias("movie_id"), "rank", F.col("other").alias("similar_id"), "n_both", "score")


# SQL for DuckDB over a view named ``movie_ratings``, stating
# the same results in a second engine; the tests compare the queries with it.
KEYED_SQL_CTE = r"""
WITH trimmed AS (
    SELECT line_id, source_file, line, regexp_replace(line, ',+$', '') AS body FROM movie_ratings
), keyed AS (
    SELECT line_id, source_file, line,
           CASE WHEN contains(body, ',') THEN string_split(body, ',')[2] END AS field
    FROM trimmed
)
"""

MOVIE_KEYS_SQL = KEYED_SQL_CTE + "SELECT line_id, line, field FROM keyed WHERE field IS NOT NULL"

MOVIE_KEY_COUNTS_SQL = KEYED_SQL_CTE + "SELECT field, count(*) AS n FROM keyed WHERE field IS NOT NULL GROUP BY field"

FIELD_PROFILE_SQL = r"""
WITH cut AS (
    SELECT string_split(regexp_replace(line, ',+$', ''), ',') AS p FROM movie_ratings
    WHERE line = '' OR regexp_replace(line, ',+$', '') <> ''
), counted AS (
    SELECT i, value, count(*) AS n FROM (SELECT unnest(range(len(p))) AS i, unnest(p) AS value FROM cut) GROUP BY ALL
), ranked AS (
    SELECT *, row_number() OVER (PARTITION BY i ORDER BY n DESC, value) AS r FROM counted
)
SELECT CAST(i AS INTEGER) AS field_index, CAST(sum(n) AS BIGINT) AS n,
       CAST(coalesce(sum(n) FILTER (value = ''), 0) AS BIGINT) AS n_empty, count(*) AS n_distinct,
       max(value) FILTER (r = 1) AS top_value, max(n) FILTER (r = 1) AS top_n
FROM ranked GROUP BY i
"""

TOP_MOVIE_KEYS_SQL = (
    "SELECT CAST(rank AS INTEGER) AS rank, field, n FROM (SELECT field, n, row_number() OVER "
    "(ORDER BY n DESC, field) AS rank FROM (" + MOVIE_KEY_COUNTS_SQL + ")) WHERE rank <= 10"
)

RATINGS_SQL_CTE = r"""
WITH shaped AS (
    SELECT line_id, string_split(line, ',') AS p FROM movie_ratings
    WHERE regexp_full_match(line, '[0-9]+,[0-9]+,[0-9]+(\.[0-9]+)?,[0-9]+')
), typed AS (
    SELECT line_id, TRY_CAST(p[1] AS BIGINT) AS user_id, TRY_CAST(p[2] AS BIGINT) AS movie_id,
           CAST(p[3] AS DOUBLE) AS rating, TRY_CAST(p[4] AS BIGINT) AS secs FROM shaped
), ratings AS (
    SELECT line_id, user_id, movie_id, rating, make_timestamp(secs * 1000000) AS rated_at FROM typed
    WHERE user_id IS NOT NULL AND movie_id IS NOT NULL AND secs IS NOT NULL
)
"""

TYPED_RATINGS_SQL = RATINGS_SQL_CTE + "SELECT * FROM ratings"

MOVIE_SUMMARY_SQL = RATINGS_SQL_CTE + (
    "SELECT movie_id, count(*) AS n_ratings, count(DISTINCT user_id) AS n_users, avg(rating) AS avg_rating "
    "FROM ratings GROUP BY movie_id"
)

SIMILAR_SQL_CTE = RATINGS_SQL_CTE + """
, rated AS (SELECT DISTINCT movie_id, user_id FROM ratings)
, sizes AS (SELECT movie_id, count(*) AS size FROM rated GROUP BY movie_id)
, pairs AS (
    SELECT a.movie_id, b.movie_id AS similar_id, count(*) AS n_both
    FROM rated a JOIN rated b ON a.user_id = b.user_id AND a.movie_id <> b.movie_id GROUP BY ALL
), scored AS (
    SELECT p.*, n_both / (a.size + b.size - n_both) AS score
    FROM pairs p JOIN sizes a ON a.movie_id = p.movie_id JOIN sizes b ON b.movie_id = p.similar_id
), similar_movies AS (
    SELECT movie_id, CAST(rank AS INTEGER) AS rank, similar_id, n_both, score FROM (
        SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY score DESC, similar_id) AS rank FROM scored
    ) WHERE rank <= 10
)
"""

SIMILAR_MOVIES_SQL = SIMILAR_SQL_CTE + "SELECT * FROM similar_movies"

RECOMMENDATIONS_SQL = SIMILAR_SQL_CTE + """
, found AS (
    SELECT user_id, similar_id AS movie_id, round(sum(score), 6) AS score
    FROM rated JOIN similar_movies USING (movie_id) GROUP BY ALL
), ranked AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY user_id ORDER BY score DESC, movie_id) AS INTEGER) AS rank
    FROM found ANTI JOIN rated USING (user_id, movie_id)
)
SELECT user_id, rank, movie_id, score FROM ranked WHERE rank <= 10
"""
