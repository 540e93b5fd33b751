"""Record operators: sales lines, routed brand totals, movie keys and ratings."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.functions.records import delimited_field, rating_fields, route_bucket, sales_fields
from linestats.operators.quarantine import well_formed

# The brands the sales job writes to outputs of their own; every other brand
# goes to bucket 0.
BRAND_ROUTES = {"xiaomi": 1, "iphone": 2, "huawei": 3}


def with_sales_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``brand, amount, reason`` parsed from a ``brand amount`` line."""
    return df.withColumn("_s", sales_fields(line)).select("*", "_s.*").drop("_s")


def parse_sales(df: DataFrame, line: str = "line", on_error: str = "fail") -> DataFrame:
    """Well-formed sales rows with ``brand`` and ``amount`` added."""
    parsed = with_sales_fields(df, line)
    return well_formed(parsed, "reason", on_error, line).drop("reason")


def route_by_key(
    df: DataFrame, key: str, routes: dict[str, int] | None = None, default: int = 0, bucket: str = "bucket"
) -> DataFrame:
    """Label rows with the output bucket of their exact, case-sensitive key."""
    return df.withColumn(bucket, route_bucket(key, BRAND_ROUTES if routes is None else routes, default))


def with_field(df: DataFrame, line: str = "line", sep: str = ",", index: int = 1) -> DataFrame:
    """Add ``field, reason``: the ``sep``-separated field at ``index`` (from 0) of a line.

    ``inline_outer`` keeps later filters on ``reason`` behind it. Otherwise Spark moves
    them in front of the split, which is then done several times for each line.
    """
    parsed = df.withColumn("_f", F.array(delimited_field(line, sep, index)))
    return parsed.select("*", F.inline_outer("_f")).drop("_f")


def extract_field(df: DataFrame, line: str = "line", sep: str = ",", index: int = 1, on_error: str = "fail") -> DataFrame:
    """Well-formed rows with ``field`` added, as the movie job keys them."""
    return well_formed(with_field(df, line, sep, index), "reason", on_error, line).drop("reason")


def with_rating_fields(df: DataFrame, line: str = "line") -> DataFrame:
    """Add ``user_id, movie_id, rating, rated_at, reason`` from a rating line."""
    return df.withColumn("_r", rating_fields(line)).select("*", "_r.*").drop("_r")


def rating_summary(ratings: DataFrame) -> DataFrame:
    """Per movie: ``movie_id, n_ratings, n_users, avg_rating`` over typed ratings.

    The distinct-user count is planned by Spark as a two-step aggregation
    (movie and user first), so a very popular movie is not gathered into one
    task before it is reduced.
    """
    return ratings.groupBy("movie_id").agg(
        F.count(F.lit(1)).alias("n_ratings"),
        F.count_distinct("user_id").alias("n_users"),
        F.avg("rating").alias("avg_rating"),
    )
