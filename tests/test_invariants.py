"""Totals that must add up whatever the data: good plus quarantined rows
equal the input, token counts equal the tokens, results do not depend on
how the input is partitioned."""

from __future__ import annotations

from pyspark.sql import functions as F

from linestats.operators.text import file_word_count
from linestats.plans import access_log, ratings, sales, text_files


def _rows(spark, tables, name):
    return spark.read.parquet(f"{tables}/{name}.parquet").count()


def test_sales_split_is_complete(spark, odd):
    good = sales.parsed_sales(spark, odd).select("line_id")
    bad = sales.rejected_sales(spark, odd).select("line_id")
    both = good.union(bad)
    assert both.count() == both.distinct().count() == _rows(spark, odd, "phone_sales")


def test_movie_and_rating_splits_are_complete(spark, odd):
    n = _rows(spark, odd, "movie_ratings")
    assert ratings.movie_keys(spark, odd).count() + ratings.keyless_lines(spark, odd).count() == n
    assert ratings.typed_ratings(spark, odd).count() + ratings.rejected_ratings(spark, odd).count() == n
    assert ratings.movie_key_counts(spark, odd).agg(F.sum("n")).first()[0] == ratings.movie_keys(spark, odd).count()


def test_log_splits_are_complete(spark, odd):
    n = _rows(spark, odd, "access_log")
    assert access_log.requests(spark, odd).count() + access_log.rejected_requests(spark, odd).count() == n
    assert access_log.user_agents(spark, odd).count() + access_log.rejected_agents(spark, odd).count() == n
    audit = access_log.line_audit(spark, odd).first()
    assert audit.n_lines == audit.n_blank + audit.n_records == n
    report = access_log.quarantine_report(spark, odd).agg(F.sum("n")).first()[0]
    assert report == access_log.rejected_requests(spark, odd).count()


def test_token_totals(spark, odd):
    total = text_files.tokens(spark, odd).count()
    assert text_files.word_counts(spark, odd).agg(F.sum("n")).first()[0] == total
    assert text_files.word_counts_by_file(spark, odd).agg(F.sum("n")).first()[0] == total
    audit = text_files.line_audit(spark, odd).first()
    assert audit.n_lines == text_files.lines(spark, odd).count() == audit.n_blank + audit.n_records


def test_word_counts_do_not_depend_on_partitioning(spark, odd):
    files = spark.read.parquet(f"{odd}/text_files.parquet").select("content")
    one = {r.word: r.n for r in file_word_count(files.coalesce(1)).collect()}
    many = {r.word: r.n for r in file_word_count(files.repartition(7)).collect()}
    assert one == many


def test_routed_buckets_are_disjoint_and_complete(spark, odd):
    routed = sales.routed_sales(spark, odd)
    assert routed.filter(~F.col("bucket").isin(0, 1, 2, 3)).count() == 0
    bad = routed.filter(
        ((F.col("brand") == "xiaomi") & (F.col("bucket") != 1))
        | ((F.col("brand") == "iphone") & (F.col("bucket") != 2))
        | ((F.col("brand") == "huawei") & (F.col("bucket") != 3))
        | (~F.col("brand").isin("xiaomi", "iphone", "huawei") & (F.col("bucket") != 0))
    )
    assert bad.count() == 0
    assert routed.count() == sales.parsed_sales(spark, odd).count()
