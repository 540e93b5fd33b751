"""Text operators: lines of stored files, tokens, word counts and audits.

All operators take a DataFrame and column names and return a DataFrame, so
they compose with ``DataFrame.transform`` and work on Parquet tables and text
files alike. Counting relies on Spark's partial aggregation, so a very common
word is summed inside each task before anything is shuffled.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.functions.text import file_lines, is_blank, line_tokens, normalized_words


def lines_of_files(df: DataFrame, content: str = "content", keep: tuple[str, ...] = ("file_id",)) -> DataFrame:
    """One row per line of each stored file: ``keep`` columns, line_no, line.

    ``line_no`` counts from 1 within the file. Null and empty contents give
    no rows.
    """
    return df.select(*keep, F.posexplode(file_lines(content)).alias("line_no", "line")).withColumn(
        "line_no", F.col("line_no").cast("bigint") + 1
    )


def tokenize(df: DataFrame, line: str = "line", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per space-separated token: ``keep`` columns, position, word.

    ``position`` counts from 1 within the line.
    """
    return df.select(*keep, F.posexplode(line_tokens(line)).alias("position", "word")).withColumn(
        "position", F.col("position") + 1
    )


def words_of_files(df: DataFrame, content: str = "content", keep: tuple[str, ...] = ()) -> DataFrame:
    """One row per token of each stored file: ``keep`` columns and ``word``."""
    lines = df.select(*keep, F.explode(file_lines(content)).alias("line"))
    return lines.select(*keep, F.explode(line_tokens("line")).alias("word"))


def word_count(df: DataFrame, line: str = "line") -> DataFrame:
    """Occurrences of each token of a column of lines: ``word, n``."""
    words = df.select(F.explode(line_tokens(line)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def file_word_count(df: DataFrame, content: str = "content") -> DataFrame:
    """Occurrences of each token over a table of stored files: ``word, n``."""
    return words_of_files(df, content).groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def normalized_word_count(df: DataFrame, content: str = "content") -> DataFrame:
    """Word counts folding case and edge punctuation: ``word, n``."""
    words = df.select(F.explode(normalized_words(content)).alias("word"))
    return words.groupBy("word").agg(F.count(F.lit(1)).alias("n"))


def drop_blank(df: DataFrame, line: str = "line") -> DataFrame:
    """Rows whose line holds something other than white space."""
    return df.filter(~is_blank(line))


def record_audit(df: DataFrame, line: str = "line") -> DataFrame:
    """One row of totals: ``n_lines, n_blank, n_records`` with
    ``n_lines = n_blank + n_records``, to show that no record was lost."""
    blank = is_blank(line)
    return df.agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(blank).alias("n_blank"),
        F.count_if(~blank).alias("n_records"),
    )
