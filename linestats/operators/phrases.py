"""Pairs of neighbouring words that occur together more often than chance explains."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from linestats.functions.text import file_lines, folded_words
from linestats.operators.aggregate import count_by_key
from linestats.sources.scratch import written


def neighbouring_words(files: DataFrame, content: str = "content") -> DataFrame:
    """``first, second`` for every word and the next one of the same line; words
    ignore case and punctuation at their edges."""
    lines = files.select(F.explode(file_lines(content)).alias("line"))
    words = lines.select(folded_words("line").alias("first"))
    words = words.select("first", F.slice("first", 2, F.size("first")).alias("second"))
    return words.select(F.inline(F.arrays_zip("first", "second"))).filter("second IS NOT NULL")


def _surprise(seen: Column, expected: Column) -> Column:
    return F.when(seen > 0, seen * F.ln(seen / expected)).otherwise(0.0)


def phrases(pairs: DataFrame, least: int = 2, threshold: float = 10.83) -> DataFrame:
    """Pairs seen at least ``least`` times and more often than by chance: ``first,
    second, n, score``.

    The score is the log-likelihood ratio (Dunning's G2) of the pair's two-by-two
    table; 10.83 is passed by one independent pair in a thousand. Pairs are counted
    once and written; what a word adds up to comes from those counts.
    """
    counts = written(count_by_key(pairs, ["first", "second"]), "pairs")
    total = counts.agg(F.sum("n").cast("double")).scalar()
    with_first = counts.groupBy("first").agg(F.sum("n").cast("double").alias("f"))
    with_second = counts.groupBy("second").agg(F.sum("n").cast("double").alias("s"))
    rows = counts.filter(F.col("n") >= least).join(with_first, "first").join(with_second, "second").withColumn("t", total)
    n, f, s, t = (F.col(c) for c in "nfst")
    score = 2 * (
        _surprise(n, f * s / t)
        + _surprise(f - n, f * (t - s) / t)
        + _surprise(s - n, (t - f) * s / t)
        + _surprise(t - f - s + n, (t - f) * (t - s) / t)
    )
    found = rows.filter(n > f * s / t).select("first", "second", "n", score.alias("score"))
    return found.filter(F.col("score") >= threshold)
