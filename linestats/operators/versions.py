"""What changed from each version of a stored file to the next."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.functions.text import file_lines
from linestats.operators.aggregate import maximum_before
from linestats.sources.scratch import written


def successive_versions(files: DataFrame) -> DataFrame:
    """Every version but the first of its path, with the one before it: ``path,
    file_id, previous_id``. Versions are ordered by ``modified_at``, null first, then
    by ``file_id``; a path with very many of them is spread over many tasks."""
    place = F.struct("modified_at", "file_id").alias("_place")
    rows = files.select("path", "modified_at", "file_id", place)
    rows = maximum_before(rows, "path", [F.col("modified_at").asc(), F.col("file_id").asc()], "_place", "_previous")
    return rows.filter("_previous IS NOT NULL").select("path", "file_id", F.col("_previous.file_id").alias("previous_id"))


def line_changes(files: DataFrame) -> DataFrame:
    """Lines that a version holds more or less often than the one before it:
    ``path, file_id, previous_id, line, change``.

    A version's lines count up for itself and down for its successor, so one sum for
    each version and line gives the change, and no two versions are ever compared in
    one task.
    """
    pairs = written(successive_versions(files), "versions")
    here = F.struct(F.col("file_id").alias("source"), F.lit(1).alias("way"))
    before = F.struct(F.col("previous_id").alias("source"), F.lit(-1).alias("way"))
    roles = pairs.select("*", F.inline(F.array(here, before)))
    texts = roles.join(files.select(F.col("file_id").alias("source"), "content"), "source")
    lines = texts.select("path", "file_id", "previous_id", "way", F.explode(file_lines("content")).alias("line"))
    changes = lines.groupBy("path", "file_id", "previous_id", "line").agg(F.sum("way").alias("change"))
    return changes.filter("change != 0")
