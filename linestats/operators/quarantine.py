"""Keeping malformed rows apart from good ones.

Parsers in ``linestats.functions`` give every row a ``reason`` that is null
when the row is well-formed. The helpers here act on that column in one of
three modes:

* ``fail``: any malformed row stops the job, naming the row (the behaviour of
  a job that trusts its input);
* ``quarantine``: malformed rows leave the result and are written elsewhere by
  the caller (see ``malformed``);
* ``drop``: malformed rows leave the result silently.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MODES = ("fail", "quarantine", "drop")


def check_mode(on_error: str) -> None:
    if on_error not in MODES:
        raise ValueError(f"on_error must be one of {MODES}, got {on_error!r}")


def well_formed(df: DataFrame, reason: Column | str, on_error: str, show: Column | str) -> DataFrame:
    """Rows whose ``reason`` is null.

    In ``fail`` mode the test is a filter that raises on the first malformed
    row. A filter cannot be pruned away the way an unused projected column
    can, so the check fires even when a later step reads no parsed field.
    """
    check_mode(on_error)
    r = F.col(reason) if isinstance(reason, str) else reason
    s = F.col(show) if isinstance(show, str) else show
    if on_error == "fail":
        message = F.concat(F.lit("malformed line ("), r, F.lit("): "), F.coalesce(s.cast("string"), F.lit("NULL")))
        return df.filter(F.when(r.isNull(), F.lit(True)).otherwise(F.raise_error(message).cast("boolean")))
    return df.filter(r.isNull())


def malformed(df: DataFrame, reason: Column | str) -> DataFrame:
    """Rows whose ``reason`` is set: the quarantine side of a parse."""
    r = F.col(reason) if isinstance(reason, str) else reason
    return df.filter(r.isNotNull())
