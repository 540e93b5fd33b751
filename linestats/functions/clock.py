"""Time arithmetic that does not depend on the session time zone.

Request times are instants; ingestion and upload times are stored as UTC
wall-clock values without a zone (``timestamp_ntz``). Days and hours are
computed from Unix seconds, so a cluster in any zone gets the same answer.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F


def utc_instant(wall_clock: Column) -> Column:
    """The instant of a UTC wall-clock ``timestamp_ntz`` value."""
    return F.make_timestamp(
        F.year(wall_clock),
        F.month(wall_clock),
        F.dayofmonth(wall_clock),
        F.hour(wall_clock),
        F.minute(wall_clock),
        F.date_part(F.lit("SECOND"), wall_clock),
        F.lit("UTC"),
    )


def day_at_offset(instant: Column, offset_hours: int) -> Column:
    """Calendar date of an instant as seen at a fixed UTC offset."""
    seconds = F.unix_seconds(instant) + F.lit(offset_hours * 3600)
    return F.date_from_unix_date(F.floor(seconds / 86400).cast("int"))


def floor_to(instant: Column, seconds: int) -> Column:
    """An instant truncated to a whole multiple of ``seconds`` since the epoch
    (whole minutes and hours are the same at every whole-hour offset)."""
    s = F.unix_seconds(instant)
    return F.timestamp_seconds(s - F.pmod(s, F.lit(seconds)))


def seconds_between(later: Column, earlier: Column) -> Column:
    """``later - earlier`` in seconds, as a double with microsecond precision."""
    return (F.unix_micros(later) - F.unix_micros(earlier)) / F.lit(1_000_000.0)
