"""Visits: a client's requests split wherever more than a gap of silence
lies between two consecutive requests.

A plain window over each client would put a crawler sending a tenth of all
requests into one task. So requests are first collapsed within stretches of
time, and only those are put in order for each client:

* ``sessionize`` takes stretches as long as the gap. Requests of a client in one
  stretch always share a visit, so each request finds its visit by its stretch. The
  narrow input rows are checkpointed once into the shared folder, as both the
  stretches and the visits are made from them.
* ``visit_ends`` and ``visit_spans`` take days: distinct (client, time) points are
  split into fragments of visits inside each (client, day) group.

Fragments of one client are then joined where the silence between them is short
enough. A client has at most one for each stretch, or for each visit and day.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from linestats.functions.clock import floor_to
from linestats.sources.scratch import ensure_checkpoint_dir

DAY_SECONDS = 86400
HOUR = 3600


def _in_fragments(points: DataFrame, gap: int) -> DataFrame:
    """Points (client, t, ...) with the number ``frag`` of their fragment in the ``day``."""
    secs = F.unix_micros("t")
    points = points.withColumn("day", F.floor(F.unix_seconds("t") / DAY_SECONDS))
    in_day = Window.partitionBy("client", "day").orderBy("t")
    prev = F.lag(secs).over(in_day)
    points = points.withColumn("_new", F.when(prev.isNull() | (secs - prev > gap), 1).otherwise(0))
    return points.withColumn("frag", F.sum("_new").over(in_day.rowsBetween(Window.unboundedPreceding, 0))).drop("_new")


def _in_visits(frags: DataFrame, gap: int) -> DataFrame:
    """Fragments (client, f_start, f_end, ...) with the ``session_start`` of their visit."""
    across = Window.partitionBy("client").orderBy("f_start")
    prev_end = F.lag(F.unix_micros("f_end")).over(across)
    starts = F.when(prev_end.isNull() | (F.unix_micros("f_start") - prev_end > gap), F.col("f_start"))
    return frags.withColumn(
        "session_start", F.last(starts, ignorenulls=True).over(across.rowsBetween(Window.unboundedPreceding, 0))
    )


def visit_ends(df: DataFrame, client: str, time: str, page: str, order: str, gap_seconds: int = 1800) -> DataFrame:
    """Where each visit begins and ends: ``client, session_start, first_page,
    last_page, n_requests``. Requests at one time are ordered by ``order``.

    More than a gap lies between two fragments of a day, so a client has at most
    48 a day with the default gap, however many requests it sends.
    """
    gap = gap_seconds * 1_000_000
    points = df.groupBy(F.col(client).alias("client"), F.col(time).alias("t")).agg(
        F.count(F.lit(1)).alias("n"), F.min_by(page, order).alias("first"), F.max_by(page, order).alias("last")
    )
    frags = _in_fragments(points, gap).groupBy("client", "day", "frag").agg(
        F.min("t").alias("f_start"),
        F.max("t").alias("f_end"),
        F.sum("n").alias("n"),
        F.min_by("first", "t").alias("first"),
        F.max_by("last", "t").alias("last"),
    )
    return _in_visits(frags, gap).groupBy("client", "session_start").agg(
        F.min_by("first", "f_start").alias("first_page"),
        F.max_by("last", "f_start").alias("last_page"),
        F.sum("n").alias("n_requests"),
    )


def visit_spans(df: DataFrame, client: str, time: str, gap_seconds: int = 1800) -> DataFrame:
    """When each visit begins and ends: ``client, session_start, session_end``.
    Repeated rows change nothing, as only distinct times are looked at."""
    gap = gap_seconds * 1_000_000
    points = df.select(F.col(client).alias("client"), F.col(time).alias("t")).distinct()
    frags = _in_fragments(points, gap).groupBy("client", "day", "frag").agg(F.min("t").alias("f_start"), F.max("t").alias("f_end"))
    return _in_visits(frags, gap).groupBy("client", "session_start").agg(F.max("f_end").alias("session_end"))


def most_at_once(spans: DataFrame, start: str, end: str) -> DataFrame:
    """How many spans are under way in each hour: ``hour, n, peak, peak_at``.

    ``n`` spans touch the hour, both ends included; ``peak`` is the most at one moment
    and ``peak_at`` the first such moment. Spans are first added up for each moment at
    which one begins or ends, so an hour has at most two rows a second of its time when
    times are whole seconds, however many spans there are.
    """
    hours = F.sequence(F.unix_seconds(floor_to(F.col(start), HOUR)), F.unix_seconds(F.col(end)), F.lit(HOUR).cast("long"))
    parts = spans.select(start, end, F.explode(hours).alias("_h")).withColumn("hour", F.timestamp_seconds("_h"))
    begins = F.struct(F.greatest(start, "hour").alias("t"), F.lit(1).alias("begun"), F.lit(0).alias("ended"))
    ends = F.struct(F.col(end).alias("t"), F.lit(0).alias("begun"), F.lit(1).alias("ended"))
    events = parts.select("hour", F.inline(F.array(begins, ends))).filter(F.col("t") < F.timestamp_seconds(F.unix_seconds("hour") + HOUR))
    moments = events.groupBy("hour", "t").agg(F.sum("begun").alias("begun"), F.sum("ended").alias("ended"))
    so_far = Window.partitionBy("hour").orderBy("t").rowsBetween(Window.unboundedPreceding, 0)
    # A span that ends at a moment is still under way then.
    under_way = F.sum(F.col("begun") - F.col("ended")).over(so_far) + F.col("ended")
    return moments.withColumn("_n", under_way).groupBy("hour").agg(
        F.sum("begun").alias("n"), F.max("_n").alias("peak"), F.min_by("t", F.struct(-F.col("_n"), "t")).alias("peak_at")
    )


def sessionize(
    df: DataFrame,
    client: str = "client",
    time: str = "event_time",
    page: str = "path",
    gap_seconds: int = 1800,
) -> DataFrame:
    """One row per visit: ``client, session_start, session_end, n_requests, n_pages``.

    A request starts a new visit when it comes more than ``gap_seconds``
    after the client's previous request; equal times join. Pages of requests
    without a client or a time are not counted.
    """
    ensure_checkpoint_dir(df.sparkSession)
    rows = df.select(F.col(client).alias("client"), F.col(time).alias("t"), F.col(page).alias("page")).checkpoint()
    gap = gap_seconds * 1_000_000

    micros = F.unix_micros("t")
    start = (micros - F.pmod(micros, F.lit(max(gap, 1)))).alias("start")
    # As one column the two also match when null.
    rows = rows.select(F.struct("client", start).alias("stretch"), "t", "page")
    frags = rows.groupBy("stretch").agg(F.min("t").alias("f_start"), F.max("t").alias("f_end"))
    frags = _in_visits(frags.withColumn("client", F.col("stretch.client")), gap).select("stretch", "session_start")

    placed = rows.join(frags, "stretch").select("stretch.client", "session_start", "t", "page")
    known = F.col("client").isNotNull() & F.col("session_start").isNotNull()
    return placed.groupBy("client", "session_start").agg(
        F.max("t").alias("session_end"),
        F.count(F.lit(1)).alias("n_requests"),
        F.count_distinct(F.when(known, F.col("page"))).alias("n_pages"),
    )
