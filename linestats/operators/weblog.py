"""Access-log operators: agent extraction, client attributes, typed requests."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.functions.keyed import keyed_code
from linestats.functions.weblog import access_fields, agent_attributes, attribute, quoted_field
from linestats.operators.aggregate import count_by_key
from linestats.operators.quarantine import well_formed
from linestats.operators.text import drop_blank

REQUEST_COLUMNS = (
    "client",
    "event_time",
    "method",
    "path",
    "status",
    "bytes",
    "host",
    "referer",
    "user_agent",
)


def with_user_agent(df: DataFrame, line: str = "line", quote: int = 7, combined: bool = False) -> DataFrame:
    """Add ``user_agent`` (text after the ``quote``-th quote up to the next)
    and ``reason`` (``null`` or ``no_agent`` when it cannot be located). With
    ``combined``, lines of exactly six quotes, as servers write them that leave
    out the host, have their agent after the fifth."""
    agent = quoted_field(line, quote)
    if combined:
        agent = F.when(F.size(F.split(line, '"', -1)) == 7, quoted_field(line, 5)).otherwise(agent)
    reason = F.when(F.col(line).isNull(), F.lit("null")).when(agent.isNull(), F.lit("no_agent"))
    return df.withColumn("user_agent", agent).withColumn("reason", reason)


def extract_user_agent(df: DataFrame, line: str = "line", quote: int = 7, on_error: str = "fail") -> DataFrame:
    """Well-formed rows with ``user_agent`` added."""
    return well_formed(with_user_agent(df, line, quote), "reason", on_error, line).drop("reason")


def enrich_user_agents(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Add ``browser, engine, engine_version, os, platform`` parsed from the agent."""
    return df.withColumns(agent_attributes(agent))


def with_browser(df: DataFrame, agent: str = "user_agent") -> DataFrame:
    """Add only ``browser``; cheaper than all five attributes."""
    return df.withColumn("browser", attribute(agent, "browser"))


def browser_counts(
    df: DataFrame, line: str = "line", quote: int = 7, skip_blank: bool = False, on_error: str = "fail"
) -> DataFrame:
    """Requests per browser family: ``browser, n``."""
    rows = df.select(line)
    if skip_blank:
        rows = drop_blank(rows, line)
    agents = extract_user_agent(rows, line, quote, on_error)
    return count_by_key(with_browser(agents), "browser")


def with_request_fields(df: DataFrame, line: str = "line", columns: tuple[str, ...] = REQUEST_COLUMNS) -> DataFrame:
    """Add the typed request columns and ``reason``: null when well-formed,
    ``null`` for a null line and ``layout`` for any other malformed line."""
    parsed = df.withColumn("_a", access_fields(line, columns))
    reason = F.when(F.col(line).isNull(), F.lit("null")).when(F.col("_a").isNull(), F.lit("layout"))
    fields = [F.col("_a." + c).alias(c) for c in columns]
    return parsed.select("*", *fields, reason.alias("reason")).drop("_a")


def request_rows(df: DataFrame, line: str = "line", columns: tuple[str, ...] = REQUEST_COLUMNS) -> DataFrame:
    """Only the well-formed rows, with the typed request columns added (or those of
    ``columns``, ``event_time`` among them).

    The parsed struct is unpacked by ``inline_outer``, which keeps the filter behind
    it. Otherwise Spark moves the filter in front of the parse, and every line is
    parsed twice.
    """
    parsed = df.withColumn("_a", F.array(access_fields(line, columns)))
    return parsed.select("*", F.inline_outer("_a")).drop("_a").filter(F.col("event_time").isNotNull())


def parse_access_log(df: DataFrame, line: str = "line", on_error: str = "drop") -> DataFrame:
    """Well-formed rows with the typed request columns added."""
    if on_error != "fail":
        return request_rows(df, line)
    return well_formed(with_request_fields(df, line), "reason", on_error, line).drop("reason")


def once_per_line(df: DataFrame) -> DataFrame:
    """Rows of re-sent copies collapsed, for projections that keep ``line_id``.

    Copies of a line are equal in every column, so equal rows are the same
    line. Dropping equal rows hashes whole rows and aggregates them inside
    each task before the shuffle, cheaper than keeping the first row per key.
    """
    return df.distinct()


def shareable_requests(df: DataFrame, key: bytes, line: str = "line") -> DataFrame:
    """Requests fit for outsiders: ``line_id, client_code, event_time, method, page,
    status, bytes, browser``, one row for each ``line_id``.

    A code stands for the client's address (see ``linestats.functions.keyed``); whoever
    lacks ``key`` can't find the address, not even by trying all of them. Referers and
    query strings are left out, and so are malformed lines, which can't be cleaned safely.
    """
    page = F.concat("host", F.substring_index("path", "?", 1)).alias("page")
    rows = with_browser(request_rows(df.select("line_id", line), line))
    once = once_per_line(rows.select("line_id", "client", "event_time", "method", page, "status", "bytes", "browser"))
    code = keyed_code(df.sparkSession, F.col("client"), key).alias("client_code")
    return once.select("line_id", code, "event_time", "method", "page", "status", "bytes", "browser")


def distinct_lines(df: DataFrame, key: str = "line_id") -> DataFrame:
    """One row per ``key``; rows sharing a key are copies of one line.

    Spark removes copies inside each task before the shuffle on the key, so
    only one copy per task crosses the network.
    """
    return df.dropDuplicates([key])
