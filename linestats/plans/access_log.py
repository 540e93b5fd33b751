"""Queries over ``access_log``: one row per collected log line,
``line_id, source_file, byte_offset, line, ingested_at``. Re-sent copies
repeat a line_id with equal values.

Parsing is pure column expressions; every aggregation is partial before its
shuffle, so the crawler that sends a tenth of all lines costs one row per
task and key on the wire.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.functions.clock import day_at_offset, floor_to, seconds_between, utc_instant
from linestats.functions.text import is_blank
from linestats.operators.aggregate import count_by_key, maximum_before, top_k
from linestats.operators.models import agent_examples, classify_agents, cluster_clients, train_agent_classifier
from linestats.operators.graph import connected_components, pagerank
from linestats.operators.sessions import most_at_once, sessionize, visit_ends, visit_spans
from linestats.operators.sketches import approx_distinct_by, quantiles_by
from linestats.operators.text import record_audit
from linestats.operators.weblog import (
    REQUEST_COLUMNS,
    distinct_lines,
    enrich_user_agents,
    once_per_line,
    request_rows,
    with_browser,
    with_request_fields,
    with_user_agent,
)
from linestats.functions.weblog import access_fields, attribute
from linestats.sources.files import read_table
from linestats.sources.scratch import ensure_checkpoint_dir

TABLE = "access_log"

# Request times are reported at the servers' own offset, UTC+8.
LOCAL_OFFSET_HOURS = 8

# A line is late when it reached the collector more than this after its request.
LATE_AFTER_SECONDS = 600

# Response time: the last space-separated token, plain decimal seconds.
SECONDS_TOKEN = r"\A[0-9]+(?:\.[0-9]+)?\z"


def _log(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return read_table(spark, tables, TABLE, list(cols))


def _agents(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return with_user_agent(_log(spark, tables, "line", *cols), "line")


def _requests(df: DataFrame) -> DataFrame:
    return request_rows(df, "line")


def lost_ranges(spark: SparkSession, tables: str) -> DataFrame:
    """Byte ranges missing from each collected file: ``source_file, start_byte,
    end_byte, n_bytes, n_null_lines``.

    A line fills its file from ``byte_offset`` on, its line end included; lines
    lost on the way are null and fill nothing. What lies between the filled parts
    is lost. Null lines after the last filled part show a loss of unknown end
    (null ``end_byte`` and ``n_bytes``). Only offsets and lengths are shuffled, and a
    file that holds most of the log is spread over many tasks.
    """
    size = F.octet_length("line") + 1
    log = _log(spark, tables, "line_id", "source_file", "byte_offset", "line").filter("byte_offset IS NOT NULL")
    lines = once_per_line(log.select("line_id", "source_file", "byte_offset", (F.col("byte_offset") + size).alias("_end")))
    # Where the file is filled up to before each line; at one offset, null lines come last.
    order = [F.col("byte_offset").asc(), F.col("_end").asc_nulls_last(), F.col("line_id").asc()]
    lines = maximum_before(lines, "source_file", order, "_end", "start_byte").fillna(0, ["start_byte"])
    null_line = F.col("_end").isNull()
    gaps = lines.filter((F.col("byte_offset") > F.col("start_byte")) | (null_line & (F.col("byte_offset") == F.col("start_byte"))))
    ranges = gaps.groupBy("source_file", "start_byte").agg(
        F.max(F.when(~null_line, F.col("byte_offset"))).alias("end_byte"), F.count_if(null_line).alias("n_null_lines")
    )
    return ranges.select("source_file", "start_byte", "end_byte", (F.col("end_byte") - F.col("start_byte")).alias("n_bytes"), "n_null_lines")


def requests(spark: SparkSession, tables: str) -> DataFrame:
    """Typed request table, copies included: ``line_id`` and the request columns."""
    return _requests(_log(spark, tables, "line_id", "line")).select("line_id", *REQUEST_COLUMNS)


def rejected_requests(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that do not fit the request layout: ``line_id, source_file, line, reason``."""
    parsed = with_request_fields(_log(spark, tables, "line_id", "source_file", "line"), "line")
    return parsed.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")


def user_agents(spark: SparkSession, tables: str) -> DataFrame:
    """The agent field of every line that has one: ``line_id, user_agent``."""
    return _agents(spark, tables, "line_id").filter(F.col("reason").isNull()).select("line_id", "user_agent")


def rejected_agents(spark: SparkSession, tables: str) -> DataFrame:
    """Lines without an agent field: ``line_id, source_file, line, reason``."""
    agents = _agents(spark, tables, "line_id", "source_file")
    return agents.filter(F.col("reason").isNotNull()).select("line_id", "source_file", "line", "reason")


def agent_attributes(spark: SparkSession, tables: str) -> DataFrame:
    """``line_id, browser, engine, engine_version, os, platform`` per line."""
    good = _agents(spark, tables, "line_id").filter(F.col("reason").isNull())
    return enrich_user_agents(good.select("line_id", "user_agent")).drop("user_agent")


def browser_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per browser family, copies included: ``browser, n``."""
    good = _agents(spark, tables).filter(F.col("reason").isNull())
    return count_by_key(with_browser(good), "browser")


def browser_counts_once(spark: SparkSession, tables: str) -> DataFrame:
    """Distinct line_ids per browser family: ``browser, n``.

    The browser is computed before removing copies, so the de-duplicating
    shuffle carries only (line_id, browser), not whole lines.
    """
    good = _agents(spark, tables, "line_id").filter(F.col("reason").isNull())
    pairs = once_per_line(with_browser(good).select("line_id", "browser"))
    return count_by_key(pairs, "browser")


def os_platform_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per ``os, platform`` pair."""
    good = _agents(spark, tables).filter(F.col("reason").isNull())
    pairs = good.select(attribute("user_agent", "os").alias("os"), attribute("user_agent", "platform").alias("platform"))
    return count_by_key(pairs, ["os", "platform"])


def engine_version_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Lines per ``engine, engine_version`` (a null version is one group)."""
    good = _agents(spark, tables).filter(F.col("reason").isNull())
    return count_by_key(enrich_user_agents(good).select("engine", "engine_version"), ["engine", "engine_version"])


def line_audit(spark: SparkSession, tables: str) -> DataFrame:
    """``n_lines, n_blank, n_records`` over every row, copies included."""
    return record_audit(_log(spark, tables, "line"), "line")


def distinct_log(spark: SparkSession, tables: str) -> DataFrame:
    """One row per line_id with all five columns unchanged."""
    return distinct_lines(_log(spark, tables, "line_id", "source_file", "byte_offset", "line", "ingested_at"))


def quarantine_report(spark: SparkSession, tables: str) -> DataFrame:
    """Unparseable lines by reason: ``reason, n, n_files``.

    Reasons, first match wins: ``null``, ``blank``, ``no_agent`` (fewer than
    seven quotes) and ``layout`` (not the request layout).
    """
    rows = with_request_fields(_log(spark, tables, "source_file", "line"), "line")
    quotes = F.size(F.split("line", '"', -1)) - 1
    reason = (
        F.when(F.col("line").isNull(), F.lit("null"))
        .when(is_blank("line"), F.lit("blank"))
        .when(quotes < 7, F.lit("no_agent"))
        .when(F.col("reason").isNotNull(), F.lit("layout"))
    )
    bad = rows.select(reason.alias("reason"), "source_file").filter(F.col("reason").isNotNull())
    return bad.groupBy("reason").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("source_file").alias("n_files"))


def _parsed(spark: SparkSession, tables: str, *cols: str) -> DataFrame:
    return _requests(_log(spark, tables, "line", *cols))


def clients_per_browser(spark: SparkSession, tables: str) -> DataFrame:
    """``browser, n_clients, n``: distinct clients and lines per browser family."""
    rows = with_browser(_parsed(spark, tables))
    return rows.groupBy("browser").agg(F.count_distinct("client").alias("n_clients"), F.count(F.lit(1)).alias("n"))


def clients_per_browser_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """``browser, n, n_clients_est`` with a fixed-size distinct-count sketch per browser."""
    rows = with_browser(_parsed(spark, tables))
    return approx_distinct_by(rows, "browser", "client", "n_clients_est").select("browser", "n", "n_clients_est")


def browser_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """``day, browser, n`` with the day of the request time at UTC+8."""
    rows = with_browser(_parsed(spark, tables))
    return count_by_key(rows.withColumn("day", day_at_offset(F.col("event_time"), LOCAL_OFFSET_HOURS)), ["day", "browser"])


def error_share_by_browser(spark: SparkSession, tables: str) -> DataFrame:
    """``browser, n, n_5xx, share``: server errors among requests."""
    rows = with_browser(_parsed(spark, tables))
    agg = rows.groupBy("browser").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(F.col("status").between(500, 599)).alias("n_5xx")
    )
    return agg.withColumn("share", F.col("n_5xx") / F.col("n"))


def hourly_requests(spark: SparkSession, tables: str) -> DataFrame:
    """``hour, n, n_clients`` per whole hour of request time."""
    rows = _parsed(spark, tables).withColumn("hour", floor_to(F.col("event_time"), 3600))
    return rows.groupBy("hour").agg(F.count(F.lit(1)).alias("n"), F.count_distinct("client").alias("n_clients"))


def top_clients(spark: SparkSession, tables: str, k: int = 20) -> DataFrame:
    """``rank, client, n, share``: the ``k`` busiest clients and their share
    of all well-formed lines."""
    ensure_checkpoint_dir(spark)
    # One row per client, kept so that the log is parsed once for both uses.
    counts = count_by_key(_parsed(spark, tables).select("client"), "client").checkpoint()
    best = top_k(counts, "client", "n", k)
    total = counts.agg(F.sum("n").alias("_total")).withColumn("_k", F.lit(0))
    joined = best.withColumn("_k", F.lit(0)).join(F.broadcast(total), "_k")
    return joined.select("rank", "client", "n", (F.col("n") / F.col("_total")).alias("share"))


def bytes_by_host(spark: SparkSession, tables: str) -> DataFrame:
    """``host, n, total_bytes, n_errors`` (status 400 to 599)."""
    rows = _parsed(spark, tables)
    return rows.groupBy("host").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("bytes").alias("total_bytes"),
        F.count_if(F.col("status").between(400, 599)).alias("n_errors"),
    )


def browser_share_by_host(spark: SparkSession, tables: str) -> DataFrame:
    """``host, browser, n, share`` where shares of a host sum to 1.

    The host total is a window over the aggregated (host, browser) rows, a
    handful per host, never over request lines.
    """
    counts = count_by_key(with_browser(_parsed(spark, tables)), ["host", "browser"])
    return counts.withColumn("share", F.col("n") / F.sum("n").over(Window.partitionBy("host")))


def status_counts_by_day(spark: SparkSession, tables: str) -> DataFrame:
    """``day, status, n`` with the day of the request time at UTC+8."""
    rows = _parsed(spark, tables).withColumn("day", day_at_offset(F.col("event_time"), LOCAL_OFFSET_HOURS))
    return count_by_key(rows, ["day", "status"])


def late_lines_by_collector(spark: SparkSession, tables: str) -> DataFrame:
    """``collector, n_lines, n_late, n_unknown, max_delay_seconds`` over
    distinct line_ids; the delay runs from request time to ingestion."""
    rows = _requests(_log(spark, tables, "line_id", "source_file", "line", "ingested_at"))
    delay = seconds_between(utc_instant(F.col("ingested_at")), F.col("event_time"))
    rows = rows.select("line_id", F.substring_index("source_file", "/", 1).alias("collector"), delay.alias("delay"))
    rows = once_per_line(rows)
    return rows.groupBy("collector").agg(
        F.count(F.lit(1)).alias("n_lines"),
        F.count_if(F.col("delay") > LATE_AFTER_SECONDS).alias("n_late"),
        F.count_if(F.col("delay").isNull()).alias("n_unknown"),
        F.max("delay").alias("max_delay_seconds"),
    )


def response_time_quantiles(spark: SparkSession, tables: str) -> DataFrame:
    """``host, n, p50, p95, p99`` of response seconds, each within 1% of the
    exact nearest-rank value, from a log-bucket sketch per host."""
    rows = _parsed(spark, tables)
    token = F.substring_index("line", " ", -1)
    seconds = F.when(token.rlike(SECONDS_TOKEN), token.cast("double"))
    values = rows.select("host", seconds.alias("seconds")).filter(F.col("seconds").isNotNull())
    return quantiles_by(values, "host", "seconds", {"p50": 50, "p95": 95, "p99": 99})


def client_retention(spark: SparkSession, tables: str) -> DataFrame:
    """How many clients come back: ``first_day, days_later, n_clients, share``.

    A client belongs to the first day it is seen on, at UTC+8; ``share`` is the part of
    that day's new clients seen again ``days_later`` days after it. Requests are reduced
    to one row for each client and day before anything else.
    """
    day = day_at_offset(F.col("event_time"), LOCAL_OFFSET_HOURS).alias("day")
    seen = _parsed(spark, tables).select("client", day).distinct()
    seen = seen.withColumn("first_day", F.min("day").over(Window.partitionBy("client")))
    back = count_by_key(seen.withColumn("days_later", F.date_diff("day", "first_day")), ["first_day", "days_later"], "n_clients")
    # All clients of a first day are there on that day, and never more later.
    return back.withColumn("share", F.col("n_clients") / F.max("n_clients").over(Window.partitionBy("first_day")))


def concurrent_visits(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """The most visits under way at once in every hour: ``hour, n_visits, peak, peak_at``.
    Visits are those of ``client_sessions``, with both ends included."""
    visits = visit_spans(_parsed(spark, tables), "client", "event_time", gap_seconds)
    return most_at_once(visits, "session_start", "session_end").withColumnRenamed("n", "n_visits")


def client_sessions(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """Visits per client over distinct line_ids: ``client, session_start,
    session_end, n_requests, n_pages``; a new visit starts after more than
    ``gap_seconds`` of silence (see ``linestats.operators.sessions``)."""
    rows = _requests(_log(spark, tables, "line_id", "line")).select("line_id", "client", "event_time", "path")
    return sessionize(once_per_line(rows), "client", "event_time", "path", gap_seconds)


def _page(url: F.Column) -> F.Column:
    return F.substring_index(url, "?", 1)


def entry_exit_pages(spark: SparkSession, tables: str, gap_seconds: int = 1800) -> DataFrame:
    """Where visits begin and end: ``page, n_entries, n_exits, n_bounces``.

    Visits are those of ``client_sessions``; requests at one time are ordered by
    ``line_id``. A page is host plus path without the query. A bounce is a visit of a
    single request. Pages on which no visit begins or ends give no row.
    """
    page = F.concat("host", _page(F.col("path"))).alias("page")
    rows = _requests(_log(spark, tables, "line_id", "line")).select("line_id", "client", "event_time", page)
    visits = visit_ends(once_per_line(rows), "client", "event_time", "page", "line_id", gap_seconds)
    one, none = F.lit(1), F.lit(0)
    entry = F.struct(F.col("first_page").alias("page"), one.alias("entry"), none.alias("exit"), (F.col("n_requests") == 1).cast("int").alias("bounce"))
    exit_ = F.struct(F.col("last_page").alias("page"), none.alias("entry"), one.alias("exit"), none.alias("bounce"))
    ends = visits.select(F.inline(F.array(entry, exit_)))
    return ends.groupBy("page").agg(F.sum("entry").alias("n_entries"), F.sum("exit").alias("n_exits"), F.sum("bounce").alias("n_bounces"))


def referral_edges(spark: SparkSession, tables: str) -> DataFrame:
    """Navigation links ``src, dst, n`` over distinct line_ids.

    ``dst`` is host plus path without the query; ``src`` is an http(s)
    referer without its scheme and query. Other referers give no link.
    The link is built under the same condition as the parse, so keeping
    only linked lines costs one filter rather than a second parse.
    """
    a = access_fields("line")
    referer = a.getField("referer")
    is_web = referer.startswith("http://") | referer.startswith("https://")
    link = F.when(
        is_web,
        F.struct(
            _page(F.regexp_replace(referer, r"\Ahttps?://", "")).alias("src"),
            F.concat(a.getField("host"), _page(a.getField("path"))).alias("dst"),
        ),
    )
    links = _log(spark, tables, "line_id", "line").select("line_id", link.alias("_l")).filter(F.col("_l").isNotNull())
    once = once_per_line(links.select("line_id", "_l.src", "_l.dst"))
    return count_by_key(once.drop("line_id"), ["src", "dst"])


def referral_components(spark: SparkSession, tables: str) -> DataFrame:
    """Islands of pages joined by links in either direction: ``page, component, size``."""
    edges = referral_edges(spark, tables).select("src", "dst")
    return connected_components(edges).select(F.col("node").alias("page"), "component", "size")


def referral_pagerank(spark: SparkSession, tables: str) -> DataFrame:
    """PageRank of pages in the referral graph: ``page, rank, in_links``."""
    edges = referral_edges(spark, tables).select("src", "dst")
    ranks = pagerank(edges)
    in_links = edges.groupBy(F.col("dst").alias("node")).agg(F.count(F.lit(1)).alias("in_links"))
    return ranks.join(in_links, "node", "left").select(
        F.col("node").alias("page"), "rank", F.coalesce("in_links", F.lit(0)).cast("bigint").alias("in_links")
    )


def client_clusters(spark: SparkSession, tables: str, k: int = 4) -> DataFrame:
    """Clients grouped by traffic behaviour (volume, pages, errors, agents,
    active hours) with k-means: ``client, cluster, n, n_pages, n_errors,
    n_agents, n_hours``; crawlers and tools land apart from browsers."""
    rows = _requests(_log(spark, tables, "line_id", "line"))
    once = once_per_line(rows.select("line_id", "client", "event_time", "path", "status", "user_agent"))
    return cluster_clients(once, k)


def agent_browser_guesses(spark: SparkSession, tables: str) -> DataFrame:
    """Browser families guessed for agents the rules leave ``Unknown``:
    ``user_agent, n, browser_guess, confidence``, from a model trained on the
    agents the rules do label."""
    good = _agents(spark, tables).filter(F.col("reason").isNull())
    examples = agent_examples(good)
    model = train_agent_classifier(examples)
    return classify_agents(model, examples.filter(F.col("browser") == "Unknown"))

# SQL for DuckDB over a view named ``access_log``, stating
# the same results in a second engine; the tests compare the queries with it.
def _agent_case(name: str, agent: str = "user_agent") -> str:
    from linestats.functions.weblog import AGENT_RULES

    arms = []
    for label, needles in AGENT_RULES[name]:
        test = " OR ".join(f"contains({agent}, '{n}')" for n in needles)
        arms.append(f"WHEN {test} THEN '{label}'")
    return f"CASE WHEN {agent} IS NULL THEN 'Unknown' " + " ".join(arms) + " ELSE 'Unknown' END"


def _version_case(engine: str = "engine", agent: str = "user_agent") -> str:
    from linestats.functions.weblog import AGENT_RULES

    arms = []
    for label, needles in AGENT_RULES["engine"]:
        n = needles[0]
        after = f"substr({agent}, instr({agent}, '{n}') + {len(n)})"
        arms.append(f"WHEN {engine} = '{label}' THEN nullif(regexp_extract({after}, '^[0-9][0-9.]*'), '')")
    return "CASE " + " ".join(arms) + " END"


AGENTS_SQL_CTE = f"""
WITH agents AS (
    SELECT line_id, source_file, line, string_split(line, '"')[8] AS user_agent
    FROM access_log WHERE len(string_split(line, '"')) >= 8
), attrs AS (
    SELECT line_id, user_agent, {_agent_case('browser')} AS browser, {_agent_case('engine')} AS engine,
           {_agent_case('os')} AS os, {_agent_case('platform')} AS platform
    FROM agents
)
"""

USER_AGENTS_SQL = AGENTS_SQL_CTE + "SELECT line_id, user_agent FROM agents"

AGENT_ATTRIBUTES_SQL = AGENTS_SQL_CTE + (
    f"SELECT line_id, browser, engine, {_version_case()} AS engine_version, os, platform FROM attrs"
)

BROWSER_COUNTS_SQL = AGENTS_SQL_CTE + "SELECT browser, count(*) AS n FROM attrs GROUP BY browser"

BROWSER_COUNTS_ONCE_SQL = AGENTS_SQL_CTE + (
    "SELECT browser, count(DISTINCT line_id) AS n FROM attrs GROUP BY browser"
)

OS_PLATFORM_SQL = AGENTS_SQL_CTE + "SELECT os, platform, count(*) AS n FROM attrs GROUP BY ALL"

ENGINE_VERSION_SQL = AGENTS_SQL_CTE + (
    f"SELECT engine, engine_version, count(*) AS n FROM (SELECT engine, {_version_case()} AS engine_version "
    "FROM attrs) GROUP BY ALL"
)

LOG_BLANK_SQL = (
    r"(line IS NULL OR regexp_full_match(line, "
    r"'[ \t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*'))"
)

LINE_AUDIT_SQL = (
    f"SELECT count(*) AS n_lines, CAST(count_if({LOG_BLANK_SQL}) AS BIGINT) AS n_blank, "
    f"CAST(count_if(NOT {LOG_BLANK_SQL}) AS BIGINT) AS n_records FROM access_log"
)

DISTINCT_LOG_SQL = "SELECT DISTINCT line_id, source_file, byte_offset, line, ingested_at FROM access_log"

REQUEST_PATTERN = (
    r'^([^ ]+) [^ ]+ [^ ]+ \[([0-9]{2}/(?:Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec)/[0-9]{4}'
    r':[0-9]{2}:[0-9]{2}:[0-9]{2} [+-][0-9]{4})\] "([^" ]*) ([^" ]*) ([^" ]*)" ([0-9]{3}) ([0-9]+) '
    r'"([^"]*)" "([^"]*)" "([^"]*)"'
)

REQUESTS_SQL_CTE = f"""
WITH matched AS (
    SELECT line_id, source_file, ingested_at, line,
           regexp_extract(line, '{REQUEST_PATTERN}',
                          ['client', 'ts', 'method', 'path', 'protocol', 'status', 'bytes', 'host', 'referer',
                           'user_agent']) AS m
    FROM access_log WHERE regexp_matches(line, '{REQUEST_PATTERN}')
), typed AS (
    SELECT line_id, source_file, ingested_at, line, m.client AS client,
           timezone('UTC', try_strptime(m.ts, '%d/%b/%Y:%H:%M:%S %z')) AS event_time,
           m.method AS method, m.path AS path, CAST(m.status AS INTEGER) AS status,
           TRY_CAST(m.bytes AS BIGINT) AS bytes, m.host AS host, m.referer AS referer, m.user_agent AS user_agent
    FROM matched
), requests AS (
    SELECT *, {_agent_case('browser')} AS browser FROM typed WHERE event_time IS NOT NULL AND bytes IS NOT NULL
)
"""

REQUESTS_SQL = REQUESTS_SQL_CTE + (
    "SELECT line_id, client, event_time, method, path, status, bytes, host, referer, user_agent FROM requests"
)

DISTINCT_REQUESTS_SQL = REQUESTS_SQL_CTE + (
    "SELECT DISTINCT line_id, client, event_time, method, path, status, bytes, host, referer, user_agent "
    "FROM requests"
)

LOADED_REQUESTS_SQL = REQUESTS_SQL_CTE + (
    "SELECT DISTINCT line_id, client, event_time, status, bytes, host, path, user_agent FROM requests"
)

QUARANTINE_REPORT_SQL = REQUESTS_SQL_CTE + f"""
SELECT reason, count(*) AS n, count(DISTINCT source_file) AS n_files FROM (
    SELECT source_file,
           CASE WHEN line IS NULL THEN 'null'
                WHEN {LOG_BLANK_SQL} THEN 'blank'
                WHEN len(string_split(line, '"')) < 8 THEN 'no_agent'
                WHEN line_id NOT IN (SELECT line_id FROM requests) THEN 'layout' END AS reason
    FROM access_log)
WHERE reason IS NOT NULL GROUP BY reason
"""

CLIENTS_PER_BROWSER_SQL = REQUESTS_SQL_CTE + (
    "SELECT browser, count(DISTINCT client) AS n_clients, count(*) AS n FROM requests GROUP BY browser"
)

BROWSER_BY_DAY_SQL = REQUESTS_SQL_CTE + (
    "SELECT CAST(event_time + INTERVAL 8 HOUR AS DATE) AS day, browser, count(*) AS n FROM requests GROUP BY ALL"
)

ERROR_SHARE_SQL = REQUESTS_SQL_CTE + (
    "SELECT browser, count(*) AS n, count_if(status BETWEEN 500 AND 599) AS n_5xx, "
    "count_if(status BETWEEN 500 AND 599) / count(*) AS share FROM requests GROUP BY browser"
)

HOURLY_SQL = REQUESTS_SQL_CTE + (
    "SELECT date_trunc('hour', event_time) AS hour, count(*) AS n, count(DISTINCT client) AS n_clients "
    "FROM requests GROUP BY ALL"
)

TOP_CLIENTS_SQL = REQUESTS_SQL_CTE + (
    "SELECT CAST(rank AS INTEGER) AS rank, client, n, n / total AS share FROM ("
    " SELECT client, count(*) AS n, sum(count(*)) OVER () AS total,"
    " row_number() OVER (ORDER BY count(*) DESC, client) AS rank FROM requests GROUP BY client) WHERE rank <= 20"
)

BYTES_BY_HOST_SQL = REQUESTS_SQL_CTE + (
    "SELECT host, count(*) AS n, CAST(sum(bytes) AS BIGINT) AS total_bytes, "
    "count_if(status BETWEEN 400 AND 599) AS n_errors FROM requests GROUP BY host"
)

BROWSER_SHARE_SQL = REQUESTS_SQL_CTE + (
    "SELECT host, browser, count(*) AS n, count(*) / sum(count(*)) OVER (PARTITION BY host) AS share "
    "FROM requests GROUP BY host, browser"
)

STATUS_BY_DAY_SQL = REQUESTS_SQL_CTE + (
    "SELECT CAST(event_time + INTERVAL 8 HOUR AS DATE) AS day, status, count(*) AS n FROM requests GROUP BY ALL"
)

LATE_LINES_SQL = REQUESTS_SQL_CTE + """
SELECT split_part(source_file, '/', 1) AS collector, count(*) AS n_lines,
       count_if(delay > 600) AS n_late, count_if(delay IS NULL) AS n_unknown, max(delay) AS max_delay_seconds
FROM (SELECT DISTINCT ON (line_id) source_file,
             (epoch_us(ingested_at) - epoch_us(event_time)) / 1e6 AS delay FROM requests)
GROUP BY ALL
"""

RESPONSE_QUANTILES_SQL = REQUESTS_SQL_CTE + r"""
, vals AS (
    SELECT host, CAST(string_split(line, ' ')[-1] AS DOUBLE) AS v FROM requests
    WHERE regexp_full_match(string_split(line, ' ')[-1], '[0-9]+(\.[0-9]+)?')
), ranked AS (
    SELECT host, v, row_number() OVER (PARTITION BY host ORDER BY v) AS r, count(*) OVER (PARTITION BY host) AS n
    FROM vals
)
SELECT host, n,
       min(v) FILTER (WHERE r >= (n * 50 + 99) // 100) AS p50,
       min(v) FILTER (WHERE r >= (n * 95 + 99) // 100) AS p95,
       min(v) FILTER (WHERE r >= (n * 99 + 99) // 100) AS p99
FROM ranked GROUP BY host, n
"""

VISITS_SQL_CTE = REQUESTS_SQL_CTE + """
, once AS (SELECT DISTINCT ON (line_id) line_id, client, event_time, host, path FROM requests)
, flagged AS (
    SELECT *, CASE WHEN lag(event_time) OVER w IS NULL
                     OR epoch_us(event_time) - epoch_us(lag(event_time) OVER w) > 1800000000 THEN 1 ELSE 0 END AS new
    FROM once WINDOW w AS (PARTITION BY client ORDER BY event_time)
), numbered AS (
    SELECT *, sum(new) OVER (PARTITION BY client ORDER BY event_time
                             ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS sess
    FROM flagged
)
"""

SESSIONS_SQL = VISITS_SQL_CTE + """
SELECT client, min(event_time) AS session_start, max(event_time) AS session_end,
       count(*) AS n_requests, count(DISTINCT path) AS n_pages
FROM numbered GROUP BY client, sess
"""

ENTRY_EXIT_SQL = VISITS_SQL_CTE + """
, placed AS (
    SELECT host || split_part(path, '?', 1) AS page, count(*) OVER (PARTITION BY client, sess) AS n,
           row_number() OVER (PARTITION BY client, sess ORDER BY event_time, line_id) AS place
    FROM numbered
)
SELECT page, CAST(count_if(place = 1) AS BIGINT) AS n_entries, CAST(count_if(place = n) AS BIGINT) AS n_exits,
       CAST(count_if(n = 1) AS BIGINT) AS n_bounces
FROM placed WHERE place IN (1, n) GROUP BY page
"""

CONCURRENT_VISITS_SQL = VISITS_SQL_CTE + """
, visits AS (SELECT min(event_time) AS a, max(event_time) AS z FROM numbered GROUP BY client, sess)
, hours AS (
    SELECT unnest(generate_series(date_trunc('hour', a), date_trunc('hour', z), INTERVAL 1 HOUR)) AS hour, a, z FROM visits
), moments AS (SELECT DISTINCT hour, greatest(a, hour) AS t FROM hours)
, busy AS (
    SELECT m.hour, m.t, count(*) AS n FROM moments m JOIN hours h ON h.hour = m.hour AND h.a <= m.t AND h.z >= m.t GROUP BY ALL
), totals AS (SELECT hour, count(*) AS n_visits FROM hours GROUP BY hour)
, ranked AS (SELECT *, row_number() OVER (PARTITION BY hour ORDER BY n DESC, t) AS r FROM busy)
SELECT hour, n_visits, n AS peak, t AS peak_at FROM ranked JOIN totals USING (hour) WHERE r = 1
"""

RETENTION_SQL = REQUESTS_SQL_CTE + """
, seen AS (SELECT DISTINCT client, CAST(event_time + INTERVAL 8 HOUR AS DATE) AS day FROM requests)
, firsts AS (SELECT client, min(day) AS first_day FROM seen GROUP BY client)
, sizes AS (SELECT first_day, count(*) AS size FROM firsts GROUP BY first_day)
SELECT first_day, CAST(day - first_day AS INTEGER) AS days_later, count(*) AS n_clients, count(*) / any_value(size) AS share
FROM seen JOIN firsts USING (client) JOIN sizes USING (first_day) GROUP BY first_day, day
"""

REFERRAL_EDGES_SQL = REQUESTS_SQL_CTE + r"""
, once AS (SELECT DISTINCT ON (line_id) host, path, referer FROM requests)
SELECT split_part(regexp_replace(referer, '^https?://', ''), '?', 1) AS src,
       host || split_part(path, '?', 1) AS dst, count(*) AS n
FROM once WHERE starts_with(referer, 'http://') OR starts_with(referer, 'https://')
GROUP BY ALL
"""

LOST_RANGES_SQL = """
WITH lines AS (
    SELECT DISTINCT line_id, source_file, byte_offset AS lo, byte_offset + strlen(line) + 1 AS hi
    FROM access_log WHERE byte_offset IS NOT NULL
), filled AS (
    SELECT source_file, lo, hi FROM lines WHERE hi IS NOT NULL
    UNION ALL SELECT DISTINCT source_file, 0, 0 FROM lines
), ranges AS (
    SELECT source_file, max(hi) OVER (PARTITION BY source_file ORDER BY lo, hi) AS a,
           lead(lo) OVER (PARTITION BY source_file ORDER BY lo, hi) AS b FROM filled
), lost AS (
    SELECT r.source_file, a, b, count(n.line_id) AS n_null FROM ranges r LEFT JOIN (SELECT * FROM lines WHERE hi IS NULL) n
    ON n.source_file = r.source_file AND n.lo >= a AND (b IS NULL OR n.lo < b)
    WHERE b IS NULL OR b > a GROUP BY ALL
)
SELECT source_file, a AS start_byte, b AS end_byte, b - a AS n_bytes, n_null AS n_null_lines
FROM lost WHERE b IS NOT NULL OR n_null > 0
"""
