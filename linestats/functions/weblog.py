"""Column expressions for web access logs: the agent field, client attributes
parsed from the agent, and the full request layout.

The agent rules are literal substrings tried in order, so they compile to
plain ``contains`` tests instead of regular expressions.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

UNKNOWN = "Unknown"

# Client attribute rules: for each attribute, labels in priority order, each
# with the literal substrings (case-sensitive) that select it. The first label
# with any substring present wins; none gives "Unknown".
AGENT_RULES: dict[str, list[tuple[str, list[str]]]] = {
    "browser": [
        ("Edge", ["Edg/", "Edge/", "EdgA/", "EdgiOS/"]),
        ("Opera", ["OPR/", "Opera"]),
        ("IE", ["MSIE", "Trident/"]),
        ("Firefox", ["Firefox/", "FxiOS/"]),
        ("Chrome", ["Chrome/", "CriOS/"]),
        ("Safari", ["Safari/"]),
    ],
    "engine": [
        ("EdgeHTML", ["Edge/"]),
        ("Trident", ["Trident/"]),
        ("Presto", ["Presto/"]),
        ("WebKit", ["AppleWebKit/"]),
        ("Gecko", ["Gecko/"]),
    ],
    "os": [
        ("Windows 10", ["Windows NT 10.0"]),
        ("Windows 7", ["Windows NT 6.1"]),
        ("Windows", ["Windows"]),
        ("Android", ["Android"]),
        ("iOS", ["iPhone", "iPad"]),
        ("macOS", ["Mac OS X"]),
        ("Linux", ["Linux"]),
    ],
    "platform": [
        ("Windows", ["Windows"]),
        ("Android", ["Android"]),
        ("iPad", ["iPad"]),
        ("iPhone", ["iPhone"]),
        ("Mac", ["Macintosh"]),
        ("Linux", ["Linux"]),
    ],
}

ATTRIBUTES = ("browser", "engine", "engine_version", "os", "platform")

MONTHS = "Jan|Feb|Mar|Apr|May|Jun|Jul|Aug|Sep|Oct|Nov|Dec"

# The accepted request-line layout: client, two space-free tokens, the time in
# brackets, the quoted request of exactly three space-separated parts, a
# three-digit status, the byte count, then quoted host, referer and agent.
# Quoted parts hold no double quote; anything may follow the agent.
ACCESS_LINE = (
    r"\A[^ ]+ [^ ]+ [^ ]+ \[[0-9]{2}/(?:" + MONTHS + r")/[0-9]{4}:[0-9]{2}:[0-9]{2}:[0-9]{2}"
    r" [+-][0-9]{4}\] \"[^\" ]* [^\" ]* [^\" ]*\" [0-9]{3} [0-9]+ \"[^\"]*\" \"[^\"]*\" \"[^\"]*\""
)

TIME_FORMAT = "dd/MMM/yyyy:HH:mm:ss Z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def quoted_field(line: Column | str, quote: int = 7) -> Column:
    """The text after the ``quote``-th double quote, up to the next one or the
    line end; null when the line is null or has fewer quotes. Every quote
    counts, escaped or not."""
    parts = F.split(_col(line), '"', -1)
    return F.when(F.size(parts) > quote, F.get(parts, quote))


def attribute(agent: Column | str, name: str) -> Column:
    """One client attribute of an agent string by the ordered ``AGENT_RULES``."""
    a = _col(agent)
    expr = F.lit(UNKNOWN)
    for label, needles in reversed(AGENT_RULES[name]):
        hit = None
        for n in needles:
            t = a.contains(n)
            hit = t if hit is None else (hit | t)
        expr = F.when(hit, F.lit(label)).otherwise(expr)
    return F.when(a.isNull(), F.lit(UNKNOWN)).otherwise(expr)


def engine_version(agent: Column | str, engine: Column | str) -> Column:
    """Digits and dots, starting with a digit, right after the first
    occurrence of the winning engine's pattern; null if there are none."""
    a = _col(agent)
    e = _col(engine)
    expr = F.lit(None).cast("string")
    for label, needles in reversed(AGENT_RULES["engine"]):
        needle = needles[0]
        after = F.substring(a, F.instr(a, needle) + len(needle), 1 << 30)
        ver = F.regexp_extract(after, r"\A[0-9][0-9.]*", 0)
        expr = F.when(e == label, F.nullif(ver, F.lit(""))).otherwise(expr)
    return expr


def agent_attributes(agent: Column | str) -> dict[str, Column]:
    """All five attributes of an agent, keyed by column name."""
    engine = attribute(agent, "engine")
    return {
        "browser": attribute(agent, "browser"),
        "engine": engine,
        "engine_version": engine_version(agent, engine),
        "os": attribute(agent, "os"),
        "platform": attribute(agent, "platform"),
    }


def _layout(c: Column):
    """Pieces of a line in the request layout, fixed once the pattern
    matches. The three space-free tokens before the time may hold quotes, so
    the line is split at quotes only after its third space: the pieces are
    then ``'[time] '``, the request, ``' status bytes '``, host, ``' '``,
    referer, ``' '``, agent and whatever follows."""
    after_tokens = F.get(F.split(c, " ", 4), 3)  # '[time] "request" ...'
    parts = F.split(after_tokens, '"', -1)

    def piece(i: int) -> Column:
        return F.get(parts, i)

    stamp = F.substring(piece(0), 2, 26)  # 'dd/Mon/yyyy:HH:MM:SS +zzzz'
    middle = piece(2)
    size_text = F.substring(middle, 6, F.length(middle) - 6)
    return stamp, piece, middle, size_text


def request_columns(line: Column | str) -> dict[str, Column]:
    """The typed request columns of a line in the request layout; on other
    lines the values are meaningless, so ``access_fields`` guards them."""
    c = _col(line)
    stamp, piece, middle, size_text = _layout(c)
    words = F.split(piece(1), " ", -1)
    return {
        "client": F.substring_index(c, " ", 1),
        "event_time": F.try_to_timestamp(stamp, F.lit(TIME_FORMAT)),
        "method": F.get(words, 0),
        "path": F.get(words, 1),
        "protocol": F.get(words, 2),
        "status": F.substring(middle, 2, 3).try_cast("int"),
        "bytes": size_text.try_cast("bigint"),
        "host": piece(3),
        "referer": piece(5),
        "user_agent": piece(7),
    }


def access_fields(line: Column | str, columns: tuple[str, ...] | None = None) -> Column:
    """Parse an access-log line into a typed struct, or null if malformed.

    Fields: client, event_time (the written time at its written offset, as an
    instant), method, path, protocol, status, bytes, host, referer,
    user_agent. The layout is checked with one anchored regular expression;
    the fields are then cut out of the line split at its quotes, which is
    exact because the pattern fixes where every space and quote is. A line
    whose date does not exist or whose byte count overflows 64 bits is
    malformed too.

    The whole struct sits under one condition, so the check runs once per
    row rather than once per field. With ``columns``, only these fields are cut out.
    """
    cols = request_columns(line)
    ok = _col(line).rlike(ACCESS_LINE) & cols["event_time"].isNotNull() & cols["bytes"].isNotNull()
    return F.when(ok, F.struct(*[cols[k].alias(k) for k in columns or cols]))
