"""Edge cases of the column expressions, on small rows built here."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from linestats.functions.records import delimited_field, rating_fields, sales_fields
from linestats.functions.text import file_lines, is_blank, line_tokens, normalized_words
from linestats.functions.weblog import access_fields, agent_attributes, quoted_field


def one(spark, value, expr, schema="v string"):
    return spark.createDataFrame([(value,)], schema).select(expr(F.col("v")).alias("r")).first().r


@pytest.mark.parametrize(
    "content,lines",
    [
        ("a\r\nb\rc\n\nd", ["a", "b", "c", "", "d"]),
        ("a\n", ["a"]),
        ("a\n\n", ["a", ""]),
        ("\ufeff", [""]),
        ("\ufeffx\r\n", ["x"]),
        ("\n", [""]),
        ("a\n\r", ["a", ""]),
        ("x\ufeff", ["x\ufeff"]),
        ("", []),
        (None, []),
    ],
)
def test_file_lines(spark, content, lines):
    assert one(spark, content, file_lines) == lines


@pytest.mark.parametrize(
    "line,tokens",
    [
        ("a b a", ["a", "b", "a"]),
        ("A a,", ["A", "a,"]),
        ("a  b", ["a", "", "b"]),
        (" a", ["", "a"]),
        ("a  ", ["a"]),
        ("", [""]),
        ("   ", []),
        ("a\tb", ["a\tb"]),
        ("日本 語", ["日本", "語"]),
        (None, []),
    ],
)
def test_line_tokens(spark, line, tokens):
    assert one(spark, line, line_tokens) == tokens


@pytest.mark.parametrize(
    "line,blank",
    [("", True), (" \t", True), ("\u3000", True), ("\x1c\x0b\x0c", True), (None, True), (" x ", False),
     ("\u00a0", False), ("\u2007", False), ("\u202f", False)],
)
def test_blank(spark, line, blank):
    assert one(spark, line, is_blank) is blank


def test_normalized_words(spark):
    text = "\ufeffTa! ta\u3000«Rouxta's»\n\t¿qué? \ufffdx\ufffd ... İ"
    assert one(spark, text, normalized_words) == ["ta", "ta", "rouxta's", "qué", "x", "i̇"]


@pytest.mark.parametrize(
    "line,brand,amount,reason",
    [
        ("xiaomi 100", "xiaomi", 100, None),
        ("iphone -7 extra", "iphone", -7, None),
        ("huawei +007", "huawei", 7, None),
        (" 5", "", 5, None),
        ("nokia 5  ", "nokia", 5, None),
        ("nokia", None, None, "missing_amount"),
        ("", None, None, "missing_amount"),
        ("   ", None, None, "missing_amount"),
        ("nokia  5", None, None, "bad_amount"),
        ("nokia 1.5", None, None, "bad_amount"),
        ("nokia 5\t", None, None, "bad_amount"),
        ("nokia 9223372036854775808", None, None, "bad_amount"),
        ("nokia -9223372036854775808", "nokia", -9223372036854775808, None),
        ("nokia １２", None, None, "bad_amount"),
        (None, None, None, "null"),
    ],
)
def test_sales_fields(spark, line, brand, amount, reason):
    r = one(spark, line, sales_fields)
    assert (r.brand, r.amount, r.reason) == (brand, amount, reason)


@pytest.mark.parametrize(
    "line,field,reason",
    [
        ("1,31,2.5", "31", None),
        ("user,movie,rating", "movie", None),
        ("1, 31", " 31", None),
        ("1,,2", "", None),
        ('1,"a,b",2', '"a', None),
        ("1,031,", "031", None),
        ("1,31\r", "31\r", None),
        ("1,,", None, "missing_field"),
        ("", None, "missing_field"),
        ("1;31;2", None, "missing_field"),
        (None, None, "null"),
    ],
)
def test_second_field(spark, line, field, reason):
    r = one(spark, line, delimited_field)
    assert (r.field, r.reason) == (field, reason)


def test_rating_fields(spark):
    ok = one(spark, "12,0031,4.5,1700000000", rating_fields)
    assert (ok.user_id, ok.movie_id, ok.rating, ok.reason) == (12, 31, 4.5, None)
    assert ok.rated_at == dt.datetime(2023, 11, 14, 22, 13, 20)
    for bad in ["userId,movieId,rating,timestamp", "1, 2,3,4", "1,2,3,4\r", '1,"2",3,4', "1,+2,3,4", "1,2,3", "1,2,3,4,",
                "1,2,.5,4", "1,2,5.,4", "99999999999999999999,2,3,4"]:
        assert one(spark, bad, rating_fields).reason is not None, bad
    assert one(spark, "1,2,7,4", rating_fields).rating == 7.0


@pytest.mark.parametrize(
    "line,agent",
    [
        ('ip "req" "host" "ref" "UA" "x"', "UA"),
        ('ip "req" 200 1 "host" "ref" "UA" "x"', "UA"),
        ('ip "req" "host" "ref" "UA', "UA"),
        ('ip "req" "host" "ref" ""', ""),
        ('ip "req" "ref" "UA"', None),
        ('a "r\\" x" "h" "f" "UA"', " "),
        ("", None),
        (None, None),
    ],
)
def test_quoted_field(spark, line, agent):
    assert one(spark, line, quoted_field) == agent


# Agents with their expected attributes, one per family and platform.
AGENTS = [
    ("Mozilla/5.0 (Windows NT 10.0; WOW64) AppleWebKit/537.36 (KHTML, like Gecko) Chrome/63.0.3239.132 Safari/537.36",
     ("Chrome", "WebKit", "537.36", "Windows 10", "Windows")),
    ("Mozilla/5.0 (X11; Linux x86_64; rv:58.0) Gecko/20100101 Firefox/58.0",
     ("Firefox", "Gecko", "20100101", "Linux", "Linux")),
    ("Mozilla/5.0 (Macintosh; Intel Mac OS X 10_13_2) AppleWebKit/604.4.7 Version/11.0 Safari/604.4.7",
     ("Safari", "WebKit", "604.4.7", "macOS", "Mac")),
    ("Mozilla/5.0 (iPhone; CPU iPhone OS 11_0 like Mac OS X) AppleWebKit/604.1.38 Safari/604.1",
     ("Safari", "WebKit", "604.1.38", "iOS", "iPhone")),
    ("Mozilla/5.0 (Linux; Android 8.0) AppleWebKit/537.36 Chrome/62.0 Mobile Safari/537.36",
     ("Chrome", "WebKit", "537.36", "Android", "Android")),
    ("Mozilla/5.0 (Windows NT 6.1; Trident/7.0; rv:11.0) like Gecko",
     ("IE", "Trident", "7.0", "Windows 7", "Windows")),
    ("Mozilla/5.0 (Windows NT 10.0) AppleWebKit/537.36 Chrome/58.0 Safari/537.36 Edge/16.16299",
     ("Edge", "EdgeHTML", "16.16299", "Windows 10", "Windows")),
    ("Opera/9.80 (Windows NT 5.1) Presto/2.12.388 Version/12.16",
     ("Opera", "Presto", "2.12.388", "Windows", "Windows")),
    ("Mozilla/5.0 (iPad; CPU OS 11_0 like Mac OS X) AppleWebKit/604.1.34 CriOS/63.0 Safari/604.1",
     ("Chrome", "WebKit", "604.1.34", "iOS", "iPad")),
    ("-", ("Unknown", "Unknown", None, "Unknown", "Unknown")),
    ("Gecko/x Gecko/5", ("Unknown", "Gecko", None, "Unknown", "Unknown")),
]


def test_agent_attributes(spark):
    df = spark.createDataFrame([(a,) for a, _ in AGENTS], "ua string").withColumns(agent_attributes("ua"))
    got = {r.ua: (r.browser, r.engine, r.engine_version, r.os, r.platform) for r in df.collect()}
    assert got == dict(AGENTS)


# Made-up access-log lines in the collectors' layout.
GOOD = ('203.0.113.9 - - [01/Nov/2026:00:01:46 +0800] "GET /a?b=1 HTTP/1.1" 404 5504 "api.example.net" '
        '"https://www.example.com/x" "Mozilla/5.0 Chrome/1 Safari/2" "-" 10.0.0.1:80 404 0.001')


def test_access_fields_good(spark):
    r = one(spark, GOOD, access_fields)
    assert r is not None
    assert (r.client, r.method, r.path, r.protocol, r.status, r.bytes) == ("203.0.113.9", "GET", "/a?b=1", "HTTP/1.1", 404, 5504)
    assert (r.host, r.referer, r.user_agent) == ("api.example.net", "https://www.example.com/x", "Mozilla/5.0 Chrome/1 Safari/2")
    assert r.event_time == dt.datetime(2026, 10, 31, 16, 1, 46)


@pytest.mark.parametrize(
    "line",
    [
        GOOD.replace("+0800", "+0000").replace("00:01:46", "16:01:46").replace("01/Nov", "31/Oct"),
        GOOD.replace('"GET /a?b=1 HTTP/1.1"', '"GET  HTTP/1.1"'),
        GOOD + "\r",
        GOOD.replace("203.0.113.9 - -", "203.0.113.9 a[b c]"),
        GOOD.replace("203.0.113.9 - -", 'x"y a] "b'),
        GOOD.replace("203.0.113.9 - -", "c [x] [y"),
    ],
)
def test_access_fields_still_good(spark, line):
    r = one(spark, line, access_fields)
    assert r is not None
    if "+0000" in line:
        assert r.event_time == dt.datetime(2026, 10, 31, 16, 1, 46)


@pytest.mark.parametrize(
    "line",
    [
        GOOD.replace('"api.example.net" ', "").replace(' "-"', ""),
        GOOD.replace("/a?b=1", '/a\\"b'),
        GOOD.replace("GET /a?b=1 HTTP/1.1", "GET /a b HTTP/1.1"),
        GOOD.replace("GET /a?b=1 HTTP/1.1", "GET /a"),
        GOOD.replace("01/Nov/2026", "32/Nov/2026"),
        GOOD.replace("Nov", "nov"),
        GOOD.replace(" 5504 ", " 99999999999999999999 "),
        GOOD.replace(" 5504 ", " - "),
        GOOD.replace(" 404 5504", " 4040 5504"),
        GOOD.replace("+0800", "0800"),
        " " + GOOD,
        GOOD[:60],
        "",
    ],
)
def test_access_fields_malformed(spark, line):
    assert one(spark, line, access_fields) is None


def test_tokens_with_quotes_keep_field_positions(spark):
    line = GOOD.replace("203.0.113.9 - -", 'x"y a] "b')
    r = one(spark, line, access_fields)
    assert (r.client, r.path, r.host, r.user_agent) == ('x"y', "/a?b=1", "api.example.net", "Mozilla/5.0 Chrome/1 Safari/2")


def test_access_fields_null(spark):
    assert one(spark, None, access_fields) is None
