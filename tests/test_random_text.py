"""Line, token, sales and movie-key rules against plain Python versions, on
seeded random strings (all evaluated in one Spark job per rule)."""

from __future__ import annotations

import random
import re

from pyspark.sql import functions as F

from linestats.functions.records import delimited_field, sales_fields
from linestats.functions.text import file_lines, line_tokens

ALPHABET = ["a", "b", "é", " ", " ", "\t", "\r", "\n", "\r\n", "\ufeff", "\u3000", ",", "+", "-", "0", "7", "9", "."]


def _random_strings(seed: int, n: int = 400) -> list[str]:
    rng = random.Random(seed)
    return ["".join(rng.choice(ALPHABET) for _ in range(rng.randint(0, 12))) for _ in range(n)]


def _java_split(s: str, sep: str) -> list[str]:
    # String.split with a one-character pattern: trailing empty strings go.
    parts = s.split(sep)
    while parts and parts[-1] == "":
        parts.pop()
    return parts if s != "" else [""]


def py_lines(content):
    if not content:
        return []
    if content.startswith("\ufeff"):
        content = content[1:]
    parts = re.split(r"\r\n|\r|\n", content)
    if re.search(r"(\r\n|\r|\n)\Z", content):
        parts = parts[:-1]
    return parts


def py_tokens(line):
    if line == "":
        return [""]
    trimmed = line.rstrip(" ")
    return [] if trimmed == "" else trimmed.split(" ")


def py_sales(line):
    toks = _java_split(line, " ")
    if len(toks) < 2:
        return (None, None, "missing_amount")
    amount = toks[1]
    if re.fullmatch(r"[+-]?[0-9]+", amount) and -(2**63) <= int(amount) < 2**63:
        return (toks[0], int(amount), None)
    return (None, None, "bad_amount")


def py_field(line):
    toks = _java_split(line, ",")
    return (toks[1], None) if len(toks) >= 2 else (None, "missing_field")


def test_lines_and_tokens(spark):
    data = _random_strings(1)
    df = spark.createDataFrame([(i, s) for i, s in enumerate(data)], "i int, s string")
    got = {r.i: (r.lines, r.tokens) for r in df.select("i", file_lines("s").alias("lines"), line_tokens("s").alias("tokens")).collect()}
    for i, s in enumerate(data):
        assert got[i] == (py_lines(s), py_tokens(s)), repr(s)


def test_sales_and_fields(spark):
    data = _random_strings(2) + ["x 9223372036854775807", "x -9223372036854775809", "x +0042 y", " 5", "a  5"]
    df = spark.createDataFrame([(i, s) for i, s in enumerate(data)], "i int, s string")
    rows = df.select("i", sales_fields("s").alias("a"), delimited_field("s").alias("f")).collect()
    for r in rows:
        s = data[r.i]
        assert (r.a.brand, r.a.amount, r.a.reason) == py_sales(s), repr(s)
        assert (r.f.field, r.f.reason) == py_field(s), repr(s)
