"""Column expressions for delimited records: sales lines, movie keys, ratings.

Each parser returns a struct column whose fields include ``reason``: null for
a well-formed line, else a short code saying why the line was rejected. The
callers split rows on that one field, so a malformed line is never silently
mixed into results. The validity test guards the whole struct, so it runs
once per row rather than once per field.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# An amount is an optional sign and ASCII digits only, nothing around them.
AMOUNT_TEXT = r"\A[+-]?[0-9]+\z"

# A rating line: user id, movie id, rating and Unix seconds, comma-separated,
# with no quoting, spaces or signs.
RATING_LINE = r"\A[0-9]+,[0-9]+,[0-9]+(?:\.[0-9]+)?,[0-9]+\z"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def sales_fields(line: Column | str) -> Column:
    """Parse a ``brand amount`` line into ``struct(brand, amount, reason)``.

    Tokens are split at U+0020 like Java's ``String.split``: leading and inner
    empty tokens are kept and trailing ones dropped. Token 0 is the brand in
    exact bytes and case, token 1 the amount; later tokens are ignored.
    Reasons: ``null`` (null line), ``missing_amount`` (fewer than two tokens,
    blank lines included) and ``bad_amount`` (not a signed 64-bit integer).
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    has_two = F.instr(trimmed, " ") > 0
    parts = F.split(trimmed, " ", 3)
    amount_text = F.get(parts, 1)
    amount = F.when(amount_text.rlike(AMOUNT_TEXT), amount_text.try_cast("bigint"))
    reason = F.when(c.isNull(), F.lit("null")).when(~has_two, F.lit("missing_amount")).otherwise(F.lit("bad_amount"))
    good = F.struct(F.get(parts, 0).alias("brand"), amount.alias("amount"), F.lit(None).cast("string").alias("reason"))
    bad = F.struct(F.lit(None).cast("string").alias("brand"), F.lit(None).cast("bigint").alias("amount"), reason.alias("reason"))
    return F.when(has_two & amount.isNotNull(), good).otherwise(bad)


def delimited_field(line: Column | str, sep: str = ",", index: int = 1) -> Column:
    """The movie job's key: ``struct(field, reason)`` for one field of a line,
    the second unless ``index`` (from 0) names another.

    Trailing separators are dropped first, then the line is split at ``sep``
    with no quoting or trimming; the field is kept as exact text. A null line
    (reason ``null``) or one without that field (reason ``missing_field``) is
    malformed. An empty line has one empty field, a line of separators none.
    """
    if len(sep) != 1:
        raise ValueError("sep must be one character")
    if index < 0:
        raise ValueError("index must be 0 or more")
    c = _col(line)
    body = F.regexp_replace(c, "(?:" + _quote(sep) + ")+\\z", "")
    present = F.substring_index(body, sep, index) != body
    if index == 0:
        present = present | (c == "")
    field = F.substring_index(F.substring_index(body, sep, index + 1), sep, -1)
    reason = F.when(c.isNull(), F.lit("null")).otherwise(F.lit("missing_field"))
    good = F.struct(field.alias("field"), F.lit(None).cast("string").alias("reason"))
    bad = F.struct(F.lit(None).cast("string").alias("field"), reason.alias("reason"))
    return F.when(present, good).otherwise(bad)


def rating_fields(line: Column | str) -> Column:
    """Parse ``userId,movieId,rating,timestamp`` into a typed struct.

    Fields: ``user_id``, ``movie_id`` (bigint), ``rating`` (double),
    ``rated_at`` (timestamp from Unix seconds) and ``reason``. Exactly four
    fields of plain ASCII digits (the rating may have one decimal point) are
    accepted; headers, spaces, quotes, signs and carriage returns are not.
    """
    c = _col(line)
    parts = F.split(c, ",", -1)
    shaped = c.rlike(RATING_LINE)
    user_id = F.get(parts, 0).try_cast("bigint")
    movie_id = F.get(parts, 1).try_cast("bigint")
    rating = F.get(parts, 2).try_cast("double")
    micros = F.try_multiply(F.get(parts, 3).try_cast("bigint"), F.lit(1_000_000))
    reason = F.when(c.isNull(), F.lit("null")).when(~shaped, F.lit("layout")).otherwise(F.lit("out_of_range"))
    ok = shaped & user_id.isNotNull() & movie_id.isNotNull() & micros.isNotNull()
    good = F.struct(
        user_id.alias("user_id"),
        movie_id.alias("movie_id"),
        rating.alias("rating"),
        F.timestamp_micros(micros).alias("rated_at"),
        F.lit(None).cast("string").alias("reason"),
    )
    bad = F.struct(
        F.lit(None).cast("bigint").alias("user_id"),
        F.lit(None).cast("bigint").alias("movie_id"),
        F.lit(None).cast("double").alias("rating"),
        F.lit(None).cast("timestamp").alias("rated_at"),
        reason.alias("reason"),
    )
    return F.when(ok, good).otherwise(bad)


def route_bucket(key: Column | str, routes: dict[str, int], default: int = 0) -> Column:
    """The output bucket of a key: exact, case-sensitive lookup, else ``default``."""
    c = _col(key)
    expr = F.lit(default)
    for k, b in reversed(list(routes.items())):
        expr = F.when(c == F.lit(k), F.lit(b)).otherwise(expr)
    return expr.cast("int")


def _quote(ch: str) -> str:
    return "\\Q" + ch + "\\E"
