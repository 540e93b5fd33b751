"""Column expressions for plain text: file bodies, lines, tokens and blank tests.

Everything here returns a ``Column`` built from Spark SQL built-ins, so the
work stays inside whole-stage code generation and never enters Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# The byte order mark, dropped once from the start of a file.
BOM = "\ufeff"

# A line ends at CRLF, CR or LF, as a text-file reader sees it.
LINE_BREAK = r"\r\n|\r|\n"

# Java's notion of white space: space, tab, LF, CR, VT, FF, U+001C-U+001F and
# the Unicode space, line and paragraph separators, but not the no-break
# spaces U+00A0, U+2007 and U+202F.
NON_BLANK = r"\P{javaWhitespace}"

# Unicode white space as Python's str.split() sees it: the White_Space
# property plus the information separators U+001C-U+001F.
WHITE_RUN = r"[\p{IsWhite_Space}\x{1C}-\x{1F}]+"

# Characters stripped from word edges by the normalized word count:
# Unicode general category P (punctuation) and the replacement character.
EDGE_MARKS = r"^[\p{P}\x{FFFD}]+|[\p{P}\x{FFFD}]+$"


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def file_body(content: Column | str) -> Column:
    """The text of a file without one leading U+FEFF and one final line break.

    A break at the very end of a file closes the last line rather than opening
    a new, empty one, so it is removed before splitting.
    """
    c = _col(content)
    no_bom = F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c)
    n = F.length(no_bom)
    return (
        F.when(no_bom.endswith("\r\n"), F.substring(no_bom, 1, n - 2))
        .when(no_bom.endswith("\n") | no_bom.endswith("\r"), F.substring(no_bom, 1, n - 1))
        .otherwise(no_bom)
    )


def file_lines(content: Column | str) -> Column:
    """Array of the lines of a file's content.

    Lines end at LF, CRLF or CR; null or empty content has no lines, while a
    file holding only a byte order mark has one empty line.
    """
    c = _col(content)
    return F.when(c.isNull() | (c == ""), F.array().cast("array<string>")).otherwise(
        F.split(file_body(c), LINE_BREAK, -1)
    )


def line_tokens(line: Column | str) -> Column:
    """Array of the tokens of a line, split at U+0020 only.

    An empty line has one empty token, a line of only spaces has none,
    trailing spaces are ignored and leading or doubled spaces give empty
    tokens. Tabs and other white space stay inside tokens. A null line has no
    tokens.
    """
    c = _col(line)
    trimmed = F.rtrim(c)
    return (
        F.when(c.isNull(), F.array().cast("array<string>"))
        .when(c == "", F.array(F.lit("")))
        .when(trimmed == "", F.array().cast("array<string>"))
        .otherwise(F.split(trimmed, " ", -1))
    )


def is_blank(line: Column | str) -> Column:
    """True for a null, empty or white-space-only line (see ``NON_BLANK``)."""
    c = _col(line)
    return c.isNull() | ~c.rlike(NON_BLANK)


def normalized_words(content: Column | str) -> Column:
    """Array of case- and edge-punctuation-folded words of a whole file.

    Words are runs of non-white-space; leading and trailing punctuation and
    U+FFFD are stripped, the rest is lower-cased with the locale-independent
    Unicode mapping, and empty results are dropped. Line breaks are white
    space, so the file need not be split into lines first.
    """
    c = _col(content)
    return folded_words(F.when(c.startswith(BOM), F.substring(c, 2, 1 << 30)).otherwise(c))


def folded_words(text: Column | str) -> Column:
    """The same words of a text that has no byte order mark to drop, such as a line."""
    pieces = F.split(_col(text), WHITE_RUN, -1)
    cleaned = F.transform(pieces, lambda w: F.lower(F.regexp_replace(w, EDGE_MARKS, "")))
    return F.filter(cleaned, lambda w: w != "")
