"""Queries over ``text_files``: one row per stored version of a text file,
``file_id, path, modified_at, content``.

Every function takes the session and the folder holding the tables and
returns a DataFrame; nothing is collected to the driver.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.functions.text import file_lines, normalized_words
from linestats.operators import text as T
from linestats.operators.aggregate import best_of_each, byte_order_position, count_by_key, top_k
from linestats.operators.phrases import neighbouring_words, phrases
from linestats.operators.sketches import heavy_hitters, approx_distinct_total
from linestats.operators.versions import line_changes
from linestats.sources.files import read_table

TABLE = "text_files"


def _files(spark: SparkSession, tables: str) -> DataFrame:
    return read_table(spark, tables, TABLE)


def lines(spark: SparkSession, tables: str) -> DataFrame:
    """Every line of every stored file: ``file_id, line_no, line``."""
    return T.lines_of_files(_files(spark, tables).select("file_id", "content"))


def tokens(spark: SparkSession, tables: str) -> DataFrame:
    """Every token with its place: ``file_id, line_no, position, word``."""
    return T.tokenize(lines(spark, tables), "line", keep=("file_id", "line_no"))


def non_blank_lines(spark: SparkSession, tables: str) -> DataFrame:
    """Lines holding something other than white space: ``file_id, line_no, line``."""
    return T.drop_blank(lines(spark, tables), "line")


def line_audit(spark: SparkSession, tables: str) -> DataFrame:
    """``n_lines, n_blank, n_records`` over all lines of all files."""
    return T.record_audit(lines(spark, tables).select("line"), "line")


def word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of every space-separated token: ``word, n``."""
    return T.file_word_count(_files(spark, tables).select("content"))


def word_counts_with_position(spark: SparkSession, tables: str) -> DataFrame:
    """``word, n, position``: position is the rank of the word in byte order,
    the order in which the word-count output is written."""
    return byte_order_position(word_counts(spark, tables), "word")


def most_frequent_words(spark: SparkSession, tables: str, k: int = 100) -> DataFrame:
    """The ``k`` most frequent tokens: ``word, n, rank`` (ties by word bytes)."""
    return top_k(word_counts(spark, tables), "word", "n", k).select("word", "n", "rank")


def word_counts_by_file(spark: SparkSession, tables: str) -> DataFrame:
    """Occurrences of each token within each stored file: ``file_id, path, word, n``."""
    words = T.words_of_files(_files(spark, tables), keep=("file_id", "path"))
    return words.groupBy("file_id", "path", "word").agg(F.count(F.lit(1)).alias("n"))


def document_frequency(spark: SparkSession, tables: str) -> DataFrame:
    """``word, n_files, n``: files containing each token and its total count.

    Counts are first reduced per (file, word), so the second aggregation sees
    one row per file a word occurs in.
    """
    words = T.words_of_files(_files(spark, tables), keep=("file_id",))
    per_file = words.groupBy("file_id", "word").agg(F.count(F.lit(1)).alias("n"))
    return per_file.groupBy("word").agg(F.count(F.lit(1)).alias("n_files"), F.sum("n").alias("n"))


def _newest(df: DataFrame) -> F.Column:
    # A null modified_at sorts before every time; ties go to the larger id.
    return F.struct(F.col("modified_at"), F.col("file_id"))


def latest_versions(files: DataFrame) -> DataFrame:
    """The current snapshot of a table of file versions: one row per path,
    ``path, file_id, modified_at, n_versions``."""
    newest = F.max(_newest(files)).alias("_v")
    agg = files.groupBy("path").agg(newest, F.count(F.lit(1)).alias("n_versions"))
    return agg.select("path", "_v.file_id", "_v.modified_at", "n_versions")


def file_snapshot(spark: SparkSession, tables: str) -> DataFrame:
    """The newest version of every path (see ``latest_versions``)."""
    return latest_versions(_files(spark, tables).select("path", "file_id", "modified_at"))


def _current_files(spark: SparkSession, tables: str) -> DataFrame:
    """Rows of the newest version of every path, found without their contents."""
    return _files(spark, tables).join(file_snapshot(spark, tables).select("file_id"), "file_id", "left_semi")


def latest_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts over the newest version of each path only: ``word, n``."""
    return T.file_word_count(_current_files(spark, tables).select("content"))


def file_keywords(spark: SparkSession, tables: str, k: int = 10) -> DataFrame:
    """The ``k`` words that set each file apart: ``path, rank, word, n, n_files, score``.

    Only the newest version of each path counts; words ignore case and punctuation at
    their edges. A word's score grows with its occurrences ``n`` in the file and shrinks
    with the number of files holding it: ``n * ln(files / n_files)``. Words that every
    file holds have no score and are left out. Ties go to the smaller word.
    """
    words = _current_files(spark, tables).select("path", F.explode(normalized_words("content")).alias("word"))
    counts = count_by_key(words, ["path", "word"])
    files = counts.agg(F.count_distinct("path")).scalar()
    spread = count_by_key(counts, "word", "n_files")
    scored = counts.join(spread, "word").withColumn("score", F.round(F.col("n") * F.log(files / F.col("n_files")), 6))
    best = best_of_each(scored.filter("score > 0"), "path", [F.col("score").desc(), F.col("word").asc()], k)
    return best.select("path", "rank", "word", "n", "n_files", "score")


def version_changes(spark: SparkSession, tables: str) -> DataFrame:
    """Lines that each new version of a file added or removed: ``path, file_id,
    previous_id, line, change``, where ``change`` is how much more often the version
    holds the line than the one before it."""
    return line_changes(_files(spark, tables))


def word_phrases(spark: SparkSession, tables: str) -> DataFrame:
    """Words that follow each other more often than chance explains, over the newest
    version of each path: ``first, second, n, score``."""
    return phrases(neighbouring_words(_current_files(spark, tables)))


def folded_word_counts(spark: SparkSession, tables: str) -> DataFrame:
    """Word counts ignoring case and punctuation at word edges: ``word, n``."""
    return T.normalized_word_count(_files(spark, tables).select("content"))


def manifest(spark: SparkSession, tables: str) -> DataFrame:
    """Profile of the stored files: ``file_id, path, file_size, n_lines``.

    ``file_size`` is the UTF-8 length of the content including line breaks
    and any byte order mark; null or empty contents give no row, as a
    zero-byte file gives none. A projection only: no shuffle.
    """
    files = _files(spark, tables).filter(F.col("content").isNotNull() & (F.col("content") != ""))
    return files.select(
        "file_id",
        "path",
        F.octet_length("content").cast("bigint").alias("file_size"),
        F.size(file_lines("content")).cast("bigint").alias("n_lines"),
    )


def frequent_words_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """Words above about 0.075% of all tokens, found with a bounded-memory
    frequent-items sketch: ``word, n_est``."""
    words = T.words_of_files(_files(spark, tables).select("content"))
    return heavy_hitters(words, "word", share=0.00075)


def vocabulary_estimate(spark: SparkSession, tables: str) -> DataFrame:
    """``n_tokens`` (exact) and ``n_words_est``, a sketch estimate of the
    number of distinct tokens."""
    words = T.words_of_files(_files(spark, tables).select("content"))
    return approx_distinct_total(words, "word", count_name="n_tokens", estimate_name="n_words_est")


# SQL for DuckDB over a view named ``text_files``, stating
# the same results in a second engine; the tests compare the queries with it.
# Shared definitions: the lines of each file and the tokens of each line.
LINES_SQL_CTE = r"""
WITH bodies AS (
    SELECT file_id, path,
           regexp_replace(CASE WHEN starts_with(content, chr(65279)) THEN substr(content, 2) ELSE content END,
                          '(\r\n|\r|\n)$', '') AS body
    FROM text_files
    WHERE content IS NOT NULL AND content <> ''
), split_lines AS (
    SELECT file_id, path, string_split_regex(body, '\r\n|\r|\n') AS ls FROM bodies
), lines AS (
    SELECT file_id, path, CAST(generate_subscripts(ls, 1) AS BIGINT) AS line_no, unnest(ls) AS line FROM split_lines
), line_tokens AS (
    SELECT file_id, path, line_no,
           CASE WHEN line = '' THEN ['']
                WHEN rtrim(line, ' ') = '' THEN []::VARCHAR[]
                ELSE string_split(rtrim(line, ' '), ' ') END AS toks
    FROM lines
), tokens AS (
    SELECT file_id, path, line_no, CAST(generate_subscripts(toks, 1) AS INTEGER) AS position, unnest(toks) AS word
    FROM line_tokens
)
"""

# Java's white space: what a blank line may hold.
BLANK_SQL = (
    r"(line IS NULL OR regexp_full_match(line, "
    r"'[ \t\n\x{0B}\f\r\x{1C}-\x{1F}\x{1680}\x{2000}-\x{2006}\x{2008}-\x{200A}\x{2028}\x{2029}\x{205F}\x{3000}]*'))"
)

LINES_SQL = LINES_SQL_CTE + "SELECT file_id, line_no, line FROM lines"

TOKENS_SQL = LINES_SQL_CTE + "SELECT file_id, line_no, position, word FROM tokens"

NON_BLANK_LINES_SQL = LINES_SQL_CTE + f"SELECT file_id, line_no, line FROM lines WHERE NOT {BLANK_SQL}"

LINE_AUDIT_SQL = LINES_SQL_CTE + (
    f"SELECT count(*) AS n_lines, CAST(count_if({BLANK_SQL}) AS BIGINT) AS n_blank, "
    f"CAST(count_if(NOT {BLANK_SQL}) AS BIGINT) AS n_records FROM lines"
)

WORD_COUNTS_SQL = LINES_SQL_CTE + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

WORD_POSITIONS_SQL = LINES_SQL_CTE + (
    "SELECT word, count(*) AS n, row_number() OVER (ORDER BY word) AS position FROM tokens GROUP BY word"
)

TOP_WORDS_SQL = LINES_SQL_CTE + (
    "SELECT word, n, CAST(rank AS INTEGER) AS rank FROM ("
    " SELECT word, count(*) AS n, row_number() OVER (ORDER BY count(*) DESC, word) AS rank"
    " FROM tokens GROUP BY word) WHERE rank <= 100"
)

WORDS_BY_FILE_SQL = LINES_SQL_CTE + (
    "SELECT file_id, path, word, count(*) AS n FROM tokens GROUP BY file_id, path, word"
)

DOCUMENT_FREQUENCY_SQL = LINES_SQL_CTE + (
    "SELECT word, count(DISTINCT file_id) AS n_files, count(*) AS n FROM tokens GROUP BY word"
)

SNAPSHOT_SQL = """
SELECT path, arg_max(file_id, (coalesce(epoch_us(modified_at), -9223372036854775807), file_id)) AS file_id,
       arg_max(modified_at, (coalesce(epoch_us(modified_at), -9223372036854775807), file_id)) AS modified_at,
       count(*) AS n_versions
FROM text_files GROUP BY path
"""

LATEST_WORD_COUNTS_SQL = LINES_SQL_CTE.replace(
    "FROM text_files\n    WHERE",
    "FROM text_files\n    WHERE file_id IN (SELECT arg_max(file_id, (coalesce(epoch_us(modified_at), "
    "-9223372036854775807), file_id)) FROM text_files GROUP BY path) AND",
) + "SELECT word, count(*) AS n FROM tokens GROUP BY word"

MANIFEST_SQL = LINES_SQL_CTE.replace("SELECT file_id, path,\n", "SELECT file_id, path, content,\n", 1).replace(
    "SELECT file_id, path, string_split_regex", "SELECT file_id, path, content, string_split_regex"
) + (
    "SELECT file_id, path, CAST(octet_length(encode(content)) AS BIGINT) AS file_size, "
    "CAST(len(ls) AS BIGINT) AS n_lines FROM split_lines"
)

VERSION_CHANGES_SQL = LINES_SQL_CTE + """
, versions AS (
    SELECT path, file_id, lag(file_id) OVER (PARTITION BY path ORDER BY modified_at NULLS FIRST, file_id) AS previous_id
    FROM text_files
), roles AS (
    SELECT *, file_id AS source, 1 AS way FROM versions WHERE previous_id IS NOT NULL
    UNION ALL SELECT *, previous_id, -1 FROM versions WHERE previous_id IS NOT NULL
)
SELECT r.path, r.file_id, r.previous_id, l.line, CAST(sum(way) AS BIGINT) AS change
FROM roles r JOIN lines l ON l.file_id = r.source GROUP BY ALL HAVING sum(way) <> 0
"""

VOCABULARY_SQL = LINES_SQL_CTE + (
    "SELECT count(*) AS n_tokens, CAST(count(DISTINCT word) AS DOUBLE) AS n_words_est FROM tokens"
)
