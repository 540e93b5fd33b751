"""Groups of spellings: which words differ from which others by one letter.

The words form a trie. A state (word, position, node) says that the word's letters up to
the position lead to the node with one edit. States start where a word leaves its own
path, by skipping a letter or by taking another edge. They then follow the rest of the
word, one join with the table of edges for each letter, and end when there is no such
edge. States that reach the end of their word at the end of another one are neighbours.

Two words one edit apart share their first or their last half. So there are two tries, of
words and of reversed words, and edits are tried only beyond the middle, where few edges
leave a node. Inserting a letter into one word is skipping it in the other, so it needs no
states of its own, and of two words with different letters the one with the smaller is asked.
"""

from __future__ import annotations

import re
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.words import blocks, mix
from linestats.sources.scratch import ensure_checkpoint_dir, written

#: Longer words are compared by hashes of what is left without one letter.
LONG_WORD = 48
LETTERS = "A-Za-zÀ-ÿ"


def count_words(documents: DataFrame, text_col: str = "text", min_chars: int = 6) -> DataFrame:
    """``word, n`` over all texts, for runs of at least ``min_chars`` letters. ASCII
    capitals count as small letters."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        runs = re.compile(f"[{LETTERS}]{{{min_chars},}}")
        found: Counter[str] = Counter()
        for b in blocks(batches, text_col):
            for text in b.column(text_col).to_pylist():
                found.update(runs.findall(text or ""))
            if len(found) > 1 << 19:
                yield pa.record_batch([pa.array(list(found)), pa.array(list(found.values()))], ["word", "n"])
                found.clear()
        if found:
            yield pa.record_batch([pa.array(list(found)), pa.array(list(found.values()))], ["word", "n"])

    rows = documents.select(F.col(text_col).cast("string").alias(text_col)).mapInArrow(counted, "word string, n long")
    capitals = "".join(map(chr, range(65, 91)))
    return rows.groupBy(F.translate("word", capitals, capitals.lower()).alias("word")).agg(F.sum("n").alias("n"))


def _letter(at: Column) -> Column:
    return F.substring("s", at + 1, F.lit(1))


def _near_by_trie(words: DataFrame) -> DataFrame:
    """Pairs ``a, b`` of words one edit apart, each at least once in either order."""
    size = F.length("s")
    forward = words.select(F.lit(0).alias("side"), F.col("word").alias("s"), F.floor(F.length("word") / 2).alias("middle"))
    backward = words.select(F.lit(1), F.reverse("word"), F.ceil(F.length("word") / 2))
    paths = forward.union(backward)
    node = lambda n: F.xxhash64("side", F.substring("s", F.lit(1), n))
    places = F.sequence(F.col("middle").cast("int"), size - 1)
    steps = paths.filter(F.col("middle") < size).select("side", "s", F.explode(places).alias("at"))
    steps = written(steps.select("side", "s", "at", node(F.col("at")).alias("node"), _letter(F.col("at")).alias("letter")), "steps")
    edges = steps.select("node", "letter", node(F.col("at") + 1).alias("child")).distinct()
    edges = written(edges, "edges")

    # Of equal letters in a row, skipping the last is enough.
    skips = steps.filter(F.col("letter") != _letter(F.col("at") + 1)).select("side", "s", F.col("at") + 1, "node")
    others = edges.select("node", F.col("letter").alias("other"), "child")
    changes = steps.join(others, "node").filter("letter < other").select("side", "s", (F.col("at") + 1).alias("at"), F.col("child").alias("node"))
    states, ended = changes.union(skips), []
    while True:
        states = written(states, "states")
        ended.append(states.filter(F.col("at") == size))
        going = states.filter(F.col("at") < size)
        if going.isEmpty():
            break
        going = going.withColumn("letter", _letter(F.col("at")))
        states = going.join(edges, ["node", "letter"]).select("side", "s", (F.col("at") + 1).alias("at"), F.col("child").alias("node"))
    last = ended[0]
    for more in ended[1:]:
        last = last.union(more)
    ends = paths.select("side", F.col("s").alias("t"), F.xxhash64("side", "s").alias("node"))
    word = lambda s: F.when(F.col("side") == 0, F.col(s)).otherwise(F.reverse(s))
    return last.join(ends, ["side", "node"]).select(word("s").alias("a"), word("t").alias("b"))


def _near_by_rest(words: DataFrame) -> DataFrame:
    """The same for long words: pairs that are equal without one letter each, or
    where one is the other without a letter."""
    odd = 0x9E3779B97F4A7C15

    def rests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            for key, word in zip(b.column("key").to_pylist(), b.column("word").to_pylist()):
                letters = mix(np.frombuffer(word.encode("utf-32-le"), np.uint32).astype(np.uint64))
                power = np.full(len(letters), odd, np.uint64)
                power[0] = 1
                sums = np.append(np.uint64(0), np.cumsum(letters * np.cumprod(power)))
                without = sums[:-1] + (sums[-1] - sums[1:]) * np.uint64(pow(odd, -1, 1 << 64))
                rest = np.unique(np.append(without, sums[-1])).view(np.int64)
                yield pa.record_batch([pa.array([key] * len(rest)), pa.array(rest)], ["i", "rest"])

    keyed = words.select(F.xxhash64("word").alias("key"), "word")
    left = keyed.mapInArrow(rests, "i long, rest long")
    pairs = left.join(left.select(F.col("i").alias("j"), "rest"), "rest").filter("i < j").select("i", "j").distinct()
    a, b = (keyed.select(F.col("key").alias(k), F.col("word").alias(name)) for k, name in (("i", "a"), ("j", "b")))
    return pairs.join(a, "i").join(b, "j").select("a", "b")


def near_words(words: DataFrame) -> DataFrame:
    """``word, near``: all pairs, in both orders, that differ by exactly one
    inserted, deleted or replaced letter. ``words`` holds distinct words."""
    size = F.length("word")
    pairs = _near_by_trie(words.filter(size <= LONG_WORD)).union(_near_by_rest(words.filter(size >= LONG_WORD)))
    # Nodes are hashes, so a pair may in rare cases be further apart.
    pairs = pairs.filter(F.levenshtein("a", "b", 1) == 1)
    return pairs.union(pairs.select("b", "a")).distinct().toDF("word", "near")


def spelling_groups(documents: DataFrame, text_col: str = "text", min_chars: int = 6, min_count: int = 5, ratio: int = 5) -> DataFrame:
    """The likely correct form of every word: ``word, form, root, n, n_near, form_n``.

    Words are runs of at least ``min_chars`` Latin letters that occur ``min_count`` times
    (``n``). Their ``n_near`` near words differ by one letter. The most frequent of these
    (the first in code-point order, if several are) is a word's ``form`` if it occurs
    ``ratio`` times as often as the word (``form_n`` times), else the form is null.
    ``root`` is the end of the chain of forms, or the word itself. Null and empty texts
    have no words.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    words = written(count_words(documents, text_col, min_chars).filter(F.col("n") >= min_count), "words")
    near = near_words(words).join(words.select(F.col("word").alias("near"), F.col("n").alias("m")), "near")
    best = near.groupBy("word").agg(F.count("*").alias("n_near"), F.min(F.struct((-F.col("m")).alias("m"), "near")).alias("best"))
    fits = -F.col("best.m") >= ratio * F.col("n")
    forms = words.join(best, "word", "left").select(
        "word", F.when(fits, F.col("best.near")).alias("form"), "n", F.coalesce("n_near", F.lit(0)).cast("long").alias("n_near"), F.when(fits, -F.col("best.m")).alias("form_n")
    )
    forms = written(forms, "forms")
    # Each round doubles the way that a word has gone along its chain.
    roots = forms.filter("form IS NOT NULL").select("word", F.col("form").alias("root"))
    while True:
        further = roots.join(roots.select(F.col("word").alias("root"), F.col("root").alias("next")), "root", "left")
        moved = written(further.select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        roots = moved.select("word", "root")
        if moved.filter("moved").isEmpty():
            break
    return forms.join(roots, "word", "left").select("word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")
