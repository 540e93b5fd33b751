"""Shared benchmark windows against a plain search through word lists."""

import random
import re

import pytest

from linestats.llm.decontamination import find_benchmark_text

WORD = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"


def words(text):
    return re.findall(WORD, re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))


def expected(text, items):
    own, hit, found = words(text), set(), set()
    for item, passage in items:
        w = words(passage)
        n = min(10, len(w))
        for k in range(len(w) - n + 1) if n else ():
            for s in range(len(own) - n + 1):
                if own[s : s + n] == w[k : k + n]:
                    hit.update(range(s, s + n))
                    found.add("" if item is None else str(item))
    return len(own), len(hit), sorted(found)


@pytest.mark.parametrize("max_windows", [200_000, 60])
def test_equals_plain_search(spark, max_windows):
    rng = random.Random(3)
    pick = lambda n: [rng.choice(["the", "of", "é", "7", "ab", "Cd", "x"]) for _ in range(n)]
    passages = [pick(n) for n in (12, 30, 10, 9, 2, 1, 0, 15)]
    items = [(i, " ".join(p)) for i, p in enumerate(passages)] + [(3, None), (None, " ".join(passages[1])), (9, "zz yy")]
    docs = [None, "", "one,two", "zz", "ZZ--yy zz yy", "q " * 5000 + " ".join(passages[0])]
    for p in passages:
        docs.append(" ".join(pick(8) + p[: rng.choice([9, 10, 40])] + pick(5)).replace(" ", rng.choice([" ", ", ", "\n"])))
    rows = [(i if i else None, t, "mine") for i, t in enumerate(docs)] * 2
    got = find_benchmark_text(
        spark.createDataFrame(rows, "doc_id long, text string, items string"), spark.createDataFrame(items, "item_id long, text string"), max_windows=max_windows
    )
    assert sorted((r.text or "", r.n_words, r.n_hit, r["items"], r.contaminated) for r in got.collect()) == sorted(
        (t or "", *(e := expected(t, items)), e[1] > 0) for _, t, _ in rows
    )


def test_empty_tables(spark):
    none = spark.createDataFrame([], "item_id long, text string")
    docs = spark.createDataFrame([(1, "a b c")], "doc_id long, text string")
    assert [(r.n_words, r.n_hit, r["items"]) for r in find_benchmark_text(docs, none).collect()] == [(3, 0, [])]
    assert find_benchmark_text(docs.limit(0), docs.withColumnRenamed("doc_id", "item_id")).count() == 0
