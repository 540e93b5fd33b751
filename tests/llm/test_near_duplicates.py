"""Near-duplicate groups against a comparison of all pairs."""

import random
import re
import tracemalloc

import numpy as np

from linestats.llm.near_duplicates import near_duplicates, signatures


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(len(words) - 4)} or ({tuple(words)} if words else set())


def expected(rows):
    sets = {i: shingles(t) for i, t in rows}
    group = {i: i for i in sets}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    ids = sorted(sets)
    for a in ids:
        for b in ids:
            if a < b and sets[a] and sets[b]:
                both = len(sets[a] & sets[b])
                if 100 * both >= 75 * len(sets[a] | sets[b]):
                    x, y = sorted((top(a), top(b)))
                    group[y] = x
    return {i: (len(sets[i]), top(i), top(i) == i) for i in ids}


def test_groups_equal_those_of_all_pairs(spark):
    rng = random.Random(5)
    words = [f"w{i}" for i in range(500)]
    texts = ["", None, "one", "ONE", "one two", " \n\t", "Ähre ae", "ähre ae", "x " * 9000, "x " * 8000]
    for _ in range(25):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([1, 2, 12])):
            copy = list(base)
            for _ in range(rng.choice([0, 1, 2, 5])):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            texts.append(" ".join(copy))
    rows = [(i * 7 % 1009, t) for i, t in enumerate(texts)]
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows)
    assert len(got) == len(rows)


def test_rows_without_id_and_repeated_rows_and_clashing_names(spark):
    rows = [(None, "a b c d e f", 1), (None, "a b c d e f", 2), (3, "a b c d e f", 3), (3, "a b c d e f", 3), (2, "A b c d e f", 4)]
    df = spark.createDataFrame(rows, "doc_id long, text string, node int")
    got = sorted((r.doc_id or 0, r.component_id or 0, r.kept) for r in near_duplicates(df).collect())
    assert got == [(0, 0, True), (0, 0, True), (2, 2, True), (3, 2, False), (3, 2, False)]


def test_empty_table(spark):
    assert near_duplicates(spark.createDataFrame([], "doc_id long, text string")).count() == 0


def test_texts_on_one_template(spark):
    rng = random.Random(7)
    template = [f"t{i}" for i in range(80)]
    texts = []
    for k in range(60):
        own = [f"o{rng.randrange(10**6)}" for _ in range(rng.choice([10, 22, 40]))]
        texts.append(" ".join(template + own))
        if k % 5 == 0:
            own[3] = "changed"
            texts.append(" ".join(template + own))
    rows = list(enumerate(texts))
    got = near_duplicates(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id, r.kept) for r in got} == expected(rows)


def test_many_small_sets_are_signed_in_little_memory():
    values = np.random.default_rng(1).integers(0, 1 << 63, 80_000).astype(np.uint64)
    at = np.arange(0, len(values) + 1, 10)
    tracemalloc.start()
    try:
        keys, maps = signatures(values, at)
        peak = tracemalloc.get_traced_memory()[1]
    finally:
        tracemalloc.stop()
    assert len(keys) == len(maps) == 8000 and peak < 64 << 20
    alone = signatures(values[70_000:70_010], np.array([0, 10]))
    assert (keys[7000] == alone[0][0]).all() and (maps[7000] == alone[1][0]).all()
