"""Spelling groups against a comparison of all pairs. Misspelt words are made up for the tests."""

import random
import re
from collections import Counter

from linestats.llm import spelling
from linestats.llm.spelling import near_words, spelling_groups


def one_edit(a, b):
    if len(a) > len(b):
        a, b = b, a
    if len(b) - len(a) > 1 or a == b:
        return False
    same = next((i for i, (x, y) in enumerate(zip(a, b)) if x != y), len(a))
    return a[same + (len(a) == len(b)) :] == b[same + 1 :]


def expected(texts):
    n = Counter(re.sub("[A-Z]", lambda m: m[0].lower(), w) for t in texts for w in re.findall("[A-Za-zÀ-ÿ]+", t or ""))
    n = {w: c for w, c in n.items() if len(w) >= 6 and c >= 5}
    near = {w: [v for v in n if one_edit(w, v)] for w in n}
    form = {w: min(near[w], key=lambda v: (-n[v], v), default=None) for w in n}
    form = {w: v if v and n[v] >= 5 * n[w] else None for w, v in form.items()}

    def root(w):
        while form[w]:
            w = form[w]
        return w

    return {(w, form[w], root(w), n[w], len(near[w]), form[w] and n[form[w]]) for w in n}


def changed(word, rng):
    i = rng.randrange(len(word))
    return rng.choice([word[:i] + word[i + 1 :], word[:i] + rng.choice("abé÷") + word[i:], word[:i] + rng.choice("abé") + word[i + 1 :]])


def test_equals_all_pairs(spark):
    rng = random.Random(6)
    words = ["aaaaaa", "aaaaaaa", "aaaaaaaa", "abababab", "bababab", "Straßen", "éclair", "Éclair", "short"]
    words += ["".join(rng.choice("abcdé") for _ in range(rng.randint(5, 11))) for _ in range(60)]
    long = "".join(rng.choice("abcdefgh") for _ in range(30_000))
    words += ["x" * n for n in range(44, 53)] + [long, long[:-1], "b" + long, long[:15_000] + "x" + long[15_001:]]
    texts = [None, "", "12 + 3"]
    for word in words:
        texts += [f"{word} "] * rng.choice([5, 6, 30, 200] if len(word) < 100 else [5])
        for _ in range(4):
            other = changed(word, rng)
            texts += [f"({other})"] * rng.choice([4, 5, 6, 40] if len(word) < 100 else [1])
    df = spark.createDataFrame([(t, 1) for t in texts], "text string, n int")
    got = spelling_groups(df)
    assert got.columns == ["word", "form", "root", "n", "n_near", "form_n"]
    rows = [tuple(r) for r in got.collect()]
    assert set(rows) == expected(texts) and len(rows) == len(set(rows))
    assert any(form and root != form for _, form, root, *_ in rows)


def test_trie_and_rests_agree(spark, monkeypatch):
    rng = random.Random(9)
    words = {"".join(rng.choice("ab") for _ in range(rng.randint(1, 9))) for _ in range(150)}
    df = spark.createDataFrame([(w,) for w in words], "word string")
    want = {(a, b) for a in words for b in words if one_edit(a, b)}
    for limit in (4, 100):
        monkeypatch.setattr(spelling, "LONG_WORD", limit)
        assert {tuple(r) for r in near_words(df).collect()} == want


def test_no_words(spark):
    df = spark.createDataFrame([(None,), ("",), ("a b c",)], "text string")
    assert spelling_groups(df).count() == 0 and spelling_groups(df.limit(0)).count() == 0
