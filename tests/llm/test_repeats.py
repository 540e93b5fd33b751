"""Removed passages against a plain search for earlier strings."""

import random

from linestats.llm.repeats import remove_repeats


def expected(rows, length=100):
    seen, out = set(), {}
    for i, text in sorted(rows, key=lambda r: r[0]):
        data = (text or "").encode()
        gone = bytearray(len(data))
        for s in range(len(data) - length + 1):
            w = data[s : s + length]
            if w in seen:
                gone[s : s + length] = b"\x01" * length
            seen.add(w)
        runs = sum(g and not (k and gone[k - 1]) for k, g in enumerate(gone))
        out[i] = (len(data), sum(gone), runs, bytes(c for c, g in zip(data, gone) if not g))
    return out


def test_equals_plain_search(spark):
    rng = random.Random(8)
    fresh = lambda n: "".join(rng.choice("abcdefgh é") for _ in range(n))
    passages = [fresh(n) for n in (99, 100, 101, 180, 600)]
    texts = [None, "", "x", "a" * 5000, "ab" * 300, "a" * 99, "b" * 100]
    for _ in range(80):
        texts.append("".join(rng.choice([fresh(rng.randint(0, 150)), rng.choice(passages), rng.choice(passages)[7:]]) for _ in range(rng.randint(1, 5))))
    texts += texts[20:30]
    rows = [((i * 31) % 997, t) for i, t in enumerate(texts)]
    got = remove_repeats(spark.createDataFrame([(*r, 0) for r in rows], "doc_id long, text string, id int")).collect()
    assert {r.doc_id: (r.n_bytes, r.n_removed, r.n_spans, bytes(r.kept)) for r in got} == expected(rows)


def test_rows_without_id_and_repeated_rows(spark):
    text = "".join(chr(97 + i * i % 26) for i in range(300)) + "unlike the rest"
    df = spark.createDataFrame([(None, text), (1, text), (1, text), (2, text)], "doc_id long, text string")
    got = sorted((r.doc_id or 0, r.n_removed) for r in remove_repeats(df).collect())
    assert [g[0] for g in got] == [0, 1, 1, 2] and got[0][1] == 0 and got[1] == got[2] and got[3][1] == len(text)
    assert remove_repeats(df.limit(0)).count() == 0
