"""Repeated lines against a plain count over all documents."""

import hashlib
import random
import re

from linestats.llm.lines import document_lines, drop_repeated_lines


def key(line):
    return re.sub("[A-Z]", lambda m: m[0].lower(), line.strip(" \t\n\v\f\r"))


def expected(rows):
    holders = {}
    for i, text in rows:
        for line in (text or "").split("\n"):
            if len(key(line)) >= 20:
                holders.setdefault(key(line), set()).add(i)
    out = []
    for i, text in rows:
        lines = (text or "").split("\n")
        kept = [x for x in lines if len(holders.get(key(x), ())) < 3 or max(holders[key(x)]) == i]
        out.append((i, len(lines), len(lines) - len(kept), "\n".join(kept)))
    return sorted(out)


def made_up():
    rng = random.Random(3)
    shared = ["All rights reserved by nobody", "x" * 19, "x" * 20, "é" * 19, "É" * 20, "a line with \t inner space", "Ends with a return here\r", "a" * 300_000]
    texts = [None, "", "\n", "\n\n", "x" * 20 + "\n" + "X" * 20 + " \n \t" + "x" * 20]
    for _ in range(120):
        lines = [rng.choice(shared[:-1]) if rng.random() < 0.4 else f"own line {rng.randrange(400)} of some length" for _ in range(rng.randint(1, 8))]
        texts.append("\n".join(line.upper() if rng.random() < 0.2 and line.isascii() else line for line in lines))
    texts += [shared[-1] + "\nend"] * 4
    return [((i * 37) % 1009, t) for i, t in enumerate(texts)]


def test_equals_plain_count(spark):
    rows = made_up()
    df = spark.createDataFrame([(i, t, 7, "s") for i, t in rows], "doc_id long, text string, n_lines int, salt string").repartition(5)
    got = drop_repeated_lines(df, filter_mb=1)
    assert got.columns == ["doc_id", "text", "salt", "n_lines", "n_dropped"]
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got.collect()) == expected(rows)


def test_full_filters_change_nothing(spark, monkeypatch):
    monkeypatch.setattr("linestats.llm.lines._seen_again", lambda *a: __import__("numpy").full(1 << 20, 255, "uint8"))
    rows = made_up()
    got = drop_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string"), filter_mb=1).collect()
    assert sorted((r.doc_id, r.n_lines, r.n_dropped, r.text or "") for r in got) == expected(rows)


def test_repeated_rows_and_rows_without_id(spark):
    line = "this line stands in many places"
    df = spark.createDataFrame([(1, line), (1, line), (None, line), (2, line + "\n")], "doc_id long, text string")
    assert all(r.n_dropped == 0 for r in drop_repeated_lines(df, filter_mb=1).collect())
    more = df.union(spark.createDataFrame([(3, line)], "doc_id long, text string"))
    assert sorted((r.doc_id or 0, r.n_dropped) for r in drop_repeated_lines(more, filter_mb=1).collect()) == [(0, 0), (1, 1), (1, 1), (2, 1), (3, 0)]
    assert drop_repeated_lines(df.limit(0), filter_mb=1).count() == 0


def test_query_digests(spark, tmp_path):
    rows = made_up()
    spark.createDataFrame(rows, "doc_id long, text string").write.parquet(f"{tmp_path}/documents.parquet")
    want = [(i, n, d, hashlib.sha256(t.encode()).hexdigest()) for i, n, d, t in expected(rows)]
    assert sorted(tuple(r) for r in document_lines(spark, str(tmp_path)).collect()) == want
