"""The case- and punctuation-folded word count against a plain Python
version of the same rule, on the odd tables and on rows built here."""

from __future__ import annotations

import math
import re
import unicodedata
from collections import Counter

import pyarrow.parquet as pq

from linestats.plans import text_files


def _edge(ch: str) -> bool:
    return unicodedata.category(ch).startswith("P") or ch == "\ufffd"


def _words(content: str) -> list[str]:
    if content.startswith("\ufeff"):
        content = content[1:]
    out = []
    for piece in content.split():
        start, end = 0, len(piece)
        while start < end and _edge(piece[start]):
            start += 1
        while end > start and _edge(piece[end - 1]):
            end -= 1
        word = piece[start:end].lower()
        if word:
            out.append(word)
    return out


def test_folded_counts_match_python(spark, odd):
    contents = pq.read_table(f"{odd}/text_files.parquet", columns=["content"]).column("content").to_pylist()
    want = Counter(w for c in contents if c for w in _words(c))
    got = {r.word: r.n for r in text_files.folded_word_counts(spark, odd).collect()}
    assert got == dict(want)


def test_folded_counts_small(spark, tmp_path):
    rows = [(1, "p/a", None, "Ta! ta\r\n«Rouxta's» ROUXTA'S\t... ¿qué?"), (2, "p/b", None, "\ufeffΣίσυφος ΣΊΣΥΦΟΣ"), (3, "p/c", None, None)]
    path = str(tmp_path / "t")
    spark.createDataFrame(rows, "file_id bigint, path string, modified_at timestamp_ntz, content string").write.parquet(
        f"{path}/text_files.parquet"
    )
    got = {r.word: r.n for r in text_files.folded_word_counts(spark, path).collect()}
    assert got == dict(Counter(w for _, _, _, c in rows if c for w in _words(c)))


def test_file_keywords_match_python(spark, odd):
    newest = {}
    for f in pq.read_table(f"{odd}/text_files.parquet").to_pylist():
        order = (f["modified_at"] is not None, f["modified_at"] or 0, f["file_id"])
        if f["path"] not in newest or order > newest[f["path"]][0]:
            newest[f["path"]] = (order, f["content"])
    counts = {path: Counter(_words(content)) for path, (_, content) in newest.items() if content and _words(content)}
    spread = Counter(w for c in counts.values() for w in c)
    want = []
    for path, words in counts.items():
        scored = [(-round(n * math.log(len(counts) / spread[w]), 6), w.encode(), w, n) for w, n in words.items()]
        best = sorted(s for s in scored if s[0] < 0)[:10]
        want += [(path, i + 1, w, n, spread[w], -score) for i, (score, _, w, n) in enumerate(best)]
    got = sorted(tuple(r) for r in text_files.file_keywords(spark, odd).collect())
    assert [g[:5] for g in got] == [w[:5] for w in sorted(want)]
    assert all(abs(g[5] - w[5]) < 2e-6 for g, w in zip(got, sorted(want)))


def test_word_phrases_match_python(spark, sf001):
    newest = {}
    for f in pq.read_table(f"{sf001}/text_files.parquet").to_pylist():
        order = (f["modified_at"] is not None, f["modified_at"] or 0, f["file_id"])
        if f["path"] not in newest or order > newest[f["path"]][0]:
            newest[f["path"]] = (order, f["content"])
    pairs = Counter()
    for _, content in newest.values():
        for line in re.split("\r\n|\r|\n", content or ""):
            words = _words(line)
            pairs.update(zip(words, words[1:]))
    firsts, seconds, total = Counter(), Counter(), sum(pairs.values())
    for (a, b), n in pairs.items():
        firsts[a] += n
        seconds[b] += n
    want = {}
    for (a, b), n in pairs.items():
        f, s = firsts[a], seconds[b]
        cells = [(n, f * s), (f - n, f * (total - s)), (s - n, (total - f) * s), (total - f - s + n, (total - f) * (total - s))]
        score = 2 * sum(o * math.log(o * total / e) for o, e in cells if o)
        if n >= 2 and n * total > f * s and score >= 10.83:
            want[a, b] = (n, score)
    got = {(r.first, r.second): (r.n, r.score) for r in text_files.word_phrases(spark, sf001).collect()}
    assert got.keys() == want.keys() and want
    assert all(got[p][0] == want[p][0] and abs(got[p][1] - want[p][1]) < 1e-6 * want[p][1] for p in want)
