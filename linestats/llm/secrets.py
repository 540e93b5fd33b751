"""Secrets in texts: fixed patterns, and a small network for what they miss.

Three patterns find assigned passwords and keys, access key ids and long
hexadecimal strings. Their findings, and other long strings, train a
convolutional network over the characters of a string and its surroundings. It
then judges every long string of every text, so that keys outside the patterns
are found too.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.words import blocks, find_words, text_bytes
from linestats.sources.scratch import staged

#: Kinds of findings, in the order in which equal starts are listed.
KINDS = ("assign", "access", "hex", "model")
ASSIGN = re.compile(rb"""(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""", re.IGNORECASE)
ACCESS = re.compile(rb"AKIA[A-Z0-9]+")
_KEYWORDS = re.compile(rb"passw|secret|token|api_?key", re.IGNORECASE)
_HEX = np.zeros(256, bool)
_HEX[list(b"0123456789abcdef")] = True
_STRING = np.zeros(256, bool)
_STRING[list(b"ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/_=-")] = True

#: The network sees this many bytes before a string, and of the string with what follows.
BEFORE, SEEN, WIDTH, FILTERS = 16, 48, 5, 24
CANDIDATE = 16


def pattern_spans(data: np.ndarray, at: np.ndarray) -> list[list[tuple[int, int, int]]]:
    """Byte spans (start, kind, end) of the fixed patterns in each text."""
    out: list[list[tuple[int, int, int]]] = [[] for _ in at[:-1]]
    runs = find_words(pa.array([data.tobytes()], pa.binary()), _HEX, hashed=False)
    long = runs.end - runs.begin >= 32
    for b, e in zip(runs.begin[long].tolist(), runs.end[long].tolist()):
        # a run may reach over the end of a text
        for d in range(int(np.searchsorted(at, b, "right")) - 1, int(np.searchsorted(at, e, "left"))):
            lo, hi = max(b, at[d]), min(e, at[d + 1])
            if hi - lo >= 32:
                out[d].append((int(lo - at[d]), 2, int(hi - at[d])))
    for d, (lo, hi) in enumerate(zip(at[:-1], at[1:])):
        text = data[lo:hi].tobytes()
        if b"AKIA" in text:
            out[d] += [(m.start(), 1, m.end()) for m in ACCESS.finditer(text) if m.end() - m.start() >= 16]
        if (b"=" in text or b":" in text) and _KEYWORDS.search(text):
            out[d] += [(m.start(), 0, m.end()) for m in ASSIGN.finditer(text) if len(m[2]) >= 8]
        out[d].sort()
    return out


class Strings(NamedTuple):
    """Long strings of several texts: the text each lies in, its byte span there,
    whether a pattern found it, and what the network sees of it."""

    doc: np.ndarray
    begin: np.ndarray
    end: np.ndarray
    known: np.ndarray
    seen: np.ndarray
    owner: np.ndarray


def _overlapping(spans: list[tuple[int, int, int]], begin: np.ndarray, end: np.ndarray) -> np.ndarray:
    """Whether any span shares a place with each of the given ones."""
    spans = sorted(spans)
    furthest = np.maximum.accumulate([0, *(t for _, _, t in spans)])
    return furthest[np.searchsorted([s for s, _, _ in spans], end)] > begin


def long_strings(texts: pa.Array, spans: list[list[tuple[int, int, int]]]) -> Strings:
    """All runs of at least 16 key characters. Of very long ones every part is seen."""
    data, at = text_bytes(texts)
    runs = find_words(texts, _STRING, hashed=False)
    long = runs.end - runs.begin >= CANDIDATE
    begin, end = runs.begin[long], runs.end[long]
    doc = np.searchsorted(at, begin, "right") - 1
    known = np.zeros(len(begin), bool)
    for d in np.unique(doc):
        own = slice(*np.searchsorted(doc, [d, d + 1]))
        known[own] = _overlapping(spans[d], begin[own] - at[d], end[own] - at[d])
    step = SEEN - 8
    parts = np.maximum(1, -(-(end - begin) // step))
    owner = np.repeat(np.arange(len(begin)), parts)
    start = begin[owner] + step * (np.arange(len(owner)) - np.repeat(np.cumsum(parts) - parts, parts))
    place = start[:, None] + np.arange(-BEFORE, SEEN)
    inside = (place >= at[doc[owner], None]) & (place < at[doc[owner] + 1, None])
    seen = np.where(inside, data[np.clip(place, 0, max(0, len(data) - 1))] if len(data) else 0, 0).astype(np.uint8)
    return Strings(doc, begin - at[doc], end - at[doc], known, np.minimum(seen, 128), owner)


class Network(NamedTuple):
    """Filters by place and byte, their offsets, the output weights and the least
    score that counts as a secret."""

    filters: np.ndarray
    offsets: np.ndarray
    weights: np.ndarray
    least: float


def _pooled(net: Network, seen: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    n = seen.shape[1] - WIDTH + 1
    x = sum(net.filters[k][seen[:, k : k + n]] for k in range(WIDTH)) + net.offsets
    return x.max(1), x.argmax(1)


def scores(net: Network, seen: np.ndarray) -> np.ndarray:
    """How likely each row shows a secret, from 0 to 1."""
    out = np.zeros(len(seen))
    for lo in range(0, len(seen), 1024):
        top = np.maximum(_pooled(net, seen[lo : lo + 1024])[0], 0)
        out[lo : lo + 1024] = 1 / (1 + np.exp(-np.clip(top @ net.weights[1:] + net.weights[0], -30, 30)))
    return out


def _odds(share: np.ndarray) -> np.ndarray:
    return np.log(np.clip(share, 1e-9, 1 - 1e-9) / np.clip(1 - share, 1e-9, 1))


def train(seen: np.ndarray, secret: np.ndarray, steps: int, start: Network | None = None, seed: int = 11) -> Network:
    """Fit by gradient steps on 64 secrets and 64 other strings each, from ``start`` if
    given. There are at least ``steps``, and as many as it takes to use every row."""
    rng = np.random.default_rng(seed)
    if start:
        net = start._replace(filters=start.filters.copy(), offsets=start.offsets.copy(), weights=start.weights.copy())
    else:
        net = Network(rng.normal(0, 0.1, (WIDTH, 129, FILTERS)).astype(np.float32), np.zeros(FILTERS, np.float32), rng.normal(0, 0.1, FILTERS + 1), 0.5)
    moments = [[np.zeros_like(w) for w in net[:3]] for _ in range(2)]
    groups = [rng.permutation(np.flatnonzero(secret == s)) for s in (True, False)]
    steps = max(steps, -(-max(map(len, groups)) // 64))
    order = np.stack([np.resize(g, (steps, 64)) for g in groups], 1).reshape(steps, 128)
    for t, pick in enumerate(order, 1):
        x, y = seen[pick].copy(), secret[pick]
        x[rng.random(len(x)) < 0.5, :BEFORE] = 32  # half are judged without what stands before them
        top, where = _pooled(net, x)
        active = np.maximum(top, 0)
        off = 1 / (1 + np.exp(-np.clip(active @ net.weights[1:] + net.weights[0], -30, 30))) - y
        back = (off[:, None] * net.weights[1:] * (top > 0) / len(x)).astype(np.float32)
        grads = [np.zeros_like(net.filters), back.sum(0), np.append(off.mean(), active.T @ off / len(x))]
        for k in range(WIDTH):
            np.add.at(grads[0][k], (np.take_along_axis(x, where + k, 1), np.arange(FILTERS)[None, :]), back)
        for w, g, m, v in zip(net[:3], grads, *moments):
            m += 0.1 * (g - m)
            v += 0.01 * (g * g - v)
            w -= 0.01 * (m / (1 - 0.9**t)) / (np.sqrt(v / (1 - 0.99**t)) + 1e-8)
    return net


def _bytes_seen(rows: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return np.frombuffer(b"".join(rows.to_pylist()), np.uint8).reshape(len(rows), BEFORE + SEEN)


def learn(strings: DataFrame, steps: int, together: int = 20_000) -> Network | None:
    """A network from all ``strings`` (``secret, seen``); None if they are all secrets or
    all others.

    They are dealt into shares of about ``together``, each learnt in one task. The first
    share gives a start, from which a network for every share goes on; their weights are
    averaged.
    """
    sizes = {r["secret"]: r["n"] for r in strings.groupBy("secret").agg(F.count("*").alias("n")).collect()}
    if len(sizes) < 2:
        return None
    shares = 1 + sum(sizes.values()) // together
    # The rarer kind is repeated as often as it takes for every share to have enough of it.
    times = {s: min(shares, -(-shares * together // (20 * n))) for s, n in sizes.items()}
    first = F.pmod(F.xxhash64("seen", F.lit(1)), F.lit(shares))
    turns = F.sequence(F.lit(0), F.when(F.col("secret"), times[True] - 1).otherwise(times[False] - 1))
    dealt = strings.select("secret", "seen", F.explode(F.transform(turns, lambda i: F.pmod(first + i, F.lit(shares)))).alias("share"))
    net = None
    for chosen in ["share = 0", "true"][: min(2, shares)]:
        start = net

        def fitted(rows: pa.Table) -> pa.Table:
            rows = rows.sort_by([("seen", "ascending"), ("secret", "ascending")])
            got = train(_bytes_seen(rows["seen"]), rows["secret"].to_numpy(), 1 if start else steps, start)
            flat = np.concatenate([w.ravel() for w in got[:3]]).astype(np.float64)
            return pa.table([pa.array(np.arange(len(flat))), pa.array(flat)], ["place", "weight"])

        weights = dealt.filter(chosen).groupBy("share").applyInArrow(fitted, "place long, weight double")
        means = weights.groupBy("place").agg(F.avg("weight").alias("mean")).toArrow().sort_by("place")["mean"].to_numpy()
        filters, offsets, out = np.split(means, np.cumsum([WIDTH * 129 * FILTERS, FILTERS]))
        net = Network(filters.reshape(WIDTH, 129, FILTERS).astype(np.float32), offsets.astype(np.float32), out, 0.5)
    return net


def _least_score(net: Network, strings: DataFrame, recall: float) -> float:
    """Half-way (in log odds) between the highest score of the other strings and the
    score that finds the share ``recall`` of the secrets, never above that."""

    def scored(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in batches:
            # Steps of a thousandth keep the table of counts small.
            steps = np.floor(1000 * _odds(scores(net, _bytes_seen(b.column("seen")))))
            yield pa.record_batch([b.column("secret"), pa.array(steps.astype(np.int64))], ["secret", "odds"])

    counts = strings.select("secret", "seen").mapInArrow(scored, "secret boolean, odds long").groupBy("secret", "odds").agg(F.count("*").alias("n"))
    counts = counts.toArrow().sort_by("odds")
    secret, odds, n = (counts[c].to_numpy() for c in ("secret", "odds", "n"))
    upto = np.cumsum(n[secret])
    strict = odds[secret][np.searchsorted(upto, int((1 - recall) * upto[-1]), "right")] / 1000
    middle = (strict + odds[~secret].max(initial=int(1000 * _odds(np.array(0.01)))) / 1000) / 2
    return float(1 / (1 + np.exp(-min(strict, max(0.0, middle)))))


def _fit(documents: DataFrame, text_col: str, recall: float) -> Network | None:
    """A network from all findings of the patterns and all other long strings; None
    without either. Two thirds of them set its weights, the rest its least score."""

    def listed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            s = long_strings(b.column("text"), pattern_spans(*text_bytes(b.column("text"))))
            yield pa.record_batch([pa.array(s.known[s.owner]), pa.array([r.tobytes() for r in s.seen], pa.binary())], ["secret", "seen"])

    strings = documents.select(F.col(text_col).cast("string").alias("text")).mapInArrow(listed, "secret boolean, seen binary").distinct()
    with staged(strings.withColumn("part", F.pmod(F.xxhash64("seen"), F.lit(6))), "strings") as strings:
        # Strings that no pattern covers may be secrets all the same: those that
        # resemble findings to a network that has not learnt from them are left out.
        others = [learn(strings.filter(F.col("part") % 2 != half), 200) for half in range(2)]

        def sure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            for b in batches:
                seen, half, keep = _bytes_seen(b.column("seen")), b.column("part").to_numpy() % 2, np.ones(len(b), bool)
                for k, net in enumerate(others):
                    if net:
                        keep[half == k] = scores(net, seen[half == k]) < 0.5
                yield b.filter(pa.array(keep | b.column("secret").to_numpy(zero_copy_only=False)))

        with staged(strings.mapInArrow(sure, strings.schema), "examples") as examples:
            held = examples.filter("part % 3 = 0")
            net = learn(examples.filter("part % 3 > 0"), 600)
            if net is None or held.filter("secret").isEmpty():
                held, net = examples, learn(examples, 600)
            return net and net._replace(least=_least_score(net, held, recall))


def find_secrets(documents: DataFrame, text_col: str = "text", spans_col: str = "spans", recall: float = 0.99) -> DataFrame:
    """All rows and columns of ``documents`` and ``spans_col``: an array of
    (kind, begin, end) in code points, by begin and then kind.

    Kinds are ``assign``, ``access`` and ``hex`` for the patterns and ``model``
    for strings that only the network takes for secrets. The network learns from all
    findings and all other long strings, and its threshold finds at least the share
    ``recall`` of held-out findings. Null and
    empty texts have no spans. A column already called ``spans_col`` is replaced.
    """
    shared = documents.sparkSession.sparkContext.broadcast(_fit(documents, text_col, recall))
    kept = documents.drop(spans_col)
    schema = kept.withColumn(spans_col, F.lit(None).cast("array<struct<kind:string,begin:bigint,end:bigint>>")).schema

    def searched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        net = shared.value
        for b in blocks(batches, text_col):
            texts = b.column(text_col)
            data, at = text_bytes(texts)
            spans = pattern_spans(data, at)
            if net:
                s = long_strings(texts, spans)
                score = np.zeros(len(s.doc))
                np.maximum.at(score, s.owner, np.where(s.known[s.owner], 0, scores(net, s.seen)))
                for i in np.flatnonzero(score >= net.least):
                    spans[s.doc[i]].append((int(s.begin[i]), 3, int(s.end[i])))
            rows = []
            for d, own in enumerate(spans):
                if own:
                    points = np.append(0, np.cumsum((data[at[d] : at[d + 1]] & 0xC0) != 0x80))
                    own = [{"kind": KINDS[k], "begin": int(points[s]), "end": int(points[e])} for s, k, e in sorted(own)]
                rows.append(own)
            kind = pa.list_(pa.struct([("kind", pa.string()), ("begin", pa.int64()), ("end", pa.int64())]))
            yield pa.record_batch([*b.columns, pa.array(rows, kind)], [*b.schema.names, spans_col])

    return kept.mapInArrow(searched, schema)


def mask_secrets(documents: DataFrame, text_col: str = "text", spans_col: str = "spans", mask: str = "[secret]") -> DataFrame:
    """The documents with every span replaced by ``mask``, without ``spans_col``.
    Spans that overlap are replaced together."""
    step = F.aggregate(
        spans_col,
        F.struct(F.lit("").alias("text"), F.lit(0).cast("long").alias("upto")),
        lambda acc, s: F.struct(
            F.when(s["begin"] >= acc["upto"], F.concat(acc["text"], F.substring(F.col(text_col), acc["upto"] + 1, s["begin"] - acc["upto"]), F.lit(mask)))
            .otherwise(acc["text"])
            .alias("text"),
            F.greatest(acc["upto"], s["end"]).alias("upto"),
        ),
    )
    masked = F.concat(step["text"], F.substring(F.col(text_col), step["upto"] + 1, F.length(text_col)))
    return documents.withColumn(text_col, F.when(F.size(spans_col) > 0, masked).otherwise(F.col(text_col))).drop(spans_col)


def document_secrets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Secrets of every document: counts by pattern and all spans as
    ``kind:begin:end``, comma-joined, with a digest of those of the patterns."""
    found = find_secrets(spark.read.parquet(f"{tables_dir}/documents.parquet").select("doc_id", "text"))
    count = lambda kind: F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")
    joined = lambda spans: F.concat_ws(",", F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["begin"].cast("string"), s["end"].cast("string"))))
    base = joined(F.filter("spans", lambda s: s["kind"] != "model"))
    return found.select("doc_id", *(count(k) for k in KINDS[:3]), F.sha2(base, 256).alias("base_sha256"), joined(F.col("spans")).alias("spans"))
