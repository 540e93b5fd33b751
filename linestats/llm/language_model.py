"""Log-likelihood of whole documents under a small recurrent language model.

A word's probability is that of its class, given everything before it in the
document, times that of the word within its class. Classes follow from how words end, which tells
much about language and word form. The class comes from a gated recurrent network,
whose state runs through a document from its first word to its end; the word from
counts. Both learn from all training documents: one network for each block of them
goes on from a shared start, and their weights are averaged. Counts reach the documents by blocks, so that no
task needs the whole vocabulary.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.llm.words import LOWER, SPACED, Words, blocks, find_words, mix

CLASSES = 96
END = CLASSES - 1
STATE = 32
END_WORD = 1
#: Rows of word counts from this number on are for classes: first the tokens of each, then its distinct words.
CLASS_TOTALS = 2


class Model(NamedTuple):
    """Input weights by class, recurrent weights, output weights and offsets."""

    enter: np.ndarray
    recur: np.ndarray
    leave: np.ndarray
    offset: np.ndarray


def word_classes(words: Words) -> np.ndarray:
    """The class of each word, from its last two bytes."""
    last = LOWER[words.data[words.end - 1]].astype(np.uint64) if len(words.end) else np.zeros(0, np.uint64)
    before = np.where(words.end - words.begin > 1, LOWER[words.data[np.maximum(words.end - 2, 0)]] if len(words.end) else 0, 0)
    return (mix(last << np.uint64(8) | before.astype(np.uint64)) % np.uint64(END)).astype(np.int64)


def _step(m: Model, h: np.ndarray, x: np.ndarray) -> tuple[np.ndarray, ...]:
    """The next state from the last one and the input weights of the words, and the
    gates that led to it."""
    u = h @ m.recur
    gates = np.tanh(0.5 * (x[:, : 2 * STATE] + u[:, : 2 * STATE]))
    gates *= 0.5
    gates += 0.5
    z, r, u = gates[:, :STATE], gates[:, STATE:], u[:, 2 * STATE :]
    n = np.tanh(x[:, 2 * STATE :] + r * u)
    return n + z * (h - n), z, r, n, u


def _log_shares(m: Model, states: np.ndarray, classes: np.ndarray) -> np.ndarray:
    """The natural logarithm of each class's probability after its state."""
    y = states @ m.leave
    y += m.offset
    y -= y.max(1, keepdims=True)
    own = y[np.arange(len(y)), classes]
    return own - np.log(np.exp(y, out=y) @ np.ones(CLASSES, np.float32))


def _sums_by_class(classes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """The sum of the rows of each class."""
    order = np.argsort(classes, kind="stable")
    found, first = np.unique(classes[order], return_index=True)
    out = np.zeros((CLASSES, rows.shape[1]), np.float32)
    out[found] = np.add.reduceat(rows[order], first)
    return out


def train(texts: list[np.ndarray], passes: int = 2, streams: int = 64, window: int = 8, seed: int = 3, start: Model | None = None) -> Model:
    """Fit by backpropagation through windows of ``window`` words, over parallel
    streams whose states carry on from window to window, from ``start`` if given."""
    rng = np.random.default_rng(seed)
    m = Model(*(rng.normal(0, 0.1, s).astype(np.float32) for s in ((CLASSES, 3 * STATE), (STATE, 3 * STATE), (STATE, CLASSES))), np.zeros(CLASSES, np.float32))
    if start:
        m = Model(*(w.copy() for w in start))
    if not texts:
        return m
    words = np.concatenate(texts)
    streams = max(1, min(streams, len(words) // window))
    words = words[: len(words) // streams * streams].reshape(streams, -1)
    moments = [[np.zeros_like(w) for w in m] for _ in range(2)]
    ones = np.ones(CLASSES, np.float32)
    t = 0
    for _ in range(passes):
        h = np.zeros((streams, STATE), np.float32)
        for lo in range(0, words.shape[1], window):
            c = np.ascontiguousarray(words[:, lo : lo + window].T)
            size = c.size
            inputs, goes_on = m.enter[c], (c != END)[:, :, None].astype(np.float32)
            states, kept = np.empty((len(c), streams, STATE), np.float32), []
            for k in range(len(c)):
                states[k] = h
                h, *gates = _step(m, h, inputs[k])
                kept.append(gates)
                h *= goes_on[k]
            flat = states.reshape(size, STATE)
            off = flat @ m.leave
            off += m.offset
            off -= off.max(1, keepdims=True)
            np.exp(off, out=off)
            off *= (1 / (size * (off @ ones)))[:, None]
            off[np.arange(size), c.ravel()] -= np.float32(1 / size)
            out = (off @ m.leave.T).reshape(states.shape)
            # What the sums before the gates (dx) and the recurrent part of them (du) add to the loss.
            dx, du = (np.empty((len(c), streams, 3 * STATE), np.float32) for _ in range(2))
            back = np.zeros_like(h)
            for k in range(len(c) - 1, -1, -1):
                z, r, n, u = kept[k]
                back *= goes_on[k]
                rest = back * (1 - z)
                dn = rest * (1 - n * n)
                dx[k, :, :STATE] = rest * (states[k] - n) * z
                dx[k, :, STATE : 2 * STATE] = dn * u * r * (1 - r)
                dx[k, :, 2 * STATE :] = dn
                du[k, :, : 2 * STATE] = dx[k, :, : 2 * STATE]
                du[k, :, 2 * STATE :] = dn * r
                back = back * z + du[k] @ m.recur.T + out[k]
            grads = [_sums_by_class(c.ravel(), dx.reshape(size, -1)), flat.T @ du.reshape(size, -1), flat.T @ off, off.sum(0)]
            t += 1
            for w, g, a, b in zip(m, grads, *moments):
                a += 0.1 * (g - a)
                b += 0.01 * (g * g - b)
                w -= 0.005 * (a / (1 - 0.9**t)) / (np.sqrt(b / (1 - 0.99**t)) + 1e-8)
    return m


def class_scores(m: Model, texts: list[np.ndarray], together: int = 512, window: int = 32) -> np.ndarray:
    """The natural log-probability of each text's classes; texts are not cut."""
    out = np.zeros(len(texts))
    order = np.argsort([-len(t) for t in texts], kind="stable")
    for lo in range(0, len(order), together):
        group = order[lo : lo + together]
        sizes = np.array([len(texts[i]) for i in group])
        h = np.zeros((len(group), STATE), np.float32)
        for start in range(0, int(sizes.max(initial=0)), window):
            states, seen, owner = [], [], []
            grid = _grid(texts, group, start, window)
            for t in range(start, min(start + window, int(sizes[0]))):
                n = int(np.searchsorted(-sizes, -t, "left"))  # texts longer than t come first
                c = grid[:n, t - start]
                states.append(h[:n])
                seen.append(c)
                owner.append(np.arange(n))
                h = _step(m, h[:n], m.enter[c])[0]
            near = _log_shares(m, np.concatenate(states), np.concatenate(seen))
            out[group] += np.bincount(np.concatenate(owner), near, len(group))
    return out


def _grid(texts: list[np.ndarray], group: np.ndarray, start: int, window: int) -> np.ndarray:
    """The classes of all texts of a group in one window, padded with 0."""
    out = np.zeros((len(group), window), np.int64)
    for row, i in enumerate(group):
        part = texts[i][start : start + window]
        if not len(part):
            break
        out[row, : len(part)] = part
    return out


def score_documents(documents: DataFrame, learn: str, id_col: str = "doc_id", text_col: str = "text", sampled: int = 1500, passes: int = 1, block_bytes: int = 16 << 20) -> DataFrame:
    """The log10-probability of every whole text: ``id_col, n_tokens, n_known,
    train_tokens, base_score, score``.

    ``learn`` is an SQL condition for the documents to learn from; null counts as true. Counts
    cover all of them. The network starts from a fit on ``sampled`` whole ones, drawn by
    hash, and then learns from all in ``passes`` passes. Tokens are the words between white space and one end; ASCII capitals count
    as small letters. ``base_score`` uses only smoothed word counts. Null and empty
    texts have only the end. Rows that share an id are scored each on its own.
    """
    docs = documents.select(F.col(id_col).alias("id"), F.coalesce(F.col(text_col).cast("string"), F.lit("")).alias("text"), F.coalesce(F.expr(learn), F.lit(True)).alias("learn"))
    size = docs.agg(F.coalesce(F.sum(F.octet_length("text") + 100), F.lit(0))).first()[0]
    n_blocks = 1 + size // block_bytes
    docs = docs.withColumn("block", F.pmod(F.xxhash64("id", "text"), F.lit(n_blocks)))

    def counted(key: tuple, part: pa.Table) -> pa.Table:
        words = find_words(part["text"], SPACED)
        learnt = np.repeat(part["learn"].to_numpy(), np.diff(words.bounds))
        hashes, first, which = np.unique(words.hashes.view(np.int64), return_index=True, return_inverse=True)
        n = np.bincount(which, learnt, len(hashes)).astype(np.int64)
        kinds = word_classes(words)[first]
        rows = [np.append(hashes, END_WORD), np.append(kinds, END).astype(np.int32), np.append(n, int(part["learn"].to_numpy().sum()))]
        return pa.table([pa.array(np.full(len(rows[0]), key[0].as_py())), *(pa.array(r) for r in rows)], ["block", "word", "kind", "n"])

    counts = docs.groupBy("block").applyInArrow(counted, "block long, word long, kind int, n long")
    # A word has one kind. Naming it here lets the class totals below use the same shuffle.
    same = Window.partitionBy("word", "kind")
    counts = counts.withColumn("count", F.sum("n").over(same)).withColumn("once", F.col("block") == F.min("block").over(same))
    kinds = counts.groupBy("kind").agg(F.sum("n").alias("n"), F.count_if(F.expr("once AND count > 0")).alias("v"))
    totals = kinds.select(F.expr(f"stack(2, {CLASS_TOTALS} + kind, n, {CLASS_TOTALS + CLASSES} + kind, v) AS (word, count)"))

    def classed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            words = find_words(b.column("text"), SPACED, hashed=False)
            parts = np.split(word_classes(words).astype(np.uint8), words.bounds[1:-1])
            yield pa.record_batch([b.column("block"), pa.array([p.tobytes() for p in parts], pa.binary())], ["block", "classes"])

    def mixed(classes: pa.ChunkedArray) -> list[np.ndarray]:
        """Texts in an order that does not depend on how they arrived."""
        texts = sorted(classes.to_pylist())
        return [np.append(np.frombuffer(texts[i], np.uint8), np.uint8(END)) for i in np.random.default_rng(1).permutation(len(texts))]

    chosen = docs.filter("learn").select("id").distinct().orderBy(F.xxhash64("id"), "id").limit(sampled)
    classes = "block long, classes binary"
    sample = docs.filter("learn").join(F.broadcast(chosen), "id").select("block", "text").mapInArrow(classed, classes).toArrow()
    model = train(mixed(sample["classes"]))
    learnt = docs.filter("learn").select("block", "text").mapInArrow(classed, classes)
    for _ in range(passes):
        begun = documents.sparkSession.sparkContext.broadcast(model)

        def fitted(part: pa.Table) -> pa.Table:
            texts = mixed(part["classes"])
            size = sum(map(len, texts))
            m = train(texts, passes=1, streams=min(512, max(64, size // 1024)), start=begun.value)
            flat = np.concatenate([w.ravel() for w in m]).astype(np.float64)
            return pa.table([pa.array(np.arange(len(flat))), pa.array(flat * size), pa.array(np.full(len(flat), float(size)))], ["place", "total", "size"])

        means = learnt.groupBy("block").applyInArrow(fitted, "place long, total double, size double").groupBy("place").agg((F.sum("total") / F.sum("size")).alias("mean")).toArrow()
        if means.num_rows:
            flat = means["mean"].to_numpy()[np.argsort(means["place"].to_numpy())].astype(np.float32)
            model = Model(*(w.reshape(old.shape) for w, old in zip(np.split(flat, np.cumsum([w.size for w in model])[:-1]), model)))
    shared = documents.sparkSession.sparkContext.broadcast(model)

    def scored(part: pa.Table, known: pa.Table) -> pa.Table:
        words = find_words(part["text"], SPACED)
        order = np.argsort(known["word"].to_numpy())
        table, times = known["word"].to_numpy()[order], known["count"].to_numpy()[order]
        first, last = np.searchsorted(table, [CLASS_TOTALS, CLASS_TOTALS + 2 * CLASSES])
        held = np.zeros(2 * CLASSES)
        held[table[first:last] - CLASS_TOTALS] = times[first:last]
        tokens, distinct = held.reshape(2, CLASSES)
        ends = words.bounds[1:]
        count = np.insert(times[np.searchsorted(table, words.hashes.view(np.int64))], ends, times[np.searchsorted(table, END_WORD)])
        kind = np.insert(word_classes(words), ends, END)
        owner = np.repeat(np.arange(part.num_rows), np.diff(words.bounds) + 1)
        add = lambda x: np.bincount(owner, x, part.num_rows).astype(np.float64)  # whole numbers if the block has no text
        base = add(np.log10((count + 0.5) / (tokens.sum() + 0.5 * (distinct.sum() + 1))))
        within = add(np.log10((count + 0.5) / (tokens[kind] + 0.5 * (distinct[kind] + 1))))
        texts = np.split(kind, np.cumsum(np.bincount(owner, minlength=part.num_rows))[:-1])
        whole = lambda x: pa.array(x.astype(np.int64))
        columns = [part["id"], whole(add(np.ones(len(owner)))), whole(add(count > 0)), whole(np.full(part.num_rows, tokens.sum()))]
        return pa.table([*columns, pa.array(base), pa.array(within + class_scores(shared.value, texts) / np.log(10))], [id_col, "n_tokens", "n_known", "train_tokens", "base_score", "score"])

    kind = docs.schema["id"].dataType.simpleString()
    everywhere = documents.sparkSession.range(n_blocks).select(F.col("id").alias("block")).crossJoin(F.broadcast(totals))
    known = counts.select("block", "word", "count").unionByName(everywhere).groupBy("block")
    # Counting and scoring take the same columns, so that the texts are brought to their blocks once for both.
    return docs.groupBy("block").cogroup(known).applyInArrow(
        scored, f"`{id_col}` {kind}, n_tokens long, n_known long, train_tokens long, base_score double, score double"
    )


def document_likelihood(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Scores of all documents; a fifth is held out from learning."""
    held_out = "crc32(CAST(CAST(doc_id AS STRING) AS BINARY)) % 5 = 1"
    scores = score_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"), f"NOT ({held_out})")
    return scores.withColumn("held_out", F.coalesce(F.expr(held_out), F.lit(False)))
