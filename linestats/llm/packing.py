"""Documents packed into token sequences of fixed length, with little padding.

Only the histogram of piece lengths decides how sequences are made up, so the
plan has the same size for any number of documents. Lengths are grouped into
classes, and a linear program over all ways to fill one sequence (its
configurations) is solved by multiplicative weights: classes that are covered
least get the highest prices, and a knapsack finds the configuration worth
most. Its solution is rounded down, and a sequence whose pieces are shorter than their
classes is topped up with the longest that fit. What remains fills the last gaps, best
fit first, and then further sequences.
"""

from __future__ import annotations

import bisect
import functools
import os
import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from linestats.llm.words import SPACED, blocks, find_words, text_bytes
from linestats.sources.scratch import ensure_checkpoint_dir

#: Letters and digits on one side and other visible ASCII characters on the other
#: are encoded apart by the vocabulary, but for an apostrophe and what follows it.
_SIDES = np.full(256, 9, np.uint8)
_SIDES[list(b"!\"#$%&()*+,-./:;<=>?@[\\]^_`{|}~")] = 2
_SIDES[list(b"0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz")] = 1

CLASSES = 100
ROUNDS = 250


def best_configuration(values: np.ndarray, lengths: np.ndarray, capacity: int) -> np.ndarray:
    """How often to take each length so that a sequence is worth most."""
    order = np.argsort(lengths)
    sizes, worth = lengths[order], values[order]
    best, taken = np.zeros(capacity + 1), np.full(capacity + 1, -1)
    for room in range(int(sizes[0]), capacity + 1):
        n = bisect.bisect_right(sizes, room)
        options = best[room - sizes[:n]] + worth[:n]
        k = int(options.argmax())
        best[room], taken[room] = options[k], k
    out, room = np.zeros(len(lengths), np.int64), capacity
    while taken[room] >= 0:
        out[order[taken[room]]] += 1
        room -= int(sizes[taken[room]])
    return out


def configurations(lengths: np.ndarray, counts: np.ndarray, capacity: int) -> list[tuple[np.ndarray, float]]:
    """A near-optimal fractional cover of the counts: configurations and how often each is used."""
    used: dict[bytes, float] = {}
    covered = np.zeros(len(lengths))
    for _ in range(ROUNDS):
        price = np.exp(-8 * (covered - covered.min())) / counts
        config = best_configuration(price / price.max(), lengths, capacity)
        taken = config > 0
        step = 0.1 * (counts[taken] / config[taken]).min()
        covered += step * config / counts
        used[config.tobytes()] = used.get(config.tobytes(), 0.0) + step
    scale = max(1.0, float(np.median(covered)))
    return [(np.frombuffer(c, np.int64), x / scale) for c, x in sorted(used.items(), key=lambda e: -e[1])]


def plan_sequences(histogram: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Kinds of sequences: how many there are, and the piece lengths in each.
    Together they hold every piece of the histogram once."""
    left = {n: c for n, c in histogram.items() if c > 0}
    kinds: list[tuple[int, list[int]]] = [(left.pop(capacity), [capacity])] if capacity in left else []
    sizes = np.array(sorted(left))
    if len(sizes):
        # classes of about equal token mass, each as long as its longest piece
        mass = np.cumsum([n * left[n] for n in sizes.tolist()])
        label = np.minimum((mass - 1) * CLASSES // mass[-1], CLASSES - 1).astype(int)
        members = [sizes[label == k].tolist() for k in np.unique(label)]
        counts = np.array([sum(left[n] for n in m) for m in members], float)
        for config, times in configurations(np.array([m[-1] for m in members]), counts, capacity):
            wanted = int(times)
            while wanted:
                # the longest pieces left in each class, as long as all of them last
                taken: list[int] = []
                for k, n in enumerate(config.tolist()):
                    for size in reversed(members[k]):
                        m = min(n, left.get(size, 0))
                        taken += [size] * m
                        n -= m
                if not taken:
                    break
                # pieces shorter than their class leave room for others
                room = capacity - sum(taken)
                for size in sizes[: bisect.bisect_right(sizes, room)][::-1].tolist():
                    m = max(0, min(room // size, left[size] - taken.count(size)))
                    taken += [size] * m
                    room -= m * size
                often = min([wanted, *(left[s] // taken.count(s) for s in set(taken))])
                kinds.append((often, sorted(taken, reverse=True)))
                for s in taken:
                    left[s] -= often
                wanted -= often
    return _fill(kinds, left, capacity)


def _fill(kinds: list[tuple[int, list[int]]], left: dict[int, int], capacity: int) -> list[tuple[int, list[int]]]:
    """Put what is left into the tightest gaps, then into new sequences."""
    gaps = [(capacity - sum(pieces), i) for i, (_, pieces) in enumerate(kinds)]
    gaps.sort()
    for size in sorted(left, reverse=True):
        while left[size]:
            at = bisect.bisect_left(gaps, (size, -1))
            if at == len(gaps):
                break
            room, i = gaps.pop(at)
            often, pieces = kinds[i]
            fit = min(room // size, left[size])
            now = min(often, left[size] // fit)
            kinds[i] = (now, pieces + [size] * fit)
            bisect.insort(gaps, (room - size * fit, i))
            if now < often:
                kinds.append((often - now, pieces))
                bisect.insort(gaps, (room, len(kinds) - 1))
            left[size] -= now * fit
    sizes = sorted(s for s, c in left.items() if c)
    while sizes:
        room, pieces = capacity, []
        for size in reversed(sizes):
            n = min(room // size, left[size])
            pieces += [size] * n
            room -= n * size
        often = min(left[s] // pieces.count(s) for s in set(pieces))
        kinds.append((often, pieces))
        for s in pieces:
            left[s] -= often
        sizes = [s for s in sizes if left[s]]
    return kinds


def pack_pieces(pieces: DataFrame, capacity: int, length_col: str = "length") -> DataFrame:
    """All rows and columns of ``pieces`` with their place: ``sequence_id`` and
    ``offset``, gapless from 0 in each sequence of at most ``capacity``.

    Lengths are whole numbers from 1 to ``capacity``; a row with another length
    or null is an error. Equal lengths take equal places in turn, in an order
    that only the rows' values decide. Columns called like the new ones are replaced.
    """
    ensure_checkpoint_dir(pieces.sparkSession)
    pieces = pieces.drop("sequence_id", "offset")
    own = [F.col(c) for c in pieces.columns]
    wrong = F.col(length_col).isNull() | (F.col(length_col) < 1) | (F.col(length_col) > capacity)
    length = F.when(wrong, F.raise_error(F.lit("piece length out of range"))).otherwise(F.col(length_col)).cast("long")
    # a length's rows are counted in parts, so that a frequent one is spread
    parts = pieces.withColumn("_length", length).withColumn("_part", F.pmod(F.xxhash64(*own), F.lit(1024))).checkpoint()
    sums = parts.groupBy("_length", "_part").agg(F.count("*").alias("_n"))
    before = Window.partitionBy("_length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.withColumn("_before", F.coalesce(F.sum("_n").over(before), F.lit(0))).drop("_n")
    order = Window.partitionBy("_length", "_part").orderBy(*own)
    ranked = parts.withColumn("_rank", F.row_number().over(order) - 1).join(sums, ["_length", "_part"])
    ranked = ranked.withColumn("_rank", F.col("_rank") + F.col("_before")).drop("_part", "_before")

    histogram = {int(r[0]): int(r[1]) for r in parts.groupBy("_length").count().collect()}
    table = pieces.sparkSession.sparkContext.broadcast(_places(plan_sequences(histogram, capacity)))

    def placed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        lengths, ranks, first, copies, offsets = table.value
        for b in batches:
            size, rank = (b.column(c).to_numpy() for c in ("_length", "_rank"))
            lo, hi = np.searchsorted(lengths, size, "left"), np.searchsorted(lengths, size, "right")
            row = np.array([a + np.searchsorted(ranks[a:z], r, "right") - 1 for a, z, r in zip(lo, hi, rank)], np.int64)
            nth = rank - ranks[row]
            kept = b.drop_columns(["_length", "_rank"])
            new = [pa.array(first[row] + nth // copies[row]), pa.array(offsets[row] + nth % copies[row] * size)]
            yield pa.record_batch([*kept.columns, *new], [*kept.schema.names, "sequence_id", "offset"])

    schema = pieces.withColumn("sequence_id", F.lit(0).cast("long")).withColumn("offset", F.lit(0).cast("long")).schema
    return ranked.select(*own, "_length", "_rank").mapInArrow(placed, schema)


def _places(kinds: list[tuple[int, list[int]]]) -> tuple[np.ndarray, ...]:
    """For runs of equal pieces, by length and rank: the first sequence, the
    copies in each sequence and the offset of the first copy."""
    rows, used, sequence = [], {}, 0
    for often, pieces in kinds:
        offset = 0
        for size in sorted(set(pieces), reverse=True):
            n = pieces.count(size)
            rows.append((size, used.get(size, 0), sequence, n, offset))
            used[size] = used.get(size, 0) + often * n
            offset += n * size
        sequence += often
    return tuple(np.array(sorted(rows), np.int64).reshape(-1, 5).T.copy())


class WordTokenizer:
    """Token ids of whole texts from a vocabulary that treats words between white
    space, and letters and punctuation, on their own. Each is encoded once and then looked up by its hash;
    at most ``most`` words are kept."""

    def __init__(self, path: str, most: int = 2_000_000):
        os.environ["TOKENIZERS_PARALLELISM"] = "false"
        from tokenizers import Tokenizer

        self.tokenizer, self.most = Tokenizer.from_file(path), most
        self._clear()

    def _clear(self) -> None:
        self.hashes, self.start, self.count = np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
        self.ids = np.zeros(0, np.uint32)

    def _learn(self, hashes: np.ndarray, words: list[str]) -> None:
        if len(self.hashes) + len(words) > self.most:
            self._clear()
        encoded = [e.ids for e in self.tokenizer.encode_batch_fast(words, add_special_tokens=False)]
        count = np.array([len(e) for e in encoded], np.int64)
        start = len(self.ids) + np.cumsum(count) - count
        self.ids = np.concatenate([self.ids, np.fromiter((i for e in encoded for i in e), np.uint32, int(count.sum()))])
        at = np.searchsorted(self.hashes, hashes)
        self.hashes, self.start, self.count = (np.insert(a, at, b) for a, b in ((self.hashes, hashes), (self.start, start), (self.count, count)))

    def encode(self, texts: pa.Array) -> list[np.ndarray]:
        words = find_words(texts, SPACED, sides=_SIDES)
        distinct, sample, which = np.unique(words.hashes, return_index=True, return_inverse=True)
        for again in range(2):
            at = np.minimum(np.searchsorted(self.hashes, distinct), max(0, len(self.hashes) - 1))
            new = np.flatnonzero(self.hashes[at] != distinct) if len(self.hashes) else np.arange(len(distinct))
            if not len(new):
                break
            if again or len(self.hashes) + len(new) > self.most:
                self._clear()
                new = np.arange(len(distinct))
            data = words.data
            self._learn(distinct[new], [data[words.begin[i] : words.end[i]].tobytes().decode("utf-8", "replace") for i in sample[new]])
        at = np.searchsorted(self.hashes, distinct)
        count = self.count[at][which]
        ends = np.append(0, np.cumsum(count))
        ids = self.ids[np.repeat(self.start[at][which] - ends[:-1], count) + np.arange(ends[-1])]
        bounds = ends[words.bounds]
        out = [ids[a:b] for a, b in zip(bounds[:-1], bounds[1:])]
        # special tokens are told apart by case, which the hashes are not
        _, edges = text_bytes(texts)
        for i, (a, b) in enumerate(zip(edges[:-1], edges[1:])):
            if b"<|" in (text := words.data[a:b].tobytes()):
                out[i] = np.array(self.tokenizer.encode(text.decode("utf-8", "replace"), add_special_tokens=False).ids, np.uint32)
        return out


@functools.cache
def _tokenizer(path: str) -> WordTokenizer:
    """One per Python worker, so that later tasks find the words of earlier ones."""
    return WordTokenizer(path)


def token_pieces(documents: DataFrame, vocabulary: str, capacity: int, end_id: int, id_col: str = "doc_id", text_col: str = "text", with_ids: bool = False) -> DataFrame:
    """Each document's token ids and ``end_id``, cut into pieces of ``capacity``
    where they are longer: ``id_col, piece, start, length, ids_crc32`` and, if
    wanted, ``ids``. A null or empty text has only the end. ``vocabulary`` is a
    tokenizer file that every executor can read."""
    kind = documents.schema[id_col].dataType.simpleString()

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        tokenizer = _tokenizer(vocabulary)
        for b in blocks(batches, "text"):
            rows = []
            for i, ids in enumerate(tokenizer.encode(b.column("text"))):
                ids = np.append(ids, np.uint32(end_id)).astype("<u4")
                for k, lo in enumerate(range(0, len(ids), capacity)):
                    part = ids[lo : lo + capacity]
                    rows.append((i, k, lo, len(part), zlib.crc32(part.tobytes()), part))
            own, *numbers, parts = zip(*rows)
            columns = [b.column("id").take(pa.array(own)), *(pa.array(c, pa.int64()) for c in numbers)]
            columns[1] = columns[1].cast(pa.int32())
            if with_ids:
                columns.append(pa.array([p.astype(np.int32) for p in parts], pa.list_(pa.int32())))
            yield pa.record_batch(columns, [id_col, "piece", "start", "length", "ids_crc32", "ids"][: len(columns)])

    rows = documents.select(F.col(id_col).alias("id"), F.col(text_col).cast("string").alias("text"))
    schema = f"`{id_col}` {kind}, piece int, start long, length long, ids_crc32 long" + ", ids array<int>" * with_ids
    return rows.mapInArrow(cut, schema)


def pack_documents(documents: DataFrame, vocabulary: str | None = None, capacity: int = 4096, end_id: int = 1, **options) -> DataFrame:
    """Every document's pieces with their places in sequences of ``capacity``
    tokens; see ``token_pieces`` and ``pack_pieces``. Without ``vocabulary`` the
    file word_bpe_49k.json in the folder named by TOKENIZER_DIR is used."""
    vocabulary = vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    return pack_pieces(token_pieces(documents, vocabulary, capacity, end_id, **options), capacity)


def document_sequences(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All documents in training sequences of 4096 tokens."""
    return pack_documents(spark.read.parquet(f"{tables_dir}/documents.parquet"))
