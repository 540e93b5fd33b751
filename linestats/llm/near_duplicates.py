"""Near duplicates by word shingles, found with MinHash bands and odd sketches.

The MinHash samples of a document serve twice. In groups of four they are band
keys, under which similar documents meet. Folded into a bitmap in which each
sample flips one bit (an odd sketch), they tell how similar two documents are:
the more bits differ, the fewer samples agree. A second bitmap, with one flip for each shingle of the set, never
differs in more bits than the sets differ in shingles, so it rules out pairs
with certainty. What passes is confirmed on the full sets.

Documents with equal shingle sets are one node from the start. Nodes of a band
bucket are first linked to one node drawn for the bucket, never all with all.
Nodes that share a bucket but are still in different components after that are
looked up one by one, if another component has one of their rarest shingles: two
similar sets have at least one of these in common. So a template that many
otherwise different texts contain doesn't bring them together.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from linestats.llm.membership import possible_members
from linestats.llm.words import SPACED, blocks, find_words, mix, shingles
from linestats.operators.graph import connected_components
from linestats.sources.scratch import ensure_checkpoint_dir, written

#: 32 bands of 4 samples miss a pair of similarity 0.75 once in 190,000.
BANDS, ROWS = 32, 4
SAMPLES = BANDS * ROWS
SKETCH_BITS = 1024
#: Bitmaps take 50 KB a set while they are made, so this many sets are signed at a time.
SIGNED_AT_ONCE = 512
#: Shingles are counted in this many cells, to tell common from rare ones.
CELLS, CELL_SLICES = 1 << 18, 16
_ODD = mix(np.arange(1, SAMPLES + 1, dtype=np.uint64)).astype(np.uint32) | np.uint32(1)
_FLIP = mix(np.arange(SAMPLES + 1, 2 * SAMPLES + 1, dtype=np.uint64)).astype(np.uint32)


def shingle_sets(texts: pa.Array, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Distinct shingle hashes of all texts, each text's sorted, and where each
    text's begin (with one more entry for the end)."""
    words = find_words(texts, SPACED)
    hashes, first = shingles(words, size)
    at = np.searchsorted(first, words.bounds)
    sets = [np.unique(hashes[a:b]) for a, b in zip(at[:-1], at[1:])]
    return np.concatenate([*sets, np.zeros(0, np.uint64)]), np.append(0, np.cumsum([len(s) for s in sets])).astype(np.int64)


def signatures(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Band keys of non-empty sets, and the bitmaps of their samples and shingles."""
    cuts = [*range(0, len(at) - 1, SIGNED_AT_ONCE), len(at) - 1]
    parts = [_signatures(values[at[a] : at[b]], at[a : b + 1] - at[a]) for a, b in zip(cuts[:-1], cuts[1:])]
    return np.concatenate([keys for keys, _ in parts]), np.concatenate([maps for _, maps in parts])


def _signatures(values: np.ndarray, at: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    low = np.empty((len(at) - 1, SAMPLES), np.uint32)
    small = (values >> np.uint64(32)).astype(np.uint32)
    for i in range(SAMPLES):
        low[:, i] = np.minimum.reduceat((small ^ _FLIP[i]) * _ODD[i], at[:-1])
    wide = low.astype(np.uint64)
    keys = np.arange(BANDS, dtype=np.uint64)[None, :]
    for j in range(ROWS):
        keys = mix(keys * np.uint64(0x9E3779B97F4A7C15) + wide[:, j::ROWS])
    flipped = mix(wide + (np.arange(SAMPLES, dtype=np.uint64) << np.uint64(32))) % np.uint64(SKETCH_BITS)
    cells = (np.arange(len(low))[:, None] * SKETCH_BITS + flipped.astype(np.int64)).ravel()
    whole = np.repeat(np.arange(len(low)) * SKETCH_BITS, np.diff(at)) + (values % np.uint64(SKETCH_BITS)).astype(np.int64)
    maps = [np.bincount(c, minlength=len(low) * SKETCH_BITS).reshape(len(low), SKETCH_BITS) & 1 for c in (cells, whole)]
    return keys.view(np.int64), np.packbits(np.hstack(maps).astype(np.uint8), axis=1).view(np.int64)


def differing_bits(percent: int) -> int:
    """Bits in which sketches of sets at the wanted similarity may differ, with
    a margin of six standard deviations for the samples and three for the bitmap."""
    s = percent / 100
    flips = 2 * (SAMPLES * (1 - s) + 6 * math.sqrt(SAMPLES * s * (1 - s)))
    expected = SKETCH_BITS / 2 * (1 - (1 - 2 / SKETCH_BITS) ** flips)
    return math.ceil(expected + 3 * math.sqrt(flips**2 / 2 / SKETCH_BITS))


def _distance(a: str, b: str, start: int = 0) -> Column:
    out = F.lit(0)
    for i in range(start, start + SKETCH_BITS // 64):
        out = out + F.bit_count(F.col(a)[i].bitwiseXOR(F.col(b)[i]))
    return out


def _may_be_similar(percent: int) -> Column:
    """For rows with the bitmaps and sizes of two nodes: whether neither rules
    the pair out. Similar sets of ``n`` and ``m`` shingles differ in at most
    ``(n + m) * (100 - percent) / (100 + percent)`` of them."""
    whole = _distance("sketch", "other", SKETCH_BITS // 64)
    most = (F.col("n") + F.col("m")) * (100 - percent) / (100 + percent)
    return (whole <= most) & (_distance("sketch", "other") <= differing_bits(percent))


def _confirmed(pairs: DataFrame, texts: DataFrame, size: int, percent: int, hub_rows: int = 1024) -> DataFrame:
    """Those ``pairs`` (hub, node) whose full sets are similar enough.

    A hub's text is followed by those of its partners in one sorted partition,
    so a task holds one hub's set at a time. Hubs with many partners are dealt
    over several groups.
    """
    degree = pairs.groupBy("hub").agg(F.ceil(F.count("*") / hub_rows).alias("parts"))
    dealt = pairs.join(degree, "hub").select("hub", "node", F.pmod(F.xxhash64("node"), "parts").alias("part"))
    hubs = dealt.select("hub", "part").distinct().select("hub", "part", F.col("hub").alias("node"), F.lit(0).alias("role"))
    rows = written(hubs.union(dealt.select("hub", "part", "node", F.lit(1).alias("role"))), "compared")
    rows = rows.join(possible_members(texts, "node", rows), "node")
    rows = rows.repartition("hub", "part").sortWithinPartitions("hub", "part", "role")

    def similar(one: np.ndarray, other: np.ndarray) -> bool:
        both = len(np.intersect1d(one, other, assume_unique=True))
        return 100 * both >= percent * (len(one) + len(other) - both)

    def compared(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        group, hub_sets = None, []
        for b in blocks(batches, "text"):
            values, at = shingle_sets(b.column("text"), size)
            found = []
            for i, (hub, part, role) in enumerate(zip(*(b.column(c).to_pylist() for c in ("hub", "part", "role")))):
                own = values[at[i] : at[i + 1]]
                if role == 0:
                    hub_sets = [*hub_sets, own] if group == (hub, part) else [own]
                    group = (hub, part)
                elif group == (hub, part) and any(similar(s, own) for s in hub_sets):
                    found.append(i)
            if found:
                yield pa.record_batch([b.column("hub").take(pa.array(found)), b.column("node").take(pa.array(found))], ["hub", "node"])

    return rows.mapInArrow(compared, "hub long, node long")


def _cell(values: np.ndarray) -> np.ndarray:
    return (values >> np.uint64(64 - CELLS.bit_length() + 1)).astype(np.int64)


def _rarest(texts: DataFrame, size: int, percent: int) -> DataFrame:
    """``node, shingle``: as many of each node's rarest shingles as it takes for two
    similar sets to share one. Any order would do that if it is the same for all sets;
    by rarity, few sets meet. Counts are those of cells, and ties go by hash."""

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(CELLS, np.int64)
        for b in blocks(batches, "text"):
            total += np.bincount(_cell(shingle_sets(b.column("text"), size)[0]), minlength=CELLS)
        if total.any():
            parts = [part.tobytes() for part in np.split(total, CELL_SLICES)]
            yield pa.record_batch([pa.array(range(CELL_SLICES), pa.int32()), pa.array(parts)], ["slice", "counts"])

    def summed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for b in batches:
            for i, counts in zip(b.column("slice").to_pylist(), b.column("counts").to_pylist()):
                total[i] = total.get(i, 0) + np.frombuffer(counts, np.int64)
        if total:
            yield pa.record_batch([pa.array(list(total), pa.int32()), pa.array([t.tobytes() for t in total.values()])], ["slice", "counts"])

    schema = "slice int, counts binary"
    slices = texts.mapInArrow(counted, schema).repartition(CELL_SLICES, "slice").mapInArrow(summed, schema).toArrow().to_pylist()
    common = np.zeros(CELLS, np.int64)
    for row in slices:
        common[row["slice"] * (CELLS // CELL_SLICES) :][: CELLS // CELL_SLICES] = np.frombuffer(row["counts"], np.int64)
    shared = texts.sparkSession.sparkContext.broadcast(common)

    def picked(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            values, at = shingle_sets(b.column("text"), size)
            doc = np.repeat(np.arange(len(at) - 1), np.diff(at))
            order = np.lexsort((values, shared.value[_cell(values)], doc))
            n = np.diff(at)
            first = np.arange(len(values)) - at[doc] < (n * (100 - percent) // 100 + 1)[doc]
            yield pa.record_batch([b.column("node").take(pa.array(doc[first])), pa.array(values[order][first].view(np.int64))], ["node", "shingle"])

    return texts.mapInArrow(picked, "node long, shingle long")


def near_duplicates(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5, percent: int = 75) -> DataFrame:
    """The group of every document: ``doc_id, n_shingles, component_id, kept``.

    Two documents are linked if their sets of ``size``-word shingles share at
    least ``percent`` hundredths of their union; words are separated by white
    space, and ASCII capitals count as small letters. ``component_id`` is the
    smallest id that can be reached over links, and ``kept`` marks the document
    bearing it. A text of fewer words is one shingle; a null or empty text has
    none and is linked with nothing. ``id_col`` holds whole numbers. Rows that
    share an id are one document, linked if any of their texts is; rows without
    an id are each alone, with a null ``component_id``, and kept.
    """
    ensure_checkpoint_dir(documents.sparkSession)
    docs = documents.select(F.col(id_col).cast("long").alias("node"), F.col(text_col).cast("string").alias("text"))

    def signed(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for b in blocks(batches, "text"):
            values, at = shingle_sets(b.column("text"), size)
            n = np.diff(at)
            full = np.flatnonzero(n)
            keys, sketch, same = (np.zeros((len(n), k), np.int64) for k in (BANDS, SKETCH_BITS // 32, 2))
            if len(full):
                starts = at[:-1][full]
                keys[full], sketch[full] = signatures(values, np.append(starts, at[-1]))
                for j in range(2):
                    same[full, j] = np.add.reduceat(mix(values + np.uint64(j)), starts).view(np.int64)
            listed = lambda x: pa.ListArray.from_arrays(np.arange(0, x.size + 1, x.shape[1], dtype=np.int32), x.ravel())
            yield pa.record_batch(
                [b.column("node"), pa.array(n), pa.array(same[:, 0].copy()), pa.array(same[:, 1].copy()), listed(keys), listed(sketch)],
                ["node", "n_shingles", "same", "same2", "keys", "sketch"],
            )

    signs = docs.mapInArrow(signed, "node long, n_shingles long, same long, same2 long, keys array<long>, sketch array<long>").checkpoint()
    filled = signs.filter("n_shingles > 0 AND node IS NOT NULL")
    first = filled.groupBy("same", "same2").agg(F.min("node").alias("first"))
    copies = filled.select("node", "same", "same2").join(first, ["same", "same2"]).select("node", "first").distinct()
    unique = filled.join(first.select(F.col("first").alias("node"), "same", "same2"), ["node", "same", "same2"]).dropDuplicates(["node"])

    # Buckets of at least two nodes, with one node drawn anew for each.
    banded = unique.select("node", F.explode("keys").alias("key"))
    drawn = banded.groupBy("key").agg(F.count("*").alias("n"), F.min(F.struct(F.xxhash64("key", "node"), "node"))["node"].alias("hub"))
    met = banded.join(drawn.filter("n > 1").select("key", "hub"), "key").checkpoint()

    sketches = unique.select("node", "sketch", F.col("n_shingles").alias("n"))
    hubs = sketches.select(F.col("node").alias("hub"), F.col("sketch").alias("other"), F.col("n").alias("m"))
    stars = met.filter("node != hub").select("hub", "node").distinct().join(sketches, "node").join(hubs, "hub")
    stars = stars.filter(_may_be_similar(percent)).withColumn("apart", _distance("sketch", "other"))
    nearest = stars.groupBy("node").agg(F.slice(F.array_sort(F.collect_list(F.struct("apart", "hub"))), 1, 3).alias("hubs"))
    nearest = nearest.select("node", F.explode("hubs.hub").alias("hub")).select("hub", "node").checkpoint()
    links = written(_confirmed(nearest, docs, size, percent), "links")
    groups = connected_components(links, "hub", "node").select("node", "component").checkpoint()

    # What the drawn nodes did not join: pairs of one bucket in different components.
    # Only nodes with a rare shingle that another component has as well can be in one.
    placed = met.join(groups, "node", "left").select("key", "node", F.coalesce("component", "node").alias("component"))
    parted = placed.groupBy("key").agg(F.min("component").alias("a"), F.max("component").alias("b")).filter("a != b").select("key")
    left = placed.join(parted, "key").checkpoint()
    nodes = written(left.select("node", "component").distinct(), "apart")
    rare = written(_rarest(possible_members(docs, "node", nodes), size, percent), "rare")
    spread = rare.join(nodes, "node").groupBy("shingle").agg(F.min("component").alias("a"), F.max("component").alias("b"))
    able = written(rare.join(spread.filter("a != b"), "shingle", "left_semi").select("node").distinct(), "able")
    left = left.join(able, "node", "left_semi")
    crowd = left.groupBy("key", "component").agg(F.count("*").alias("size"))
    main = crowd.groupBy("key").agg(F.max(F.struct("size", "component"))["component"].alias("main"))
    rest = left.join(main, "key").filter("component != main").drop("main").join(sketches, "node")
    a = rest.select("key", F.col("node").alias("hub"), F.col("component").alias("c"), F.col("sketch").alias("other"), F.col("n").alias("m"))
    b = left.join(main, "key").withColumn("in_main", F.col("component") == F.col("main")).drop("main").join(sketches, "node")
    across = (F.col("component") != F.col("c")) & (F.col("in_main") | (F.col("hub") < F.col("node"))) & _may_be_similar(percent)
    more = a.join(b, "key").filter(across).select("hub", "node").distinct()
    more = written(_confirmed(more.checkpoint(), docs, size, percent), "bridges")

    ends = [groups.select(F.col("node").alias(c), F.col("component").alias(f"{c}_group")) for c in ("hub", "node")]
    bridges = more.join(ends[0], "hub", "left").join(ends[1], "node", "left")
    bridges = bridges.select(F.coalesce("hub_group", "hub").alias("a"), F.coalesce("node_group", "node").alias("b"))
    merged = connected_components(bridges, "a", "b").select(F.col("node").alias("component"), F.col("component").alias("top"))
    named = copies.join(groups.withColumnRenamed("node", "first"), "first", "left").select("node", F.coalesce("component", "first").alias("component"))
    named = named.join(merged, "component", "left").select("node", F.coalesce("top", "component").alias("group"))
    out = signs.select("node", "n_shingles").join(named, "node", "left")
    group = F.coalesce("group", "node")
    return out.select(F.col("node").alias(id_col), "n_shingles", group.alias("component_id"), F.coalesce(group == F.col("node"), F.lit(True)).alias("kept"))


def document_groups(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of all documents."""
    return near_duplicates(spark.read.parquet(f"{tables_dir}/documents.parquet"))
