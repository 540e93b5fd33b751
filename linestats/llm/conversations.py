"""Repair of damaged conversations by the cheapest edits.

A good conversation is an optional system turn and then pairs of a user's and an
assistant's turn. Turns can be kept, given another role or deleted, and empty ones
inserted. For every turn, a matrix says what it costs to get from each place in that
order to each other one, and by which edits. Matrices of neighbouring turns multiply to
that of the stretch, where costs add up, edits join and the cheapest way wins.

What matters of a turn is its role and its fault, so conversations become short strings
over nine signs. A task finds pairs of signs that many strings share and replaces them by
rules (Re-Pair), multiplies one matrix for each rule from the bottom up, and uses it
wherever the pair occurs. Edits are kept as ropes, pairs of shorter ones, so that joining
them copies nothing.

Long conversations are cut into pieces of ``PIECE`` turn numbers, which are handled apart
and brought together as matrices.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from itertools import groupby

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from linestats.sources.scratch import ensure_checkpoint_dir

PIECE = 4096
WHITE = " \t\n\v\f\r"
KEEP, REROLE, DELETE, INSERT, TRUNCATED = 0, 1, 2, 5, 5

#: Places in a repaired conversation: at its start, or after a turn of that initial.
START, SYSTEM, USER, ASSISTANT = range(4)
_NEXT = {START: USER, SYSTEM: USER, USER: ASSISTANT, ASSISTANT: USER}
_ROLE = {USER: "user", ASSISTANT: "assistant"}

Rope = str | tuple
Matrix = list[list[tuple[int, Rope] | None]]


def rope_text(rope: Rope) -> str:
    out, stack = [], [rope]
    while stack:
        part = stack.pop()
        if isinstance(part, tuple):
            stack += [part[1], part[0]]
        else:
            out.append(part)
    return "".join(out)


def comes_first(a: Rope, b: Rope) -> bool:
    """Whether ``a`` sorts before ``b``. Parts that both share are passed over unread."""
    left, right = [a], [b]
    while left and right:
        x, y = left.pop(), right.pop()
        if x is y:
            continue
        if isinstance(x, tuple) or isinstance(y, tuple):
            left += [x[1], x[0]] if isinstance(x, tuple) else [x]
            right += [y[1], y[0]] if isinstance(y, tuple) else [y]
            continue
        n = min(len(x), len(y))
        if x[:n] != y[:n]:
            return x < y
        left += [x[n:]] if len(x) > n else []
        right += [y[n:]] if len(y) > n else []
    return bool(right)


def better(a: tuple[int, Rope] | None, b: tuple[int, Rope] | None) -> tuple[int, Rope] | None:
    """The cheaper of two ways; of equally cheap ones, the one whose edits sort first."""
    if a is None or b is None:
        return a or b
    return a if a[0] < b[0] or a[0] == b[0] and comes_first(a[1], b[1]) else b


def times(a: Matrix, b: Matrix) -> Matrix:
    """All best ways through one stretch and then the next."""
    out: Matrix = [[None] * 4 for _ in range(4)]
    for i in range(4):
        for k in range(4):
            if a[i][k]:
                cost, edits = a[i][k]
                for j in range(4):
                    if b[k][j]:
                        more, later = b[k][j]
                        joined = (edits, later) if edits and later else edits or later
                        out[i][j] = better(out[i][j], (cost + more, joined))
    return out


NOTHING: Matrix = [[(0, "") if i == j else None for j in range(4)] for i in range(4)]
#: No, one or two inserted turns; more only lead back.
INSERTS: Matrix = [list(row) for row in NOTHING]
for _i, _j in _NEXT.items():
    INSERTS[_i][_j] = (INSERT, "I")
    INSERTS[_i][_NEXT[_j]] = better(INSERTS[_i][_NEXT[_j]], (2 * INSERT, "II"))


def turn_matrix(sign: str) -> Matrix:
    """Ways past one turn: inserts before it, then its own edit. The sign is ``x``
    for a turn that must go, else the role's initial (``o`` for all others), as a
    capital if the text is cut off."""
    step: Matrix = [[None] * 4 for _ in range(4)]
    extra = TRUNCATED if sign.isupper() else 0
    for i, j in _NEXT.items():
        step[i][i] = (DELETE, "D")
        if sign != "x":
            kept = sign.lower() == _ROLE[j][0]
            step[i][j] = (KEEP + extra, "K") if kept else (REROLE + extra, "R")
    if sign in "sS":
        step[START][SYSTEM] = (KEEP + extra, "K")
    return times(INSERTS, step)


TURNS = {sign: turn_matrix(sign) for sign in "xsuaoSUAO"}


def transfer_matrices(strings: list[str]) -> list[Matrix]:
    """The matrix of every string. The most frequent pair of neighbouring symbols
    becomes a rule with a matrix of its own, until no pair is left twice."""
    signs = list(TURNS)
    matrices = [TURNS[s] for s in signs]
    code = np.full(128, -1)
    code[[ord(s) for s in signs]] = range(len(signs))
    # Strings follow each other, with a -1 after each.
    line = code[np.frombuffer("\0".join([*strings, ""]).encode(), np.uint8)]
    while len(line) > 1:
        pairs = (line[:-1] << 32) | line[1:]
        pairs[(line[:-1] < 0) | (line[1:] < 0)] = -1
        found, n = np.unique(pairs, return_counts=True)
        n[found < 0] = 0
        top = int(n.argmax())
        if n[top] < 2:
            break
        at = np.flatnonzero(pairs == found[top])
        a, b = int(found[top] >> 32), int(found[top] & 0xFFFFFFFF)
        if a == b:  # of overlapping pairs, take every other one
            run = np.append(True, np.diff(at) > 1)
            first = np.maximum.accumulate(np.where(run, np.arange(len(at)), 0))
            at = at[(np.arange(len(at)) - first) % 2 == 0]
        line[at] = len(matrices)
        line = np.delete(line, at + 1)
        matrices.append(times(matrices[a], matrices[b]))
    out, current = [], NOTHING
    for symbol in line.tolist():
        if symbol < 0:
            out.append(current)
            current = NOTHING
        else:
            current = matrices[symbol] if current is NOTHING else times(current, matrices[symbol])
    return out


def _product(matrices: list[Matrix]) -> Matrix:
    """Multiplied in pairs, so that ropes stay shallow."""
    while len(matrices) > 1:
        matrices = [times(*matrices[i : i + 2]) if i + 1 < len(matrices) else matrices[i] for i in range(0, len(matrices), 2)]
    return matrices[0]


def _illegal(initials: str) -> int:
    return max(0, len(initials) - 1) - sum(initials.count(pair) for pair in ("su", "ua", "au"))


def _turns(turns: DataFrame, conv_col: str, turn_col: str, role_col: str, text_col: str) -> DataFrame:
    """Turns under plain names, with the piece and the order in it."""
    text, turn = F.coalesce(F.col(text_col).cast("string"), F.lit("")), F.col(turn_col).cast("long")
    return turns.filter(F.col(conv_col).isNotNull()).select(
        F.col(conv_col).cast("string").alias("conv"),
        F.coalesce(F.floor(turn / PIECE), F.lit(-(1 << 60))).alias("piece"),
        turn.alias("turn"),
        F.coalesce(F.col(role_col).cast("string"), F.lit("")).alias("role"),
        F.unhex(F.md5(text)).alias("digest"),
        text.alias("text"),
    )


def _pieces(turns: DataFrame) -> DataFrame:
    """Counts and transfer matrix of every piece."""
    body = F.rtrim("text", F.lit(WHITE))
    fault = F.when(body == "", "blank").when(~F.right(body, F.lit(1)).isin(".", "!", "?"), "truncated").otherwise("")
    same = ["conv", "role", "digest"]
    rows = turns.withColumn("fault", fault).groupBy("conv", "piece", "turn", "role", "digest", "fault").agg(F.count("*").alias("copies"))
    first = rows.groupBy(*same).agg(F.min(F.struct("turn")).alias("first"), F.count("*").alias("n")).filter("n > 1").drop("n")
    later = F.coalesce(F.struct("turn") > F.col("first"), F.lit(False)).alias("later")
    rows = rows.join(first, same, "left").select("conv", "piece", "turn", "role", "digest", "fault", "copies", later)
    rows = rows.repartition("conv", "piece").sortWithinPartitions("conv", "piece", "turn", "role", "digest")
    counts = ("low", "high", "n_turns", "blank", "duplicate", "truncated")

    def evaluated(pieces: list[dict]) -> pa.RecordBatch:
        distinct = list({p["signs"] for p in pieces})
        flat = {s: [w for row in m for w in row] for s, m in zip(distinct, transfer_matrices(distinct))}
        ways = {s: ([w[0] if w else None for w in m], [rope_text(w[1]) if w else None for w in m]) for s, m in flat.items()}
        for p in pieces:
            p["costs"], p["edits"] = ways[p["signs"]]
        return pa.RecordBatch.from_pylist(pieces, schema)

    def strings(batches: Iterator[pa.RecordBatch]) -> Iterator[dict]:
        key, signs, initials, at, tally = None, [], [], None, {}
        for b in batches:
            columns = (b.column(c).to_pylist() for c in ("conv", "piece", "turn", "role", "fault", "copies", "later"))
            for c, piece, turn, role, fault, copies, later in zip(*columns):
                if key != (c, piece):
                    if key:
                        yield dict(zip(("conv", "piece"), key)) | {"signs": "".join(signs), "initials": "".join(initials)} | tally
                    key, signs, initials, at, tally = (c, piece), [], [], None, dict.fromkeys(counts, 0) | {"low": turn, "high": turn}
                tally["n_turns"] += turn is not None and turn != at
                tally["high"] = at = turn
                initial = role[:1] if role[:1] in ("s", "u", "a") else "o"
                initials.append(initial * copies)
                if fault == "blank":
                    tally["blank"] += copies
                    signs.append("x" * copies)
                else:
                    tally["duplicate"] += copies - (not later)
                    tally["truncated"] += fault == "truncated" and not later
                    signs.append(("x" if later else initial.upper() if fault else initial) + "x" * (copies - 1))
        if key:
            yield dict(zip(("conv", "piece"), key)) | {"signs": "".join(signs), "initials": "".join(initials)} | tally

    def transferred(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        waiting, size = [], 0
        for piece in strings(batches):
            waiting.append(piece)
            size += len(piece["signs"])
            if size > 1 << 17:
                yield evaluated(waiting)
                waiting, size = [], 0
        if waiting:
            yield evaluated(waiting)

    fields = [pa.field(c, pa.int64()) for c in counts]
    texts = [pa.field(c, pa.string()) for c in ("signs", "initials")]
    lists = [pa.field("costs", pa.list_(pa.int64())), pa.field("edits", pa.list_(pa.string()))]
    schema = pa.schema([pa.field("conv", pa.string()), pa.field("piece", pa.int64()), *texts, *fields, *lists])
    columns = ", ".join(f"{c} long" for c in counts)
    return rows.mapInArrow(transferred, f"conv string, piece long, signs string, initials string, {columns}, costs array<long>, edits array<string>")


def _plan(turns: DataFrame) -> DataFrame:
    """The cheapest edits of every piece, where they begin, and what was wrong with it."""
    pieces = _pieces(turns)

    def settled(pieces: list[dict]) -> list[dict]:
        ways = [list(zip(p["costs"], p["edits"])) for p in pieces]
        whole = _product([[[w if w[0] is not None else None for w in m[i : i + 4]] for i in (0, 4, 8, 12)] for m in ways])
        ends = times(whole, INSERTS)[START]
        cost, rope = better(ends[START], ends[ASSISTANT])
        edits, at, state, position = rope_text(rope), 0, START, 0
        out, before = [], ""
        for k, p in enumerate(pieces):
            begin, entered, first = at, state, position
            for sign in p["signs"]:
                while edits[at] == "I":
                    at, state, position = at + 1, _NEXT[state], position + 1
                if edits[at] != "D":
                    state = SYSTEM if edits[at] == "K" and sign in "sS" else _NEXT[state]
                    position += 1
                at += 1
            if k + 1 == len(pieces):
                at = len(edits)
            illegal = _illegal(before[-1:] + p["initials"])
            before = p["initials"]
            out.append(p | {"edits": edits[begin:at], "state": entered, "position": first, "cost": 0 if k else cost, "illegal": illegal})
        return out

    def planned(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (r for b in batches for r in b.to_pylist())
        waiting = []
        for _, group in groupby(rows, lambda r: r["conv"]):
            waiting += settled(list(group))
            if len(waiting) > 10_000:
                yield pa.RecordBatch.from_pylist(waiting, schema)
                waiting = []
        if waiting:
            yield pa.RecordBatch.from_pylist(waiting, schema)

    numbers = ("low", "high", "n_turns", "blank", "duplicate", "truncated", "illegal", "cost", "state", "position")
    schema = pa.schema([("conv", pa.string()), ("piece", pa.int64()), ("edits", pa.string()), *((c, pa.int64()) for c in numbers)])
    rows = pieces.repartition("conv").sortWithinPartitions("conv", "piece")
    return rows.mapInArrow(planned, f"conv string, piece long, edits string, " + ", ".join(f"{c} long" for c in numbers))


def _repaired(turns: DataFrame, plan: DataFrame) -> DataFrame:
    """Every piece's edits, followed by its turns, and applied to them in passing."""
    none = F.lit(None)
    heads = plan.select("conv", "piece", F.lit(0).alias("kind"), none.cast("long").alias("turn"), F.lit("").alias("role"), none.cast("binary").alias("digest"), F.col("edits").alias("text"), "state", "position")
    zero = F.lit(0).cast("long")
    rows = heads.union(turns.select("conv", "piece", F.lit(1), "turn", "role", "digest", "text", zero, zero))
    rows = rows.repartition("conv", "piece").sortWithinPartitions("conv", "piece", "kind", "turn", "role", "digest")

    def applied(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, edits, at, state, position, out = None, "", 0, START, 0, []

        def put(role: str, text: str) -> None:
            nonlocal at, position
            out.append((conv, position, role, text, edits[at]))
            at, position = at + 1, position + 1

        def put_inserts() -> None:
            nonlocal state
            while edits[at : at + 1] == "I":
                state = _NEXT[state]
                put(_ROLE[state], "")

        for b in batches:
            columns = (b.column(c).to_pylist() for c in ("conv", "kind", "role", "text", "state", "position"))
            for of, kind, role, text, *start in zip(*columns):
                # Inserts wait for the next turn, and those at the end for the next piece.
                put_inserts()
                if kind == 0:
                    conv, edits, at, (state, position) = of, text, 0, start
                elif edits[at] == "D":
                    at += 1
                elif edits[at] == "R":
                    state = _NEXT[state]
                    put(_ROLE[state], text)
                else:
                    state = SYSTEM if role[0] == "s" else _NEXT[state]
                    put(role, text)
            if out:
                yield pa.record_batch([pa.array(c) for c in zip(*out)], ["conv", "position", "role", "text", "edit"])
                out = []
        put_inserts()
        if out:
            yield pa.record_batch([pa.array(c) for c in zip(*out)], ["conv", "position", "role", "text", "edit"])

    return rows.mapInArrow(applied, "conv string, position long, role string, text string, edit string")


def repair_conversations(turns: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """The turns of all conversations after the cheapest repair: the id,
    ``position`` (from 0), ``role``, ``text`` and ``edit`` (``K``: kept, ``R``: given
    another role, ``I``: inserted).

    Turns are taken in the order of their numbers, those without one first, equal
    numbers by role. Repaired roles have the initials ``s?(ua)+``, or nothing is left.
    Blank turns and turns that repeat an earlier one of their conversation always go.
    Deleting costs 2, another role 1, an inserted turn 5, keeping a text that doesn't end
    with ``.``, ``!`` or ``?`` 5. Of equally cheap repairs, the one whose edits sort first
    is taken. A missing role or text counts as empty. Rows without a conversation id are
    left out, as are all other columns.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    id_type = turns.schema[conv_col].dataType
    return _repaired(rows, _plan(rows)).select(F.col("conv").cast(id_type).alias(conv_col), "position", "role", "text", "edit")


def _digests(repaired: DataFrame) -> DataFrame:
    """SHA-256 of each conversation's ``role:text`` lines, read in order."""

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        conv, digest = None, None
        for b in batches:
            done = []
            for of, role, text in zip(*(b.column(c).to_pylist() for c in ("conv", "role", "text"))):
                if of != conv:
                    done += [(conv, digest.hexdigest())] if digest else []
                    conv, digest = of, hashlib.sha256()
                else:
                    digest.update(b"\n")
                digest.update(f"{role}:{text}".encode())
            if done:
                yield pa.record_batch([pa.array(c) for c in zip(*done)], ["conv", "sha256"])
        if digest:
            yield pa.record_batch([pa.array([conv]), pa.array([digest.hexdigest()])], ["conv", "sha256"])

    return repaired.repartition("conv").sortWithinPartitions("conv", "position").mapInArrow(read, "conv string, sha256 string")


def report_repairs(turns: DataFrame, conversations: DataFrame, conv_col: str = "conv_id", turn_col: str = "turn", role_col: str = "role", text_col: str = "text") -> DataFrame:
    """What is wrong with each of ``conversations`` and what its repair takes: the id,
    ``gaps`` (missing turn numbers), ``blank``, ``duplicate``, ``truncated`` (turns by
    their first fault), ``illegal`` (neighbours whose roles can't follow each other),
    ``cost``, ``audit`` (the edits, with ``D`` for a deleted turn) and
    ``repaired_sha256`` (a digest of the repaired ``role:text`` lines).

    See ``repair_conversations`` for the rules. A conversation without turns has zeros,
    no edits and the digest of an empty text.
    """
    ensure_checkpoint_dir(turns.sparkSession)
    rows = _turns(turns, conv_col, turn_col, role_col, text_col)
    plan = _plan(rows).checkpoint()
    counts = ("blank", "duplicate", "truncated", "illegal", "cost")
    audit = F.array_join(F.transform(F.array_sort(F.collect_list(F.struct("piece", "edits"))), lambda p: p["edits"]), "").alias("audit")
    gaps = (F.max("high") - F.min("low") + 1 - F.sum("n_turns")).alias("gaps")
    found = plan.groupBy("conv").agg(gaps, *(F.sum(c).alias(c) for c in counts), audit).join(_digests(_repaired(rows, plan)), "conv", "left")
    ids = conversations.select(F.col(conv_col).cast("string").alias("conv")).filter("conv IS NOT NULL").distinct()
    numbers = [F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("gaps", *counts)]
    texts = [F.coalesce("audit", F.lit("")).alias("audit"), F.coalesce("sha256", F.sha2(F.lit(""), 256)).alias("repaired_sha256")]
    return ids.join(found, "conv", "left").select(F.col("conv").cast(turns.schema[conv_col].dataType).alias(conv_col), *numbers, *texts)
