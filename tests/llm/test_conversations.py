"""Conversation repair against a search over all edits. All turns are made up for the tests."""

import hashlib
import itertools
import random
import re

from linestats.llm import conversations
from linestats.llm.conversations import repair_conversations, report_repairs, rope_text, transfer_matrices

ROLES = ["user", "assistant", "system", "tool", " "]


def all_repairs(rows):
    """Cost, edits and result of every way to repair a few turns with up to two inserts in a row."""
    todo, seen = [(0, "", (), 0)], set()
    while todo:
        cost, edits, out, i = todo.pop()
        if cost > 2 * len(rows):
            continue
        if i == len(rows) and re.fullmatch("(s?(ua)+)?", "".join(r[:1] for r, _ in out)):
            yield cost, edits, out
        for role in ("user", "assistant"):
            todo.append((cost + 5, edits + "I", (*out, (role, "")), i))
        if i < len(rows):
            role, text, gone = rows[i]
            todo.append((cost + 2, edits + "D", out, i + 1))
            if not gone:
                extra = 0 if text.strip()[-1] in ".!?" else 5
                todo.append((cost + extra, edits + "K", (*out, (role, text)), i + 1))
                todo += [(cost + extra + 1, edits + "R", (*out, (r, text)), i + 1) for r in ("user", "assistant")]


def expected(turns):
    turns = sorted(turns, key=lambda t: (t[0] is not None, t[0] or 0, t[1]))
    seen, rows, faults = set(), [], [0, 0, 0]
    for _, role, text in turns:
        body = text.strip(" \t\n\v\f\r")
        fault = 0 if not body else 1 if (role, text) in seen else 2 if body[-1] not in ".!?" else None
        if fault is not None:
            faults[fault] += 1
        seen.add((role, text))
        rows.append((role, text, fault in (0, 1)))
    numbers = {t[0] for t in turns} - {None}
    gaps = max(numbers) - min(numbers) + 1 - len(numbers) if numbers else 0
    illegal = sum((a[1][:1] + b[1][:1]) not in ("su", "ua", "au") for a, b in itertools.pairwise(turns))
    cost, edits, out = min(all_repairs(rows))
    text = "\n".join(f"{r}:{t}" for r, t in out)
    return (gaps, *faults, illegal, cost, edits, hashlib.sha256(text.encode()).hexdigest())


def made_up(n=150):
    rng = random.Random(11)
    texts = ["Yes.", "No!", "Why?", "It just sto", "", " \t\n", "é", "Well. ", "a.b"]
    for conv in range(n):
        turns = []
        for k in range(rng.randint(1, 5)):
            turn = rng.choice([k, k, k * 5000, None]) if conv % 3 == 0 else k
            role = rng.choice(ROLES) if conv % 2 else ROLES[k % 2]
            turns.append((turn, role, f"{rng.choice(texts)}{rng.choice(['', '', k])}{rng.choice(['', '.'])}"))
            if rng.random() < 0.1:
                turns.append(turns[-1])
        # Texts of equal turn and role have no order of their own.
        keys = {}
        yield conv, [t for t in turns if keys.setdefault(t[:2], t[2]) == t[2]]


def test_report_equals_search_over_all_edits(spark):
    given = dict(made_up())
    rows = [(c, t, r, x, 1) for c, turns in given.items() for t, r, x in turns]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string, piece int").repartition(3)
    ids = spark.createDataFrame([(c,) for c in [*given, 999]], "conv_id long")
    got = {r.conv_id: tuple(r)[1:] for r in report_repairs(df, ids).collect()}
    empty = hashlib.sha256(b"").hexdigest()
    assert got == {c: expected(turns) for c, turns in given.items()} | {999: (0, 0, 0, 0, 0, 0, "", empty)}


def test_pieces_make_no_difference(spark, monkeypatch):
    rng = random.Random(2)
    rows = [(1, i, rng.choice(ROLES[:3]), f"turn {rng.randrange(90)}" + rng.choice([".", ""])) for i in range(120)]
    df = spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")
    whole = report_repairs(df, df).collect(), sorted(repair_conversations(df).collect())
    monkeypatch.setattr(conversations, "PIECE", 7)
    assert whole == (report_repairs(df, df).collect(), sorted(repair_conversations(df).collect()))


def test_rules_give_the_matrices_of_single_turns():
    rng = random.Random(4)
    strings = ["", "s", "uuuuuuu", "ua" * 40] + ["".join(rng.choice("xsuaoSUAO") for _ in range(rng.randint(1, 30))) for _ in range(60)]
    plain = lambda m: [[w and (w[0], rope_text(w[1])) for w in row] for row in m]
    for string, matrix in zip(strings, transfer_matrices(strings)):
        one = conversations.NOTHING
        for sign in string:
            one = conversations.times(one, conversations.TURNS[sign])
        assert plain(matrix) == plain(one)


def test_nulls_and_empty_table(spark):
    schema = "conv_id string, turn long, role string, text string"
    df = spark.createDataFrame([("a", None, None, None), ("a", 1, "user", "Hi."), ("a", 2, None, "Hello."), (None, 1, "user", "Hi.")], schema)
    assert [tuple(r) for r in repair_conversations(df).orderBy("position").collect()] == [("a", 0, "user", "Hi.", "K"), ("a", 1, "assistant", "Hello.", "R")]
    assert repair_conversations(df.limit(0)).count() == 0 and report_repairs(df.limit(0), df.limit(0)).count() == 0
