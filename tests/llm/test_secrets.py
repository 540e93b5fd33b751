"""Secret spans against the patterns applied to text; all credentials here are
made up for the test."""

import random
import re
import time

import numpy as np
import pyarrow as pa

from linestats.llm.secrets import BEFORE, SEEN, find_secrets, learn, long_strings, mask_secrets, scores

PATTERNS = {
    "assign": r"""(?i)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": r"AKIA[A-Z0-9]+",
    "hex": r"[0-9a-f]+",
}


def expected(text):
    out = []
    for i, (kind, p) in enumerate(PATTERNS.items()):
        for m in re.finditer(p, text or "", re.ASCII):
            if len(m[2] if kind == "assign" else m[0]) >= (8, 16, 32)[i]:
                out.append((m.start(), i, kind, m.end()))
    return [(k, b, e) for b, _, k, e in sorted(out)]


def made(n):
    rng = random.Random(4)
    key = lambda k, chars: "".join(rng.choice(chars) for _ in range(k))
    for i in range(n):
        words = ["".join(rng.choice("aeiouslntrß") for _ in range(rng.randint(1, 22))) for _ in range(60)]
        if i % 20 == 4:  # a key in a form that no pattern has
            words.insert(rng.randrange(60), key(30, "abcdefXYZ0123456789"))
            yield i, " ".join(words)
            continue
        secret = [f'token = "{key(40, "0123456789abcdef")}"', f"Password={key(18, 'abcXYZ0123456789')}", f"AKIA{key(16, 'ABCDEFGHIJ234567')}", "plain"][i % 4]
        words.insert(rng.randrange(60), secret)
        yield i, " ".join(words)


def test_pattern_spans_and_unseen_keys(spark):
    odd = [None, "", "password: token: abcdefghij", "paſsword=abcdefgh12", "é" * 50 + "secret='short'", "a" * 32, "f" * 31, "AKIA" * 5, "x" * 100_000]
    rows = list(made(400)) + [(None, t) for t in odd] + [(3, "api_key=" + "0a" * 20)] * 2
    got = find_secrets(spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, spans int")).collect()
    base = sorted(((r.doc_id or 0, r.text or "", [tuple(s) for s in r.spans if s.kind != "model"]) for r in got), key=str)
    assert base == sorted(((i or 0, t or "", expected(t)) for i, t in rows), key=str)
    missed = [r for r in got if r.doc_id is not None and r.doc_id % 20 == 4 and not r.spans]
    wrong = [r for r in got if r.doc_id is not None and r.doc_id % 4 == 3 and r.doc_id != 3 and r.spans]
    assert len(missed) <= 10 and len(wrong) <= 2  # of 20 keys in an unknown form and 100 plain texts


def test_mask(spark):
    df = spark.createDataFrame([("ä password=abcdefgh1 z",), ("clean",), (None,)], "text string")
    got = mask_secrets(find_secrets(df)).collect()
    assert [r.text for r in got] == ["ä [secret] z", "clean", None]
    assert find_secrets(df.limit(0)).count() == 0


def test_many_findings_in_one_text_take_linear_time():
    """Keys are made up."""
    rng, start = random.Random(2), time.monotonic()
    text = " ".join(f"{rng.getrandbits(160):040x}" for _ in range(50_000))
    spans = [(41 * i, 2, 41 * i + 40) for i in range(0, 50_000, 2)]
    found = long_strings(pa.array(["short", text]), [[], spans])
    assert found.known.tolist() == [True, False] * 25_000 and time.monotonic() - start < 20


def test_network_learns_from_every_string(spark):
    """The strings are made up: secrets have digits, the others don't."""
    rng = random.Random(6)
    rows = [(i % 5 == 0, "".join(rng.choice("0123456789" if i % 5 == 0 else "abcdefghij") for _ in range(BEFORE + SEEN)).encode()) for i in range(600)]
    net = lambda rows: learn(spark.createDataFrame(rows, "secret boolean, seen binary"), 50, together=100)
    whole = net(rows)
    score = scores(whole, np.array([list(seen) for _, seen in rows], np.uint8))
    assert ((score > 0.5) == [secret for secret, _ in rows]).all()
    for i in (0, 1, 599):
        assert not np.array_equal(net(rows[:i] + rows[i + 1 :]).filters, whole.filters)
