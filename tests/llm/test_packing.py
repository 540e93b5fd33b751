"""Packed sequences: nothing lost, nothing overlapping, little padding."""

import os
import random
import zlib
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from linestats.llm import packing
from linestats.llm.packing import configurations, pack_documents, pack_pieces, plan_sequences

VOCABULARY = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")


def check_places(rows, capacity):
    by = defaultdict(list)
    for r in rows:
        by[r.sequence_id].append((r.offset, r.length))
    for places in by.values():
        at = 0
        for offset, length in sorted(places):
            assert offset == at
            at += length
        assert at <= capacity
    return len(by)


@pytest.mark.parametrize("seed", range(4))
def test_plan_holds_every_piece_and_is_tight(seed):
    rng = random.Random(seed)
    histogram = defaultdict(int)
    for _ in range(rng.choice([1, 50, 20_000])):
        histogram[min(4096, int(rng.lognormvariate(6, 1.2)) + 1)] += rng.choice([1, 1, 1000])
    kinds = plan_sequences(dict(histogram), 4096)
    held = defaultdict(int)
    for often, pieces in kinds:
        assert often > 0 and sum(pieces) <= 4096
        for p in pieces:
            held[p] += often
    assert held == histogram
    least = sum(n * c for n, c in histogram.items()) / 4096
    assert sum(often for often, _ in kinds) <= 1.02 * least + 2


def test_program_plans_short_pieces_too(monkeypatch):
    planned = []

    def seen(lengths, counts, capacity):
        planned.append(counts.sum())
        return configurations(lengths, counts, capacity)

    monkeypatch.setattr(packing, "configurations", seen)
    rng = random.Random(9)
    histogram = {n: rng.randint(1, 900) for n in range(3, 400)}
    kinds = plan_sequences(histogram, 4096)
    assert planned == [sum(histogram.values())]
    assert sum(often for often, _ in kinds) <= 1.01 * sum(n * c for n, c in histogram.items()) / 4096 + 1


def test_documents_keep_their_tokens(spark):
    rng = random.Random(2)
    texts = [None, "", " ", "Hello, World's 12 <|endoftext|> end", "<|ENDOFTEXT|> É é ΑΣ x　y", "naïve 东京 " * 3000]
    texts += [" ".join(rng.choice(["ab", "Cd,", "e-f", "ghij", "…"]) for _ in range(rng.randint(1, 900))) for _ in range(60)] * 2
    rows = [(i, t, 0) for i, t in enumerate(texts)]
    df = spark.createDataFrame(rows, "doc_id long, text string, piece int")
    got = pack_documents(df, VOCABULARY, with_ids=True).collect()
    tokenizer = Tokenizer.from_file(VOCABULARY)
    ids = defaultdict(list)
    for r in sorted(got, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(ids[r.doc_id]) and r.length == len(r["ids"])
        assert r.ids_crc32 == zlib.crc32(np.array(r["ids"], "<u4").tobytes())
        ids[r.doc_id] += r["ids"]
    assert dict(ids) == {i: tokenizer.encode(t or "", add_special_tokens=False).ids + [1] for i, t, _ in rows}
    assert check_places(got, 4096) <= 1.1 * sum(map(len, ids.values())) / 4096 + 2


def test_equal_rows_and_empty_table(spark):
    df = spark.createDataFrame([(5, 1)] * 40 + [(3, None)] * 9, "length int, offset int")
    got = pack_pieces(df, 10).collect()
    assert len(got) == 49 and check_places(got, 10) == 23
    assert pack_pieces(df.limit(0), 10).count() == 0
