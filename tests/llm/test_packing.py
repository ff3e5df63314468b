"""Packed sequences against the tokenizer itself, and against the least possible number.  All texts are made up for the tests."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pytest
from tokenizers import Tokenizer

from dockyard.llm import packing
from dockyard.llm.grouping_genetics import crossed, evolved, first_solutions, least

VOCABULARY = os.path.join(os.environ.get("TOKENIZER_DIR", ""), "word_bpe_49k.json")
DOCS = "doc_id long, text string, key long, length long, piece int"


def _check(rows, texts: list[tuple], capacity: int) -> int:
    """Every piece is right and every sequence gapless; how many sequences."""
    tokenizer, pieces = Tokenizer.from_file(VOCABULARY), []
    for i, text in texts:
        ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 1]
        pieces += [(i, k, k * capacity, tuple(ids[k * capacity:(k + 1) * capacity])) for k in range(-(-len(ids) // capacity))]
    order = lambda x: (x[0] is None, x)
    got = [(r["doc_id"], r["piece"], r["start"], tuple(np.frombuffer(r["tokens"], "<u4").tolist())) for r in rows]
    assert sorted(got, key=order) == sorted(pieces, key=order)
    lying = defaultdict(list)
    for r in rows:
        assert r["length"] * 4 == len(r["tokens"])
        lying[r["sequence_id"]].append((r["offset"], r["length"]))
    for own in lying.values():
        end = 0
        for offset, length in sorted(own):
            assert offset == end
            end += length
        assert end <= capacity
    return len(lying)


@pytest.mark.parametrize("capacity,block", [(64, 4000), (64, 150), (1, 10)])
def test_pieces_and_places(spark, capacity, block, monkeypatch):
    monkeypatch.setattr(packing, "BLOCK_PIECES", block)
    monkeypatch.setattr(packing, "BLOCK_SEQUENCES", 8)
    rng = random.Random(2)
    texts = [(i, " ".join(rng.choice(["word", "Straße,", "x", "don't!", "3.14", "été.", "È;"]) for _ in range(rng.randint(0, 40)))) for i in range(900 if capacity > 1 else 20)]
    texts += [(1000, None), (1001, ""), (1002, "a<|endoftext|>b <|ENDOFTEXT|>, a,́ it'S. \x1c,;'re"), (None, "lost"), (None, None), texts[3], (1003, "long " * 700)]
    docs = spark.createDataFrame([(i, t, 7, None, 7) for i, t in texts], DOCS).repartition(3)
    rows = packing.packed_sequences(docs, VOCABULARY, capacity).collect()
    fewest = -(-sum(r["length"] for r in rows) // capacity)
    assert _check(rows, texts, capacity) <= fewest * 1.01 + 1
    assert packing.packed_sequences(docs.limit(0), VOCABULARY, capacity).count() == 0


def test_evolution_betters_the_first_solutions():
    rng = np.random.default_rng(5)
    # triples that fill a sequence exactly: hard for a single pass
    a, b = rng.integers(250, 380, 120), rng.integers(250, 380, 120)
    lengths = rng.permutation(np.concatenate([a, b, 1000 - a - b]))
    first = first_solutions(lengths, 1000, rng)
    best = evolved(lengths, 1000, first, rng, 400)[0]
    assert least(lengths, 1000) == 120
    assert best.max() < min(s.max() for s in first)
    child = crossed(first[0], first[1], lengths, 1000, rng)
    assert np.bincount(child, lengths).max() <= 1000 and np.bincount(child).min() > 0
