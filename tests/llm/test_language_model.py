"""The language model gives proper probabilities and learns from context.  All texts are made up for the tests."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from dockyard.llm.language_model import score_texts


def _phrases(rng: random.Random, n: int) -> str:
    """Pairs of words: the second nearly always follows from the first."""
    first = [rng.randrange(60) for _ in range(n)]
    return " ".join(f"first{a}x second{a if rng.random() < 0.95 else rng.randrange(60)}y" for a in first)


def test_short_texts_share_less_than_one_and_case_does_not_matter(spark):
    rng = random.Random(5)
    words = ["NASA", "nasa", "Nasa", "sea", "SEA", *(f"w{k}" for k in range(40))]
    train = [(i, " ".join(rng.choices(words, k=30)), False) for i in range(60)]
    known = sorted({w.lower() for _, text, _ in train for w in text.split()})
    rows = train + [(1000 + k, w, True) for k, w in enumerate(known)] + [(3000, "", True), (3001, None, True)]
    scores = {r["doc_id"]: r["score"] for r in score_texts(spark.createDataFrame(rows, "doc_id long, text string, held boolean"), F.col("held")).collect()}
    assert scores[3000] == scores[3001]
    # texts of no or one known word are a part of all texts
    assert 10 ** scores[3000] + sum(10 ** scores[1000 + k] for k in range(len(known))) < 1
    upper = spark.createDataFrame(train + [(1, "NASA sea", True), (2, "nasa SEA", True)], "doc_id long, text string, held boolean")
    a, b = (r["score"] for r in score_texts(upper, F.col("held")).where("held_out").collect())
    assert a == pytest.approx(b)


def test_next_states_are_normalised(spark):
    from dockyard.llm.log_bilinear import log_normalisers, start_vectors
    share = np.random.default_rng(1).dirichlet(np.ones(300))
    vectors = start_vectors(300) * 5
    log_z = log_normalisers(spark, vectors, share)
    chances = share * np.exp(vectors[:300].astype(float) @ vectors[300:].T - log_z[:, None])
    assert np.allclose(chances.sum(axis=1), 1, atol=1e-4)


def test_context_beats_word_frequencies_on_held_out_texts(spark):
    rng = random.Random(6)
    docs = spark.createDataFrame([(i, _phrases(rng, 60)) for i in range(500)], "doc_id long, text string")
    held = score_texts(docs, F.col("doc_id") % 5 == 0).where("held_out").agg(F.sum("score"), F.sum("base_score"), F.sum("n_tokens")).first()
    assert (held[0] - held[1]) / held[2] > 0.5
