"""Every stage of the corpus pipeline on odd rows.  All texts are made up for
the tests."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline

COLUMNS = "doc_id long, text string, lang string, source string, n_chars long"


def _prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefghijklmnop", k=rng.randint(3, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def rows():
    clean = [(i, _prose(i, 90), "en", "web", 1) for i in range(1, 9)]
    odd = [(None, _prose(50, 90), None, None, None), (20, None, None, "web", None), (21, "", "en", None, 0), (22, " \n\t", None, None, 3),
           (23, _prose(23, 9_000), "en", "books", None)]
    return clean + odd + [clean[0], (30, clean[1][1], "en", "web", 1)]


@pytest.mark.parametrize("name, stage", corpus_pipeline.STAGES)
def test_stage_takes_odd_and_no_rows(spark, small_dir, rows, name, stage):
    out = stage(spark, spark.createDataFrame(rows, COLUMNS), small_dir)
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    kept = {r["doc_id"] for r in out.collect()}
    assert kept <= {r[0] for r in rows}
    if name != "source_mixing":  # which draws rows; the other stages keep clean ones
        assert {None, 23, *range(3, 9)} <= kept
        # of texts that occur twice, every byte occurs elsewhere: the repeated-text stage leaves neither copy
        assert {1, 2} & kept == (set() if name == "repeated_text" else {1, 2})
    if name == "near_duplicates":
        assert 30 not in kept and {20, 21, 22} <= kept
    assert stage(spark, spark.createDataFrame([], COLUMNS), small_dir).count() == 0


def test_one_row_of_equal_documents_survives_two_stages(spark, small_dir):
    texts = {name: _prose(seed, 90) for seed, name in enumerate(["twice", "no id", "some ids", "one id", "same id"], 100)}
    rows = [(1, texts["twice"])] * 2 + [(None, texts["no id"])] * 2 + [(None, texts["some ids"]), (3, texts["some ids"]), (2, texts["some ids"])]
    rows += [(4, texts["one id"]), (4, texts["same id"]), (None, None), (None, None)]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], COLUMNS).repartition(3)
    expected = sorted([(1, texts["twice"]), (None, texts["no id"]), (2, texts["some ids"]), (4, texts["one id"]), (4, texts["same id"]),
                       (None, None), (None, None)], key=str)
    stages = dict(corpus_pipeline.STAGES)
    once = stages["near_duplicates"](spark, docs, small_dir)
    assert sorted(((r["doc_id"], r["text"]) for r in once.collect()), key=str) == expected
    clean = stages["repeated_text"](spark, once, small_dir).where("text is not null")
    assert sorted(((r["doc_id"], r["text"]) for r in clean.collect()), key=str) == [x for x in expected if x[1]]


def test_rejected_text_takes_no_other_text_along(spark, small_dir):
    rows = [(None, _prose(200, 90)), (None, "too short"), (5, _prose(201, 90)), (5, "also short")]
    docs = spark.createDataFrame([(i, t, "en", "web", 1) for i, t in rows], COLUMNS)
    out = dict(corpus_pipeline.STAGES)["quality_rules"](spark, docs, small_dir)
    assert {(r["doc_id"], r["text"]) for r in out.collect()} == {rows[0], rows[2]}
