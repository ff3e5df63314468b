"""Re-parameterised benchmark questions.  All questions and documents are made up for the tests."""

from __future__ import annotations

import random

import pytest

from dockyard.llm.decontamination import contaminated

APPLES = "Tom has 5 apples. Tom eats 2 of them. How many are left?"
TRAIN = "A train leaves the old station at 9 and covers 120 km before noon. Maria boards it with 3 bags. How fast does the train go on average?"
DOCS = {
    1: APPLES,
    2: APPLES.replace("Tom", "Ann").replace("5", "8"),
    3: " ".join(APPLES.replace("Tom", n).replace("5", a).replace("2", b) for n, a, b in (("Ann", "8", "3"), ("Ben", "9", "4"), ("Eve", "7", "6"))),
    4: "Some words come first, as on every worksheet. " + TRAIN.replace("Maria", "John Smith").replace("120", "300").replace("9", "8"),
    5: "Tom has a dog. The dog eats 2 of the bones that are left, and many apples are on the tree.",
    6: "A train leaves the station. It covers many miles before noon. How fast does it go? Nobody knows on average.",
    7: None, 8: "", 9: "too few words",
}


@pytest.fixture(scope="module")
def items(spark):
    return spark.createDataFrame([(1, APPLES), (2, TRAIN), (3, None), (4, "only three words"), (1, APPLES)], "item_id long, text string")


def test_versions_of_a_question_are_found_and_chance_matches_are_not(spark, items):
    rng = random.Random(1)
    filler = lambda n: " ".join("".join(rng.choice("aeioubcdfg") for _ in range(6)) for _ in range(n))
    texts = DOCS | {20 + k: f"{filler(50 * k)} {t} {filler(70)}" for k, t in DOCS.items() if t}
    docs = spark.createDataFrame([(i, t, 1, "x") for i, t in texts.items()] + [(1, APPLES, 1, "x")], "doc_id long, text string, item_id int, code string")
    got = {(r["doc_id"], r["item_id"]): r for r in contaminated(docs, items).collect()}
    assert set(got) == {(d + more, i) for d, i in ((1, 1), (2, 1), (3, 1), (4, 2)) for more in (0, 20)}
    assert all((r["n_changed"] == 0) == (r["doc_id"] in (1, 21)) for r in got.values())
    assert contaminated(docs.limit(0), items).count() == contaminated(docs, items.limit(0)).count() == 0


def test_inconsistent_values_are_no_version(spark, items):
    # the same person has three names within one telling of the question
    text = TRAIN + " " + TRAIN
    item = spark.createDataFrame([(7, "today Tom gave 4 red pens to school and Tom kept 4 more at home where Tom had 4 boxes full of them")], "item_id long, text string")
    good = "today Ann gave 6 red pens to school and Ann kept 6 more at home where Ann had 6 boxes full of them"
    bad = "today Ann gave 6 red pens to school and Ben kept 7 more at home where Eve had 8 boxes full of them"
    docs = spark.createDataFrame([(1, good), (2, bad), (3, text)], "doc_id long, text string")
    assert [r["doc_id"] for r in contaminated(docs, item).collect()] == [1]
