"""Corpus operations against brute force, exact round trips and held-out
accuracy.  All texts are made up for the tests."""

from __future__ import annotations

import hashlib
import itertools
import math
import os
import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

from dockyard.llm import (decontamination, language_model, line_rules, mixing, near_duplicates, quality_resampling, repeated_text,
                          token_counts, toxicity, web_archive)

DOCS = "doc_id long, text string, lang string, source string, n_chars long, id long, code string"
WORDS = "".join


def _words(rng: random.Random, n: int) -> list[str]:
    return [WORDS(rng.choice("abcdefghij") for _ in range(rng.randint(2, 7))) for _ in range(n)]


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(5)
    base, passage = _words(rng, 120), " ".join(_words(rng, 60))
    out: dict[int, str | None] = {0: None, 1: "", 2: " \n\t", 3: "one", 4: "One", 5: "two words", 6: "la " * 300, 7: " ".join(_words(rng, 4000))}
    for i in range(10, 30):  # near copies of one text
        own = list(base)
        for k in rng.sample(range(120), i % 4):
            own[k] = "changed"
        out[i] = " ".join(own)
    for i in range(30, 60):  # one passage in different surroundings
        out[i] = f"{' '.join(_words(rng, 60))} {passage} {' '.join(_words(rng, 60))}"
    return out | {60: out[10], 61: out[7]}


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, None, None if i % 7 == 0 else f"s{i % 3}", len(t or ""), 1, "x") for i, t in texts.items()]
    return spark.createDataFrame(rows, DOCS).repartition(4)


@pytest.fixture(scope="module")
def none(spark):
    return spark.createDataFrame([], DOCS)


def test_near_duplicates_equal_brute_force(docs, none, texts):
    sets = {}
    for i, t in texts.items():
        w = (t or "").lower().split()
        sets[i] = {tuple(w[k:k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    group = {i: i for i in texts}
    for _ in texts:  # smallest id along the links, until nothing moves
        before = dict(group)
        for a, b in itertools.combinations(texts, 2):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= 75 * len(sets[a] | sets[b]):
                group[a] = group[b] = min(group[a], group[b])
        if before == group:
            break
    got = {r["doc_id"]: (r["n_shingles"], r["component_id"], r["kept"]) for r in near_duplicates.near_duplicates(docs).collect()}
    assert got == {i: (len(sets[i]), group[i], group[i] == i) for i in texts}
    assert near_duplicates.near_duplicates(none).count() == 0


@pytest.mark.parametrize("large", [5, 1_000])
def test_repeated_text_equals_brute_force(docs, none, texts, large, monkeypatch):
    monkeypatch.setattr(repeated_text, "LARGE_GROUP", large)
    size, seen = repeated_text.LENGTH, Counter()
    data = {i: (t or "").encode() for i, t in texts.items()}
    for t in data.values():
        seen.update(t[k:k + size] for k in range(len(t) - size + 1))
    expected = {}
    for i, t in data.items():
        gone = [False] * len(t)
        for k in range(len(t) - size + 1):
            if seen[t[k:k + size]] > 1:
                gone[k:k + size] = [True] * size
        runs = sum(g and not before for g, before in zip(gone, [False, *gone]))
        expected[i] = (len(t), sum(gone), runs, hashlib.sha256(bytes(b for b, g in zip(t, gone) if not g)).hexdigest())
    cut = repeated_text.remove_repeated_text(docs)
    assert {r["doc_id"]: (r["n_bytes"], r["n_removed"], r["n_spans"], r["kept_sha256"]) for r in cut.collect()} == expected
    assert cut.columns[:7] == docs.columns
    assert repeated_text.remove_repeated_text(none).count() == 0


def test_line_rules(spark, docs, none, texts):
    rows = {r["doc_id"]: r for r in line_rules.apply_line_rules(docs).collect()}
    for i, t in texts.items():
        w = (t or "").split()
        times, inside = Counter(zip(w, w[1:], w[2:])), set()
        for k in range(len(w) - 2):
            if times[tuple(w[k:k + 3])] > 1:
                inside |= {k, k + 1, k + 2}
        assert (rows[i]["n_words"], rows[i]["word_chars"], rows[i]["n_repeat_words"]) == (len(w), sum(map(len, w)), len(inside))
    rng = random.Random(1)
    own = [(i, f"Menu {i}: home, news\n" + " ".join(_words(rng, 80)), "h") for i in range(10, 50)] + [(99, "menu 77: home, news\n" * 20, "h")]
    verdicts = {r["doc_id"]: r for r in line_rules.apply_line_rules(spark.createDataFrame(own, "doc_id long, text string, source string"), repeat_percent=100).collect()}
    assert all(verdicts[i]["kept"] and len(verdicts[i]["removed_lines"]) == 1 for i in range(10, 50)) and not verdicts[99]["kept"]
    assert line_rules.apply_line_rules(none).count() == 0


def test_lines_of_large_and_small_hosts(spark):
    rng, notice = random.Random(4), "All rights reserved by the owners of this site"
    prose = lambda: "\n".join(" ".join(_words(rng, 30)) for _ in range(2))
    rows = [(i, prose() + (f"\n{notice}\nMore" if i < 30 else ""), "large") for i in range(1000)]  # 3 % of the host
    rows += [(i, prose() + (f"\n{notice}" if i < 2008 else ""), "small") for i in range(2000, 2050)]
    page = [" ".join(_words(rng, 12)) for _ in range(8)]
    rows += [(i, "\n".join([*page, " ".join(_words(rng, 12))]), "large") for i in range(3000, 3030)]  # near copies
    verdicts = line_rules.apply_line_rules(spark.createDataFrame(rows, "doc_id long, text string, source string")).collect()
    assert all(r["kept"] for r in verdicts)
    assert {r["doc_id"]: len(r["removed_lines"]) for r in verdicts if r["removed_lines"]} == dict.fromkeys([*range(30), *range(2000, 2008)], 1)


def test_decontamination_finds_copies_and_new_parameters(spark, none):
    question = "A train leaves the old station with 12 wagons and after 30 minutes it meets Alice who waits near the river with 12 apples"
    other = question.replace("12", "57").replace("30", "45").replace("Alice", "Robert")
    mixed = question.replace("12 wagons", "8 wagons").replace("12 apples", "9 apples").replace("Alice", "the king who has seen nothing and")
    items = spark.createDataFrame([(1, question), (2, None), (3, "")], "item_id long, text string")
    found = decontamination.contaminated(spark.createDataFrame(
        [(1, "Before. " + question + " afterwards."), (2, "Well. " + other), (3, mixed), (4, "nothing of the kind is in here at all"), (5, None)], "doc_id long, text string"), items)
    rows = {r["doc_id"]: r["n_changed"] for r in found.collect()}
    assert set(rows) == {1, 2} and rows[1] == 0 and rows[2] >= 3
    assert decontamination.contaminated(none, items).count() == 0


def test_language_model_scores(docs, none, texts):
    rows = {r["doc_id"]: r for r in language_model.score_texts(docs, F.col("doc_id") % 5 == 0).collect()}
    tokens = {i: [*(t or "").lower().split(), None] for i, t in texts.items()}
    counts = Counter(w for i, t in tokens.items() if i % 5 for w in t)
    total = sum(counts.values()) + len(counts) + 1
    for i, t in tokens.items():
        assert (rows[i]["n_tokens"], rows[i]["n_known"]) == (len(t), sum(counts[w] > 0 for w in t))
        assert rows[i]["base_score"] == pytest.approx(sum(math.log10((counts[w] + 1) / total) for w in t))
        assert rows[i]["score"] < 0
    assert language_model.score_texts(none, F.lit(False)).count() == 0


def test_toxicity_reaches_unseen_spellings(spark, none):
    rng = random.Random(2)
    bad = ["grumblefool", "grumblefools", "grumblefooly", "grumblefooled"]
    rows = [(i, " ".join([*_words(rng, 30), *([bad[i % 3]] * 2 if i % 2 else [])]), i % 2) for i in range(400)]
    rows += [(1000, " ".join([*_words(rng, 30), bad[3], bad[3]]), 1), (1001, " ".join(_words(rng, 30)), 0), (1002, None, 0)]
    table = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    scores = {r["doc_id"]: r["score"] for r in toxicity.toxicity_scores(table.drop("toxic"), table.drop("text"), F.col("doc_id") >= 1000).collect()}
    assert scores[1000] > 0.5 > scores[1001] and 0 <= scores[1002] <= 1
    assert toxicity.toxicity_scores(none, table.drop("text"), F.lit(False)).count() == 0


def test_quality_draw_prefers_the_target(spark, none):
    rng = random.Random(3)
    good, junk = _words(rng, 200), _words(rng, 200)
    table = spark.createDataFrame([(i, " ".join(rng.choices(junk if i % 4 == 0 else good, k=60)), int(i % 4 != 0)) for i in range(200)], "doc_id long, text string, quality int")
    kept = {r["doc_id"] for r in quality_resampling.resample_by_quality(table.drop("quality"), table.drop("text")).where("kept").collect()}
    assert len(kept) == 150 and not any(i % 4 == 0 for i in kept)
    assert quality_resampling.resample_by_quality(none, table.drop("text")).count() == 0


def test_mixing_meets_target_weights(spark, none):
    table = spark.range(20_000).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.when(F.col("id") % 10 == 0, "small").otherwise("large").alias("source"))
    mixed = mixing.mix_sources(table, weights={"small": 1, "large": 3})
    sizes = {r["source"]: r["count"] for r in mixed.groupBy("source").count().collect()}
    assert sizes["small"] == pytest.approx(5_000, rel=0.06) and sizes["large"] == pytest.approx(15_000, rel=0.06)
    assert mixing.mix_sources(none).count() == 0
    nameless = spark.range(1_000).select(F.lit(None).cast("long").alias("doc_id"), F.concat(F.lit("t"), "id").alias("text"), F.lit("a").alias("source"))
    for seed in range(3):
        copies = mixing.mix_sources(nameless, seed=seed)
        assert copies.count() == pytest.approx(1_000, rel=0.15)
        assert copies.select(F.spark_partition_id()).distinct().count() == copies.rdd.getNumPartitions()


@pytest.mark.parametrize("weights", [None, {"a": 1, "b": 4, "": 2}])
def test_copies_equal_an_inverted_poisson_distribution(spark, weights):
    table = spark.range(600).select(F.col("id").alias("doc_id"), F.lit("t").alias("text"), F.element_at(F.array(F.lit("a"), F.lit("b"), F.lit(None)), (F.col("id") % 7 % 3 + 1).cast("int")).alias("source"))
    rates = {r["source"]: r["rate"] for r in mixing.repetition_rates(table, weights=weights).collect()}
    draws = table.select("doc_id", F.coalesce("source", F.lit("")).alias("source"), (F.shiftrightunsigned(F.xxhash64(F.lit(0), F.xxhash64("doc_id")), 11).cast("double") * 2.0 ** -53).alias("u"))
    expected = Counter()
    for r in draws.collect():
        k, p = 0, math.exp(-rates[r["source"]])
        total = p
        while r["u"] >= total:
            k += 1
            p *= rates[r["source"]] / k
            total += p
        expected[r["doc_id"]] = k
    assert Counter(r["doc_id"] for r in mixing.mix_sources(table, weights=weights).collect()) == +expected


def test_token_counts_equal_the_library(docs, texts):
    from tokenizers import Tokenizer
    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    library, counter = Tokenizer.from_file(path), token_counts.PairMerger(open(path, encoding="utf-8").read())
    rng = random.Random(4)
    odd = ["".join(rng.choices("aAbthe 's1½\t\n\x1c\x85\xa0ΣßÉé漢字😀<|endoftext|>.,!'", k=40)) for _ in range(2_000)] + ["x<|endoftext|><|startoftext|>y"]
    assert [counter.count(t) for t in odd] == [len(library.encode(t, add_special_tokens=False).ids) for t in odd]
    got = {r["doc_id"]: r["n_tokens"] for r in token_counts.count_tokens(docs, path).collect()}
    assert got == {i: len(library.encode(t or "", add_special_tokens=False).ids) for i, t in texts.items()}


def test_archives_round_trip(spark):
    page = "<p>é\r\n\r\nWARC/1.1</p>" * 9
    rows = [(3, "http://a/x y", page), (1, None, page), (2, "http://b/", ""), (4, "http://c/", None), (5, "http://d/", "short"), (6, "http://e/", "short")]
    path = f"{spark.sparkContext.getCheckpointDir()}/archive-{random.random()}"
    web_archive.write_archives(spark.createDataFrame(rows, "page_id long, url string, html string"), path)
    captures = web_archive.assemble_captures(web_archive.read_records(spark, path)).collect()
    assert len(captures) == 6 and all(c["request"] and c["metadata"] for c in captures)
    payloads = {bytes(c["metadata"]["payload"]).decode().strip(): (c["response"]["type"], bytes(c["response"]["payload"]).decode()) for c in captures}
    assert payloads["id: 1"] == ("response", page) and payloads["id: 3"] == ("revisit", "") and payloads["id: 6"] == ("response", "short")


def test_archive_has_one_capture_per_page_row(spark, tmp_path):
    page = "<p>made up for the test</p>" * 9
    rows = [(None, "http://a/", "one"), (None, "http://b/", "two"), (None, None, None), (None, None, None), (7, "http://c/", "old"), (7, "http://c/", "new"),
            (8, "http://d/", page), (8, "http://d/", page), (8, "http://d/", page), (9, None, page), (None, "http://e/", page)]
    spark.createDataFrame(rows, "page_id long, url string, html string").write.parquet(f"{tmp_path}/pages.parquet")
    out = web_archive.page_archive_job(spark, str(tmp_path)).collect()
    assert Counter((r["page_id"], r["payload_digest"], r["payload_bytes"]) for r in out) == Counter(
        (i, hashlib.sha256((t or "").encode()).hexdigest(), len(t or "")) for i, _, t in rows)
    assert Counter((r["page_id"], r["record_type"], r["refers_to"]) for r in out if r["payload_bytes"] == len(page)) == {
        (8, "response", None): 1, (8, "revisit", 8): 2, (9, "revisit", 8): 1, (None, "revisit", 8): 1}
