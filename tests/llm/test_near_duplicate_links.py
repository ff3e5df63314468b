"""Links that stand beside a large family or a common notice.  All texts are made up for the tests."""

from __future__ import annotations

import random

from dockyard.llm import near_duplicates


def _similarity(a: str, b: str) -> float:
    x, y = ({tuple(w[k:k + 5]) for k in range(len(w) - 4)} for w in (a.split(), b.split()))
    return len(x & y) / len(x | y)


def _kept(spark, texts: dict[int, str]) -> dict[int, int]:
    docs = spark.createDataFrame(list(texts.items()), "doc_id long, text string").repartition(4)
    return {r["doc_id"]: r["component_id"] for r in near_duplicates.near_duplicates(docs).collect()}


def test_planted_pairs_among_letters_with_one_notice(spark):
    rng = random.Random(7)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7))
    notice = [word() for _ in range(170)]
    texts = {i: " ".join(notice + [word() for _ in range(29)]) for i in range(2500)}  # 0.74 similar to each other
    pairs = {}
    for k, i in enumerate(range(0, 400, 2)):  # the second of a pair repeats a few own words of the first
        own = texts[i].split()
        texts[i + 1] = " ".join(own[:175] + [word() for _ in range(24)])
        pairs[i] = i + 1
    assert _similarity(texts[1000], texts[1001]) < 0.75 <= min(_similarity(texts[a], texts[b]) for a, b in pairs.items())
    assert _kept(spark, texts) == {i: i - (i % 2) if i < 400 else i for i in texts}


def test_documents_of_common_shingles_only(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "COMMON", 8)
    rng = random.Random(8)
    word = lambda: "".join(rng.choice("abcdefghijklmnop") for _ in range(7))
    base = [word() for _ in range(400)]
    # beginnings of one text, each as long as 0.8 of the next, and many copies of the whole with a few changes
    texts = {i: " ".join(base[:int(400 * 0.8 ** i)]) for i in range(10)}
    for i in range(10, 60):
        own = list(base)
        for k in rng.sample(range(400), i % 9):
            own[k] = word()
        texts[i] = " ".join(own)
    group = {i: i for i in texts}
    for _ in range(12):
        for a in texts:
            for b in texts:
                if group[a] != group[b] and _similarity(texts[a], texts[b]) >= 0.75:
                    group[a] = group[b] = min(group[a], group[b])
    assert _kept(spark, texts) == group
