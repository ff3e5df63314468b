"""Toxicity scores: subword-bag embeddings, averaged into a linear softmax.

A text is the bag of its words and of their character n-grams, hashed into a
fixed number of vectors.  The mean vector goes through a linear softmax; vectors
and softmax are trained jointly.  A misspelt or inflected word that training
never saw still shares most of its n-grams with known ones.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.words import FOLDED, SPACE, Texts, prefix_sums, span_codes, text_blocks, words_of
from dockyard.sources.tables import read_table_files

BUCKETS = 1 << 17
GRAMS = (3, 4, 5)  # bytes
DIMENSIONS, EPOCHS, BATCH = 6, 6, 128
TRAINING_ROWS = 6_000  # labelled texts to fit on, half of each label where there are enough

_GAP = SPACE.copy()
_GAP[[b for b in range(128) if not chr(b).isalnum()]] = True


def subwords(texts: Texts) -> tuple[np.ndarray, np.ndarray]:
    """(row, bucket) of every word and of every n-gram inside a word."""
    words = words_of(texts, gaps=_GAP)
    if not len(words.start):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    sums = prefix_sums(texts.data, FOLDED)
    rows, codes = [words.row], [words.code]
    length = words.end - words.start
    for n in GRAMS:
        grams = np.maximum(length - n + 1, 0)
        each = np.repeat(np.arange(len(grams)), grams)
        start = words.start[each] + np.arange(len(each)) - np.repeat(np.cumsum(grams) - grams, grams)
        rows.append(words.row[each])
        # an n-gram at the start of a word is a feature of its own
        codes.append(span_codes(sums, start, start + n) + (start == words.start[each]).astype(np.uint64))
    return np.concatenate(rows), (np.concatenate(codes) % np.uint64(BUCKETS)).astype(np.int64)


class SubwordModel:
    """Mean-of-subwords classifier; ``weights`` maps a bucket to its share of
    the difference between the two classes' logits."""

    def __init__(self, weights: np.ndarray, bias: float):
        self.weights, self.bias = weights, bias

    @classmethod
    def fit(cls, texts: list[str], labels: np.ndarray, seed: int = 0) -> SubwordModel:
        draw = np.random.default_rng(seed)
        bags = []
        for part in text_blocks(pa.array(texts, pa.string())):
            row, bucket = subwords(part)
            cells, counts = np.unique(row * BUCKETS + bucket, return_counts=True)
            ends = np.searchsorted(cells, np.arange(len(part.offsets)) * BUCKETS)
            bags += [(cells[a:b] % BUCKETS, counts[a:b] / counts[a:b].sum()) for a, b in zip(ends, ends[1:])]
        known = np.bincount(np.concatenate([b for b, _ in bags]), minlength=BUCKETS) > 0
        vectors = draw.normal(0, 0.1, (DIMENSIONS, BUCKETS)) * known
        softmax, bias = draw.normal(0, 0.5, (DIMENSIONS, 2)), np.zeros(2)
        seen, seen_softmax, seen_bias = np.full(vectors.shape, 1e-12), np.full(softmax.shape, 1e-12), np.full(2, 1e-12)
        truth = np.eye(2)[np.asarray(labels, np.int64)]
        for epoch in range(EPOCHS):
            rate = 0.5 * (1 - epoch / EPOCHS)
            order = draw.permutation(len(bags))
            for at in range(0, len(order), BATCH):
                own = order[at:at + BATCH]
                cells = np.concatenate([bags[i][0] for i in own])
                shares = np.concatenate([bags[i][1] for i in own])
                member = np.repeat(np.arange(len(own)), [len(bags[i][0]) for i in own])
                hidden = np.stack([np.bincount(member, shares * v[cells], len(own)) for v in vectors], 1)
                logits = hidden @ softmax + bias
                p = np.exp(logits - logits.max(axis=1, keepdims=True))
                error = (truth[own] - p / p.sum(axis=1, keepdims=True)) / len(own)
                back = error @ softmax.T
                for v, s, b in zip(vectors, seen, back.T):  # Adagrad
                    slope = np.bincount(cells, shares * b[member], BUCKETS)
                    s += slope ** 2
                    v += rate * slope / np.sqrt(s)
                for w, s, slope in ((softmax, seen_softmax, hidden.T @ error), (bias, seen_bias, error.sum(axis=0))):
                    s += slope ** 2
                    w += 0.2 * rate * slope / np.sqrt(s)
        toward = softmax[:, 1] - softmax[:, 0]
        return cls((toward @ vectors).astype(np.float32), float(bias[1] - bias[0]))

    def score(self, column: pa.Array) -> np.ndarray:
        """Probability of label 1 for each text."""
        out = []
        for texts in text_blocks(column):
            row, bucket = subwords(texts)
            n = len(texts.offsets) - 1
            size = np.bincount(row, minlength=n)
            logit = np.bincount(row, self.weights[bucket], n) / np.maximum(size, 1) + self.bias
            out.append(1 / (1 + np.exp(-np.clip(logit, -500, 500))))
        return np.concatenate(out) if out else np.zeros(0)


def toxicity_scores(docs: DataFrame, labels: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text",
                    label_col: str = "toxic", training_rows: int = TRAINING_ROWS) -> DataFrame:
    """Per row: id, held_out, score (0 to 1, higher: label 1 likelier) and
    predicted (1 if score >= 0.5).

    The model learns from at most ``training_rows`` labelled texts, half of them
    of each label, drawn by a hash of the id from those where ``held_out`` is
    false; only their texts reach the driver.  Every text is scored whole.  Null
    or empty text gets the score of an empty bag; rows without a label are
    never trained on.  If fewer than two labels occur, all scores are the share
    of label 1, or 0.5 without any labels."""
    flag = F.coalesce(held_out, F.lit(False))
    usable = labels.where(~flag & F.col(label_col).isin(0, 1)).select(F.col(id_col).alias("id"), F.col(label_col).cast("int").alias("label"))
    drawn = [usable.where(F.col("label") == k).orderBy(F.xxhash64("id"), "id").limit(training_rows // 2) for k in (0, 1)]
    texts = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"))
    sample = texts.join(F.broadcast(drawn[0].unionByName(drawn[1])), "id").orderBy("id", "text").toPandas()
    if sample["label"].nunique() == 2:
        fitted = SubwordModel.fit(sample["text"].tolist(), sample["label"].to_numpy())
    else:
        share = float(sample["label"].mean()) if len(sample) else 0.5
        fitted = SubwordModel(np.zeros(BUCKETS, np.float32), float(np.log((share + 1e-6) / (1 - share + 1e-6))))
    model = docs.sparkSession.sparkContext.broadcast(fitted)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column("id"), batch.column("held_out"), pa.array(model.value.score(batch.column("text")))],
                                             ["id", "held_out", "score"])

    scored = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), flag.alias("held_out")).mapInArrow(run, "id long, held_out boolean, score double")
    return scored.select(F.col("id").alias(id_col), "held_out", "score", (F.col("score") >= 0.5).cast("int").alias("predicted"))


def toxicity_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How likely each document is toxic; a fifth of the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 0
    return toxicity_scores(read_table_files(spark, data_dir, "documents"), read_table_files(spark, data_dir, "labels"), held_out)
