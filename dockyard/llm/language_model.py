"""Language-model scores: a log-bilinear model over the word before, trained
with noise-contrastive estimation, on top of exact corpus counts.

Frequent words are states of their own, and their number grows with the square
root of the corpus: exact normalisation, which compares all states with all,
then costs a fixed amount for each token.  All other words share states by their
last two letters; within a shared state a word has its smoothed share of the
state's tokens, so every text gets a proper probability.  Spark counts words
and pairs; only the states and their vectors reach the driver.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.log_bilinear import log_normalisers, train
from dockyard.llm.tables import written
from dockyard.llm.words import FOLDED, Texts, mix, text_blocks, words_of
from dockyard.sources.tables import read_table_files

SHARED_STATES = 128  # states 1 to 128; state 0 is the end of a text, later ones are single words
OWN_STATES_PER_ROOT = 2  # words with states of their own, for each unit of the square root of all tokens
HELD_WORDS = 500_000  # most frequent words whose counts every task holds; the rest is joined
_PAIRS_HELD = 1 << 22
_BUCKETS_PER_DOUBLING = 16


class Vocabulary(NamedTuple):
    """Frequent words' fingerprints in order, with their counts, and the own
    states' fingerprints in order, with their states."""
    codes: np.ndarray
    counts: np.ndarray
    state_codes: np.ndarray
    states: np.ndarray


def _shared_states(texts: Texts, start: np.ndarray, end: np.ndarray) -> np.ndarray:
    """States by the last two bytes, A-Z and a-z alike."""
    last = FOLDED[texts.data[end - 1]]
    second = np.where(end - start > 1, FOLDED[texts.data[np.maximum(end - 2, 0)]], np.uint64(0))
    return 1 + (mix(last + (second >> np.uint64(1))) % np.uint64(SHARED_STATES)).astype(np.int64)


def _found(codes: np.ndarray, wanted: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Positions of ``wanted`` in the ordered ``codes``, and whether they are there."""
    if not len(codes):
        return np.zeros(len(wanted), np.int64), np.zeros(len(wanted), bool)
    at = np.minimum(np.searchsorted(codes, wanted), len(codes) - 1)
    return at, codes[at] == wanted


def _word_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for texts in text_blocks(batch.column("text"), 2 << 20):
            words = words_of(texts)
            codes, first, counts = np.unique(words.code, return_index=True, return_counts=True)
            shared = _shared_states(texts, words.start[first], words.end[first])
            yield pa.RecordBatch.from_arrays([pa.array(codes.view(np.int64)), pa.array(shared), pa.array(counts.astype(np.int64))], ["code", "shared", "n"])


def _sequences(texts: Texts, vocabulary: Vocabulary):
    """Words, with the state of each and the state before it, and the state
    before each row's end."""
    words = words_of(texts)
    at, own = _found(vocabulary.state_codes, words.code)
    state = _shared_states(texts, words.start, words.end)
    state[own] = vocabulary.states[at[own]]
    before = np.append(0, state[:-1]) * np.append(False, words.row[1:] == words.row[:-1]) if len(state) else state
    final = np.zeros(len(texts.offsets) - 1, np.int64)
    final[words.row] = state  # the last word of a row wins
    return words, state, before, final


def _pair_counts(vocabulary):
    def counted(held: list[np.ndarray]) -> pa.RecordBatch:
        pairs, n = np.unique(np.concatenate(held), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(pairs >> 32), pa.array(pairs & 0xFFFFFFFF), pa.array(n.astype(np.int64))], ["before", "after", "n"])

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held, size = [], 0
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                _, state, before, final = _sequences(texts, vocabulary.value)
                held += [before << 32 | state, final << 32]
                size += len(state) + len(final)
                if size >= _PAIRS_HELD:
                    yield counted(held)
                    held, size = [], 0
        if held:
            yield counted(held)
    return run


def _scored(vocabulary, model):
    """Per row: its tokens, what is known of it from the held counts, and the
    fingerprints of the other words."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        words_held, (vectors, log_unigram, log_z) = vocabulary.value, model.value
        next_vectors = vectors[len(log_z):]
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                n = len(texts.offsets) - 1
                words, state, before, final = _sequences(texts, words_held)
                at, held = _found(words_held.codes, words.code)
                count = np.where(held, words_held.counts[at] if len(words_held.codes) else 0, 0)
                shared = (state > 0) & (state <= SHARED_STATES)
                log_count = np.log10(count + 1.0)
                sums = lambda values: np.bincount(words.row, weights=values, minlength=n)
                fit = np.einsum("ij,ij->i", vectors[before], next_vectors[state])
                path = sums(fit + log_unigram[state] - log_z[before]) + vectors[final] @ next_vectors[0] + log_unigram[0] - log_z[final]
                rare = np.flatnonzero(~held)
                ends = np.searchsorted(words.row[rare], np.arange(n + 1)).astype(np.int32)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(texts.first_row, n), batch.column("held_out").slice(texts.first_row, n),
                    pa.array(np.bincount(words.row, minlength=n) + 1), pa.array(sums(held).astype(np.int64)), pa.array(sums(log_count)),
                    pa.array(path + sums(log_count * shared)),
                    pa.ListArray.from_arrays(pa.array(ends), pa.array(words.code[rare].view(np.int64)))],
                    ["id", "held_out", "n_tokens", "n_held", "log_counts", "path", "rare"])
    return run


def score_texts(docs: DataFrame, held_out: Column, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Per row: id, held_out, n_tokens, n_known, train_tokens, base_score and score.

    Tokens are the words of a text, A-Z in lower case, and one end.  The model
    and all counts come from the rows where ``held_out`` is false.
    ``base_score`` is the sum of log10((c + 1) / (N + V + 1)) over the tokens,
    with c the token's count, N all tokens and V distinct ones in training;
    ``score`` is the model's log10 probability of the text.  Null text is empty.
    Without training rows all counts are 0."""
    spark = docs.sparkSession
    docs = docs.select(F.col(id_col).alias("id"), F.col(text_col).alias("text"), F.coalesce(held_out, F.lit(False)).alias("held_out"))
    training = docs.where(~F.col("held_out"))
    counts = written(training.select("text").mapInArrow(_word_counts, "code long, shared long, n long").groupBy("code")
                     .agg(F.min("shared").alias("shared"), F.sum("n").alias("n")), "word-counts")
    ends = training.count()

    # the counts of the most frequent words, and the words with states of their own among them
    bucket = F.floor(F.log2("n") * _BUCKETS_PER_DOUBLING)
    sizes = (counts.groupBy(bucket.alias("bucket")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n"))
             .toPandas().sort_values("bucket", ascending=False))
    all_tokens, all_words = int(sizes["n"].sum()) + ends, int(sizes["words"].sum()) + (ends > 0)
    n_own = int(OWN_STATES_PER_ROOT * all_tokens ** 0.5)
    within = sizes["bucket"][sizes["words"].cumsum() <= HELD_WORDS + n_own]
    lowest = int(within.min()) if len(within) else 1 << 30
    frequent = counts.where(bucket >= lowest).toPandas().sort_values(["n", "code"], ascending=[False, True])
    own = frequent[frequent["n"] > 1].head(n_own)
    codes, own_codes = (x["code"].to_numpy(np.int64).view(np.uint64) for x in (frequent, own))
    order, own_order = np.argsort(codes), np.argsort(own_codes)
    vocabulary = spark.sparkContext.broadcast(
        Vocabulary(codes[order], frequent["n"].to_numpy(np.int64)[order], own_codes[own_order], own_order + 1 + SHARED_STATES))

    # a word of a shared state has its smoothed share of the state's tokens
    groups = counts.groupBy("shared").agg(F.sum("n").alias("n"), F.count(F.lit(1)).alias("words")).toPandas()
    tokens, distinct = np.zeros(SHARED_STATES + 1), np.zeros(SHARED_STATES + 1)
    tokens[groups["shared"].to_numpy(np.int64)], distinct[groups["shared"].to_numpy(np.int64)] = groups["n"], groups["words"]
    np.subtract.at(tokens, own["shared"].to_numpy(np.int64), own["n"].to_numpy(np.float64))
    np.subtract.at(distinct, own["shared"].to_numpy(np.int64), 1)
    tokens[0] = ends

    pairs = training.select("text").mapInArrow(_pair_counts(vocabulary), "before long, after long, n long").groupBy("before", "after").agg(F.sum("n").alias("n"))
    pairs = written(pairs.repartition("before"), "word-pairs")
    # distinct words count too, as for each one a new word of the state may follow
    unigram = np.concatenate([tokens + distinct + 1, own["n"].to_numpy(np.float64) + 1])
    unigram /= unigram.sum()
    vectors = train(pairs, unigram)
    log_z = log_normalisers(spark, vectors, unigram)
    log_unigram = np.log(unigram)
    log_unigram[1:SHARED_STATES + 1] -= np.log(tokens + distinct + 1)[1:]
    scale = np.log(10)
    vectors[len(unigram):] /= scale
    model = spark.sparkContext.broadcast((vectors, log_unigram / scale, log_z / scale))

    partial = written(docs.mapInArrow(_scored(vocabulary, model),
                                      "id long, held_out boolean, n_tokens long, n_held long, log_counts double, path double, rare array<long>")
                      .withColumn("row", F.monotonically_increasing_id()), "scores")
    rest = (partial.select("row", F.explode("rare").alias("code")).join(counts.where(bucket < lowest), "code").groupBy("row")
            .agg(F.count(F.lit(1)).alias("n_rare"), F.sum(F.log10(F.col("n") + 1.0)).alias("log_rare")))
    log_rare = F.coalesce("log_rare", F.lit(0.0))
    return partial.join(rest, "row", "left").select(
        F.col("id").alias(id_col), "held_out", "n_tokens", (F.col("n_held") + F.coalesce("n_rare", F.lit(0)) + F.lit(int(ends > 0))).alias("n_known"),
        F.lit(all_tokens).cast("long").alias("train_tokens"),
        (F.col("log_counts") + log_rare + F.lit(float(np.log10(ends + 1))) - F.col("n_tokens") * F.lit(float(np.log10(all_tokens + all_words + 1)))).alias("base_score"),
        (F.col("path") + log_rare).alias("score"))


def text_scores_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How probable each document is under a model of the corpus; a seventh of
    the documents is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    return score_texts(read_table_files(spark, data_dir, "documents"), held_out)
