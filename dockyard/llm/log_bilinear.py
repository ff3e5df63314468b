"""A log-bilinear model of which state follows which, trained on counted pairs
with noise-contrastive estimation.

The model is log p(next | before) = log unigram(next) + context(before) · target(next) - log Z(before).
Training runs in rounds: every task starts from the same vectors, improves them
on its share of the pairs, and the results are averaged by how often a task saw
each state.  Pairs are grouped by the state before, so mostly one task decides
a context vector alone.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

DIMENSIONS, ROUNDS, NOISE = 32, 4, 256
RATE, PRIOR = 0.05, 3.0  # step size; strength of the pull towards plain word frequencies
_FIRST_SLOPES = 10.0  # keeps the first steps of each round small
_BATCH, _STEPS, _CHUNK, _BLOCK = 4096, 240, 1 << 19, 1 << 22


def start_vectors(states: int, dimensions: int = DIMENSIONS, seed: int = 0) -> np.ndarray:
    """Context and target vectors, one above the other.  The last entry of a
    context vector stays 1, so that of a target vector is its bias."""
    vectors = np.random.default_rng(seed).normal(0, 0.1, (2 * states, dimensions + 1)).astype(np.float32)
    vectors[:states, -1], vectors[states:, -1] = 1, 0
    return vectors


def _summed(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    rows, at = np.unique(rows, return_inverse=True)
    return rows, np.stack([np.bincount(at, column) for column in np.ascontiguousarray(values.T)], axis=1).astype(np.float32)


def _chance(odds: np.ndarray) -> np.ndarray:
    """1 / (1 + exp(-odds)), in place."""
    np.negative(odds, out=odds)
    np.minimum(odds, 30, out=odds)
    np.exp(odds, out=odds)
    odds += 1
    return np.reciprocal(odds, out=odds)


def improve(vectors: np.ndarray, slopes: np.ndarray, before: np.ndarray, after: np.ndarray, n: np.ndarray,
            noise_sums: np.ndarray, rate: float, passes: int, draw: np.random.Generator) -> None:
    """Learn from the pairs (``before``, ``after``), seen ``n`` times each, in
    ``passes`` over all of them.

    Each pair is told from NOISE states drawn by frequency (``noise_sums``, its
    running sums).  Very frequent pairs are spread over several batches, with
    all their weight.  ``slopes`` holds the sums of squared slopes so far, all above 0."""
    states = len(vectors) // 2
    heaviest = max(1.0, n.sum() / len(n))
    times = np.ceil(n / heaviest).astype(np.int64)
    every = np.repeat(np.arange(len(n)), times)
    chosen = np.concatenate([draw.permutation(every) for _ in range(passes)])
    weight = (n / times).astype(np.float32)
    pull = [PRIOR / np.maximum(np.bincount(x, weights=times, minlength=states), 1) for x in (before, after)]
    pull = np.concatenate(pull).astype(np.float32)[:, None]
    offset = np.float32(np.log(NOISE))
    for at in range(0, len(chosen), _BATCH):
        pairs = chosen[at:at + _BATCH]
        b, a, w = before[pairs], after[pairs] + states, weight[pairs, None]
        noise = np.minimum(np.searchsorted(noise_sums, draw.random(NOISE)), states - 1) + states
        context, target, other = vectors[b], vectors[a], vectors[noise]
        missed = w * _chance(offset - np.einsum("ij,ij->i", context, target)[:, None])
        fooled = w * _chance(context @ other.T - offset)
        up = missed * target - fooled @ other - pull[b] * context
        up[:, -1] = 0
        rows, slope = _summed(np.concatenate([b, a, noise]), np.concatenate([up, missed * context - pull[a] * target, -(fooled.T @ context)]))
        slopes[rows] += slope ** 2
        vectors[rows] += rate * slope / np.sqrt(slopes[rows])


def _improved(start, noise_sums, rate: float, passes: int, seed: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        vectors, states = start.value.copy(), len(start.value) // 2
        slopes, seen = np.full_like(vectors, _FIRST_SLOPES), np.zeros(2 * states)
        draw = np.random.default_rng(seed)

        def learn(held):
            before, after, n = (np.concatenate(c) for c in zip(*held))
            improve(vectors, slopes, before, after, n, noise_sums.value, rate, passes, draw)
            np.add.at(seen, before, n)
            np.add.at(seen, after + states, n)

        held = []
        for batch in batches:
            if batch.num_rows:
                held.append([c.to_numpy() for c in batch.columns])
            if sum(len(h[0]) for h in held) >= _CHUNK:
                learn(held)
                held = []
        if held:
            learn(held)
        rows = np.flatnonzero(seen)
        for at in range(0, len(rows), 10_000):
            part = rows[at:at + 10_000]
            values = vectors[part] * seen[part, None]
            yield pa.RecordBatch.from_arrays([pa.array(part), pa.array(seen[part]), *map(pa.array, values.T.astype(np.float64))],
                                             ["row", "seen", *(f"v{k}" for k in range(values.shape[1]))])
    return run


def train(pairs: DataFrame, unigram: np.ndarray, rounds: int = ROUNDS) -> np.ndarray:
    """``pairs`` (before, after, n: long), stored and grouped by ``before`` -> the vectors.

    ``unigram`` is the probability of each state.  Only the vectors pass through
    the driver.  States in no pair keep their small random vectors."""
    context = pairs.sparkSession.sparkContext
    vectors = start_vectors(len(unigram))
    columns = [f"v{k}" for k in range(vectors.shape[1])]
    noise_sums = context.broadcast(np.cumsum(unigram))
    # small tables are read several times a round, for _STEPS batches at least
    passes = min(_STEPS, -(-_STEPS * _BATCH // max(1, pairs.count())))
    for k in range(rounds):
        start = context.broadcast(vectors)
        shares = pairs.mapInArrow(_improved(start, noise_sums, RATE * (1 - k / rounds), passes, k), "row long, seen double, " + ", ".join(f"{c} double" for c in columns))
        merged = shares.groupBy("row").agg(*(((F.sum(c) / F.sum("seen")).alias(c)) for c in columns)).toPandas()
        vectors = vectors.copy()
        vectors[merged["row"].to_numpy(np.int64)] = merged[columns].to_numpy(np.float32)
        start.unpersist()
    return vectors


def log_normalisers(spark: SparkSession, vectors: np.ndarray, unigram: np.ndarray) -> np.ndarray:
    """log Z of every state before, by matrix products over all next states."""
    states = len(unigram)
    context = spark.sparkContext
    held, log_unigram = context.broadcast(vectors), context.broadcast(np.log(unigram).astype(np.float32))
    size = max(1, min(1024, _BLOCK // states))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for block in batch.column(0).to_numpy():
                rows = np.arange(block * size, min(states, (block + 1) * size))
                top, total = np.full(len(rows), -np.inf), np.zeros(len(rows))
                for at in range(states, 2 * states, _BLOCK // size):  # bounded memory for any number of states
                    end = min(2 * states, at + _BLOCK // size)
                    scores = held.value[rows] @ held.value[at:end].T + log_unigram.value[at - states:end - states]
                    high = np.maximum(top, scores.max(axis=1))
                    total = total * np.exp(top - high) + np.exp(scores - high[:, None]).sum(axis=1)
                    top = high
                yield pa.RecordBatch.from_arrays([pa.array(rows), pa.array(top + np.log(total))], ["state", "log_z"])

    blocks = -(-states // size)
    found = spark.range(0, blocks, 1, min(blocks, 4 * context.defaultParallelism)).mapInArrow(run, "state long, log_z double").toPandas()
    return found.sort_values("state")["log_z"].to_numpy()
