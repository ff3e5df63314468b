"""Packing of tokenised documents into training sequences of a fixed length.

Documents are dealt at random into blocks of a few thousand, and a grouping
genetic algorithm packs each block.  Where its first solutions can still be
bettered, several islands go on from them with chances of their own and hand their
best solution to the next island after each epoch.  The emptiest sequences of every
block are then opened again and their documents packed anew in fewer, mixed
blocks, until one block is left: the room that blocks leave over is shared in the end.
"""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.grouping_genetics import evolved, first_solutions, fitness, least
from dockyard.llm.tables import join_side, written
from dockyard.llm.token_ids import TokenIds
from dockyard.llm.words import text_blocks
from dockyard.sources.tables import read_table_files

BLOCK_PIECES, BLOCK_SEQUENCES = 4000, 32  # a block has about so many pieces, or more if they fill fewer sequences
REOPENED = 0.05  # of a block's sequences, the emptiest
ISLANDS, EPOCHS = 4, 3
TEXT_BYTES = 1 << 22  # tokenised together; a word is looked up once in each such run

_PIECE = "id long, piece int, start long, length long, tokens binary"
_ISLAND = "block long, island int, keys array<long>, lengths array<int>, population array<array<int>>, n_sequences int, quality double, done boolean"
_known: dict[str, TokenIds] = {}


def token_pieces(docs: DataFrame, vocabulary: str, capacity: int, end_id: int) -> DataFrame:
    """(id, piece, start, length, tokens) of ``docs`` (id, text): each text's token
    ids and ``end_id``, as little-endian 32-bit numbers, cut every ``capacity``."""
    with open(vocabulary, encoding="utf-8") as f:
        definition = docs.sparkSession.sparkContext.broadcast(f.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        ids_of = _known.get(definition.value) or _known.setdefault(definition.value, TokenIds(definition.value))
        for batch in batches:
            for texts in text_blocks(batch.column("text"), TEXT_BYTES):
                ids, bounds = ids_of.of(texts)
                tokens = np.insert(ids, bounds[1:], end_id).astype("<u4")
                bounds = bounds + np.arange(len(bounds))
                size = np.diff(bounds)
                pieces = -(-size // capacity)
                row = np.repeat(np.arange(len(size)), pieces)
                piece = np.arange(len(row)) - np.repeat(np.cumsum(pieces) - pieces, pieces)
                offsets = np.append(bounds[row] + piece * capacity, bounds[-1])
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").take(pa.array(row + texts.first_row)), pa.array(piece.astype(np.int32)), pa.array(piece * capacity), pa.array(np.diff(offsets)),
                    pa.Array.from_buffers(pa.binary(), len(row), [None, pa.py_buffer((offsets * 4).astype(np.int32)), pa.py_buffer(tokens)])],
                    ["id", "piece", "start", "length", "tokens"])

    return docs.mapInArrow(run, _PIECE)


def _evolve(capacity: int, epoch: int):
    """One epoch of each island: first solutions where it has none, then crossover."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                own = batch.slice(row, 1).to_pylist()[0]
                lengths = np.array(own["lengths"])
                rng = np.random.default_rng([own["block"], own["island"], epoch])
                population = [np.array(s) for s in own["population"]] or first_solutions(lengths, capacity, rng)
                if epoch:
                    population = evolved(lengths, capacity, population, rng)
                ranked = sorted(population, key=lambda s: fitness(s, lengths, capacity), reverse=True)
                n, quality = fitness(ranked[0], lengths, capacity)
                done = -n == least(lengths, capacity)
                yield pa.RecordBatch.from_pylist([own | {"population": [s.tolist() for s in ranked[:1 if done else None]], "n_sequences": -n, "quality": quality, "done": done}], batch_schema)

    batch_schema = pa.schema([("block", pa.int64()), ("island", pa.int32()), ("keys", pa.list_(pa.int64())), ("lengths", pa.list_(pa.int32())),
                              ("population", pa.list_(pa.list_(pa.int32()))), ("n_sequences", pa.int32()), ("quality", pa.float64()), ("done", pa.bool_())])
    return run


def _laid_out(reopen: bool):
    """Each block's best solution as (key, length, sequence, offset); sequence is
    null for documents of sequences that are opened again."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for own in batch.to_pylist():
                keys, lengths, solution = (np.array(own[c]) for c in ("keys", "lengths", "solution"))
                fill = np.bincount(solution, lengths)
                order = np.argsort(solution, kind="stable")
                before = np.cumsum(lengths[order]) - lengths[order]
                first = np.searchsorted(solution[order], solution[order])
                opened = np.zeros(len(fill), bool)
                if reopen:
                    opened[np.argsort(fill, kind="stable")[:max(1, int(len(fill) * REOPENED))]] = True
                # a sequence is named after one of its documents
                name = keys[order][first]
                yield pa.RecordBatch.from_arrays([pa.array(keys[order]), pa.array(lengths[order].astype(np.int64)),
                                                  pa.array(name, mask=opened[solution[order]]), pa.array((before - before[first]).astype(np.int64))],
                                                 ["key", "length", "sequence_id", "offset"])
    return run


def placements(lengths: DataFrame, capacity: int) -> DataFrame:
    """(key, sequence_id, offset) for ``lengths`` (key, length), distinct keys with
    lengths from 1 to ``capacity``, in as few sequences as can be found."""
    placed, epoch_schema = [], _ISLAND
    while True:
        n, total = lengths.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not n:
            break
        blocks = max(1, min(n // BLOCK_PIECES, total // (BLOCK_SEQUENCES * capacity)))
        dealt = (lengths.groupBy(F.pmod(F.xxhash64("key", F.lit(len(placed))), F.lit(blocks)).alias("block"))
                 .agg(F.array_sort(F.collect_list(F.struct("key", F.col("length").cast("int").alias("length")))).alias("own"))
                 .select("block", F.lit(0).alias("island"), F.col("own.key").alias("keys"), F.col("own.length").alias("lengths"), F.expr("cast(array() as array<array<int>>)").alias("population")))
        islands = written(dealt.mapInArrow(_evolve(capacity, 0), epoch_schema), "islands")
        solved, going = [islands], islands.where("not done")
        for epoch in range(1, EPOCHS + 1):
            if going.isEmpty():
                break
            if epoch == 1:
                going = going.withColumn("island", F.explode(F.sequence(F.lit(0), F.lit(ISLANDS - 1))))
            else:  # the best solution of each island moves to the next one
                elite = going.select("block", ((F.col("island") + 1) % ISLANDS).alias("island"), F.slice("population", 1, 1).alias("elite"))
                going = going.join(elite, ["block", "island"]).withColumn("population", F.concat("population", "elite"))
            islands = written(going.select("block", "island", "keys", "lengths", "population").repartition("block", "island").mapInArrow(_evolve(capacity, epoch), epoch_schema), "islands")
            solved.append(islands)
            going = islands.join(islands.where("done").select("block").distinct(), "block", "left_anti")
        every = solved[0]
        for more in solved[1:]:
            every = every.unionByName(more)
        best = (every.groupBy("block").agg(F.max_by(F.struct("keys", "lengths", F.col("population")[0].alias("solution")), F.struct(-F.col("n_sequences"), "quality", -F.col("island"))).alias("best")).select("best.*"))
        laid = written(best.mapInArrow(_laid_out(blocks > 1), "key long, length long, sequence_id long, offset long"), "placements")
        placed.append(laid.where("sequence_id is not null").drop("length"))
        if blocks == 1:
            break
        lengths = laid.where("sequence_id is null").select("key", "length")
    out = placed[0] if placed else lengths.selectExpr("key", "key as sequence_id", "0L as offset")
    for more in placed[1:]:
        out = out.unionByName(more)
    return out


def packed_sequences(docs: DataFrame, vocabulary: str, capacity: int = 4096, end_id: int = 1, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Every document's tokens, placed in sequences of at most ``capacity`` tokens:
    id, piece, start, length, tokens (32-bit little-endian ids), sequence_id, offset.

    A document is its text's ids under the vocabulary file at the local path
    ``vocabulary``, then ``end_id``; only longer ones are cut, into pieces of
    ``capacity`` tokens and a last shorter one.  A null or empty text is the end token
    alone.  Rows with a repeated or missing id are packed like any other.  Other
    columns are ignored."""
    named = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    pieces = written(token_pieces(named, vocabulary, capacity, end_id).withColumn("key", F.monotonically_increasing_id()), "pieces")
    found = join_side(placements(pieces.where(F.col("length") < capacity).select("key", "length"), capacity), "placed")
    return (pieces.join(found, "key", "left")
            .select(F.col("id").alias(id_col), "piece", "start", "length", "tokens", F.coalesce("sequence_id", "key").alias("sequence_id"), F.coalesce("offset", F.lit(0)).alias("offset")))


def packed_documents_job(spark: SparkSession, data_dir: str, vocabulary: str | None = None) -> DataFrame:
    """Where each piece of each document lies in the training sequences, with a
    checksum of its token ids.  The vocabulary defaults to word_bpe_49k.json in the
    folder that TOKENIZER_DIR names."""
    packed = packed_sequences(read_table_files(spark, data_dir, "documents"), vocabulary or os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json"))
    return packed.select("doc_id", "piece", "start", "length", F.crc32("tokens").alias("ids_crc32"), "sequence_id", "offset")
