"""The tree of shared conversation beginnings, built by peeling last turns.

A node is a distinct sequence of first turns; the conversations that start
with it are its members.  Work starts at the greatest depth.  At each depth the
conversations that end there join the nodes that survived from below, equal
sequences merge into one node, its last turn is stripped, and the shorter
sequence goes on.  A conversation thus takes part as a row of its own only until
it meets another one, and every count is final when its node is found.

A sequence is known by two 64-bit codes, each the exclusive or of one code per
turn and position.  Stripping a turn is one more exclusive or, so no list of
turns is ever carried along, and the data moved grows with the number of turns.
"""

from __future__ import annotations

import hashlib
from collections import defaultdict
from collections.abc import Iterator

import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from dockyard.llm.tables import written
from dockyard.store import new_dir

LONG_TAIL_TURNS = 20_000  # the deepest levels, together at most this many turns, are peeled in one pass
IDS_IN_CHUNK = 4096

_ENTRY = "a long, b long, conv long, n_convs long, n_children long, n_leaves long, saved_bytes long"
_NODE = f"depth long, {_ENTRY}, up_a long, up_b long"


def _coded_turns(turns: DataFrame) -> DataFrame:
    """(conv, depth, turn_a, turn_b, n_bytes, a, b): each turn with its position
    and codes; a and b, the codes of the whole conversation, only on its last turn."""
    role, text = F.coalesce("role", F.lit("")), F.coalesce("text", F.lit(""))
    short = turns.select("conv", "turn", F.xxhash64(role, text).alias("x"), F.xxhash64(F.lit(1), text, role).alias("y"),
                         F.octet_length(text).cast("long").alias("n_bytes"))
    own = Window.partitionBy("conv")
    placed = (short.withColumn("depth", F.row_number().over(own.orderBy(F.col("turn").asc_nulls_first(), "x", "y")).cast("long"))
              .withColumn("turn_a", F.xxhash64("depth", "x", "y")).withColumn("turn_b", F.xxhash64("y", "x", "depth")))
    last = F.col("depth") == F.count(F.lit(1)).over(own)
    return placed.select("conv", "depth", "turn_a", "turn_b", "n_bytes", F.when(last, F.bit_xor("turn_a").over(own)).alias("a"),
                         F.when(last, F.bit_xor("turn_b").over(own)).alias("b"))


def _merged(entries: DataFrame) -> DataFrame:
    """One row per sequence; a childless one is a leaf."""
    return (entries.groupBy("a", "b").agg(F.min("conv").alias("conv"), *(F.sum(c).alias(c) for c in ("n_convs", "n_children", "n_leaves", "saved_bytes")))
            .withColumn("n_leaves", F.greatest("n_leaves", F.lit(1))))


def _ended(turns: DataFrame) -> DataFrame:
    """Conversations as they enter, at their last turn."""
    return turns.where("a is not null").selectExpr("a", "b", "conv", "1L as n_convs", "0L as n_children", "0L as n_leaves", "0L as saved_bytes")


def _stripped(nodes: DataFrame) -> DataFrame:
    """What nodes hand to the sequence that is one turn shorter."""
    return nodes.selectExpr("up_a as a", "up_b as b", "conv", "n_convs", "1L as n_children", "n_leaves", "saved_bytes")


def _peel_tail(above: int):
    """Peel all turns below depth ``above`` in one pass.  A partition has all
    such turns of the conversations that agree up to that depth."""
    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        turn, ended = {}, defaultdict(list)
        for frame in frames:
            for conv, depth, turn_a, turn_b, n_bytes, last, a, b in frame.itertuples(index=False):
                turn[conv, depth] = turn_a, turn_b, n_bytes
                if last:
                    ended[depth].append((conv, a, b))
        found, level = [], {}

        def enter(into: dict, key: tuple[int, int], conv: int, *counts: int) -> None:
            known = into.get(key)
            into[key] = (min(conv, known[0]), *map(sum, zip(counts, known[1:]))) if known else (conv, *counts)

        for depth in range(max(ended, default=above), above, -1):
            for conv, a, b in ended[depth]:
                enter(level, (a, b), conv, 1, 0, 0, 0)
            shorter: dict = {}
            for (a, b), (conv, n, children, leaves, saved) in level.items():
                turn_a, turn_b, n_bytes = turn[conv, depth]
                up, leaves, saved = (a ^ turn_a, b ^ turn_b), max(leaves, 1), saved + (n - 1) * n_bytes
                found.append((depth, a, b, conv, n, children, leaves, saved, *up))
                enter(shorter, up, conv, n, 1, leaves, saved)
            level = shorter
        yield pd.DataFrame(found, columns=[c.split()[0] for c in _NODE.split(", ")])
    return run


def _id_list_hashes(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Chunks of one node's ids in order -> the SHA-256 of the whole list.  Only
    the running hash is kept, whatever the length of the list."""
    node, running = None, hashlib.sha256()

    def row(ready: list) -> pa.RecordBatch:
        return pa.RecordBatch.from_pylist(ready, pa.schema([("depth", pa.int64()), ("a", pa.int64()), ("b", pa.int64()), ("ends_sha256", pa.string())]))

    for batch in batches:
        ready = []
        for depth, a, b, ids in zip(*(batch.column(c).to_pylist() for c in ("depth", "a", "b", "ids"))):
            if (depth, a, b) == node:
                running.update(b"," + ids.encode())
                continue
            if node:
                ready.append(dict(zip(("depth", "a", "b"), node)) | {"ends_sha256": running.hexdigest()})
            node, running = (depth, a, b), hashlib.sha256(ids.encode())
        yield row(ready)
    if node:
        yield row([dict(zip(("depth", "a", "b"), node)) | {"ends_sha256": running.hexdigest()}])


def _end_lists(ends: DataFrame) -> DataFrame:
    """(depth, a, b, ends_sha256) of the conversations (conv) that end at each node."""
    ids = F.array_join(F.transform(F.array_sort(F.collect_list("conv")), lambda c: c.cast("string")), ",")
    chunks = ends.groupBy("depth", "a", "b", F.floor(F.col("conv") / IDS_IN_CHUNK).alias("chunk")).agg(ids.alias("ids"))
    return (chunks.repartition("depth", "a", "b").sortWithinPartitions("depth", "a", "b", "chunk")
            .mapInArrow(_id_list_hashes, "depth long, a long, b long, ends_sha256 string"))


def prefix_tree(turns: DataFrame, conversations: DataFrame | None = None, conv_col: str = "conv_id", turn_col: str = "turn",
                role_col: str = "role", text_col: str = "text") -> DataFrame:
    """One row per distinct beginning (role and text of the first ``depth`` turns;
    depth 0: no turns) of the conversations in ``turns``.

    conv_id: its smallest member, which together with depth names the sequence;
    parent_conv_id: the same of the sequence without its last turn, null at depth 0;
    n_convs: members; n_children: distinct next turns; n_leaves: sequences below it,
    or itself, that nothing continues; saved_bytes: UTF-8 bytes of last texts that
    repeat within its subtree and so need to be processed only once;
    ends_sha256: hash of the ids, ascending and joined by commas, of the members
    that have no more turns.

    Turns are ordered by number, null first; turns with one number keep one fixed
    order, repeated rows are turns of their own.  A null role or text is empty; rows
    without a conversation id are ignored.  ``conversations`` may list ids
    that have no turns.  Without any conversation there are no rows."""
    turns = turns.select(F.col(conv_col).cast("long").alias("conv"), F.col(turn_col).alias("turn"), F.col(role_col).alias("role"), F.col(text_col).alias("text")).where("conv is not null")
    coded = written(_coded_turns(turns), "turns")
    counts = dict(coded.groupBy("depth").count().collect())  # a row per level
    last, tail = max(counts, default=0), 0
    while last and tail + counts[last] <= LONG_TAIL_TURNS and last > 1:
        tail += counts[last]
        last -= 1

    spark, levels = coded.sparkSession, new_dir(coded.sparkSession, "levels")
    coded.where(F.col("depth") <= last).hint("rebalance", "depth").write.partitionBy("depth").parquet(levels)
    found, entries = [], None
    if tail:
        deep = F.col("depth") > last
        long = coded.where(deep & F.col("a").isNotNull()).select("conv", F.col("a").alias("all_a"), F.col("b").alias("all_b"))
        # what remains of a conversation's code without its deep turns is the code of its first ``last`` turns
        meets = (coded.where(deep).groupBy("conv").agg(F.bit_xor("turn_a").alias("x"), F.bit_xor("turn_b").alias("y")).join(long, "conv")
                 .select("conv", "all_a", "all_b", F.col("all_a").bitwiseXOR(F.col("x")).alias("x"), F.col("all_b").bitwiseXOR(F.col("y")).alias("y")))
        deepest = (coded.where(deep).join(meets, "conv").repartition("x", "y")
                   .select("conv", "depth", "turn_a", "turn_b", "n_bytes", F.col("a").isNotNull().alias("last"), F.col("all_a").alias("a"), F.col("all_b").alias("b")))
        found.append(written(deepest.mapInPandas(_peel_tail(last), _NODE), "nodes"))
        entries = _stripped(found[-1].where(F.col("depth") == last + 1))
    for depth in range(last, 0, -1):
        level = spark.read.parquet(levels).where(F.col("depth") == depth).drop("depth")
        entries = _ended(level).unionByName(entries) if entries else _ended(level)
        nodes = (_merged(entries).join(level.select("conv", "turn_a", "turn_b", "n_bytes"), "conv")
                 .select(F.lit(depth).cast("long").alias("depth"), "a", "b", "conv", "n_convs", "n_children", "n_leaves",
                         (F.col("saved_bytes") + (F.col("n_convs") - 1) * F.col("n_bytes")).alias("saved_bytes"),
                         F.col("a").bitwiseXOR(F.col("turn_a")).alias("up_a"), F.col("b").bitwiseXOR(F.col("turn_b")).alias("up_b")))
        found.append(written(nodes, "nodes"))
        entries = _stripped(found[-1])

    ends = coded.where("a is not null").select("depth", "a", "b", "conv")
    if conversations is not None:
        silent = (conversations.select(F.col(conv_col).cast("long").alias("conv")).where("conv is not null").distinct()
                  .join(ends.select("conv"), "conv", "left_anti").selectExpr("0L as depth", "0L as a", "0L as b", "conv"))
        ends = ends.unionByName(silent)
        entries = _ended(silent).unionByName(entries) if entries else _ended(silent)
    if entries:
        found.append(written(_merged(entries).selectExpr("0L as depth", "*", "null as up_a", "null as up_b"), "nodes"))
    nodes = found[0] if found else spark.createDataFrame([], _NODE)
    for more in found[1:]:
        nodes = nodes.unionByName(more)
    parents = nodes.select((F.col("depth") + 1).alias("depth"), F.col("a").alias("up_a"), F.col("b").alias("up_b"), F.col("conv").alias("parent_conv_id"))
    return (nodes.join(parents, ["depth", "up_a", "up_b"], "left").join(_end_lists(ends), ["depth", "a", "b"], "left")
            .select(F.col("conv").alias(conv_col), "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_bytes",
                    F.coalesce("ends_sha256", F.sha2(F.lit(""), 256)).alias("ends_sha256")))
