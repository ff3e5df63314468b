"""Remove every byte that a string of 200 bytes covers which occurs anywhere
else in the corpus.

Three steps keep the work in proportion to the input:

1. Each 200-byte window belongs to the smallest fingerprint of the shorter
   strings inside it.  Neighbouring windows share it, so a text falls into
   stretches of about seventy windows, and equal windows anywhere belong to
   equal fingerprints.  Counting these settles most of the text: a fingerprint
   that occurs once holds nothing repeated, and a stretch that occurs twice as a
   whole is repeated throughout.
2. The few stretches left are dealt out by fingerprint into shards.  Each shard
   gets a suffix array, and common prefixes of 200 bytes show its repeats.
3. Where one fingerprint's stretches reach over several shards, the ordered
   strings of one shard are looked up in those of the others by binary search.

A fingerprint shared by very many different stretches (next to a passage that
the whole corpus quotes) first has them cut finer, with longer strings inside
the windows, until no large group is left.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.llm.suffixes import repeated_strings
from dockyard.llm.tables import written
from dockyard.llm.words import EXACT, prefix_sums, span_codes, text_blocks
from dockyard.sources.tables import read_table_files

LENGTH = 200
INNER = (64, 152, 184, 196, 200)  # lengths of the strings inside a window, for the first and each finer cut
LARGE_GROUP = 1_000  # different stretches of one fingerprint that stay together
SHARD_BYTES = 1 << 20


def _smallest_within(codes: np.ndarray, width: int) -> np.ndarray:
    """Minimum of every ``width`` neighbouring codes."""
    n = len(codes) - width + 1
    grid = np.concatenate([codes, np.full(-len(codes) % width, ~np.uint64(0))]).reshape(-1, width)
    ahead = np.minimum.accumulate(grid, axis=1).reshape(-1)
    back = np.minimum.accumulate(grid[:, ::-1], axis=1)[:, ::-1].reshape(-1)
    return np.minimum(back[:n], ahead[width - 1:width - 1 + n])


def stretches(data: np.ndarray, offsets: np.ndarray, length: int, inner: int) -> tuple[np.ndarray, ...]:
    """Row, start, stop, fingerprint and code of each run of windows of
    ``length`` bytes whose smallest inner string is the same one, at the same
    place; ``stop`` is the end of the last window.  Equal codes mean equal bytes.
    Of a run of equal stretches (a text that repeats itself), the second stands
    for all that follow."""
    none = np.zeros(0, np.int64)
    empty = none, none, none, none.astype(np.uint64), none.astype(np.uint64)
    if len(data) < length:
        return empty
    sums = prefix_sums(data, EXACT)
    at = np.arange(len(data) - inner + 1)
    codes = span_codes(sums, at, at + inner)
    smallest = _smallest_within(codes, length - inner + 1)
    at = at[:len(smallest)]
    row = np.searchsorted(offsets, at, "right") - 1
    within = at + length <= offsets[row + 1]
    changes = codes[length - inner:] == smallest
    changes[1:] |= (smallest[1:] != smallest[:-1]) | (row[1:] != row[:-1]) | (within[1:] != within[:-1])
    changes[0] = True
    start = np.flatnonzero(changes)
    stop = np.append(start[1:], len(smallest)) - 1 + length
    start, stop = start[within[start]], stop[within[start]]
    if not len(start):
        return empty
    code = span_codes(sums, start, stop)
    again = np.append(False, (code[1:] == code[:-1]) & (start[1:] == stop[:-1] - length + 1))
    first = np.flatnonzero(~(again & np.append(False, again[:-1])))
    last = np.append(first[1:], len(start)) - 1
    return row[start[first]], start[first], stop[last], smallest[start[first]], code[first]


def _cut(inner: int, keep_bytes: bool):
    """Rows (id, text[, base]) -> their stretches; positions count from ``base``."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                row, start, stop, key, code = stretches(texts.data, texts.offsets, LENGTH, inner)
                own = pa.array(row + texts.first_row)
                shift = texts.offsets[row] - (batch.column("base").take(own).to_numpy() if keep_bytes else 0)
                columns = [pa.array(key.view(np.int64)), pa.array(code.view(np.int64)), batch.column("id").take(own),
                           pa.array((start - shift).astype(np.int32)), pa.array((stop - shift).astype(np.int32))]
                if keep_bytes:
                    columns.append(pa.array([texts.data[a:b].tobytes() for a, b in zip(start, stop)], pa.binary()))
                yield pa.RecordBatch.from_arrays(columns, ["key", "code", "id", "start", "stop", "text"][:len(columns)])
    return run


def _sifted(found: DataFrame) -> DataFrame:
    """The stretches that may hold repeats, with ``sure`` (repeated as a whole)
    and ``open`` (its windows are still to be compared with others).  Of equal
    stretches one stays open, as parts of it may be found elsewhere."""
    keys = (found.groupBy("key").agg(F.count(F.lit(1)).alias("n"), F.min("code").alias("low"), F.max("code").alias("high"))
            .where("n > 1").select("key", (F.col("low") == F.col("high")).alias("same")))
    shared = written(found.join(keys, "key"), "stretches")
    mixed = shared.where("not same")
    twice = (mixed.groupBy("code").agg(F.count(F.lit(1)).alias("n"), F.min(F.struct("id", "start")).alias("one")).where("n > 1").select("code", "one"))
    settled = shared.where("same").withColumns({"sure": F.lit(True), "open": F.lit(False)})
    return settled.unionByName(mixed.join(twice, "code", "left").withColumns({
        "sure": F.col("one").isNotNull(), "open": F.coalesce(F.col("one") == F.struct("id", "start"), F.lit(True))}).drop("one")).drop("same", "code")


def _doubtful(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """The bytes of each text's open stretches."""
    for batch in batches:
        for id_, text, spans in zip(batch.column("id").to_pylist(), batch.column("text").cast(pa.binary()).to_pylist(), batch.column("spans").to_pylist()):
            own = [s for s in spans if s["open"]]
            yield pa.RecordBatch.from_arrays([
                pa.array([s["key"] for s in own], pa.int64()), pa.array([id_] * len(own), pa.int64()), pa.array([s["start"] for s in own], pa.int32()),
                pa.array([text[s["start"]:s["stop"]] for s in own], pa.binary())], ["key", "id", "base", "text"])


def _matched(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Repeated spans (id, start, stop) among stretches ordered by fingerprint."""
    def spans(ids: np.ndarray, starts: np.ndarray) -> pa.RecordBatch:
        order = np.lexsort((starts, ids))
        ids, starts = ids[order], starts[order]
        first = np.flatnonzero(np.append(True, (ids[1:] != ids[:-1]) | (starts[1:] > starts[:-1] + 1))[:len(ids)])
        last = np.append(first[1:], len(ids)) - 1 if len(ids) else first
        return pa.RecordBatch.from_arrays([pa.array(ids[first]), pa.array(starts[first].astype(np.int32)), pa.array((starts[last] + LENGTH).astype(np.int32))], ["id", "start", "stop"])

    def shard(rows: list[tuple[int, int, int, bytes]], earlier: list[tuple]) -> tuple[pa.RecordBatch, list[tuple]]:
        key, ids, base, texts = (np.array(x) if k < 3 else x for k, x in enumerate(zip(*rows)))
        size = np.array([len(t) for t in texts])
        data = np.frombuffer(b"".join(texts), np.uint8)
        ends = np.cumsum(size)
        row = np.repeat(np.arange(len(size)), size)
        valid = np.arange(len(data)) + LENGTH <= ends[row]
        repeated, distinct = repeated_strings(data, valid, LENGTH)
        place = lambda at: (ids[row[at]], base[row[at]] + at - (ends - size)[row[at]])
        strings = lambda at: np.lib.stride_tricks.sliding_window_view(data, LENGTH)[at].copy().view(f"S{LENGTH}").reshape(-1)
        found = []
        # strings of the first fingerprint may also be in the shards before
        joined = [x for x in earlier if x[0] == key[0]]
        if joined:
            own = distinct[key[row[distinct]] == key[0]]
            held = strings(own)
            everywhere = np.flatnonzero(valid & (key[row] == key[0]))
            for _, others, other_ids, other_starts in joined:
                at = np.minimum(np.searchsorted(others, held), len(others) - 1)
                same = others[at] == held
                found.append((other_ids[at[same]], other_starts[at[same]]))
                if same.any():
                    common = held[same]
                    mine = strings(everywhere)
                    at = np.minimum(np.searchsorted(common, mine), len(common) - 1)
                    repeated[everywhere[common[at] == mine]] = True
        kept = joined if key[0] == key[-1] else []
        last = distinct[key[row[distinct]] == key[-1]]
        if len(last):
            kept = [*kept, (key[-1], strings(last), *place(last))]
        found.append(place(np.flatnonzero(repeated)))
        return spans(*(np.concatenate(x) for x in zip(*found))), kept

    rows, held, earlier = [], 0, []
    for batch in batches:
        for row in zip(*(batch.column(c).to_pylist() for c in ("key", "id", "base", "text"))):
            rows.append(row)
            held += len(row[3])
            if held >= SHARD_BYTES:
                out, earlier = shard(rows, earlier)
                yield out
                rows, held = [], 0
    if rows:
        yield shard(rows, earlier)[0]


def _without_spans(names: list[str], text_col: str):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, facts = [], []
            for text, spans in zip(batch.column(text_col).cast(pa.binary()).to_pylist(), batch.column("_spans").to_pylist()):
                runs: list[list[int]] = []
                for start, stop in sorted((s["start"], s["stop"]) for s in spans or ()):
                    if runs and start <= runs[-1][1]:
                        runs[-1][1] = max(runs[-1][1], stop)
                    else:
                        runs.append([start, stop])
                whole = text or b""
                rest = b"".join(whole[a:b] for a, b in zip([0, *(r[1] for r in runs)], [*(r[0] for r in runs), len(whole)]))
                texts.append(rest if runs else text)
                facts.append((len(whole), len(whole) - len(rest), len(runs), hashlib.sha256(rest).hexdigest()))
            columns = [pa.array([None if t is None else t.decode("utf-8", "ignore") for t in texts], pa.string()) if n == text_col else batch.column(n) for n in names]
            yield pa.RecordBatch.from_arrays([*columns, *(pa.array(c, t) for c, t in zip(zip(*facts) if facts else [[]] * 4, (pa.int64(),) * 3 + (pa.string(),)))],
                                             [*names, "n_bytes", "n_removed", "n_spans", "kept_sha256"])
    return run


def remove_repeated_text(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """``docs`` with the repeated bytes cut from their texts, and n_bytes,
    n_removed, n_spans (maximal removed runs) and kept_sha256 of the remaining
    bytes (existing columns of these names are replaced).

    A byte goes if a 200-byte string covers it that starts anywhere else too, in
    the same text or another; all copies go, judged on the input.  A cut inside a
    character drops the rest of that character from the text, not from the hash.
    Null text stays null and counts as empty.  Ids are 64-bit integers; rows
    that repeat an id should repeat the text, else each loses the spans of both."""
    docs = docs.drop("n_bytes", "n_removed", "n_spans", "kept_sha256")
    key = F.coalesce(F.col(id_col).cast("long"), F.xxhash64(text_col))
    plain = docs.select(key.alias("id"), F.col(text_col).alias("text"))
    shape = "key long, code long, id long, start int, stop int"
    known = _sifted(plain.mapInArrow(_cut(INNER[0], False), shape))
    marks = known.groupBy("id").agg(F.collect_set(F.struct("start", "stop", "key", "sure", "open")).alias("_spans")).withColumnRenamed("id", "_id")
    marked = written(docs.withColumn("_key", key).join(marks, F.col("_key") == F.col("_id"), "left").drop("_id"), "marked")

    undecided = F.coalesce(F.exists("_spans", lambda s: s["open"]), F.lit(False))
    doubtful = written(marked.where(undecided).select(F.col("_key").alias("id"), F.col(text_col).alias("text"), F.col("_spans").alias("spans"))
                       .mapInArrow(_doubtful, "key long, id long, base int, text binary"), "doubtful")
    found = []
    for inner in INNER[1:]:
        large = doubtful.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where(F.col("n") > LARGE_GROUP).select("key")
        if large.isEmpty():
            break
        finer = _sifted(doubtful.join(large, "key", "left_semi").mapInArrow(_cut(inner, True), shape + ", text binary"))
        found.append(finer.where("sure").select("id", "start", "stop"))
        doubtful = written(doubtful.join(large, "key", "left_anti").unionByName(
            finer.where("open").select("key", "id", F.col("start").alias("base"), "text")), "doubtful")
    spans = doubtful.repartition("key").sortWithinPartitions("key").mapInArrow(_matched, "id long, start int, stop int")
    for more in found:
        spans = spans.unionByName(more)
    spans = spans.groupBy(F.col("id").alias("_id")).agg(F.collect_set(F.struct("start", "stop")).alias("_more"))

    sure = F.transform(F.filter("_spans", lambda s: s["sure"]), lambda s: F.struct(s["start"].alias("start"), s["stop"].alias("stop")))
    decided = marked.where(~undecided).withColumn("_spans", sure)
    rest = marked.where(undecided).join(spans, F.col("_key") == F.col("_id"), "left").withColumn(
        "_spans", F.concat(sure, F.coalesce("_more", F.array().cast("array<struct<start:int,stop:int>>")))).drop("_id", "_more")
    schema = docs.withColumns({"n_bytes": F.lit(0).cast("long"), "n_removed": F.lit(0).cast("long"), "n_spans": F.lit(0).cast("long"), "kept_sha256": F.lit("")}).schema
    return decided.unionByName(rest).drop("_key").mapInArrow(_without_spans(docs.columns, text_col), schema)


def repeated_text_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """How much of each document repeats elsewhere word for word, and what remains."""
    docs = read_table_files(spark, data_dir, "documents").select("doc_id", "text")
    return remove_repeated_text(docs).select("doc_id", "n_bytes", "n_removed", "n_spans", "kept_sha256")


def without_repeated_text(docs: DataFrame) -> DataFrame:
    """``docs`` with repeated passages cut out and n_chars brought up to date;
    documents of which nothing but white space is left go."""
    columns = docs.columns
    cut = remove_repeated_text(docs).where("n_removed = 0 or text rlike '[^ \\t-\\r]'")
    return cut.withColumn("n_chars", F.when(F.col("n_removed") > 0, F.length("text").cast("long")).otherwise(F.col("n_chars"))).select(*columns)
