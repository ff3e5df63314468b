"""Near-duplicate documents: SuperMinHash signatures, banding, verification
on full shingle sets and union-find grouping.

Documents with equal shingle sets form one class and go on as one row, so a
text copied a million times costs no more than one text.  Each band bucket
has a few meeting points: the member that shares the most buckets with others,
which is usually the text that the rest was copied from, and some drawn at
random.  The others are compared with these, never with each other, so a bucket
of any size gives a linear number of pairs.  Two similar documents share about a
third of the bands, and every band draws other meeting points, so they meet
directly or through a chain of confirmed links.  Where a bucket still holds
several groups, like a large family and a copy of just one member, or many letters
around one notice, an exact join on rare shingles finds the links between them.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import islice

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.superminhash import band_codes, signatures
from dockyard.llm.tables import join_side, written
from dockyard.llm.words import mix, shingle_sets
from dockyard.operators.components import connected_components
from dockyard.sources.tables import read_table_files

SLOTS, BANDS = 128, 32
MEETING_POINTS = 4  # drawn in each bucket, besides the member with the most company
COMMON = 256  # a shingle that more documents hold does not bring two of them together by itself
_BLOCK_SETS = 256


def _sketches(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sets = shingle_sets(batch.column("text"), size)
            for first in range(0, batch.num_rows, _BLOCK_SETS):
                own = list(islice(sets, _BLOCK_SETS))
                lengths = np.array([len(s) for s in own])
                bands = band_codes(signatures(np.concatenate(own), np.repeat(np.arange(len(own)), lengths),
                                              len(own), SLOTS), BANDS)
                # order-free sum of mixed fingerprints: equal for equal sets
                codes = np.array([int(mix(s).sum(dtype=np.uint64)) if len(s) else 0 for s in own], np.uint64)
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(first, len(own)), pa.array(lengths, pa.int64()),
                    pa.array(codes.view(np.int64), pa.int64(), mask=lengths == 0),
                    pa.FixedSizeListArray.from_arrays(pa.array(bands.reshape(-1).view(np.int64)), BANDS).cast(
                        pa.list_(pa.int64()))], ["id", "n_shingles", "set_code", "bands"])
    return run


def _confirmed(size: int, percent: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            similar = [100 * (both := len(np.intersect1d(a, b, assume_unique=True))) >= percent * (len(a) + len(b) - both)
                       for a, b in zip(shingle_sets(batch.column("a_text"), size), shingle_sets(batch.column("b_text"), size))]
            yield pa.RecordBatch.from_arrays([batch.column("a"), batch.column("b")], ["a", "b"]).filter(pa.array(similar, pa.bool_()))
    return run


def _verified(pairs: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """The pairs (a, b) whose full shingle sets are similar enough."""
    a = texts.select(F.col("id").alias("a"), F.col("text").alias("a_text"))
    b = texts.select(F.col("id").alias("b"), F.col("text").alias("b_text"))
    return pairs.select("a", "b").join(a, "a").join(b, "b").mapInArrow(_confirmed(size, percent), pairs.select("a", "b").schema)


def _forests(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
    """Union-find over one partition's links: each node once, with its root."""
    parent: dict[int, int] = {}

    def root(x: int) -> int:
        while (up := parent.setdefault(x, x)) != x:
            parent[x] = parent[up]
            x = up
        return x

    for frame in frames:
        for a, b in zip(frame["a"].tolist(), frame["b"].tolist()):
            a, b = root(a), root(b)
            parent[max(a, b)] = min(a, b)
    nodes = list(parent)
    yield pd.DataFrame({"src": nodes, "dst": [root(x) for x in nodes]}, dtype="int64")


def _groups(links: DataFrame) -> DataFrame:
    """(node, component) of the links: forests of single partitions first,
    joined into components across partitions."""
    return connected_components(links.mapInPandas(_forests, "src long, dst long"))


def _shingle_rows(size: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for doc, own in zip(batch.column("id").to_pylist(), shingle_sets(batch.column("text"), size)):
                yield pa.RecordBatch.from_arrays([pa.array(own.view(np.int64)), pa.array(np.full(len(own), doc, np.int64))], ["shingle", "id"])
    return run


def _pairs_apart(entries: DataFrame, groups: DataFrame, texts: DataFrame, size: int, percent: int) -> DataFrame:
    """All pairs (a, b), a < b, of one bucket but different groups that can be
    similar enough; every such link between two groups is among them.

    Order the shingles of these documents by how many hold them, rarest first.  The
    first shingle that two similar documents share then stands early in both: before
    it lies at most the part that they may differ in.  If few documents hold it, a
    join on such early shingles finds the pair.  If many do, the two share nothing but
    common shingles, and what else they hold only parts them.  One of the two then holds
    very little else, which few documents do that are not in one group already."""
    placed = (entries.join(groups.withColumnRenamed("node", "id"), "id", "left")
              .select("band", "id", "n_shingles", F.coalesce("component", "id").alias("group")))
    split = placed.groupBy("band").agg(F.min("group").alias("least"), F.max("group").alias("most")).where("least < most").select("band")
    buckets = written(placed.join(split, "band"), "buckets")
    members = written(buckets.select("id", "n_shingles", "group").distinct(), "members")
    shingles = written(texts.join(members.select("id"), "id", "left_semi").mapInArrow(_shingle_rows(size), "shingle long, id long"), "shingles")
    holders = shingles.groupBy("shingle").agg(F.count(F.lit(1)).alias("holders")).where("holders > 1")
    shared = written(shingles.join(holders, "shingle"), "shared")

    own = Window.partitionBy("id")
    early = (shared.withColumn("place", F.row_number().over(own.orderBy("holders", "shingle"))).withColumn("n_shared", F.count(F.lit(1)).over(own))
             .where(F.col("holders") <= COMMON).join(members, "id")
             .where(F.col("n_shingles") - F.col("n_shared") + F.col("place") <= F.col("n_shingles") - F.ceil(F.col("n_shingles") * percent / 100) + 1)
             .select("shingle", "id", "n_shingles", "group"))
    a, b = (early.toDF("shingle", k, f"n_{k}", f"group_{k}") for k in "ab")
    rare = a.join(b, "shingle").where("a < b and group_a != group_b").where(100 * F.least("n_a", "n_b") >= percent * F.greatest("n_a", "n_b"))

    parts = (members.join(shared.where(F.col("holders") > COMMON).groupBy("id").agg(F.count(F.lit(1)).alias("common")), "id")
             .select("id", "common", (F.col("n_shingles") - F.col("common")).alias("other")))
    able = written(buckets.join(parts.where(100 * F.col("common") >= percent * (F.col("common") + F.col("other"))), "id")
                   .select("band", "id", "group", "common", "other"), "able")
    a, b = (able.toDF("band", k, f"group_{k}", f"common_{k}", f"other_{k}") for k in "ab")
    plain = (a.where(100 * F.col("common_a") >= percent * (F.col("common_a") + 2 * F.col("other_a"))).join(b, "band").where("group_a != group_b")
             .where(100 * F.least("common_a", "common_b") >= percent * (F.greatest("common_a", "common_b") + F.col("other_a") + F.col("other_b"))))
    return rare.select("a", "b").unionByName(plain.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))).distinct()


def near_duplicates(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", size: int = 5,
                    percent: int = 75) -> DataFrame:
    """Per row: id, n_shingles, component_id (smallest id of the group of
    linked documents) and kept (is it that smallest one).

    Two documents are linked if ``100 * |A & B| >= percent * |A | B|`` for their
    sets of ``size``-word shingles.  A shorter document has its whole word
    sequence as one shingle.  Documents with null or blank text link with
    nothing and are kept.  Repeated ids are one document with several rows.
    Ids are 64-bit integers.  Other columns are ignored."""
    docs = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text"))
    sketches = written(docs.mapInArrow(_sketches(size), "id long, n_shingles long, set_code long, bands array<long>"), "sketches")
    full = sketches.where("set_code is not null and id is not null")
    classes = full.groupBy("set_code").agg(F.min("id").alias("id"))
    entries = (full.join(classes.select("id", "set_code"), ["id", "set_code"], "left_semi")
               .select("id", "n_shingles", F.explode("bands").alias("band")))
    sizes = entries.groupBy("band").agg(F.count(F.lit(1)).alias("size")).where("size > 1")
    company = entries.join(sizes, "band").groupBy("id").agg(F.sum("size").alias("company"))
    drawn = [F.min(F.struct(F.xxhash64("id", "band", F.lit(k)), "id"))["id"] for k in range(MEETING_POINTS)]
    meeting = (entries.join(company, "id").groupBy("band").agg(F.array_distinct(F.array(F.max(F.struct("company", "id"))["id"], *drawn)).alias("points"))
               .select("band", F.explode("points").alias("b")))
    pairs = written(entries.join(meeting, "band").where("id != b").groupBy(F.col("id").alias("a"), "b")
                    .agg(F.count(F.lit(1)).alias("shared")), "pairs")
    compared = join_side(pairs.select(F.explode(F.array("a", "b")).alias("id")).distinct(), "compared")
    texts = written(docs.join(compared, "id").dropDuplicates(["id"]), "texts")

    likeliest = pairs.groupBy("a").agg(F.max(F.struct("shared", "b")).alias("m")).select("a", F.col("m.b").alias("b"))
    links = written(_verified(likeliest, texts, size, percent), "links")
    groups = written(_groups(links), "groups")
    # the other pairs matter only between documents that are still apart
    a, b = groups.toDF("a", "a_group"), groups.toDF("b", "b_group")
    apart = (pairs.join(likeliest, ["a", "b"], "left_anti").join(a, "a", "left").join(b, "b", "left")
             .where(F.coalesce("a_group", "a") != F.coalesce("b_group", "b")))
    more = written(_verified(apart, texts, size, percent), "links")
    if not more.isEmpty():
        links = links.unionByName(more)
        groups = written(_groups(links), "groups")
    compared_before = pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b"))
    rest = _pairs_apart(entries, groups, texts, size, percent).join(compared_before, ["a", "b"], "left_anti")
    last = written(_verified(rest, texts, size, percent), "links")
    if not last.isEmpty():
        groups = _groups(links.unionByName(last))

    named = classes.join(groups.withColumnRenamed("node", "id"), "id", "left").select("set_code", F.coalesce("component", "id").alias("component_id"))
    return (sketches.select("id", "n_shingles", "set_code").join(named, "set_code", "left")
            .select(F.col("id").alias(id_col), "n_shingles", F.coalesce("component_id", "id").alias("component_id"))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("component_id"))))


def near_duplicates_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Which documents are near copies of which, and the one of each group to keep."""
    return near_duplicates(read_table_files(spark, data_dir, "documents"))


def without_near_duplicates(docs: DataFrame) -> DataFrame:
    """``docs`` with one row of each near-duplicate group left: the one with the
    smallest doc_id, or any one of several with that id.  Rows without an id are
    compared like others and give way to rows with one.  Rows without text stay."""
    # ids may be missing or repeated, so the rows get numbers of their own
    numbered = written(docs.withColumn("_row", F.monotonically_increasing_id()), "numbered")
    groups = written(near_duplicates(numbered, "_row").select("_row", "component_id"), "groups")
    first = (groups.join(numbered.select("_row", "doc_id"), "_row").groupBy("component_id")
             .agg(F.min(F.struct(F.isnull("doc_id"), "doc_id", "_row"))["_row"].alias("_row")))
    extra = join_side(groups.select("_row").join(first, "_row", "left_anti"), "extra")
    return numbered.join(extra, "_row", "left_anti").select(*docs.columns)
