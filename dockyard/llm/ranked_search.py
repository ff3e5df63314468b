"""The best-matching documents of each query text, ranked by shared terms.

Every task indexes its documents in K2-treaps and keeps its best documents for
each query; the best of all tasks are merged at the end.  Collection statistics
come from all documents before any impact is computed, so a score does not
depend on how the documents are dealt out.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.llm.impact_treap import ImpactTreap
from dockyard.llm.tables import written
from dockyard.llm.words import text_blocks, words_of
from dockyard.sources.tables import read_table_files
from dockyard.store import spread

QUERY_TERMS = 500_000  # of queries answered in one pass over the documents; more are answered in further passes
GRID_POSTINGS, GRID_DOCS = 4_000_000, 1 << 16  # a treap holds about this many at most

# terms are runs of ASCII letters and digits and of all characters beyond ASCII
_GAPS = np.array([b < 128 and not chr(b).isalnum() for b in range(256)])


def _query_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        terms = []
        for texts in text_blocks(batch.column("text")):
            words = words_of(texts, gaps=_GAPS)
            bounds = np.searchsorted(words.row, np.arange(len(texts.offsets)))
            terms += [np.unique(words.code[a:b]).view(np.int64) for a, b in zip(bounds, bounds[1:])]
        yield pa.RecordBatch.from_arrays([batch.column("query"), pa.array(terms, pa.list_(pa.int64()))], ["query", "terms"])


def _postings(vocabulary: np.ndarray):
    """Per document its number of terms, and of those in ``vocabulary`` (sorted
    codes) the positions there and the numbers of occurrences."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = vocabulary
        for batch in batches:
            for texts in text_blocks(batch.column("text")):
                n = len(texts.offsets) - 1
                words = words_of(texts, gaps=_GAPS)
                at = np.minimum(np.searchsorted(known, words.code), len(known) - 1)
                hit = known[at] == words.code
                key, count = np.unique(words.row[hit] * len(known) + at[hit], return_counts=True)
                offsets = pa.array(np.searchsorted(key, np.arange(n + 1) * len(known)).astype(np.int32))
                yield pa.RecordBatch.from_arrays([
                    batch.column("id").slice(texts.first_row, n), pa.array(np.bincount(words.row, minlength=n)),
                    pa.ListArray.from_arrays(offsets, pa.array((key % len(known)).astype(np.int32))),
                    pa.ListArray.from_arrays(offsets, pa.array(count.astype(np.int32)))], ["id", "length", "terms", "counts"])
    return run


def _searched(queries: list[tuple[int, np.ndarray, np.ndarray]], n_docs: int, n_terms: int, k: int):
    """Each task's ``k`` best documents for each (number, terms, weights)."""
    def grids(batches: Iterator[pa.RecordBatch]) -> Iterator[list[pa.RecordBatch]]:
        held, postings, docs = [], 0, 0
        for batch in batches:
            own = len(batch.column("terms").flatten())
            if held and (postings + own > GRID_POSTINGS or docs + batch.num_rows > GRID_DOCS):
                yield held
                held, postings, docs = [], 0, 0
            held.append(batch)
            postings, docs = postings + own, docs + batch.num_rows
        if held:
            yield held

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        best: dict[int, list[tuple[int, int]]] = {number: [] for number, _, _ in queries}
        for held in grids(batches):
            table = pa.Table.from_batches(held).combine_chunks()
            length, ids = table["length"].to_numpy(), table["id"].to_numpy()
            each = np.diff(table["terms"].chunk(0).offsets.to_numpy())
            count = table["counts"].chunk(0).flatten().to_numpy().astype(np.int64)
            # documents of similar length lie side by side: their impacts are alike, so ranges have close bounds
            order = np.argsort(length, kind="stable")
            place = np.empty_like(order)
            place[order] = np.arange(len(order))
            norm = 10 + 90 * length * n_docs // n_terms
            impact = 1_000_000_000 * count // (1000 * count + 8 * np.repeat(norm, each))
            treap = ImpactTreap(table["terms"].chunk(0).flatten().to_numpy(), np.repeat(place, each), impact)
            for number, terms, weights in queries:
                best[number] = treap.search(terms, weights, ids[order], best[number], k)
        found = [(number, doc, -negative) for number, own in best.items() for negative, doc in own]
        yield pa.RecordBatch.from_arrays([pa.array(c, pa.int64()) for c in zip(*found)] if found else [pa.array([], pa.int64())] * 3, ["query", "doc", "score"])
    return run


def ranked_search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
                  query_col: str = "item_id", query_text_col: str = "text") -> DataFrame:
    """The ``k`` best documents for each query: (query id, rank from 1, document
    id, score), equal scores by ascending document id.

    Terms are runs of letters and digits, A-Z in lower case.  A document's score sums,
    over the query's distinct terms, rarity times a share that grows with the
    term's occurrences and shrinks with the document's length, in whole numbers.
    Documents that share no term of any weight are left out, so a query may have fewer
    than ``k`` rows, or none.  Null texts have no terms; documents without an id are
    counted but never returned; repeated documents rank one after the other.  Repeated
    query rows (id and text) are one query."""
    spark = docs.sparkSession
    asked = written(queries.select(F.col(query_col).alias("item"), F.col(query_text_col).alias("text")).distinct()
                    .withColumn("query", F.monotonically_increasing_id()), "queries")
    coded = written(asked.mapInArrow(_query_terms, "query long, terms array<long>"), "query_terms")
    passes = math.ceil((coded.agg(F.sum(F.size("terms"))).first()[0] or 0) / QUERY_TERMS)
    texts, parts = docs.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")), []
    for part in range(passes):
        own = coded.where(F.pmod(F.xxhash64("query"), F.lit(passes)) == part).collect()
        vocabulary = np.unique(np.array([t for q in own for t in q["terms"]], np.int64).view(np.uint64))
        if not len(vocabulary):
            continue
        postings = written(texts.mapInArrow(_postings(vocabulary), "id long, length long, terms array<int>, counts array<int>"), "postings")
        n_docs, n_terms = postings.where("length > 0").agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
        if not n_docs:
            continue
        held_by = np.zeros(len(vocabulary), np.int64)
        for term, n in postings.select(F.explode("terms").alias("term")).groupBy("term").count().collect():  # one row per query term
            held_by[term] = n
        weight = np.floor(1000 * np.log((2 * n_docs + 2) / (2 * held_by + 1))).astype(np.int64)
        terms = [(q["query"], np.searchsorted(vocabulary, np.array(q["terms"], np.int64).view(np.uint64))) for q in own]
        sought = [(number, used, weight[used]) for number, at in terms if len(used := at[(held_by[at] > 0) & (weight[at] > 0)])]
        hits = spread(postings.where("id is not null and size(terms) > 0")).mapInArrow(_searched(sought, n_docs, n_terms, k), "query long, doc long, score long")
        parts.append(written(hits, "hits"))
    found = parts[0] if parts else spark.createDataFrame([], "query long, doc long, score long")
    for more in parts[1:]:
        found = found.unionByName(more)
    best = Window.partitionBy("query").orderBy(F.desc("score"), "doc")
    return (found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).join(F.broadcast(asked.select("query", "item")) if asked.count() <= QUERY_TERMS else asked, "query")
            .select(F.col("item").alias(query_col), "rank", F.col("doc").alias(id_col), "score"))


def matching_documents_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The ten documents that match each benchmark item best."""
    return ranked_search(read_table_files(spark, data_dir, "documents"), read_table_files(spark, data_dir, "benchmark"))
