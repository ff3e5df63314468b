"""Mix sources to target weights by Poisson replication.

Every source has a repetition rate: its target share of the output divided by
its share of the input.  A document appears as often as a Poisson variable of
that mean says, drawn by inverting the distribution at a hash of its id, so a
rerun draws the same copies without any state.  The copies are then spread
over all partitions in random order.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.tables import read_table_files

BROADCAST_SOURCES = 100_000  # rate tables of more sources are joined by a shuffle


def _cumulative(rate: Column) -> Column:
    """P(X <= 0), P(X <= 1), ... of a Poisson variable, up to where it is 1."""
    last = F.ceil(rate + 12 * F.sqrt(rate) + 20).cast("int")
    start = F.struct((-rate).alias("log_p"), F.exp(-rate).alias("total"), F.array(F.exp(-rate)).alias("steps"))

    def step(sofar: Column, k: Column) -> Column:
        log_p = sofar["log_p"] + F.log(rate) - F.log(k.cast("double"))
        total = sofar["total"] + F.exp(log_p)
        return F.struct(log_p.alias("log_p"), total.alias("total"), F.concat(sofar["steps"], F.array(total)).alias("steps"))

    return F.aggregate(F.sequence(F.lit(1), last), start, step, lambda end: end["steps"])


def repetition_rates(docs: DataFrame, source_col: str = "source", weights: dict[str, float] | None = None,
                     evenness: float = 0.3, total: int | None = None) -> DataFrame:
    """(source, documents, rate): how often a document of each source appears
    on average.  ``weights`` are target shares up to a common factor; a source
    without one is left out.  Without weights, shares are those of the input
    raised to ``1 - evenness``.  ``total`` is the expected size of the output;
    by default that of the input."""
    sizes = docs.groupBy(F.coalesce(F.col(source_col).cast("string"), F.lit("")).alias("source")).agg(F.count(F.lit(1)).alias("documents"))
    if weights is None:
        weighted = sizes.withColumn("weight", F.pow(F.col("documents").cast("double"), F.lit(1 - evenness)))
    else:
        given = docs.sparkSession.createDataFrame([(k, float(w)) for k, w in weights.items()], "source string, weight double")
        weighted = sizes.join(given, "source").where("weight > 0")
    all_weights = weighted.agg(F.sum("weight")).first()[0]
    size = total if total is not None else sizes.agg(F.sum("documents")).first()[0]
    return weighted.select("source", "documents", (F.col("weight") / F.lit(all_weights) * F.lit(size) / F.col("documents")).alias("rate"))


def mix_sources(docs: DataFrame, id_col: str = "doc_id", source_col: str = "source", weights: dict[str, float] | None = None,
                evenness: float = 0.3, total: int | None = None, seed: int = 0, copy_col: str = "copy") -> DataFrame:
    """``docs`` with each row repeated to meet the target weights, in random
    order, plus ``copy_col``, 1 for a row's first appearance (an existing column
    of that name is replaced).  See :func:`repetition_rates`.  A null source
    counts as the source ''.  Rows with one id repeat equally often; rows without
    an id are told apart by their texts, so only equal ones do."""
    rates = repetition_rates(docs, source_col, weights, evenness, total).select(F.col("source").alias("_source"), _cumulative(F.col("rate")).alias("_steps"))
    if rates.limit(BROADCAST_SOURCES + 1).count() <= BROADCAST_SOURCES:
        rates = F.broadcast(rates)
    texts = [c for c, kind in docs.dtypes if kind == "string" and c != copy_col]
    own = F.when(F.col(id_col).isNull(), F.xxhash64(F.lit("no id"), *texts)).otherwise(F.xxhash64(F.col(id_col)))
    uniform = F.shiftrightunsigned(F.xxhash64(F.lit(seed), own), 11).cast("double") * F.lit(2.0 ** -53)
    docs = docs.drop(copy_col)
    copies = (docs.join(rates, F.coalesce(F.col(source_col).cast("string"), F.lit("")) == F.col("_source"))
              .withColumn("_times", F.size(F.filter("_steps", lambda p: p <= uniform))).where("_times > 0")
              .select(*docs.columns, F.explode(F.sequence(F.lit(1), F.col("_times"))).alias(copy_col))
              .withColumn("_place", F.xxhash64(F.lit(seed + 1), own, F.col(copy_col))))
    return copies.repartition("_place").sortWithinPartitions("_place").drop("_place")


def mixed_sources_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The corpus with large sources damped and small ones repeated, in random order."""
    return mix_sources(read_table_files(spark, data_dir, "documents"))
