"""Streams over append-only warehouse tables and change logs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.operators.changes import IMAGE, distinct_changes
from dockyard.sinks.table import current_or_empty, replace_table_atomically


def _one_nan(rows: DataFrame) -> DataFrame:
    """NaN made canonical, so that every NaN compares equal."""
    return rows.select(*(F.when(F.isnan(f.name), F.lit(float("nan"))).otherwise(F.col(f.name)).alias(f.name)
                         if f.dataType.typeName() in ("double", "float") else F.col(f.name) for f in rows.schema.fields))


def read_distinct_rows(spark: SparkSession, out: str, schema: str) -> DataFrame:
    """The rows kept so far, without the folders' own columns."""
    rows = spark.read.schema(schema + ", batch_id bigint, load_date date").parquet(out)
    return rows.drop("batch_id", "load_date")


def add_distinct_rows(batch: DataFrame, batch_id: int, out: str, event_time: str = "loaded_at") -> None:
    """Add the batch's rows that are not under ``out`` yet.  Copies of a row
    share ``event_time``, so only the load dates of the batch are compared, and
    no row is too late.  A replayed batch replaces its own folder."""
    new = _one_nan(batch).distinct().withColumn("load_date", F.to_date(event_time)).persist()
    try:
        dates = [r[0] for r in new.select("load_date").distinct().collect()]
        if batch_id > 0 and dates:
            held = batch.sparkSession.read.schema(f"{', '.join(f'`{f.name}` {f.dataType.simpleString()}' for f in batch.schema.fields)}, batch_id bigint, load_date date").parquet(out)
            fresh = new.subtract(held.where((F.col("batch_id") < batch_id) & F.col("load_date").isin(dates)).select(*new.columns))
        else:
            fresh = new
        fresh.write.mode("overwrite").partitionBy("load_date").parquet(f"{out}/batch_id={batch_id}")
    finally:
        new.unpersist()


def run_distinct_rows(rows: DataFrame, out: str, checkpoint: str, event_time: str = "loaded_at"):
    """Keep each distinct row once in Parquet under ``out``, however the rows
    are split into batches and however often the query restarts."""
    return (rows.writeStream.foreachBatch(lambda df, i: add_distinct_rows(df, i, out, event_time))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


STATE_SCHEMA = ("uniqueid bigint, op string, drugname string, brand string, price double, "
                "change_id bigint, changed_at timestamp_ntz")


def merge_change_batch(batch: DataFrame, table: str, root: str) -> None:
    """Merge one batch of changes into the change-state table: per drug the
    change with the greatest (changed_at, change_id) wins, deletes included
    as tombstones, so a late older change can never revive a deleted drug.
    Idempotent: a replayed batch gives the same table."""
    spark = batch.sparkSession
    state = current_or_empty(spark, table, STATE_SCHEMA).select(
        "uniqueid", "op", *IMAGE, "change_id", "changed_at")
    new = distinct_changes(batch).select("uniqueid", "op", *IMAGE, "change_id", "changed_at")
    touched = new.select("uniqueid").distinct()
    untouched = state.join(touched, "uniqueid", "left_anti")
    both = state.join(touched, "uniqueid", "left_semi").unionByName(new)
    packed = F.struct("changed_at", "change_id", "op", *IMAGE)
    winners = both.groupBy("uniqueid").agg(F.max(packed).alias("_c")).select(
        "uniqueid", "_c.op", *[f"_c.{c}" for c in IMAGE], "_c.change_id", "_c.changed_at")
    replace_table_atomically(untouched.unionByName(winners), table, root)


def run_change_merge(changes: DataFrame, table: str, root: str, checkpoint: str):
    """Keep ``table`` current from a stream of changes (one merge per batch)."""
    return (changes.writeStream.foreachBatch(lambda df, i: merge_change_batch(df, table, root))
            .option("checkpointLocation", checkpoint).trigger(availableNow=True).start())


def current_drugs(spark: SparkSession, table: str) -> DataFrame:
    """The live drug table: the change state without deleted drugs."""
    return spark.table(table).where(F.col("op") != "D").select(
        "uniqueid", *IMAGE, "change_id", "changed_at")

