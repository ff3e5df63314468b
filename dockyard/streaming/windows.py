"""Event-time window totals of the live transactions, as a stream.

Every micro-batch is landed first (``streaming.landing``), which removes
redeliveries for good.  A window closes once every partition of the topic has
delivered all records up to an hour after its end: by the lateness rule nothing
that arrives later can count.  Closed windows are totalled from the
landed rows and written once.  As arrival times decide, not a watermark, an
event is dropped only for being late, never for the way the topic is split
into batches.

What is still to come is known in one of three ways: from the landed topic files
themselves, which may be read in any order; from a source that delivers each partition
in order, as Kafka does; or else from the offsets, which then must have no gaps.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.plans.live import window_totals
from dockyard.streaming.landing import TopicStore, land_batch, read_landed

WINDOW_COLUMNS = "window_start timestamp_ntz, window_end timestamp_ntz, state string, txn_count bigint, amount_total double"
PROGRESS_COLUMNS = "kpartition int, low bigint, high bigint, records bigint, arrived timestamp_ntz, closed timestamp_ntz"
OFFSET_COLUMNS = "kpartition int, koffset bigint, batch_id bigint"
LATEST = "INTERVAL 1 HOUR"  # after its event, a record that arrives later is not counted


def _between(spark: SparkSession, store: TopicStore, after, until, minutes: int) -> DataFrame:
    """Totals of the windows that end after ``after`` and by ``until`` (None: no
    bound), from the event dates concerned."""
    rows = read_landed(spark, store)
    if after is not None:
        rows = rows.where(F.col("event_date") >= F.to_date(F.lit(after) - F.expr(f"INTERVAL {minutes} MINUTES")))
    if until is not None:
        rows = rows.where(F.col("event_date") <= F.to_date(F.lit(until)))
    totals = window_totals(rows, minutes)
    if after is not None:
        totals = totals.where(F.col("window_end") > F.lit(after))
    return totals if until is None else totals.where(F.col("window_end") <= F.lit(until))


def _progress(spark: SparkSession, root: str, batch_id: int) -> DataFrame:
    """How far each topic partition had come after the batch before."""
    if batch_id == 0:
        return spark.createDataFrame([], PROGRESS_COLUMNS)
    return spark.read.schema(PROGRESS_COLUMNS).parquet(f"{root}/progress/after={batch_id - 1}")


def _first_missing(batch: DataFrame, batch_id: int, root: str, landed: DataFrame, closed):
    """Arrival time of the first record of the topic files that no batch had yet."""
    batch.select("kpartition", "koffset").write.mode("overwrite").parquet(f"{root}/offsets/batch_id={batch_id}")
    seen = batch.sparkSession.read.schema(OFFSET_COLUMNS).parquet(f"{root}/offsets").where(F.col("batch_id") <= batch_id)
    # all that arrived on the topic before the last closing time is there already
    open_records = landed if closed is None else landed.where(F.col("kafka_ts") >= F.lit(closed) + F.expr(LATEST))
    return open_records.join(seen, ["kpartition", "koffset"], "left_anti").agg(F.min("kafka_ts")).first()[0]


def close_windows(batch: DataFrame, batch_id: int, root: str, partitions: int, minutes: int, landed: DataFrame | None = None,
                  in_order: bool = False) -> None:
    """Land one batch and write the windows it closes.  A replayed batch
    replaces its own output."""
    spark, store = batch.sparkSession, TopicStore(f"{root}/topic")
    land_batch(batch, batch_id, store)
    before = _progress(spark, root, batch_id)
    closed = before.agg(F.max("closed")).first()[0]
    own = batch.select("kpartition", F.col("koffset").alias("low"), F.col("koffset").alias("high"), F.lit(1).cast("long").alias("records"), F.col("kafka_ts").alias("arrived"))
    arrived = (own.unionByName(before.drop("closed")).groupBy("kpartition")
               .agg(F.min("low").alias("low"), F.max("high").alias("high"), F.sum("records").alias("records"), F.max("arrived").alias("arrived")))
    whole = F.lit(True) if in_order or landed is not None else F.col("records") == F.col("high") - F.col("low") + 1
    known, complete, least = arrived.agg(F.count(F.lit(1)), F.count(F.when(whole, 1)), F.min("arrived")).first()
    if landed is not None:
        missing = _first_missing(batch, batch_id, root, landed, closed)
        least = min(t for t in (least, missing) if t is not None) if known else None
    elif known > partitions:
        raise ValueError(f"the topic has at least {known} partitions, not {partitions}")
    elif complete < partitions:
        least = None
    until = closed if least is None else max(t for t in (closed, least - _dt.timedelta(hours=1)) if t is not None)
    newly = _between(spark, store, closed, until, minutes) if until != closed else spark.createDataFrame([], WINDOW_COLUMNS)
    newly.write.mode("overwrite").parquet(f"{root}/closed/batch_id={batch_id}")
    arrived.withColumn("closed", F.lit(until).cast("timestamp_ntz")).write.mode("overwrite").parquet(f"{root}/progress/after={batch_id}")


def land_window_totals(records: DataFrame, root: str, partitions: int = 12, minutes: int = 5, landed: DataFrame | None = None,
                       in_order: bool = False):
    """Start the query over topic records.  Closed windows are under ``root``/closed.

    ``landed``: the files that ``records`` streams, read as a table.  Without it,
    ``partitions`` is the topic's number of partitions, and ``in_order`` says that the
    source delivers each of them by offset; more partitions are an error."""
    return (records.writeStream.foreachBatch(lambda df, i: close_windows(df, i, root, partitions, minutes, landed, in_order))
            .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def remaining_windows(spark: SparkSession, root: str, minutes: int = 5) -> DataFrame:
    """At the end of a finite input: the closed windows, and the totals of those
    still open."""
    closed = spark.read.schema(PROGRESS_COLUMNS).parquet(f"{root}/progress").agg(F.max("closed")).first()[0]
    emitted = spark.read.schema(WINDOW_COLUMNS).parquet(f"{root}/closed").drop("batch_id")
    return emitted.unionByName(_between(spark, TopicStore(f"{root}/topic"), closed, None, minutes))
