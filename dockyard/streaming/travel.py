"""Alerts for cards that are used in two states within a short time, as a stream.

Each micro-batch appends its transactions and then judges again only the card hours
that they can change: their own, and the next one if they fall near its start.  The
verdicts on these hours are appended too, with an empty one where nothing is left to
report, and the latest verdict on an hour counts.  A late event therefore adds or
changes alerts however late it is, nothing is ever rewritten, and a batch that runs
again after a failure replaces only its own two folders.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.functions.times import hour_start
from dockyard.streaming.topic import PARSED_COLUMNS, first_delivery, valid_transactions

ALERT_COLUMNS = ["txn_id", "card", "event_time", "state", "from_txn_id", "from_time", "from_state"]
EVENTS = ("kpartition int, koffset bigint, kafka_ts timestamp_ntz, txn_id string, card string, terminal string, kind string, amount double, "
          "currency string, event_time timestamp_ntz, state string, city string, batch_id bigint, event_date date")
ALERT = "txn_id string, event_time timestamp_ntz, state string, from_txn_id string, from_time timestamp_ntz, from_state string"
VERDICTS = f"card string, hour timestamp_ntz, alerts array<struct<{', '.join(':'.join(c.split()) for c in ALERT.split(', '))}>>, batch_id bigint"


def hours_within_reach(time: Column, max_minutes: int) -> Column:
    """The hour of an event and all later ones with a moment at most
    ``max_minutes`` after it."""
    last = hour_start(time + F.expr(f"INTERVAL {max_minutes} MINUTES"))
    return F.sequence(hour_start(time), last, F.expr("INTERVAL 1 HOUR"))


def travel_alerts(events: DataFrame, max_minutes: int = 30) -> DataFrame:
    """One row, with its ``hour``, per event (one row per txn_id) that follows an event
    of the same card in another state within ``max_minutes``, and the latest such event.

    States compare trimmed and regardless of case; events without one are ignored.
    Events are ordered by time, then txn_id.  A card's events are compared hour by
    hour, each hour with the end of the one before, so a busy card is spread over many
    tasks."""
    place = F.lower(F.trim("state"))
    near = (events.where(F.trim("state") != "").select("txn_id", "card", "event_time", "state", place.alias("place"))
            .withColumn("hour", F.explode(hours_within_reach(F.col("event_time"), max_minutes))))
    order = Window.partitionBy("card", "hour").orderBy("event_time", "txn_id")
    before = F.lag(F.struct("txn_id", "event_time", "state", "place")).over(order)
    # within a run of events in one state, the latest event elsewhere is the one before the run
    elsewhere = F.last(F.when(F.col("before.place") != F.col("place"), F.col("before")), ignorenulls=True).over(order)
    found = near.withColumn("before", before).withColumn("elsewhere", elsewhere)
    return (found.where(F.col("hour") == hour_start("event_time"))
            .where(F.col("event_time") <= F.col("elsewhere.event_time") + F.expr(f"INTERVAL {max_minutes} MINUTES"))
            .select("txn_id", "card", "event_time", "state", F.col("elsewhere.txn_id").alias("from_txn_id"),
                    F.col("elsewhere.event_time").alias("from_time"), F.col("elsewhere.state").alias("from_state"), "hour"))


def judge_batch(batch: DataFrame, batch_id: int, root: str, max_minutes: int) -> None:
    """Append one batch's transactions and the verdicts on the card hours they touch."""
    spark, own = batch.sparkSession, f"{root}/events/batch_id={batch_id}"
    (valid_transactions(batch).withColumn("event_date", F.to_date("event_time"))
     .write.mode("overwrite").partitionBy("event_date").parquet(own))
    events = spark.read.schema(EVENTS).parquet(f"{root}/events").where(F.col("batch_id") <= batch_id)
    touched = (events.where(F.col("batch_id") == batch_id)
               .select("card", F.explode(hours_within_reach(F.col("event_time"), max_minutes)).alias("hour")).distinct())
    days = [r[0] for r in touched.select(F.explode(F.array(F.to_date("hour"), F.to_date(F.col("hour") - F.expr(f"INTERVAL {max_minutes} MINUTES"))))).distinct().collect()]
    # the events that the touched hours are judged by
    known = (events.where(F.col("event_date").isin(days)).withColumn("hour", F.explode(hours_within_reach(F.col("event_time"), max_minutes)))
             .join(touched, ["card", "hour"], "left_semi").select(*PARSED_COLUMNS).distinct())
    alerts = travel_alerts(first_delivery(known), max_minutes)
    packed = alerts.groupBy("card", "hour").agg(F.collect_list(F.struct(*[c for c in ALERT_COLUMNS if c != "card"])).alias("alerts"))
    touched.join(packed, ["card", "hour"], "left").write.mode("overwrite").parquet(f"{root}/verdicts/batch_id={batch_id}")


def watch_travel(records: DataFrame, root: str, max_minutes: int = 30):
    """Start the query over topic records; everything it keeps is under ``root``."""
    return (records.writeStream.foreachBatch(lambda df, i: judge_batch(df, i, root, max_minutes))
            .option("checkpointLocation", f"{root}/_checkpoint").trigger(availableNow=True).start())


def current_travel_alerts(spark: SparkSession, root: str) -> DataFrame:
    """The alerts as they stand, also while the query runs."""
    verdicts = spark.read.schema(VERDICTS).parquet(f"{root}/verdicts")
    latest = verdicts.groupBy("card", "hour").agg(F.max_by("alerts", "batch_id").alias("alerts"))
    return latest.select("card", F.inline("alerts")).select(*ALERT_COLUMNS)
