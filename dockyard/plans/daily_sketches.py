"""Distinct patients per drug over any period, from stored daily summaries.

A summary is a mergeable sketch of the patients who received a drug on one day.  Each
load adds sketches for the days its visits fall on, late ones included, and touches
nothing else; adding the same visits twice changes no estimate, so a failed load can
simply run again.  Periods merge the sketches of their days and never read a visit.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir

SKETCH_BITS = 14  # 2**14 registers: a standard error of 0.8 %, at most 16 KB for a drug and day
SKETCHES = "drugid bigint, patients binary, visit_date date"


def add_visits(visits: DataFrame, path: str) -> None:
    """Add the patients of ``visits`` to the daily summaries under ``path``."""
    daily = (visits.where(F.col("drugid").isNotNull()).groupBy("drugid", F.to_date("visit_ts").alias("visit_date"))
             .agg(F.hll_sketch_agg("patientid", SKETCH_BITS).alias("patients")))
    daily.hint("rebalance", "visit_date").write.mode("append").partitionBy("visit_date").parquet(path)


def daily_summaries(spark: SparkSession, path: str) -> DataFrame:
    """One sketch per drug and day, whatever the number of loads that added to it."""
    stored = spark.read.schema(SKETCHES).parquet(path)
    return stored.groupBy("drugid", "visit_date").agg(F.hll_union_agg("patients").alias("patients"))


def patients_in_period(spark: SparkSession, path: str, first: _dt.date, last: _dt.date) -> DataFrame:
    """Estimated distinct patients of each drug from ``first`` to ``last``; only the
    summaries of these days are read."""
    stored = spark.read.schema(SKETCHES).parquet(path).where(F.col("visit_date").between(first, last))
    return stored.groupBy("drugid").agg(F.hll_sketch_estimate(F.hll_union_agg("patients")).alias("patients"))


def rolling_patients(spark: SparkSession, path: str, periods: tuple[int, ...] = (7, 28)) -> DataFrame:
    """For each drug and day with visits, the estimated distinct patients of the
    ``periods`` (in days) that end with it."""
    def ending(days: int):
        return Window.partitionBy("drugid").orderBy(F.unix_date("visit_date")).rangeBetween(1 - days, 0)
    return daily_summaries(spark, path).select("drugid", "visit_date", *(
        F.hll_sketch_estimate(F.hll_union_agg("patients").over(ending(days))).alias(f"patients_{days}d") for days in periods))


def rolling_patients_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinct patients per drug in the last 7 and 28 days, for every day with visits."""
    path = new_dir(spark, "daily_patients")
    add_visits(read_table_files(spark, data_dir, "patients"), path)
    return rolling_patients(spark, path)


EXACT_ROLLING_PATIENTS_SQL = """
WITH v AS (SELECT DISTINCT drugid, CAST(visit_ts AS DATE) AS visit_date, patientid FROM patients WHERE drugid IS NOT NULL),
d AS (SELECT DISTINCT drugid, visit_date FROM v)
SELECT d.drugid, d.visit_date, count(DISTINCT patientid) FILTER (WHERE v.visit_date > d.visit_date - 7) AS patients_7d, count(DISTINCT patientid) AS patients_28d
FROM d JOIN v ON v.drugid = d.drugid AND v.visit_date BETWEEN d.visit_date - 27 AND d.visit_date GROUP BY ALL
"""
