"""Approximate aggregates that stay cheap on the whole warehouse table.

Sketches (HyperLogLog++ for distinct counts, Greenwald-Khanna for
quantiles) have a fixed size per group and merge map-side, so a drug with a
large share of visits costs no more memory than any other.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sources.tables import read_table_files


def approx_patients_per_drug(patients: DataFrame, rsd: float = 0.01) -> DataFrame:
    """Estimated distinct patients per prescribed drug (relative standard
    error ``rsd``); the set of drugs is exact."""
    return (patients.where(F.col("drugid").isNotNull()).groupBy("drugid")
            .agg(F.approx_count_distinct("patientid", rsd).alias("patients_est")))


def approx_dose_quantiles(patients: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Approximate dose median, p90 and p99 per drug over all valid doses
    (repeats kept); rank error at most n / ``accuracy``.  n is exact."""
    d = patients.where(F.col("drugid").isNotNull() & F.col("dose").isNotNull() & ~F.isnan("dose"))
    q = F.percentile_approx("dose", [0.5, 0.9, 0.99], accuracy)
    return d.groupBy("drugid").agg(F.count(F.lit(1)).alias("n"), q.alias("_q")).select(
        "drugid", "n", F.col("_q")[0].alias("p50"), F.col("_q")[1].alias("p90"), F.col("_q")[2].alias("p99"))


def approx_patients_per_drug_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_patients_per_drug(read_table_files(spark, data_dir, "patients"))


def approx_dose_quantiles_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return approx_dose_quantiles(read_table_files(spark, data_dir, "patients"))
