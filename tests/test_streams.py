"""Streams over the warehouse table and the change log."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.plans import streams
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir
from dockyard.streaming.tables import read_distinct_rows, run_distinct_rows
from tests.conftest import assert_same_rows, duck


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_patient_stream_dedup(spark, small_dir, odd_dir):
    for d in (small_dir, odd_dir):
        expected = duck("SELECT DISTINCT * FROM patients", d)
        assert_same_rows(streams.patient_stream_dedup_job(spark, d), expected, list(expected.columns))


def test_patient_stream_restart_keeps_rows_once(spark, odd_dir):
    patients = read_table_files(spark, odd_dir, "patients")
    folder = new_dir(spark, "patients-split")
    # Every file spans all load days, so later batches bring rows of earlier days.
    for i in range(3):
        patients.where(F.pmod("patientid", F.lit(3)) == i).coalesce(1).write.parquet(f"{folder}/p{i}")
    root = new_dir(spark, "pd")
    stream = lambda: (spark.readStream.schema(schemas.PATIENTS).option("maxFilesPerTrigger", 1)
                      .option("recursiveFileLookup", "true").parquet(folder))
    run_distinct_rows(stream(), f"{root}/rows", f"{root}/ck").awaitTermination()
    run_distinct_rows(stream(), f"{root}/rows", f"{root}/ck").awaitTermination()
    got = read_distinct_rows(spark, f"{root}/rows", schemas.PATIENTS)
    expected = duck("SELECT DISTINCT * FROM patients", odd_dir)
    assert_same_rows(got, expected, list(expected.columns))
