"""Jobs stopped midway leave no partial results and resume correctly."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from dockyard.plans import increments
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir, unique_name


def _poison(df, condition):
    """Make the tasks that meet ``condition`` fail, like a lost executor
    that never comes back (a made-up failure for the test)."""
    return df.withColumn("line" if "line" in df.columns else "dose",
                         F.when(condition, F.raise_error(F.lit("made-up task failure")))
                         .otherwise(F.col("line" if "line" in df.columns else "dose")))


def _made_up_patient_files(spark):
    """Two small landed patient files (made up for the test), with a
    repeated line, a blank line, a bad number and a CRLF ending."""
    header = "patientid,visit,drugid,dose,status"
    a = [header, "1,1,10,2.5,admitted", "1,1,10,2.5,admitted", "", "2,1,x,1.0,outpatient\r"]
    b = [header, "3,2,11,,discharged", '4,1,12,0.5," spaced "']
    rows = [("landing/patients/d/a.csv", i + 1, t) for i, t in enumerate(a)]
    rows += [("landing/patients/d/b.csv", i + 1, t) for i, t in enumerate(b)]
    return spark.createDataFrame(rows, "file string, line_no int, line string")


def test_incremental_load_stopped_midway_keeps_mark(spark, odd_dir):
    patients = read_table_files(spark, odd_dir, "patients")
    table, path = f"{unique_name('inc')}", new_dir(spark, "inc")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {table}")
    table = f"{table}.copy"
    mid = dt.datetime(2021, 12, 15)
    increments.load_increment(patients, table, path, mid, increments.DEFAULT_FROM)
    bad = _poison(patients, F.col("loaded_at") > F.lit(mid))
    with pytest.raises(Exception):
        increments.load_increment(bad, table, path, increments.DEFAULT_TO)
    assert increments.stored_mark(spark, table) == mid
    increments.load_increment(patients, table, path, increments.DEFAULT_TO)
    got = spark.table(table).drop("load_mark")
    want = patients.where((F.col("loaded_at") > F.lit(increments.DEFAULT_FROM))
                          & (F.col("loaded_at") <= F.lit(increments.DEFAULT_TO)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
