"""Merging landed files into the sales history, reconciling them, reading files back."""

from __future__ import annotations

import datetime as dt

import pytest

from dockyard import schemas
from dockyard.plans import refresh, scans
from dockyard.store import new_dir

D = dt.date(2021, 12, 26)


def _lines(spark, *lines):
    """Made-up landed transaction lines of two files."""
    return spark.createDataFrame([(f"landing/txns/{f}.csv", n, text) for f, n, text in lines], schemas.LANDING_LINES)


def _mart(df):
    return {(r.dt, r.state): (r.txn_count, r.amount_total, r.landed_count) for r in df.collect()}


def test_landed_against_loaded(spark):
    lines = _lines(spark, ("a", 1, "1,2021-12-26,5,7.5,a,b,c,Texas,cash"), ("a", 2, "2,2021-12-26,5,1,a,b,c,Utah,cash"),
                   ("b", 1, "3,2021-12-26,5,2,a,b,c,Utah,cash"))
    load = lambda f, n, day, amt: (f"landing/txns/{f}.csv", n, day, amt)
    loaded = spark.createDataFrame([load("a", 1, D, 7.5), load("a", 1, D, 7.5), load("b", 1, D, 2.0),
                                    load("gone", 1, D, float("nan"))], "file string, line_no int, dt date, amt double")
    got = {r.file[13:-4]: tuple(r)[2:] for r in refresh.landed_vs_loaded(lines, loaded).collect()}
    assert got == {"a": (2, 2, 8.5, 15.0, 1, 1, False), "b": (1, 1, 2.0, 2.0, 0, 0, True),
                   "gone": (0, 1, 0.0, 0.0, 0, 0, False)}


def test_headerless_files_must_fit_their_columns(spark):
    path = new_dir(spark, "files")
    spark.createDataFrame([("1", "007", "x"), ("2", "008", "x")], "a string, b string, s string").write.partitionBy("s").csv(path)
    assert [tuple(r) for r in scans.scan_headerless(spark, path, {"a": "bigint", "b": "string"}, "s").orderBy("a").collect()] == [
        (1, "007", "x"), (2, "008", "x")]
    with pytest.raises(Exception):
        scans.scan_headerless(spark, path, {"a": "bigint", "b": "string", "c": "string"}, "s").collect()


def test_headed_files_keep_names_and_infer_types(spark):
    # made-up patient lines: a repeated header, a blank line, a dose that is no number
    lines = spark.createDataFrame([("landing/patients/p.csv", n, text) for n, text in enumerate([
        "patientid,visit,drugid,dose,status", "9000000000,1,7,n/a,\" in, \"\"x\"\"\"", "", "2,2,,1.5,out\r",
        "patientid,visit,drugid,dose,status"])], schemas.LANDING_LINES)
    got = scans.scan_patient_files(lines, new_dir(spark, "patients"))
    assert got.dtypes == [("patientid", "bigint"), ("visit", "int"), ("drugid", "int"), ("dose", "string"), ("status", "string")]
    assert sorted(map(tuple, got.collect())) == [(2, 2, None, "1.5", "out"), (9000000000, 1, 7, "n/a", ' in, "x"')]
