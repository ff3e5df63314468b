"""Estimates from stored daily summaries against exact counts."""

from __future__ import annotations

import datetime as _dt
import os

import pytest
from pyspark.sql import functions as F

from dockyard.plans import daily_sketches as ds
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir
from tests.conftest import duck


def _assert_close(got: list[tuple[int, int]]) -> None:
    errors = sorted(abs(estimate - exact) / exact for estimate, exact in got)
    assert errors[-1] <= 0.1 and errors[int(0.95 * (len(errors) - 1))] <= 0.03


@pytest.mark.parametrize("which", ["small", "odd"])
def test_rolling_estimates(spark, small_dir, odd_dir, which):
    data_dir = small_dir if which == "small" else odd_dir
    exact = {(r[0], r[1].date() if hasattr(r[1], "date") else r[1]): r[2:] for r in duck(ds.EXACT_ROLLING_PATIENTS_SQL, data_dir).itertuples(index=False, name=None)}
    rows = ds.rolling_patients_job(spark, data_dir).collect()
    assert {(r["drugid"], r["visit_date"]) for r in rows} == set(exact) and len(rows) == len(exact)
    for k, column in enumerate(("patients_7d", "patients_28d")):
        _assert_close([(r[column], exact[r["drugid"], r["visit_date"]][k]) for r in rows])


def test_large_counts_and_late_visits(spark):
    path = new_dir(spark, "daily")
    day = F.expr("timestamp_ntz'2021-12-01 08:00:00' + make_dt_interval(cast(id % 10 as int))")
    visits = spark.range(300_000).select((F.col("id") % 3).alias("drugid"), (F.col("id") % 70_001).alias("patientid"), day.alias("visit_ts"))
    late = F.col("id") % 10 == 4
    numbered = spark.range(300_000).select("id", (F.col("id") % 3).alias("drugid"), (F.col("id") % 70_001).alias("patientid"), day.alias("visit_ts"))
    ds.add_visits(numbered.where(~late).drop("id"), path)
    folder = path.removeprefix("file:")
    files = {d: sorted(os.listdir(f"{folder}/{d}")) for d in os.listdir(folder) if "=" in d}
    for _ in range(2):  # a load that runs again changes nothing
        ds.add_visits(numbered.where(late).drop("id"), path)
    assert {d: sorted(os.listdir(f"{folder}/{d}")) for d in files} == files  # other days keep their summaries
    exact = {r[0]: r[1] for r in visits.where("visit_ts < timestamp_ntz'2021-12-08'").where("visit_ts >= timestamp_ntz'2021-12-03'").groupBy("drugid").agg(F.countDistinct("patientid")).collect()}
    got = {r[0]: r[1] for r in ds.patients_in_period(spark, path, _dt.date(2021, 12, 3), _dt.date(2021, 12, 7)).collect()}
    assert set(got) == set(exact)
    _assert_close([(got[d], exact[d]) for d in got])
