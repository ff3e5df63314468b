"""Published tables: reruns, merges, resumes and partition replacement."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from dockyard.plans import customers, increments
from dockyard.sources.tables import read_table_files
from dockyard.store import new_dir, unique_name
from tests.landing_reference import parsed


def _db(spark):
    name = unique_name("t")
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name}")
    return name


def _rows(df):
    return sorted((tuple(r) for r in df.collect()), key=str)


def test_upsert_customers_matches_reference(spark, odd_dir):
    got = _rows(customers.upsert_customers_job(spark, odd_dir))
    lines = [tuple(r) for r in read_table_files(spark, odd_dir, "landing_lines").collect()]
    best = {}
    for f, n, nf, raw, t in parsed(lines, "cust"):
        if nf != 3 or t[0] is None or (raw[2] is not None and t[2] is None):
            continue
        if t[0] not in best or (f, n) > best[t[0]][0]:
            best[t[0]] = ((f, n), t)
    want = [(i, t[1], t[2], "incoming") for i, (_, t) in best.items()]
    master = {tuple(r) for r in read_table_files(spark, odd_dir, "cust_data").collect()}
    want += [(i, nm, a, "master") for i, nm, a in master if i not in best]
    assert got == sorted(want, key=str)


def test_upsert_customers_rerun(spark, small_dir):
    lines = read_table_files(spark, small_dir, "landing_lines")
    seed = read_table_files(spark, small_dir, "cust_data")
    table, root = f"{_db(spark)}.cust", new_dir(spark, "cust")
    first = _rows(customers.merge_customer_files(lines, table, root, seed))
    assert _rows(customers.merge_customer_files(lines, table, root, seed)) == first


def test_incremental_load_resumes_without_repeats(spark, odd_dir):
    patients = read_table_files(spark, odd_dir, "patients")
    table, path = f"{_db(spark)}.copy", new_dir(spark, "copy")
    mid = dt.datetime(2021, 12, 15)
    increments.load_increment(patients, table, path, mid, increments.DEFAULT_FROM)
    # Rerunning the same range replaces its partition; the next run resumes from the stored mark.
    increments.load_increment(patients, table, path, mid, increments.DEFAULT_FROM)
    assert increments.stored_mark(spark, table) == mid
    increments.load_increment(patients, table, path, increments.DEFAULT_TO)
    got = spark.table(table).drop("load_mark")
    want = patients.where((F.col("loaded_at") > F.lit(increments.DEFAULT_FROM))
                          & (F.col("loaded_at") <= F.lit(increments.DEFAULT_TO)))
    assert got.exceptAll(want).count() == 0 and want.exceptAll(got).count() == 0
