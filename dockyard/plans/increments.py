"""Incremental copies of the append-only warehouse patient table.

Each run copies the rows whose ``loaded_at`` lies in (mark, to_ts] and
writes them as the partition ``load_mark=<to_ts>`` of the target table in
one job commit.  The high-water mark is therefore stored with the rows it
covers: the next run resumes from the largest committed partition, a run
stopped midway commits nothing, and rerunning a range replaces its own
partition instead of adding the rows twice.
"""

from __future__ import annotations

import datetime as _dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.functions.times import ntz_literal
from dockyard.sinks.table import ensure_table, insert
from dockyard.sources.tables import read_table_files
from dockyard.store import new_database, new_dir

MARK_FORMAT = "%Y-%m-%d %H:%M:%S.%f"
DEFAULT_FROM = _dt.datetime(2021, 12, 1)
DEFAULT_TO = _dt.datetime(2021, 12, 31, 23, 59, 59, 999999)


def stored_mark(spark: SparkSession, table: str) -> _dt.datetime | None:
    """The largest committed high-water mark, from the table's partitions."""
    if not spark.catalog.tableExists(table):
        return None
    marks = [r[0].split("=", 1)[1] for r in spark.sql(f"SHOW PARTITIONS {table}").collect()]
    if not marks:
        return None
    from urllib.parse import unquote
    return max(_dt.datetime.strptime(unquote(m), MARK_FORMAT) for m in marks)


def load_increment(patients: DataFrame, table: str, path: str, to_ts: _dt.datetime,
                   from_ts: _dt.datetime | None = None) -> _dt.datetime | None:
    """Copy rows loaded in (mark, to_ts] into ``table``; the mark is the
    stored one, else ``from_ts``.  Returns the mark the run started from."""
    spark = patients.sparkSession
    start = stored_mark(spark, table) or from_ts
    if start is not None and start >= to_ts:
        return start
    rows = patients.where(F.col("loaded_at") <= ntz_literal(to_ts))
    if start is not None:
        rows = rows.where(F.col("loaded_at") > ntz_literal(start))
    rows = rows.select(*schemas.PATIENT_COLUMNS, F.lit(to_ts.strftime(MARK_FORMAT)).alias("load_mark"))
    ensure_table(spark, table, rows.schema, ["load_mark"], path)
    insert(rows, table, overwrite=True, dynamic=True)
    return start


def incremental_patient_load(patients: DataFrame, table: str, path: str,
                             from_ts: _dt.datetime = DEFAULT_FROM, to_ts: _dt.datetime = DEFAULT_TO,
                             steps: int = 2) -> DataFrame:
    """Load (from_ts, to_ts] in ``steps`` successive runs over adjacent
    ranges, each resuming from the stored mark; returns the copied rows."""
    span = (to_ts - from_ts) / steps
    for i in range(1, steps + 1):
        load_increment(patients, table, path, to_ts if i == steps else from_ts + span * i, from_ts)
    return patients.sparkSession.table(table).select(*schemas.PATIENT_COLUMNS)


INCREMENTAL_PATIENT_LOAD_SQL = """
SELECT * FROM patients
WHERE loaded_at > TIMESTAMP '2021-12-01 00:00:00' AND loaded_at <= TIMESTAMP '2021-12-31 23:59:59.999999'
"""


def incremental_patient_load_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = new_database(spark, "integration")
    return incremental_patient_load(read_table_files(spark, data_dir, "patients"), f"{db}.patients_copy",
                                    new_dir(spark, "patients_copy"))
