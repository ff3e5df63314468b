"""Read published files and tables back: CSV with inferred types, catalog and
warehouse tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.functions.csvfields import csv_fields
from dockyard.functions.dates import parse_day
from dockyard.operators.columns import name_columns
from dockyard.plans.integration import integrate_days, register_visits
from dockyard.plans.landing import copy_partitioned
from dockyard.sinks.csv import TEXT_PRESERVING_WRITE, write_csv
from dockyard.sources.catalog import read_table
from dockyard.sources.csv import read_csv
from dockyard.sources.landing import PATIENTS, TXNS, feed_lines
from dockyard.sources.tables import read_table_files
from dockyard.sources.warehouse import read_warehouse
from dockyard.store import new_database, new_dir

# Inferred types that widen to a declared type without changing a value.
# A column without any value is inferred as string.
WIDENS_TO = {"bigint": {"int", "bigint", "string"}, "double": {"int", "bigint", "double", "string"},
             "date": {"date", "string"}}


def scan_headerless(spark: SparkSession, path: str, columns: dict[str, str], folder: str) -> DataFrame:
    """Headerless CSV files under ``path``, one ``<folder>=<value>`` folder per
    value, with ``columns`` (name: type) given by position.

    Types are inferred from all values and must fit the declared ones; text
    columns stay exact text even if every value looks like a number.  A
    different number of columns, or a value that does not fit, is an error."""
    schema = ", ".join(f"`{c}` {t}" for c, t in columns.items()) + f", `{folder}` string"
    rows = read_csv(spark, path, schema=schema, escape='"', mode="FAILFAST")
    if rows.isEmpty():
        return rows
    plain = read_csv(spark, path, escape='"')  # the folder's column comes last
    if len(plain.columns) != len(columns) + 1:
        raise ValueError(f"{path} has {len(plain.columns) - 1} columns, expected {len(columns)}: {', '.join(columns)}")
    found = dict(name_columns(plain, [*columns, folder]).dtypes)
    for name, declared in columns.items():
        if declared != "string" and found[name] not in WIDENS_TO[declared]:
            raise ValueError(f"column {name} of {path} holds {found[name]} values, expected {declared}")
    return rows


def headerless_txns_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The transaction copy job's files, read back as a table."""
    target = new_dir(spark, "txns_by_state")
    copy_partitioned(read_table_files(spark, data_dir, "landing_lines"), target)
    columns = {c: t for c, t in zip(TXNS.columns, TXNS.types) if c != "state"}
    return scan_headerless(spark, target, columns, "state")


def scan_patient_files(lines: DataFrame, target: str) -> DataFrame:
    """Landed patient lines, copied as they are to files with a header under
    ``target`` and read with the header's names and inferred types.  A column
    with a value that is no number stays text, so nothing is lost before it
    is checked."""
    rows = feed_lines(lines, PATIENTS).where("not is_blank and not is_header")
    write_csv(rows.select(csv_fields("text", list(PATIENTS.columns)).alias("r")).select("r.*"), target,
              **TEXT_PRESERVING_WRITE)
    return read_csv(lines.sparkSession, target, header=True, infer=True, escape='"')


def patient_files_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return scan_patient_files(read_table_files(spark, data_dir, "landing_lines"), new_dir(spark, "patient_files"))


def scan_days(spark: SparkSession, table: str, first_day=None, last_day=None) -> DataFrame:
    """A table partitioned by ``loaddt``, whole or for an inclusive range of
    load dates; only the partitions in the range are read."""
    rows = read_table(spark, table)
    if first_day is not None:
        rows = rows.where(F.col("loaddt") >= F.lit(parse_day(first_day)))
    if last_day is not None:
        rows = rows.where(F.col("loaddt") <= F.lit(parse_day(last_day)))
    return rows


def catalog_table_scan_job(spark: SparkSession, data_dir: str, first_day=None, last_day=None) -> DataFrame:
    """The published integration table, by name."""
    table = f"{new_database(spark, 'published')}.patient_drugs_part"
    integrate_days(read_table_files(spark, data_dir, "drugs"), read_table_files(spark, data_dir, "patients"), table)
    return scan_days(spark, table, first_day, last_day)


def warehouse_table_scan_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The warehouse's whole table of patient visits."""
    return read_warehouse(spark, register_visits(spark, data_dir), "patients")
