"""Customer master maintenance: merging landed customer files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard.sinks.table import replace_table_atomically
from dockyard.sources.landing import CUST, parse_feed
from dockyard.sources.tables import read_table_files
from dockyard.store import new_database, new_dir


def incoming_customers(lines: DataFrame) -> DataFrame:
    """Good landed customer lines (exactly 3 fields, integer id, age empty
    or an integer), the latest landed record per id winning by (file path,
    line number).  The winner is a max over a struct: partial aggregation,
    no sort of an id's records."""
    p = parse_feed(lines, CUST).where(
        (F.col("n_fields") == 3) & F.col("id").isNotNull() & ~F.col("bad_age"))
    last = p.groupBy("id").agg(F.max(F.struct("file", "line_no", "name", "age")).alias("_r"))
    return last.select("id", "_r.name", "_r.age")


def upsert_customers(master: DataFrame, lines: DataFrame) -> DataFrame:
    """Incoming records replace the master's rows of their ids; the other
    master rows stay (once each).  ``source`` tells which side a row is from."""
    inc = incoming_customers(lines)
    kept = master.select("id", "name", "age").distinct().join(inc.select("id"), "id", "left_anti")
    return inc.withColumn("source", F.lit("incoming")).unionByName(kept.withColumn("source", F.lit("master")))


def merge_customer_files(lines: DataFrame, table: str, root: str, seed: DataFrame | None = None) -> DataFrame:
    """Apply the landed files to the master ``table`` as one atomic
    replacement (seeded from ``seed`` when the table does not exist yet).
    A rerun with the same files gives the same table."""
    spark = lines.sparkSession
    if not spark.catalog.tableExists(table):
        replace_table_atomically(seed.select("id", "name", "age", F.lit("master").alias("source")), table, root)
    merged = upsert_customers(spark.table(table), lines)
    replace_table_atomically(merged, table, root)
    return spark.table(table).select("id", "name", "age", "source")


def upsert_customers_job(spark: SparkSession, data_dir: str) -> DataFrame:
    db = new_database(spark, "crm")
    return merge_customer_files(read_table_files(spark, data_dir, "landing_lines"), f"{db}.customers",
                                new_dir(spark, "customers"), seed=read_table_files(spark, data_dir, "cust_data"))

