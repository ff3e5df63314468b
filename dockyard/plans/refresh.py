"""Landed transaction files against what was loaded: merge and reconcile."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from dockyard import schemas
from dockyard.plans.landing import parse_txn_lines
from dockyard.plans.sales import unique_txns
from dockyard.sinks.table import replace_table_atomically
from dockyard.sources.tables import read_table_files
from dockyard.store import new_database, new_dir


def merge_landed_txns(history: DataFrame, lines: DataFrame, quarantine_path: str | None = None) -> DataFrame:
    """``history`` (one row per txnid, ``landed``: came from a file) with the
    landed files merged in: for each txnid the good line with the greatest
    (file, line number) replaces the row there was, entirely.  Other lines go
    to ``quarantine_path``."""
    good = parse_txn_lines(lines, quarantine_path)
    row = F.struct("file", "line_no", *schemas.TXN_COLUMNS)
    latest = (good.groupBy("txnid").agg(F.max_by(row, F.struct("file", "line_no")).alias("r"))
              .select(*[F.col(f"r.{c}").alias(c) for c in schemas.TXN_COLUMNS], F.lit(True).alias("landed")))
    kept = history.join(latest.select("txnid"), "txnid", "left_anti")
    return kept.select(*latest.columns).unionByName(latest)


def sales_mart(history: DataFrame) -> DataFrame:
    """Per date and state: transactions, their amount, and how many came from landed files."""
    return history.groupBy("dt", "state").agg(
        F.count(F.lit(1)).alias("txn_count"), F.sum("amt").alias("amount_total"),
        F.count(F.when(F.col("landed"), 1)).alias("landed_count"))


def refresh_sales(lines: DataFrame, history_table: str, mart_table: str, root: str) -> DataFrame:
    """Merge the landed ``lines`` into the stored history, then bring the
    stored mart in line with it; both tables move to a complete new version
    at once.  A sale that changed its date or state leaves its old group.
    A rerun after a stop, or with the same files, gives the same tables."""
    spark = lines.sparkSession
    merged = merge_landed_txns(spark.table(history_table), lines, new_dir(spark, "quarantine"))
    replace_table_atomically(merged, history_table, f"{root}/history")
    replace_table_atomically(sales_mart(spark.table(history_table)), mart_table, f"{root}/mart")
    return spark.table(mart_table)


def sales_mart_refresh_job(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sales mart after the landed files were merged into the transactions."""
    database, root = new_database(spark, "sales"), new_dir(spark, "sales")
    txns = unique_txns(read_table_files(spark, data_dir, "txns")).select(*schemas.TXN_COLUMNS, F.lit(False).alias("landed"))
    replace_table_atomically(txns, f"{database}.history", f"{root}/history")
    return refresh_sales(read_table_files(spark, data_dir, "landing_lines"), f"{database}.history", f"{database}.mart", root)


def landed_vs_loaded(lines: DataFrame, loaded: DataFrame) -> DataFrame:
    """Per landed file and transaction date: rows and amounts on both sides,
    lines that never arrived or arrived more than once, and whether the two
    sides balance.  A loaded row belongs to the line with its file and line
    number, whatever its date says now."""
    amount = F.coalesce(F.sum(F.nanvl("amt", F.lit(0.0))), F.lit(0.0))
    arrivals = loaded.groupBy("file", "line_no").agg(F.count(F.lit(1)).alias("arrived"))
    landed = (parse_txn_lines(lines).select("file", "line_no", "dt", "amt").join(arrivals, ["file", "line_no"], "left")
              .groupBy("file", "dt").agg(
                  F.count(F.lit(1)).alias("landed_rows"), amount.alias("landed_amount"),
                  F.count(F.when(F.col("arrived").isNull(), 1)).alias("lost_lines"),
                  F.count(F.when(F.col("arrived") > 1, 1)).alias("doubled_lines")))
    arrived = loaded.groupBy("file", "dt").agg(F.count(F.lit(1)).alias("loaded_rows"), amount.alias("loaded_amount"))
    both = landed.join(arrived, ["file", "dt"], "full").na.fill(0)
    balanced = ((F.col("landed_rows") == F.col("loaded_rows")) & (F.col("lost_lines") == 0) & (F.col("doubled_lines") == 0)
                & (F.abs(F.col("landed_amount") - F.col("loaded_amount")) < 0.005))
    return both.select("file", "dt", "landed_rows", "loaded_rows", "landed_amount", "loaded_amount", "lost_lines",
                       "doubled_lines", balanced.alias("balanced"))


def landed_vs_loaded_job(spark: SparkSession, data_dir: str) -> DataFrame:
    return landed_vs_loaded(read_table_files(spark, data_dir, "landing_lines"),
                            read_table_files(spark, data_dir, "txn_load_log"))
