"""Jobs that consume the warehouse patient table and the drug change log
as streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from dockyard import schemas
from dockyard.sources.tables import stream_table_files, table_path
from dockyard.store import new_database, new_dir
from dockyard.streaming.tables import current_drugs, read_distinct_rows, run_change_merge, run_distinct_rows

# Each distinct whole row once (reference SQL for the patient stream).
PATIENT_STREAM_DEDUP_SQL = "SELECT DISTINCT * FROM patients"


def patient_stream_dedup_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_dir(spark, "patients_distinct")
    rows = stream_table_files(spark, table_path(data_dir, "patients"), schemas.PATIENTS)
    run_distinct_rows(rows, f"{root}/rows", f"{root}/_checkpoint").awaitTermination()
    return read_distinct_rows(spark, f"{root}/rows", schemas.PATIENTS)


def stream_apply_drug_changes_job(spark: SparkSession, data_dir: str) -> DataFrame:
    root = new_dir(spark, "drugs_live")
    db = new_database(spark, "live")
    table = f"{db}.drug_state"
    changes = stream_table_files(spark, table_path(data_dir, "drug_changes"), schemas.DRUG_CHANGES)
    run_change_merge(changes, table, f"{root}/table", f"{root}/_checkpoint").awaitTermination()
    return current_drugs(spark, table)
