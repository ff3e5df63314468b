"""Bulk loads into the analytical warehouse."""

from __future__ import annotations

from pyspark.sql import DataFrame

from dockyard.conn import CatalogWarehouse, Connection
from dockyard.sinks.jdbc import write_jdbc
from dockyard.sinks.table import ensure_table, insert


def write_warehouse(
    df: DataFrame,
    warehouse: Connection | CatalogWarehouse,
    table: str,
    mode: str = "append",
) -> None:
    """Bulk-load ``df`` into a warehouse table.

    * a connector stages files in ``staging_dir`` and issues one bulk COPY,
      instead of row inserts;
    * a :class:`CatalogWarehouse` appends Parquet files to the table;
    * plain JDBC falls back to batched inserts.

    ``mode="append"`` adds the rows again on every run; use
    ``plans.landing.append_files_once`` for exactly-once file loads.
    """
    if isinstance(warehouse, CatalogWarehouse):
        spark = df.sparkSession
        spark.sql(f"CREATE DATABASE IF NOT EXISTS {warehouse.database} LOCATION '{warehouse.location}'")
        name = warehouse.table(table)
        ensure_table(spark, name, df.schema, path=warehouse.path(table))
        insert(df, name, overwrite=(mode == "overwrite"))
        return
    if warehouse.format != "jdbc":
        df.write.format(warehouse.format).options(**warehouse.bulk_options(table)).mode(mode).save()
        return
    write_jdbc(df, warehouse, table, mode=mode)
