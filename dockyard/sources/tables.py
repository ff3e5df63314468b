"""Raw input tables stored as Parquet, one folder or file per table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table_files(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` under ``data_dir``.

    Parquet keeps predicate pushdown and column pruning: later filters and
    projections reach the scan (``PushedFilters`` / ``ReadSchema``).
    """
    return spark.read.parquet(table_path(data_dir, name))


def stream_table_files(spark: SparkSession, path: str, schema: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The Parquet files at ``path``, a folder of part files or a single file,
    read as a stream.  A missing path fails instead of giving no rows."""
    path = path.rstrip("/")
    spark.read.schema(schema).parquet(path)
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # file streams take a single file only through a pattern; this one matches just the path
    return reader.parquet(f"{path[:-1]}[{path[-1]}]")
