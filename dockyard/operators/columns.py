"""Column naming, derived columns and load-date selection."""

from __future__ import annotations

from typing import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from dockyard.functions.dates import parse_day


def name_columns(df: DataFrame, names: list[str]) -> DataFrame:
    """Name every column by position (headerless CSV).  A count that does
    not match the columns is an error, never a silent truncation."""
    return df.toDF(*names)


def derive(df: DataFrame, columns: Mapping[str, Column], select: list[Column | str] | None = None) -> DataFrame:
    """Add computed columns in one projection, then optionally project."""
    out = df.withColumns(dict(columns))
    return out.select(*select) if select else out


def for_load_date(df: DataFrame, day, column: str = "loaddt") -> DataFrame:
    """Rows of one load date.  ``day`` is ISO or dd-MMM-yy text (or a date);
    it is compared as a typed date literal, so on a JDBC or Parquet source
    the filter is pushed into the scan.  For a text column the text is
    compared unchanged."""
    kind = dict(df.dtypes).get(column)
    if kind == "string":
        return df.where(F.col(column) == F.lit(str(day)))
    return df.where(F.col(column) == F.lit(parse_day(day)))
