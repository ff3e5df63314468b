"""Dropping incomplete rows and duplicate rows."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, FloatType


def drop_incomplete(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Drop a row when any column (of ``subset``) is null or a floating NaN.

    Empty and blank strings, zero and negative numbers are values and stay.
    Spark plans this as one filter fused into the scan's code-generated stage.
    """
    return df.na.drop("any", subset=subset)


def deduplicate(df: DataFrame, subset: list[str] | None = None) -> DataFrame:
    """Keep one copy of each distinct whole row (or of each ``subset`` key).

    Null equals null, NaN equals NaN and -0.0 equals 0.0; text compares
    exactly.  Spark aggregates partially before the shuffle, so repeated
    rows collapse map-side and a hot key does not flood one task.
    """
    return df.dropDuplicates(subset) if subset else df.dropDuplicates()


def complete_row(df: DataFrame) -> Column:
    """True when no column is null and no floating column is NaN."""
    cond = F.lit(True)
    for f in df.schema.fields:
        cond = cond & F.col(f.name).isNotNull()
        if isinstance(f.dataType, (DoubleType, FloatType)):
            cond = cond & ~F.isnan(F.col(f.name))
    return cond
