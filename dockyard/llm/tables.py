"""Intermediate tables of corpus jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dockyard.store import new_dir

BROADCAST_ROWS = 1_000_000


def written(df: DataFrame, label: str) -> DataFrame:
    """``df`` stored once in the shared folder and read back, so that several
    later steps, or a step repeated after a lost executor, read the same rows."""
    path = new_dir(df.sparkSession, label)
    df.write.option("compression", "zstd").parquet(path)
    return df.sparkSession.read.parquet(path)


def join_side(df: DataFrame, label: str, most: int = BROADCAST_ROWS) -> DataFrame:
    """``df``, a few short columns, stored and ready to be joined to whole
    texts: broadcast if it has ``most`` rows or fewer, so that the texts stay
    where they are; beyond that both sides are shuffled."""
    df = written(df, label)
    return F.broadcast(df) if df.count() <= most else df
