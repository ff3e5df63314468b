"""Where jobs keep files they own: the cluster's shared checkpoint folder.

Jobs that publish tables, snapshots, stream checkpoints or lineage cuts need
a folder every executor can reach.  The cluster names it in
``spark.checkpoint.dir``; this module reads that setting and hands out fresh
sub-folders, so no job ever writes to a machine-local temporary folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_dir(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Falls back to the SparkContext checkpoint folder.  Raises if neither is
    set: silently picking a local folder would lose data on a cluster.
    """
    d = spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = spark.sparkContext.getCheckpointDir()
    if not d:
        raise RuntimeError(
            "spark.checkpoint.dir is not set; point it at a folder that all "
            "executors share (for example an HDFS or object-store path)"
        )
    return d.rstrip("/")


def new_dir(spark: SparkSession, label: str) -> str:
    """A fresh, unique folder path under the shared folder (not created)."""
    return f"{shared_dir(spark)}/dockyard/{label}-{uuid.uuid4().hex[:12]}"


def ensure_checkpoint_dir(spark: SparkSession) -> None:
    """Make ``DataFrame.checkpoint()`` write under the shared folder."""
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(shared_dir(spark) + "/rdd")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` reliably in the shared folder and drop its lineage.

    Used by iterative jobs so that a lost executor recomputes from the last
    checkpoint instead of from the start, and plans do not grow per round.
    """
    ensure_checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def unique_name(prefix: str) -> str:
    """A catalog-safe unique identifier, e.g. for staging tables."""
    return f"{prefix}_{uuid.uuid4().hex[:12]}"


def spread(df: DataFrame) -> DataFrame:
    """Spread rows over all cores before CPU-heavy per-row work when the
    input arrives in fewer splits than the cluster has cores (a few large
    files).  Inputs that already have enough splits are left as they are,
    so large inputs never pay for the extra shuffle."""
    cores = df.sparkSession.sparkContext.defaultParallelism
    if df.rdd.getNumPartitions() < cores:
        return df.repartition(cores)
    return df


def new_database(spark: SparkSession, label: str) -> str:
    """Create a uniquely named catalog database whose folder lies in the
    shared folder, and return its name."""
    name = unique_name(label)
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {name} LOCATION '{new_dir(spark, name)}'")
    return name
