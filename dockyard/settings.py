"""Session settings sized for the data a job reads.

Spark's defaults (200 shuffle partitions, 128 MB input splits, adaptive
execution on) fit neither a laptop nor a thousand-executor cluster.  These
settings size shuffle partitions so each holds about ``target_mb`` of
shuffled data (fits executor memory without spilling much), let adaptive
execution coalesce small partitions and split skewed ones, and keep
broadcasts behind Spark's size check.
"""

from __future__ import annotations

import math


def recommended_settings(input_gb: float, total_cores: int, target_mb: int = 200,
                         broadcast_mb: int = 64) -> dict[str, str]:
    """Settings for a job reading about ``input_gb`` on ``total_cores``.

    Shuffle partitions: enough for ``target_mb`` per partition of the
    input (an upper bound on most shuffles here), at least two waves of
    tasks, rounded up to a multiple of the core count.
    """
    by_size = math.ceil(input_gb * 1024 / target_mb)
    partitions = max(2 * total_cores, by_size)
    partitions = int(math.ceil(partitions / total_cores) * total_cores)
    return {
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": f"{target_mb}m",
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "4",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": f"{2 * target_mb}m",
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": "256m" if input_gb > 1024 else "128m",
        "spark.sql.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.adaptive.autoBroadcastJoinThreshold": f"{broadcast_mb}m",
        "spark.sql.parquet.filterPushdown": "true",
        "spark.sql.sources.partitionOverwriteMode": "static",
        "spark.sql.session.timeZone": "UTC",
    }
