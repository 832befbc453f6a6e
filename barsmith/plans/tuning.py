"""Session settings sized for the input, for running the jobs on a large cluster.

The heaviest exchange of every job carries the landed quote rows once (delivery
resolution), so shuffle partitions are sized from the quote table's bytes:
about ``target_partition_mb`` of shuffled data per task, and never fewer tasks
than cores. Adaptive execution then merges small partitions and splits skewed
ones at run time.
"""

from __future__ import annotations

import math

MB = 1024 * 1024


def recommended_settings(quote_bytes: int, total_cores: int, target_partition_mb: int = 256,
                         scan_split_mb: int = 256) -> dict[str, str]:
    """Spark settings for a run over ``quote_bytes`` of landed quotes on ``total_cores`` cores."""
    partitions = max(total_cores, math.ceil(quote_bytes / (target_partition_mb * MB)))
    # A multiple of the core count keeps the last wave of tasks full.
    partitions = math.ceil(partitions / total_cores) * total_cores
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(scan_split_mb * MB),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_mb * MB),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.optimizer.windowGroupLimitThreshold": "1000",
        # Deliveries of symbols outside the universe are dropped before the shuffle, by a filter of at most 8 MB.
        "spark.sql.optimizer.runtime.bloomFilter.enabled": "true",
        "spark.sql.optimizer.runtime.bloomFilter.creationSideThreshold": "1GB",
        "spark.sql.optimizer.runtime.bloomFilter.applicationSideScanSizeThreshold": "1GB",
    }


def apply_settings(spark, settings: dict[str, str]) -> None:
    """Sets the runtime SQL settings on a session."""
    for k, v in settings.items():
        spark.conf.set(k, v)
