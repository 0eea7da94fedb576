"""Session settings sized for the data a deployment processes.

Spark reads most of these at session start; they are returned as a dict for
whoever builds the session (``SparkSession.builder.config(map=...)``), never
set by the jobs themselves.
"""

from __future__ import annotations

import math

MIB = 1 << 20


def scale_conf(input_bytes: int, total_cores: int, target_partition_bytes: int = 256 * MIB) -> dict:
    """Settings for a job reading about ``input_bytes`` on ``total_cores`` cores.

    * scan splits of about ``target_partition_bytes``, and shuffle partitions of four
      times that, since the blocks of a shuffle are as many as its tasks on both sides
      multiplied; at least two per core so stragglers even out;
    * adaptive execution on: it coalesces small shuffle partitions, splits
      skewed ones in joins, and turns a join into a broadcast when the
      measured size of one side is below the broadcast threshold;
    * the static broadcast threshold stays modest, since the jobs add their
      own checked broadcast hints for lookup tables.
    """
    partitions = max(2 * total_cores, math.ceil(input_bytes / (4 * target_partition_bytes)))
    return {
        "spark.sql.files.maxPartitionBytes": str(target_partition_bytes),
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(target_partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "5",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": str(target_partition_bytes * 2),
        "spark.sql.adaptive.autoBroadcastJoinThreshold": str(64 * MIB),
        "spark.sql.autoBroadcastJoinThreshold": str(16 * MIB),
        "spark.sql.streaming.stateStore.providerClass":
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        "spark.sql.execution.arrow.pyspark.enabled": "true",
        "spark.sql.session.timeZone": "UTC",
    }
