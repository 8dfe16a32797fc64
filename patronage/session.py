"""Where jobs keep their intermediate and staged files.

Jobs that stage data, cut lineage or keep streaming checkpoints need a folder
every executor can reach.  The cluster names one in ``spark.checkpoint.dir``;
this module hands out fresh sub-folders of it.  Only a local-mode session with
no such setting gets a private temporary folder, because on a cluster a
machine-local folder would be invisible to the other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def shared_root(spark: SparkSession) -> str:
    """Return the shared working folder of this session.

    Reads ``spark.checkpoint.dir`` (or the SparkContext checkpoint folder).
    When neither is set and Spark runs in local mode, a temporary folder is
    created and registered as the checkpoint folder; on a cluster the setting
    is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if root:
        return root.rstrip("/")
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
    root = tempfile.mkdtemp(prefix="patronage-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir().rstrip("/")


def fresh_dir(spark: SparkSession, label: str) -> str:
    """A new, not yet existing sub-folder of the shared root for one run."""
    return f"{shared_root(spark)}/{label}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` to a new folder all executors share, and read it back.

    Cuts the lineage, so a lost executor costs a re-read instead of a recomputation.
    """
    path = fresh_dir(df.sparkSession, label)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def fresh_name(label: str) -> str:
    """A new catalog-safe identifier for one run's table or namespace."""
    return f"{label}_{uuid.uuid4().hex[:12]}"


def scale_settings(input_bytes: int, total_cores: int, partition_bytes: int = 128 << 20) -> dict[str, str]:
    """Session settings sized for an input of ``input_bytes`` on ``total_cores`` cores.

    Shuffle partitions are sized so each holds about ``partition_bytes`` of
    input (at least two per core); adaptive execution then coalesces small
    partitions and splits skewed ones at run time.  Pass the result to
    ``SparkSession.builder.config(map=...)`` when building a cluster session.
    """
    partitions = max(2 * total_cores, -(-input_bytes // partition_bytes))
    return {
        "spark.sql.shuffle.partitions": str(partitions),
        "spark.sql.files.maxPartitionBytes": str(partition_bytes),
        "spark.sql.adaptive.enabled": "true",
        "spark.sql.adaptive.coalescePartitions.enabled": "true",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": str(partition_bytes),
        "spark.sql.adaptive.skewJoin.enabled": "true",
        "spark.sql.autoBroadcastJoinThreshold": str(64 << 20),
    }
