"""Session helpers: the settings the warehouse relies on and a shared scratch area."""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

# Settings the jobs are written for.  ANSI mode stays on (the Spark default) so
# that overflowing casts fail instead of silently producing nulls.
RECOMMENDED_CONF = {
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.parquet.inferTimestampNTZ.enabled": "true",
    "spark.sql.unionOutputPartitioning": "false",
}


def apply_recommended_conf(spark: SparkSession) -> None:
    """Set the runtime options the warehouse assumes (all are session-level)."""
    for key, value in RECOMMENDED_CONF.items():
        spark.conf.set(key, value)


def shuffle_partitions_for(input_bytes: int, partition_bytes: int = 256 * 1024 * 1024,
                           minimum: int = 8) -> int:
    """Shuffle partitions so each holds about ``partition_bytes`` of the input.

    For 100 TB of raw input that is about 400,000 partitions; adaptive
    execution then merges the small ones after each shuffle.  Set the result as
    ``spark.sql.shuffle.partitions`` (or as
    ``spark.sql.adaptive.coalescePartitions.initialPartitionNum``).
    """
    return max(minimum, -(-input_bytes // partition_bytes))


def deal_evenly(df: DataFrame, *keys: str, rows_per_task: int = 250_000) -> DataFrame:
    """Deal rows to tasks by ``keys``, in as many tasks as keep each near ``rows_per_task``.

    Adaptive execution sizes tasks by compressed bytes, which says little about narrow or
    repetitive rows; where memory follows the number of rows, they are counted first.
    """
    return df.repartition(max(1, -(-df.count() // rows_per_task)), *keys)


def deal_to_enough_tasks(df: DataFrame, key: str, rows_per_task: int = 250_000) -> DataFrame:
    """Deal rows by ``key`` to the usual number of tasks, or to more if each would get over ``rows_per_task``.

    Adaptive execution merges small parts of a shuffle, but never makes more of them than the
    session asks for; the memory of a sort would grow with the table.
    """
    tasks = -(-df.count() // rows_per_task)
    return df.repartition(tasks, key) if tasks > int(df.sparkSession.conf.get("spark.sql.shuffle.partitions")) else df.repartition(key)


def keep_tasks_small(batch: DataFrame, rows_per_task: int = 250_000) -> None:
    """Let the shuffles of a micro-batch make as many tasks as keep each near ``rows_per_task``.

    The settings belong to the session of the micro-batch's stream, not to the one that
    started it.  Unlike rows dealt by hand, a join's large keys are still split.
    """
    conf = batch.sparkSession.conf
    conf.set("spark.sql.shuffle.partitions", max(int(conf.get("spark.sql.shuffle.partitions")), -(-batch.count() // rows_per_task)))
    conf.set("spark.sql.adaptive.advisoryPartitionSizeInBytes", "4m")


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Intermediate tables and reliable checkpoints go there because every
    executor can reach it.  The setting is read from the session.  Only a
    local-mode session without the setting gets a fresh temporary folder (one
    machine, so local is shared); on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(
                "spark.checkpoint.dir is not set; point it at a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="larder-checkpoints-")
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh, never-used path under the checkpoint root for one run's table."""
    return f"{checkpoint_root(spark)}/larder-{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """The same rows, computed once: written to the checkpoint folder as Parquet and read back."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)
