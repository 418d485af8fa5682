"""Checkpoints and scratch tables that survive executor loss.

They are stored in the shared folder set by `spark.checkpoint.dir`. The setting is optional only in local mode, where
all tasks share the same disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from climaloom.sources.filesystem import Location


def _get_shared_folder(spark: SparkSession) -> str:
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that every executor can reach"
            )
        folder = "file://" + tempfile.mkdtemp(prefix="climaloom-")
        Location(spark, folder).remove_on_exit()
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder


def create_scratch_folder(spark: SparkSession) -> str:
    """Create an empty folder under the shared folder and return its path. It is deleted when the application exits."""
    folder = (
        Location(spark, _get_shared_folder(spark)) / f"climaloom-{uuid.uuid4().hex}"
    )
    folder.make_folder()
    folder.remove_on_exit()
    return str(folder)


def checkpoint(df: DataFrame) -> DataFrame:
    """Eagerly checkpoint a DataFrame to truncate its lineage. Best for reused results with few columns."""
    _get_shared_folder(df.sparkSession)
    return df.checkpoint()


def write_scratch_table(df: DataFrame, *partition_by: str) -> DataFrame:
    """Like `checkpoint`, but stored as Parquet, which is smaller and supports column and partition pruning."""
    path = f"{create_scratch_folder(df.sparkSession)}/rows"
    df.write.partitionBy(*partition_by).parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger JVM garbage collection, without which Spark won't clean up the shuffle files of materialized results."""
    spark._jvm.System.gc()
