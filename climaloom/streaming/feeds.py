"""Streaming sources for the jobs: landing folders, and stored tables replayed as file streams."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import xxhash64

from climaloom.sources.station_files import stream_station_files
from climaloom.sources.tables import SCHEMAS

REPLAY_BATCHES = 3


def read_feed(
    spark: SparkSession, folder: str, table: str, files_per_batch: int
) -> DataFrame:
    """Stream Parquet files from a landing folder using the declared schema of an input table."""
    return (
        spark.readStream.schema(SCHEMAS[table])
        .option("maxFilesPerTrigger", files_per_batch)
        .parquet(folder)
    )


def replay_feed(
    df: DataFrame,
    folder: str,
    table: str,
    arrival_col: str,
    n_batches: int = REPLAY_BATCHES,
) -> DataFrame:
    """Replay the stored rows of an input table as a stream, to backfill or test a job.

    Each file holds one range of `arrival_col`, but file order is not guaranteed, so don't use this with a watermark.
    """
    files_per_batch = max(df.rdd.getNumPartitions(), 1)
    df.repartitionByRange(
        n_batches * files_per_batch, arrival_col, xxhash64(df.columns[0])
    ).write.parquet(folder)
    return read_feed(df.sparkSession, folder, table, files_per_batch)


def replay_lines(
    lines: DataFrame, folder: str, n_batches: int = REPLAY_BATCHES
) -> DataFrame:
    """Replay stored station lines as a stream of text files, with enough files per batch to use all cores."""
    spark = lines.sparkSession
    files_per_batch = max(
        lines.rdd.getNumPartitions(), spark.sparkContext.defaultParallelism
    )
    partitioned_lines = lines.repartitionByRange(n_batches * files_per_batch, "line_id")
    partitioned_lines.select("line_text").write.text(folder)
    return stream_station_files(spark, f"{folder}/*.txt", files_per_batch)
