"""Ranking, row numbering and consecutive-run detection within groups."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
    unix_date,
)

from climaloom.plans.lineage import checkpoint


def get_top_k_per_group(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], k: int
) -> DataFrame:
    """Return the top `k` rows per group with their `rank`. Each task keeps only its local top `k` before the shuffle."""
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank", rank).filter(col("rank") <= k)


def with_row_number(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[str], output_col: str
) -> DataFrame:
    """Add a 1-based row number within each group, as a skew-safe alternative to `row_number`. Keys must be non-null.

    Range partitioning splits a large group across partitions. Rows are numbered locally within each partition, and only
    per-partition counts are combined to compute the offsets.
    """
    ordered = df.repartitionByRange(*keys, *order_by).sortWithinPartitions(
        *keys, *order_by
    )
    indexed = checkpoint(
        ordered.withColumns(
            {"piece": spark_partition_id(), "row": monotonically_increasing_id()}
        )
    )
    partition_stats = indexed.groupBy(*keys, "piece").agg(
        count("*").alias("size"), F.max("row").alias("last_row")
    )
    cumulative_count = F.sum("size").over(Window.partitionBy(*keys).orderBy("piece"))
    offsets = partition_stats.select(
        *keys, "piece", (cumulative_count - col("last_row")).alias("offset")
    )
    return indexed.join(offsets, [*keys, "piece"]).select(
        *df.columns, (col("row") + col("offset")).alias(output_col)
    )


def consecutive_run_id(*keys: str) -> Column:
    """Return an ID for each run of consecutive `date`s in a group (gaps and islands). Dates must be unique per group."""
    return unix_date("date") - row_number().over(
        Window.partitionBy(*keys).orderBy("date")
    )
