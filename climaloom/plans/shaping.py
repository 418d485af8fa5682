"""Helpers that tune a DataFrame's physical plan without changing its result."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, ceil, col, count, explode, pmod, xxhash64

_NO_LIMIT = 2**31 - 1


def repartition_for_compute(df: DataFrame, *keys: str) -> DataFrame:
    """Repartition small but compute-heavy data with an explicit partition count, so AQE won't coalesce it by size."""
    spark = df.sparkSession
    n_partitions = max(
        int(spark.conf.get("spark.sql.shuffle.partitions")),
        spark.sparkContext.defaultParallelism,
    )
    return df.repartition(n_partitions, *keys)


def prevent_inlining(column: Column) -> Column:
    """Prevent the optimizer from inlining an expensive expression into downstream filters and projections."""
    return explode(array(column))


def join_summary(
    df: DataFrame, summary: DataFrame, keys: Sequence[str], how: str = "inner"
) -> DataFrame:
    """Sort-merge join a possibly skewed DataFrame to an aggregate on the same keys that is too large to broadcast."""
    return df.join(_hide_partitioning(summary).hint("merge"), list(keys), how)


def skew_safe_semi_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left semi join that lets AQE split skewed keys, even if the result is later grouped by the same keys."""
    return _hide_partitioning(
        left.join(_hide_partitioning(right.select(*keys)), list(keys), "left_semi")
    )


def skew_safe_anti_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Left anti join with the same skew handling as `skew_safe_semi_join`."""
    return _hide_partitioning(
        left.join(_hide_partitioning(right.select(*keys)), list(keys), "left_anti")
    )


def _hide_partitioning(df: DataFrame) -> DataFrame:
    """Hide a DataFrame's output partitioning from the planner with a no-op `coalesce`.

    Adaptive query execution (AQE) splits a skewed join key only if each side has its own shuffle and no downstream
    operator relies on the join's partitioning.
    """
    return df.coalesce(_NO_LIMIT)


def join_copartitioned(
    left: DataFrame, right: DataFrame, partition_key: str, other_keys: Sequence[str]
) -> DataFrame:
    """Inner join two DataFrames already partitioned by `partition_key`, without shuffling either.

    Spark reshuffles unless the partitioning covers every equi-join key, so `other_keys` use range predicates instead.
    `right` must have only a few rows per partition key.
    """
    aliases = {key: f"{key}_matched" for key in other_keys}
    condition = " AND ".join(
        f"{key} >= {alias} AND {key} <= {alias}" for key, alias in aliases.items()
    )
    return (
        left.join(right.withColumnsRenamed(aliases).hint("merge"), partition_key)
        .filter(condition)
        .drop(*aliases.values())
    )


def join_in_parts(
    skewed: DataFrame,
    other: DataFrame,
    keys: Sequence[str],
    salt_by: str,
    rows_per_bucket: int,
) -> DataFrame:
    """Salted inner join for outputs that can be far larger than the inputs, which AQE doesn't detect.

    Rows of a hot key in `skewed` are assigned to salt buckets by a hash of `salt_by`, and the matching rows of
    `other` are replicated to each bucket. `skewed` is read twice.
    """
    salt_counts = skewed.groupBy(*keys).agg(
        ceil(count("*") / rows_per_bucket).alias("n_parts")
    )
    salted = join_summary(skewed, salt_counts, keys).withColumn(
        "part", pmod(xxhash64(salt_by), col("n_parts"))
    )
    replicated = join_summary(other, salt_counts, keys).selectExpr(
        "*", "explode(sequence(0L, n_parts - 1)) AS part"
    )
    left, right = (
        repartition_for_compute(side.drop("n_parts"), *keys, "part")
        for side in (salted, replicated)
    )
    return left.join(right.hint("merge"), [*keys, "part"]).drop("part")
