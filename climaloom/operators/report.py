"""Report metrics. The inputs have only a few rows per decade, so unpartitioned windows are safe."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import expr, lag, try_divide

from climaloom.functions.anomaly import ANOMALY_TYPES, heat_cold_ratio
from climaloom.functions.statistics import share_of_group


def with_percentage(class_counts: DataFrame) -> DataFrame:
    """Add each class's `percentage` of its decade."""
    return class_counts.withColumn(
        "percentage", 100 * share_of_group("count", "decade")
    )


def with_ratio(heat_cold_counts: DataFrame) -> DataFrame:
    """Add the heat-to-cold `ratio`, to two decimal places."""
    return heat_cold_counts.withColumn("ratio", heat_cold_ratio())


def pivot_classes(class_counts: DataFrame) -> DataFrame:
    """Pivot to one row per non-null decade and one column per class, coldest first. Absent classes are null."""
    agg_exprs = (
        expr(f"sum(IF(anomaly_type = '{name}', count, NULL)) AS {name}")
        for name in ANOMALY_TYPES
    )
    return class_counts.filter("decade IS NOT NULL").groupBy("decade").agg(*agg_exprs)


def decade_summary(heat_cold_counts: DataFrame) -> DataFrame:
    """Return each non-null decade's ratio, heat and cold shares, dominant type and decade-over-decade ratio change."""
    previous_ratio = lag("ratio").over(Window.orderBy("decade"))
    return with_ratio(heat_cold_counts.filter("decade IS NOT NULL")).select(
        "decade",
        "heat_count",
        "cold_count",
        "ratio",
        expr("100D * heat_count / (heat_count + cold_count) AS heat_pct"),
        expr("100D * cold_count / (heat_count + cold_count) AS cold_pct"),
        expr(
            "CASE sign(ratio - 1) WHEN 1 THEN 'heat' WHEN -1 THEN 'cold' WHEN 0 THEN 'equal' END AS dominance"
        ),
        (100 * (try_divide("ratio", previous_ratio) - 1)).alias("ratio_change_pct"),
    )


def compute_headline_figures(heat_cold_counts: DataFrame) -> DataFrame:
    """Return one row comparing the first and last non-null decades. All columns are null if there are none."""
    return with_ratio(heat_cold_counts.filter("decade IS NOT NULL")).selectExpr(
        "min(decade) AS first_decade",
        "max(decade) AS last_decade",
        "min_by(ratio, decade) AS first_ratio",
        "max_by(ratio, decade) AS last_ratio",
        "100 * (try_divide(max_by(ratio, decade), min_by(ratio, decade)) - 1) AS total_increase_pct",
        "max_by(heat_count, decade) AS last_heat_count",
        "max_by(cold_count, decade) AS last_cold_count",
        "max(greatest(heat_count, cold_count)) AS max_count",
        "max(ratio) AS max_ratio",
    )
