"""Aggregations that track the distribution of anomaly classes across decades."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, struct, when

from climaloom.functions.anomaly import (
    TOLERANCE,
    anomaly_level,
    anomaly_type,
    heat_cold_ratio,
)
from climaloom.functions.calendar import BASELINE_PERIOD, Period, decade, season
from climaloom.functions.layout import TEMPERATURES, country_code
from climaloom.functions.statistics import share_of_group
from climaloom.operators.baseline import MONTH_KEY, compute_normals
from climaloom.operators.lines import filter_elements, slots
from climaloom.operators.neighbours import get_located_stations
from climaloom.plans.shaping import join_summary

LATER_BASELINE_PERIOD = Period(1991, 2020)

CLASS_KEY = ("decade", "anomaly_type")
CLASS_SCHEMA = "decade int, anomaly_type string, count bigint"


def heat_and_cold_counts() -> list[Column]:
    """Return the `heat_count` and `cold_count` aggregates for scored rows. Both include the extreme class."""
    return [
        expr("count_if(level > 0) AS heat_count"),
        expr("count_if(level < 0) AS cold_count"),
    ]


def compute_class_totals(scored: DataFrame, *group_cols: str) -> DataFrame:
    """Compute `count` and `anomaly_sum` by `group_cols`, decade and class, in one pass shared by the decade tables."""
    grouped = scored.groupBy(*group_cols, decade(), "level")
    totals = grouped.agg(
        count("*").alias("count"), F.sum("anomaly").alias("anomaly_sum")
    )
    return totals.withColumn("anomaly_type", anomaly_type())


def compute_class_counts(totals: DataFrame, *group_cols: str) -> DataFrame:
    """Select the observation counts by decade and class from the output of `compute_class_totals`."""
    return totals.select(*group_cols, *CLASS_KEY, "count")


def merge_class_counts(partial_counts: DataFrame) -> DataFrame:
    """Sum the `compute_class_counts` results of multiple stations or batches into one table."""
    return partial_counts.groupBy(*CLASS_KEY).agg(F.sum("count").alias("count"))


def compare_heat_and_cold(totals: DataFrame) -> DataFrame:
    """Count and average the heat and cold anomalies of each decade that has any, from `compute_class_totals` output."""

    def count_sql(condition: str) -> str:
        return f"sum(IF({condition}, count, 0))"

    def mean_sql(condition: str) -> str:
        return (
            f"try_divide(sum(IF({condition}, anomaly_sum, 0)), {count_sql(condition)})"
        )

    return (
        totals.groupBy("decade")
        .agg(
            expr(count_sql("level > 0")).alias("heat_count"),
            expr(count_sql("level < 0")).alias("cold_count"),
            expr(mean_sql("level > 0")).alias("avg_heat_anomaly"),
            expr(mean_sql("level < 0")).alias("avg_cold_anomaly"),
        )
        .filter("heat_count + cold_count > 0")
    )


def count_anomalies_by_station_decade(scored: DataFrame) -> DataFrame:
    """Count heat and cold anomalies per station and decade, excluding null years and groups with no anomalies."""
    counts = (
        scored.filter("year IS NOT NULL")
        .groupBy("station_id", decade())
        .agg(*heat_and_cold_counts())
    )
    return counts.filter("heat_count + cold_count > 0")


def compute_station_dominance(scored: DataFrame) -> DataFrame:
    """Compare heat and cold by decade, weighting stations equally so a high-volume station can't skew the result.

    `largest_station_pct` is the highest percentage of the decade's anomalies contributed by a single station.
    """
    return (
        count_anomalies_by_station_decade(scored)
        .groupBy("decade")
        .agg(
            count("*").alias("n_stations"),
            expr("count_if(heat_count > cold_count) AS heat_dominated"),
            expr("count_if(heat_count < cold_count) AS cold_dominated"),
            expr("avg(100D * heat_count / (heat_count + cold_count)) AS mean_heat_pct"),
            expr(
                "100D * max(heat_count + cold_count) / sum(heat_count + cold_count) AS largest_station_pct"
            ),
        )
    )


def count_scoring_outcomes(scored: DataFrame) -> DataFrame:
    """Count scored and unscored observations per decade. Unscored ones, classified as normal, are split by reason."""
    outcome = (
        when(col("z_score").isNotNull(), "scored")
        .when(col("temperature").isNull(), "precipitation")
        .when(col("avg_temperature").isNull(), "no_baseline")
        .when(col("stddev_temperature").isNull(), "single_value")
        .otherwise("no_spread")
    )
    counts = scored.groupBy(decade(), outcome.alias("outcome")).count()
    return counts.withColumn("percentage", 100 * share_of_group("count", "decade"))


def compare_sample_to_population(sample: DataFrame, population: DataFrame) -> DataFrame:
    """Measure the sampling error in each class's percentage of a decade's z-scores. Both inputs must be scored."""

    def compute_shares(scored: DataFrame, prefix: str) -> DataFrame:
        counts = (
            scored.filter("z_score IS NOT NULL AND year IS NOT NULL")
            .groupBy(decade(), "level")
            .count()
        )
        percentage = 100 * share_of_group("count", "decade")
        return counts.select(
            "decade",
            "level",
            col("count").alias(f"{prefix}_count"),
            percentage.alias(f"{prefix}_pct"),
        )

    joined = (
        compute_shares(population, "whole")
        .join(compute_shares(sample, "sample"), ["decade", "level"], "full")
        .fillna(0)
    )
    return joined.select(
        "decade",
        anomaly_type().alias("anomaly_type"),
        "whole_count",
        "sample_count",
        "whole_pct",
        "sample_pct",
        expr("sample_pct - whole_pct AS error"),
    )


def aggregate_heat_cold_by_area(scored: DataFrame, countries: DataFrame) -> DataFrame:
    """Count heat and cold anomalies by decade and country, with continent and world rollups."""
    by_country = (
        scored.filter("year IS NOT NULL")
        .groupBy(country_code().alias("country_code"), decade())
        .agg(*heat_and_cold_counts())
        .filter("heat_count + cold_count > 0")
    )
    rollup_sql = "stack(3, 'country', country_code, 'continent', coalesce(continent, 'unknown'), 'world', 'all')"
    return (
        by_country.join(countries, "country_code", "left")
        .selectExpr(
            f"{rollup_sql} AS (level, area)", "decade", "heat_count", "cold_count"
        )
        .groupBy("level", "area", "decade")
        .agg(
            F.sum("heat_count").alias("heat_count"),
            F.sum("cold_count").alias("cold_count"),
        )
        .withColumn("ratio", heat_cold_ratio())
    )


def aggregate_heat_cold_by_season(scored: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute heat and cold counts and mean anomaly by decade, local season and element, where latitude is known."""
    quarterly_totals = (
        scored.filter(
            "z_score IS NOT NULL AND year IS NOT NULL AND month >= 1 AND month <= 12"
        )
        .groupBy("station_id", decade(), "element", expr("month - month % 3 AS month"))
        .agg(
            count("*").alias("n_scored"),
            *heat_and_cold_counts(),
            F.sum("anomaly").alias("anomaly_sum"),
        )
    )
    return (
        quarterly_totals.join(get_located_stations(stations), "station_id")
        .groupBy("decade", season(col("latitude")).alias("season"), "element")
        .agg(
            *(
                F.sum(name).alias(name)
                for name in ("n_scored", "heat_count", "cold_count")
            ),
            expr("sum(anomaly_sum) / sum(n_scored) AS avg_anomaly"),
        )
    )


def count_class_changes(
    lines: DataFrame,
    old_period: Period = BASELINE_PERIOD,
    new_period: Period = LATER_BASELINE_PERIOD,
) -> DataFrame:
    """Count temperature observations by decade, class under the old baseline and class under the new baseline."""

    def build_baseline(period: Period, alias: str) -> DataFrame:
        return compute_normals(lines, period).select(
            *MONTH_KEY, struct("means", "stddevs").alias(alias)
        )

    def z_score_sql(alias: str) -> str:
        return f"try_divide(value / 10D - {alias}.means[day - 1], {alias}.stddevs[day - 1]) AS {alias}_z"

    baselines = build_baseline(old_period, "old").join(
        build_baseline(new_period, "new"), list(MONTH_KEY), "full"
    )
    temperatures = filter_elements(lines, *TEMPERATURES).filter("year IS NOT NULL")
    days = slots(join_summary(temperatures, baselines, MONTH_KEY, "left")).selectExpr(
        "year", z_score_sql("old"), z_score_sql("new")
    )
    counts = days.groupBy(
        decade(),
        anomaly_level("old_z").alias("old"),
        anomaly_level("new_z").alias("new"),
    ).count()
    type_cols = anomaly_type("old").alias("old_type"), anomaly_type("new").alias(
        "new_type"
    )
    return counts.select("decade", *type_cols, "count")


def compute_z_score_histogram(scored: DataFrame, bins_per_side: int = 10) -> DataFrame:
    """Count each decade's z-scores in bins of width 0.5, including empty bins. Tails are clamped to the outer bins."""
    min_bin = -bins_per_side
    max_bin = bins_per_side - 1
    bin_index = expr(
        f"int(least(greatest(floor(2 * (z_score + {TOLERANCE})), {min_bin}), {max_bin})) AS bin"
    )
    bin_counts = (
        scored.filter("z_score IS NOT NULL AND year IS NOT NULL")
        .groupBy(decade(), bin_index)
        .count()
    )
    return (
        bin_counts.groupBy("decade")
        .agg(
            expr("map_from_entries(collect_list(struct(bin, count))) AS counts"),
            F.sum("count").alias("total"),
        )
        .selectExpr("*", f"explode(sequence({min_bin}, {max_bin})) AS bin")
        .selectExpr(
            "decade",
            "bin",
            "coalesce(counts[bin], 0) AS count",
            "coalesce(counts[bin], 0) / total AS share",
        )
    )
