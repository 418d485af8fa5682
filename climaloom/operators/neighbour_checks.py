"""Spatial consistency checks that compare each station's record with those of its neighbours."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, collect_list, count, min_by, size, struct

from climaloom.functions.anomaly import is_above, billionths
from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.geo import CELL_KEY
from climaloom.functions.statistics import pearson
from climaloom.operators.monthly import pack_series
from climaloom.operators.neighbours import (
    get_located_stations,
    find_nearest_neighbours,
    find_pairs_within,
)
from climaloom.operators.scoring import anomalies_by_day, build_records_with_normals
from climaloom.plans.lineage import checkpoint, write_scratch_table
from climaloom.plans.shaping import (
    prevent_inlining,
    repartition_for_compute,
    join_summary,
)


def find_daily_outliers(
    lines: DataFrame,
    stations: DataFrame,
    period: Period = BASELINE_PERIOD,
    max_difference: float = 6,
    k: int = 5,
) -> DataFrame:
    """Find days on which a station's TMAX anomaly differs from the neighbour median by more than `max_difference`.

    The median is taken over the `k` nearest neighbours, at least two of which must have a value for that day.
    """
    records = build_records_with_normals(lines, "TMAX", period=period)
    monthly = records.select(
        "station_id",
        "year",
        "month",
        prevent_inlining(anomalies_by_day()).alias("anomalies"),
    )
    monthly = checkpoint(monthly.filter("array_max(anomalies) IS NOT NULL"))

    stations_with_data = get_located_stations(stations).join(
        monthly.select("station_id").distinct(), "station_id", "left_semi"
    )
    neighbour_lists = (
        find_nearest_neighbours(stations_with_data, k)
        .groupBy("station_id")
        .agg(collect_list("neighbour_id").alias("others"))
    )
    # Including year and month in the join key reduces skew when one station is a neighbour of many others.
    source_anomalies = (
        monthly.join(neighbour_lists.filter("size(others) >= 2"), "station_id")
        .selectExpr(
            "station_id",
            "year",
            "month",
            "explode(array_append(others, station_id)) AS source_id",
        )
        .join(
            monthly.withColumnRenamed("station_id", "source_id").hint("merge"),
            ["source_id", "year", "month"],
        )
    )
    collected = source_anomalies.groupBy("station_id", "year", "month").agg(
        F.expr("collect_list(IF(source_id = station_id, anomalies, NULL))[0] AS own"),
        F.expr("collect_list(IF(source_id != station_id, anomalies, NULL)) AS theirs"),
    )
    neighbour_exprs = [f"other_{i}[slot]" for i in range(k)]
    candidate_days = (
        collected.selectExpr("*", *(f"get(theirs, {i}) AS other_{i}" for i in range(k)))
        .selectExpr("*", "posexplode_outer(own) AS (slot, anomaly)")
        # Prefilter: the median can only differ by more than the threshold if at least one neighbour does.
        .filter(
            " OR ".join(
                f"abs({expr} - anomaly) > {max_difference}" for expr in neighbour_exprs
            )
        )
        .withColumn(
            "ranked",
            prevent_inlining(
                F.expr(
                    f"sort_array(array_compact(array({', '.join(neighbour_exprs)})))"
                )
            ),
        )
        .withColumn("n", size("ranked"))
    )
    with_median = candidate_days.filter("n >= 2").selectExpr(
        "station_id",
        "make_date(year, month, slot + 1) AS date",
        "anomaly",
        "(get(ranked, int((n - 1) DIV 2)) + get(ranked, int(n DIV 2))) / 2 AS neighbour_median",
        "n AS n_neighbours",
    )
    return with_median.filter(
        is_above(F.expr("abs(anomaly - neighbour_median)"), max_difference)
    )


def compute_pair_correlations(
    anomalies: DataFrame, stations: DataFrame, max_km: float = 100, min_months: int = 24
) -> DataFrame:
    """Correlate monthly anomalies for each station pair within `max_km` that shares at least `min_months` months.

    Pairs are generated from coordinates alone and then joined to both series, each packed into one array. Each pair
    is aggregated in the same task that joins its two series.
    """
    series = write_scratch_table(
        pack_series(anomalies).filter(f"last - first + 1 >= {min_months:d}")
    )
    pairs = find_pairs_within(
        get_located_stations(stations).join(series, "station_id", "left_semi"), max_km
    )
    for side in ("a", "b"):
        aliased_series = series.selectExpr(
            f"station_id AS station_{side}", f"struct(first, last, by_month) AS {side}"
        )
        pairs = repartition_for_compute(pairs, f"station_{side}").join(
            aliased_series, f"station_{side}"
        )
    pairs = pairs.selectExpr(
        "*", "greatest(a.first, b.first) AS first", "least(a.last, b.last) AS last"
    )
    shared_months = (
        pairs.filter(f"last - first + 1 >= {min_months:d}")
        .selectExpr("*", "explode(sequence(first, last)) AS month")
        .selectExpr(
            "station_a",
            "station_b",
            "distance_km",
            "a.by_month[month - a.first] AS anomaly_a",
            "b.by_month[month - b.first] AS anomaly_b",
        )
        .filter("anomaly_a IS NOT NULL AND anomaly_b IS NOT NULL")
    )
    return (
        shared_months.groupBy("station_a", "station_b", "distance_km")
        .agg(
            F.expr("int(count(*)) AS n_months"),
            pearson("anomaly_a", "anomaly_b").alias("correlation"),
        )
        .filter(col("n_months") >= min_months)
    )


def detect_change_points(
    anomalies: DataFrame, stations: DataFrame, min_months_per_side: int = 24
) -> DataFrame:
    """Find the month that starts the strongest mean shift in each station's difference from the rest of its grid cell."""
    with_cells = checkpoint(
        anomalies.join(
            get_located_stations(stations).select("station_id", *CELL_KEY), "station_id"
        )
    )
    cell_month_key = [*CELL_KEY, "year", "month"]
    cell_totals = with_cells.groupBy(*cell_month_key).agg(
        F.sum("anomaly").alias("cell_sum"), count("*").alias("n_stations")
    )
    differences = join_summary(
        with_cells, cell_totals.filter("n_stations > 1"), cell_month_key
    ).selectExpr(
        "station_id",
        "year",
        "month",
        "anomaly - (cell_sum - anomaly) / (n_stations - 1) AS difference",
    )
    station_window = Window.partitionBy("station_id").orderBy("year", "month")
    preceding_window = station_window.rowsBetween(Window.unboundedPreceding, -1)
    full_window = station_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    splits = (
        differences.select(
            "*",
            count("*").over(preceding_window).alias("k"),
            F.sum("difference").over(preceding_window).alias("earlier_sum"),
            count("*").over(full_window).alias("n"),
            F.sum("difference").over(full_window).alias("whole_sum"),
        )
        .filter(f"least(k, n - k) >= {min_months_per_side:d}")
        .selectExpr(
            "*", "(whole_sum - earlier_sum) / (n - k) - earlier_sum / k AS shift"
        )
        .selectExpr(
            "station_id",
            "int(n) AS n_months",
            "year AS break_year",
            "month AS break_month",
            "shift",
            "shift * shift * k * (n - k) / n AS score",
        )
    )
    sort_key = struct(-billionths(col("score")), "break_year", "break_month")
    return (
        splits.groupBy("station_id")
        .agg(min_by(struct("*"), sort_key).alias("best"))
        .select("best.*")
    )
