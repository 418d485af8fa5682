"""Spatial aggregation of station anomalies: grid cell means, global series, interpolated maps and heat events."""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    col,
    collect_set,
    count,
    expr,
    try_divide,
    zip_with,
)

from climaloom.functions.anomaly import EXTREME_Z, is_above
from climaloom.functions.calendar import BASELINE_PERIOD, Period, decade, month_start
from climaloom.functions.geo import (
    CELL_KEY,
    CELL_COLUMNS,
    EARTH_RADIUS_KM,
    N_CELLS,
    cell_area,
    cell_index,
    cell_from_index,
    distance_km,
    round_to_metres,
)
from climaloom.functions.layout import aggregate_per_slot
from climaloom.operators.neighbours import get_located_stations
from climaloom.operators.scoring import anomalies_by_day, build_records_with_normals
from climaloom.plans.components import find_connected_components
from climaloom.plans.lineage import checkpoint
from climaloom.plans.shaping import prevent_inlining


def compute_cell_means(anomalies: DataFrame, stations: DataFrame) -> DataFrame:
    """Compute the unweighted mean of monthly station anomalies for each five-degree grid cell."""
    cell_months = anomalies.join(get_located_stations(stations), "station_id").groupBy(
        *CELL_KEY, "year", "month"
    )
    return cell_months.agg(
        count("*").alias("n_stations"), avg("anomaly").alias("anomaly")
    )


def compute_global_series(cells: DataFrame, years_per_side: int = 2) -> DataFrame:
    """Average the area-weighted monthly means of `compute_cell_means` by year and add a centred running mean."""
    monthly = cells.groupBy("year", "month").agg(
        _area_weighted_mean(), collect_set(cell_index()).alias("cells")
    )
    yearly = monthly.groupBy("year").agg(
        expr("int(count(*)) AS n_months"),
        expr("size(array_distinct(flatten(collect_list(cells)))) AS n_cells"),
        avg("anomaly").alias("anomaly"),
    )
    # An unpartitioned window is safe here because there is only one row per year.
    centred_window = Window.orderBy("year").rangeBetween(
        -years_per_side, years_per_side
    )
    return yearly.withColumn("running_mean", avg("anomaly").over(centred_window))


def compute_zonal_means(cells: DataFrame, band_degrees: int = 30) -> DataFrame:
    """Compute the area-weighted anomaly by decade and latitude band from `compute_cell_means` output.

    Each band is identified by its southern edge.
    """
    band = expr(f"cell_lat - pmod(cell_lat + 90, {band_degrees:d}) AS band_lat")
    monthly = cells.groupBy(band, "year", "month").agg(
        _area_weighted_mean(), count("*").alias("n_cells")
    )
    return monthly.groupBy("band_lat", decade()).agg(
        expr("int(count(*)) AS n_months"),
        avg("n_cells").alias("mean_cells"),
        avg("anomaly").alias("anomaly"),
    )


def _area_weighted_mean() -> Column:
    return (F.sum(cell_area() * col("anomaly")) / F.sum(cell_area())).alias("anomaly")


def interpolate_decade_map(
    anomalies: DataFrame,
    stations: DataFrame,
    radius_km: float = 300,
    min_months: int = 24,
) -> DataFrame:
    """Interpolate decadal anomalies onto a one-degree grid, weighting stations within `radius_km` by proximity.

    The grid points in each station's bounding box are generated arithmetically, which avoids a join with a grid table.
    """
    decade_means = anomalies.groupBy("station_id", decade()).agg(
        count("*").alias("n"), avg("anomaly").alias("anomaly")
    )
    located_means = decade_means.filter(col("n") >= min_months).join(
        get_located_stations(stations), "station_id"
    )
    angular_radius = radius_km / EARTH_RADIUS_KM
    lat_delta = f"{math.degrees(angular_radius)}D"
    non_polar_lon_delta = (
        f"degrees(asin(least({math.sin(angular_radius)}D / cos(radians(latitude)), 1)))"
    )
    lon_delta = f"IF(abs(latitude) + {lat_delta} < 90, {non_polar_lon_delta}, 180)"
    grid_lats = f"sequence(greatest(int(floor(latitude - {lat_delta})), -89), least(int(ceil(latitude + {lat_delta})), 89))"
    grid_points = (
        located_means.selectExpr(
            "*",
            f"int(floor(longitude - {lon_delta})) AS west",
            f"int(ceil(longitude + {lon_delta})) AS east",
        )
        .selectExpr("*", f"explode({grid_lats}) AS grid_lat")
        .selectExpr(
            "*", "explode(sequence(west, least(east, west + 359))) AS unwrapped"
        )
        .selectExpr("*", "pmod(unwrapped + 180, 360) - 180 AS grid_lon")
    )
    distance_m = round_to_metres(
        distance_km("latitude", "longitude", "grid_lat", "grid_lon")
    )
    return (
        grid_points.withColumn("weight", 1 - distance_m / (1000 * radius_km))
        .filter("weight > 0")
        .groupBy("decade", "grid_lat", "grid_lon")
        .agg(
            count("*").alias("n_stations"),
            expr("sum(weight * anomaly) / sum(weight) AS anomaly"),
        )
    )


def find_heat_events(
    lines: DataFrame, stations: DataFrame, period: Period = BASELINE_PERIOD
) -> DataFrame:
    """Find connected components of cell-days on which at least half of a cell's stations had extreme heat.

    Two cell-days are adjacent if they are consecutive days in one cell, or the same day in cells that share an edge.
    An event is identified by its start date and its lowest cell index on that date.
    """
    station_cells = get_located_stations(stations).select(
        "station_id", cell_index().alias("cell")
    )
    records = build_records_with_normals(lines, "TMAX", period=period).join(
        station_cells, "station_id"
    )
    hot_nodes = checkpoint(_find_hot_cell_days(records))

    east_node = (
        f"IF(pmod(node + 1, {CELL_COLUMNS}) = 0, node + 1 - {CELL_COLUMNS}, node + 1)"
    )
    north_node = f"IF(pmod(node, {N_CELLS}) + {CELL_COLUMNS} < {N_CELLS}, node + {CELL_COLUMNS}, node)"
    # Self-loops keep isolated cell-days in the graph.
    candidate_edges = hot_nodes.selectExpr(
        "node",
        f"explode(array(node, {east_node}, {north_node}, node + {N_CELLS})) AS other",
    )
    components = find_connected_components(
        candidate_edges.join(
            hot_nodes.selectExpr("node AS other"), "other", "left_semi"
        )
    )
    events = components.groupBy("component").agg(
        F.min("node").alias("first"),
        F.max("node").alias("last"),
        expr(f"size(collect_set(pmod(node, {N_CELLS}))) AS n_cells"),
        count("*").alias("n_cell_days"),
    )
    return events.select(
        expr(f"date_from_unix_date(int(floor(first / {N_CELLS}))) AS start_date"),
        *cell_from_index(f"pmod(first, {N_CELLS})"),
        expr(f"date_from_unix_date(int(floor(last / {N_CELLS}))) AS end_date"),
        "n_cells",
        "n_cell_days",
    )


def _find_hot_cell_days(records: DataFrame) -> DataFrame:
    """Return a `node` ID per hot cell-day. IDs sort by date, then cell, so an event's minimum ID identifies it."""

    def heat_vote(anomaly: Column, stddev: Column) -> Column:
        return 2 * is_above(try_divide(anomaly, stddev), EXTREME_Z).cast("int") - 1

    # Each station with a z-score contributes 1 for extreme heat and -1 otherwise. Daily sums use the monthly arrays.
    return (
        records.withColumn(
            "votes",
            prevent_inlining(zip_with(anomalies_by_day(), "stddevs", heat_vote)),
        )
        .groupBy("cell", month_start().alias("month_start"))
        .agg(aggregate_per_slot("sum(get(votes, {slot}))").alias("tallies"))
        .selectExpr("*", "posexplode_outer(tallies) AS (slot, tally)")
        .filter("tally >= 0")
        .selectExpr(f"bigint(unix_date(month_start) + slot) * {N_CELLS} + cell AS node")
    )
