"""Climate analogues: locations whose past climate resembles a station's recent climate.

A climate is a vector of 24 monthly means, and the gap between two is their root mean square (RMS) distance. The
nearest-neighbour search is exact without a cross join. Vectors are projected onto three orthogonal axes (mean level,
annual cycle and diurnal range) and bucketed into cubes. The distance along any axis is a lower bound on the gap.
"""

from __future__ import annotations

import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    array_max,
    col,
    collect_list,
    explode,
    floor,
    lit,
    sequence,
    size,
    sort_array,
    sqrt,
    struct,
    transform,
    when,
    zip_with,
)

from climaloom.functions.calendar import BASELINE_PERIOD, LAST_YEAR, Period
from climaloom.functions.geo import distance_km
from climaloom.functions.layout import TEMPERATURES
from climaloom.operators.baseline import MONTH_KEY
from climaloom.operators.lines import clean_lines, compute_line_totals
from climaloom.operators.neighbours import get_located_stations
from climaloom.plans.lineage import checkpoint
from climaloom.plans.ordering import get_top_k_per_group
from climaloom.plans.shaping import prevent_inlining, join_summary

RECENT_PERIOD = Period(2020, LAST_YEAR)

_N_MEANS = 24
_PROJECTION_AXES = {
    "level": [1.0] * _N_MEANS,
    "swing": [math.sqrt(2) * math.cos(math.pi * i / 6) for i in range(_N_MEANS)],
    "range": [1.0] * 12 + [-1.0] * 12,
}
_CUBE_KEY = ["scale", *(f"cube_{axis}" for axis in _PROJECTION_AXES)]

# A cube's edge is 2 ** scale degrees. Raw values are five characters wide, so every climate fits in the largest cube.
_FINEST, _COARSEST = -3, 15
_GRID_OFFSET = 2**_COARSEST / 3


def find_climate_analogues(
    lines: DataFrame,
    stations: DataFrame,
    k: int = 5,
    past: Period = BASELINE_PERIOD,
    recent: Period = RECENT_PERIOD,
) -> DataFrame:
    """For each station with a recent climate, find the `k` other stations whose past climate is closest to it.

    Each row has a `rank`, `analogue_id`, `gap` and `distance_km`. `own_gap` is the gap to the station's own past.
    """
    climates = checkpoint(
        _build_climate_vectors(lines, {"past": past, "recent": recent})
    )
    locations = get_located_stations(stations).select(
        "station_id", "latitude", "longitude"
    )
    return (
        find_nearest_climates(climates, k)
        .join(
            climates.select(
                "station_id", _rms_distance("recent", "past").alias("own_gap")
            ),
            "station_id",
        )
        .join(locations, "station_id", "left")
        .join(
            locations.toDF("analogue_id", "to_latitude", "to_longitude"),
            "analogue_id",
            "left",
        )
        .withColumn(
            "distance_km",
            distance_km("latitude", "longitude", "to_latitude", "to_longitude"),
        )
        .selectExpr(
            "station_id",
            "rank",
            "analogue_id",
            "gap",
            "IF(latitude + to_latitude IS NULL, NULL, distance_km) AS distance_km",
            "own_gap",
        )
    )


def find_nearest_climates(climates: DataFrame, k: int) -> DataFrame:
    """Return the `k` nearest `past` vectors to each `recent` vector as (`station_id`, `analogue_id`, `gap`, `rank`).

    The smallest enclosing cube with enough candidates gives an upper bound on each query's search radius.
    """
    past_climates = climates.filter("past IS NOT NULL").selectExpr(
        "station_id AS analogue_id", "past"
    )
    # Among identical climates, only the first k + 1 can ever be selected.
    targets = _assign_cubes_per_scale(
        _project_climates(
            get_top_k_per_group(past_climates, ["past"], ["analogue_id"], k + 1), "past"
        )
    )
    targets = targets.select(*_CUBE_KEY, "analogue_id", "past")
    queries = _project_climates(
        climates.filter("recent IS NOT NULL").select("station_id", "recent"), "recent"
    )

    samples = (
        get_top_k_per_group(targets, _CUBE_KEY, ["analogue_id"], k + 1)
        .groupBy(*_CUBE_KEY)
        .agg(collect_list("past").alias("some"))
    )
    eligible_cubes = samples.filter((size("some") > k) | (col("scale") == _COARSEST))
    max_distance = array_max(
        transform("some", lambda candidate: _rms_distance("recent", candidate))
    )
    probes = (
        join_summary(_assign_cubes_per_scale(queries), eligible_cubes, _CUBE_KEY)
        .groupBy(*queries.columns)
        .agg((F.min(max_distance) + 1e-9).alias("radius"))
        .selectExpr(
            "*",
            f"int(least(greatest(ceil(log2(radius)), {_FINEST}), {_COARSEST})) AS scale",
        )
    )
    for axis in _PROJECTION_AXES:
        bounds = (_cube_index(col(axis) + sign * col("radius")) for sign in (-1, 1))
        probes = probes.withColumn(f"cube_{axis}", explode(sequence(*bounds)))
    pairs = probes.join(targets.hint("merge"), _CUBE_KEY).withColumn(
        "gap", prevent_inlining(_rms_distance("recent", "past"))
    )
    in_radius = pairs.filter("gap <= radius AND analogue_id != station_id").select(
        "station_id", "analogue_id", "gap"
    )
    return get_top_k_per_group(in_radius, ["station_id"], ["gap", "analogue_id"], k)


def _build_climate_vectors(
    lines: DataFrame, periods: dict[str, Period], min_values: int = 50
) -> DataFrame:
    """Collect the means per station and period, ordered by element and month; null if any has too few values."""

    def compute_mean(period: Period) -> Column:
        n_days, total = (
            F.sum(when(period.holds_year(), col(name))) for name in ("n_days", "total")
        )
        return when(n_days >= min_values, total / (10.0 * n_days))

    totals = compute_line_totals(clean_lines(lines, *TEMPERATURES))
    means = totals.groupBy(*MONTH_KEY).agg(
        *(compute_mean(period).alias(name) for name, period in periods.items())
    )
    sorted_means = sort_array(collect_list(struct("element", "month", *periods)))
    vectors = {name: array_compact(sorted_means[name]) for name in periods}
    return means.groupBy("station_id").agg(
        *(
            when(size(values) == _N_MEANS, values).alias(name)
            for name, values in vectors.items()
        )
    )


def _project_climates(df: DataFrame, climate_col: str) -> DataFrame:
    def project_onto(weights: list[float]) -> Column:
        return _mean(
            zip_with(climate_col, lit(weights), lambda mean, weight: mean * weight)
        )

    return df.withColumns(
        {axis: project_onto(weights) for axis, weights in _PROJECTION_AXES.items()}
    )


def _assign_cubes_per_scale(projected: DataFrame) -> DataFrame:
    per_scale = projected.selectExpr(
        "*", f"explode(sequence({_FINEST}, {_COARSEST})) AS scale"
    )
    return per_scale.withColumns(
        {f"cube_{axis}": _cube_index(col(axis)) for axis in _PROJECTION_AXES}
    )


def _cube_index(position: Column) -> Column:
    return floor((position + _GRID_OFFSET) / F.pow(lit(2.0), "scale"))


def _rms_distance(left: Column | str, right: Column | str) -> Column:
    return sqrt(_mean(zip_with(left, right, lambda x, y: (x - y) * (x - y))))


def _mean(values: Column) -> Column:
    return aggregate(values, lit(0.0), lambda acc, x: acc + x) / _N_MEANS
