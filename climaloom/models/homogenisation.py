"""Detect and correct level shifts caused by station relocations and instrument changes.

Neighbouring stations share weather but not these shifts, so the shifts appear in pairwise difference series. A shift
is attributed to a station if it appears against most of its neighbours, following the approach of Menne and Williams,
"Homogenization of Temperature Series via Pairwise Comparisons" (2009).
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import bool_or, col, collect_list, expr, sort_array, struct

from climaloom.functions.calendar import month_index, year_and_month
from climaloom.functions.layout import TEMPERATURES
from climaloom.operators.monthly import compute_monthly_means
from climaloom.operators.neighbours import get_located_stations, find_nearest_neighbours
from climaloom.plans.lineage import checkpoint, write_scratch_table
from climaloom.plans.shaping import repartition_for_compute, join_in_parts

# Breakpoint thresholds: overlapping months on each side, t-statistic, and shift size in degrees.
MIN_MONTHS_PER_SIDE = 18
MIN_T = 5.0
MIN_SHIFT = 0.3

# Neighbours are selected per epoch of this many months, from the records that cover more than half of it.
_EPOCH_MONTHS = 60

# A month is a spike if it is more than this many robust standard deviations from the running median.
_SPIKE_THRESHOLD = 6

_NEIGHBOURS_PER_PART = 1000


def homogenise(
    lines: DataFrame, stations: DataFrame, k: int = 10, tolerance: float = 0.05
) -> DataFrame:
    """Return monthly mean TMAX and TMIN with the `adjustment` that aligns each record with its latest segment.

    A record's neighbours are the `k` nearest records of the same element in each of its epochs; `n_neighbours` is
    their distinct count. Records with fewer than two cannot be checked and are left unadjusted. `starts_segment` marks
    the first month after each breakpoint.

    Each iteration compares a raw record with its neighbours' current adjusted values, until no adjustment changes by
    more than `tolerance` degrees. The tolerance doubles every iteration, so a shift cannot oscillate between two
    records indefinitely.
    """
    key = ["station_id", "element"]
    entry = struct(
        month_index().alias("month"),
        "mean",
        "total",
        col("n_days").cast("byte").alias("n_days"),
    )
    series = checkpoint(
        compute_monthly_means(lines, *TEMPERATURES)
        .groupBy(*key)
        .agg(sort_array(collect_list(entry)).alias("e"))
        .selectExpr(
            *key,
            "e.month AS months",
            "e.mean AS means",
            "e.total AS totals",
            "e.n_days AS n_days",
        )
    )
    neighbour_pairs = checkpoint(_find_overlapping_neighbours(series, stations, k))

    # Each record is replicated to all its neighbours, so encode months and means as small integers that compress better.
    month_deltas = "transform(months, (month, i) -> month - coalesce(get(months, i - 1), 0)) AS steps"
    encoded = series.selectExpr(*key, month_deltas, "totals", "n_days")
    state = series.selectExpr(
        *key, "array_repeat(0D, size(months)) AS adjustments", "true AS moved"
    )
    while not (
        active_pairs := write_scratch_table(
            _select_active_neighbourhoods(neighbour_pairs, state)
        )
    ).isEmpty():
        neighbour_series = encoded.join(state.drop("moved"), key).withColumnRenamed(
            "station_id", "neighbour_id"
        )
        joined = join_in_parts(
            active_pairs,
            neighbour_series,
            ["neighbour_id", "element"],
            "station_id",
            _NEIGHBOURS_PER_PART,
        )
        neighbourhoods = repartition_for_compute(joined, *key).groupBy(*key)
        proposals = neighbourhoods.applyInArrow(
            _propose_adjustments,
            "station_id string, element string, proposed array<double>",
        )
        max_change = (
            "array_max(zip_with(proposed, adjustments, (new, old) -> abs(new - old)))"
        )
        state = checkpoint(
            state.join(proposals, key, "left")
            .withColumn("moved", expr(f"coalesce({max_change} > {tolerance}, false)"))
            .selectExpr(
                *key, "IF(moved, proposed, adjustments) AS adjustments", "moved"
            )
        )
        tolerance *= 2

    series = series.join(state, key).join(
        neighbour_pairs.groupBy(*key).count(), key, "left"
    )
    months = series.selectExpr("*", "posexplode(months) AS (i, number)")
    return months.select(
        *key,
        *year_and_month("number"),
        expr("means[i] AS mean_temperature"),
        expr("adjustments[i] AS adjustment"),
        expr("means[i] + adjustments[i] AS homogenised_temperature"),
        expr("adjustments[i] != adjustments[greatest(i - 1, 0)] AS starts_segment"),
        expr("int(coalesce(count, 0)) AS n_neighbours"),
    )


def _find_overlapping_neighbours(
    series: DataFrame, stations: DataFrame, k: int
) -> DataFrame:
    """Return (`station_id`, `element`, `neighbour_id`) rows. Both records cover most of an epoch, so they must overlap."""
    months = series.selectExpr("station_id", "element", "explode(months) AS month")
    epochs = months.groupBy(
        "station_id", "element", expr(f"month DIV {_EPOCH_MONTHS} AS epoch")
    ).count()
    candidates = epochs.filter(2 * col("count") > _EPOCH_MONTHS).join(
        get_located_stations(stations), "station_id"
    )
    nearest = find_nearest_neighbours(
        checkpoint(candidates), k, within=["element", "epoch"]
    )
    return nearest.select("station_id", "element", "neighbour_id").distinct()


def _select_active_neighbourhoods(
    neighbour_pairs: DataFrame, state: DataFrame
) -> DataFrame:
    """Return the pairs, plus a self-pair, for each record with two or more neighbours of which at least one `moved`."""
    moved_flags = state.selectExpr("station_id AS neighbour_id", "element", "moved")
    return (
        neighbour_pairs.join(moved_flags, ["neighbour_id", "element"])
        .groupBy("station_id", "element")
        .agg(
            collect_list("neighbour_id").alias("others"),
            bool_or("moved").alias("is_new"),
        )
        .filter("is_new AND size(others) >= 2")
        .selectExpr(
            "station_id",
            "element",
            "explode(array_append(others, station_id)) AS neighbour_id",
        )
    )


def _propose_adjustments(circle: pa.Table) -> pa.Table:
    """Compute one record's `proposed` adjustments. `circle` has one row for the record and one per neighbour."""
    records = {}
    for row, neighbour_id in enumerate(circle["neighbour_id"].to_pylist()):
        month_deltas, totals, n_days, adjustments = (
            circle[name][row].values.to_numpy()
            for name in ("steps", "totals", "n_days", "adjustments")
        )
        records[neighbour_id] = {
            "months": month_deltas.cumsum(),
            "means": totals / (10.0 * n_days),
            "adjustments": adjustments,
        }
    target = records.pop(circle["station_id"][0].as_py())
    proposed = _adjust_record(target["months"], target["means"], list(records.values()))
    return (
        circle.select(["station_id", "element"])
        .slice(0, 1)
        .append_column("proposed", pa.array([proposed]))
    )


def _adjust_record(
    months: np.ndarray, means: np.ndarray, neighbours: list[dict]
) -> np.ndarray:
    adjustment = np.zeros(len(months))
    differences = _neighbour_differences(months, means, neighbours)
    boundaries = [0, *_find_breakpoints(differences, 0, len(months)), len(months)]
    for start, split, end in zip(
        boundaries, boundaries[1:], boundaries[2:], strict=False
    ):
        shifts, _ = _split_statistics(differences[:, start:end], min_months=6)
        adjustment[:split] += round(_median(shifts)[split - start - 1], 2)
    return adjustment


def _neighbour_differences(
    months: np.ndarray, means: np.ndarray, neighbours: list[dict]
) -> np.ndarray:
    """Return the deseasonalised station-minus-neighbour series, with NaN where either value is missing or a spike.

    Running medians track a shift of any size immediately and ignore single-month outliers, so the two are not confused.
    """
    differences = np.full((len(neighbours), len(months)), np.nan)
    for difference, neighbour in zip(differences, neighbours, strict=True):
        _, target_idx, neighbour_idx = np.intersect1d(
            months, neighbour["months"], assume_unique=True, return_indices=True
        )
        difference[target_idx] = (
            means[target_idx]
            - (neighbour["means"] + neighbour["adjustments"])[neighbour_idx]
        )

    detrended = differences - _running_median(differences, 13)
    for calendar_month in np.unique(months % 12):
        month_mask = months % 12 == calendar_month
        differences[:, month_mask] -= _median(detrended[:, month_mask].T)[:, None]

    abs_residuals = np.abs(differences - _running_median(differences, 7))
    # For Gaussian noise, the median absolute first difference is about one standard deviation.
    robust_std = np.maximum(_median(np.abs(np.diff(differences, axis=1)).T), 0.1)
    return np.where(
        abs_residuals > _SPIKE_THRESHOLD * robust_std[:, None], np.nan, differences
    )


def _running_median(values: np.ndarray, width: int) -> np.ndarray:
    padded = np.pad(values, ((0, 0), (width // 2, width // 2)), constant_values=np.nan)
    windows = np.lib.stride_tricks.sliding_window_view(padded, width, axis=1)
    return _median(windows.reshape(-1, width).T).reshape(values.shape)


def _find_breakpoints(differences: np.ndarray, start: int, end: int) -> list[int]:
    """Find breakpoints by binary segmentation, splitting at the largest majority t-statistic while it is significant."""
    if end - start < 2 * MIN_MONTHS_PER_SIDE:
        return []
    shifts, t_stats = _split_statistics(differences[:, start:end], MIN_MONTHS_PER_SIDE)
    scores = np.where(
        np.abs(_median(shifts)) >= MIN_SHIFT, _majority_t_statistic(t_stats), 0
    )
    if scores.max() < MIN_T:
        return []
    split = start + 1 + int(scores.argmax())
    return [
        *_find_breakpoints(differences, start, split),
        split,
        *_find_breakpoints(differences, split, end),
    ]


def _split_statistics(
    differences: np.ndarray, min_months: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the mean shift (after minus before) and its t-statistic, per neighbour, for a split after each month.

    Both are NaN where either side has fewer than `min_months` values.
    """
    values = np.nan_to_num(differences)
    n_before = np.cumsum(~np.isnan(differences), axis=1)
    sum_before = np.cumsum(values, axis=1)
    n_after = n_before[:, -1:] - n_before
    sum_after = sum_before[:, -1:] - sum_before
    has_min_months = np.minimum(n_before, n_after) >= min_months
    n_before = np.where(has_min_months, n_before, np.nan)
    n_after = np.where(has_min_months, n_after, np.nan)
    residual_ss = (
        (values**2).sum(axis=1, keepdims=True)
        - sum_before**2 / n_before
        - sum_after**2 / n_after
    )
    variance = np.maximum(residual_ss / (n_before + n_after - 2), 1e-4)
    shifts = sum_after / n_after - sum_before / n_before
    return shifts, shifts / np.sqrt(variance * (1 / n_before + 1 / n_after))


def _lower_and_upper_medians(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lower and upper median of each column, ignoring NaN; 0 for columns with fewer than two values."""
    sorted_values = np.sort(values, axis=0)
    n = (~np.isnan(values)).sum(axis=0)
    columns = np.arange(sorted_values.shape[1])
    return np.where(n >= 2, sorted_values[(n - 1) // 2, columns], 0), np.where(
        n >= 2, sorted_values[n // 2, columns], 0
    )


def _median(values: np.ndarray) -> np.ndarray:
    return np.mean(_lower_and_upper_medians(values), axis=0)


def _majority_t_statistic(t_stats: np.ndarray) -> np.ndarray:
    """Return the largest absolute t-statistic that more than half of the neighbours reach with the same sign."""
    lower, upper = _lower_and_upper_medians(t_stats)
    return np.maximum(np.maximum(lower, -upper), 0)
