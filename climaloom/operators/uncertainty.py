"""Uncertainty estimates by decade: anomaly percentiles and a confidence interval for the heat share."""

from __future__ import annotations

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    broadcast,
    collect_list,
    count,
    explode,
    expr,
    lit,
    map_from_arrays,
    pandas_udf,
    percentile_approx,
    sort_array,
    struct,
)

from climaloom.functions.calendar import decade
from climaloom.operators.decades import count_anomalies_by_station_decade
from climaloom.operators.sampling import SEED
from climaloom.plans.lineage import checkpoint
from climaloom.plans.ordering import with_row_number

PERCENTILES = (1, 5, 25, 50, 75, 95, 99)

# Number of stations resampled together in one task.
_STATIONS_PER_BUCKET = 1000


def estimate_anomaly_percentiles(
    scored: DataFrame, percentiles: Sequence[int] = PERCENTILES, accuracy: int = 5000
) -> DataFrame:
    """Estimate anomaly percentiles by decade and element, using mergeable sketches with a rank error of 1/accuracy."""
    estimates = percentile_approx(
        "anomaly", [pct / 100 for pct in percentiles], accuracy
    )
    groups = scored.where("anomaly IS NOT NULL AND year IS NOT NULL").groupBy(
        decade(), "element"
    )
    aggregated = groups.agg(
        count("*").alias("n_observations"), estimates.alias("estimates")
    )
    by_percentile = explode(map_from_arrays(lit(list(percentiles)), "estimates")).alias(
        "pct", "anomaly"
    )
    return aggregated.select("*", by_percentile).select(
        "decade", "element", "pct", "n_observations", "anomaly"
    )


def heat_share_interval(
    scored: DataFrame,
    n_resamples: int = 2000,
    seed: int = SEED,
    stations_per_bucket: int = _STATIONS_PER_BUCKET,
) -> DataFrame:
    """Compute the heat share of each decade's anomalies, with a 95% bootstrap confidence interval.

    Uses a cluster bootstrap over stations, because daily values within a station are strongly correlated. Stations are
    assigned to buckets of `stations_per_bucket`. Each resample allocates its draws across the buckets and then samples
    within each bucket, which is exactly equivalent to sampling with replacement from all stations.
    """
    station_counts = checkpoint(count_anomalies_by_station_decade(scored))
    decade_stats = station_counts.groupBy("decade").agg(
        count("*").alias("n_stations"),
        expr("100D * sum(heat_count) / sum(heat_count + cold_count) AS heat_pct"),
    )
    group_cols = ("decade", "n_stations", "heat_pct")
    bucket = expr(f"(place - 1) DIV {stations_per_bucket:d} AS bucket")
    members = sort_array(collect_list(struct("heat_count", "cold_count"))).alias(
        "members"
    )
    numbered = with_row_number(station_counts, ["decade"], ["station_id"], "place")
    # Safe to broadcast: a four-character year field allows at most 1,100 decades.
    buckets = (
        numbered.join(broadcast(decade_stats), "decade")
        .groupBy(*group_cols, bucket)
        .agg(members)
    )

    @pandas_udf("heat array<bigint>, cold array<bigint>")
    def resample(
        heat: pd.Series, cold: pd.Series, n_stations: pd.Series, bucket_ids: pd.Series
    ) -> pd.DataFrame:
        totals = []
        for heat_counts, cold_counts, n, bucket_id in zip(
            heat, cold, n_stations, bucket_ids, strict=True
        ):
            draws = _draw_resample_counts(
                bucket_id, stations_per_bucket, n, n_resamples, seed
            )
            totals.append((draws @ heat_counts, draws @ cold_counts))
        return pd.DataFrame(totals, columns=["heat", "cold"])

    shares = (
        buckets.withColumn(
            "totals",
            resample(
                "members.heat_count", "members.cold_count", "n_stations", "bucket"
            ),
        )
        .selectExpr("*", "posexplode_outer(totals.heat) AS (resample, heat)")
        .groupBy(*group_cols, "resample")
        .agg(
            expr(
                "try_divide(100D * sum(heat), sum(heat + totals.cold[resample])) AS share"
            )
        )
    )
    return shares.groupBy(*group_cols).agg(
        expr("percentile_disc(0.025) WITHIN GROUP (ORDER BY share) AS low_pct"),
        expr("percentile_disc(0.975) WITHIN GROUP (ORDER BY share) AS high_pct"),
    )


def _draw_resample_counts(
    bucket_id: int, bucket_size: int, n_stations: int, n_resamples: int, seed: int
) -> np.ndarray:
    """Return how many times each station in a bucket is drawn in each resample.

    Bisects the station range down to the bucket, splitting the draws binomially at each step. Each split is seeded by
    its range, so all tasks compute the same split without coordination.
    """
    low = 0
    high = n_stations
    draws = np.full(n_resamples, n_stations)
    while high - low > bucket_size:
        mid = low + math.ceil((high - low) / bucket_size / 2) * bucket_size
        left_draws = np.random.default_rng([seed, low, high]).binomial(
            draws, (mid - low) / (high - low)
        )
        low, high, draws = (
            (low, mid, left_draws)
            if bucket_id * bucket_size < mid
            else (mid, high, draws - left_draws)
        )
    return np.random.default_rng([seed, low, high]).multinomial(
        draws, np.full(high - low, 1 / (high - low))
    )
