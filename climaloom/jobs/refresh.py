"""Incrementally refresh stored lines and their derived results from a feed of line updates.

Lines are partitioned by year. A merge reads only the affected partitions and writes only the changes. Refreshing the
decade counts requires reading all years of the affected stations, because a corrected baseline changes every score.
"""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, percentile_approx, unix_micros

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import LINE_KEY
from climaloom.operators.baseline import (
    MONTH_KEY,
    SUMS_SCHEMA,
    update_month_sums,
    filter_baseline_lines,
    build_baseline_table,
    compute_month_sums,
)
from climaloom.operators.decades import (
    CLASS_KEY,
    CLASS_SCHEMA,
    merge_class_counts,
    compute_class_counts,
    compute_class_totals,
)
from climaloom.operators.lines import with_values
from climaloom.operators.scoring import score_observations
from climaloom.operators.updates import (
    get_latest_updates,
    merge_line_updates,
    filter_unapplied_updates,
    get_invalid_updates,
)
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import write_scratch_table
from climaloom.plans.shaping import skew_safe_semi_join
from climaloom.sources.keyed_table import KeyedTable
from climaloom.sources.tables import SCHEMAS

_LINES_SCHEMA = (
    "station_id string, year int, month int, element string,"
    " line_id bigint, update_id bigint, issued_at timestamp, line_text string"
)
_QUARANTINE_SCHEMA = f"{SCHEMAS['line_updates']}, reason string"
_STATION_COUNTS_SCHEMA = f"station_id string, {CLASS_SCHEMA}"


class LineTable:
    """Table of station lines that supports upserts and deletes.

    Initially loaded lines have a `line_id`; updated lines have an `update_id` and `issued_at`. A deleted key keeps a
    tombstone row with null text, so that an older, late-arriving update can't restore it.
    """

    def __init__(self, spark: SparkSession, location: str):
        self._spark = spark
        self.rows = KeyedTable(
            spark, f"{location}/lines", _LINES_SCHEMA, LINE_KEY, partition="year"
        )
        self.quarantine = KeyedTable(
            spark, f"{location}/quarantine", _QUARANTINE_SCHEMA, ["update_id"]
        )

    def is_loaded(self) -> bool:
        """Return whether the table has ever been written."""
        return self.rows.next_version() > 0

    def load(self, lines: DataFrame) -> None:
        """Overwrite the table with the given lines."""
        self.rows.replace(
            lines.selectExpr(
                "*", "bigint(NULL) AS update_id", "timestamp(NULL) AS issued_at"
            )
        )

    def merge(self, updates: DataFrame, version: int | None = None) -> None:
        """Apply a batch atomically and quarantine invalid updates. The merge is idempotent."""
        run_concurrently(
            self._spark,
            lambda: self.apply(
                self.pending(get_latest_updates(updates), version), version
            ),
            lambda: self.quarantine.upsert(get_invalid_updates(updates), version),
        )

    def pending(
        self, latest_updates: DataFrame, version: int | None = None
    ) -> DataFrame:
        """Filter the output of `get_latest_updates` to the updates that would change the table."""
        return filter_unapplied_updates(
            latest_updates, self.rows.read_around(latest_updates, before=version)
        )

    def replaced_by(self, pending: DataFrame) -> DataFrame:
        """Return the stored lines that the `pending` updates would replace or delete."""
        stored = self.rows.read_around(pending).filter("line_text IS NOT NULL")
        return with_values(skew_safe_semi_join(stored, pending, LINE_KEY))

    def apply(self, pending: DataFrame, version: int | None = None) -> None:
        """Upsert the `pending` updates."""
        self.rows.upsert(pending.selectExpr("*", "bigint(NULL) AS line_id"), version)

    def read(self) -> DataFrame:
        """Return the current lines, excluding tombstones."""
        return with_values(self.rows.read().filter("line_text IS NOT NULL"))


class StoredBaseline:
    """Calendar-day baseline whose sums are updated incrementally by adding new lines and subtracting replaced ones."""

    def __init__(
        self, spark: SparkSession, location: str, period: Period = BASELINE_PERIOD
    ):
        self._period = period
        self._lines = LineTable(spark, location)
        self._sums = KeyedTable(
            spark, f"{location}/baseline", SUMS_SCHEMA, MONTH_KEY, partition="month"
        )

    def is_loaded(self) -> bool:
        """Return whether the initial baseline has been stored."""
        return self._lines.is_loaded()

    def load(self, lines: DataFrame) -> None:
        """Build the initial baseline and store its source lines."""
        baseline_lines = filter_baseline_lines(lines, self._period)
        version = self._lines.rows.next_version()
        self._sums.replace(compute_month_sums(baseline_lines, self._period), version)
        self._lines.load(baseline_lines)

    def merge(self, updates: DataFrame) -> None:
        """Rewrite only the baseline rows that the batch affects.

        Both tables get the same version number, and the lines are committed last. The new sums are not visible
        until then, so an interrupted run is safe to retry.
        """
        version = self._lines.rows.next_version()
        pending = write_scratch_table(
            self._lines.pending(
                filter_baseline_lines(get_latest_updates(updates), self._period)
            )
        )
        replaced = self._lines.replaced_by(pending)
        sums = update_month_sums(
            self._sums.read_keys(pending, before=version),
            gained=with_values(pending),
            lost=replaced,
        )
        self._sums.upsert(sums, version, removed=expr("array_max(n) = 0"))
        self._lines.apply(pending, version)

    def read(self) -> DataFrame:
        """Return the current baseline, one row per calendar day."""
        return build_baseline_table(
            self._sums.read(before=self._lines.rows.next_version())
        )


class StoredDecadeCounts:
    """Counts by decade and class, stored in total and per station. A station's scores depend only on its own lines."""

    def __init__(
        self, spark: SparkSession, location: str, period: Period = BASELINE_PERIOD
    ):
        self._period = period
        self._lines = LineTable(spark, location)
        self._by_station = KeyedTable(
            spark, f"{location}/by_station", _STATION_COUNTS_SCHEMA, ["station_id"]
        )
        self._totals = KeyedTable(
            spark, f"{location}/anomalies_by_decade", CLASS_SCHEMA, CLASS_KEY
        )

    def is_loaded(self) -> bool:
        """Return whether the initial counts have been stored."""
        return self._lines.is_loaded()

    def load(self, lines: DataFrame) -> None:
        """Recompute the counts for all stations and store their source lines."""
        version = self._lines.rows.next_version()
        self._by_station.replace(self._count(lines), version)
        self._add_up(version)
        self._lines.load(lines)

    def merge(self, updates: DataFrame) -> DataFrame:
        """Rescore the stations affected by the updates, and return `count_before` and `count_after`.

        Updates issued before a line's last applied update are ignored. The lines are committed last, and the new
        counts are not visible until then, so an interrupted run is safe to retry.
        """
        previous_counts = self.read()
        version = self._lines.rows.next_version()
        pending = write_scratch_table(self._lines.pending(get_latest_updates(updates)))
        self._by_station.exchange(
            pending.select("station_id").distinct(), self.recount(pending), version
        )
        self._add_up(version)
        self._lines.apply(pending, version)
        return (
            previous_counts.withColumnRenamed("count", "count_before")
            .unionByName(
                self.read().withColumnRenamed("count", "count_after"),
                allowMissingColumns=True,
            )
            .groupBy(*CLASS_KEY)
            .agg(
                *(
                    expr(f"coalesce(max({name}), 0) AS {name}")
                    for name in ("count_before", "count_after")
                )
            )
        )

    def recount(self, pending: DataFrame) -> DataFrame:
        """Compute the counts for the affected stations with the `pending` updates applied."""
        # Materialize the ids so their size is known. Using the updates' size estimate, Spark would shuffle all lines.
        stations = write_scratch_table(pending.select("station_id").distinct())
        affected_lines = skew_safe_semi_join(
            self._lines.read(), stations, ["station_id"]
        )
        return self._count(merge_line_updates(affected_lines, pending))

    def read(self) -> DataFrame:
        """Return the current network-wide counts."""
        return self._totals.read(before=self._lines.rows.next_version())

    def _count(self, lines: DataFrame) -> DataFrame:
        return compute_class_counts(
            compute_class_totals(score_observations(lines, self._period), "station_id"),
            "station_id",
        )

    def _add_up(self, version: int) -> None:
        self._totals.replace(
            merge_class_counts(self._by_station.read(before=version + 1)), version
        )


def batch_by_arrival_time(updates: DataFrame, n_batches: int) -> Iterator[DataFrame]:
    """Split a backlog of updates by `received_at` into batches of roughly equal size."""
    arrival_time = unix_micros("received_at")
    boundaries = updates.agg(
        percentile_approx(
            arrival_time, [i / n_batches for i in range(1, n_batches + 1)]
        )
    ).first()[0]
    remaining = updates
    for boundary in sorted(set((boundaries or [])[:-1])):
        yield remaining.filter(arrival_time <= boundary)
        remaining = updates.filter(arrival_time > boundary)
    yield remaining
