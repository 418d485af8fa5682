"""Streaming jobs that consume `daily_reports`."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count_if, expr, floor, unix_micros, when
from pyspark.sql.streaming import DataStreamWriter

from climaloom.functions.anomaly import anomaly_type
from climaloom.functions.layout import ELEMENTS, MISSING, TEMPERATURES, country_code
from climaloom.operators.daily_reports import (
    latest_reading,
    get_latest_reports,
    delay_days,
    score_reports,
)
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import checkpoint
from climaloom.plans.ordering import consecutive_run_id
from climaloom.sources.tables import SCHEMAS
from climaloom.streaming.job import StreamingJob


def _month_partition_sql(date_sql: str) -> str:
    """Return SQL that converts a date to the month index used as the partition key in this module."""
    return f"year({date_sql}) * 12 + month({date_sql}) - 1"


def _deduplicate_reports(reports: DataFrame, max_disorder: str | None) -> DataFrame:
    """Deduplicate reports by `report_id`. State is unbounded unless `max_disorder` sets a watermark delay."""
    if max_disorder is None:
        return reports.dropDuplicates(["report_id"])
    return reports.withWatermark(
        "received_at", max_disorder
    ).dropDuplicatesWithinWatermark(["report_id"])


class ExtremeAlerts(StreamingJob):
    """Appends one alert per temperature report in an extreme anomaly class.

    The alerts table is the only state required. Avoiding a state store lets adaptive query execution split
    skewed stations' partitions in the baseline join.
    """

    _SCHEMA = (
        "report_id bigint, station_id string, obs_date date, element_code string,"
        " temperature double, z_score double, anomaly_type string"
    )

    def __init__(self, spark: SparkSession, location: str, baseline: DataFrame):
        super().__init__(spark, location)
        self._baseline = baseline
        self.alerts = self._table(
            "alerts",
            self._SCHEMA,
            ["obs_date", "report_id"],
            _month_partition_sql("obs_date"),
        )

    def result(self) -> DataFrame:
        return self.alerts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.filter(
            col("element_code").isin(*TEMPERATURES)
        ).writeStream.foreachBatch(self._alert)

    def _alert(self, reports: DataFrame, batch_id: int) -> None:
        existing_alerts = self.alerts.read_around(reports, before=batch_id)
        extremes = score_reports(reports, self._baseline).filter("abs(level) = 2")
        batch_alerts = (
            extremes.withColumn("anomaly_type", anomaly_type())
            .select(*existing_alerts.columns)
            .distinct()
        )
        self.alerts.upsert(
            batch_alerts.join(existing_alerts, "report_id", "left_anti"), batch_id
        )


class WeeklySummary(StreamingJob):
    """Aggregates on-time reports by country, week and element.

    Lateness depends on a report's observation and received dates, not on stream progress. Late and future-dated
    reports are quarantined in the `set_aside` table.
    """

    _KEY = ("country_code", "week_start", "element_code")

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_delay_days: int = 7,
        max_disorder: str | None = None,
    ):
        super().__init__(spark, location)
        self._max_disorder = max_disorder
        self._max_delay_days = max_delay_days
        self._weeks = self._table(
            "weeks",
            "country_code string, week_start date, element_code string,"
            " n_on_time bigint, n_late bigint, total bigint, lowest int, highest int",
            self._KEY,
        )
        self.set_aside = self._table(
            "set_aside", f"{SCHEMAS['daily_reports']}, timing string", ["report_id"]
        )

    def result(self) -> DataFrame:
        return self._weeks.read().selectExpr(
            *self._KEY,
            "n_on_time",
            "n_late",
            "try_divide(total, 10D * n_on_time) AS avg_value",
            "lowest / 10D AS min_value",
            "highest / 10D AS max_value",
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        valid_reports = stream_df.dropna(subset=["station_id", "obs_date"]).filter(
            col("element_code").isin(*ELEMENTS) & (col("reading") != MISSING)
        )
        delay = delay_days()
        timing = (
            when(delay < 0, "future")
            .when(delay > self._max_delay_days, "late")
            .otherwise("on_time")
        )
        return (
            _deduplicate_reports(valid_reports, self._max_disorder)
            .withColumn("timing", timing)
            .writeStream.foreachBatch(self._add)
        )

    def _add(self, batch_df: DataFrame, batch_id: int) -> None:
        # Checkpoint the batch so that each reuse doesn't trigger another pass through the state store.
        reports = checkpoint(batch_df)
        on_time_reading = expr("IF(timing = 'on_time', reading, NULL)")
        increments = reports.filter("timing != 'future'").select(
            country_code().alias("country_code"),
            expr("obs_date - weekday(obs_date) AS week_start"),
            "element_code",
            expr("bigint(timing = 'on_time') AS n_on_time"),
            expr("bigint(timing = 'late') AS n_late"),
            *(on_time_reading.alias(name) for name in ("total", "lowest", "highest")),
        )
        weekly_groups = (
            self._weeks.read_keys(increments, before=batch_id)
            .union(increments)
            .groupBy(*self._KEY)
        )
        totals = weekly_groups.agg(
            *(F.sum(name).alias(name) for name in ("n_on_time", "n_late", "total")),
            F.min("lowest").alias("lowest"),
            F.max("highest").alias("highest"),
        )
        run_concurrently(
            self.spark,
            lambda: self._weeks.upsert(totals, batch_id),
            lambda: self.set_aside.upsert(
                reports.filter("timing != 'on_time'"), batch_id
            ),
        )


class DailyRange(StreamingJob):
    """Pairs the latest TMAX and TMIN per station and day, however far apart they arrive, and applies corrections."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        schema = "station_id string, obs_date date, tmax int, tmin int"
        self._pairs = self._table("pairs", schema, ["station_id", "obs_date"])

    def result(self) -> DataFrame:
        return self._pairs.read().selectExpr(
            "station_id",
            "obs_date",
            "tmax / 10D AS tmax",
            "tmin / 10D AS tmin",
            "(bigint(tmax) + tmin) / 20D AS mean_temperature",
            "(bigint(tmax) - tmin) / 10D AS daily_range",
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        temperatures = stream_df.dropna(subset=["station_id", "obs_date"]).filter(
            col("element_code").isin(*TEMPERATURES)
        )
        daily_readings = temperatures.groupBy("station_id", "obs_date").agg(
            *(
                latest_reading(f"element_code = '{element}'").alias(element.lower())
                for element in TEMPERATURES
            )
        )
        return daily_readings.writeStream.outputMode("update").foreachBatch(
            self._revise
        )

    def _revise(self, daily_readings: DataFrame, batch_id: int) -> None:
        self._pairs.upsert(
            daily_readings, batch_id, removed=expr("tmax IS NULL OR tmin IS NULL")
        )


class ReportingSessions(StreamingJob):
    """Sessionizes each station's reports. A gap of more than `max_silence_hours` ends a session.

    Reports are pre-aggregated to one interval per station and time bucket of that length, since a bucket can't
    contain a session boundary. A high-volume station's sessions are then built from a few intervals, not every report.
    Sessions are partitioned by end month, so a batch never reads those that ended long before it.
    """

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        max_silence_hours: int = 48,
        max_disorder: str | None = None,
    ):
        super().__init__(spark, location)
        self._max_disorder = max_disorder
        self._max_silence_micros = max_silence_hours * 3600 * 10**6
        schema = "station_id string, first_received timestamp, last_received timestamp, n_reports bigint"
        end_date_sql = "date_from_unix_date(int(unix_seconds(last_received) DIV 86400))"
        self._sessions = self._table(
            "sessions",
            schema,
            ["station_id", "last_received"],
            _month_partition_sql(end_date_sql),
        )

    def result(self) -> DataFrame:
        return self._sessions.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        reports = stream_df.filter("station_id IS NOT NULL").select(
            "report_id", "station_id", "received_at"
        )
        return _deduplicate_reports(
            reports, self._max_disorder
        ).writeStream.foreachBatch(self._extend)

    def _extend(self, reports: DataFrame, batch_id: int) -> None:
        interval_aggs = (
            F.min("first_received").alias("first_received"),
            F.max("last_received").alias("last_received"),
            F.sum("n_reports").alias("n_reports"),
        )
        start = unix_micros("first_received")
        end = unix_micros("last_received")
        station_window = Window.partitionBy("station_id").orderBy(
            "first_received", "last_received"
        )
        gap_micros = start - F.max(end).over(
            station_window.rowsBetween(Window.unboundedPreceding, -1)
        )
        point_intervals = reports.selectExpr(
            "station_id",
            "received_at AS first_received",
            "received_at AS last_received",
            "1L AS n_reports",
        )
        time_bucket = floor(start / self._max_silence_micros).alias("stretch")
        intervals = checkpoint(
            point_intervals.groupBy("station_id", time_bucket)
            .agg(*interval_aggs)
            .drop("stretch")
        )
        merge_bounds = intervals.select(
            col("station_id").alias("reporting_id"),
            (start - self._max_silence_micros).alias("earliest"),
            (end + self._max_silence_micros).alias("latest"),
        )
        candidates = self._sessions.read_onward(
            merge_bounds.selectExpr("timestamp_micros(earliest) AS last_received"),
            batch_id,
        )
        overlaps = (
            expr("station_id = reporting_id")
            & (end >= col("earliest"))
            & (start <= col("latest"))
        )
        affected_sessions = checkpoint(
            candidates.join(merge_bounds, overlaps, "left_semi")
        )
        merged_sessions = (
            affected_sessions.union(intervals)
            .withColumn("opens", gap_micros > self._max_silence_micros)
            .withColumn("session", count_if("opens").over(station_window))
            .groupBy("station_id", "session")
            .agg(*interval_aggs)
        )
        self._sessions.exchange(affected_sessions, merged_sessions, batch_id)


class HeatWaves(StreamingJob):
    """Detects runs of consecutive hot days from the latest TMAX reports.

    All runs are stored, partitioned by end month. A batch recomputes only runs that contain or adjoin its dates.
    """

    def __init__(
        self, spark: SparkSession, location: str, baseline: DataFrame, min_days: int = 3
    ):
        super().__init__(spark, location)
        self._baseline = baseline
        self._min_days = min_days
        day_schema = "station_id string, date date, temperature double"
        run_schema = "station_id string, start_date date, end_date date, n_days int, peak_temperature double"
        self._hot_days = self._table(
            "hot_days", day_schema, ["station_id", "date"], _month_partition_sql("date")
        )
        self._runs = self._table(
            "runs",
            run_schema,
            ["station_id", "end_date"],
            _month_partition_sql("end_date"),
        )

    def result(self) -> DataFrame:
        return self._runs.read().filter(col("n_days") >= self._min_days)

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        latest_tmax = get_latest_reports(stream_df.filter("element_code = 'TMAX'"))
        return latest_tmax.writeStream.outputMode("update").foreachBatch(self._revise)

    def _revise(self, updated_reports: DataFrame, batch_id: int) -> None:
        scored_days = score_reports(updated_reports, self._baseline).withColumnRenamed(
            "obs_date", "date"
        )
        self._hot_days.upsert(scored_days, batch_id, removed=col("level") <= 0)

        updated_days = self._hot_days.written_in(batch_id).selectExpr(
            "station_id AS reporting_id", "date"
        )
        candidates = self._runs.read_onward(
            updated_days.selectExpr("date - 1 AS end_date"), before=batch_id
        )
        overlaps = expr(
            "station_id = reporting_id AND date >= start_date - 1 AND date <= end_date + 1"
        )
        affected_runs = checkpoint(candidates.join(updated_days, overlaps, "left_semi"))
        affected_days = affected_runs.selectExpr(
            "station_id", "explode(sequence(start_date, end_date)) AS date"
        ).union(updated_days)
        hot_days = self._hot_days.read_keys(
            affected_days, before=batch_id + 1
        ).withColumn("run", consecutive_run_id("station_id"))
        recomputed_runs = hot_days.groupBy("station_id", "run").agg(
            F.min("date").alias("start_date"),
            F.max("date").alias("end_date"),
            expr("int(count(*)) AS n_days"),
            F.max("temperature").alias("peak_temperature"),
        )
        self._runs.exchange(affected_runs, recomputed_runs, batch_id)
