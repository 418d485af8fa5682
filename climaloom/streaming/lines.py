"""Streaming jobs that consume station lines or line updates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.functions.layout import LINE_KEY
from climaloom.jobs.refresh import LineTable
from climaloom.operators.baseline import (
    MONTH_KEY,
    SUMS_SCHEMA,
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
from climaloom.operators.lines import observations
from climaloom.operators.scoring import score_against_baseline
from climaloom.plans.splits import rebind_to_session, create_small_split_session
from climaloom.streaming.job import StreamingJob

_OBSERVATIONS_SCHEMA = (
    "station_id string, date date, year int, month int, day int, element string,"
    " temperature double, precipitation double"
)


class ObservationIngest(StreamingJob):
    """Appends observations from incoming lines to the fact table. The file sink's log ensures exactly-once writes."""

    def result(self) -> DataFrame:
        reader = create_small_split_session(self.spark).read.schema(
            _OBSERVATIONS_SCHEMA
        )
        return rebind_to_session(
            self.spark, reader.parquet(f"{self.location}/observations")
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        writer = observations(stream_df, from_text=True).writeStream.format("parquet")
        return writer.option("path", f"{self.location}/observations")


class RunningBaseline(StreamingJob):
    """Builds the calendar-day baseline incrementally during a backfill, using its integer sums as streaming state."""

    def __init__(
        self, spark: SparkSession, location: str, period: Period = BASELINE_PERIOD
    ):
        super().__init__(spark, location)
        self._period = period
        self._sums = self._table("baseline", SUMS_SCHEMA, MONTH_KEY)

    def result(self) -> DataFrame:
        return build_baseline_table(self._sums.read())

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        sums = compute_month_sums(
            filter_baseline_lines(stream_df, self._period), self._period
        )
        return sums.writeStream.outputMode("update").foreachBatch(self._sums.upsert)


class RunningDecadeCounts(StreamingJob):
    """Scores incoming lines against a stored, packed baseline and updates the counts by decade and anomaly class."""

    def __init__(self, spark: SparkSession, location: str, baseline: DataFrame):
        super().__init__(spark, location)
        self._baseline = baseline
        self._counts = self._table("anomalies_by_decade", CLASS_SCHEMA, CLASS_KEY)

    def result(self) -> DataFrame:
        return self._counts.read()

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Join inside foreachBatch so AQE can split a skewed station's partition. Stateful queries can't use AQE.
        return stream_df.writeStream.foreachBatch(self._add)

    def _add(self, lines: DataFrame, batch_id: int) -> None:
        batch_counts = compute_class_counts(
            compute_class_totals(score_against_baseline(lines, self._baseline))
        )
        self._counts.replace(
            merge_class_counts(self._counts.read(before=batch_id).union(batch_counts)),
            batch_id,
        )


class LineUpserts(StreamingJob):
    """Upserts a stream of `line_updates` into any stored lines, keeping the latest state of each line key."""

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.table = LineTable(spark, location)

    def result(self) -> DataFrame:
        return self.table.rows.read().selectExpr(
            *LINE_KEY,
            "update_id",
            "issued_at",
            "line_text IS NULL AS deleted",
            "line_text",
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        # Batch ids start at 0, so offset them by the table's next version as of the stream's first start.
        version_file = self._checkpoint / "first_version"
        if not version_file.exists():
            version_file.write_text(str(self.table.rows.next_version()))
        offset = int(version_file.read_text())
        return stream_df.writeStream.foreachBatch(
            lambda updates, batch_id: self.table.merge(updates, offset + batch_id)
        )
