"""Streaming ingestion of station archives."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, struct
from pyspark.sql.streaming import DataStreamWriter

from climaloom.functions.layout import ELEMENTS
from climaloom.operators.deliveries import (
    COPY_ORDER,
    find_corrupt_archives,
    get_delivered_files,
    get_latest_copies,
)
from climaloom.operators.lines import filter_elements, parse_lines, slots
from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import write_scratch_table
from climaloom.sources.archives import (
    build_catalog,
    extract_member_lines,
    unpack_archives,
)
from climaloom.streaming.job import StreamingJob

_FILES_SCHEMA = "file_name string, uploaded_at timestamp, archive_id bigint, member_no int, n_lines bigint"


class ArchiveIngest(StreamingJob):
    """Maintains `lines`, the latest copy of each station file, from a stream of archives arriving in any order.

    `files` tracks which copy is stored, so a late-arriving older archive never overwrites newer data. `quarantine`
    lists the corrupt archives.
    """

    def __init__(self, spark: SparkSession, location: str):
        super().__init__(spark, location)
        self.files = self._table("files", _FILES_SCHEMA, ["file_name"])
        self.lines = self._table(
            "lines", "file_name string, line_no bigint, line_text string", ["file_name"]
        )
        self.quarantine = self._table(
            "quarantine", "archive_id bigint, problem string", ["archive_id"]
        )

    def result(self) -> DataFrame:
        """Return each file with its `archive_id`, `n_lines` and the `n_observations` in its stored lines."""
        observations = slots(filter_elements(parse_lines(self.lines.read()), *ELEMENTS))
        file_stats = self.files.read().join(
            observations.groupBy("file_name").count(), "file_name", "left"
        )
        return file_stats.selectExpr(
            "file_name", "archive_id", "n_lines", "coalesce(count, 0) AS n_observations"
        )

    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        return stream_df.writeStream.foreachBatch(self._unpack)

    def _unpack(self, archives: DataFrame, batch_id: int) -> None:
        unpacked = write_scratch_table(unpack_archives(archives))
        catalog = build_catalog(unpacked)
        stored = self.files.read(before=batch_id).select(
            "file_name", struct(*COPY_ORDER).alias("stored_copy")
        )
        is_newer = col("stored_copy").isNull() | (
            struct(*COPY_ORDER) > col("stored_copy")
        )
        updates = write_scratch_table(
            get_latest_copies(get_delivered_files(catalog))
            .join(stored, "file_name", "left")
            .filter(is_newer)
        )
        # A tombstone (null `line_no`) clears each file's existing lines; for an empty copy it is the only row.
        lines = extract_member_lines(unpacked, updates).unionByName(
            updates.select("file_name"), allowMissingColumns=True
        )
        run_concurrently(
            self.spark,
            lambda: self.lines.upsert(lines, batch_id, removed=col("line_no").isNull()),
            lambda: self.files.upsert(updates, batch_id),
            lambda: self.quarantine.upsert(find_corrupt_archives(catalog), batch_id),
        )
