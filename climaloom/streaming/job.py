"""Base class for streaming jobs."""

from __future__ import annotations

from abc import ABC, abstractmethod
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from climaloom.sources.filesystem import Location
from climaloom.sources.keyed_table import KeyedTable


class StreamingJob(ABC):
    """A streaming query that stores its tables and checkpoint under one location.

    A job restarted on the same location resumes from its checkpoint. Each batch reads the preceding table snapshots
    and writes with its batch id as the version, so reprocessing a batch is idempotent.
    """

    def __init__(self, spark: SparkSession, location: str):
        self.spark = spark
        self.location = location
        self._checkpoint = Location(spark, location) / "checkpoint"
        self._tables: list[KeyedTable] = []

    @abstractmethod
    def result(self) -> DataFrame:
        """Return the current contents of the job's main table."""

    @abstractmethod
    def _writer(self, stream_df: DataFrame) -> DataStreamWriter:
        """Apply the job's transformations and configure its sink."""

    def start(
        self, stream_df: DataFrame, interval: str | None = None
    ) -> StreamingQuery:
        """Trigger a batch every `interval`, such as '1 minute'. If omitted, process all available input and stop."""
        if not self._checkpoint.exists() and any(
            table.next_version() > 0 for table in self._tables
        ):
            raise ValueError(
                f"{self.location} holds tables, but no checkpoint that says which input is in them"
            )
        trigger = {"processingTime": interval} if interval else {"availableNow": True}
        return (
            self._writer(stream_df)
            .option("checkpointLocation", str(self._checkpoint))
            .trigger(**trigger)
            .start()
        )

    def catch_up(self, stream_df: DataFrame) -> DataFrame:
        """Process all available input and return the result."""
        self.start(stream_df).awaitTermination()
        return self.result()

    def _table(
        self, name: str, schema: str, key: Sequence[str], partition: str | None = None
    ) -> KeyedTable:
        self._tables.append(
            KeyedTable(self.spark, f"{self.location}/{name}", schema, key, partition)
        )
        return self._tables[-1]
