"""Smaller input splits for files that are compute-heavy relative to their size.

Spark splits files into tasks by byte size. A default 128 MB split of compressed lines holds about 75 million daily
values, so a single leftover task leaves the other cores idle for minutes. The split size can only be set per session.
"""

from __future__ import annotations

from contextlib import suppress

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

SMALL_SPLIT_BYTES = 16 * 2**20

_SPLIT_SETTING = "spark.sql.files.maxPartitionBytes"
_UNITS = "kmgtp"


def create_small_split_session(spark: SparkSession) -> SparkSession:
    """Create a session with the same configuration as `spark`, but with file splits capped at `SMALL_SPLIT_BYTES`."""
    session = spark.newSession()
    for key, value in spark.conf.getAll.items() - session.conf.getAll.items():
        # A session attached to an existing application also lists application-level configs, which sessions can't set.
        with suppress(AnalysisException):
            session.conf.set(key, value)
    session.conf.set(
        _SPLIT_SETTING,
        min(_parse_byte_size(spark.conf.get(_SPLIT_SETTING)), SMALL_SPLIT_BYTES),
    )
    return session


def rebind_to_session(spark: SparkSession, df: DataFrame) -> DataFrame:
    """Rebind a DataFrame from another session to `spark`. Its file scans keep the original session's split size."""
    # A union inherits the session of its left side, and Spark optimizes away the empty relation.
    return spark.createDataFrame([], df.schema).limit(0).union(df)


def _parse_byte_size(size: str) -> int:
    """Parse a Spark size string, such as 4096, 512k or 128MB, into bytes."""
    size = size.strip().lower().removesuffix("b")
    return int(size.rstrip(_UNITS)) * 1024 ** (_UNITS.find(size[-1]) + 1)
