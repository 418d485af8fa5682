"""Batch job that analyses archives, loads the results into a document database and verifies the load."""

from __future__ import annotations

import logging
from collections.abc import Mapping
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    count_distinct,
    inline,
    lit,
    struct,
)
from pyspark.sql.types import NumericType, StructField

from climaloom.jobs.analyse import RESULT_TABLES, analyse_lines
from climaloom.jobs.extract import extract_archives
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import read_listed_files

log = logging.getLogger(__name__)


class IncompleteLoadError(RuntimeError):
    """Raised when a collection's document count doesn't match the number of rows written."""


def load_database(
    spark: SparkSession,
    archive_folder: str,
    station_folder: str,
    sink_location: str,
    data_format: str = "json",
    options: Mapping[str, str] | None = None,
) -> DataFrame:
    """Extract and analyse the archives, overwrite the four result collections, then read them back and profile them.

    All results are staged in a scratch store first, so a failed analysis leaves the sink unchanged.
    """
    extracted = extract_archives(spark, archive_folder, station_folder)
    staging = ResultStore.scratch(spark)
    sink = ResultStore(spark, sink_location, data_format, options)
    expected_counts = analyse_lines(
        read_listed_files(extracted.written, station_folder), staging
    )
    sink.overwrite_all({name: staging.read(name) for name in RESULT_TABLES})
    for name, n_documents in sink.row_counts(RESULT_TABLES).items():
        if n_documents != expected_counts[name]:
            raise IncompleteLoadError(
                f"{name} holds {n_documents} documents instead of {expected_counts[name]}"
            )
        log.info("Loaded %d documents into %s", n_documents, name)
    return reduce(
        DataFrame.union,
        (profile_fields(name, sink.read(name)) for name in RESULT_TABLES),
    )


def profile_fields(collection: str, documents: DataFrame) -> DataFrame:
    """Return each field's non-null count, plus its sum of absolute values if numeric or its distinct count if not."""

    def profile_field(field: StructField) -> Column:
        column = col(field.name)
        is_numeric = isinstance(field.dataType, NumericType)
        n_distinct = lit(None) if is_numeric else count_distinct(column)
        abs_total = coalesce(F.sum(F.abs(column)), lit(0)) if is_numeric else lit(None)
        return struct(
            lit(collection).alias("collection"),
            lit(field.name).alias("field"),
            count("*").alias("n_documents"),
            count(column).alias("n_filled"),
            n_distinct.cast("bigint").alias("n_distinct"),
            abs_total.cast("double").alias("abs_total"),
        )

    return documents.agg(
        array(*map(profile_field, documents.schema)).alias("fields")
    ).select(inline("fields"))
