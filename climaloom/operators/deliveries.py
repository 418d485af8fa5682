"""Audit and reconcile delivered archives, stored files and loaded lines."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    count,
    count_if,
    expr,
    length,
    lit,
    octet_length,
    struct,
    substr,
    when,
)

from climaloom.functions.layout import FILE_SUFFIX

STATION_FILE_PREFIX = "daily/"

# Sort key for copies of the same station file; the copy that sorts last is the latest.
COPY_ORDER = ("uploaded_at", "archive_id", "member_no")


def find_corrupt_archives(catalog: DataFrame) -> DataFrame:
    """Return the `archive_id` and `problem` of each archive that could not be fully read."""
    return catalog.filter("problem IS NOT NULL").select("archive_id", "problem")


def get_delivered_files(catalog: DataFrame) -> DataFrame:
    """Return all copies of station files, excluding those in corrupt archives."""
    files = catalog.filter("member_no IS NOT NULL").join(
        find_corrupt_archives(catalog), "archive_id", "left_anti"
    )
    return files.select("file_name", *COPY_ORDER, "size_bytes", "n_lines")


def get_latest_copies(files: DataFrame) -> DataFrame:
    """Deduplicate by `file_name`, keeping the most recently uploaded copy."""
    other_cols = [
        column for column in files.columns if column not in ("file_name", *COPY_ORDER)
    ]
    latest = files.groupBy("file_name").agg(
        F.max(struct(*COPY_ORDER, *other_cols)).alias("copy")
    )
    return latest.select("file_name", "copy.*")


def compute_archive_totals(catalog: DataFrame) -> DataFrame:
    """Count files, skipped members, lines and bytes per archive. Corrupt ones are flagged `broken`, with null totals."""
    is_corrupt = count("problem") > 0
    sums = {
        name: coalesce(F.sum(name), lit(0))
        for name in ("n_skipped", "n_lines", "size_bytes")
    }
    metrics = {"n_files": count("member_no"), **sums}
    totals = catalog.groupBy("archive_id").agg(
        is_corrupt.alias("broken"),
        *(when(~is_corrupt, metric).alias(name) for name, metric in metrics.items()),
    )
    return totals.withColumnRenamed("size_bytes", "n_bytes")


def filter_station_files(
    objects: DataFrame, prefix: str = STATION_FILE_PREFIX
) -> DataFrame:
    """Return `file_name` and `size_bytes` for the station files directly under `prefix` in an object store listing."""
    file_name = col("file_name")
    return (
        objects.filter(col("object_key").startswith(prefix))
        .select(
            substr("object_key", lit(len(prefix) + 1)).alias("file_name"), "size_bytes"
        )
        .filter(file_name.endswith(FILE_SUFFIX) & ~file_name.contains("/"))
    )


def build_extraction_plan(copies: DataFrame, stored_files: DataFrame) -> DataFrame:
    """Add `stored_bytes` and each file's `action`: 'write' if absent, 'rewrite' on a size mismatch, else 'skip'."""
    action_sql = "CASE WHEN stored_bytes IS NULL THEN 'write' WHEN stored_bytes = size_bytes THEN 'skip' ELSE 'rewrite' END"
    stored_sizes = stored_files.selectExpr("file_name", "size_bytes AS stored_bytes")
    # Force a sort-merge join: Spark estimates a listing's size from its single source row, and would broadcast it
    # regardless of its actual size.
    return copies.join(stored_sizes.hint("merge"), "file_name", "left").withColumn(
        "action", expr(action_sql)
    )


def summarize_prefixes(objects: DataFrame) -> DataFrame:
    """Count objects, station files and bytes under each top-level prefix of an object store listing."""
    parsed_objects = objects.selectExpr(
        "*",
        "left(object_key, instr(object_key, '/')) AS prefix",
        "substr(object_key, instr(object_key, '/') + 1) AS name",
    )
    is_station_file = col("name").endswith(FILE_SUFFIX) & ~col("name").contains("/")
    return parsed_objects.groupBy("prefix").agg(
        count("*").alias("n_objects"),
        count_if(is_station_file).alias("n_station_files"),
        count_if(is_station_file & (col("size_bytes") == 0)).alias("n_empty_files"),
        F.sum("size_bytes").alias("total_bytes"),
        F.max("modified_at").alias("last_modified"),
    )


def compute_line_totals_by_file(lines: DataFrame) -> DataFrame:
    """Compute the line count, character count and maximum line length per file."""
    return lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        F.sum(length("line_text")).alias("n_chars"),
        F.max(length("line_text")).alias("longest_line"),
    )


def reconcile_load(
    lines: DataFrame, objects: DataFrame, prefix: str = STATION_FILE_PREFIX
) -> DataFrame:
    """Compare each file's stored size with the bytes of its loaded lines, assuming one newline byte per line."""
    loaded_files = lines.groupBy("file_name").agg(
        count("*").alias("n_lines"),
        F.sum(octet_length("line_text") + 1).alias("loaded_bytes"),
    )
    stored_files = filter_station_files(objects, prefix).withColumnRenamed(
        "size_bytes", "stored_bytes"
    )
    status = (
        when(col("stored_bytes").isNull(), "not_listed")
        .when(col("stored_bytes") == col("loaded_bytes"), "ok")
        .when(col("n_lines") == 0, "not_loaded")
        .otherwise("size_differs")
    )
    return (
        stored_files.join(loaded_files, "file_name", "full")
        .fillna(0, ["n_lines", "loaded_bytes"])
        .withColumn("status", status)
    )
