"""Input table schemas and readers. Each table is a file or folder named `<table>.parquet` in a shared data folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from climaloom.operators.lines import parse_lines

SCHEMAS = {
    "station_lines": "line_id bigint, file_name string, line_text string",
    "station_archives": "archive_id bigint, archive_path string, uploaded_at timestamp, archive_bytes binary",
    "stored_objects": "object_key string, size_bytes bigint, modified_at timestamp",
    "line_updates": (
        "update_id bigint, change_type string, line_text string, issued_at timestamp, received_at timestamp"
    ),
    "daily_reports": (
        "report_id bigint, station_id string, obs_date date, element_code string, reading int, received_at timestamp"
    ),
    "stations": "station_id string, latitude double, longitude double, elevation double, station_name string",
    "countries": "country_code string, country_name string, continent string",
    "element_codes": (
        "element_code string, meaning string, unit_name string, divisor int, lowest_reading int, highest_reading int"
    ),
}


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read an input table with its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{data_dir}/{name}.parquet")


def read_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read `station_lines` and parse it into the schema that the operators expect."""
    return parse_lines(read_table(spark, data_dir, "station_lines"))
