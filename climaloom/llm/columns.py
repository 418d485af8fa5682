"""Column expressions shared by the text operators."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat_ws,
    inline,
    lit,
    make_valid_utf8,
    sha2,
    struct,
    substring,
    transform,
    unhex,
)


def sanitize_text(column: Column | str = "text") -> Column:
    """Replace null with an empty string and invalid UTF-8 bytes with U+FFFD."""
    return make_valid_utf8(coalesce(column, lit("")))


def let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate `value` once, no matter how many times `body` references it."""
    return transform(array(value), body)[0]


def digest(value: Column) -> Column:
    """Hash a string or numeric array into a 16-byte join key."""
    return unhex(substring(sha2(value.cast("string"), 256), 1, 32))


def row_key() -> Column:
    """Hash `doc_id` and `text` into a 16-byte key. Unlike `doc_id`, it is never null or shared by different texts."""
    return digest(
        concat_ws(":", coalesce(col("doc_id").cast("string"), lit("")), "text")
    )


def to_keyed_rows(docs: DataFrame) -> DataFrame:
    """Pack each row into a `row` struct alongside its `row_key` to avoid column name collisions in joins."""
    return docs.select(row_key().alias("row_key"), struct("*").alias("row"))


def with_struct_fields(df: DataFrame, struct_col: Column) -> DataFrame:
    """Evaluate a struct once per row and add its fields as columns, replacing any columns with the same names."""
    field_names = df.select(struct_col).schema[0].dataType.names
    other_columns = [
        "`" + name.replace("`", "``") + "`" for name in df.drop(*field_names).columns
    ]
    return df.select(*other_columns, inline(array(struct_col)))
