"""Deterministic sampling.

Rows are selected by a hash of their content. `DataFrame.sample` depends on input partitioning and row order, so
repeated scans or task retries can return different rows.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, lit, shiftrightunsigned, xxhash64

from climaloom.functions.layout import country_code
from climaloom.plans.lineage import checkpoint
from climaloom.plans.ordering import with_row_number

SAMPLE_PERCENT = 13
SAMPLE_FRACTION = SAMPLE_PERCENT / 100
SEED = 42


def uniform_hash(seed: int, *columns: str) -> Column:
    """Hash the seed and columns to a deterministic, uniformly distributed value in [0, 1)."""
    return shiftrightunsigned(xxhash64(lit(seed), *columns), 11) / float(2**53)


def sample_lines(
    lines: DataFrame, fraction: float = SAMPLE_FRACTION, seed: int = SEED
) -> DataFrame:
    """Sample each line with probability `fraction`. Lines with identical text are kept or dropped together."""
    if not 0 <= fraction <= 1:
        raise ValueError(
            f"The sample fraction must lie between 0 and 1, not {fraction}"
        )
    return lines.filter(uniform_hash(seed, "line_text") < fraction)


def sample_files(
    lines: DataFrame, percent: int = SAMPLE_PERCENT, seed: int = SEED
) -> DataFrame:
    """Sample `percent` of the files, stratified by country and rounded up. `weight` is the inverse sampling rate."""
    files = lines.groupBy("file_name").agg(count("*").alias("n_lines"))
    file_hash = uniform_hash(seed, "file_name")
    country = country_code("file_name")
    hashed_files = checkpoint(
        files.withColumns({"country_code": country, "lot": file_hash})
    )
    sample_sizes = hashed_files.groupBy("country_code").agg(
        count("*").alias("n_files"),
        expr(f"({percent:d} * count(*) + 99) DIV 100 AS quota"),
    )
    return (
        with_row_number(hashed_files, ["country_code"], ["lot", "file_name"], "draw")
        .join(sample_sizes, "country_code")
        .filter("draw <= quota")
        .selectExpr("file_name", "country_code", "n_lines", "n_files / quota AS weight")
    )
