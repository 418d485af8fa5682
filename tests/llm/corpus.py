"""Small test corpora and reference implementations of shared operator logic. All text here is synthetic."""

from __future__ import annotations

import os
import random
import re
from collections import Counter
from collections.abc import Iterable
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

EDGE_CASE_TEXTS = [
    None,
    "",
    " ",
    "\n\n",
    "?!",
    "1234",
    "a",
    "  two  spaces \t and a tab ",
    "Ünïcödé ÉTÉ straße",
    "日本語のテキスト",
    "emoji 🦜🦜 and a \x00 byte",
    "<s> </s> <unk> <0x41>",
    "x" * 20_000,
    "the same " * 15_000,
]


def make_random_text(
    seed: int, n_words: int, alphabet: str = "abcdefghijklmnopqrstuvwxyz"
) -> str:
    """Generate random words, deterministically for a given seed."""
    rng = random.Random(seed)
    return " ".join(
        "".join(rng.choices(alphabet, k=rng.randint(3, 8))) for _ in range(n_words)
    )


def replace_random_words(text: str, seed: int, n_edits: int) -> str:
    """Replace `n_edits` randomly chosen words in the text."""
    rng, words = random.Random(seed), text.split()
    for index in rng.sample(range(len(words)), n_edits):
        words[index] = f"edit{seed}at{index}"
    return " ".join(words)


def words_of(text: str | None) -> list[str]:
    return re.findall(r"[^\W_\u3040-\u9fff]+|[^\W_]", (text or "").lower())


def shingles_of(text: str | None, n: int = 5) -> Counter:
    words = words_of(text)
    return Counter(
        tuple(words[i : i + n]) or text or "" for i in range(max(len(words) - n + 1, 1))
    )


def weighted_jaccard(left: Counter, right: Counter) -> float:
    return (left & right).total() / (left | right).total()


def make_df(
    spark: SparkSession,
    rows: Iterable[tuple],
    schema: str = "doc_id bigint, text string",
) -> DataFrame:
    """Create a DataFrame with three partitions from the given rows."""
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))
    table = pa.Table.from_pylist(
        [dict(zip(arrow_schema.names, row, strict=True)) for row in rows], arrow_schema
    )
    return spark.createDataFrame(table).repartition(3)


def make_documents_df(spark: SparkSession, texts: Iterable[str | None]) -> DataFrame:
    return make_df(spark, enumerate(texts))


def with_conflicting_columns(df: DataFrame, *extra_names: str) -> DataFrame:
    """Add columns whose names collide with the operators' internal columns, plus one that needs quoting."""
    default_names = (
        "row",
        "row_key",
        "node",
        "group",
        "place",
        "places",
        "lines",
        "count",
        "key",
        "best",
        "a.b `c`",
    )
    return df.select(
        "*", *(lit("mine").alias(name) for name in (*default_names, *extra_names))
    )


def column(df: DataFrame, name: str, by: str = "doc_id") -> list:
    return df.toArrow().sort_by(by)[name].to_pylist()


def collect_row_multiset(df: DataFrame) -> Counter:
    return Counter(map(tuple, df.collect()))


def get_data_folder(scale_factor: str = "sf0.01") -> str:
    return str(Path(os.environ["TEST_DATA_DIR"]) / scale_factor)


def read_input_rows(table_name: str, scale_factor: str = "sf0.01") -> list[dict]:
    """Read an input table's rows, sorted by its first column."""
    table = pq.read_table(f"{get_data_folder(scale_factor)}/{table_name}.parquet")
    return table.sort_by(table.column_names[0]).to_pylist()


def get_executed_plan(df: DataFrame) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def uses_python_udf(df: DataFrame) -> bool:
    return bool(re.search("Python|Pandas|InArrow", get_executed_plan(df)))
