"""Five-stage pipeline that converts raw documents to token ids for training.

Each stage takes a session, the previous stage's output and the data folder. All but the last preserve their input
columns, regardless of column names. Empty input produces empty output.

When run as a script, `corpus_pipeline.py DATA OUTPUT` persists each stage's output and can resume after a crash.
"""

from __future__ import annotations

import argparse
import logging
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, struct

from climaloom.llm.boilerplate import remove_boilerplate
from climaloom.llm.decontamination import drop_contaminated
from climaloom.llm.language import LanguageModel
from climaloom.llm.near_duplicates import drop_near_duplicates
from climaloom.llm.piece_model import PieceModel
from climaloom.llm.pieces import encode
from climaloom.llm.queries import get_tokenizer_path
from climaloom.llm.stages import write_stages
from climaloom.llm.tables import read_table
from climaloom.plans.lineage import write_scratch_table
from climaloom.session import build_session


def keep_known_languages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Fit a language identifier on rows with a `lang` label and drop texts that clearly match no known language.

    Null texts and texts without letters are dropped. Unlabelled rows are classified by their text like any other.
    If no row is labelled, there are no known languages and all rows are dropped.
    """
    return LanguageModel.fit(docs).keep_identified(docs)


def strip_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Remove boilerplate lines shared by many sources and recompute `n_chars`.

    Documents containing only boilerplate are dropped. All others are kept, including those already null or empty.
    """
    other_columns = struct("*").dropFields("text").alias("rest")
    cleaned = remove_boilerplate(docs.select("doc_id", "text", "source", other_columns))
    filtered = cleaned.filter((col("n_removed") == 0) | col("text").rlike(r"\S"))
    return (
        filtered.select("rest.*", "text")
        .withColumn("n_chars", length("text"))
        .to(docs.schema.toNullable())
    )


def keep_one_of_each_class(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop exact duplicates, near duplicates and repeated rows, keeping the lowest id. Null texts count as empty."""
    return drop_near_duplicates(docs)


def drop_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents contaminated by an item from the benchmark in `sf_dir`. Null and empty texts are kept."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def tokenise(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each row's `doc_id`, `token_ids`, `n_tokens` and a decoding round-trip flag. Null texts have no ids."""
    return encode(
        docs.select("doc_id", "text"), PieceModel.load(get_tokenizer_path())
    ).drop("text")


STAGES = [
    ("language_id", keep_known_languages),
    ("line_dedup", strip_shared_lines),
    ("near_dedup", keep_one_of_each_class),
    ("decontamination", drop_benchmark_leaks),
    ("sentencepiece", tokenise),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in `sf_dir`, materializing intermediate results in the shared folder."""
    docs = read_table(spark, sf_dir, "documents")
    *filter_stages, (_, final_stage) = STAGES
    for _, stage in filter_stages:
        docs = write_scratch_table(stage(spark, docs, sf_dir))
    return final_stage(spark, docs, sf_dir)


def main(argv: Sequence[str] | None = None) -> None:
    """Run any unfinished stages and log each stage's output path and row count."""
    parser = argparse.ArgumentParser(
        description="From raw documents to token ids for training."
    )
    parser.add_argument(
        "data", help="folder with documents.parquet and benchmark.parquet"
    )
    parser.add_argument(
        "output", help="folder for the stages' tables; name it again to resume a run"
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    args = parser.parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("climaloom").setLevel(logging.INFO)
    write_stages(build_session(args.master), STAGES, args.data, args.output)


if __name__ == "__main__":
    main()
