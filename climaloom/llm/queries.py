"""Queries that apply the text operators to full tables. Each takes a SparkSession and a data directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, coalesce, col, crc32, lit

from climaloom.llm.boilerplate import remove_boilerplate
from climaloom.llm.decontamination import flag_contaminated
from climaloom.llm.language import LanguageModel
from climaloom.llm.near_duplicates import find_duplicate_classes
from climaloom.llm.piece_model import PieceModel
from climaloom.llm.pieces import encode
from climaloom.llm.quality import ImportanceModel, sample_labelled_docs, resample
from climaloom.llm.tables import read_table
from climaloom.llm.token_counts import Vocabulary, count_tokens

# DuckDB equivalent of `line_dedup`, using exact counts throughout.
LINE_DEDUP_SQL = """
WITH split AS (SELECT doc_id, source, string_split(text, chr(10)) AS lines FROM documents),
lines AS (
    SELECT *, trim(line, ' ' || chr(9) || chr(13)) AS content
    FROM (SELECT doc_id, source, unnest(lines) AS line, generate_subscripts(lines, 1) AS place FROM split)
),
boilerplate AS (SELECT content FROM lines WHERE content <> '' GROUP BY content HAVING count(DISTINCT source) >= 10),
cleaned AS (
    SELECT doc_id, coalesce(string_agg(line, chr(10) ORDER BY place) FILTER (b.content IS NULL), '') AS text,
        count(b.content) AS n_removed
    FROM lines LEFT JOIN boilerplate AS b ON lines.content = b.content GROUP BY doc_id
)
SELECT doc_id, cleaned.text, coalesce(n_removed, 0) AS n_removed FROM documents LEFT JOIN cleaned USING (doc_id)
"""


def get_tokenizer_path(tokenizer_dir: str | None = None) -> Path:
    """Return the path of the queries' SentencePiece model. The directory defaults to $TOKENIZER_DIR."""
    return Path(tokenizer_dir or os.environ["TOKENIZER_DIR"]) / "piece_bpe_32k.model"


def sentencepiece_ids(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode each document as SentencePiece ids and report whether they decode to the original text."""
    encoded = encode(
        read_table(spark, data_dir, "documents"),
        PieceModel.load(get_tokenizer_path(tokenizer_dir)),
    )
    return encoded.select("doc_id", "token_ids", "n_tokens", "round_trip")


def quality_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by similarity to those labelled good and not toxic, then sample the fraction labelled good."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    target = sample_labelled_docs(
        docs, labels.filter("quality = 1 AND toxic IS DISTINCT FROM 1")
    )
    (good_fraction,) = labels.agg(coalesce(avg("quality"), lit(1.0))).first()
    return resample(
        ImportanceModel.fit(target, docs).weigh(docs),
        k=round(good_fraction * docs.count()),
    )


def near_duplicate_classes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Assign each document to a class of exact and near duplicates."""
    return find_duplicate_classes(read_table(spark, data_dir, "documents"))


def line_dedup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Remove lines that appear in ten or more sources from every document."""
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text", "source")
    return remove_boilerplate(docs).drop("source")


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether each document leaks a benchmark item."""
    return flag_contaminated(
        read_table(spark, data_dir, "documents"),
        read_table(spark, data_dir, "benchmark"),
    )


def token_counts(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Count the tokens in each document using greedy WordPiece matching."""
    counts = count_tokens(
        read_table(spark, data_dir, "documents"),
        Vocabulary.load(get_tokenizer_path(tokenizer_dir)),
    )
    return counts.select("doc_id", "n_words", "n_tokens", "n_unknown")


def language_id(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict the language of all documents with a model trained on two thirds of them; the rest are `held_out`."""
    held_out = crc32(col("doc_id").cast("string").cast("binary")) % 3 == 1
    docs = read_table(spark, data_dir, "documents").withColumn("held_out", held_out)
    predictions = LanguageModel.fit(docs.filter("NOT held_out")).identify(docs)
    return predictions.select(
        "doc_id", "held_out", "lang_pred", "score", "bits_per_byte"
    )
