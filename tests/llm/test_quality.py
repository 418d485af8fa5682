import itertools
import math
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql.functions import xxhash64

from climaloom.llm.quality import ImportanceModel, sample_labelled_docs, resample
from climaloom.llm.queries import quality_selection
from climaloom.llm.tables import read_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    get_data_folder,
    make_documents_df,
    make_df,
    read_input_rows,
    with_conflicting_columns,
)


def ngrams(texts):
    tokenized_texts = (re.findall(r"\w+|\S", text or "") for text in texts)
    return Counter(
        ngram
        for words in tokenized_texts
        for ngram in [*words, *itertools.pairwise(words)]
    )


def test_weight_equals_ngram_likelihood_ratio(spark):
    target = ["good plain text", "Plain text, good text."]
    raw = [*target, "buy buy buy now", "good buy", None]
    model = ImportanceModel.fit(
        make_documents_df(spark, target), make_documents_df(spark, raw), smoothing=0.5
    )

    target_counts = ngrams(target)
    raw_counts = ngrams(raw)
    scale = target_counts.total() / raw_counts.total()
    ratios = {
        ngram: (target_counts[ngram] + 0.5) / (n * scale + 0.5)
        for ngram, n in raw_counts.items()
    }
    expected = [
        sum(n * math.log(ratios[ngram]) for ngram, n in ngrams([text]).items())
        for text in raw
    ]
    assert column(
        model.weigh(make_documents_df(spark, raw)), "log_weight"
    ) == pytest.approx(expected)


def test_documents_are_sampled_in_proportion_to_their_weights(spark):
    weighted_df = spark.range(40_000).selectExpr(
        "id AS doc_id", "ln(if(id < 20000, 1, 3)) AS log_weight", "0D AS quality"
    )
    resampled_pdf = resample(weighted_df, k=2000).toPandas()
    selected_ids = set(resampled_pdf.doc_id[resampled_pdf.selected])
    assert (
        sorted(resampled_pdf.draw) == list(range(1, 40_001))
        and len(selected_ids) == 2000
    )
    assert np.mean([doc_id >= 20_000 for doc_id in selected_ids]) == pytest.approx(
        0.745, abs=0.03
    )
    assert (
        set(
            column(
                resample(weighted_df.repartition(5), k=2000).where("selected"), "doc_id"
            )
        )
        == selected_ids
    )
    assert (
        len(
            set(
                column(
                    resample(weighted_df, k=2000, seed=1).where("selected"), "doc_id"
                )
            )
            & selected_ids
        )
        < 300
    )


def test_edge_case_rows_have_equal_weights_when_target_is_empty(spark):
    docs = with_conflicting_columns(
        make_df(
            spark, [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (6, "a"), (6, "a")]
        ),
        "quality",
        "draw",
    )
    weighted_df = ImportanceModel.fit(docs.limit(0), docs).weigh(docs)
    resampled_pdf = resample(weighted_df, k=5).toPandas()
    assert (
        len(resampled_pdf) == len(EDGE_CASE_TEXTS) + 3
        and resampled_pdf.selected.sum() == 5
    )
    assert np.allclose(resampled_pdf[["log_weight", "quality"]], 0)
    assert all(column(resample(weighted_df, k=1000), "selected"))


def test_target_sample_is_bounded(spark):
    docs = make_documents_df(spark, ["text"] * 50)
    assert sample_labelled_docs(docs, docs.union(docs), max_docs=7).count() == 7


def test_held_out_auc_exceeds_threshold(spark):
    docs, labels = (
        read_table(spark, get_data_folder("sf0.1"), name)
        for name in ("documents", "labels")
    )
    held_out = xxhash64("doc_id") > 0
    model = ImportanceModel.fit(
        sample_labelled_docs(docs, labels.where(~held_out).where("quality = 1")), docs
    )
    scores_df = model.weigh(docs).selectExpr("doc_id", "quality AS score")
    held_out_pdf = scores_df.join(labels.where(held_out), "doc_id").toPandas()
    positive_scores, negative_scores = (
        held_out_pdf.score[held_out_pdf.quality == label].to_numpy() for label in (1, 0)
    )
    assert (positive_scores[:, None] > negative_scores).mean() > 0.85


def test_selection_keeps_high_quality_documents(spark):
    selected = column(quality_selection(spark, get_data_folder("sf0.1")), "selected")
    labels = read_input_rows("labels", "sf0.1")
    assert sum(selected) == round(
        len(selected) * np.mean([label["quality"] for label in labels])
    )
    assert (
        np.mean(
            [
                selected[label["doc_id"]]
                for label in labels
                if label["quality"] and not label["toxic"]
            ]
        )
        > 0.95
    )
    assert (
        np.mean([selected[label["doc_id"]] for label in labels if not label["quality"]])
        < 0.4
    )
