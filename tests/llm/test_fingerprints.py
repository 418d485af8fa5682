import numpy as np
import pytest
from pyspark.sql import functions as F

from climaloom.llm.fingerprints import Fingerprinter, to_hex
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    make_documents_df,
    make_df,
    make_random_text,
    uses_python_udf,
    shingles_of,
    with_conflicting_columns,
)


def estimate_similarities(spark, hasher, pairs):
    pairs_df = make_df(
        spark,
        ((doc_id, *pair) for doc_id, pair in enumerate(pairs)),
        "doc_id long, one string, other string",
    )
    similarity = hasher.similarity(
        hasher.fingerprint("one"), hasher.fingerprint("other")
    )
    return np.array(column(pairs_df.withColumn("similarity", similarity), "similarity"))


@pytest.mark.parametrize(("n_words", "bits"), [(8, 4), (40, 1), (40, 16), (1500, 4)])
def test_estimates_are_unbiased_with_few_or_many_empty_bins(spark, n_words, bits):
    word_lists = [make_random_text(seed, n_words).split() for seed in range(150)]
    offset = (n_words - 4) // 4
    pairs = [
        (" ".join(words[offset:]), " ".join(words[:-offset])) for words in word_lists
    ]
    left, right = (set(shingles_of(text)) for text in pairs[0])
    estimates = estimate_similarities(spark, Fingerprinter(bits=bits), pairs)
    assert estimates.mean() == pytest.approx(
        len(left & right) / len(left | right), abs=0.015
    )
    assert estimates.std() < (0.065 if bits == 1 else 0.045)


def test_unrelated_single_shingle_texts_have_low_similarity(spark):
    estimates = estimate_similarities(
        spark,
        Fingerprinter(),
        [
            (make_random_text(seed, 3), make_random_text(-seed, 4))
            for seed in range(1, 200)
        ],
    )
    assert estimates.min() == 0 and estimates.max() < 0.08


def test_long_texts_are_not_truncated(spark):
    prefix = make_random_text(1, 30_000)
    (estimate,) = estimate_similarities(
        spark,
        Fingerprinter(),
        [
            (
                f"{prefix} {make_random_text(2, 15_000)}",
                f"{prefix} {make_random_text(3, 15_000)}",
            )
        ],
    )
    assert estimate == pytest.approx(0.5, abs=0.1)


def test_every_text_has_a_fingerprint_and_equal_texts_share_it(spark):
    hasher = Fingerprinter()
    docs = hasher.with_fingerprints(
        with_conflicting_columns(
            make_documents_df(spark, [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "A."]),
            "fingerprint",
        )
    )
    assert not uses_python_udf(docs)
    *digests, last_digest = column(
        docs.withColumn("digits", to_hex("fingerprint")), "digits"
    )
    assert (
        digests[: len(EDGE_CASE_TEXTS)] == digests[len(EDGE_CASE_TEXTS) :]
        and last_digest == digests[EDGE_CASE_TEXTS.index("a")]
    )
    assert (
        digests[0] == digests[1]
        and len(set(digests)) == len(EDGE_CASE_TEXTS) - 1
        and set(map(len, digests)) == {256}
    )
    assert (
        docs.agg(F.min(hasher.similarity("fingerprint", "fingerprint"))).first()[0] == 1
    )
    assert hasher.with_fingerprints(make_documents_df(spark, [])).collect() == []


def test_rejects_settings_incompatible_with_bit_packing():
    for settings in ({"n_bins": 100}, {"bits": 3}, {"n_bins": 8}):
        with pytest.raises(ValueError, match="powers of two"):
            Fingerprinter(**settings)
