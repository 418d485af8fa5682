import math
import string
import zlib
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from climaloom.llm.language import LanguageModel
from climaloom.llm.queries import language_id
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_multiset,
    get_data_folder,
    make_documents_df,
    make_df,
    read_input_rows,
    make_random_text,
    with_conflicting_columns,
)

# Two synthetic languages with partially overlapping alphabets.
TRAINING_SAMPLES = [
    (make_random_text(seed, 80, "abcdeé"), "first") for seed in range(4)
] + [(make_random_text(9, 300, "defghü"), "second")]


def fit(spark, rows=TRAINING_SAMPLES, **settings):
    return LanguageModel.fit(
        make_df(spark, rows, "text string, lang string"), **settings
    )


def compute_reference_code_length(training_texts, text, order):
    """Compute the PPM code length in bits, byte by byte, using escape method C with exclusions."""
    context_counts = defaultdict(Counter)
    for padded in (bytes(order) + sample.encode() for sample in training_texts):
        for pos in range(order, len(padded)):
            for depth in range(order + 1):
                context_counts[padded[pos - depth : pos]][padded[pos]] += 1
    bits, padded = 0.0, bytes(order) + text.encode()
    for pos in range(order, len(padded)):
        excluded = set()
        for counts in filter(
            None,
            (
                context_counts.get(padded[pos - depth : pos])
                for depth in range(order, -1, -1)
            ),
        ):
            total = sum(n for byte, n in counts.items() if byte not in excluded) + len(
                counts
            )
            bits -= math.log2((counts[padded[pos]] or len(counts)) / total)
            if padded[pos] in counts:
                break
            excluded |= set(counts)
        else:
            bits += math.log2(256 - len(excluded))
    return bits


@pytest.mark.parametrize("order", [0, 2, 6])
def test_code_lengths_match_reference(spark, order):
    model = fit(
        spark,
        [*TRAINING_SAMPLES, (None, "first"), ("", "third"), ("zzz", None)],
        order=order,
    )
    texts = [
        "",
        "a",
        make_random_text(20, 30, "abcdefü"),
        "",
        TRAINING_SAMPLES[0][0],
        "語 \x00\x00 zz",
        "",
    ]
    expected = [
        [
            compute_reference_code_length(
                [sample for sample, lang in TRAINING_SAMPLES if lang == language],
                text,
                order,
            )
            for text in texts
        ]
        for language in ("first", "second")
    ]
    np.testing.assert_allclose(model.code_lengths(pa.array(texts)), expected)


@pytest.mark.parametrize("max_nodes", [6, 300, 10**6])
def test_probabilities_sum_to_one_with_and_without_pruning(spark, max_nodes):
    tree = fit(spark, max_nodes=max_nodes).trees["first"]
    for context in (
        b"abcd",
        b"\0\0\0\0",
        b"zzza",
        b"zzzz",
        TRAINING_SAMPLES[0][0].encode()[:4],
    ):
        assert np.exp2(
            -tree.bits(int.from_bytes(context) * 256 + np.arange(256))
        ).sum() == pytest.approx(1)


def get_tree_sizes(model):
    return {
        lang: sum(len(level.grams) for level in tree._levels)
        for lang, tree in model.trees.items()
    }


def test_unused_node_budget_of_rare_languages_is_redistributed(spark):
    rows = [*TRAINING_SAMPLES, *((letter, f"rare {letter}") for letter in "uvwxyz")]
    unpruned_model = fit(spark, rows)
    texts = pa.array([text for text, _ in rows])
    sizes = get_tree_sizes(unpruned_model)
    exact_budget_model = fit(spark, rows, max_nodes=sum(sizes.values()))
    assert get_tree_sizes(exact_budget_model) == sizes
    np.testing.assert_array_equal(
        exact_budget_model.code_lengths(texts), unpruned_model.code_lengths(texts)
    )
    assert get_tree_sizes(fit(spark, rows, max_nodes=6 * 5 + 2 * 400)) == sizes | {
        "first": 400,
        "second": 400,
    }


def test_pruning_is_disabled_by_default(spark):
    text = make_random_text(0, 270_000, string.ascii_letters + string.digits)
    padded = "\0" * 4 + text
    n_nodes = sum(
        len({padded[end - n : end] for end in range(5, len(padded) + 1)})
        for n in range(1, 6)
    )
    assert n_nodes > 2_000_000 and get_tree_sizes(fit(spark, [(text, "large")])) == {
        "large": n_nodes
    }


def test_handles_edge_case_texts(spark):
    predictions_df = fit(spark).identify(
        with_conflicting_columns(make_documents_df(spark, EDGE_CASE_TEXTS), "score")
    )
    for row in predictions_df.collect():
        if any(map(str.isalpha, row.text or "")):
            assert (
                row.lang_pred in ("first", "second")
                and 0.5 <= row.score <= 1
                and row.bits_per_byte > 0
            )
        else:
            assert (row.lang_pred, row.score, row.bits_per_byte) == ("und", 0, None)


def test_tied_languages_and_no_languages(spark):
    docs = make_documents_df(spark, ["abc"])
    assert fit(spark, [("abc", "y"), ("abc", "x")]).identify(docs).first()[2:4] == (
        "x",
        0.5,
    )
    assert fit(spark, [("abc", None)]).identify(docs).first()[2:] == ("und", 0, None)


def test_filter_keeps_known_language_rows_unchanged(spark):
    known_rows = [
        (1, make_random_text(30, 50, "abcdeé")),
        (None, make_random_text(31, 50, "defghü")),
        (None, make_random_text(31, 50, "defghü")),
    ]
    docs = with_conflicting_columns(
        make_df(
            spark,
            [
                *known_rows,
                (2, None),
                (3, "12 34"),
                (4, make_random_text(32, 50, "абвгд")),
            ],
        ),
        "score",
    )
    assert collect_row_multiset(
        fit(spark).keep_identified(docs)
    ) == collect_row_multiset(
        with_conflicting_columns(make_df(spark, known_rows), "score")
    )


def test_held_out_accuracy(spark):
    result = (
        language_id(spark, get_data_folder()).toArrow().sort_by("doc_id").to_pylist()
    )
    assert [row["held_out"] for row in result] == [
        zlib.crc32(b"%d" % row["doc_id"]) % 3 == 1 for row in result
    ]
    pairs = zip(result, read_input_rows("documents"), strict=True)
    assert (
        np.mean(
            [row["lang_pred"] == doc["lang"] for row, doc in pairs if row["held_out"]]
        )
        > 0.98
    )
