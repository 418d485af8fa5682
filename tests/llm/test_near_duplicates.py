import itertools
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest

from climaloom.llm import near_duplicates
from climaloom.llm.bag_minhash import ShingleBags
from climaloom.llm.near_duplicates import (
    SimilaritySettings,
    drop_near_duplicates,
    find_duplicate_classes,
)
from climaloom.llm.queries import near_duplicate_classes
from climaloom.plans.components import find_component_roots
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_multiset,
    column,
    get_data_folder,
    make_documents_df,
    replace_random_words,
    make_df,
    read_input_rows,
    get_executed_plan,
    make_random_text,
    shingles_of,
    weighted_jaccard,
    with_conflicting_columns,
)


def find_clusters_brute_force(texts):
    bags = list(map(shingles_of, texts))
    inverted_index = defaultdict(list)
    for doc_id, bag in enumerate(bags):
        for shingle in bag:
            inverted_index[shingle].append(doc_id)
    candidate_pairs = {
        pair
        for doc_ids in set(map(tuple, inverted_index.values()))
        for pair in itertools.combinations(doc_ids, 2)
    }
    edges = np.array(
        [
            pair
            for pair in candidate_pairs
            if weighted_jaccard(bags[pair[0]], bags[pair[1]]) >= 0.8
        ]
    )
    return find_component_roots(len(texts), *edges.T).tolist()


@pytest.mark.parametrize(
    ("left", "right"),
    [
        ({"a": 1}, {"a": 3}),
        ({"a": 5, "b": 7}, {"a": 6, "b": 2, "c": 1}),
        ({"a": 1000, "b": 1}, {"a": 600, "c": 40}),
        (
            {f"w{i}": 1 + i % 4 for i in range(900)},
            {f"w{i}": 1 + i % 3 for i in range(200, 1000)},
        ),
        ({"a": 2}, {"b": 2}),
    ],
)
def test_signature_match_rate_approximates_weighted_jaccard(left, right):
    texts = pa.array(
        [" ".join(Counter(weights).elements()) for weights in (left, right)]
    )
    left_signature, right_signature = ShingleBags.of(texts, shingle_words=1).signatures(
        20_000
    )
    assert (left_signature == right_signature).mean() == pytest.approx(
        weighted_jaccard(Counter(left), Counter(right)), abs=0.012
    )


def test_signature_is_independent_of_other_texts_in_batch():
    texts = [make_random_text(1, 3), make_random_text(2, 400), *EDGE_CASE_TEXTS[1:]]
    unbatched_signatures = [
        ShingleBags.of(pa.array([text]), 5).signatures(64)[0] for text in texts
    ]
    assert np.array_equal(
        ShingleBags.of(pa.array(texts), 5).signatures(64), unbatched_signatures
    )


@pytest.mark.parametrize("nodes_per_part", [near_duplicates._NODES_PER_PART, 3])
def test_clusters_match_brute_force(spark, monkeypatch, nodes_per_part):
    monkeypatch.setattr(near_duplicates, "_NODES_PER_PART", nodes_per_part)
    base = make_random_text(1, 200)
    passage = make_random_text(2, 120)
    sliding_window_words = make_random_text(3, 700).split()
    texts = [
        *EDGE_CASE_TEXTS,
        "A!",
        "the same " * 13_000,
        "the same " * 9000,
        # Sharing 80 of 100 shingles is exactly at the threshold; sharing 79 is below it.
        *(make_random_text(4, n_words) for n_words in (104, 84)),
        *(make_random_text(5, n_words) for n_words in (104, 83)),
        *(replace_random_words(base, seed, 1 + seed % 6) for seed in range(90)),
        *(f"{passage} {make_random_text(100 + size, size)}" for size in range(4, 70)),
        *(
            " ".join(sliding_window_words[start : start + 150])
            for start in range(0, 540, 12)
        ),
        *[make_random_text(6, 50)] * 200,
        # Variants of a text that is not in the corpus. Only those edited at nearby positions are near-duplicates.
        *(replace_random_words(make_random_text(7, 60), seed, 1) for seed in range(40)),
    ]
    expected = find_clusters_brute_force(texts)
    clusters = (
        find_duplicate_classes(make_documents_df(spark, texts))
        .toArrow()
        .sort_by("doc_id")
        .to_pydict()
    )
    assert clusters["class_id"] == expected
    assert clusters["class_size"] == [
        expected.count(cluster_id) for cluster_id in expected
    ]
    assert clusters["is_duplicate"] == [
        doc_id != cluster_id for doc_id, cluster_id in enumerate(expected)
    ]


def test_keeps_one_row_per_cluster_with_null_or_duplicate_ids(spark):
    first, second, third, fourth = (make_random_text(seed, 100) for seed in range(4))
    expected_rows = [(1, first), (1, second), (9, third), (None, fourth), (3, None)]
    duplicate_rows = [
        (1, first),
        (2, replace_random_words(first, 0, 1)),
        (None, third),
        (None, fourth),
        (4, ""),
        (5, None),
    ]
    deduplicated_df = drop_near_duplicates(
        with_conflicting_columns(
            make_df(spark, duplicate_rows + expected_rows), "first", "bag"
        )
    )
    assert collect_row_multiset(deduplicated_df) == collect_row_multiset(
        with_conflicting_columns(make_df(spark, expected_rows), "first", "bag")
    )


def test_dropping_duplicates_shuffles_texts_once_on_skewed_data(spark, configure):
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    expected_rows = [(doc_id, make_random_text(doc_id, 30)) for doc_id in range(3)]
    deduplicated_df = drop_near_duplicates(
        make_df(spark, expected_rows + expected_rows[:1] * 3000)
    )
    # Expect one shuffle for the texts and one for the keys of the retained rows.
    assert (
        get_executed_plan(deduplicated_df).count("Exchange hashpartitioning(row_key")
        == 2
    )
    assert collect_row_multiset(deduplicated_df) == Counter(expected_rows)


def test_lsh_band_count_satisfies_miss_rate():
    for settings in (
        SimilaritySettings(),
        SimilaritySettings(threshold=0.6, slots_per_band=3),
        SimilaritySettings(threshold=1),
    ):
        assert (
            1 - settings.threshold**settings.slots_per_band
        ) ** settings.n_bands <= settings.miss_rate


def test_full_table_matches_brute_force(spark):
    expected = find_clusters_brute_force(
        [doc["text"] for doc in read_input_rows("documents")]
    )
    assert (
        column(near_duplicate_classes(spark, get_data_folder()), "class_id") == expected
    )
