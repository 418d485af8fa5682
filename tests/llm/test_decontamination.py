import numpy as np
import pytest
from hypothesis import given as for_all
from hypothesis import settings
from hypothesis import strategies as st

from climaloom.llm import decontamination
from climaloom.llm.decontamination import (
    drop_contaminated,
    find_leaks,
    flag_contaminated,
)
from climaloom.llm.queries import benchmark_contamination
from climaloom.llm.tiling import greedy_tiles
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_multiset,
    column,
    get_data_folder,
    make_documents_df,
    make_df,
    read_input_rows,
    make_random_text,
    shingles_of,
    with_conflicting_columns,
    words_of,
)


def make_benchmark_df(spark, items):
    return make_df(spark, items, "item_id bigint, text string")


def find_tiles_brute_force(pattern, text, min_match):
    pattern, text, tiles = list(pattern), list(text), []

    def match_length(i, j):
        pairs = zip(pattern[i:], text[j:], strict=False)
        return next(
            (n for n, (a, b) in enumerate(pairs) if a != b),
            min(len(pattern) - i, len(text) - j),
        )

    while True:
        starts = (
            (i, j) for i, a in enumerate(pattern) for j, b in enumerate(text) if a == b
        )
        neg_length, i, j = min(
            ((-match_length(i, j), i, j) for i, j in starts), default=(0, 0, 0)
        )
        if (length := -neg_length) < min_match:
            return tiles
        tiles.append((i, j, length))
        pattern[i : i + length], text[j : j + length] = [object()] * length, [
            object()
        ] * length


def find_leaks_brute_force(texts, items):
    leaks = {}
    item_shingles = [set(shingles_of(item, 4)) for item in items]
    for doc_id, text in enumerate(texts):
        doc_shingles = set(shingles_of(text, 4))
        for item_id, item in enumerate(map(words_of, items)):
            if doc_shingles & item_shingles[item_id]:
                lengths = [
                    tile[2] for tile in find_tiles_brute_force(item, words_of(text), 4)
                ]
                if sum(lengths) >= len(item) / 2 or max(lengths) >= 13:
                    leaks[doc_id, item_id] = sum(lengths) / len(item)
    return leaks


@settings(max_examples=400, deadline=None)
@for_all(*[st.lists(st.integers(1, 3), max_size=40)] * 2, st.integers(1, 4))
def test_greedy_tiles_match_brute_force(pattern, text, min_match):
    tiles = greedy_tiles(
        np.array(pattern, np.uint64), np.array(text, np.uint64), min_match
    )
    assert tiles == find_tiles_brute_force(pattern, text, min_match)


def test_detects_reordered_passages_and_reports_spans(spark):
    first, second, third = (make_random_text(seed, 8) for seed in range(3))
    text = f"Ünrelated 🦜 start. {third.upper()}; {make_random_text(7, 30_000)} {first}, then {second}"
    (leak,) = find_leaks(
        make_documents_df(spark, [text]),
        make_benchmark_df(spark, [(5, f"{first}. {second}. {third}.")]),
    ).collect()
    assert (leak.doc_id, leak.item_id, leak.coverage) == (0, 5, 1)
    spans = [(text[span.start : span.end], span.item_word) for span in leak.spans]
    assert spans == [(third.upper(), 16), (first, 0), (second, 8)]


def test_coverage_threshold_boundaries_and_boilerplate(spark):
    boilerplate = make_random_text(50, 9)
    words = make_random_text(51, 20).split()
    items = [
        " ".join(words),
        "again and " * 20,
        f"{boilerplate} short",
        *(f"{boilerplate} {make_random_text(n, 15)}" for n in range(12)),
    ]
    texts = [
        " ".join(words[:10]),
        " ".join(words[:9]),
        " ".join(words[:6] * 5),
        " gap ".join(" ".join(words[start : start + 3]) for start in range(0, 20, 3)),
        "again and " * 5 + "gap " + "again and " * 4,
        "again and " * 5 + "gap " + "again and " * 5,
        boilerplate,
        f"{make_random_text(3, 4)} gap {boilerplate}",
        f"{boilerplate} {make_random_text(4, 3)}",
        f"{boilerplate} {make_random_text(5, 2)}",
    ]
    expected = find_leaks_brute_force(texts, items)
    assert set(expected) == {
        (0, 0),
        (5, 1),
        (6, 2),
        (7, 2),
        (7, 6),
        (8, 2),
        (8, 7),
        (9, 2),
    }
    leaks = find_leaks(
        make_documents_df(spark, texts), make_benchmark_df(spark, enumerate(items))
    ).collect()
    assert {(leak.doc_id, leak.item_id): leak.coverage for leak in leaks} == expected


def test_long_match_with_low_coverage_is_a_leak_even_if_shared_by_many_items(spark):
    boilerplate = make_random_text(50, 20)
    benchmark_df = make_benchmark_df(
        spark,
        enumerate(f"{boilerplate} {make_random_text(seed, 180)}" for seed in range(12)),
    )
    leaks_df = find_leaks(
        make_documents_df(
            spark, [make_random_text(3, 13), make_random_text(4, 12), boilerplate]
        ),
        benchmark_df,
    )
    boilerplate_leaks = [(2, item_id, 20 / 200, 20) for item_id in range(12)]
    assert sorted(leaks_df.drop("spans").collect()) == [
        (0, 3, 13 / 200, 13),
        *boilerplate_leaks,
    ]


def test_shared_passage_leaks_match_brute_force(spark):
    long_passage = make_random_text(50, 30)
    short_passage = make_random_text(51, 16)
    phrase = make_random_text(52, 5)
    words = long_passage.split()
    items = [
        *(
            f"{make_random_text(n, 40 + n // 2)} {long_passage} {make_random_text(100 + n, 40)}"
            for n in range(9)
        ),
        *(
            f"{short_passage} {make_random_text(n, 60)} {phrase} {make_random_text(100 + n, 9)} {long_passage if n % 2 else ''}"
            for n in range(9, 19)
        ),
    ]
    items.append(items[1])
    texts = [
        long_passage,
        " ".join(words[5:18]),
        " ".join(words[5:17]),
        " ".join([*words[:12], "gap", *words[12:24]]),
        f"{long_passage} gap {phrase} gap {short_passage}",
        f"{long_passage} {make_random_text(103, 6)}",
        f"{short_passage} gap {make_random_text(0, 14)}",
        " ".join(
            [*make_random_text(0, 40).split()[-2:], *words[:27], "gap", *words[:28]]
        ),
        # A word unique to item 0 extends one tile, which blocks the next, so item 1 has higher coverage.
        " ".join(
            [
                make_random_text(0, 40).split()[-1],
                *words[:6],
                "gap",
                *words[4:9],
                "gap",
                *words[15:],
            ]
        ),
        phrase,
    ]
    expected = find_leaks_brute_force(texts, items)
    docs = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, enumerate(items))

    leaks = find_leaks(docs, benchmark_df).collect()
    assert sorted(
        ((leak.doc_id, leak.item_id), leak.coverage) for leak in leaks
    ) == sorted(expected.items())
    for leak in leaks:
        for span in leak.spans:
            span_words = words_of(texts[leak.doc_id][span.start : span.end])
            assert (
                words_of(items[leak.item_id])[span.item_word :][: len(span_words)]
                == span_words
            )

    expected_flags = []
    for doc_id in range(len(texts)):
        coverage_by_item = {
            item_id: coverage
            for (leak_doc_id, item_id), coverage in expected.items()
            if leak_doc_id == doc_id
        }
        top_item_id = max(coverage_by_item, key=coverage_by_item.get, default=None)
        expected_flags.append(
            (
                doc_id,
                bool(coverage_by_item),
                len(coverage_by_item),
                top_item_id,
                coverage_by_item.get(top_item_id),
            )
        )
    assert sorted(flag_contaminated(docs, benchmark_df).collect()) == expected_flags
    assert column(drop_contaminated(docs, benchmark_df), "doc_id") == [2, 3, 9]


@pytest.fixture
def n_tilings(spark, monkeypatch):
    call_count = spark.sparkContext.accumulator(0)

    def greedy_tiles_spy(*args):
        call_count.add(1)
        return greedy_tiles(*args)

    monkeypatch.setattr(decontamination, "greedy_tiles", greedy_tiles_spy)
    return call_count


def test_passage_shared_by_many_items_is_tiled_once(spark, n_tilings):
    passage = make_random_text(1000, 60)
    items = [
        f"{make_random_text(n, n % 90)} {passage} {make_random_text(500 + n, 90 - n % 90)}"
        for n in range(200)
    ]
    flags_df = flag_contaminated(
        make_documents_df(spark, [passage] * 30),
        make_benchmark_df(spark, enumerate(items)),
    )
    assert collect_row_multiset(flags_df.drop("doc_id")) == {
        (True, 200, 0, 60 / 150): 30
    }
    assert n_tilings.value == 1


def test_duplicate_passages_and_items_are_tiled_once(spark, n_tilings):
    item = make_random_text(1000, 20)
    texts = [
        f"{make_random_text(seed, 1 + seed % 7)} {item} {make_random_text(500 + seed, 5)}"
        for seed in range(300)
    ]
    docs = make_documents_df(spark, texts)
    benchmark_df = make_benchmark_df(spark, enumerate([item, item.upper()] * 25, 3))
    assert collect_row_multiset(
        flag_contaminated(docs, benchmark_df).drop("doc_id")
    ) == {(True, 50, 3, 1.0): 300}
    assert n_tilings.value == 1

    leaks = find_leaks(docs, benchmark_df.filter("item_id < 5")).collect()
    assert len({(leak.doc_id, leak.item_id) for leak in leaks}) == len(leaks) == 600
    assert {
        texts[leak.doc_id][span.start : span.end]
        for leak in leaks
        for span in leak.spans
    } == {item}


def test_handles_edge_case_rows(spark):
    item = make_random_text(1, 20)
    benchmark_df = make_benchmark_df(
        spark,
        [
            (2, item),
            (2, item),
            (7, item),
            (None, f"{item} more"),
            (3, None),
            (4, ""),
            (5, "a"),
        ],
    )
    clean_rows = [*enumerate(EDGE_CASE_TEXTS), (None, "no id"), (6, "a")]
    contaminated_rows = [(1, item), (1, item), (None, item)]
    docs = with_conflicting_columns(
        make_df(spark, clean_rows + contaminated_rows), "seeds", "coverage", "item_id"
    )
    assert collect_row_multiset(
        drop_contaminated(docs, benchmark_df)
    ) == collect_row_multiset(docs.filter(~docs.text.eqNullSafe(item)))
    flags = collect_row_multiset(
        flag_contaminated(docs, with_conflicting_columns(benchmark_df, "doc_id"))
    )
    assert (
        flags.total() == len(clean_rows + contaminated_rows)
        and flags[6, False, 0, None, None] == 2
    )
    assert {row: n for row, n in flags.items() if row[1]} == {
        (1, True, 3, 2, 1.0): 2,
        (None, True, 3, 2, 1.0): 1,
    }
    assert drop_contaminated(docs, benchmark_df.limit(0)).count() == len(
        clean_rows + contaminated_rows
    )


def test_full_table_matches_brute_force(spark):
    texts, items = (
        [row["text"] for row in read_input_rows(table)]
        for table in ("documents", "benchmark")
    )
    expected = sorted({doc_id for doc_id, _ in find_leaks_brute_force(texts, items)})
    contaminated_df = benchmark_contamination(spark, get_data_folder()).filter(
        "contaminated"
    )
    assert expected and column(contaminated_df, "doc_id") == expected
