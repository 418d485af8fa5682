import pytest
import sentencepiece

import corpus_pipeline
from climaloom.llm import queries
from climaloom.llm.tables import SCHEMAS
from climaloom.plans.lineage import write_scratch_table
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    column,
    replace_random_words,
    make_df,
    make_random_text,
    with_conflicting_columns,
)

STAGES = dict(corpus_pipeline.STAGES)
FOOTER = make_random_text(100, 40)
ITEM = make_random_text(101, 30)


def make_document(doc_id, text, lang="en", source="own"):
    return doc_id, text, lang, source, len(text or "")


# Synthetic corpus. Documents 0 to 11 are clean apart from the footer; each of the others is dropped by one stage.
DOCUMENTS = [
    *(
        make_document(
            doc_id, f"{make_random_text(doc_id, 150)}\n{FOOTER}", source=f"site{doc_id}"
        )
        for doc_id in range(11)
    ),
    make_document(11, make_random_text(11, 150), lang=None, source=None),
    make_document(20, None),
    make_document(21, "12 + 34"),
    make_document(22, make_random_text(22, 80, "абвгде"), lang=None),
    make_document(30, FOOTER),
    make_document(40, make_random_text(0, 150)),
    make_document(41, replace_random_words(make_random_text(1, 150), 0, 2)),
    make_document(50, f"{make_random_text(50, 60)} {ITEM} {make_random_text(51, 60)}"),
]


def write_folder(spark, data_dir, **rows_by_table):
    for name in ("documents", "benchmark", "labels"):
        make_df(spark, rows_by_table.get(name, []), SCHEMAS[name]).write.parquet(
            f"{data_dir}/{name}.parquet"
        )
    return str(data_dir)


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    return write_folder(
        spark,
        tmp_path_factory.mktemp("corpus"),
        documents=DOCUMENTS,
        benchmark=[(1, ITEM)],
    )


@pytest.fixture(scope="module")
def empty_folder(spark, tmp_path_factory):
    return write_folder(spark, tmp_path_factory.mktemp("empty_corpus"))


def test_each_stage_drops_expected_rows_and_preserves_schema(spark, folder):
    docs = input_df = with_conflicting_columns(
        make_df(spark, DOCUMENTS, SCHEMAS["documents"]), "score", "n_removed", "rest"
    )
    remaining_ids_by_stage = [[30, 40, 41, 50], [40, 41, 50], [50], []]
    for stage, expected in zip(STAGES.values(), remaining_ids_by_stage, strict=False):
        docs = write_scratch_table(stage(spark, docs, folder))
        assert docs.dtypes == input_df.dtypes
        assert column(docs, "doc_id") == [*range(12), *expected]
    for row in docs.collect():
        assert (row.text, row.n_chars, set(row[5:])) == (
            make_random_text(row.doc_id, 150),
            len(row.text),
            {"mine"},
        )


def test_run_returns_token_ids_of_cleaned_texts(spark, folder):
    library = sentencepiece.SentencePieceProcessor(
        model_file=str(queries.get_tokenizer_path())
    )
    expected = library.encode([make_random_text(doc_id, 150) for doc_id in range(12)])
    assert column(corpus_pipeline.run(spark, folder), "token_ids") == expected


@pytest.mark.parametrize(
    ("stage", "n_kept"), list(zip(STAGES, [10, 17, 14, 17, 17], strict=True))
)
def test_each_stage_handles_edge_case_rows(spark, folder, stage, n_kept):
    rows = [
        *(make_document(*row) for row in enumerate(EDGE_CASE_TEXTS)),
        *[make_document(None, "the same row")] * 2,
        (None,) * 5,
    ]
    result = STAGES[stage](spark, make_df(spark, rows, SCHEMAS["documents"]), folder)
    assert len(result.collect()) == n_kept


@pytest.mark.parametrize(
    "query",
    [
        corpus_pipeline.run,
        queries.sentencepiece_ids,
        queries.quality_selection,
        queries.near_duplicate_classes,
        queries.line_dedup,
        queries.benchmark_contamination,
        queries.token_counts,
        queries.language_id,
    ],
)
def test_empty_tables_give_empty_results(spark, empty_folder, query):
    result = query(spark, empty_folder)
    assert result.columns[0] == "doc_id" and result.collect() == []
