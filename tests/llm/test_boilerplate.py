import duckdb
from pyspark.sql.functions import explode, lit

from climaloom.llm.boilerplate import remove_boilerplate, find_boilerplate_lines
from climaloom.llm.queries import LINE_DEDUP_SQL, line_dedup
from tests.datasets import assert_same_rows
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    collect_row_multiset,
    column,
    get_data_folder,
    make_df,
    uses_python_udf,
    with_conflicting_columns,
)

SCHEMA = "doc_id bigint, text string, source string"


def test_removes_lines_by_distinct_site_count_not_occurrences(spark):
    cases = [
        (1, "menu\nown one\n\ntwo sites\n", "a", "own one\n\ntwo sites\n", 1),
        (2, "two sites\n\n  menu\t\r\nMenu", "b", "two sites\n\nMenu", 1),
        (3, "menu\n\nmenu", "c", "", 2),
        (4, "two sites\nmenu", None, "two sites", 1),
        (4, "another text under that id", "c", "another text under that id", 0),
        (None, "no id\nmenu", "c", "no id", 1),
        (5, None, "d", None, 0),
        *[(6, "local\nmenu\nlocal", "a", "local\nlocal", 1)] * 5,
    ]
    docs = with_conflicting_columns(
        make_df(spark, [case[:3] for case in cases], SCHEMA),
        "n_removed",
        "line_hash",
        "site",
    )
    cleaned = remove_boilerplate(docs, min_sites=3)
    assert cleaned.columns == docs.columns and not uses_python_udf(cleaned)
    expected = make_df(
        spark,
        [(case[0], *case[3:], "mine") for case in cases],
        "a long, b string, c long, d string",
    )
    assert collect_row_multiset(
        cleaned.select("doc_id", "text", "n_removed", "places")
    ) == collect_row_multiset(expected)


def test_preserves_texts_without_boilerplate_and_fully_cleans_long_texts(spark):
    long_text = "\n".join(
        f"line {line_number}\nfooter" for line_number in range(30_000)
    )
    rows = [
        *(
            (doc_id, text, "a")
            for doc_id, text in enumerate([*EDGE_CASE_TEXTS, long_text])
        ),
        (99, "footer", "b"),
    ]
    cleaned = remove_boilerplate(make_df(spark, rows, SCHEMA), min_sites=2)
    assert column(cleaned, "text") == [
        *EDGE_CASE_TEXTS,
        long_text.replace("\nfooter", ""),
        "",
    ]


def test_low_precision_sketches_fall_back_to_exact_counts_near_threshold(spark):
    site_counts = [*range(480, 521), 5, 2000]
    occurrences = (
        spark.range(2000)
        .select("id", explode(lit(site_counts)).alias("spread"))
        .filter("id < spread")
    )
    docs = occurrences.selectExpr(
        "spread || '-' || id AS source", "'on ' || spread AS text"
    )
    boilerplate_lines = find_boilerplate_lines(
        docs, min_sites=500, precision=7
    ).collect()
    assert sorted(row.n_sites for row in boilerplate_lines if row.is_exact) == list(
        range(500, 521)
    )
    (estimate,) = (row.n_sites for row in boilerplate_lines if not row.is_exact)
    assert 1500 < estimate < 2500


def test_line_dedup_matches_exact_duckdb_counts_on_full_table(spark):
    folder = get_data_folder("sf0.1")
    connection = duckdb.connect()
    connection.read_parquet(f"{folder}/documents.parquet").create_view("documents")
    assert_same_rows(
        line_dedup(spark, folder).toArrow(),
        connection.sql(LINE_DEDUP_SQL).to_arrow_table(),
    )
