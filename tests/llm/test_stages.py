import pytest
from pyspark.errors import SparkRuntimeException

from climaloom.llm.stages import write_stages
from tests.llm.corpus import column, make_documents_df


def make_filter_stage(condition):
    return lambda spark, docs, data_dir: docs.filter(condition)


def already_done(spark, docs, data_dir):
    pytest.fail("A finished stage was run again")


@pytest.fixture
def folder(spark, tmp_path):
    make_documents_df(spark, ["a", None, "b", "c"]).write.parquet(
        f"{tmp_path}/documents.parquet"
    )
    return str(tmp_path)


def test_failed_run_resumes_after_last_completed_stage(spark, folder):
    output_dir = f"{folder}/out"
    first_stage = ("texts", make_filter_stage("text IS NOT NULL"))
    with pytest.raises(SparkRuntimeException, match="crash"):
        write_stages(
            spark,
            [first_stage, ("late", make_filter_stage("raise_error('crash') IS NULL"))],
            folder,
            output_dir,
        )

    tables = write_stages(
        spark,
        [("texts", already_done), ("late", make_filter_stage("doc_id > 0"))],
        folder,
        output_dir,
    )
    assert tables == [
        ("texts", f"{output_dir}/texts/attempt-1", 3),
        ("late", f"{output_dir}/late/attempt-2", 2),
    ]
    assert column(spark.read.parquet(tables[-1].path), "text") == ["b", "c"]
    assert (
        write_stages(
            spark, [("texts", already_done), ("late", already_done)], folder, output_dir
        )
        == tables
    )


def test_empty_corpus_propagates_and_different_run_cannot_reuse_output_dir(
    spark, folder
):
    output_dir = f"{folder}/out"
    stages = [
        ("none", make_filter_stage("false")),
        ("all", make_filter_stage("text IS NOT NULL")),
    ]
    assert [
        table.n_rows for table in write_stages(spark, stages, folder, output_dir)
    ] == [0, 0]
    for other_stages, other_folder in [
        (stages[::-1], folder),
        (stages, f"{folder}/other"),
    ]:
        with pytest.raises(ValueError, match="another run"):
            write_stages(spark, other_stages, other_folder, output_dir)
