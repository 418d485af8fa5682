"""Tests for sample sizes, sampling determinism and analyses of sampled data."""

import math

import numpy as np
import pytest

from climaloom.operators.sampling import sample_files, sample_lines
from climaloom.sources.tables import read_table
from tests.builders import rows
from tests.datasets import Dataset, assert_same_rows, query, write_tables


@query("sample_lines")
@pytest.mark.parametrize(
    "stratum", ["'all'", "file_name", "element", "floor(year / 10)"]
)
def test_samples_about_13_percent_of_lines_per_stratum(data, result, stratum):
    lines = data.sql_frame(
        f"SELECT line_id, line_text, {stratum} AS stratum FROM lines"
    )
    assert len(lines.merge(result)) == len(result) == result["line_id"].nunique()
    for _, group in lines.groupby("stratum", dropna=False):
        tolerance = 2 * math.sqrt((group["line_text"].value_counts() ** 2).sum()) + 5
        assert group["line_id"].isin(result["line_id"]).sum() == pytest.approx(
            0.13 * len(group), abs=tolerance
        )


@query("sample_stations")
def test_samples_exact_quota_of_whole_files_per_country(data, result):
    files = data.sql_frame(
        "SELECT file_name, file_name[:2] AS country_code, count(*) AS n_lines FROM lines GROUP BY ALL"
    )
    assert len(files.merge(result)) == len(result) == result["file_name"].nunique()
    n_files = files.groupby("country_code").size()
    sample_weights = result.groupby("country_code")["weight"]
    assert sample_weights.size().to_dict() == {
        country: math.ceil(13 * n / 100) for country, n in n_files.items()
    }
    np.testing.assert_allclose(sample_weights.sum(), n_files)


@pytest.mark.parametrize("sample", [sample_lines, sample_files])
def test_sample_depends_on_seed_but_not_partitioning(spark, dataset, sample):
    lines_df = read_table(spark, dataset("sf0.01").folder, "station_lines")
    assert (
        rows(sample(lines_df.repartition(7)))
        == rows(sample(lines_df))
        != rows(sample(lines_df, seed=1))
    )


def test_rejects_out_of_range_fraction(spark):
    with pytest.raises(ValueError, match="between 0 and 1"):
        sample_lines(spark.range(1), 13)


@pytest.fixture
def sampled(spark, tmp_path, data):
    """Return a dataset containing only the sampled lines."""
    sampled_rows = [
        (line_id, "", text) for line_id, text in rows(data.result("sample_lines"))
    ]
    return Dataset(spark, write_tables(tmp_path, {"station_lines": sampled_rows}))


@query("sampled_analysis_job")
def test_sampled_analysis_is_exact_for_sampled_lines(data, name, sampled):
    assert_same_rows(data.result(name), sampled.sql("FROM class_counts"))


@query("sampling_error")
def test_sampling_error_compares_full_and_sampled_analyses(data, result, sampled):
    shares_sql = """
        SELECT decade, anomaly_type, count(*) AS n, 100 * n / sum(n) OVER (PARTITION BY decade) AS pct
        FROM scored WHERE z IS NOT NULL AND decade IS NOT NULL GROUP BY decade, anomaly_type"""
    for prefix, source in (("whole", data), ("sample", sampled)):
        merged_df = result.merge(source.sql_frame(shares_sql), how="outer").fillna(
            {"n": 0, "pct": 0}
        )
        np.testing.assert_allclose(
            merged_df[[f"{prefix}_count", f"{prefix}_pct"]], merged_df[["n", "pct"]]
        )
    np.testing.assert_allclose(
        result["error"], result["sample_pct"] - result["whole_pct"]
    )
