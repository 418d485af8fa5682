"""Tests for the physical plan properties that determine whether the operators scale."""

import io
import re
from contextlib import redirect_stdout

import pytest

from climaloom.jobs.analyse import analyse_lines, materialize_decoded_lines
from climaloom.jobs.publish import publish_lines
from climaloom.jobs.refresh import StoredDecadeCounts
from climaloom.jobs.validate import validate_lines
from climaloom.operators import (
    decades,
    extremes,
    lines,
    monthly,
    precipitation,
    quality,
    scoring,
    temp_precip,
)
from climaloom.operators.baseline import calendar_days
from climaloom.operators.deliveries import build_extraction_plan
from climaloom.operators.indices import annual_indices
from climaloom.operators.neighbour_checks import compute_pair_correlations
from climaloom.operators.percentiles import percentile_exceedance
from climaloom.operators.updates import get_latest_updates
from climaloom.plans.lineage import write_scratch_table
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import list_station_files
from climaloom.sources.tables import read_lines, read_table
from tests.builders import timestamp_at, make_line, make_lines_df, rows, table

# The JVM does not JIT-compile methods larger than this many bytes, so they run dozens of times slower.
HUGE_METHOD_LIMIT = 8000

LOW_SKEW_THRESHOLD_CONF = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
    "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
    "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
}


def get_explain_output(df, mode="simple"):
    with redirect_stdout(io.StringIO()) as output:
        df.explain(mode)
    return output.getvalue()


def counts_by_decade(parsed):
    return decades.compute_class_counts(
        decades.compute_class_totals(scoring.score_observations(parsed))
    )


@pytest.fixture
def parsed(spark, dataset, configure):
    """Return parsed lines with AQE and auto-broadcast disabled to simulate a table too large to broadcast."""
    configure(
        {
            "spark.sql.adaptive.enabled": "false",
            "spark.sql.autoBroadcastJoinThreshold": "-1",
        }
    )
    return read_lines(spark, dataset("odd").folder)


@pytest.mark.parametrize(
    ("operator", "n_scans", "n_shuffles"),
    [
        (lines.wide_days, 1, 0),
        (lines.observations, 1, 0),
        (lines.clean_days, 1, 1),
        (calendar_days, 1, 1),
        (temp_precip.station_months, 1, 1),
        (counts_by_decade, 3, 4),
        (quality.flag_counts, 1, 2),
        (monthly.monthly_anomalies, 1, 2),
        (precipitation.yearly_extremes, 1, 2),
        (annual_indices, 1, 2),
        (extremes.waves, 1, 2),
        (percentile_exceedance, 1, 2),
        (extremes.largest_departures, 1, 3),
        (extremes.record_counts, 1, 3),
        (extremes.class_transitions, 1, 4),
    ],
)
def test_scans_shuffles_and_generated_code_stay_within_budget(
    parsed, operator, n_scans, n_shuffles
):
    plan = get_explain_output(operator(parsed))
    assert (plan.count("FileScan"), len(re.findall(r"- Exchange", plan))) == (
        n_scans,
        n_shuffles,
    )
    assert not re.search("Python|Pandas|Arrow|Cartesian|Broadcast", plan)
    method_sizes = re.findall(
        r"maxMethodCodeSize:(\d+)", get_explain_output(operator(parsed), "codegen")
    )
    assert max(map(int, method_sizes)) < HUGE_METHOD_LIMIT


def test_columns_are_pruned_and_filters_pushed_below_decoding(parsed):
    plan = get_explain_output(lines.observations(parsed).where("year >= 2020"))
    assert "ReadSchema: struct<line_text:string>" in plan
    _, before_decoding = plan.split("regexp_replace")
    assert ">= 2020" in before_decoding and "IN (TMAX,TMIN,PRCP)" in before_decoding


def test_top_ten_applies_partial_limit_before_shuffle(parsed):
    assert re.search(
        r"WindowGroupLimit .* 10, Partial",
        get_explain_output(extremes.largest_departures(parsed)),
    )


def test_file_listing_is_not_broadcast(spark, tmp_path):
    listing_df = list_station_files(spark, str(tmp_path))
    assert "Broadcast" not in get_explain_output(
        build_extraction_plan(listing_df, listing_df)
    )


def test_precipitation_bypasses_baseline_join(parsed):
    _, branches = get_explain_output(scoring.score_observations(parsed)).split("Union")
    _, last_branch = re.split(r"\n\s*\+- ", branches, maxsplit=1)
    assert "= PRCP" in last_branch and "Exchange" not in last_branch


@pytest.mark.parametrize("job", ["analyse", "publish", "validate"])
def test_job_scans_input_once(spark, dataset, job):
    folder = dataset("odd").folder
    n_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            n_read.add(batch.num_rows)
            yield batch

    source_df = read_table(spark, folder, "station_lines")
    run_job = {
        "analyse": analyse_lines,
        "publish": publish_lines,
        "validate": validate_lines,
    }[job]
    extra_inputs = (
        [read_table(spark, folder, "element_codes")] if job == "validate" else []
    )
    run_job(
        lines.parse_lines(source_df.mapInArrow(count_rows, source_df.schema)),
        *extra_inputs,
        ResultStore.scratch(spark),
    )
    assert n_read.value == source_df.count()


def test_validation_does_not_shuffle_lines(spark, dataset, parsed):
    element_codes = read_table(spark, dataset("odd").folder, "element_codes")
    lines_plan, _ = get_explain_output(
        quality.with_rejection_reason(parsed, element_codes)
    ).split("BroadcastExchange")
    assert "Exchange" not in lines_plan


def test_decoded_lines_support_partition_pruning(parsed):
    plan = get_explain_output(
        lines.filter_elements(materialize_decoded_lines(parsed)[0], "PRCP").where(
            "is_recent = 1"
        ),
        "formatted",
    )
    assert re.search(r"PartitionFilters: .*element.* = PRCP.*is_recent.* = 1", plan)


def test_spatial_join_excludes_time_series_column(spark, dataset, parsed):
    pairs_df = compute_pair_correlations(
        monthly.compute_tmax_anomalies(parsed),
        read_table(spark, dataset("odd").folder, "stations"),
    )
    spatial_nodes = [
        node
        for node in get_explain_output(pairs_df, "formatted").split("\n\n")
        if "cube_x" in node
    ]
    assert spatial_nodes and not any("by_month" in node for node in spatial_nodes)


@pytest.fixture
def skewed(spark):
    hot_key_lines = [
        make_line(2000, 1, [i * day % 977 for day in range(31)]) for i in range(4000)
    ]
    other_lines = [
        make_line(2000, 1, range(31), station=f"XB{i:09d}") for i in range(100)
    ]
    return make_lines_df(spark, hot_key_lines + other_lines).repartition(8)


@pytest.mark.parametrize("operator", [counts_by_decade, quality.repeated_lines])
def test_hot_line_key_triggers_skew_join(skewed, configure, operator):
    expected = rows(operator(skewed))
    configure(LOW_SKEW_THRESHOLD_CONF)
    result_df = operator(skewed)
    assert rows(result_df) == expected
    assert "SortMergeJoin(skew=true)" in get_explain_output(result_df)


def test_recount_of_hot_station_triggers_skew_join(spark, tmp_path, skewed, configure):
    configure(LOW_SKEW_THRESHOLD_CONF)
    counts = StoredDecadeCounts(spark, str(tmp_path))
    counts.load(skewed)
    update_df = table(
        spark,
        "line_updates",
        [(1, "upsert", make_line(2001, 1, [5]), timestamp_at(1), timestamp_at(1))],
    )
    recounted_df = counts.recount(write_scratch_table(get_latest_updates(update_df)))
    assert sum(row["count"] for row in recounted_df.collect()) == 4000 * 31 + 1
    assert re.search(
        r"SortMergeJoin\(skew=true\) \[station_id#\d+\], .*LeftSemi",
        get_explain_output(recounted_df),
    )


def test_recount_uses_broadcast_semi_join_for_many_updates_to_few_stations(
    spark, tmp_path, configure
):
    configure({"spark.sql.autoBroadcastJoinThreshold": "5k"})
    counts = StoredDecadeCounts(spark, str(tmp_path))
    counts.load(
        make_lines_df(
            spark,
            [make_line(2000, 1, [1]), make_line(2000, 1, [1], station="XB000000001")],
        )
    )
    update_rows = [
        (
            i,
            "upsert",
            make_line(1000 + i, 1, [i * day % 977 for day in range(31)]),
            timestamp_at(1),
            timestamp_at(1),
        )
        for i in range(900)
    ]
    plan = get_explain_output(
        counts.recount(
            write_scratch_table(
                get_latest_updates(table(spark, "line_updates", update_rows))
            )
        )
    )
    assert set(re.findall(r"(\w+Join) \[station_id#\d+\], .*LeftSemi", plan)) == {
        "BroadcastHashJoin"
    }
