"""End-to-end tests of the batch jobs through their entry points."""

import gzip
import logging

import pyarrow.parquet as pq
import pytest
from pyspark.sql.functions import lit

from climaloom import cli
from climaloom.jobs import chain
from climaloom.jobs.analyse import AnalysisSettings, analyse_lines
from climaloom.jobs.chain import STAGES, ArchiveToReportPipeline
from climaloom.jobs.curate import ObservationCountMismatchError, curate
from climaloom.jobs.database import IncompleteLoadError, load_database
from climaloom.jobs.publish import publish_analysis, publish_lines
from climaloom.jobs.refresh import LineTable
from climaloom.jobs.validate import LineCountMismatchError, validate_lines
from climaloom.queries import get_all_queries, get_query_sql
from climaloom.sources.results import ResultStore
from climaloom.sources.tables import read_table
from tests.builders import (
    STATION,
    read_folder_files,
    make_line,
    make_lines_df,
    rows,
    table,
    make_tar,
)
from tests.datasets import assert_same_rows, query

# Baseline mean 2 °C, standard deviation 1: one hot day in 2015, and two hot days and a cold one in 2021.
LINE_TEXTS = [
    make_line(1990, 1, [10] * 3),
    make_line(1991, 1, [20] * 3),
    make_line(1992, 1, [30] * 3),
]
LINE_TEXTS += [
    make_line(2015, 1, [35]),
    make_line(2021, 1, [35, 50, 5]),
    "",
    make_line(2021, 1, [1], "SNOW"),
]


@pytest.fixture
def delivery(tmp_path):
    (tmp_path / "archives").mkdir()
    (tmp_path / "archives/all.tar.gz").write_bytes(
        gzip.compress(make_tar((f"all/{STATION}.dly", "\n".join(LINE_TEXTS))))
    )
    return str(tmp_path / "archives")


def test_publish_rejects_same_input_and_output_location(spark, tmp_path):
    with pytest.raises(ValueError, match="separate locations"):
        publish_analysis(
            ResultStore(spark, str(tmp_path)), ResultStore(spark, str(tmp_path))
        )


def test_pipeline_stops_and_resumes_at_failed_stage(
    spark, tmp_path, delivery, monkeypatch
):
    def fail(*_):
        raise OSError("store unreachable")

    pipeline = ArchiveToReportPipeline(spark, delivery, str(tmp_path / "out"))
    with monkeypatch.context() as patch, pytest.raises(OSError):
        patch.setattr(chain, "publish_analysis", fail)
        pipeline.run()
    statuses = {stage: record["status"] for stage, record in pipeline.records().items()}
    assert statuses == {
        "extract": "finished",
        "analyse": "finished",
        "publish": "failed",
    }
    assert not pipeline.report.exists("decade_summary")

    monkeypatch.setattr(chain, "extract_archives", fail)
    monkeypatch.setattr(chain, "analyse_lines", fail)
    records = ArchiveToReportPipeline(spark, delivery, str(tmp_path / "out")).run(
        resume=True
    )
    assert [records[stage]["status"] for stage in STAGES] == ["finished"] * 4
    assert (
        records["analyse"]["counts"].items()
        >= {"lines": 7, "observations": 13, "baseline": 3}.items()
    )
    assert rows(pipeline.report.read("decade_summary"), "decade", "ratio") == [
        (2010, None),
        (2020, 2.0),
    ]

    reconfigured_pipeline = ArchiveToReportPipeline(
        spark, delivery, str(tmp_path / "out"), AnalysisSettings(seed=1)
    )
    with pytest.raises(OSError):
        reconfigured_pipeline.run(resume=True)
    assert list(reconfigured_pipeline.records()) == ["extract", "analyse"]


def test_pipeline_rejects_unknown_stages(spark, tmp_path):
    with pytest.raises(ValueError, match="Unknown stages"):
        ArchiveToReportPipeline(spark, str(tmp_path), str(tmp_path)).run(["plot"])


@pytest.fixture
def run(spark, tmp_path, monkeypatch):
    """Yield a CLI runner that uses the test Spark session and expands `~` to `tmp_path`."""
    monkeypatch.setattr(cli, "build_session", lambda _: spark)
    yield lambda command: cli.main(
        [arg.replace("~", str(tmp_path)) for arg in command.split()]
    )
    logging.getLogger("climaloom").setLevel(logging.NOTSET)


@pytest.mark.usefixtures("delivery")
def test_cli_builds_report_from_archives(spark, tmp_path, run):
    run("extract ~/archives ~/daily")
    run(
        "analyse ~/daily/*.dly ~/results --format json --baseline 1990 1991 --recent-year 2015"
    )
    run("publish ~/results ~/published --input-format json")
    run("report ~/published ~/report --format csv")
    assert (
        ResultStore(spark, f"{tmp_path}/results", "json")
        .read("recent_anomalies")
        .count()
        == 4
    )
    summary_df = ResultStore(spark, f"{tmp_path}/report", "csv").read("decade_summary")
    assert rows(summary_df, "decade", "heat_count", "cold_count") == [
        (1990, 3, 0),
        (2010, 1, 0),
        (2020, 2, 1),
    ]


@pytest.mark.usefixtures("delivery")
def test_cli_runs_single_stage_and_streams_its_output(tmp_path, run, capsys):
    run("run ~/archives ~/out --only extract")
    assert list(read_folder_files(tmp_path / "out/station_files")) == [f"{STATION}.dly"]
    assert not (tmp_path / "out/analysis").exists()
    with pytest.raises(SystemExit, match="needs --history"):
        run("stream decade-counts ~/out/station_files ~/counts")
    run(
        "stream decade-counts ~/out/station_files ~/counts --history ~/out/station_files/*.dly"
    )
    assert "extreme_heat" in capsys.readouterr().out


def test_validation_accepts_or_quarantines_every_line(spark, tmp_path, run, dataset):
    folder = dataset("odd").folder
    store = ResultStore(spark, str(tmp_path))
    run(f"validate {folder} ~")
    combined_df = store.read("validated_lines/verdict=accepted").union(
        store.read("validated_lines/verdict=quarantined")
    )
    assert rows(combined_df.drop("reason")) == rows(
        read_table(spark, folder, "station_lines")
    )


@pytest.fixture
def lossy_reads(monkeypatch):
    """Simulate data loss by returning no rows for any table under a folder named `lossy`."""
    original_read = ResultStore.read
    monkeypatch.setattr(
        ResultStore,
        "read",
        lambda self, name: original_read(self, name).filter(
            lit("/lossy" not in self.location)
        ),
    )


@pytest.mark.usefixtures("lossy_reads")
@pytest.mark.parametrize(
    ("job", "error"),
    [(validate_lines, LineCountMismatchError), (curate, ObservationCountMismatchError)],
)
def test_job_fails_on_row_count_mismatch(spark, tmp_path, job, error):
    element_codes = table(
        spark, "element_codes", [("TMAX", "highest", "degC", 10, None, None)]
    )
    with pytest.raises(error):
        job(
            make_lines_df(spark, LINE_TEXTS),
            element_codes,
            ResultStore(spark, f"{tmp_path}/lossy"),
        )


@pytest.mark.usefixtures("lossy_reads")
def test_database_load_fails_on_missing_documents(spark, tmp_path, delivery):
    with pytest.raises(IncompleteLoadError):
        load_database(spark, delivery, f"{tmp_path}/daily", f"{tmp_path}/lossy")


def test_pipeline_ignores_stale_files_from_previous_run(spark, tmp_path, delivery, run):
    (tmp_path / "out/station_files").mkdir(parents=True)
    (tmp_path / "out/station_files/XB000000001.dly").write_text(
        "\n".join(LINE_TEXTS).replace("XA", "XB")
    )
    run(f"run {delivery} ~/out --sink ~/sink --format csv --option sep ;")
    summary_df = ResultStore(
        spark, f"{tmp_path}/sink/report", "csv", {"sep": ";"}
    ).read("decade_summary")
    assert rows(summary_df, "decade", "heat_count", "cold_count") == [
        (2010, 1, 0),
        (2020, 2, 1),
    ]


def test_publish_propagates_write_errors(spark, tmp_path):
    with pytest.raises(Exception, match="DATA_SOURCE_NOT_FOUND"):
        publish_lines(
            make_lines_df(spark, LINE_TEXTS),
            ResultStore(spark, str(tmp_path), "no_such_connector"),
        )


def test_analysis_logs_summary_previews_in_key_order(spark, tmp_path, caplog):
    texts = [
        make_line(year, 1, [99], element)
        for year in range(1900, 1000, -10)
        for element in ("TMAX", "PRCP")
    ]
    with caplog.at_level(logging.INFO, "climaloom"):
        analyse_lines(
            make_lines_df(spark, LINE_TEXTS + texts), ResultStore(spark, str(tmp_path))
        )
    previews = (message.splitlines() for message in caplog.messages if "\n" in message)
    assert {
        name: [int(row.split()[0]) for row in preview_rows]
        for name, _, *preview_rows in previews
    } == {
        "anomalies_by_decade": sorted([*range(1010, 1260, 10)] * 2),
        "heat_cold_comparison": [*range(1010, 1210, 10)],
        "temp_precip_yearly": [*range(1010, 1210, 10)],
    }


@query("curated_dataset_job")
def test_curation_is_consistent_with_quality_checks(data, name):
    for check in ("line_validation", "implausible_values", "duplicate_station_groups"):
        data.duckdb.execute(
            f"CREATE OR REPLACE TABLE {check} AS {get_query_sql(check)}"
        )
    expected = data.sql("""
        WITH checked AS (
            SELECT *, coalesce(group_id, station_id) AS site,
                CASE WHEN line_id IN (SELECT line_id FROM line_validation) THEN 'bad_line'
                    WHEN NOT is_latest OR date IS NULL OR qflag IS NOT NULL THEN 'not_daily'
                    WHEN doubted THEN 'implausible' END AS fault
            FROM scored LEFT JOIN duplicate_station_groups USING (station_id)
            LEFT JOIN (SELECT DISTINCT station_id, date, element, true AS doubted FROM implausible_values)
                USING (station_id, date, element)
        ), fates AS (
            SELECT *, coalesce(fault, if(station_id > min(station_id) OVER same_day, 'duplicate', 'kept')) AS fate
            FROM checked WINDOW same_day AS (PARTITION BY site, date, element, fault)
        ), rescored AS (
            SELECT *, round((kept - avg(usual) OVER same) / nullif(stddev_samp(usual) OVER same, 0), 9) AS site_z
            FROM (
                SELECT *, if(fate = 'kept' AND element <> 'PRCP', value, NULL) AS kept,
                    if(year BETWEEN 1981 AND 2010, kept, NULL) AS usual FROM fates
            ) WINDOW same AS (PARTITION BY site, month, day, element)
        )
        SELECT decade,
            count(*) FILTER (fate = 'bad_line') AS n_bad_line, count(*) FILTER (fate = 'not_daily') AS n_not_daily,
            count(*) FILTER (fate = 'implausible') AS n_implausible,
            count(*) FILTER (fate = 'duplicate') AS n_duplicate, count(*) FILTER (fate = 'kept') AS n_kept,
            count(DISTINCT site) FILTER (fate = 'kept') AS n_sites,
            count(*) FILTER (z > 1) AS raw_heat_count, count(*) FILTER (z < -1) AS raw_cold_count,
            count(*) FILTER (site_z > 1) AS heat_count, count(*) FILTER (site_z < -1) AS cold_count
        FROM rescored GROUP BY decade""")
    assert_same_rows(data.result(name), expected)


def test_repeated_refresh_from_same_feed_writes_no_lines(spark, tmp_path, run, dataset):
    data = dataset("odd")
    line_table = LineTable(spark, str(tmp_path))
    for _ in range(2):
        run(f"refresh lines {data.folder} ~")
    assert rows(line_table.read(), "line_text") == rows(
        data.sql("SELECT line_text FROM merged_lines")
    )
    assert (
        line_table.rows.next_version() == 3 and line_table.rows.written_in(2).isEmpty()
    )


def test_cli_lists_queries_and_writes_results(tmp_path, run, dataset, capsys):
    run("list")
    assert [entry.split()[0] for entry in capsys.readouterr().out.splitlines()] == list(
        get_all_queries()
    )
    run(f"query file_inventory {dataset('odd').folder} --output ~")
    assert "daily/" in pq.read_table(tmp_path / "file_inventory")["prefix"].to_pylist()
