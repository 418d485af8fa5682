"""The jobs and queries from the command line: `python -m climaloom --help`."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence

from pyspark.sql import SparkSession

from climaloom.functions.calendar import BASELINE_PERIOD, Period
from climaloom.jobs.analyse import FIRST_RECENT_YEAR, AnalysisSettings, analyse_files
from climaloom.jobs.bulletin import write_bulletin
from climaloom.jobs.chain import STAGES, ArchiveToReportPipeline
from climaloom.jobs.curate import curate
from climaloom.jobs.database import load_database
from climaloom.jobs.extract import expand_archives, extract_archives, resume_extraction
from climaloom.jobs.publish import publish_analysis
from climaloom.jobs.refresh import LineTable, StoredBaseline, StoredDecadeCounts
from climaloom.jobs.release import write_release
from climaloom.jobs.report import build_report
from climaloom.jobs.validate import validate_lines
from climaloom.operators.baseline import compute_normals
from climaloom.operators.sampling import SEED
from climaloom.queries import get_all_queries
from climaloom.session import build_session
from climaloom.sources.archives import find_archives
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import (
    FILE_PATTERN,
    list_station_files,
    read_station_files,
    stream_station_files,
)
from climaloom.sources.tables import read_lines, read_table
from climaloom.streaming.archives import ArchiveIngest
from climaloom.streaming.feeds import read_feed
from climaloom.streaming.lines import (
    LineUpserts,
    ObservationIngest,
    RunningBaseline,
    RunningDecadeCounts,
)
from climaloom.streaming.reports import (
    DailyRange,
    ExtremeAlerts,
    HeatWaves,
    ReportingSessions,
    WeeklySummary,
)

# Each streaming job with the input table whose schema its Parquet feed has; None stands for station files.
_STREAMING_JOBS = {
    "observations": (ObservationIngest, None),
    "baseline": (RunningBaseline, None),
    "decade-counts": (RunningDecadeCounts, None),
    "archives": (ArchiveIngest, "station_archives"),
    "line-upserts": (LineUpserts, "line_updates"),
    "alerts": (ExtremeAlerts, "daily_reports"),
    "weekly-summary": (WeeklySummary, "daily_reports"),
    "daily-range": (DailyRange, "daily_reports"),
    "sessions": (ReportingSessions, "daily_reports"),
    "heat-waves": (HeatWaves, "daily_reports"),
}
_JOBS_REQUIRING_BASELINE = (RunningDecadeCounts, ExtremeAlerts, HeatWaves)
_REFRESHABLE_TABLES = {
    "lines": LineTable,
    "baseline": StoredBaseline,
    "decade-counts": StoredDecadeCounts,
}

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    """Run one command; a failed job ends it with an exception."""
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("climaloom").setLevel(logging.INFO)
    if args.command is None:
        for name, query in get_all_queries().items():
            print(f"{name:32} {query.__doc__}")
    else:
        args.command(build_session(args.master), args)


def _extract(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack a folder of archives into one file per station."""
    if args.resume:
        resume_extraction(
            find_archives(spark, args.archives),
            list_station_files(spark, args.output),
            args.output,
        )
    else:
        extract_archives(spark, args.archives, args.output)


def _expand(spark: SparkSession, args: argparse.Namespace) -> None:
    """Unpack a folder of archives into a table of lines."""
    expand_archives(find_archives(spark, args.archives), _get_output_store(spark, args))


def _analyse(spark: SparkSession, args: argparse.Namespace) -> None:
    """Score the station files that match a pattern, and store the results."""
    analyse_files(
        spark,
        args.pattern,
        args.output,
        args.format,
        _settings(args),
        dict(args.option),
    )


def _publish(spark: SparkSession, args: argparse.Namespace) -> None:
    """Reload the tables that the report reads from stored results."""
    publish_analysis(_get_input_store(spark, args), _get_output_store(spark, args))


def _report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Build the report from the published tables."""
    build_report(_get_input_store(spark, args), _get_output_store(spark, args))


def _run(spark: SparkSession, args: argparse.Namespace) -> None:
    """Extract, analyse, publish and report in one go."""
    sink = ResultStore(spark, args.sink or args.output, args.format, dict(args.option))
    ArchiveToReportPipeline(
        spark, args.archives, args.output, _settings(args), sink
    ).run(args.only, args.resume)


def _validate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Sort the table of station lines into accepted and quarantined ones."""
    element_codes = read_table(spark, args.data_dir, "element_codes")
    validate_lines(
        read_lines(spark, args.data_dir), element_codes, _get_output_store(spark, args)
    )


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Take a folder of archives into the collections of a database, and check them."""
    load_database(
        spark,
        args.archives,
        args.station_files,
        args.output,
        args.format,
        dict(args.option),
    ).show(50)


def _curate(spark: SparkSession, args: argparse.Namespace) -> None:
    """Store one trusted value per site and day, and all other observations with the reason they were dropped."""
    element_codes = read_table(spark, args.data_dir, "element_codes")
    curate(
        read_lines(spark, args.data_dir), element_codes, _get_output_store(spark, args)
    ).orderBy("decade").show()


def _bulletin(spark: SparkSession, args: argparse.Namespace) -> None:
    """Rank each country's newly reported months among all earlier years."""
    reports, countries = (
        read_table(spark, args.data_dir, name)
        for name in ("daily_reports", "countries")
    )
    write_bulletin(
        read_lines(spark, args.data_dir),
        reports,
        countries,
        _get_output_store(spark, args),
    ).show()


def _release(spark: SparkSession, args: argparse.Namespace) -> None:
    """Publish the corrected lines as one archive per country, with a manifest."""
    write_release(
        read_lines(spark, args.data_dir),
        read_table(spark, args.data_dir, "line_updates"),
        args.output,
    )


def _refresh(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge the line updates into stored lines, baseline or counts, which the first run builds."""
    stored = _REFRESHABLE_TABLES[args.table](spark, args.output)
    if not stored.is_loaded():
        stored.load(read_lines(spark, args.data_dir))
    stored.merge(read_table(spark, args.data_dir, "line_updates"))


def _stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep tables current from the files that land in a folder."""
    job_type, table = _STREAMING_JOBS[args.job]
    inputs = []
    if job_type in _JOBS_REQUIRING_BASELINE:
        store = ResultStore(spark, args.output)
        if args.history:
            store.overwrite(
                "baseline", compute_normals(read_station_files(spark, args.history))
            )
        elif not store.exists("baseline"):
            raise SystemExit(
                f"The first run of {args.job} needs --history, to build the baseline from"
            )
        inputs.append(store.read("baseline"))
    if table:
        feed = read_feed(spark, args.feed, table, args.files_per_batch)
    else:
        feed = stream_station_files(
            spark, f"{args.feed}/{FILE_PATTERN}", args.files_per_batch
        )
    job = job_type(spark, args.output, *inputs)
    job.start(feed, args.interval).awaitTermination()
    job.result().show()


def _query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query on a folder of input tables."""
    result = get_all_queries()[args.name](spark, args.data_dir)
    if args.output:
        result = _get_output_store(spark, args).overwrite(args.name, result)
    result.show()


def _get_input_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    return ResultStore(spark, args.results, args.input_format, dict(args.input_option))


def _get_output_store(spark: SparkSession, args: argparse.Namespace) -> ResultStore:
    return ResultStore(spark, args.output, args.format, dict(args.option))


def _settings(args: argparse.Namespace) -> AnalysisSettings:
    return AnalysisSettings(
        Period(*args.baseline), args.recent_year, args.sample_fraction, args.seed
    )


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="climaloom", description="Climate analytics on daily station records."
    )
    parser.add_argument(
        "--master", help="Spark master; leave it out under spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="COMMAND")
    commands.add_parser("list", help="List the ready-made queries.").set_defaults(
        command=None
    )

    def add(command: Command, *locations: str) -> argparse.ArgumentParser:
        options = commands.add_parser(
            command.__name__.lstrip("_"),
            help=command.__doc__,
            description=command.__doc__,
        )
        options.set_defaults(command=command)
        for location in locations:
            options.add_argument(location)
        return options

    extract, expand, run = (
        add(command, "archives", "output") for command in (_extract, _expand, _run)
    )
    analyse = add(_analyse, "pattern", "output")
    publish, report = (
        add(command, "results", "output") for command in (_publish, _report)
    )
    load = add(_load, "archives", "station_files", "output")
    validate, curation, bulletin = (
        add(command, "data_dir", "output")
        for command in (_validate, _curate, _bulletin)
    )
    add(_release, "data_dir", "output")
    refresh = add(_refresh)
    stream = add(_stream)
    query = add(_query)

    pairs = {
        "nargs": 2,
        "action": "append",
        "default": [],
        "metavar": ("NAME", "VALUE"),
    }
    for options in (
        expand,
        analyse,
        publish,
        report,
        run,
        load,
        validate,
        curation,
        bulletin,
        query,
    ):
        options.add_argument(
            "--format",
            default="parquet",
            help="format of the tables written (default: parquet)",
        )
        options.add_argument(
            "--option", help="an option of that format or its connector", **pairs
        )
    for options in (publish, report):
        options.add_argument(
            "--input-format",
            default="parquet",
            help="format of the tables read (default: parquet)",
        )
        options.add_argument(
            "--input-option", help="an option of that format or its connector", **pairs
        )
    for options in (analyse, run):
        years = (BASELINE_PERIOD.first_year, BASELINE_PERIOD.last_year)
        options.add_argument(
            "--baseline", nargs=2, type=int, default=years, metavar=("FIRST", "LAST")
        )
        options.add_argument("--recent-year", type=int, default=FIRST_RECENT_YEAR)
        options.add_argument(
            "--sample-fraction", type=float, help="analyse only this share of the lines"
        )
        options.add_argument("--seed", type=int, default=SEED)
    extract.add_argument(
        "--resume",
        action="store_true",
        help="write only files that are missing or of another size",
    )
    run.add_argument(
        "--resume", action="store_true", help="skip the stages that have finished"
    )
    run.add_argument(
        "--sink",
        help="folder or database URL for the tables (default: the output folder)",
    )
    run.add_argument(
        "--only",
        nargs="+",
        choices=STAGES,
        default=STAGES,
        help="run just these stages",
    )

    refresh.add_argument("table", choices=_REFRESHABLE_TABLES)
    refresh.add_argument("data_dir")
    refresh.add_argument("output")

    stream.add_argument("job", choices=_STREAMING_JOBS)
    stream.add_argument("feed")
    stream.add_argument("output")
    stream.add_argument(
        "--history", help="pattern of the station files to build the baseline from"
    )
    stream.add_argument(
        "--interval",
        help="such as '1 minute'; without it, stop once the feed is worked off",
    )
    stream.add_argument("--files-per-batch", type=int, default=1000)

    query.add_argument("name", choices=get_all_queries(), metavar="name")
    query.add_argument("data_dir")
    query.add_argument(
        "--output", help="store the result here, as a table of the query's name"
    )
    return parser
