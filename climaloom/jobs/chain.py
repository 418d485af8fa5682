"""End-to-end pipeline from archives to report, in four stages that exchange data through storage.

The extract stage writes to `station_files` under the output folder and lists those files in `extracted_files`. The
other stages write to the `analysis`, `published` and `report` sections of the sink, which defaults to the same folder.
`run_log.json` records each stage's status and counts so that an interrupted run can resume.
"""

from __future__ import annotations

import json
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from climaloom.jobs.analyse import DEFAULT_SETTINGS, AnalysisSettings, analyse_lines
from climaloom.jobs.extract import extract_archives
from climaloom.jobs.publish import publish_analysis
from climaloom.jobs.report import build_report
from climaloom.sources.filesystem import Location
from climaloom.sources.results import ResultStore
from climaloom.sources.station_files import read_listed_files

log = logging.getLogger(__name__)

STAGES = ("extract", "analyse", "publish", "report")


class ArchiveToReportPipeline:
    """Resumable pipeline for one archive folder and one output folder. Exposes its result stores as attributes."""

    def __init__(
        self,
        spark: SparkSession,
        archive_folder: str,
        output_folder: str,
        settings: AnalysisSettings = DEFAULT_SETTINGS,
        sink: ResultStore | None = None,
    ):
        self._spark = spark
        self._archive_folder = archive_folder
        self._settings = settings
        self._run_log = Location(spark, f"{output_folder}/run_log.json")
        self.station_files = f"{output_folder}/station_files"
        self._own_tables = ResultStore(spark, output_folder)
        self._sink = sink or self._own_tables
        self.analysis, self.published, self.report = map(
            self._sink.section, ("analysis", "published", "report")
        )

    def run(
        self, stages: Sequence[str] = STAGES, resume: bool = False
    ) -> dict[str, dict]:
        """Run the selected stages in order and return the run log. A stage failure raises and aborts the run.

        With `resume`, a stage is skipped if it finished with the same input and no upstream stage has run since.
        """
        if unknown := set(stages) - set(STAGES):
            raise ValueError(f"Unknown stages {sorted(unknown)}; choose from {STAGES}")
        for stage in (stage for stage in STAGES if stage in stages):
            record = self.records().get(stage, {})
            if (
                resume
                and record.get("status") == "finished"
                and record["input"] == self._input_of(stage)
            ):
                log.info("Stage %s is already finished", stage)
            else:
                self._run_stage(stage)
        return self.records()

    def records(self) -> dict[str, dict]:
        """Return the run log record of each stage that has not been invalidated.

        Each record has `status` and `input`, plus `counts` and `seconds` on success or `error` on failure.
        """
        if not self._run_log.exists():
            return {}
        try:
            return json.loads(self._run_log.read_text())
        except json.JSONDecodeError:
            log.warning("The run log was cut short, so no stage counts as finished")
            return {}

    def _run_stage(self, stage: str) -> None:
        runners = {
            "extract": self._extract,
            "analyse": self._analyse,
            "publish": self._publish,
            "report": self._report,
        }
        start_time = time.monotonic()
        self._record(stage, status="running")
        try:
            counts = runners[stage]()
        except Exception as error:
            self._record(stage, status="failed", error=str(error))
            raise
        self._record(
            stage,
            status="finished",
            counts=counts,
            seconds=round(time.monotonic() - start_time, 1),
        )

    def _record(self, stage: str, **outcome) -> None:
        """Record the stage's outcome and invalidate downstream stages, which depend on its previous output."""
        upstream = {
            name: record
            for name, record in self.records().items()
            if name in STAGES[: STAGES.index(stage)]
        }
        self._run_log.write_text(
            json.dumps(
                {**upstream, stage: {"input": self._input_of(stage), **outcome}},
                indent=2,
            )
        )
        log.info("Stage %s: %s", stage, outcome)

    def _input_of(self, stage: str) -> str:
        return (
            self._archive_folder
            if stage == "extract"
            else f"{self._settings} into {self._sink.fingerprint()}"
        )

    def _extract(self) -> dict[str, int]:
        result = extract_archives(self._spark, self._archive_folder, self.station_files)
        self._own_tables.overwrite("extracted_files", result.written)
        return {
            "written": result.n_written,
            "in_folder": result.n_in_folder,
            "broken_archives": result.n_broken_archives,
        }

    def _analyse(self) -> dict[str, int]:
        """Analyse the files listed in `extracted_files`, ignoring stale files from earlier runs."""
        lines = read_listed_files(
            self._own_tables.read("extracted_files"), self.station_files
        )
        return analyse_lines(lines, self.analysis, self._settings)

    def _publish(self) -> dict[str, int]:
        return publish_analysis(self.analysis, self.published)

    def _report(self) -> dict[str, int]:
        return self.report.row_counts(build_report(self.published, self.report))
