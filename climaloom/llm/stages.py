"""Run a pipeline over a corpus, checkpointing each stage so that a failed run resumes from the interrupted stage."""

from __future__ import annotations

import itertools
import json
import logging
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession

from climaloom.llm.tables import read_table
from climaloom.sources.filesystem import Location

log = logging.getLogger(__name__)

Stage = tuple[str, Callable[[SparkSession, DataFrame, str], DataFrame]]


class StageTable(NamedTuple):
    stage: str
    path: str
    n_rows: int


def write_stages(
    spark: SparkSession, stages: Sequence[Stage], data_dir: str, output: str
) -> list[StageTable]:
    """Run the stages on the documents in `data_dir`, writing each result as Parquet to `output/<stage>/attempt-<n>`.

    Completed stages are read back instead of rerun. Partial output from a failed attempt is ignored and left in place.
    An output directory created with a different data directory or stage names is rejected. Changes to table contents
    or stage logic are not detected, so use a new output directory for those.
    """
    _claim_output_dir(
        Location(spark, output),
        {
            "data": Location(spark, data_dir).uri(),
            "stages": [name for name, _ in stages],
        },
    )
    docs = read_table(spark, data_dir, "documents")
    tables = []
    for name, stage in stages:
        attempt_dir = _resolve_attempt_dir(Location(spark, output) / name)
        if not attempt_dir.exists():
            writer = stage(spark, docs, data_dir).write.option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
            writer.parquet(str(attempt_dir))
        docs = spark.read.parquet(str(attempt_dir))
        tables.append(StageTable(name, str(attempt_dir), docs.count()))
        log.info("%s: %s holds %d rows", *tables[-1])
    return tables


def _claim_output_dir(output: Location, manifest: dict) -> None:
    manifest_path = output / "run.json"
    if not manifest_path.exists():
        manifest_path.write_text(json.dumps(manifest))
    elif (existing_manifest := json.loads(manifest_path.read_text())) != manifest:
        raise ValueError(f"{output} belongs to another run: {existing_manifest}")


def _resolve_attempt_dir(stage_dir: Location) -> Location:
    attempt_dirs = (stage_dir / f"attempt-{number}" for number in itertools.count(1))
    return next(
        path
        for path in attempt_dirs
        if not path.exists() or (path / "_SUCCESS").exists()
    )
