"""Read and write folders of station text files, one `<station id>.dly` per station.

Spark's text reader skips files whose names start with `_` or `.`, fails on names with a colon, and strips byte order
marks. This module therefore lists, splits and reads the files in its own tasks, and Spark splits the text into lines.
"""

from __future__ import annotations

import fnmatch
import hashlib
import itertools
import posixpath
from collections.abc import Iterable, Iterator, Sequence
from functools import reduce
from operator import itemgetter

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    broadcast,
    concat,
    explode_outer,
    expr,
    format_string,
    lit,
    pandas_udf,
    raise_error,
    split,
)

from climaloom.functions.layout import FILE_SUFFIX
from climaloom.operators.lines import parse_lines
from climaloom.plans.shaping import repartition_for_compute
from climaloom.sources.filesystem import (
    Location,
    FileSystemFactory,
    list_files,
    read_chunks,
    write_staged,
)
from climaloom.sources.rows import Rows, map_rows
from climaloom.sources.text_blocks import (
    decode_block,
    iter_line_blocks,
    find_line_start,
)

FILE_PATTERN = f"*{FILE_SUFFIX}"

# Uncompressed files larger than this are split across multiple tasks.
PART_BYTES = 2 << 20

_BINARY_FILE_SCHEMA = (
    "path string, modificationTime timestamp, length bigint, content binary"
)


def read_station_files(spark: SparkSession, pattern: str) -> DataFrame:
    """Read and parse all lines, with their `file_name`, from the files matching a glob such as `folder/*.dly`."""
    folder_pattern, name_pattern = posixpath.split(pattern)
    folders = Location(spark, folder_pattern or ".").matches()
    if not folders:
        raise FileNotFoundError(f"There is no folder {folder_pattern}")
    folder_dfs = (
        read_listed_files(list_station_files(spark, folder, name_pattern), folder)
        for folder in folders
    )
    return reduce(DataFrame.union, folder_dfs)


def stream_station_files(
    spark: SparkSession, pattern: str, files_per_batch: int
) -> DataFrame:
    """Stream parsed lines from files as they arrive in a single folder, like `read_station_files`.

    Spark's file source treats names starting with `_` or `.` as in-progress files. To avoid skipping them silently,
    the stream fails on startup if the folder contains any, or on the next batch if one arrives later.
    Once the file is renamed, the stream can be restarted without data loss.
    """
    folder = posixpath.dirname(pattern) or "."
    name_pattern = posixpath.basename(pattern)
    hidden_files = list_station_files(spark, folder, name_pattern).where(
        "file_name RLIKE '^[._]'"
    )
    message = format_string(
        "A stream would never read %s/%s; give the file another name",
        lit(folder),
        "file_name",
    )
    if first_error := hidden_files.select(message).head():
        raise ValueError(first_error[0])
    reader = spark.readStream.options(
        pathGlobFilter=name_pattern, maxFilesPerTrigger=files_per_batch
    )
    new_files = reader.load(folder, "binaryFile", _BINARY_FILE_SCHEMA).selectExpr(
        "url_decode(replace(_metadata.file_name, '+', '%2B')) AS file_name",
        "length AS size_bytes",
    )
    # Each micro-batch re-evaluates the static side of the join. It never filters rows: it is either empty or raises.
    hidden_file_check = hidden_files.where(raise_error(message).isNull())
    return read_listed_files(
        new_files.join(broadcast(hidden_file_check), "file_name", "left_anti"), folder
    )


def read_listed_files(files: DataFrame, folder: str) -> DataFrame:
    """Read and parse all lines of `files` (`file_name`, `size_bytes`) in `folder`. A missing file fails the read."""
    fs_factory = FileSystemFactory(files.sparkSession)
    uri = Location(files.sparkSession, folder).uri()

    def read_parts(parts: Rows) -> Rows:
        fs, root = fs_factory.open(uri)
        for name, size, part, n_parts in map(dict.values, parts):
            with (fs.open_input_stream if n_parts == 1 else fs.open_input_file)(
                f"{root}/{name}"
            ) as source:
                if n_parts > 1:
                    start, end = (
                        find_line_start(source, size * index // n_parts)
                        for index in (part - 1, part)
                    )
                    source = source.get_stream(start, end - start)
                yield from (
                    {"file_name": name, "text": decode_block(block)}
                    for block in iter_line_blocks(source)
                )

    n_parts = (
        f"IF(file_name RLIKE '[.](gz|bz2|zst)$', 1, size_bytes DIV {PART_BYTES} + 1)"
    )
    parts = files.selectExpr(
        "file_name",
        "size_bytes",
        f"explode(sequence(1, {n_parts})) AS part",
        f"{n_parts} AS n",
    )
    blocks = map_rows(
        repartition_for_compute(parts, "file_name", "part"),
        read_parts,
        "file_name string, text string",
    )
    return parse_lines(
        blocks.select(
            "file_name", explode_outer(split("text", "\n")).alias("line_text")
        )
    )


def list_station_files(
    spark: SparkSession, folder: str, name_pattern: str = FILE_PATTERN
) -> DataFrame:
    """Return the `file_name` and `size_bytes` of each file in `folder` that matches `name_pattern`."""
    fs_factory = FileSystemFactory(spark)
    uri = Location(spark, folder).uri()

    def list_folder(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        files = (
            file
            for file in list_files(*fs_factory.open(uri))
            if fnmatch.fnmatchcase(file[0], name_pattern)
        )
        while page := dict(itertools.islice(files, 10_000)):
            yield pa.record_batch(
                {"file_name": list(page), "size_bytes": list(page.values())}
            )

    return spark.range(1, numPartitions=1).mapInArrow(
        list_folder, "file_name string, size_bytes bigint"
    )


def file_digest(spark: SparkSession, folder: str) -> Column:
    """Return a column with the SHA-256 hex digest of the file in `folder` named by `file_name`."""
    fs_factory = FileSystemFactory(spark)
    uri = Location(spark, folder).uri()

    @pandas_udf("string")
    def digest(file_names: pd.Series) -> pd.Series:
        fs, root = fs_factory.open(uri)

        def hash_file(name: str) -> str:
            with fs.open_input_stream(f"{root}/{name}", compression=None) as stream:
                return hashlib.file_digest(stream, "sha256").hexdigest()

        return file_names.map(hash_file)

    return digest("file_name")


def write_station_files(lines: DataFrame, folder: str, order: Sequence[str]) -> None:
    """Write `line_text` to one file per `file_name`, sorted by `order`, overwriting files with the same name.

    Lines are range-partitioned evenly, so a very large file is sorted and written by many tasks. Only the first and
    last file of a partition can span partitions; those are staged as part files and concatenated in a second step.
    """
    target = Location(lines.sparkSession, folder)
    with target.staging_area() as staging:
        fs_args = FileSystemFactory(lines.sparkSession), target.uri(), staging.uri()
        sorted_lines = lines.repartitionByRange(
            "file_name", *order
        ).sortWithinPartitions("file_name", *order)
        content = sorted_lines.select(
            "file_name", concat("line_text", lit("\n")).alias("content")
        )
        parts = content.mapInArrow(
            lambda batches: _write_range(batches, *fs_args),
            "file_name string, place long, path string",
        )
        grouped = parts.groupBy("file_name").agg(
            expr("sort_array(collect_list(struct(place, path))).path AS paths")
        )
        concatenated = grouped.mapInArrow(
            lambda batches: _concatenate_parts(batches, *fs_args), "file_name string"
        )
        concatenated.write.format("noop").mode("append").save()


def _write_range(
    batches: Iterator[pa.RecordBatch],
    fs_factory: FileSystemFactory,
    target_uri: str,
    staging_uri: str,
) -> Iterator[pa.RecordBatch]:
    (fs, target_dir), (_, staging_dir) = fs_factory.open(target_uri), fs_factory.open(
        staging_uri
    )
    partition_id = TaskContext.get().partitionId()
    boundary_parts = []
    for name, chunks in itertools.groupby(
        _iter_chunks_by_file(batches), key=itemgetter(0)
    ):
        if len(boundary_parts) == 2:
            complete_file = boundary_parts.pop()
            fs.move(complete_file["path"], f"{target_dir}/{complete_file['file_name']}")
        path = write_staged(fs, staging_dir, map(itemgetter(1), chunks))
        boundary_parts.append({"file_name": name, "place": partition_id, "path": path})
    if boundary_parts:
        yield pa.RecordBatch.from_pylist(boundary_parts)


def _iter_chunks_by_file(
    batches: Iterable[pa.RecordBatch],
) -> Iterator[tuple[str, pa.Buffer]]:
    """Yield the file name and a zero-copy Arrow buffer slice for each run of consecutive lines from the same file."""
    for batch in batches:
        content = batch.column("content").cast(pa.large_binary())
        offsets = np.frombuffer(content.buffers()[1], np.int64)[content.offset :]
        runs = pc.run_end_encode(batch.column("file_name"))
        start = 0
        for name, end in zip(
            runs.values.to_pylist(), runs.run_ends.to_pylist(), strict=True
        ):
            if "/" in name:
                raise ValueError(f"{name!r} is not a plain file name")
            yield name, content.buffers()[2][offsets[start] : offsets[end]]
            start = end


def _concatenate_parts(
    batches: Iterator[pa.RecordBatch],
    fs_factory: FileSystemFactory,
    target_uri: str,
    staging_uri: str,
) -> Iterator[pa.RecordBatch]:
    (fs, target_dir), (_, staging_dir) = fs_factory.open(target_uri), fs_factory.open(
        staging_uri
    )
    for batch in batches:
        for file in batch.to_pylist():
            chunks = (
                chunk for path in file["paths"] for chunk in read_chunks(fs, path)
            )
            fs.move(
                write_staged(fs, staging_dir, chunks),
                f"{target_dir}/{file['file_name']}",
            )
        yield batch.select(["file_name"])
