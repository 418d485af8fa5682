"""File system utilities for operations that Spark's readers and writers don't support.

`Location` runs on the driver and uses the session's Hadoop configuration. The other helpers are for Python tasks,
which access the same storage through Arrow's file systems (local, S3, GCS, Azure and HDFS).
"""

from __future__ import annotations

import os
import re
import uuid
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from urllib.parse import unquote, urlsplit

import pyarrow as pa
from pyarrow import fs as arrow_fs
from pyspark.sql import SparkSession

CHUNK_BYTES = 1 << 20

# Maps Hadoop S3 config keys (without the `fs.s3a.` prefix) to Arrow option names.
_S3_SETTINGS = {
    "endpoint": "endpoint_override",
    "endpoint.region": "region",
    "access.key": "access_key",
    "secret.key": "secret_key",
    "session.token": "session_token",
    "assumed.role.arn": "role_arn",
}


class Location:
    """A path on any Hadoop file system available to the Spark session."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
        self._store = self._path.getFileSystem(
            spark._jsparkSession.sessionState().newHadoopConf()
        )

    def __str__(self) -> str:
        return self._path.toString()

    def __truediv__(self, name: str) -> Location:
        return Location(self._spark, f"{self}/{name}")

    def uri(self) -> str:
        """Return the fully qualified URI, which resolves to the same path on every executor."""
        return self._store.makeQualified(self._path).toUri().toASCIIString()

    def exists(self) -> bool:
        return self._store.exists(self._path)

    def size_bytes(self) -> int:
        """Return the size of the file, or the total size of all files in the folder."""
        return self._store.getContentSummary(self._path).getLength()

    def make_folder(self) -> None:
        self._store.mkdirs(self._path)

    def names_descending(self) -> Iterator[str]:
        """Yield the folder's entry names in descending order, or nothing if the folder doesn't exist.

        Hadoop returns glob matches sorted, so a caller that stops early avoids fetching every name.
        """
        children_glob = Location(
            self._spark, re.sub(r"[][*?{}\\]", r"\\\g<0>", str(self)) + "/*"
        )
        entries = self._store.globStatus(children_glob._path) or []
        for index in reversed(range(len(entries))):
            yield entries[index].getPath().getName()

    def matches(self) -> list[str]:
        """Return this path if it exists; otherwise expand it as a glob pattern."""
        if self.exists():
            return [str(self)]
        return [
            entry.getPath().toString()
            for entry in self._store.globStatus(self._path) or []
        ]

    def read_text(self) -> str:
        stream = self._store.open(self._path)
        try:
            return bytes(stream.readAllBytes()).decode()
        finally:
            stream.close()

    def write_text(self, text: str) -> None:
        stream = self._store.create(self._path)
        try:
            stream.write(text.encode())
        finally:
            stream.close()

    def remove_on_exit(self) -> None:
        """Mark the path for deletion on exit. Intended for scratch folders this application has just created."""
        self._store.deleteOnExit(self._path)

    @contextmanager
    def staging_area(self) -> Iterator[Location]:
        """Create a hidden staging subfolder for in-progress files and delete it when the context exits."""
        staging = self / f"_staging-{uuid.uuid4().hex}"
        staging.make_folder()
        try:
            yield staging
        finally:
            self._store.delete(staging._path, True)


class FileSystemFactory:
    """Serializable factory that creates Arrow file systems on executors using the session's S3 configuration."""

    def __init__(self, spark: SparkSession):
        hadoop_conf = spark._jsparkSession.sessionState().newHadoopConf()
        config_keys = (
            *_S3_SETTINGS,
            "connection.ssl.enabled",
            "aws.credentials.provider",
        )
        self._general = {key: hadoop_conf.get(f"fs.s3a.{key}") for key in config_keys}
        self._by_bucket = dict(hadoop_conf.getPropsWithPrefix("fs.s3a.bucket."))

    def open(self, uri: str) -> tuple[arrow_fs.FileSystem, str]:
        """Resolve a `Location.uri` to an Arrow file system and path."""
        scheme, bucket, path, *_ = urlsplit(uri)
        if scheme not in ("s3", "s3a"):
            return arrow_fs.FileSystem.from_uri(uri)
        return arrow_fs.S3FileSystem(**self.s3_options(bucket)), bucket + unquote(path)

    def s3_options(self, bucket: str) -> dict[str, str | bool]:
        """Return the Arrow S3 options for a bucket. As in Hadoop, per-bucket settings override global ones."""
        settings = {
            key: self._by_bucket.get(f"{bucket}.{key}", value) or ""
            for key, value in self._general.items()
        }
        return {
            **{
                option: settings[key]
                for key, option in _S3_SETTINGS.items()
                if settings[key]
            },
            "scheme": (
                "http" if settings["connection.ssl.enabled"] == "false" else "https"
            ),
            "anonymous": settings["aws.credentials.provider"].endswith(
                "AnonymousAWSCredentialsProvider"
            ),
        }


def list_files(fs: arrow_fs.FileSystem, folder: str) -> Iterator[tuple[str, int]]:
    """Yield the name and size of each file in a folder, or nothing if the folder doesn't exist.

    Local and mounted folders are listed lazily. On other file systems, Arrow can only return the full listing at once.
    """
    if not isinstance(fs, arrow_fs.LocalFileSystem):
        entries = fs.get_file_info(arrow_fs.FileSelector(folder, allow_not_found=True))
        yield from ((entry.base_name, entry.size) for entry in entries if entry.is_file)
    elif os.path.isdir(folder):
        with os.scandir(folder) as entries:
            yield from (
                (entry.name, entry.stat().st_size)
                for entry in entries
                if entry.is_file()
            )


def read_chunks(fs: arrow_fs.FileSystem, path: str) -> Iterator[bytes]:
    """Yield the raw bytes of a file in chunks."""
    with fs.open_input_stream(path, compression=None) as stream:
        while chunk := stream.read(CHUNK_BYTES):
            yield chunk


def write_staged(
    fs: arrow_fs.FileSystem, staging_dir: str, chunks: Iterable[bytes | pa.Buffer]
) -> str:
    """Write the chunks to a uniquely named staging file and return its path.

    Callers then move it into place, so a failed or retried task never leaves a partial file at the final path.
    """
    path = f"{staging_dir}/{uuid.uuid4().hex}"
    with fs.open_output_stream(path, compression=None) as stream:
        for chunk in chunks:
            stream.write(chunk)
    return path
