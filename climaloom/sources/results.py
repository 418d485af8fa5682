"""Named result tables that are fully overwritten on each run."""

from __future__ import annotations

import copy
import hashlib
import json
from collections.abc import Iterable, Mapping, Sequence
from functools import partial, reduce

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.types import StructType

from climaloom.plans.concurrency import run_concurrently
from climaloom.plans.lineage import create_scratch_folder
from climaloom.sources.filesystem import Location

# The (connection, table) option names for connectors that take these instead of a path.
_DATABASE_OPTIONS = {
    "mongodb": ("connection.uri", "collection"),
    "jdbc": ("url", "dbtable"),
}

# Text formats don't store column types, so the schema goes in a sidecar file. These options make round trips lossless.
_TEXT_FORMAT_OPTIONS = {
    "json": {},
    "csv": {
        "header": "true",
        "nullValue": "\\N",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
}

# Parquet options for observations. Date columns increase in small steps, so delta encoding (writer v2, dictionary
# disabled) is smaller and faster to write. Nearly every page contains all days, months and elements, so min/max
# statistics on those columns would not help with page skipping.
OBSERVATION_ENCODING = {
    "parquet.writer.version": "v2",
    **{
        f"parquet.enable.dictionary#{column}": "false"
        for column in ("date", "year", "month", "day")
    },
    **{
        f"parquet.column.statistics.enabled#{column}": "false"
        for column in ("month", "day", "element")
    },
}


class ResultStore:
    """Stores tables in a folder, in any Spark file format, or in a database whose connector is on the classpath."""

    def __init__(
        self,
        spark: SparkSession,
        location: str,
        data_format: str = "parquet",
        options: Mapping[str, str] | None = None,
    ):
        self.spark = spark
        self.location = location
        self._format = data_format
        self._options = {**_TEXT_FORMAT_OPTIONS.get(data_format, {}), **(options or {})}
        self._table_prefix = ""
        self._schemas: dict[str, StructType] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> ResultStore:
        """Create an empty temporary store that lasts for the lifetime of the application."""
        return cls(spark, create_scratch_folder(spark))

    def section(self, name: str) -> ResultStore:
        """Return a copy of this store with its own namespace: a subfolder, or a table name prefix for databases."""
        section = copy.copy(self)
        section._schemas = {}
        if self._format in _DATABASE_OPTIONS:
            section._table_prefix += f"{name}_"
        else:
            section.location += f"/{name}"
        return section

    def overlaps(self, other: ResultStore) -> bool:
        """Return whether a table name resolves to the same table in both stores."""
        return self._address("") == other._address("") or (
            self.location == other.location and self._format not in _DATABASE_OPTIONS
        )

    def fingerprint(self) -> str:
        """Return a short hash that identifies the store in logs without exposing connection credentials."""
        return hashlib.sha256(
            json.dumps([self._format, self._address("")], sort_keys=True).encode()
        ).hexdigest()[:12]

    def overwrite(
        self, name: str, df: DataFrame, partition_by: Sequence[str] = ()
    ) -> DataFrame:
        """Overwrite the table and read it back. `partition_by` applies only to file formats."""
        writer = (
            df.write.format(self._format)
            .options(**self._address(name))
            .mode("overwrite")
        )
        if self._format not in _DATABASE_OPTIONS:
            writer = writer.partitionBy(*partition_by).option(
                "mapreduce.fileoutputcommitter.marksuccessfuljobs", True
            )
        writer.save()
        if self._format in _TEXT_FORMAT_OPTIONS:
            self._schema_file(name).write_text(df.schema.json())
        self._schemas[name] = df.schema
        return self.read(name)

    def overwrite_all(self, tables: Mapping[str, DataFrame]) -> None:
        """Overwrite several tables concurrently, raising if any write fails."""
        run_concurrently(
            self.spark,
            *(partial(self.overwrite, name, df) for name, df in tables.items()),
        )

    def read(self, name: str) -> DataFrame:
        """Read a stored table."""
        reader = self.spark.read.format(self._format).options(**self._address(name))
        if self._format in _TEXT_FORMAT_OPTIONS:
            reader = reader.schema(
                StructType.fromJson(json.loads(self._schema_file(name).read_text()))
            )
        elif name in self._schemas and self._format != "jdbc":
            reader = reader.schema(self._schemas[name])
        return reader.load()

    def exists(self, name: str) -> bool:
        """Return whether the table exists. A folder left by an incomplete write is treated as missing."""
        if self._format in _TEXT_FORMAT_OPTIONS:
            return self._schema_file(name).exists()
        if self._format in ("parquet", "orc", "avro"):
            return Location(self.spark, f"{self.location}/{name}/_SUCCESS").exists()
        try:
            return bool(self.read(name).columns)
        except AnalysisException:
            return False

    def row_counts(self, names: Iterable[str]) -> dict[str, int]:
        """Return the current row count of each table."""
        names = list(names)
        labelled_dfs = (
            self.read(name).select(lit(name).alias("name")) for name in names
        )
        counts = dict(
            reduce(DataFrame.union, labelled_dfs).groupBy("name").count().collect()
        )
        return {name: counts.get(name, 0) for name in names}

    def preview(self, name: str, order_by: Sequence[str], n_rows: int) -> str:
        """Format the first `n_rows` rows of the table as text for logging."""
        first_rows = self.read(name).orderBy(*order_by).limit(n_rows).toArrow()
        return first_rows.to_pandas(integer_object_nulls=True).to_string(index=False)

    def _address(self, name: str) -> dict[str, str]:
        if self._format in _DATABASE_OPTIONS:
            connection_option, table_option = _DATABASE_OPTIONS[self._format]
            return {
                **self._options,
                connection_option: self.location,
                table_option: self._table_prefix + name,
            }
        return {**self._options, "path": f"{self.location}/{name}"}

    def _schema_file(self, name: str) -> Location:
        return Location(self.spark, f"{self.location}/{name}/_schema.json")
