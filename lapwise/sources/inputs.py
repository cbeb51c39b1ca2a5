"""Readers for the input tables at ``<data_dir>/<table>.parquet`` (a Parquet file or directory)."""

import copy
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.files import ClusterPath
from lapwise.sources.schemas import FACTOR_SHEET_SCHEMA, SCHEMAS, check_schema

# Caps the micro-batch size when processing a backlog, to limit the work lost on failure.
BATCH_BYTES_PER_CORE = 128 * 1024 * 1024


class DuplicateKeyError(ValueError):
    """Raised when a table has more than one row for a key that must be unique."""


def require_unique(df: DataFrame, key: Sequence[str], table: str) -> DataFrame:
    """Return ``df`` after validating that ``key`` is unique, since duplicates fan out joins."""
    duplicate = df.groupBy(*key).count().where(F.col("count") > 1).first()
    if duplicate:
        raise DuplicateKeyError(f"{table} repeats a key: {duplicate.asDict()}")
    return df


def read_factor_sheet(spark: SparkSession, path: str) -> DataFrame:
    """Read analyst-supplied factors from Parquet or from a ``.csv`` file with a header."""
    reader = spark.read.schema(FACTOR_SHEET_SCHEMA)
    if path.endswith(".csv"):
        return reader.csv(path, header=True, enforceSchema=False, mode="FAILFAST")
    check_schema("factor sheet", spark.read.parquet(path).schema, FACTOR_SHEET_SCHEMA)
    return reader.parquet(path)


def spread(df: DataFrame, key: str) -> DataFrame:
    """Repartition by ``key`` for CPU-heavy work if there are fewer input files than cores."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    return df.repartition(num_cores, key) if len(df.inputFiles()) < num_cores else df


def _table_property(name: str) -> cached_property:
    return cached_property(lambda data: data.read(name))


class RaceData:
    """The input tables in a data directory. Each is loaded and schema-checked on first access."""

    laps = _table_property("laps")
    calendar = _table_property("calendar")
    qualifying = _table_property("qualifying")
    race_results = _table_property("race_results")
    team_points = _table_property("team_points")
    driver_team = _table_property("driver_team")
    session_pairs = _table_property("session_pairs")
    forecast_payloads = cached_property(
        lambda data: spread(data.read("forecast_payloads"), "payload_id")
    )
    event_requests = _table_property("event_requests")
    lap_corrections = _table_property("lap_corrections")

    def __init__(self, spark: SparkSession, data_dir: str):
        self.spark = spark
        self.data_dir = data_dir

    def path(self, table: str) -> str:
        return f"{self.data_dir}/{table}.parquet"

    def read(self, table: str) -> DataFrame:
        """Read a table with its declared schema.

        The stored schema is validated first, because Spark would silently fill a declared column
        with nulls if it is missing from the files.
        """
        check_schema(table, self.spark.read.parquet(self.path(table)).schema)
        return self.spark.read.schema(SCHEMAS[table]).parquet(self.path(table))

    def check(self, tables: Sequence[str]) -> None:
        """Validate the tables eagerly, so that a job fails before it writes any output."""
        for table in tables:
            getattr(self, table)

    def state(self, tables: Sequence[str]) -> str:
        """Return a fingerprint of the tables' file paths, sizes and modification times."""
        reader = self.spark.read.format("binaryFile").option(
            "recursiveFileLookup", True
        )
        file_hash = F.xxhash64("path", "length", "modificationTime")
        fingerprint = reader.load([self.path(table) for table in tables]).agg(
            F.bit_xor(file_hash)
        )
        return f"{(fingerprint.first()[0] or 0) % 2**64:016x}"

    def stream(self, table: str) -> DataFrame:
        """Read a table's existing and newly arriving files as a stream with the declared schema."""
        location = ClusterPath(self.spark, self.path(table))
        if location.size():
            self.check([table])
        reader = self.spark.readStream.schema(SCHEMAS[table]).options(
            maxBytesPerTrigger=BATCH_BYTES_PER_CORE
            * self.spark.sparkContext.defaultParallelism,
            # By default Spark ignores a new file whose timestamp is over a week old.
            maxFileAge="36500d",
        )
        if location.is_file():
            # The file source only accepts a single file as a glob pattern.
            return reader.parquet(f"{self.data_dir}/{{{table}.parquet}}")
        return reader.parquet(self.path(table))

    def replacing(self, **tables: DataFrame) -> "RaceData":
        """Return a copy with the given tables overridden, e.g. corrected laps for raw laps."""
        for name, df in tables.items():
            check_schema(name, df.schema)
        updated = copy.copy(self)
        vars(updated).update(tables)
        return updated
