"""Exports for downstream tools: plain Parquet, CSV or JSON Lines, partitioned by season."""

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from lapwise.files import ClusterPath

FORMAT_OPTIONS = {
    "parquet": {},
    # These options preserve quotes, line breaks and surrounding whitespace on a round trip.
    "csv": {
        "header": "true",
        "escape": '"',
        "multiLine": "true",
        "lineSep": "\n",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
    },
    "json": {},
}


def export_seasons(
    df: DataFrame, path: str, file_format: str, emptied: list[int]
) -> None:
    """Overwrite the season partitions in ``df``, truncate those in ``emptied``, keep the rest."""
    options = FORMAT_OPTIONS[file_format]
    df.hint("rebalance", "season").write.save(
        path,
        file_format,
        "overwrite",
        "season",
        partitionOverwriteMode="dynamic",
        **options,
    )
    for season in emptied:
        partition_path = f"{path}/season={season}"
        if ClusterPath(df.sparkSession, partition_path).exists():
            df.drop("season").limit(0).write.save(
                partition_path, file_format, "overwrite", **options
            )


def read_export(
    spark: SparkSession, path: str, file_format: str, schema: StructType
) -> DataFrame:
    """Read all season partitions of an export with the given schema."""
    reader = (
        spark.read.schema(schema)
        .format(file_format)
        .options(**FORMAT_OPTIONS[file_format])
    )
    if file_format == "csv":
        # An unquoted empty field is always null. Setting nullValue to a sentinel that cannot
        # occur stops Spark from also reading quoted empty strings as null.
        reader = reader.option("nullValue", uuid.uuid4().hex)
    return reader.load(path).select(*schema.names)
