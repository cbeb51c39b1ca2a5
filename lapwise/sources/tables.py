"""Output tables with atomic overwrite and upsert, without the extra JARs of a table format.

An upsert writes only the incoming rows, so its cost scales with the change, not the table size.
Writes are merged on read: all rows for a key come from the latest write that contains that key.
Rows in a large base part (the first write) that no later delta affects are read without a shuffle.

A long-running writer, such as a stream, deletes its own superseded directories after a retention
period. It never deletes data written by an earlier run.
"""

from collections.abc import Sequence
from dataclasses import asdict, dataclass
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from lapwise.distributed.joins import lookup, split_by_bloom_filter
from lapwise.files import ClusterPath
from lapwise.sources.schemas import SchemaError
from lapwise.sources.versions import VersionStore

MAX_PARTS = 16
KEPT_VERSIONS = 16
# A base part below this size is cheaper to shuffle than to scan twice for a Bloom filter split.
MIN_SIFTED_BYTES = 4 * 1024 * 1024


@dataclass(frozen=True)
class _Part:
    """A single write: a data directory and an optional directory of tombstones (deleted keys)."""

    rows: str
    withdrawn: str | None
    size: int


class StoredTable:
    """A versioned table at ``path``. ``key`` identifies a row or a group of rows, e.g. a race."""

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        partition_by: Sequence[str] = (),
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.partition_by = list(partition_by)
        self._versions = VersionStore(spark, path)
        self._last_named: dict[str, int] = {}
        self._last_write: tuple[StructType, _Part] | None = None

    @classmethod
    def open(cls, spark: SparkSession, path: str) -> "StoredTable":
        """Open an existing table with the key and partitioning recorded in its manifest."""
        layout = VersionStore(spark, path).current()["layout"]
        return cls(spark, path, layout["key"], layout["partition_by"])

    def exists(self) -> bool:
        return self._versions.number() > 0

    def read(self) -> DataFrame:
        """Return the current snapshot, readable for at least ``KEPT_VERSIONS`` more writes."""
        return self._combined(*self._state())

    def split(self, updates: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split the table into rows that ``updates`` or earlier upserts may affect, and the rest.

        The first result is about the size of the changes, so it can be materialized. The second is
        a shuffle-free scan of the base part, and remains valid after ``updates`` is upserted.
        """
        schema, (base, *deltas) = self._state()
        key_dfs = [self._rows(schema, part).select(*self.key) for part in deltas]
        key_dfs += [self._withdrawn(schema, part) for part in deltas if part.withdrawn]
        keys = _union([updates.select(*self.key), *key_dfs])
        affected, unaffected = split_by_bloom_filter(
            self._rows(schema, base), keys, self.key
        )
        if deltas:
            # As in read(), rows with a null key column are only kept from the base part.
            upserted = self._combined(schema, deltas).dropna(subset=self.key)
            affected = upserted.unionByName(
                affected.join(_union(key_dfs), self.key, "left_anti")
            )
        return affected, unaffected

    def just_written(self) -> DataFrame:
        """Read the rows of this writer's last write directly from their files, without merging."""
        if self._last_write is None:
            raise ValueError(f"This writer has not written to {self.path} yet")
        return self._rows(*self._last_write)

    def replace(self, df: DataFrame) -> "StoredTable":
        """Overwrite the table with ``df``."""
        part = self._write(df, None)
        self._last_write = df.schema, part
        self._publish(df.schema, [part])
        return self

    def upsert(self, df: DataFrame, withdraw: DataFrame | None = None) -> "StoredTable":
        """Replace the existing rows for every key in ``df``, leaving other keys unchanged.

        Existing rows for keys in ``withdraw`` are deleted even if ``df`` has no replacements.
        """
        if not self.key:
            raise ValueError(f"{self.path} has no key to upsert by")
        return self._add(df, withdraw)

    def append(self, df: DataFrame) -> "StoredTable":
        """Append ``df`` to a table that has no key."""
        if self.key:
            raise ValueError(f"{self.path} has a key, so rows must be upserted")
        return self._add(df, None)

    def _add(self, df: DataFrame, withdraw: DataFrame | None) -> "StoredTable":
        if not self.exists():
            return self.replace(df)
        if (stored_key := self._versions.current()["layout"]["key"]) != self.key:
            raise SchemaError(f"{self.path} has the key {stored_key}, not {self.key}")
        schema, parts = self._state()
        if dict(df.dtypes) != {
            field.name: field.dataType.simpleString() for field in schema
        }:
            raise SchemaError(
                f"{self.path} holds {schema.simpleString()}, not {df.dtypes}"
            )
        parts.append(self._write(df.select(*schema.names), withdraw))
        self._last_write = schema, parts[-1]
        if len(parts) > MAX_PARTS:
            parts = self._compacted(schema, parts)
        self._publish(schema, parts)
        return self

    def _state(self) -> tuple[StructType, list[_Part]]:
        manifest = self._versions.current()
        return StructType.fromJson(manifest["schema"]), [
            _Part(**p) for p in manifest["parts"]
        ]

    def _publish(self, schema: StructType, parts: list[_Part]) -> None:
        layout = {"key": self.key, "partition_by": self.partition_by}
        self._versions.publish(
            {
                "parts": [asdict(p) for p in parts],
                "layout": layout,
                "schema": schema.jsonValue(),
            }
        )
        self._reclaim({name for part in parts for name in (part.rows, part.withdrawn)})

    def _reclaim(self, referenced_dirs: set[str | None]) -> None:
        """Delete directories created by this writer that no retained version references."""
        version = self._versions.number()
        for name, last_referenced_version in list(self._last_named.items()):
            if name in referenced_dirs:
                self._last_named[name] = version
            elif version - last_referenced_version > KEPT_VERSIONS:
                ClusterPath(self.spark, self._versions.folder(name)).remove()
                del self._last_named[name]

    def _own_folder(self, name: str) -> str:
        self._last_named[name] = self._versions.number()
        return self._versions.folder(name)

    def _write(self, df: DataFrame, withdraw: DataFrame | None) -> _Part:
        name = self._versions.new_name()
        part_path = self._own_folder(name)
        if self.partition_by:
            df = df.hint("rebalance", *self.partition_by)
        df.write.partitionBy(*self.partition_by).parquet(part_path)
        tombstone_dir = None
        if withdraw is not None:
            tombstone_dir = f"{name}-withdrawn"
            withdraw.select(*self.key).distinct().write.parquet(
                self._own_folder(tombstone_dir)
            )
        return _Part(name, tombstone_dir, ClusterPath(self.spark, part_path).size())

    def _rows(self, schema: StructType, part: _Part) -> DataFrame:
        part_path = self._versions.folder(part.rows)
        return self.spark.read.schema(schema).parquet(part_path).select(*schema.names)

    def _withdrawn(self, schema: StructType, part: _Part) -> DataFrame:
        key_schema = StructType([schema[name] for name in self.key])
        return self.spark.read.schema(key_schema).parquet(
            self._versions.folder(part.withdrawn)
        )

    def _combined(self, schema: StructType, parts: list[_Part]) -> DataFrame:
        if len(parts) == 1 or not self.key:
            return _union([self._rows(schema, part) for part in parts])
        part_dfs, key_dfs = [], []
        for index, part in enumerate(parts):
            part_dfs.append(self._rows(schema, part).withColumn("_part", F.lit(index)))
            if index > 0:
                key_dfs.append(part_dfs[-1].select(*self.key, "_part"))
            if part.withdrawn:
                key_dfs.append(
                    self._withdrawn(schema, part).withColumn("_part", F.lit(index))
                )
        latest_parts = (
            _union(key_dfs).groupBy(*self.key).agg(F.max("_part").alias("_newest"))
        )
        unaffected_dfs = []
        if parts[0].size > max(
            MIN_SIFTED_BYTES, 2 * sum(part.size for part in parts[1:])
        ):
            part_dfs[0], unaffected = split_by_bloom_filter(
                part_dfs[0], _union(key_dfs), self.key
            )
            unaffected_dfs.append(unaffected)
        is_current = F.col("_part") == F.coalesce("_newest", F.lit(0))
        current = lookup(_union(part_dfs), latest_parts, self.key).where(is_current)
        return _union([df.select(*schema.names) for df in (current, *unaffected_dfs)])

    def _compacted(self, schema: StructType, parts: list[_Part]) -> list[_Part]:
        """Compact recent parts, skipping older ones larger than all later parts combined."""
        sizes = [part.size for part in parts]
        num_skipped = 0
        while num_skipped < MAX_PARTS // 2 and sizes[num_skipped] > sum(
            sizes[num_skipped + 1 :]
        ):
            num_skipped += 1
        to_compact = parts[num_skipped:]
        tombstone_dfs = [
            self._withdrawn(schema, part) for part in to_compact if part.withdrawn
        ]
        tombstones = _union(tombstone_dfs) if num_skipped and tombstone_dfs else None
        return [
            *parts[:num_skipped],
            self._write(self._combined(schema, to_compact), tombstones),
        ]


def _union(dfs: list[DataFrame]) -> DataFrame:
    return reduce(DataFrame.unionByName, dfs)


def store(df: DataFrame, path: str, key: Sequence[str] = ()) -> DataFrame:
    """Overwrite the table at ``path`` with ``df`` and read it back."""
    return StoredTable(df.sparkSession, path, key).replace(df).read()


def store_races(df: DataFrame, path: str, races: DataFrame | None) -> DataFrame:
    """Write a per-race result and return the stored rows for the races it covers.

    A full refresh (``races`` is None) overwrites the table. Otherwise, only the rows for
    ``races`` are replaced.
    """
    if races is None:
        return store(df, path, ["race_id"])
    table = StoredTable(df.sparkSession, path, ["race_id"]).upsert(df, withdraw=races)
    return lookup(table.read(), races, ["race_id"], "left_semi")
