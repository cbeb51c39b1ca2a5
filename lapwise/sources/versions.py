"""Atomic commits on a plain file system.

Data is written to a new directory under ``data/`` and committed by adding a small numbered
manifest under ``versions/``. Partial writes are never visible, and nothing is ever overwritten,
so readers of the previous version are unaffected. Concurrent writers are not supported.
"""

import json
import uuid
from typing import Any

from pyspark.sql import SparkSession

from lapwise.files import ClusterPath


class VersionStore:
    """Tracks the committed versions of a table, model or release."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._path = path
        self._number: int | None = None

    def new_name(self) -> str:
        """Generate a unique data directory name, prefixed with the next version number."""
        return f"{self.number() + 1:08d}-{uuid.uuid4().hex[:8]}"

    def folder(self, name: str) -> str:
        return f"{self._path}/data/{name}"

    def number(self) -> int:
        """Return the latest version number, or 0 if nothing has been committed.

        The directory is listed only once, so a long-running stream does not slow down as
        manifests accumulate.
        """
        if self._number is None:
            names = ClusterPath(self._spark, f"{self._path}/versions").names()
            versions = [
                int(name.removesuffix(".json"))
                for name in names
                if name.endswith(".json")
            ]
            self._number = max(versions, default=0)
        while self._manifest(self._number + 1).exists():
            self._number += 1
        return self._number

    def current(self) -> dict[str, Any]:
        version = self.number()
        if not version:
            raise FileNotFoundError(f"Nothing has been published at {self._path}")
        return json.loads(self._manifest(version).read_text())

    def publish(self, manifest: dict[str, Any]) -> None:
        self._manifest(self.number() + 1).create_text(json.dumps(manifest, indent=1))

    def _manifest(self, version: int) -> ClusterPath:
        return ClusterPath(self._spark, f"{self._path}/versions/{version:08d}.json")
