"""Intermediate results, kept in the shared folder that ``spark.checkpoint.dir`` names.

A written table survives the loss of any executor, cuts the lineage of long plans, and gives the
planner true sizes, so that it broadcasts only what really is small.
"""

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import Any
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame, SparkSession

from lapwise.files import ClusterPath

_CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
_scoped_paths: ContextVar[list[ClusterPath] | None] = ContextVar(
    "made_in_scope", default=None
)
_materialized_paths: WeakKeyDictionary[DataFrame, ClusterPath] = WeakKeyDictionary()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors. Only a local session may leave it unset."""
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get(_CHECKPOINT_DIR_KEY, None) or checkpoint_dir
    if not shared_dir:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {_CHECKPOINT_DIR_KEY} to a folder that every executor can reach"
            )
        shared_dir = tempfile.mkdtemp(prefix="lapwise-")
        atexit.register(shutil.rmtree, shared_dir, ignore_errors=True)
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir


def new_temp_path(spark: SparkSession, prefix: str) -> str:
    """Return a unique path in the shared directory."""
    return f"{get_shared_dir(spark)}/{prefix}-{uuid.uuid4().hex}"


def resolve_output_dir(spark: SparkSession, out_dir: str | None) -> str:
    """Return ``out_dir`` if given, otherwise a new path in the shared directory."""
    return out_dir or new_temp_path(spark, "output")


def materialize(
    rows: DataFrame, partition_by: Sequence[str] = (), spark: SparkSession | None = None
) -> DataFrame:
    """Eagerly write ``rows`` to Parquet and return a scan of it, by default in the same session.

    The table lasts until it is released, its :func:`scratch_scope` exits, or the application ends.
    """
    spark = spark or rows.sparkSession
    path = new_temp_path(spark, "scratch")
    location = ClusterPath(spark, path)
    if (tracked_paths := _scoped_paths.get()) is not None:
        tracked_paths.append(location)
    rows.write.partitionBy(*partition_by).parquet(path)
    if tracked_paths is None:
        location.remove_at_exit()
    materialized = spark.read.schema(rows.schema).parquet(path)
    _materialized_paths[materialized] = location
    return materialized


def release(*tables: DataFrame) -> None:
    """Delete tables returned by :func:`materialize`. They must not be read afterwards."""
    for table in tables:
        _materialized_paths.pop(table).remove()


def materialize_with_metrics(
    rows: DataFrame, **aggregates: Column
) -> tuple[DataFrame, dict[str, Any]]:
    """Like :func:`materialize`, but also return the named aggregates over the whole table."""
    materialized = materialize(rows)
    (metrics,) = materialized.agg(
        *[expr.alias(name) for name, expr in aggregates.items()]
    ).collect()
    return materialized, metrics.asDict()


def materialize_step(step: Callable[..., DataFrame], *args: Any) -> DataFrame:
    """Materialize ``step(*args)`` and delete the step's intermediate tables."""
    outer_context = copy_context()
    with scratch_scope():
        return outer_context.run(materialize, step(*args))


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete the tables that this thread materialized inside the block.

    Long-running applications wrap each unit of work in a scope and afterwards read only its
    permanent outputs.
    """
    tracked_paths: list[ClusterPath] = []
    token = _scoped_paths.set(tracked_paths)
    try:
        yield
    finally:
        _scoped_paths.reset(token)
        for path in tracked_paths:
            path.remove()
