"""Helpers for starting streaming queries and merging micro-batches into stored tables."""

import threading
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapwise.distributed.joins import lookup, filter_by_races, filter_to_key_range
from lapwise.distributed.ordered import with_row_number
from lapwise.distributed.workspace import materialize, scratch_scope
from lapwise.sources.tables import StoredTable

_STATE_STORE_DEFAULTS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}
_query_start_lock = threading.Lock()


def start(
    stream: DataFrame,
    write_batch: Callable[[DataFrame, int], object],
    path: str,
    every: str | None,
) -> StreamingQuery:
    """Start a query that calls ``write_batch(batch, batch_id)``, which must be idempotent.

    If ``every`` is a trigger interval such as ``"30 seconds"``, the query runs until stopped.
    Otherwise it processes the available data and terminates. It checkpoints to
    ``<path>.checkpoint``.

    Late data is always accepted, so there is no watermark to evict aggregation state. Unless the
    session overrides it, state is stored off-heap in RocksDB with changelog checkpointing.
    """

    def process_batch(batch: DataFrame, batch_id: int) -> None:
        with scratch_scope():
            write_batch(batch, batch_id)

    trigger = {"processingTime": every} if every else {"availableNow": True}
    writer = (
        stream.writeStream.outputMode("update")
        .foreachBatch(process_batch)
        .trigger(**trigger)
        .option("checkpointLocation", f"{path}.checkpoint")
    )
    conf = stream.sparkSession.conf
    with _query_start_lock:
        unset_keys = [
            key for key in _STATE_STORE_DEFAULTS if conf.get(key, None) is None
        ]
        for key in unset_keys:
            conf.set(key, _STATE_STORE_DEFAULTS[key])
        try:
            return writer.start()
        finally:
            for key in unset_keys:
                conf.unset(key)


def start_aggregation(
    aggregates: DataFrame,
    merge: Callable[[DataFrame], object],
    path: str,
    every: str | None,
) -> StreamingQuery:
    """Run a streaming aggregation via :func:`start`, calling ``merge`` with each batch's updates.

    Spark disables adaptive query execution in stateful queries. The updated rows are materialized
    in the caller's session, where skew join handling can still split a hot race key.
    """
    spark = aggregates.sparkSession
    return start(
        aggregates, lambda batch, _: merge(materialize(batch, spark=spark)), path, every
    )


def append_new(table: StoredTable, df: DataFrame, key: Sequence[str]) -> StoredTable:
    """Append the distinct rows of ``df`` whose ``key`` is not already in the table.

    Deduplicating against the table itself drops arbitrarily late duplicates without unbounded
    streaming state. Only the races and partitions present in ``df`` are checked.
    """
    if not table.exists():
        return table.append(df.distinct())
    incoming = materialize(df.distinct())
    existing = table.read()
    for column in table.partition_by:
        existing = filter_to_key_range(existing, incoming, column)
    return table.append(
        incoming.join(
            filter_by_races(existing.select(*key), incoming), key, "left_anti"
        )
    )


def rerank_incrementally(
    updates: DataFrame,
    table: StoredTable,
    group_key: Sequence[str],
    sort_key: Column,
    rank_col: str,
    follow_leader: bool = False,
) -> DataFrame:
    """Return ``updates`` and the stored rows whose rank may change, with ``rank_col`` recomputed.

    ``sort_key`` is a struct that must be unique within each group. An update only affects rows
    between its old and new sort key, while an insert affects every row after it. Rows ahead of the
    affected range are only counted, and their minimum ``sort_key`` is added as ``ahead_best``.
    With ``follow_leader``, a change in first place returns the entire group.
    """
    existing = (
        filter_to_key_range(table.read(), updates, "race_id")
        if table.exists()
        else updates.limit(0)
    )
    existing = existing.select(*updates.columns)
    replaced = existing.join(updates, table.key, "left_semi")
    affected_ranges = (
        updates.withColumn("added", F.lit(1))
        .unionByName(replaced.withColumn("added", F.lit(-1)))
        .groupBy(*group_key)
        .agg(
            F.min(sort_key).alias("low"),
            F.max(sort_key).alias("high"),
            F.sum("added").alias("added"),
        )
    )
    preceding_stats = (
        lookup(existing, affected_ranges, group_key, "inner")
        .where(sort_key < F.col("low"))
        .groupBy(*group_key)
        .agg(F.count("*").alias("n_ahead"), F.min(sort_key).alias("ahead_best"))
    )
    affected_ranges = materialize(
        affected_ranges.join(preceding_stats, list(group_key), "left")
    )
    is_open_ended = (F.col("added") > 0) | (F.col("n_ahead").isNull() & follow_leader)
    affected_rows = (
        lookup(existing, affected_ranges, group_key, "inner")
        .where(
            (sort_key >= F.col("low")) & ((sort_key <= F.col("high")) | is_open_ended)
        )
        .select(*updates.columns)
        .join(updates, table.key, "left_anti")
    )
    ranked = with_row_number(
        updates.unionByName(affected_rows), group_key, [sort_key], rank_col
    )
    new_rank = (F.col(rank_col) + F.zeroifnull("n_ahead")).cast("int").alias(rank_col)
    return lookup(ranked, affected_ranges, group_key).select(
        *updates.columns, new_rank, "ahead_best"
    )


def await_output_table(
    spark: SparkSession, query: StreamingQuery, table_path: str
) -> DataFrame:
    """Wait for the query to terminate and return its output table."""
    query.awaitTermination()
    return StoredTable.open(spark, table_path).read()
