"""Joins and per-key aggregations that tolerate skewed keys, such as laps keyed by race."""

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize, materialize_with_metrics
from lapwise.keys import RACE_KEY

MAX_LISTED_VALUES = 1000
MAX_BROADCAST_RACES = 2_000_000
# Bloom filter size in 64-bit words. The false positive rate is about 4% at four million keys.
SIEVE_WORDS = 2**19


def _key_hash(rows: DataFrame, on: Sequence[str]) -> Column:
    """Hash the join key, casting to the column types of ``rows`` so hashes match across tables."""
    schema = rows.schema
    return F.xxhash64(
        *[F.col(name).cast(schema[name].dataType.simpleString()) for name in on]
    )


def lookup(
    rows: DataFrame, table: DataFrame, on: Sequence[str], how: str = "left"
) -> DataFrame:
    """Join ``rows`` to a lookup ``table`` with one row per key, tolerating key skew.

    Lookup tables here are unbounded in size, so there is no broadcast hint: Spark broadcasts small
    tables itself, and otherwise shuffles and splits skewed partitions. However, it skips that
    skew-join optimization when the join shares its partitioning with an adjacent operator, as
    happens when ``table`` was aggregated by the same key. Adding the key's hash to the join key
    gives the join its own partitioning, which keeps the optimization available and lets both
    sides be sorted by a single number.
    """
    key_hash = _key_hash(rows, on)
    return (
        rows.withColumn("_hash", key_hash)
        .join(table.withColumn("_hash", key_hash), ["_hash", *on], how)
        .drop("_hash")
    )


def disable_broadcast(table: DataFrame) -> DataFrame:
    """Hint a sort-merge join so that the next join of ``table`` broadcasts neither side.

    A broadcast is first collected on the driver, a cost that a loop would pay on every iteration.
    """
    return table.hint("merge")


def with_group_aggregates(
    rows: DataFrame, group_cols: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Add per-group aggregates to each row without shuffling a whole group into one task.

    ``rows`` is read twice, so materialize it first if it is expensive to compute.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    return lookup(rows, rows.groupBy(*group_cols).agg(*agg_exprs), group_cols)


def collect_chunked_lists(
    rows: DataFrame, group_cols: Sequence[str], column: str
) -> DataFrame:
    """Collect ``column`` into an array per group, splitting large groups across several rows."""
    n_chunks = F.ceil(F.count("*") / MAX_LISTED_VALUES)
    large_groups = (
        rows.groupBy(*group_cols)
        .agg(n_chunks.alias("_n_lists"))
        .where(F.col("_n_lists") > 1)
    )
    return (
        lookup(rows, large_groups, group_cols)
        .groupBy(*group_cols, F.pmod(F.xxhash64(column), "_n_lists").alias("_list"))
        .agg(F.collect_list(column).alias(column))
        .drop("_list")
    )


def keep_latest_per_key(
    rows: DataFrame, key: Sequence[str], order_by: Sequence[Column | str]
) -> DataFrame:
    """Keep the row with the highest ``order_by`` per key. Each task shuffles one row per key."""
    payload = F.struct(*[column for column in rows.columns if column not in key])
    latest = rows.groupBy(*key).agg(
        F.max_by(payload, F.struct(*order_by)).alias("newest")
    )
    return latest.select(*key, "newest.*").select(*rows.columns)


def get_column_bounds(rows: DataFrame, column: str) -> tuple[Column, Column]:
    """Return a column's minimum and maximum as literals, which are null for empty input.

    Unlike a join, a filter on literals is pushed down to the scan, which can then skip files.
    The bounds are collected as strings because Python would convert timestamps to its own time zone.
    """
    data_type = rows.schema[column].dataType
    lower, upper = rows.agg(
        F.min(column).cast("string"), F.max(column).cast("string")
    ).first()
    return F.lit(lower).cast(data_type), F.lit(upper).cast(data_type)


def filter_to_key_range(table: DataFrame, batch: DataFrame, column: str) -> DataFrame:
    """Prune a large ``table`` to the range that the join key ``column`` spans in ``batch``."""
    return table.where(F.col(column).between(*get_column_bounds(batch, column)))


def split_by_bloom_filter(
    table: DataFrame, batch: DataFrame, on: Sequence[str]
) -> tuple[DataFrame, DataFrame]:
    """Split a large ``table``, unshuffled, into rows that may match ``batch`` and rows that cannot.

    The batch's keys populate a Bloom filter of bounded size. Its false positive rate grows with
    the batch, so the first DataFrame still needs an exact join.
    """
    key_hash = _key_hash(table, on)
    word_index = F.pmod(key_hash, F.lit(SIEVE_WORDS))
    bit_positions = [
        F.shiftright(key_hash, shift).bitwiseAND(63).cast("int")
        for shift in (32, 40, 48)
    ]
    one = F.lit(1).cast("long")
    bitmask = reduce(
        Column.bitwiseOR,
        [F.call_function("shiftleft", one, pos) for pos in bit_positions],
    )
    bloom_filter = batch.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bitmask).alias("_bits")
    )
    probed = table.withColumn("_word", word_index).join(
        F.broadcast(bloom_filter), "_word", "left"
    )
    might_match = F.col("_bits").bitwiseAND(bitmask).eqNullSafe(bitmask)
    return probed.where(might_match).select(*table.columns), probed.where(
        ~might_match
    ).select(*table.columns)


def collect_distinct_if_small(rows: DataFrame, column: str) -> list | None:
    """Return a column's distinct non-null values, or None if too many for a pushdown filter."""
    head = (
        rows.select(column).dropna().distinct().limit(MAX_LISTED_VALUES + 1).collect()
    )
    return [value for (value,) in head] if len(head) <= MAX_LISTED_VALUES else None


def filter_by_races(rows: DataFrame, races: DataFrame) -> DataFrame:
    """Keep the rows whose ``race_id`` is in ``races``. The result is cheap to read repeatedly.

    A short list of races becomes a filter pushed down to the scan. A longer one becomes a
    broadcast semi-join, which avoids a shuffle. The rows are shuffled only when there are too
    many ids to broadcast, and that result is materialized so the shuffle runs once.
    """
    if (race_ids := collect_distinct_if_small(races, "race_id")) is not None:
        return rows.where(F.col("race_id").isin(race_ids))
    race_keys, metrics = materialize_with_metrics(
        races.select(*RACE_KEY).distinct(), n_races=F.count("*")
    )
    pruned = filter_to_key_range(rows, race_keys, "race_id")
    if metrics["n_races"] <= MAX_BROADCAST_RACES:
        return pruned.join(F.broadcast(race_keys), RACE_KEY, "left_semi").select(
            *rows.columns
        )
    return materialize(
        lookup(pruned, race_keys, RACE_KEY, "left_semi").select(*rows.columns)
    )
