"""Best-fit packing of token pieces into sequences, planned from a histogram of their lengths.

Best-fit decreasing is sequential, but pieces of equal length are interchangeable. It therefore
runs on the length histogram, which has at most ``capacity`` entries, and yields runs of equal-sized
slots. Each piece is then assigned a slot by its rank among pieces of the same length. The packing
is as tight as best-fit decreasing over the whole corpus (Ding et al., "Fewer truncations improve
language modeling", 2024), and the plan size is bounded by the capacity alone.
"""

from bisect import bisect_left, insort
from collections.abc import Mapping, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize
from lapwise.llm.batches import pack_row_struct
from lapwise.session import get_shuffle_partitions


class SlotRun(NamedTuple):
    """A run of slots for pieces of one length with ranks in ``[first_rank, end_rank)``.

    Consecutive sequences from ``first_sequence`` each hold ``per_sequence`` pieces, starting at
    ``offset``.
    """

    length: int
    first_rank: int
    end_rank: int
    first_sequence: int
    per_sequence: int
    offset: int


def plan_slots(histogram: Mapping[int, int], capacity: int) -> list[SlotRun]:
    """Run best-fit decreasing, grouping consecutive sequences that have the same layout."""
    runs = []
    open_sequences: list[tuple[int, int, int]] = []
    n_sequences = 0
    for length, n_pieces in sorted(histogram.items(), reverse=True):
        rank = 0
        while remaining := n_pieces - rank:
            best_fit = bisect_left(open_sequences, (length,))
            if best_fit < len(open_sequences):
                free, first, group_size = open_sequences.pop(best_fit)
            else:
                free = capacity
                first = n_sequences
                group_size = -(-remaining // (capacity // length))
                n_sequences += group_size
            # A sequence that receives a piece remains the best fit for as long as another fits.
            per_sequence = min(free // length, remaining)
            n_filled = min(group_size, remaining // per_sequence)
            end_rank = rank + n_filled * per_sequence
            runs.append(
                SlotRun(length, rank, end_rank, first, per_sequence, capacity - free)
            )
            insort(open_sequences, (free - per_sequence * length, first, n_filled))
            if n_filled < group_size:
                insort(open_sequences, (free, first + n_filled, group_size - n_filled))
            rank = end_rank
    return runs


def pack_pieces(pieces: DataFrame, capacity: int) -> DataFrame:
    """Assign each piece a zero-based ``sequence_id`` and an ``offset`` in it, without gaps.

    ``pieces`` must have ``doc_id``, ``piece`` and ``length``. Every row gets its own slot,
    including duplicates and rows with a null id. Pieces of equal length are ranked by hash, so the
    result is independent of input order and partitioning. Rows whose length is null, below 1 or
    above the capacity get a null ``sequence_id`` and ``offset``.
    """
    spark = pieces.sparkSession
    length = F.col("length").cast("long")
    hashed_df = materialize(
        pieces.select(
            F.when(length.between(1, capacity), length).otherwise(0).alias("length"),
            F.xxhash64("doc_id", "piece").alias("draw"),
            pack_row_struct(pieces, ["sequence_id", "offset"]),
        )
    )
    histogram = dict(hashed_df.groupBy("length").count().collect())
    plan = plan_slots(
        {length: n for length, n in histogram.items() if length}, capacity
    )
    slots_df = _create_broadcast_table(spark, plan, SlotRun._fields).withColumnRenamed(
        "length", "slot_length"
    )
    slot_index = F.col("rank") - F.col("first_rank")
    in_run = (
        (length == F.col("slot_length"))
        & (slot_index >= 0)
        & (F.col("rank") < F.col("end_rank"))
    )
    return (
        _with_rank(hashed_df, histogram)
        .join(slots_df, in_run, "left")
        .select(
            "row.*",
            F.expr("first_sequence + (rank - first_rank) div per_sequence").alias(
                "sequence_id"
            ),
            (F.col("offset") + slot_index % F.col("per_sequence") * length).alias(
                "offset"
            ),
        )
    )


def assemble_sequences(packed_df: DataFrame) -> DataFrame:
    """Return one row per sequence with its token ``ids`` and per-piece ``doc_ids``/``lengths``."""
    sorted_pieces = F.sort_array(
        F.collect_list(F.struct("offset", "doc_id", "length", "ids"))
    )
    return (
        packed_df.where(F.col("sequence_id").isNotNull())
        .groupBy("sequence_id")
        .agg(sorted_pieces.alias("pieces"))
        .select(
            "sequence_id",
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.length").alias("lengths"),
            F.aggregate(
                "pieces.ids", F.lit(b""), lambda acc, x: F.concat(acc, x)
            ).alias("ids"),
        )
    )


def _with_rank(df: DataFrame, histogram: Mapping[int, int]) -> DataFrame:
    """Add each row's zero-based ``rank`` among rows of the same length.

    Frequent lengths are split into hash ranges (stripes) to avoid skew. There is at most one
    stripe per length plus eight per shuffle partition, so the stripe offsets can be broadcast.
    """
    spark = df.sparkSession
    rows_per_stripe = sum(histogram.values()) // (8 * get_shuffle_partitions(spark)) + 1
    widths = [
        (length, (2**63 - 1) // (n // rows_per_stripe + 1))
        for length, n in histogram.items()
    ]
    striped_df = (
        df.join(_create_broadcast_table(spark, widths, ["length", "width"]), "length")
        .withColumn("draw", F.shiftrightunsigned("draw", 1))
        .withColumn("stripe", F.expr("draw div width"))
    )
    running_count = F.sum("count").over(Window.partitionBy("length").orderBy("stripe"))
    offsets_df = (
        striped_df.groupBy("length", "stripe")
        .count()
        .select("length", "stripe", (running_count - F.col("count")).alias("before"))
    )
    rank_in_stripe = F.row_number().over(
        Window.partitionBy("length", "stripe").orderBy("draw")
    )
    return (
        striped_df.withColumn("within", rank_in_stripe)
        .join(F.broadcast(offsets_df), ["length", "stripe"])
        .select("row", "length", (F.col("before") + F.col("within") - 1).alias("rank"))
    )


def _create_broadcast_table(
    spark: SparkSession, rows: Sequence[tuple], names: Sequence[str]
) -> DataFrame:
    columns = np.array(rows, np.int64).reshape(-1, len(names)).T
    return F.broadcast(spark.createDataFrame(pa.table(list(columns), list(names))))
