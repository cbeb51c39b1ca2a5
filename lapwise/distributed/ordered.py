"""Exact ranks, running sums, medians and as-of joins over groups of any size.

A window partitioned by race sorts an entire mass-participation race in one task. These operators
instead range-partition the table by group and sort key into evenly sized *slices*. Windows then
run per group and slice, and the few groups that span a slice boundary are corrected using a
summary of a few rows per slice. Only that summary is broadcast, so the broadcast size depends on
the number of shuffle partitions rather than on the data volume.

Group columns must not be null.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize
from lapwise.session import get_shuffle_partitions

Order = Sequence[Column | str]

_UNBOUNDED_PRECEDING = Window.unboundedPreceding
# Number of low bits that monotonically_increasing_id() uses for the row index within a partition.
_ROW_BITS = 33


def _assign_range_slices(
    df: DataFrame, group_cols: Sequence[str], order_by: Order
) -> DataFrame:
    """Add ``_slice``, the range partition id, and ``_place``, an id increasing in global sort order.

    Range boundaries are sampled and would change if the plan were recomputed, so the result is
    materialized before anything depends on them.
    """
    return materialize(
        df.repartitionByRange(*group_cols, *order_by)
        .sortWithinPartitions(*group_cols, *order_by)
        .withColumns(
            {
                "_slice": F.spark_partition_id(),
                "_place": F.monotonically_increasing_id(),
            }
        )
    )


def _repartition_by_slice(sliced: DataFrame) -> DataFrame:
    """Put each slice in its own partition. Hash partitioning would send several to some tasks."""
    return sliced.repartitionById(get_shuffle_partitions(sliced.sparkSession), "_slice")


def _with_carry(
    sliced: DataFrame,
    group_cols: Sequence[str],
    summary: Sequence[Column],
    carry: dict[str, Column],
) -> DataFrame:
    """Add carry-over columns computed across a group's slices; null for single-slice groups.

    ``summary`` aggregates a group within a slice, and ``carry`` holds window expressions over
    those aggregates. A group that spans a boundary must contain the first row of some slice, so
    only groups that start a slice are aggregated.
    """
    slice_key = [*group_cols, "_slice"]
    boundary_groups = sliced.where(F.col("_place") % 2**_ROW_BITS == 0).select(
        *group_cols
    )
    carry_values = (
        sliced.join(F.broadcast(boundary_groups), list(group_cols), "left_semi")
        .groupBy(*slice_key)
        .agg(*summary)
        .withColumns(
            {**carry, "_n_pieces": F.count("*").over(Window.partitionBy(*group_cols))}
        )
        .where(F.col("_n_pieces") > 1)
        .select(*slice_key, *carry)
    )
    return _repartition_by_slice(sliced).join(
        F.broadcast(carry_values), slice_key, "left"
    )


def _within_slice_window(group_cols: Sequence[str]) -> WindowSpec:
    return Window.partitionBy(*group_cols, "_slice").orderBy("_place")


def _preceding_slices_window(group_cols: Sequence[str]) -> WindowSpec:
    return (
        Window.partitionBy(*group_cols)
        .orderBy("_slice")
        .rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )


def running_sum(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, amount: Column
) -> DataFrame:
    """Add ``running``, the inclusive cumulative sum of ``amount``, and the group's ``total``."""
    with_carry = _with_carry(
        _assign_range_slices(df, group_cols, order_by),
        group_cols,
        summary=[F.sum(amount).alias("_sum")],
        carry={
            "_before": F.sum("_sum").over(_preceding_slices_window(group_cols)),
            "_total": F.sum("_sum").over(Window.partitionBy(*group_cols)),
        },
    )
    slice_running_sum, slice_total = (
        F.sum(amount).over(
            _within_slice_window(group_cols).rowsBetween(
                _UNBOUNDED_PRECEDING, frame_end
            )
        )
        for frame_end in (Window.currentRow, Window.unboundedFollowing)
    )
    return with_carry.select(
        *df.columns,
        (F.zeroifnull("_before") + slice_running_sum).alias("running"),
        F.coalesce("_total", slice_total).alias("total"),
    )


def with_row_number(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    output_col: str,
    size: str | None = None,
) -> DataFrame:
    """Add 1-based row numbers per group as ``output_col``, and group sizes as ``size`` if given."""
    new_cols = [F.col("running").cast("int").alias(output_col)]
    if size:
        new_cols.append(F.col("total").alias(size))
    return running_sum(df, group_cols, order_by, F.lit(1)).select(
        *df.columns, *new_cols
    )


def with_row_number_and_previous(
    df: DataFrame, group_cols: Sequence[str], order_by: Order, value: str
) -> DataFrame:
    """Add each row's ``number`` in its group and the ``previous`` non-null ``value``."""
    last_non_null = F.max_by(value, F.when(F.col(value).isNotNull(), F.col("_place")))
    with_carry = _with_carry(
        _assign_range_slices(df, group_cols, order_by),
        group_cols,
        summary=[F.count("*").alias("_count"), last_non_null.alias("_last")],
        carry={
            "_before": F.sum("_count").over(_preceding_slices_window(group_cols)),
            "_previous": F.last("_last", ignorenulls=True).over(
                _preceding_slices_window(group_cols)
            ),
        },
    )
    slice_window = _within_slice_window(group_cols)
    previous = F.last(value, ignorenulls=True).over(
        slice_window.rowsBetween(_UNBOUNDED_PRECEDING, -1)
    )
    return with_carry.select(
        *df.columns,
        (F.zeroifnull("_before") + F.row_number().over(slice_window)).alias("number"),
        F.coalesce(previous, "_previous").alias("previous"),
    )


def covers_median_rank(count: Column, end_rank: Column, total: Column) -> Column:
    """Check whether ``count`` tied values ending at ``end_rank`` of ``total`` cover a median rank."""
    return (2 * (end_rank - count) <= total) & (2 * end_rank >= total)


def exact_median(
    df: DataFrame, group_cols: Sequence[str], value: str, output_col: str
) -> DataFrame:
    """Return the median per group, omitting all-null groups. Even counts average the middle two."""
    counts = df.where(F.col(value).isNotNull()).groupBy(*group_cols, value).count()
    return (
        running_sum(counts, group_cols, [value], F.col("count"))
        .where(covers_median_rank(F.col("count"), F.col("running"), F.col("total")))
        .groupBy(*group_cols)
        .agg(F.avg(value).alias(output_col))
    )


def with_preceding_values(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Order,
    value: str,
    output_col: str,
    count: int = 1,
) -> DataFrame:
    """Add ``output_col``: the group's preceding ``count`` non-null ``value``s, nearest first."""

    def build_lag_array(window: WindowSpec) -> Column:
        lags = [
            F.expr(f"lag(`{value}`, {offset + 1}) IGNORE NULLS")
            for offset in range(count)
        ]
        return F.array_compact(F.array(*[lag.over(window) for lag in lags]))

    sliced = _assign_range_slices(df, group_cols, order_by)
    slice_key = [*group_cols, "_slice"]
    reverse_rank = F.row_number().over(
        Window.partitionBy("_slice").orderBy(F.desc("_place"))
    )
    slice_tails = (
        sliced.where(F.col(value).isNotNull())
        .select(*slice_key, "_place", value, reverse_rank.alias("_from_end"))
        .where(F.col("_from_end") <= count)
    )
    boundary_markers = (
        sliced.groupBy("_slice")
        .agg(F.min(F.struct("_place", *group_cols)).alias("first"))
        .select("_slice", "first.*")
        .withColumn("_place", F.col("_place") - 1)
    )
    carry_values = (
        slice_tails.unionByName(boundary_markers, allowMissingColumns=True)
        .withColumn(
            "_carried",
            build_lag_array(Window.partitionBy(*group_cols).orderBy("_place")),
        )
        .where(F.col(value).isNull())
        .select(*slice_key, "_carried")
    )
    preceding = F.concat(
        build_lag_array(_within_slice_window(group_cols)),
        F.coalesce("_carried", F.array()),
    )
    return (
        _repartition_by_slice(sliced)
        .join(F.broadcast(carry_values), slice_key, "left")
        .select(*df.columns, F.slice(preceding, 1, count).alias(output_col))
    )


def asof_join(
    df: DataFrame,
    facts: DataFrame,
    on: Sequence[str],
    time_col: str,
    fact_order: Sequence[str],
    output_col: str,
    count: int = 1,
    inclusive: bool = False,
) -> DataFrame:
    """As-of join: add ``output_col``, each row's latest ``count`` facts as structs, newest first.

    The first column of ``fact_order`` is the fact's time, which must precede the row's ``time_col``
    (or equal it, if ``inclusive``). The rest are tie-breakers, where higher values count as newer.
    """
    fact = F.struct(*[column for column in facts.columns if column not in on])
    timeline = facts.select(
        *on,
        F.col(fact_order[0]).alias("_time"),
        F.lit(0).alias("_turn"),
        F.struct(*fact_order).alias("_tie"),
        fact.alias("_fact"),
    ).unionByName(
        df.select(
            *on,
            F.col(time_col).alias("_time"),
            F.lit(1 if inclusive else -1).alias("_turn"),
            F.struct(*df.columns).alias("_row"),
        ),
        allowMissingColumns=True,
    )
    # The hash acts as a salt, so rows with the same key and time can be split across slices.
    order_by = ["_time", "_turn", "_tie", F.hash("_row")]
    matched = with_preceding_values(timeline, on, order_by, "_fact", output_col, count)
    return matched.where(F.col("_turn") != 0).select("_row.*", output_col)
