"""Tests that skew-safe distributed operations match their single-task reference implementations."""

import random
import statistics
from pathlib import Path
from types import SimpleNamespace

import numpy as np
import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st
from pyspark.sql import Window
from pyspark.sql import functions as F

from lapwise.distributed import joins, linear, ordered, workspace
from lapwise.distributed.components import connected_components
from tests.support import (
    assert_tables_equal,
    configured,
    get_executed_plan,
    collect_sorted_rows,
)

GROUPED_VALUES = st.lists(
    st.tuples(st.integers(0, 2), st.none() | st.integers(-3, 3)), max_size=40
)


@pytest.fixture(scope="module")
def skewed(spark):
    """Build a DataFrame with two thirds of its rows on one hot key, mostly with tied or null values."""
    row_id = F.col("id")
    return spark.range(0, 6000, 1, 8).select(
        "id",
        F.when(row_id % 3 > 0, 50).otherwise(row_id % 101).alias("race_id"),
        F.when(row_id % 5 < 2, 7)
        .when(row_id % 5 == 2, row_id % 13)
        .cast("double")
        .alias("value"),
    )


def test_row_numbers_match_window_function(skewed):
    order_by = [F.asc_nulls_last("value"), F.desc("id")]
    race_window = Window.partitionBy("race_id")
    expected = skewed.withColumns(
        {
            "place": F.row_number().over(race_window.orderBy(*order_by)),
            "size": F.count("*").over(race_window),
        }
    )
    assert_tables_equal(
        ordered.with_row_number(skewed, ["race_id"], order_by, "place", "size"),
        expected,
    )


def test_row_numbering_splits_hot_key_across_partitions(skewed):
    numbered_df = ordered.with_row_number(skewed, ["race_id"], ["value", "id"], "place")
    partition_ids = (
        numbered_df.select(F.spark_partition_id().alias("task"), "place")
        .toPandas()
        .task
    )
    assert partition_ids.value_counts().max() < 2000


def test_preceding_values_propagate_across_all_null_partitions(skewed):
    sparse_df = skewed.withColumn(
        "value", F.when(F.col("id").isin(1, 2, 5, 5900), F.col("id"))
    )
    preceding_window = (
        Window.partitionBy("race_id")
        .orderBy("id")
        .rowsBetween(Window.unboundedPreceding, -1)
    )
    expected = sparse_df.withColumn(
        "earlier",
        F.slice(F.reverse(F.collect_list("value").over(preceding_window)), 1, 2),
    )
    actual = ordered.with_preceding_values(
        sparse_df, ["race_id"], ["id"], "value", "earlier", 2
    )
    assert collect_sorted_rows(actual) == collect_sorted_rows(expected)


@settings(max_examples=8, deadline=None, database=None)
@given(GROUPED_VALUES)
@example([(0, 1)])
@example([(0, 1), (0, 2), (0, None), (0, 3), (1, 1)])
def test_preceding_values_exclude_current_row_in_small_partitions(spark, pairs):
    rows = [(position, *pair) for position, pair in enumerate(pairs)]
    expected = [
        (
            position,
            [
                v
                for p, g, v in reversed(rows)
                if g == group and p < position and v is not None
            ][:2],
        )
        for position, group, _ in rows
    ]
    df = spark.createDataFrame(rows, "place long, race_id long, value long")
    actual = ordered.with_preceding_values(
        df, ["race_id"], ["place"], "value", "earlier", 2
    )
    assert collect_sorted_rows(actual, "place", "earlier") == expected


@settings(max_examples=8, deadline=None, database=None)
@given(GROUPED_VALUES)
def test_medians_are_exact(spark, pairs):
    df = spark.createDataFrame(pairs, "race_id long, value long")
    values_by_race = {}
    for race_id, value in pairs:
        if value is not None:
            values_by_race.setdefault(race_id, []).append(value)
    expected = sorted(
        (race_id, statistics.median(values))
        for race_id, values in values_by_race.items()
    )
    assert (
        collect_sorted_rows(ordered.exact_median(df, ["race_id"], "value", "median"))
        == expected
    )


@pytest.mark.parametrize("inclusive", [False, True])
def test_asof_join_matches_brute_force(spark, inclusive):
    rng = random.Random(3)
    right_rows = [(rng.choice("aab"), rng.randrange(20), tag) for tag in range(60)]
    left_rows = [(rng.choice("abc"), rng.randrange(20), tag) for tag in range(60)]
    joined_df = ordered.asof_join(
        spark.createDataFrame(left_rows, "key string, at int, probe int"),
        spark.createDataFrame(right_rows, "key string, time int, tag int"),
        ["key"],
        "at",
        ["time", "tag"],
        "found",
        count=3,
        inclusive=inclusive,
    )
    right_rows_desc = sorted(right_rows, reverse=True)
    expected = [
        (
            probe,
            [
                tag
                for k, time, tag in right_rows_desc
                if k == key and time < as_of + inclusive
            ][:3],
        )
        for key, as_of, probe in left_rows
    ]
    assert collect_sorted_rows(joined_df.select("probe", "found.tag")) == expected


def test_group_aggregates_use_skew_join_when_lookup_cannot_be_broadcast(spark, skewed):
    skew_join_settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with configured(spark, skew_join_settings):
        naive_df = skewed.join(
            skewed.groupBy("race_id").agg(F.min("id").alias("first")), "race_id"
        )
        skew_safe_df = joins.with_group_aggregates(
            skewed, ["race_id"], first=F.min("id")
        )
        assert "skew=true" not in get_executed_plan(naive_df)
        assert "skew=true" in get_executed_plan(skew_safe_df)
        assert_tables_equal(skew_safe_df, naive_df)


def test_race_filter_falls_back_to_join_above_in_list_limit(spark, skewed, monkeypatch):
    races_df = spark.range(40, 60).toDF("race_id")
    expected = skewed.where(F.col("race_id").between(40, 59))
    filtered_df = joins.filter_by_races(skewed, races_df)
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 5)
    joined_df = joins.filter_by_races(skewed, races_df)
    assert "INSET" in get_executed_plan(filtered_df)
    assert "INSET" not in get_executed_plan(joined_df)
    assert_tables_equal(filtered_df, expected)
    assert_tables_equal(joined_df, expected)


def test_key_range_filter_is_pushed_down_with_exact_bounds(spark):
    select_clause = (
        "SELECT TIMESTAMP_NTZ '2024-03-10 02:30:00' + id * INTERVAL 1 MICROSECOND AS at"
    )
    stored_df = workspace.materialize(spark.sql(f"{select_clause} FROM range(9)"))
    batch_df = spark.sql(f"{select_clause} FROM range(3, 6)")
    filtered_df = joins.filter_to_key_range(stored_df, batch_df, "at")
    assert "GreaterThanOrEqual(at," in get_executed_plan(filtered_df)
    assert_tables_equal(filtered_df, batch_df)


def test_connected_components_of_long_chain_and_star_graphs(spark):
    edges = (
        [(n, n + 1) for n in range(400)]
        + [(1000, n) for n in range(1000, 1200)]
        + [(-1, -1)]
    )
    labels_df = connected_components(
        spark.createDataFrame(edges, "node long, other long")
    )
    sizes_df = (
        labels_df.groupBy("component")
        .agg(F.min("node"), F.count("*"))
        .drop("component")
    )
    assert collect_sorted_rows(sizes_df) == [(0, 401), (1000, 200)]


def _make_ring_system(spark, size):
    system_df = spark.range(size).select(
        "id", (2.5 + F.col("id")).alias("diagonal"), F.sin("id").alias("rhs")
    )

    def send_to_neighbours(values_df):
        neighbour_ids = F.array(
            (F.col("id") + 1) % size, (F.col("id") + size - 1) % size
        )
        return values_df.select(
            F.explode(neighbour_ids).alias("id"), F.col("value").alias("pull")
        )

    return system_df, send_to_neighbours


def test_conjugate_gradient_matches_dense_solver(spark):
    system_df, send_to_neighbours = _make_ring_system(spark, 6)
    adjacency = np.roll(np.eye(6), 1, axis=0)
    expected = np.linalg.solve(
        np.diag(2.5 + np.arange(6)) - adjacency - adjacency.T, np.sin(np.arange(6))
    )
    solution_df = linear.conjugate_gradient(system_df, "id", send_to_neighbours, 1e-12)
    assert [x for _, x in collect_sorted_rows(solution_df)] == pytest.approx(
        expected, abs=1e-10
    )


def test_conjugate_gradient_keeps_only_final_checkpoint(spark):
    shared_dir = Path(workspace.get_shared_dir(spark))
    system_df, send_to_neighbours = _make_ring_system(spark, 4)
    paths_before = set(shared_dir.iterdir())
    linear.conjugate_gradient(system_df, "id", send_to_neighbours, 1e-12)
    assert len(set(shared_dir.iterdir()) - paths_before) == 1


def test_conjugate_gradient_raises_when_not_converged(spark, monkeypatch):
    monkeypatch.setattr(linear, "MAX_ITERATIONS", 2)
    system_df, send_to_neighbours = _make_ring_system(spark, 6)
    with pytest.raises(linear.NotConvergedError):
        linear.conjugate_gradient(system_df, "id", send_to_neighbours, 1e-12)


def test_scratch_scope_uses_checkpoint_dir_and_removes_only_its_own_files(spark):
    shared_dir = Path(spark.conf.get("spark.checkpoint.dir"))
    unscoped_df = workspace.materialize(spark.range(3))
    paths_before = set(shared_dir.iterdir())
    with workspace.scratch_scope():
        workspace.materialize(unscoped_df)
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before
    assert unscoped_df.count() == 3


def test_materialize_step_keeps_only_its_result_until_enclosing_scope_exits(spark):
    shared_dir = Path(workspace.get_shared_dir(spark))
    paths_before = set(shared_dir.iterdir())
    with workspace.scratch_scope():
        result_df = workspace.materialize_step(
            lambda n: workspace.materialize(spark.range(n)), 3
        )
        assert result_df.count() == 3
        assert len(set(shared_dir.iterdir()) - paths_before) == 1
    assert set(shared_dir.iterdir()) == paths_before


def test_get_shared_dir_raises_on_cluster_without_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        workspace.get_shared_dir(SimpleNamespace(sparkContext=spark_context, conf={}))
