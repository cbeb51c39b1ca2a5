"""Tests that lap corrections propagate to exactly the features that depend on them."""

import pytest
from pyspark.sql import functions as F

from lapwise.distributed import joins
from lapwise.distributed.workspace import materialize
from lapwise.keys import LAP_KEY
from lapwise.operators import corrections
from lapwise.plans.propagation import propagate_lap_corrections
from lapwise.sources.tables import StoredTable
from tests.support import (
    Interrupted,
    assert_tables_equal,
    configured,
    make_correction,
    append_input_rows,
    make_df,
    interrupt_before_publish,
    lap,
    read_last_write,
    make_qualifying_entry,
    make_pair,
    race,
    collect_sorted_rows,
    count_shuffled_rows,
    read_stored_table,
    written_plans,
)

NO_BROADCAST_CONF = {"spark.sql.autoBroadcastJoinThreshold": "-1"}


def test_interrupted_load_resumes_and_recomputes_only_affected_races(
    spark, tables, out_dir
):
    # Race 1 supplies the historical laps for race 2 and the wet laps for race 3.
    # Driver A is directly ahead of B on lap 2, so B's lap is not in clean air.
    data_dir = tables(
        calendar=[
            race(1, season=2023),
            race(2),
            race(3, circuit="Park"),
            race(4, circuit="Lake"),
        ],
        session_pairs=[make_pair(3, 1, 9)],
        qualifying=[
            make_qualifying_entry(10 * r + n, d, 80.0, r)
            for r in (2, 3, 4)
            for n, d in enumerate("AB")
        ],
        laps=[
            lap("A", 1, 110_000, sector1_ms=None),
            lap("A", 2, 90_000, sector1_ms=None),
            lap("B", 2, 95_000, track_position=2),
            lap("A", 2, 100_000, race_id=9),
        ],
    )
    assert propagate_lap_corrections(spark, data_dir, out_dir).isEmpty()

    append_input_rows(
        data_dir, "lap_corrections", [make_correction(1, None, is_deleted=True)] * 2
    )
    with interrupt_before_publish("race_features"), pytest.raises(Interrupted):
        propagate_lap_corrections(spark, data_dir, out_dir)
    changes = collect_sorted_rows(propagate_lap_corrections(spark, data_dir, out_dir))
    assert changes == [
        (2, "A", "mean_lap_s", 100.0, 110.0),
        (2, "A", "pace_s", 90.0, None),
        (2, "A", "pace_s_per_km", 18.0, None),
        (2, "B", "pace_s", None, 95.0),
        (2, "B", "pace_s_per_km", None, 19.0),
        (3, "A", "wet_factor", 0.0, 10.0),
    ]
    assert collect_sorted_rows(
        read_stored_table(spark, f"{out_dir}/corrected/changed_races")
    ) == [(2, 5), (3, 1)]
    recomputed_df = read_last_write(spark, f"{out_dir}/corrected/race_features")
    assert set(collect_sorted_rows(recomputed_df, "race_id")) == {(2,), (3,)}

    with interrupt_before_publish("race_features"):
        assert (
            collect_sorted_rows(propagate_lap_corrections(spark, data_dir, out_dir))
            == changes
        )


def test_each_load_scans_initial_ledger_three_times(
    spark, tables, out_dir, monkeypatch
):
    monkeypatch.setattr("lapwise.sources.tables.MIN_SIFTED_BYTES", 0)
    # Pad the initial write so it is larger than the incremental loads, as in a real archive.
    filler_laps = [lap("Z", n, n, race_id=9) for n in range(1, 10_000)]
    # A source lap with a null lap number is kept; a correction with a null key or time is ignored.
    invalid_corrections = [
        make_correction(2, "10", None),
        make_correction(3, None),
        make_correction(4, "10", driver=None),
    ]
    data_dir = tables(
        calendar=[race(1, season=2023), race(2)],
        qualifying=[make_qualifying_entry(1, "A", 80.0, 2)],
        laps=[lap("A", 2), lap("A", 3), lap("A") | {"lap_number": None}, *filler_laps],
        lap_corrections=[
            make_correction(1, "84"),
            *invalid_corrections,
            make_correction(5, "78", 3),
        ]
        * 2,
    )
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ), written_plans() as plans:
        changes_df = propagate_lap_corrections(spark, data_dir, out_dir)
    assert collect_sorted_rows(changes_df, "feature", "old_value", "new_value") == [
        ("complete_lap_s", 90.0, 84.0),
        ("mean_lap_s", 90.0, 84.0),
        ("pace_s", 90.0, 81.0),
        ("pace_s_per_km", 18.0, 16.2),
    ]
    assert sum(plan.count("lap_ledger/data/00000001") for plan in plans) == 2 + 3 + 3


def test_table_split_separates_affected_and_unaffected_rows(spark, out_dir):
    def make_laps_df(*lap_args):
        return make_df(spark, "laps", [lap(*args) for args in lap_args])

    table = StoredTable(spark, out_dir, LAP_KEY).replace(
        make_laps_df(*[(d, 2, 1) for d in "ABCD"])
    )
    table.upsert(
        make_laps_df(("A", 2, 2), (None, 2, 2)), withdraw=make_laps_df(("B", 2))
    )
    affected_df, unaffected_df = table.split(make_laps_df(("C", 2)))
    assert collect_sorted_rows(affected_df, "driver", "lap_time_ms") == [
        ("A", 2),
        ("C", 1),
    ]
    assert collect_sorted_rows(unaffected_df, "driver", "lap_time_ms") == [("D", 1)]


@pytest.fixture(scope="module")
def many_laps(spark):
    """Build laps for 50 races, each with 100 laps by a single driver."""
    row_id = F.col("id")
    key_cols = {
        "race_id": F.floor(row_id / 100),
        "lap_number": (row_id % 100 + 1).cast("int"),
    }
    template_df = make_df(spark, "laps", [lap()])
    return materialize(
        spark.range(5000)
        .crossJoin(F.broadcast(template_df))
        .withColumns(key_cols)
        .drop("id")
    )


def test_initial_ledger_shuffles_only_laps_near_duplicates_or_corrections(
    spark, many_laps
):
    duplicates_df = many_laps.where("race_id = 7 AND lap_number IN (3, 67)")
    corrections_df = make_df(
        spark,
        "lap_corrections",
        [make_correction(1, "80"), make_correction(2, "81", 101)],
    )
    ledger_df = corrections.build_initial_ledger(
        many_laps.union(duplicates_df).union(duplicates_df), corrections_df
    )
    with configured(spark, NO_BROADCAST_CONF):
        assert count_shuffled_rows(ledger_df) < 1000
    assert collect_sorted_rows(ledger_df, *LAP_KEY) == sorted(
        [*collect_sorted_rows(many_laps, *LAP_KEY), (1, "R", "A", 101)]
    )
    corrected_rows = collect_sorted_rows(
        ledger_df.where("lap_time_ms <> 90000"), "lap_number", "lap_time_ms"
    )
    assert corrected_rows == [(2, 80_000), (101, 81_000)]


@pytest.mark.parametrize("sieve_words", [1, 2**19])
def test_load_avoids_shuffling_unaffected_laps(
    spark, many_laps, out_dir, monkeypatch, sieve_words
):
    monkeypatch.setattr("lapwise.sources.tables.MIN_SIFTED_BYTES", 0)
    monkeypatch.setattr(joins, "SIEVE_WORDS", sieve_words)
    corrections_df = make_df(
        spark, "lap_corrections", [make_correction(n, "80", n) for n in range(1, 7)]
    )
    initial_df = corrections.build_initial_ledger(
        many_laps, corrections_df.limit(0)
    ).repartition(16)
    ledger = StoredTable(spark, out_dir, LAP_KEY).replace(initial_df)
    with configured(spark, NO_BROADCAST_CONF):
        changes_df = corrections.correction_changes(ledger.read(), corrections_df)
        assert count_shuffled_rows(changes_df) < 1000
        assert count_shuffled_rows(ledger.upsert(changes_df).read()) < 1000
    assert_tables_equal(
        ledger.read(), corrections.build_initial_ledger(many_laps, corrections_df)
    )


@pytest.mark.parametrize(("most_races", "n_copies"), [(20, 0), (19, 1)])
def test_laps_are_materialized_only_when_race_count_exceeds_broadcast_limit(
    spark, many_laps, monkeypatch, most_races, n_copies
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 5)
    monkeypatch.setattr(joins, "MAX_BROADCAST_RACES", most_races)
    with written_plans() as plans:
        filtered_df = joins.filter_by_races(
            many_laps, spark.range(0, 40, 2).toDF("race_id")
        )
    assert sum("lap_number#" in plan for plan in plans) == n_copies
    assert_tables_equal(
        filtered_df, many_laps.where("race_id < 40 AND race_id % 2 = 0")
    )
