"""Tests that incremental loads give the same result when split, reordered, rerun or interrupted."""

import re
from pathlib import Path

import pytest

from lapwise.plans import loading, loading_sql
from tests.support import (
    Interrupted,
    assert_tables_equal,
    configured,
    make_correction,
    read_input_rows,
    interrupt_before_publish,
    lap,
    race,
    collect_sorted_rows,
    sql,
    read_stored_table,
    written_plans,
)


def _make_overlapping_batches(data_dir, table):
    rows = read_input_rows(data_dir, table)
    return [rows[len(rows) // 2 :], rows[: len(rows) * 2 // 3], rows[len(rows) // 2 :]]


def test_ingest_overwrites_only_loaded_sessions(spark, tables, out_dir):
    calendar = [race(1), race(2), race(3)]
    first_batch = [lap("A", race_id=n) for n in (1, 2, 3, 9)] + [
        lap("B", 2, 0, race_id=2)
    ]
    second_batch = [
        lap("C", race_id=2),
        lap("C", race_id=2),
        lap("C", 2, -1, race_id=3),
    ]
    loading.ingest_laps(spark, tables(laps=first_batch, calendar=calendar), out_dir)
    for _ in range(2):
        report_df = loading.ingest_laps(
            spark, tables(laps=second_batch, calendar=calendar), out_dir
        )
        assert collect_sorted_rows(report_df) == [
            (2, "R", 2024, 2, 1, 0, 0, 1),
            (3, "R", 2024, 3, 0, 0, 1, 0),
        ]
    archived_rows = (
        read_stored_table(spark, f"{out_dir}/lap_archive")
        .orderBy("race_id")
        .toArrow()
        .to_pylist()
    )
    assert archived_rows == [
        lap("A", season=2024, round_no=1),
        lap("C", race_id=2, season=2024, round_no=2),
    ]
    assert list(
        Path(out_dir).glob("lap_archive/data/*/season=2024/round_no=2/*.parquet")
    )
    rejected_df = read_stored_table(spark, f"{out_dir}/rejected_laps")
    assert collect_sorted_rows(rejected_df, "race_id", "reason") == [
        (3, "bad_value"),
        (9, "unknown_race"),
    ]


def test_ingest_scans_validated_laps_twice_and_reports_only_loaded_sessions(
    spark, tables, out_dir, monkeypatch
):
    calendar = [race(1), race(2)]
    initial_dir = tables(laps=[lap(), lap("A", 2, 0, race_id=2)], calendar=calendar)
    loading.ingest_laps(spark, initial_dir, out_dir)
    monkeypatch.setattr("lapwise.sources.tables.MAX_PARTS", 1)
    updated_dir = tables(laps=[lap(race_id=2)], calendar=calendar)
    with configured(
        spark, {"spark.sql.maxMetadataStringLength": "999"}
    ), written_plans() as plans:
        report_df = loading.ingest_laps(spark, updated_dir, out_dir)
    validated_dir, *later_scans = re.findall(r"scratch-\w+", "".join(plans))
    assert later_scans.count(validated_dir) == 1
    assert collect_sorted_rows(report_df) == [(2, "R", 2024, 2, 0, 0, 0, 1)]
    assert collect_sorted_rows(
        read_stored_table(spark, f"{out_dir}/lap_archive"), "race_id"
    ) == [(1,), (2,)]
    assert read_stored_table(spark, f"{out_dir}/rejected_laps").isEmpty()


def test_ingest_report_handles_null_keys_and_duplicate_races(spark, tables):
    laps = [
        lap(),
        lap(None),
        lap(session_type=None),
        lap(race_id=None),
        lap(race_id=2),
    ] * 2
    calendar = [race(1, round_no=None), race(2), race(2)]
    assert collect_sorted_rows(
        loading.ingest_laps(spark, tables(laps=laps, calendar=calendar))
    ) == [
        (1, "R", 2024, None, 2, 0, 0, 2),
        (1, None, 2024, None, 1, 0, 0, 0),
        (2, "R", 2024, 2, 2, 0, 0, 2),
        (None, "R", None, None, 1, 1, 0, 0),
    ]


def test_qualifying_entries_are_deduplicated_across_batches(
    spark, tables, awkward_dir, out_dir
):
    for batch in _make_overlapping_batches(awkward_dir, "qualifying"):
        entries_df = loading.qualifying_table(spark, tables(qualifying=batch), out_dir)
    assert_tables_equal(entries_df, sql(awkward_dir, loading_sql.QUALIFYING_TABLE))


def test_late_arriving_forecast_does_not_overwrite_newer_one(
    spark, tables, awkward_dir, out_dir
):
    for payloads in _make_overlapping_batches(awkward_dir, "forecast_payloads"):
        latest_df = loading.upsert_forecast_slots(
            spark, tables(forecast_payloads=payloads), out_dir
        )
    assert_tables_equal(latest_df, sql(awkward_dir, loading_sql.NEWEST_FORECASTS))


def test_merge_handles_out_of_order_laps_and_corrections(
    spark, tables, awkward_dir, out_dir
):
    for laps, corrections in zip(
        _make_overlapping_batches(awkward_dir, "laps"),
        _make_overlapping_batches(awkward_dir, "lap_corrections"),
    ):
        data_dir = tables(laps=laps, lap_corrections=corrections)
        merged_df = loading.merge_lap_corrections(spark, data_dir, out_dir)
    assert_tables_equal(merged_df, sql(awkward_dir, loading_sql.CORRECTED_LAP_TIMES))


def test_deleted_lap_is_restored_only_by_newer_correction(spark, tables, out_dir):
    def merge_corrections(*corrections):
        data_dir = tables(laps=[lap()], lap_corrections=corrections)
        merged_df = loading.merge_lap_corrections(spark, data_dir, out_dir)
        return collect_sorted_rows(merged_df, "lap_time_ms", "compound", "origin")

    # The unparseable lap times are synthetic test values.
    assert merge_corrections(make_correction(2, None, is_deleted=True)) == []
    assert (
        merge_corrections(
            make_correction(1, "1:20"),
            make_correction(8, "soon"),
            make_correction(9, " "),
        )
        == []
    )
    assert merge_corrections(make_correction(3, "1:27.6")) == [
        (87_600, "SOFT", "updated")
    ]
    rejected_df = read_stored_table(spark, f"{out_dir}/rejected_corrections")
    assert collect_sorted_rows(rejected_df, "correction_id", "reason") == [
        (8, "invalid_time"),
        (9, "missing_time"),
    ]


@pytest.mark.parametrize("table", ["season_pace", "season_pace_done"])
def test_season_pace_resumes_after_interruption(
    spark, tables, awkward_dir, out_dir, table
):
    laps = read_input_rows(awkward_dir, "laps")
    calendar = read_input_rows(awkward_dir, "calendar")
    partial_dir = tables(
        laps=[row for row in laps if row["race_id"] > 18], calendar=calendar
    )
    loading.refresh_season_pace(spark, partial_dir, out_dir, loads=1)
    with interrupt_before_publish(table), pytest.raises(Interrupted):
        loading.refresh_season_pace(spark, awkward_dir, out_dir)
    season_pace_df = loading.refresh_season_pace(spark, awkward_dir, out_dir, loads=1)
    assert_tables_equal(season_pace_df, sql(awkward_dir, loading_sql.SEASON_PACE))


def test_season_pace_skips_already_processed_races(spark, tables, out_dir):
    calendar = [race(1), race(2)]
    loading.refresh_season_pace(spark, tables(laps=[lap()], calendar=calendar), out_dir)
    updated_dir = tables(
        laps=[lap("A", 2, 5_000), lap("A", 2, 100_000, race_id=2)], calendar=calendar
    )
    season_pace_df = loading.refresh_season_pace(spark, updated_dir, out_dir)
    assert collect_sorted_rows(season_pace_df) == [
        (1, 2024, "A", 2, 19.0, 18.0, 2, 20.0)
    ]
