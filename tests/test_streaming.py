"""Live tables equal the batch result over what has arrived, through restarts and failures."""

import os
import random

import pytest
from pyspark.errors import StreamingQueryException

from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import StoredTable
from lapwise.streaming import (
    live_laps,
    live_laps_sql,
    live_qualifying,
    live_qualifying_sql,
    live_weather,
    live_weather_sql,
)
from tests.support import (
    NOON,
    assert_tables_equal,
    append_input_rows,
    hours,
    read_input_rows,
    interrupt_before_publish,
    lap,
    read_last_write,
    make_qualifying_entry,
    payload,
    race,
    collect_sorted_rows,
    slot,
    sql,
    read_stored_table,
    written_plans,
)

FEEDS = {
    live_laps.stream_ingest_laps: ("laps", live_laps_sql.LAP_ARCHIVE_SUMMARY),
    live_laps.stream_lap_leaderboard: ("laps", live_laps_sql.LAP_LEADERBOARD),
    live_laps.stream_clean_air_pace: ("laps", live_laps_sql.CLEAN_AIR_PACE),
    live_laps.stream_track_conditions: ("laps", live_laps_sql.TRACK_CONDITIONS),
    live_laps.stream_position_changes: ("laps", live_laps_sql.POSITION_CHANGES),
    live_weather.stream_race_weather: (
        "forecast_payloads",
        live_weather_sql.RACE_WEATHER,
    ),
    live_weather.stream_rain_alerts: (
        "forecast_payloads",
        live_weather_sql.RAIN_ALERTS,
    ),
    live_qualifying.stream_qualifying_order: (
        "qualifying",
        live_qualifying_sql.QUALIFYING_ORDER,
    ),
}


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_shuffled_deliveries_restarts_and_a_replay(
    spark, tables, awkward_dir, tmp_path, job
):
    table, statement = FEEDS[job]
    rows = read_input_rows(awkward_dir, table)
    random.Random(2).shuffle(rows)
    data_dir = tables(calendar=read_input_rows(awkward_dir, "calendar"))
    for delivery in range(3):
        append_input_rows(data_dir, table, rows[delivery::3])
        assert_tables_equal(
            job(spark, data_dir, str(tmp_path)), sql(data_dir, statement)
        )
        if delivery == 1:
            # As if the process had died between writing the batch and recording it as done.
            (checkpoint,) = tmp_path.glob("*.checkpoint")
            (checkpoint / "commits" / "1").unlink()
            (checkpoint / "commits" / ".1.crc").unlink()


def test_clean_air_pace_is_revised_and_withdrawn_while_running(spark, tables, out_dir):
    data_dir = tables(calendar=[race()])
    data = RaceData(spark, data_dir)
    query = live_laps.start_clean_air_pace(
        data.stream("laps"), data.calendar, out_dir, "0 seconds"
    )

    def after(*laps):
        append_input_rows(data_dir, "laps", laps)
        query.processAllAvailable()
        return collect_sorted_rows(
            read_stored_table(spark, out_dir), "driver", "compound"
        )

    try:
        assert after(lap("B", track_position=2)) == [("B", "SOFT")]
        assert after(lap("A")) == [("A", "SOFT")]
        assert (
            after(*[lap("C", n, compound="WET", lap_end_ms=None) for n in (2, 3, 4)])
            == []
        )
        assert after(lap("C", 5, compound="WET")) == [("C", "WET")]
    finally:
        query.stop()


def test_a_batch_that_fails_halfway_does_not_count_twice(spark, tables, out_dir):
    data_dir = tables(calendar=[race()], laps=[lap(), lap()])
    with interrupt_before_publish("live_clean_air_pace"), pytest.raises(
        StreamingQueryException
    ):
        live_laps.stream_clean_air_pace(spark, data_dir, out_dir)
    assert collect_sorted_rows(
        live_laps.stream_clean_air_pace(spark, data_dir, out_dir), "n_laps"
    ) == [(2,)]


def test_clean_air_pace_reads_each_batch_from_its_source_once(spark, tables, out_dir):
    # Laps without a driver or a race get no row, but the one without a driver still blocks B.
    odd = [lap(None), lap("D", race_id=None), lap("B", track_position=2)]
    data_dir = tables(
        calendar=[race()], laps=[*odd, *[lap("A", 3, track_position=2)] * 2]
    )

    def counted_laps():
        with written_plans() as plans:
            pace = live_laps.stream_clean_air_pace(spark, data_dir, out_dir)
        assert sum(plan.count("Scan ExistingRDD") for plan in plans) == 1
        return collect_sorted_rows(pace, "driver", "n_laps")

    assert counted_laps() == [("A", 2)]
    # C is blocked by an earlier lap, and E blocks the earlier laps of A.
    append_input_rows(
        data_dir, "laps", [lap("C", track_position=2), lap("E", 3), lap("B", 4)]
    )
    assert counted_laps() == [("B", 1), ("E", 1)]


@pytest.mark.parametrize("job", FEEDS, ids=lambda job: job.__name__)
def test_batches_are_merged_with_adaptive_execution(
    spark, awkward_dir, monkeypatch, job
):
    write, settings = StoredTable._write, set()

    def note_and_write(table, rows, withdraw):
        settings.add(rows.sparkSession.conf.get("spark.sql.adaptive.enabled"))
        return write(table, rows, withdraw)

    monkeypatch.setattr(StoredTable, "_write", note_and_write)
    job(spark, awkward_dir)
    assert settings == {"true"}


def test_a_file_copied_in_with_an_old_timestamp_still_counts(spark, tables, out_dir):
    data_dir = tables(laps=[lap("A")])
    live_laps.stream_ingest_laps(spark, data_dir, out_dir)
    append_input_rows(data_dir, "laps", [lap("B")])
    os.utime(f"{data_dir}/laps.parquet/1.parquet", (1e9, 1e9))
    assert live_laps.stream_ingest_laps(spark, data_dir, out_dir).count() == 2


def test_a_position_change_is_written_once(spark, tables, out_dir):
    data_dir = tables()
    for number, place in [(3, 1), (2, 4), (3, 1), (2, 4)]:
        append_input_rows(data_dir, "laps", [lap("A", number, track_position=place)])
        live_laps.stream_position_changes(spark, data_dir, out_dir)
    ever_written = spark.read.parquet(f"{out_dir}/live_position_changes/data/*")
    assert collect_sorted_rows(ever_written) == [(1, "A", 3, 4, 1, 3)]


def test_a_late_forecast_takes_over_an_alert(spark, tables, out_dir):
    data_dir = tables(
        calendar=[race()], forecast_payloads=[payload(1, [slot(NOON, 0.8)])]
    )
    alerts = live_weather.stream_rain_alerts(spark, data_dir, out_dir)
    assert collect_sorted_rows(alerts, "payload_id", "alert") == [(1, "wet")]
    append_input_rows(
        data_dir, "forecast_payloads", [payload(2, [slot(NOON, 0.9)], NOON - hours(48))]
    )
    alerts = live_weather.stream_rain_alerts(spark, data_dir, out_dir)
    assert collect_sorted_rows(alerts, "payload_id", "alert") == [(2, "wet")]


def _make_large_race():
    """Five hundred drivers, each a little slower than the last and starting a little later."""
    return [
        lap(f"D{n:03d}", 2, 90_000 + 10 * n, lap_start_ms=n, track_position=n + 1)
        for n in range(500)
    ]


@pytest.mark.parametrize(
    ("job", "table", "rewritten"),
    [
        (
            live_laps.stream_lap_leaderboard,
            "live_leaderboard",
            ["D198", "D199", "D200"],
        ),
        (live_laps.stream_clean_air_pace, "live_clean_air_pace", ["D200"]),
        (live_laps.stream_position_changes, "live_position_changes", ["D200"]),
    ],
)
def test_a_late_lap_in_a_mass_race_writes_only_what_it_affects(
    spark, tables, out_dir, job, table, rewritten
):
    data_dir = tables(calendar=[race()], laps=_make_large_race())
    job(spark, data_dir, out_dir)
    # This lap takes its driver past two others, and blocks the only lap of D007.
    append_input_rows(
        data_dir, "laps", [lap("D200", 3, 91_950, lap_start_ms=7, track_position=7)]
    )
    assert_tables_equal(job(spark, data_dir, out_dir), sql(data_dir, FEEDS[job][1]))
    written = read_last_write(spark, f"{out_dir}/{table}")
    assert [driver for (driver,) in collect_sorted_rows(written, "driver")] == rewritten


def test_a_typed_time_rewrites_the_whole_order_only_if_it_takes_pole(
    spark, tables, out_dir
):
    job = live_qualifying.stream_qualifying_order
    data_dir = tables(
        qualifying=[make_qualifying_entry(n, f"D{n:02d}", 80.0 + n) for n in range(50)]
    )
    job(spark, data_dir, out_dir)
    for typed, n_rewritten in [
        (make_qualifying_entry(50, "D20", 98.5), 2),
        (make_qualifying_entry(51, "D01", 79.0), 50),
    ]:
        append_input_rows(data_dir, "qualifying", [typed])
        assert_tables_equal(job(spark, data_dir, out_dir), sql(data_dir, FEEDS[job][1]))
        assert (
            read_last_write(spark, f"{out_dir}/live_qualifying_order").count()
            == n_rewritten
        )
