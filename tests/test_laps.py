"""Tests for lap metrics against hand-computed expected values."""

import random
from bisect import bisect_left, bisect_right

import pytest
from pyspark.sql import DataFrameWriter

from lapwise.operators import clean_air, lap_times, traffic
from lapwise.operators.features import race_features
from lapwise.plans import features, laps, pace, reports, wet
from lapwise.sources.inputs import RaceData
from tests.support import (
    configured,
    get_executed_plan,
    make_df,
    lap,
    make_qualifying_entry,
    race,
    collect_sorted_rows,
    make_driver_team,
    sql,
    read_stored_table,
    written_plans,
)


def test_lap_with_missing_sector_is_excluded_from_complete_lap_mean_only(spark):
    rows = [
        lap("A", 1, 100_000, sector1_ms=None),
        lap("A", 2, 90_000),
        lap("A", 3, 92_000),
    ]
    means_df = lap_times.compute_mean_lap_time(make_df(spark, "laps", rows))
    assert collect_sorted_rows(means_df, "mean_lap_s", "complete_lap_s") == [
        (94.0, 91.0)
    ]


def test_dominant_compound_breaks_ties_alphabetically(spark):
    compounds = ["SOFT", "SOFT", "HARD", "HARD", None, None, None]
    rows = [
        lap("A", lap_number, compound=name)
        for lap_number, name in enumerate(compounds, 2)
    ]
    dominant_df = clean_air.dominant_compound(make_df(spark, "laps", rows))
    assert collect_sorted_rows(dominant_df, "compound", "n_compounds", "lap_share") == [
        ("HARD", 2, 0.5)
    ]


@pytest.mark.parametrize(
    ("leader", "clean"),
    [({}, "ADEF"), ({"compound": "HARD"}, "BDEF"), ({"session_type": "S"}, "ABDEF")],
)
def test_lap_is_blocked_only_by_car_ahead_with_same_start_and_compound(
    spark, leader, clean
):
    start_times = {"B": 100_000, "C": 100_000, "D": 100_001, "E": None, "F": None}
    rows = [lap("A", lap_start_ms=100_000, **leader)] + [
        lap(driver, lap_start_ms=start, track_position=position)
        for position, (driver, start) in enumerate(start_times.items(), 2)
    ]
    actual = collect_sorted_rows(
        clean_air.clean_air_laps(make_df(spark, "laps", rows)), "driver"
    )
    assert "".join(driver for (driver,) in actual) == clean


def test_blocked_laps_are_excluded_at_any_track_position(spark):
    rng = random.Random(6)
    grids = {start: set(rng.sample(range(-70, 200), 150)) for start in range(12)}
    rows = [
        lap(f"D{pos}", start + 2, lap_start_ms=start, track_position=pos)
        for start, positions in grids.items()
        for pos in positions
    ]
    expected = [(s, pos) for s in grids for pos in grids[s] if pos - 1 not in grids[s]]
    clean_air_df = clean_air.clean_air_laps(make_df(spark, "laps", rows))
    assert collect_sorted_rows(
        clean_air_df, "lap_start_ms", "track_position"
    ) == sorted(expected)


def test_traffic_detection_ignores_laps_by_same_driver(spark):
    starts = [("B", 0), ("A", 1000), ("A", 2000), ("A", 2001), ("A", 9000), ("B", 9000)]
    rows = [
        lap(d, lap_number, lap_start_ms=start)
        for lap_number, (d, start) in enumerate(starts, 2)
    ]
    counts_df = traffic.compute_clean_vs_dirty_air_pace(make_df(spark, "laps", rows))
    assert collect_sorted_rows(counts_df, "driver", "n_clean", "n_dirty") == [
        ("A", 1, 3),
        ("B", 1, 1),
    ]


def test_representative_lap_cutoff_includes_exactly_107_percent(spark):
    times = [99_000, 100_000, 100_000, 107_000, 107_001]
    rows = [
        lap("A", lap_number, time_ms) for lap_number, time_ms in enumerate(times, 1)
    ]
    result_df = lap_times.compute_representative_lap_time(make_df(spark, "laps", rows))
    assert collect_sorted_rows(result_df, "median_s", "n_kept", "representative_s") == [
        (100.0, 4, 101.5)
    ]


def test_wet_score_rerun_overwrites_only_selected_session_pair(spark, tables, out_dir):
    pairs = [
        {"race_id": race_id, "wet_race_id": 1, "dry_race_id": 2} for race_id in (7, 8)
    ]
    wet_laps = [lap("A", 1, 99_000), lap("A", 2, 101_000), lap("B")]
    initial_dir = tables(
        laps=[*wet_laps, lap("A", 1, 80_000, race_id=2)], session_pairs=pairs
    )
    updated_dir = tables(
        laps=[*wet_laps, lap("A", 1, 50_000, race_id=2)], session_pairs=pairs
    )
    wet.wet_performance_score(spark, initial_dir, out_dir)
    rescored_df = wet.wet_performance_score(spark, updated_dir, out_dir, race_id=8)
    assert collect_sorted_rows(rescored_df) == [(8, "A", 100.0, 50.0, 50.0, 100.0)]
    assert collect_sorted_rows(
        read_stored_table(spark, f"{out_dir}/wet_performance"),
        "race_id",
        "wet_change_pct",
    ) == [
        (7, 25.0),
        (8, 100.0),
    ]


def test_single_race_pace_returns_leaderboard_and_writes_summary(
    spark, tables, out_dir
):
    data_dir = tables(
        laps=[lap("A", 2, 105_000), lap("B", 3, 98_000), lap("A", race_id=2)],
        calendar=[race(1, track_km=7.0), race(2)],
    )
    leaderboard_df = pace.clean_air_race_pace(spark, data_dir, out_dir, race_id=1)
    assert collect_sorted_rows(
        leaderboard_df, "pace_rank", "driver", "pace_s_per_km"
    ) == [
        (1, "B", 14.0),
        (2, "A", 15.0),
    ]
    summary_df = read_stored_table(spark, f"{out_dir}/clean_air_summary")
    assert collect_sorted_rows(
        summary_df, "race_id", "compound", "track_km", "n_clean"
    ) == [(1, "SOFT", 7.0, 2)]


def test_republishing_overwrites_only_selected_season(spark, tables, out_dir):
    calendar = [race(1, season=2023), race(2)]
    initial_dir = tables(laps=[lap("A"), lap("A", race_id=2)], calendar=calendar)
    updated_dir = tables(
        laps=[lap("B"), lap("B", race_id=2)],
        calendar=calendar,
        driver_team=[make_driver_team("B", "")],
    )
    pace.write_results(spark, initial_dir, out_dir)
    published_df = pace.write_results(spark, updated_dir, out_dir, season=2024)
    assert collect_sorted_rows(published_df, "season", "driver", "team") == (
        [(2023, "A", None)] * 3 + [(2024, "B", "")] * 3
    )


def test_exported_files_contain_no_stale_rows(spark, tables, out_dir):
    calendar = [race(1, season=2023), race(2)]
    initial_dir = tables(laps=[lap("A"), lap("A", race_id=2)], calendar=calendar)
    updated_dir = tables(laps=[lap("B", race_id=2)], calendar=calendar)
    for data_dir in (initial_dir, updated_dir):
        pace.write_results(spark, data_dir, out_dir)
    for file_format in ("parquet", "csv", "json"):
        export_df = spark.read.load(
            f"{out_dir}/leaderboards/{file_format}", file_format, header=True
        )
        assert collect_sorted_rows(export_df, "season", "driver") == [(2024, "B")]


@pytest.mark.parametrize("job", [pace.clean_air_race_pace, features.race_features])
def test_laps_are_scanned_only_twice(spark, tiny_dir, monkeypatch, job):
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().sparkPlan().toString())
        original_write(writer, *args)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    with configured(spark, {"spark.sql.maxMetadataStringLength": "2000"}):
        plans.append(get_executed_plan(job(spark, tiny_dir)))
    assert "".join(plans).count("/laps.parquet") == 2


def test_sector_columns_are_pruned_when_no_feature_needs_them(spark, tables):
    data_dir = tables(
        laps=[lap("A", 2, 90_000), lap("A", 3, 92_000)],
        calendar=[race(1, season=2023), race(2)],
        qualifying=[make_qualifying_entry(1, "A", 88.0, race_id=2)],
    )
    with written_plans() as plans:
        features_df = race_features(
            RaceData(spark, data_dir), ["mean_lap_s", "pace_s", "wet_factor"]
        )
    assert collect_sorted_rows(features_df) == [(2, "A", 91.0, 91.0, None)]
    assert "lap_time_ms" in "".join(plans)
    assert "sector1_ms" not in "".join(plans)


def test_podium_text_rounds_half_milliseconds_away_from_zero(spark, tables):
    times = {"A": (87_614, 87_615), "B": (-1, 0), "C": (1_234_500, 1_234_500)}
    data_dir = tables(
        laps=[
            lap(driver, n, time_ms)
            for driver in times
            for n, time_ms in enumerate(times[driver])
        ],
        calendar=[race(1, season=2023), race(2)],
        qualifying=[
            make_qualifying_entry(n, driver, None, race_id=2)
            for n, driver in enumerate("ABCD")
        ],
    )
    standings_df = reports.baseline_standings(spark, data_dir)
    assert collect_sorted_rows(standings_df, "predicted_position", "result_text") == [
        (1, "1st Place: B - -0.001 s"),
        (2, "2nd Place: A - 87.615 s"),
        (3, "3rd Place: C - 1234.500 s"),
        (4, None),
    ]


def test_race_means_use_column_pruning_and_predicate_pushdown(spark, tiny_dir):
    laps_df = spark.read.parquet(f"{tiny_dir}/laps.parquet")
    plan = get_executed_plan(
        lap_times.compute_race_means(laps_df).select("race_id", "driver", "mean_lap_s")
    )
    assert (
        "struct<race_id:bigint,session_type:string,driver:string,lap_time_ms:int>"
        in plan
    )
    assert "EqualTo(session_type,R)" in plan


def _get_sorted_lap_times(data_dir, group_cols, condition):
    query = f"""
        SELECT {group_cols}, list(lap_time_ms ORDER BY lap_time_ms) FROM laps JOIN calendar
        USING (race_id) WHERE session_type = 'R' AND lap_time_ms > 0 AND {condition} GROUP BY ALL
    """
    return {
        tuple(key): times for *key, times in collect_sorted_rows(sql(data_dir, query))
    }


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_quantile_rank_error_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    times_by_group = _get_sorted_lap_times(data_dir, "circuit, season", "true")
    actual = collect_sorted_rows(laps.approx_lap_quantiles(spark, data_dir))
    assert len(actual) == len(times_by_group)
    for circuit, season, n_laps, *quantiles in actual:
        times = times_by_group[circuit, season]
        tolerance = 0.01 * n_laps + 1
        assert n_laps == len(times)
        for probability, value in zip([0.1, 0.5, 0.9], quantiles):
            min_rank = bisect_left(times, value) + 1
            max_rank = bisect_right(times, value)
            assert (
                min_rank <= max_rank
                and min_rank - tolerance <= probability * n_laps <= max_rank + tolerance
            )


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_best_lap_percentile_is_within_one_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    racing_lap_filter = "lap_number > 1 AND is_accurate"
    times_by_circuit = _get_sorted_lap_times(data_dir, "circuit", racing_lap_filter)
    times_by_race_driver = _get_sorted_lap_times(
        data_dir, "race_id, driver", racing_lap_filter
    )
    actual = collect_sorted_rows(laps.approx_best_lap_percentile(spark, data_dir))
    assert len(actual) == len(times_by_race_driver)
    for race_id, driver, circuit, best_lap_ms, percentile in actual:
        times = times_by_circuit[(circuit,)]
        assert best_lap_ms == times_by_race_driver[race_id, driver][0]
        assert bisect_left(times, best_lap_ms) / len(times) - 0.01 <= percentile
        assert percentile <= bisect_right(times, best_lap_ms) / len(times) + 0.01


@pytest.mark.parametrize("data", ["large_dir", "awkward_dir"])
def test_approx_distinct_driver_count_is_within_ten_percent(spark, request, data):
    data_dir = request.getfixturevalue(data)
    exact_query = """
        SELECT ['circuit_season', 'circuit', 'season', 'all'][grouping(circuit, season) + 1],
               circuit, season, count(*), count(DISTINCT driver)
        FROM laps JOIN calendar USING (race_id) GROUP BY CUBE (circuit, season)
    """
    actual = collect_sorted_rows(laps.approx_distinct_drivers(spark, data_dir))
    for approx_row, exact_row in zip(
        actual, collect_sorted_rows(sql(data_dir, exact_query)), strict=True
    ):
        assert approx_row[:4] == exact_row[:4]
        assert approx_row[4] == pytest.approx(exact_row[4], rel=0.1, abs=1)
