"""Tests that every job expressible in SQL matches its reference query run in DuckDB."""

import pytest

from lapwise.plans import (
    events,
    events_sql,
    features,
    features_sql,
    laps,
    laps_sql,
    loading,
    loading_sql,
    pace,
    pace_sql,
    propagation,
    propagation_sql,
    ratings,
    ratings_sql,
    reports,
    reports_sql,
    weather,
    weather_sql,
    wet,
    wet_sql,
)
from lapwise.streaming import (
    live_laps,
    live_laps_sql,
    live_qualifying,
    live_qualifying_sql,
    live_weather,
    live_weather_sql,
)
from tests.support import assert_tables_equal, sql

SQL_BY_JOB = {
    laps.mean_lap_time: laps_sql.MEAN_LAP_TIME,
    laps.mean_sector_times: laps_sql.MEAN_SECTOR_TIMES,
    laps.representative_lap_time: laps_sql.REPRESENTATIVE_LAP_TIME,
    laps.chronological_laps: laps_sql.CHRONOLOGICAL_LAPS,
    laps.tyre_stint_pace: laps_sql.TYRE_STINT_PACE,
    laps.clean_vs_dirty_air_pace: laps_sql.CLEAN_VS_DIRTY_AIR_PACE,
    laps.distinct_drivers: laps_sql.DISTINCT_DRIVERS,
    laps.lap_quality_report: laps_sql.LAP_QUALITY_REPORT,
    pace.dominant_compound: pace_sql.DOMINANT_COMPOUND,
    pace.clean_air_laps: pace_sql.CLEAN_AIR_LAPS,
    pace.clean_air_summary: pace_sql.CLEAN_AIR_SUMMARY,
    pace.clean_air_race_pace: pace_sql.CLEAN_AIR_RACE_PACE,
    pace.write_results: pace_sql.PUBLISHED_LEADERBOARDS,
    pace.team_pace_rollup: pace_sql.TEAM_PACE_ROLLUP,
    pace.teammate_deltas: pace_sql.TEAMMATE_DELTAS,
    pace.recent_driver_form: pace_sql.RECENT_DRIVER_FORM,
    wet.wet_performance_score: wet_sql.WET_PERFORMANCE_SCORE,
    wet.career_wet_index: wet_sql.CAREER_WET_INDEX,
    wet.wet_score_from_forecasts: wet_sql.WET_SCORE_FROM_FORECASTS,
    wet.score_race_pairs: wet_sql.RACE_PAIR_SCORES,
    wet.audit_session_pairs: wet_sql.SESSION_PAIR_AUDIT,
    weather.rain_threshold_backtest: weather_sql.RAIN_THRESHOLD_BACKTEST,
    weather.parse_forecast: weather_sql.FORECAST_SLOTS,
    weather.forecast_at: weather_sql.FORECAST_AT,
    weather.interpolate_race_weather: weather_sql.INTERPOLATED_RACE_WEATHER,
    weather.forecast_drift_by_lead: weather_sql.FORECAST_DRIFT_BY_LEAD,
    events.resolve_event: events_sql.RESOLVED_EVENTS,
    events.scan_laps: events_sql.REQUESTED_LAPS,
    loading.ingest_laps: loading_sql.INGEST_OUTCOMES,
    loading.qualifying_table: loading_sql.QUALIFYING_TABLE,
    loading.upsert_forecast_slots: loading_sql.NEWEST_FORECASTS,
    loading.duration_seconds: loading_sql.TYPED_DURATIONS,
    loading.merge_lap_corrections: loading_sql.CORRECTED_LAP_TIMES,
    loading.refresh_season_pace: loading_sql.SEASON_PACE,
    propagation.propagate_lap_corrections: propagation_sql.FEATURE_CHANGES,
    features.team_score: features_sql.TEAM_SCORE,
    features.mean_position_change: features_sql.MEAN_POSITION_CHANGE,
    features.season_mean_lap: features_sql.SEASON_MEAN_LAP,
    features.join_history: features_sql.ENTRANT_HISTORY,
    features.lookup_team_score: features_sql.ENTRANT_TEAM_SCORE,
    features.team_score_gaps: features_sql.TEAM_SCORE_GAPS,
    features.check_qualifying_times: features_sql.CHECKED_QUALIFYING_TIMES,
    features.lookup_factor: features_sql.ENTRANT_FACTORS,
    features.race_features: features_sql.RACE_FEATURES,
    features.wet_adjust_qualifying: features_sql.WET_ADJUSTED_QUALIFYING,
    features.complete_cases: features_sql.COMPLETE_CASES,
    features.impute_mean: features_sql.MEAN_FILLED_INPUTS,
    features.impute_median: features_sql.MEDIAN_FILLED_INPUTS,
    features.feature_profile: features_sql.FEATURE_PROFILE,
    features.feature_correlations: features_sql.FEATURE_CORRELATIONS,
    reports.baseline_standings: reports_sql.BASELINE_STANDINGS,
    reports.baseline_backtest: reports_sql.BASELINE_BACKTEST,
    reports.race_weekend_overview: reports_sql.RACE_WEEKEND_OVERVIEW,
    ratings.teammate_groups: ratings_sql.TEAMMATE_GROUPS,
    live_laps.stream_ingest_laps: live_laps_sql.LAP_ARCHIVE_SUMMARY,
    live_laps.stream_lap_leaderboard: live_laps_sql.LAP_LEADERBOARD,
    live_laps.stream_clean_air_pace: live_laps_sql.CLEAN_AIR_PACE,
    live_laps.stream_track_conditions: live_laps_sql.TRACK_CONDITIONS,
    live_laps.stream_position_changes: live_laps_sql.POSITION_CHANGES,
    live_weather.stream_race_weather: live_weather_sql.RACE_WEATHER,
    live_weather.stream_rain_alerts: live_weather_sql.RAIN_ALERTS,
    live_qualifying.stream_qualifying_order: live_qualifying_sql.QUALIFYING_ORDER,
}


@pytest.mark.parametrize("job", SQL_BY_JOB, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample", "awkward", "empty"])
def test_job_matches_reference_sql(spark, request, job, data):
    data_dir = request.getfixturevalue(f"{data}_dir")
    expected = sql(data_dir, SQL_BY_JOB[job])
    has_fixed_rows = job is weather.rain_threshold_backtest
    assert (expected.num_rows == 0) == (data == "empty" and not has_fixed_rows)
    assert_tables_equal(job(spark, data_dir), expected)
