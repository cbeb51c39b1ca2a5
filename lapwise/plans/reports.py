"""Race reporting jobs that do not require a model."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.distributed.workspace import resolve_output_dir
from lapwise.keys import RACE_KEY
from lapwise.operators import (
    clean_air,
    entries,
    forecasts,
    lap_times,
    overview,
    standings,
)
from lapwise.operators.features import race_features
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store


def baseline_standings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute standings and podiums from last season's mean lap time, as a model baseline."""
    history = race_features(
        RaceData(spark, data_dir), ["mean_lap_s", "n_timed", "total_lap_ms"]
    )
    return standings.compute_baseline_standings(history)


def baseline_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest last season's mean lap times against each race's mean laps, winner and podium."""
    data = RaceData(spark, data_dir)
    history = race_features(data, ["mean_lap_s"])
    actual_means = lap_times.compute_race_means(data.laps)
    return standings.backtest(history, "mean_lap_s", actual_means, data.race_results)


def race_weekend_overview(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build one row per race with entries, fastest qualifier, weather, leading team and best pace.

    Writes ``race_overview``.
    """
    data = RaceData(spark, data_dir)
    race_overview = overview.build_race_weekend_overview(
        data.calendar,
        entries.get_latest_qualifying_entries(data.qualifying),
        forecasts.get_race_start_forecast(
            data.calendar, forecasts.parse_forecast(data.forecast_payloads)
        ),
        data.team_points,
        clean_air.mean_clean_air_pace(data.laps, data.calendar),
    )
    return store(
        race_overview, f"{resolve_output_dir(spark, out_dir)}/race_overview", RACE_KEY
    )
