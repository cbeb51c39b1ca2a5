"""Jobs that process stored weather API responses."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.distributed.workspace import resolve_output_dir
from lapwise.operators import forecasts, wet
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store


def _load_forecast_slots(data: RaceData) -> DataFrame:
    return forecasts.parse_forecast(data.forecast_payloads)


def parse_forecast(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Flatten the weather payloads into one typed row per forecast slot.

    Writes ``forecast_slots``, and ``rejected_payloads`` for payloads that contain no slots.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    store(
        forecasts.rejected_payloads(data.forecast_payloads),
        f"{out_dir}/rejected_payloads",
    )
    return store(_load_forecast_slots(data), f"{out_dir}/forecast_slots")


def forecast_at(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return rain probability and temperature at each race's exact start, or defaults if absent."""
    data = RaceData(spark, data_dir)
    return forecasts.get_race_start_forecast(
        data.calendar, _load_forecast_slots(data)
    ).drop("fetched_at")


def interpolate_race_weather(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each race's weather, interpolating when it starts between two forecast slots."""
    data = RaceData(spark, data_dir)
    return forecasts.interpolate_race_weather(data.calendar, _load_forecast_slots(data))


def forecast_drift_by_lead(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute forecast drift by lead time in days, to show how early a prediction is reliable."""
    return forecasts.compute_forecast_drift_by_lead(
        _load_forecast_slots(RaceData(spark, data_dir))
    )


def rain_threshold_backtest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Backtest twenty rain probability thresholds against actual rain tyre usage in each race."""
    data = RaceData(spark, data_dir)
    weather = forecasts.get_race_start_forecast(
        data.calendar, _load_forecast_slots(data)
    )
    return forecasts.backtest_rain_thresholds(
        weather, wet.compute_rain_shares(wet.compute_means_with_tyre_counts(data.laps))
    )
