"""Streaming jobs that maintain live tables from incoming weather forecasts."""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapwise.distributed.joins import (
    keep_latest_per_key,
    lookup,
    filter_by_races,
    get_column_bounds,
)
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.keys import RACE_KEY, RACE_START_KEY
from lapwise.operators import forecasts
from lapwise.sources.inputs import RaceData, spread
from lapwise.sources.tables import StoredTable
from lapwise.streaming.runner import await_output_table, start


def _upcoming_races_filter(payloads: DataFrame) -> Column:
    """Build a pushdown predicate that skips races starting before the earliest ``fetched_at``."""
    min_fetched_at, _ = get_column_bounds(payloads, "fetched_at")
    return F.col("race_ts") >= min_fetched_at


def start_race_weather(
    payloads: DataFrame, calendar: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each race's latest forecast. Payloads without slots go to ``<path>.rejected``."""
    spark = payloads.sparkSession
    weather_table = StoredTable(spark, path, RACE_KEY)
    rejected_table = StoredTable(spark, f"{path}.rejected", ["payload_id"])

    def upsert_forecasts(batch: DataFrame, _batch_id: int) -> None:
        rejected_table.upsert(forecasts.rejected_payloads(batch))
        slots = forecasts.parse_forecast(spread(batch, "payload_id"))
        updates = (
            forecasts.get_race_start_forecast(
                calendar.where(_upcoming_races_filter(batch)), slots
            )
            .where(F.col("forecast_matched"))
            .select(
                *RACE_KEY, "payload_id", "fetched_at", "rain", "temperature", "is_wet"
            )
        )
        if weather_table.exists():
            updates = materialize(updates)
            existing = filter_by_races(weather_table.read(), updates)
            updates = keep_latest_per_key(
                updates.unionByName(existing), RACE_KEY, ["fetched_at", "payload_id"]
            )
        weather_table.upsert(updates)

    return start(payloads, upsert_forecasts, path, every)


def stream_race_weather(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_race_weather`` with each race's rain probability and temperature."""
    data = RaceData(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/live_race_weather"
    query = start_race_weather(
        data.stream("forecast_payloads"), data.calendar, path, every
    )
    return await_output_table(spark, query, path)


def start_rain_alerts(
    payloads: DataFrame, calendar: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain an alert for each wet/dry transition in the forecast for a race start.

    A late-arriving payload is ordered by fetch time and can invalidate an alert. All readings are
    therefore stored in ``<path>.readings``, and alerts are recomputed for the race starts that a
    micro-batch affects.
    """
    spark = payloads.sparkSession
    readings_table = StoredTable(
        spark, f"{path}.readings", [*RACE_START_KEY, "payload_id"]
    )
    alerts_table = StoredTable(spark, path, RACE_START_KEY)

    def upsert_alerts(batch: DataFrame, _batch_id: int) -> None:
        is_upcoming = _upcoming_races_filter(batch)
        slots = forecasts.parse_forecast(spread(batch, "payload_id"))
        new_readings = materialize(
            forecasts.get_rain_readings(slots, calendar.where(is_upcoming))
        )
        race_starts = new_readings.select(*RACE_START_KEY).distinct()
        affected = lookup(
            readings_table.upsert(new_readings).read().where(is_upcoming),
            race_starts,
            RACE_START_KEY,
            "left_semi",
        )
        alerts_table.upsert(
            forecasts.detect_rain_alerts(affected), withdraw=race_starts
        )

    return start(payloads, upsert_alerts, path, every)


def stream_rain_alerts(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Update ``live_rain_alerts`` whenever a race's forecast crosses the 75% rain threshold."""
    data = RaceData(spark, data_dir)
    path = f"{resolve_output_dir(spark, out_dir)}/live_rain_alerts"
    query = start_rain_alerts(
        data.stream("forecast_payloads"), data.calendar, path, every
    )
    return await_output_table(spark, query, path)
