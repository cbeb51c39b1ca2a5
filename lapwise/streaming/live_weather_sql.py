"""DuckDB SQL equivalents of the final output tables of :mod:`lapwise.streaming.live_weather`."""

from lapwise.plans.weather_sql import FORECAST_AT, FORECAST_SLOTS

RACE_WEATHER = f"""
SELECT race_id, payload_id, fetched_at, rain, temperature, is_wet
FROM ({FORECAST_AT}) JOIN forecast_payloads USING (payload_id)
"""

RAIN_ALERTS = f"""
WITH readings AS (
    SELECT weather_site, race_ts, payload_id, fetched_at, pop
    FROM (SELECT DISTINCT weather_site, race_ts FROM calendar)
    JOIN ({FORECAST_SLOTS}) USING (weather_site)
    WHERE slot_ts = race_ts AND fetched_at <= race_ts
    QUALIFY row_number() OVER (PARTITION BY payload_id, race_ts ORDER BY slot_index) = 1
)
SELECT *, if(pop >= 0.75, 'wet', 'dry') AS alert
FROM readings WHERE pop IS NOT NULL
QUALIFY alert <> lag(alert, 1, 'dry') OVER (
    PARTITION BY weather_site, race_ts ORDER BY fetched_at, payload_id
)
"""
