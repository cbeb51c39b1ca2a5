"""DuckDB reference queries for :mod:`lapwise.plans.loading`, run on the input tables."""

from lapwise.plans.pace_sql import COMPARABLE_PACE
from lapwise.plans.weather_sql import FORECAST_SLOTS

INGEST_OUTCOMES = """
SELECT race_id, session_type, season, round_no,
       count(*) FILTER (outcome = 'repeat') AS n_repeat,
       count(*) FILTER (outcome = 'unknown_race') AS n_unknown_race,
       count(*) FILTER (outcome = 'bad_value') AS n_bad_value,
       count(*) FILTER (outcome = 'stored') AS n_stored
FROM (
    SELECT *, CASE
        WHEN row_number() OVER (PARTITION BY race_id, session_type, driver, lap_number) > 1
            THEN 'repeat'
        WHEN season IS NULL THEN 'unknown_race'
        WHEN lap_number < 1 OR track_position < 1 OR lap_time_ms < 1
            OR sector1_ms < 1 OR sector2_ms < 1 OR sector3_ms < 1 THEN 'bad_value'
        ELSE 'stored' END AS outcome
    FROM laps LEFT JOIN calendar USING (race_id)
)
GROUP BY ALL
"""

QUALIFYING_TABLE = """
SELECT race_id, driver, entry_id, time_s AS qualifying_s,
       CASE WHEN time_s IS NULL THEN 'missing' WHEN time_s <= 0 THEN 'not_positive' ELSE 'set' END
           AS time_status,
       count(*) OVER entrant AS n_lines
FROM (SELECT *, CASE WHEN NOT isnan(qualifying_s) THEN qualifying_s END AS time_s FROM qualifying)
WINDOW entrant AS (PARTITION BY race_id, driver)
QUALIFY entry_id = max(entry_id) OVER entrant
"""

NEWEST_FORECASTS = f"""
SELECT weather_site, slot_ts, payload_id, fetched_at, pop, temp_c
FROM ({FORECAST_SLOTS}) WHERE slot_ts IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY weather_site, slot_ts ORDER BY fetched_at DESC, payload_id DESC, slot_index
) = 1
"""

TYPED_DURATIONS = r"""
SELECT correction_id,
       CASE WHEN coalesce(typed, '') = '' THEN 'missing' WHEN total_s > 0 THEN 'ok'
            ELSE 'invalid' END AS status,
       (1000 * nullif(total_s, 0))::INT AS lap_time_ms, nullif(total_s, 0)::DOUBLE AS lap_time_s
FROM (
    SELECT DISTINCT correction_id, trim(lap_time_text, ' ') AS typed, CASE
        WHEN regexp_full_match(typed, '\d{1,5}(\.\d{1,3})?') THEN typed::DECIMAL(12, 3)
        WHEN regexp_full_match(typed, '\d{1,3}:[0-5]\d(\.\d{1,3})?')
            THEN 60 * split_part(typed, ':', 1)::INT + split_part(typed, ':', 2)::DECIMAL(12, 3)
        END AS total_s
    FROM lap_corrections WHERE NOT is_deleted
)
"""

CORRECTED_LAPS = f"""
WITH applied AS (
    SELECT race_id, session_type, driver, lap_number, correction_id, is_deleted,
           lap_time_ms AS new_time_ms
    FROM lap_corrections LEFT JOIN ({TYPED_DURATIONS}) USING (correction_id)
    WHERE is_deleted OR status = 'ok'
    QUALIFY row_number() OVER (
        PARTITION BY race_id, session_type, driver, lap_number
        ORDER BY issued_at DESC, correction_id DESC
    ) = 1
)
SELECT * EXCLUDE (delivered, is_deleted, new_time_ms)
         REPLACE (coalesce(new_time_ms, lap_time_ms) AS lap_time_ms),
       CASE WHEN correction_id IS NULL THEN 'original' WHEN delivered THEN 'updated'
            ELSE 'inserted' END AS origin
FROM (SELECT DISTINCT *, true AS delivered FROM laps)
FULL JOIN applied USING (race_id, session_type, driver, lap_number)
WHERE is_deleted IS NOT TRUE
"""

CORRECTED_LAP_TIMES = f"""
SELECT race_id, session_type, driver, lap_number, lap_time_ms, compound, correction_id, origin
FROM ({CORRECTED_LAPS})
"""

SEASON_PACE = f"""
SELECT series_id, season, driver, count(*) AS n_races,
       avg(pace_s_per_km) AS mean_pace_s_per_km, min(pace_s_per_km) AS best_pace_s_per_km,
       max(round_no) AS last_round_no,
       last(pace_s_per_km ORDER BY round_no, race_id) AS last_pace_s_per_km
FROM ({COMPARABLE_PACE})
GROUP BY ALL
"""
