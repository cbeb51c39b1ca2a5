"""DuckDB reference queries for :mod:`lapwise.plans.wet`, run against the input tables."""

from lapwise.plans.laps_sql import MEAN_RACE_LAP
from lapwise.plans.weather_sql import FORECAST_AT, RAIN_SHARES

WET_PERFORMANCE_SCORE = f"""
WITH means AS ({MEAN_RACE_LAP})
SELECT pair.race_id, wet.driver, wet.mean_lap_s AS wet_s, dry.mean_lap_s AS dry_s,
       wet_s - dry_s AS lap_time_diff_s, 100 * lap_time_diff_s / nullif(dry_s, 0) AS wet_change_pct
FROM session_pairs pair
JOIN means wet ON wet.race_id = pair.wet_race_id
JOIN means dry ON dry.race_id = pair.dry_race_id AND dry.driver = wet.driver
"""

CAREER_WET_INDEX = f"""
WITH changes AS (
    SELECT DISTINCT wet_race_id, dry_race_id, driver, wet_change_pct
    FROM ({WET_PERFORMANCE_SCORE}) JOIN session_pairs USING (race_id)
    WHERE wet_race_id <> dry_race_id AND wet_change_pct IS NOT NULL
)
SELECT driver, count(*) AS n_pairs, avg(wet_change_pct) AS mean_change_pct,
       median(wet_change_pct) AS median_change_pct, avg(wet_change_pct - field_pct) AS vs_field_pct
FROM (
    SELECT *, avg(wet_change_pct) OVER (PARTITION BY wet_race_id, dry_race_id) AS field_pct
    FROM changes
)
GROUP BY ALL
"""

WET_SCORE_FROM_FORECASTS = f"""
WITH means AS ({MEAN_RACE_LAP}), races AS (
    SELECT * FROM calendar JOIN ({FORECAST_AT}) USING (race_id)
    WHERE pop IS NOT NULL AND race_id IN (SELECT race_id FROM means)
), pairs AS (
    SELECT wet.race_id AS wet_race_id, dry.race_id AS dry_race_id
    FROM races wet JOIN races dry USING (series_id, circuit)
    WHERE wet.is_wet AND NOT dry.is_wet AND dry.race_ts < wet.race_ts
    QUALIFY row_number() OVER (
        PARTITION BY wet.race_id ORDER BY dry.race_ts DESC, dry.race_id DESC
    ) = 1
)
SELECT wet_race_id, wet.driver, dry_race_id, wet.mean_lap_s AS wet_s, dry.mean_lap_s AS dry_s,
       100 * (wet_s - dry_s) / nullif(dry_s, 0) AS wet_change_pct
FROM pairs
JOIN means wet ON wet.race_id = wet_race_id
JOIN means dry ON dry.race_id = dry_race_id AND dry.driver = wet.driver
"""

RACE_PAIR_SCORES = f"""
WITH means AS ({MEAN_RACE_LAP}), races AS (
    SELECT *, row_number() OVER (ORDER BY rain_share, race_ts, race_id) AS wetness
    FROM calendar JOIN ({RAIN_SHARES}) USING (race_id)
)
SELECT wet.race_id AS wet_race_id, dry.race_id AS dry_race_id, in_wet.driver,
       wet.rain_share AS wet_rain_share, dry.rain_share AS dry_rain_share,
       in_wet.mean_lap_s AS wet_s, in_dry.mean_lap_s AS dry_s, wet_s - dry_s AS lap_time_diff_s,
       100 * lap_time_diff_s / nullif(dry_s, 0) AS wet_change_pct
FROM races wet JOIN races dry USING (series_id, circuit)
JOIN means in_wet ON in_wet.race_id = wet.race_id
JOIN means in_dry ON in_dry.race_id = dry.race_id AND in_dry.driver = in_wet.driver
WHERE wet.wetness > dry.wetness
"""

SESSION_PAIR_AUDIT = f"""
WITH means AS ({MEAN_RACE_LAP}), shares AS ({RAIN_SHARES})
SELECT pair.*, in_wet.rain_share AS wet_rain_share, in_dry.rain_share AS dry_rain_share,
       (
           SELECT count(*) FROM means a JOIN means b USING (driver)
           WHERE a.race_id = wet_race_id AND b.race_id = dry_race_id
       ) AS n_drivers,
       CASE WHEN wet_race_id = dry_race_id THEN 'same_race'
            WHEN in_wet.rain_share + in_dry.rain_share IS NULL THEN 'no_laps'
            WHEN own.season + wet.season + dry.season IS NULL THEN 'unknown_race'
            WHEN wet.circuit <> dry.circuit THEN 'other_circuit'
            WHEN greatest(wet.race_ts, dry.race_ts) >= own.race_ts THEN 'not_earlier'
            WHEN in_wet.rain_share <= 0.5 THEN 'not_wet'
            WHEN in_dry.rain_share > 0.5 THEN 'not_dry'
            ELSE 'ok' END AS verdict
FROM session_pairs pair
LEFT JOIN shares in_wet ON in_wet.race_id = wet_race_id
LEFT JOIN shares in_dry ON in_dry.race_id = dry_race_id
LEFT JOIN calendar own ON own.race_id = pair.race_id
LEFT JOIN calendar wet ON wet.race_id = wet_race_id
LEFT JOIN calendar dry ON dry.race_id = dry_race_id
"""
