"""DuckDB reference queries for :mod:`lapwise.plans.pace`, run on the input tables."""

DOMINANT_COMPOUND = """
SELECT race_id, session_type, compound, n_laps,
       count(*) OVER field AS n_compounds, n_laps / sum(n_laps) OVER field AS lap_share
FROM (
    SELECT race_id, session_type, compound, count(*) AS n_laps
    FROM laps WHERE lap_number > 1 AND is_accurate AND compound IS NOT NULL
    GROUP BY ALL
)
WINDOW field AS (PARTITION BY race_id, session_type)
QUALIFY row_number() OVER (field ORDER BY n_laps DESC, compound) = 1
"""

CLEAN_AIR_LAPS = f"""
WITH candidates AS (
    SELECT laps.* FROM laps JOIN ({DOMINANT_COMPOUND}) USING (race_id, session_type, compound)
    WHERE lap_number > 1 AND is_accurate AND lap_end_ms IS NOT NULL AND track_position IS NOT NULL
)
SELECT race_id, session_type, driver, lap_number, count(*) AS n_copies,
       compound, track_position, lap_start_ms, lap_time_ms
FROM candidates lap
WHERE NOT EXISTS (
    SELECT 1 FROM candidates ahead
    WHERE ahead.race_id = lap.race_id AND ahead.session_type = lap.session_type
      AND ahead.lap_start_ms = lap.lap_start_ms
      AND ahead.track_position = lap.track_position::BIGINT - 1
)
GROUP BY ALL
"""

CLEAN_AIR_RACE_PACE = f"""
SELECT race_id, driver, compound, n_laps, pace_s,
       CASE WHEN track_km <> 0 AND NOT isnan(track_km) THEN pace_s / track_km END AS pace_s_per_km,
       row_number() OVER (PARTITION BY race_id ORDER BY pace_s_per_km NULLS LAST, driver)::INT
           AS pace_rank
FROM (
    SELECT race_id, driver, compound, sum(n_copies)::BIGINT AS n_laps,
           sum(n_copies * lap_time_ms)::BIGINT
               / (1000 * sum(n_copies) FILTER (lap_time_ms IS NOT NULL)) AS pace_s
    FROM ({CLEAN_AIR_LAPS}) WHERE session_type = 'R'
    GROUP BY ALL
)
LEFT JOIN calendar USING (race_id)
"""

COMPARABLE_PACE = f"""
SELECT * FROM ({CLEAN_AIR_RACE_PACE}) JOIN calendar USING (race_id) WHERE pace_s_per_km IS NOT NULL
"""

CLEAN_AIR_SUMMARY = f"""
WITH staged AS (
    SELECT race_id, dominant.compound,
           lap_number > 1 AND is_accurate AS valid,
           valid AND laps.compound = dominant.compound AS on_compound,
           on_compound AND lap_end_ms IS NOT NULL AND track_position IS NOT NULL AS positioned
    FROM laps LEFT JOIN ({DOMINANT_COMPOUND}) dominant USING (race_id, session_type)
    WHERE session_type = 'R'
), clean AS (
    SELECT race_id, sum(n_copies)::BIGINT AS n_clean, count(DISTINCT driver) AS n_drivers
    FROM ({CLEAN_AIR_LAPS}) WHERE session_type = 'R' GROUP BY ALL
)
SELECT race_id, compound, track_km, count(*) AS n_rows, count(*) FILTER (valid) AS n_valid,
       count(*) FILTER (on_compound) AS n_on_compound, count(*) FILTER (positioned) AS n_positioned,
       coalesce(min(n_clean), 0) AS n_clean, coalesce(min(n_drivers), 0) AS n_drivers
FROM staged LEFT JOIN clean USING (race_id) LEFT JOIN calendar USING (race_id)
GROUP BY race_id, compound, track_km
"""

PUBLISHED_LEADERBOARDS = f"""
SELECT unnest(['parquet', 'csv', 'json']) AS file_format,
       race_id, driver, season, team, compound, pace_s, pace_s_per_km, pace_rank
FROM ({CLEAN_AIR_RACE_PACE})
JOIN calendar USING (race_id)
LEFT JOIN driver_team USING (driver, season)
"""

TEAM_PACE_ROLLUP = f"""
SELECT CASE grouping(series_id, season, team)
           WHEN 0 THEN 'team' WHEN 1 THEN 'season' WHEN 3 THEN 'series' ELSE 'all'
       END AS grain,
       series_id, season, team,
       count(DISTINCT race_id) AS n_races, count(DISTINCT driver) AS n_drivers,
       avg(pace_s_per_km) AS mean_pace_s_per_km, min(pace_s_per_km) AS best_pace_s_per_km
FROM ({COMPARABLE_PACE}) LEFT JOIN driver_team USING (driver, season)
GROUP BY ROLLUP (series_id, season, team)
HAVING count(*) > 0
"""

TEAMMATE_DELTAS = f"""
WITH timed AS (
    SELECT race_id, season, team, driver, pace_s
    FROM ({CLEAN_AIR_RACE_PACE})
    JOIN calendar USING (race_id) JOIN driver_team USING (driver, season)
    WHERE pace_s IS NOT NULL
)
SELECT season, a.driver AS driver_a, b.driver AS driver_b, team, count(*) AS n_races,
       count(*) FILTER (a.pace_s < b.pace_s) AS n_a_faster,
       count(*) FILTER (b.pace_s < a.pace_s) AS n_b_faster,
       avg(a.pace_s - b.pace_s) AS mean_delta_s
FROM timed a JOIN timed b USING (race_id, season, team)
WHERE a.driver < b.driver
GROUP BY ALL
"""

RECENT_DRIVER_FORM = f"""
SELECT race_id, driver, count(past_race_id) AS n_races,
       min(past_race_id) FILTER (age = 1) AS last_race_id,
       min(pace_s_per_km) FILTER (age = 1) AS last_pace_s_per_km,
       avg(pace_s_per_km) AS form_s_per_km
FROM (
    SELECT entrant.race_id, entrant.driver, past.race_id AS past_race_id, past.pace_s_per_km,
           row_number() OVER (
               PARTITION BY entrant.race_id, entrant.driver
               ORDER BY past.race_ts DESC, past.race_id DESC
           ) AS age
    FROM (
        SELECT DISTINCT race_id, driver, race_ts FROM qualifying JOIN calendar USING (race_id)
    ) entrant
    LEFT JOIN ({COMPARABLE_PACE}) past
        ON past.driver = entrant.driver AND past.race_ts < entrant.race_ts
)
WHERE age <= 3
GROUP BY ALL
"""
