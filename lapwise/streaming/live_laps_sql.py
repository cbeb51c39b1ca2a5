"""DuckDB SQL equivalents of the final output tables of :mod:`lapwise.streaming.live_laps`."""

from lapwise.plans.pace_sql import CLEAN_AIR_RACE_PACE

LAP_ARCHIVE_SUMMARY = """
SELECT race_id, session_type, driver, count(*) AS n_laps, max(lap_number) AS last_lap_number,
       sum(lap_time_ms)::BIGINT AS total_lap_ms, max(received_at) AS last_received_at
FROM (SELECT DISTINCT * FROM laps)
GROUP BY ALL
"""

LAP_LEADERBOARD = """
SELECT *, row_number() OVER (PARTITION BY race_id, session_type ORDER BY mean_lap_s, driver)::INT
              AS pace_rank
FROM (
    SELECT race_id, session_type, driver, count(*) AS n_timed,
           sum(lap_time_ms) / (1000 * count(*)) AS mean_lap_s,
           min(lap_time_ms) FILTER (lap_time_ms > 0) AS best_lap_ms,
           max(lap_number) AS last_lap_number, arg_max(lap_time_ms, lap_number) AS last_lap_ms
    FROM laps WHERE lap_time_ms IS NOT NULL
    GROUP BY ALL
)
"""

CLEAN_AIR_PACE = f"SELECT * EXCLUDE (pace_rank) FROM ({CLEAN_AIR_RACE_PACE})"

TRACK_CONDITIONS = """
SELECT race_id, time_bucket(INTERVAL 5 MINUTE, ended_at) AS period_start, count(*) AS n_laps,
       count(*) FILTER (compound IN ('INTERMEDIATE', 'WET')) AS n_wet_tyre,
       count(*) FILTER (is_accurate) AS n_accurate, avg(lap_time_ms) / 1000 AS mean_lap_s
FROM laps WHERE session_type = 'R' AND ended_at IS NOT NULL
GROUP BY ALL
"""

POSITION_CHANGES = """
WITH placed AS (
    SELECT DISTINCT race_id, driver, lap_number, track_position FROM laps WHERE session_type = 'R'
)
SELECT race_id, driver, later.lap_number, earlier.track_position AS from_position,
       later.track_position AS to_position, from_position - to_position AS places_gained
FROM placed earlier JOIN placed later USING (race_id, driver)
WHERE earlier.lap_number = later.lap_number::BIGINT - 1 AND from_position <> to_position
"""
