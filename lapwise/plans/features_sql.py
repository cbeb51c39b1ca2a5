"""DuckDB reference queries for :mod:`lapwise.plans.features`, run on the input tables."""

from lapwise.plans.laps_sql import MEAN_RACE_LAP, MEAN_SECTOR_TIMES
from lapwise.plans.loading_sql import QUALIFYING_TABLE
from lapwise.plans.pace_sql import CLEAN_AIR_RACE_PACE
from lapwise.plans.weather_sql import FORECAST_AT
from lapwise.plans.wet_sql import WET_PERFORMANCE_SCORE

ENTRANTS = "SELECT DISTINCT race_id, driver FROM qualifying"

TEAM_SCORE = """
SELECT race_id, team, points, max(points) OVER (PARTITION BY race_id) AS max_points,
       points / nullif(max_points, 0) AS team_score
FROM team_points
"""

MEAN_POSITION_CHANGE = """
SELECT circuit, driver, count(*) AS n_races,
       avg(quali_position::BIGINT - finish_position) AS position_change
FROM race_results JOIN calendar USING (race_id)
WHERE quali_position IS NOT NULL AND finish_position IS NOT NULL
GROUP BY ALL
"""

SEASON_MEAN_LAP = f"""
SELECT race.race_id, entrant.driver, count(DISTINCT past.race_id) AS n_races,
       count(past.race_id) AS n_laps, avg(lap_time_ms) / 1000 AS season_mean_lap_s
FROM ({ENTRANTS}) entrant JOIN calendar race USING (race_id)
LEFT JOIN (
    SELECT * FROM laps JOIN calendar USING (race_id)
    WHERE session_type = 'R' AND lap_time_ms IS NOT NULL
) past
    ON past.driver = entrant.driver AND past.series_id = race.series_id
    AND past.season = race.season AND past.round_no < race.round_no
GROUP BY ALL
"""

ENTRANT_HISTORY = f"""
WITH entrants AS (
    SELECT race_id, driver, (
        SELECT past.race_id FROM calendar past
        WHERE past.series_id = race.series_id AND past.circuit = race.circuit
          AND past.season = race.season - 1
        ORDER BY past.round_no, past.race_id LIMIT 1
    ) AS history_race_id
    FROM ({ENTRANTS}) LEFT JOIN calendar race USING (race_id)
)
SELECT entrants.*, mean_lap_s, complete_lap_s, sector1_s, sector2_s, sector3_s, total_sector_s
FROM entrants LEFT JOIN (
    FROM ({MEAN_RACE_LAP}) LEFT JOIN ({MEAN_SECTOR_TIMES}) USING (race_id, session_type, driver)
) past ON past.race_id = history_race_id AND past.driver = entrants.driver
"""

ENTRANT_TEAM_SCORE = f"""
SELECT race_id, driver, team, team_score
FROM ({ENTRANTS})
LEFT JOIN calendar USING (race_id)
LEFT JOIN driver_team USING (driver, season)
LEFT JOIN ({TEAM_SCORE}) USING (race_id, team)
"""

TEAM_SCORE_GAPS = f"""
SELECT race_id, driver, team, reason, CASE reason
    WHEN 'unknown_driver' THEN (
        SELECT if(count(*) = 1, min(seat.driver), NULL) FROM driver_team seat
        WHERE seat.season = gap.season
          AND lower(trim(seat.driver, ' ')) = lower(trim(gap.driver, ' '))
    )
    WHEN 'unknown_team' THEN (
        SELECT if(count(*) = 1, min(listed.team), NULL) FROM team_points listed
        WHERE listed.race_id = gap.race_id
          AND lower(trim(listed.team, ' ')) = lower(trim(gap.team, ' '))
    )
    END AS suggestion
FROM (
    SELECT race_id, driver, team, season, CASE
        WHEN season IS NULL THEN 'unknown_race'
        WHEN seat.driver IS NULL THEN 'unknown_driver'
        WHEN team IS NULL THEN 'no_team'
        WHEN scores.team IS NULL THEN 'unknown_team'
        ELSE 'no_points' END AS reason
    FROM ({ENTRANTS})
    LEFT JOIN calendar USING (race_id)
    LEFT JOIN driver_team seat USING (driver, season)
    LEFT JOIN ({TEAM_SCORE}) scores USING (race_id, team)
    WHERE team_score IS NULL
) gap
"""

CHECKED_QUALIFYING_TIMES = f"""
SELECT race_id, driver, qualifying_s, timed_s,
       if(time_status = 'set', qualifying_s - timed_s, NULL) AS error_s,
       CASE WHEN timed_s IS NULL THEN 'unverifiable' WHEN time_status <> 'set' THEN 'not_typed'
            WHEN abs(error_s) < 0.0005 THEN 'confirmed' ELSE 'differs' END AS verdict
FROM ({QUALIFYING_TABLE}) LEFT JOIN (
    SELECT race_id, driver, min(lap_time_ms) / 1000 AS timed_s
    FROM laps WHERE session_type = 'Q' AND lap_time_ms > 0 GROUP BY ALL
) USING (race_id, driver)
"""

ENTRANT_FACTORS = f"""
SELECT entrant.race_id, entrant.driver, wet_change_pct AS wet_factor, pace_s, pace_s_per_km, (
    SELECT avg(quali_position::BIGINT - finish_position)
    FROM race_results result JOIN calendar past USING (race_id)
    WHERE result.driver = entrant.driver
      AND past.circuit = race.circuit AND past.season < race.season
) AS position_change
FROM ({ENTRANT_HISTORY}) entrant
LEFT JOIN calendar race USING (race_id)
LEFT JOIN ({WET_PERFORMANCE_SCORE}) USING (race_id, driver)
LEFT JOIN ({CLEAN_AIR_RACE_PACE}) pace
    ON pace.race_id = history_race_id AND pace.driver = entrant.driver
"""

RACE_FEATURES = f"""
SELECT race_id, driver, qualifying_s, mean_lap_s, complete_lap_s, sector1_s, sector2_s, sector3_s,
       wet_factor, pace_s, pace_s_per_km, position_change, team_score,
       coalesce(rain, 0) AS rain, temp_c
FROM ({QUALIFYING_TABLE})
JOIN ({ENTRANT_HISTORY}) USING (race_id, driver)
JOIN ({ENTRANT_FACTORS}) USING (race_id, driver)
JOIN ({ENTRANT_TEAM_SCORE}) USING (race_id, driver)
LEFT JOIN ({FORECAST_AT}) USING (race_id)
"""

WET_ADJUSTED_QUALIFYING = f"""
SELECT race_id, driver, qualifying_s, wet_factor, rain, rain >= 0.75 AS is_wet,
       if(is_wet, qualifying_s + wet_factor, qualifying_s) AS additive_s,
       if(is_wet, qualifying_s * (1 + wet_factor / 100), qualifying_s) AS multiplied_s,
       if(is_wet, qualifying_s * 1.05, qualifying_s) AS flat_s
FROM ({RACE_FEATURES})
"""

COMPLETE_CASES = f"""
SELECT race_id, driver, missing_inputs = '' AS is_kept, missing_inputs,
       count(*) FILTER (missing_inputs = '') OVER (PARTITION BY race_id) AS n_kept
FROM (
    SELECT *, concat_ws(',',
        if(qualifying_s IS NULL, 'qualifying_s', NULL),
        if(wet_factor IS NULL, 'wet_factor', NULL),
        if(team_score IS NULL, 'team_score', NULL),
        if(complete_lap_s IS NULL, 'complete_lap_s', NULL)
    ) AS missing_inputs
    FROM ({RACE_FEATURES})
)
"""

MEAN_FILLED_INPUTS = f"""
SELECT race_id, driver, feature, value IS NULL AS was_missing,
       coalesce(
           value,
           avg(value) OVER (PARTITION BY race_id, feature),
           if(feature = 'mean_lap_s', NULL, 0)
       ) AS filled_value
FROM ({RACE_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN (
    qualifying_s, sector1_s, sector2_s, sector3_s, wet_factor, pace_s_per_km, team_score, mean_lap_s
))
"""

MEDIAN_FILLED_INPUTS = f"""
SELECT race_id, driver, feature, value IS NULL AS was_missing,
       coalesce(value, median(value) OVER (PARTITION BY race_id, feature), 0) AS filled_value
FROM ({RACE_FEATURES})
UNPIVOT INCLUDE NULLS (value FOR feature IN (qualifying_s, team_score, pace_s, position_change))
WHERE complete_lap_s IS NOT NULL
"""

FEATURE_PROFILE = f"""
SELECT season, feature, count(*) AS n_rows, count(*) - count(value) AS n_missing,
       min(value) AS min_value, max(value) AS max_value, avg(value) AS mean_value,
       stddev_samp(value) AS stddev_value
FROM (FROM ({RACE_FEATURES}) JOIN calendar USING (race_id))
UNPIVOT INCLUDE NULLS (value FOR feature IN (
    qualifying_s, complete_lap_s, wet_factor, pace_s, pace_s_per_km, position_change, team_score,
    rain, temp_c
))
GROUP BY ALL
"""

FEATURE_CORRELATIONS = f"""
SELECT circuit, feature, count(value) AS n_pairs,
       CASE WHEN n_pairs >= 3 AND count(DISTINCT value) > 1
                 AND count(DISTINCT finish_position) FILTER (value IS NOT NULL) > 1
            THEN corr(value, finish_position) END AS correlation
FROM (
    FROM ({RACE_FEATURES}) JOIN calendar USING (race_id) JOIN race_results USING (race_id, driver)
    WHERE finish_position IS NOT NULL
)
UNPIVOT INCLUDE NULLS (
    value FOR feature IN (qualifying_s, team_score, wet_factor, pace_s, position_change)
)
GROUP BY circuit, feature
"""
