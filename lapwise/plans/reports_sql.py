"""DuckDB reference queries for :mod:`lapwise.plans.reports`, run against the input tables."""

from lapwise.plans.features_sql import ENTRANT_HISTORY
from lapwise.plans.laps_sql import MEAN_RACE_LAP
from lapwise.plans.loading_sql import QUALIFYING_TABLE
from lapwise.plans.pace_sql import CLEAN_AIR_RACE_PACE
from lapwise.plans.weather_sql import FORECAST_AT

BASELINE_STANDINGS = f"""
WITH rounded AS (
    SELECT race_id AS history_race_id, driver,
           round(sum(lap_time_ms) / count(lap_time_ms))::BIGINT * 0.001 AS shown_s
    FROM laps WHERE session_type = 'R' GROUP BY race_id, driver
), placed AS (
    SELECT *, mean_lap_s - min(mean_lap_s) OVER (PARTITION BY race_id) AS gap_s,
           row_number() OVER (PARTITION BY race_id ORDER BY mean_lap_s NULLS LAST, driver) AS place
    FROM ({ENTRANT_HISTORY}) LEFT JOIN rounded USING (history_race_id, driver)
)
SELECT race_id, driver, mean_lap_s, place::INT AS predicted_position, gap_s,
       place <= 3 AND mean_lap_s IS NOT NULL AS on_podium,
       ['1st', '2nd', '3rd'][place] || ' Place: ' || driver || ' - ' || shown_s || ' s'
           AS result_text
FROM placed
"""

BASELINE_BACKTEST = f"""
SELECT race_id, count(*) AS n_drivers, avg(abs(miss)) AS mae_s, avg(miss) AS bias_s,
       count(*) FILTER (place <= 3 AND finish_position IN (1, 2, 3)) AS podium_hits,
       count(*) FILTER (place = 1 AND finish_position = 1) > 0 AS winner_hit
FROM (
    SELECT race_id, finish_position, past.mean_lap_s - actual.mean_lap_s AS miss,
           row_number() OVER (PARTITION BY race_id ORDER BY past.mean_lap_s, driver) AS place
    FROM ({ENTRANT_HISTORY}) past
    JOIN ({MEAN_RACE_LAP}) actual USING (race_id, driver)
    LEFT JOIN race_results USING (race_id, driver)
    WHERE past.mean_lap_s IS NOT NULL
)
GROUP BY ALL
"""

RACE_WEEKEND_OVERVIEW = f"""
SELECT race_id, season, circuit, coalesce(n_entrants, 0) AS n_entrants, pole_driver, pole_s,
       rain, temperature, leading_team, pace_driver, pace_s
FROM calendar
JOIN ({FORECAST_AT}) USING (race_id)
LEFT JOIN (
    SELECT race_id, count(DISTINCT driver) AS n_entrants FROM qualifying GROUP BY ALL
) USING (race_id)
LEFT JOIN (
    SELECT DISTINCT ON (race_id) race_id, driver AS pole_driver, qualifying_s AS pole_s
    FROM ({QUALIFYING_TABLE}) WHERE qualifying_s > 0 ORDER BY qualifying_s, driver
) USING (race_id)
LEFT JOIN (
    SELECT DISTINCT ON (race_id) race_id, team AS leading_team
    FROM team_points WHERE points > 0 ORDER BY points DESC, team
) USING (race_id)
LEFT JOIN (
    SELECT DISTINCT ON (race_id) race_id, driver AS pace_driver, pace_s
    FROM ({CLEAN_AIR_RACE_PACE}) WHERE pace_s IS NOT NULL ORDER BY pace_s, driver
) USING (race_id)
"""
