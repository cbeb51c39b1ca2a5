"""DuckDB reference queries for :mod:`lapwise.plans.laps`, run on the input tables."""

MEAN_LAP_TIME = """
SELECT race_id, session_type, driver,
       count(*) AS n_timed,
       sum(lap_time_ms) / (1000 * count(*)) AS mean_lap_s,
       count(*) FILTER (complete) AS n_complete,
       sum(lap_time_ms) FILTER (complete) / (1000 * n_complete) AS complete_lap_s
FROM (
    SELECT *, sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL
              AS complete
    FROM laps WHERE lap_time_ms IS NOT NULL
)
GROUP BY race_id, session_type, driver
"""

MEAN_RACE_LAP = f"SELECT * FROM ({MEAN_LAP_TIME}) WHERE session_type = 'R'"

MEAN_SECTOR_TIMES = """
SELECT *, sector1_s + sector2_s + sector3_s AS total_sector_s,
       sector1_s - min(sector1_s) OVER field AS gap1_s,
       sector2_s - min(sector2_s) OVER field AS gap2_s,
       sector3_s - min(sector3_s) OVER field AS gap3_s
FROM (
    SELECT race_id, session_type, driver, count(*) AS n_laps,
           avg(sector1_ms) / 1000 AS sector1_s,
           avg(sector2_ms) / 1000 AS sector2_s,
           avg(sector3_ms) / 1000 AS sector3_s
    FROM laps
    WHERE lap_time_ms IS NOT NULL
      AND sector1_ms IS NOT NULL AND sector2_ms IS NOT NULL AND sector3_ms IS NOT NULL
    GROUP BY ALL
)
WINDOW field AS (PARTITION BY race_id, session_type)
"""

REPRESENTATIVE_LAP_TIME = """
SELECT race_id, driver, count(*) AS n_laps,
       avg(lap_time_ms) / 1000 AS raw_mean_s,
       min(median_ms) / 1000 AS median_s,
       count(*) FILTER (kept) AS n_kept,
       avg(lap_time_ms) FILTER (kept) / 1000 AS representative_s
FROM (
    SELECT *, median(lap_time_ms) OVER (PARTITION BY race_id, driver) AS median_ms,
           100 * lap_time_ms::BIGINT <= 107 * median_ms AS kept
    FROM laps WHERE session_type = 'R' AND lap_time_ms > 0
)
GROUP BY ALL
"""

CHRONOLOGICAL_LAPS = """
SELECT race_id, session_type, driver, lap_number,
       row_number() OVER started AS sequence_no,
       lap_start_ms,
       lap_start_ms::BIGINT - lag(lap_start_ms) OVER started AS since_previous_ms
FROM (SELECT DISTINCT * FROM laps)
WINDOW started AS (
    PARTITION BY race_id, session_type ORDER BY lap_start_ms NULLS LAST, driver, lap_number
)
"""

TYRE_STINT_PACE = """
WITH marked AS (
    SELECT *, compound IS DISTINCT FROM
                  lag(compound) OVER (PARTITION BY race_id, driver ORDER BY lap_number) AS changed,
           CASE WHEN lap_number > 1 AND is_accurate THEN lap_time_ms / 1000 END AS measured_s
    FROM (SELECT DISTINCT * FROM laps WHERE session_type = 'R' AND compound IS NOT NULL)
), numbered AS (
    SELECT *, sum(changed::INT) OVER (PARTITION BY race_id, driver ORDER BY lap_number) AS stint
    FROM marked
)
SELECT race_id, driver, stint::INT AS stint_no, compound,
       min(lap_number) AS first_lap, max(lap_number) AS last_lap, count(*) AS n_laps,
       avg(measured_s) AS pace_s,
       CASE WHEN count(measured_s) >= 3 THEN regr_slope(measured_s, lap_number) END
           AS decay_s_per_lap
FROM numbered
GROUP BY race_id, driver, stint, compound
"""

CLEAN_VS_DIRTY_AIR_PACE = """
WITH started AS (
    SELECT DISTINCT *, lap_start_ms::BIGINT AS start_ms
    FROM laps WHERE session_type = 'R' AND lap_start_ms IS NOT NULL
), measured AS (
    SELECT *, EXISTS (
        SELECT 1 FROM started other
        WHERE other.race_id = lap.race_id AND other.driver <> lap.driver
          AND other.start_ms BETWEEN lap.start_ms - 2000 AND lap.start_ms
    ) AS dirty
    FROM started lap WHERE lap_number > 1 AND is_accurate AND lap_time_ms IS NOT NULL
)
SELECT race_id, driver,
       count(*) FILTER (NOT dirty) AS n_clean, count(*) FILTER (dirty) AS n_dirty,
       avg(lap_time_ms) FILTER (NOT dirty) / 1000 AS clean_s,
       avg(lap_time_ms) FILTER (dirty) / 1000 AS dirty_s,
       dirty_s - clean_s AS traffic_loss_s
FROM measured
GROUP BY race_id, driver
"""

DISTINCT_DRIVERS = """
SELECT race_id, driver,
       CASE WHEN drove AND entered THEN 'both' WHEN drove THEN 'laps_only' ELSE 'entry_only' END
           AS status,
       count(drove) OVER (PARTITION BY race_id) AS n_drove
FROM (SELECT DISTINCT race_id, driver, true AS drove FROM laps WHERE session_type = 'R')
FULL JOIN (SELECT DISTINCT race_id, driver, true AS entered FROM qualifying) USING (race_id, driver)
"""

LAP_QUALITY_REPORT = """
WITH once AS (
    SELECT *, count(*) AS copies,
           sector1_ms::BIGINT + sector2_ms + sector3_ms AS sector_sum
    FROM laps GROUP BY ALL
), lost AS (
    SELECT race_id, session_type, sum(missing)::BIGINT AS n_lost
    FROM (
        SELECT race_id, session_type, max(lap_number) - count(*) AS missing
        FROM once WHERE lap_number >= 1 GROUP BY race_id, session_type, driver
    )
    GROUP BY ALL
)
SELECT race_id, session_type, sum(copies)::BIGINT AS n_rows, count(*) AS n_laps,
       count(*) FILTER (lap_time_ms IS NULL) AS n_untimed,
       count(*) FILTER (lap_time_ms IS NOT NULL AND sector_sum IS NULL) AS n_sectors_missing,
       count(*) FILTER (sector_sum <> lap_time_ms) AS n_sector_mismatch,
       count(*) FILTER (is_accurate IS NOT TRUE) AS n_not_accurate,
       count(*) FILTER (received_at > ended_at + INTERVAL 60 SECOND) AS n_late,
       coalesce(min(n_lost), 0) AS n_lost
FROM once LEFT JOIN lost USING (race_id, session_type)
GROUP BY race_id, session_type
"""
