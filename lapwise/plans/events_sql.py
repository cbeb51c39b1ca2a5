"""DuckDB reference queries for :mod:`lapwise.plans.events`, run on the input tables."""

RESOLVED_EVENTS = """
SELECT request_id,
       CASE count(race_id) WHEN 0 THEN 'unknown' WHEN 1 THEN 'resolved' ELSE 'ambiguous' END
           AS status,
       count(race_id) AS n_matches,
       CASE WHEN count(race_id) = 1 THEN min(race_id) END AS race_id,
       CASE WHEN count(race_id) = 1 THEN min(round_no) END AS round_no
FROM event_requests LEFT JOIN (
    SELECT request_id, race_id, round_no
    FROM (SELECT *, lower(trim(event_text, ' ')) AS name FROM event_requests)
    JOIN calendar USING (series_id, season)
    WHERE CASE WHEN regexp_full_match(name, '[0-9]+')
               THEN ltrim(name, '0') = ltrim(round_no::VARCHAR, '0')
               ELSE name <> '' AND list_contains([lower(trim(a, ' ')) FOR a IN aliases], name) END
) USING (request_id)
GROUP BY request_id
"""

REQUESTED_LAPS = f"""
SELECT DISTINCT race_id, session_type, driver, lap_number, lap_time_ms / 1000 AS lap_time_s,
       sector1_ms / 1000 AS sector1_s, sector2_ms / 1000 AS sector2_s,
       sector3_ms / 1000 AS sector3_s, lap_start_ms / 1000 AS lap_start_s,
       lap_end_ms / 1000 AS lap_end_s, track_position, compound, is_accurate,
       lap_time_s + sector1_s + sector2_s + sector3_s IS NOT NULL AS is_complete
FROM laps SEMI JOIN (
    SELECT race_id, session_type FROM ({RESOLVED_EVENTS}) JOIN event_requests USING (request_id)
) USING (race_id, session_type)
"""
