"""DuckDB reference SQL for :mod:`lapwise.plans.answers`, covering everything but the predictions."""

from lapwise.plans.events_sql import RESOLVED_EVENTS
from lapwise.plans.pace_sql import CLEAN_AIR_LAPS
from lapwise.plans.predictions_sql import MONACO_EXAMPLES

PACE_LEADER_ANSWERS = f"""
WITH leaders AS (
    SELECT race_id, session_type, driver AS pace_leader,
           sum(n_copies * lap_time_ms)::BIGINT / (1000 * sum(n_copies)) AS best_pace_s
    FROM ({CLEAN_AIR_LAPS}) WHERE lap_time_ms IS NOT NULL
    GROUP BY race_id, session_type, driver
    QUALIFY row_number() OVER (PARTITION BY race_id, session_type ORDER BY best_pace_s, driver) = 1
)
SELECT request_id, status, race_id, pace_leader, best_pace_s,
       if(status = 'resolved', coalesce(n, 0), NULL) AS n_ranked
FROM ({RESOLVED_EVENTS}) JOIN event_requests USING (request_id)
LEFT JOIN leaders USING (race_id, session_type)
LEFT JOIN (SELECT race_id, count(*) AS n FROM ({MONACO_EXAMPLES}) GROUP BY ALL) USING (race_id)
"""
