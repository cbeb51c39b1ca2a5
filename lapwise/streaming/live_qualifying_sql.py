"""DuckDB SQL equivalents of the final output tables of :mod:`lapwise.streaming.live_qualifying`."""

from lapwise.plans.loading_sql import QUALIFYING_TABLE
from lapwise.plans.predictions_sql import SAUDI_ARABIA_EXAMPLES

QUALIFYING_ORDER = f"""
SELECT race_id, driver, qualifying_s,
       row_number() OVER (PARTITION BY race_id ORDER BY set_s NULLS LAST, driver)::INT
           AS provisional_position,
       set_s - min(set_s) OVER (PARTITION BY race_id) AS gap_to_pole_s
FROM (SELECT *, if(time_status = 'set', qualifying_s, NULL) AS set_s FROM ({QUALIFYING_TABLE}))
"""

SCORED_ENTRANTS = f"""
SELECT race_id, driver, entry_id, adjusted_qualifying_s
FROM ({SAUDI_ARABIA_EXAMPLES}) JOIN ({QUALIFYING_TABLE}) USING (race_id, driver)
"""
