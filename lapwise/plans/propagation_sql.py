"""DuckDB reference query for :mod:`lapwise.plans.propagation`, run against the input tables."""

from lapwise.plans.features_sql import RACE_FEATURES
from lapwise.plans.loading_sql import CORRECTED_LAPS

_LAP_FEATURES = f"""
SELECT race_id, driver, feature, value
FROM ({RACE_FEATURES}) UNPIVOT INCLUDE NULLS (value FOR feature IN (
    mean_lap_s, complete_lap_s, sector1_s, sector2_s, sector3_s, wet_factor, pace_s, pace_s_per_km
))
"""

FEATURE_CHANGES = f"""
WITH delivered AS (SELECT DISTINCT * FROM laps), corrected AS ({CORRECTED_LAPS})
SELECT race_id, driver, feature, earlier.value AS old_value, later.value AS new_value
FROM (WITH laps AS (FROM delivered) {_LAP_FEATURES}) earlier
JOIN (WITH laps AS (FROM corrected) {_LAP_FEATURES}) later USING (race_id, driver, feature)
WHERE abs(old_value - new_value) > 1e-7 OR (old_value IS NULL) <> (new_value IS NULL)
"""
