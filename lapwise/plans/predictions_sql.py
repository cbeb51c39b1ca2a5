"""DuckDB SQL that derives each preset's rows, imputed features and labels from the input tables.

The predictions cannot be expressed in SQL, but all of the training data can.
"""

from lapwise.plans.features_sql import RACE_FEATURES, SEASON_MEAN_LAP
from lapwise.plans.wet_sql import CAREER_WET_INDEX


def _impute_sql(aggregate: str, *features: str) -> str:
    return ", ".join(
        f"coalesce({name}, {aggregate}({name}) OVER (PARTITION BY race_id), 0) AS {name}"
        for name in features
    )


def _wet_adjusted_sql(wet_time_expr: str) -> str:
    return f"""(
    SELECT *, if(rain >= 0.75, {wet_time_expr}, qualifying_s) AS adjusted_qualifying_s
    FROM ({RACE_FEATURES})
)"""


BAHRAIN_EXAMPLES = f"""
SELECT race_id, driver, {_impute_sql("avg", "qualifying_s", "sector1_s", "sector2_s", "sector3_s")},
       27::DOUBLE AS temperature, 0::DOUBLE AS rain, complete_lap_s AS label_s
FROM ({RACE_FEATURES})
"""

JAPAN_EXAMPLES = f"""
SELECT race_id, driver,
       {_impute_sql("avg", "qualifying_s", "sector1_s", "sector2_s", "sector3_s", "wet_factor")},
       coalesce(temp_c, 20) AS temperature, 100 * rain AS rain_pct, complete_lap_s AS label_s
FROM ({RACE_FEATURES})
"""

SAUDI_ARABIA_EXAMPLES = f"""
SELECT race_id, driver, adjusted_qualifying_s, rain, coalesce(temp_c, 20) AS temperature,
       team_score, complete_lap_s AS label_s
FROM {_wet_adjusted_sql("qualifying_s + wet_factor")}
WHERE qualifying_s IS NOT NULL AND wet_factor IS NOT NULL
  AND team_score IS NOT NULL AND complete_lap_s IS NOT NULL
"""

MIAMI_EXAMPLES = f"""
SELECT race_id, driver, {_impute_sql("avg", "adjusted_qualifying_s")}, rain,
       coalesce(temp_c, 20) AS temperature, {_impute_sql("avg", "team_score", "pace_s_per_km")},
       coalesce(mean_lap_s, avg(mean_lap_s) OVER (PARTITION BY race_id)) AS label_s
FROM {_wet_adjusted_sql("qualifying_s + wet_factor")}
"""

MONACO_EXAMPLES = f"""
SELECT race_id, driver, {_impute_sql("median", "adjusted_qualifying_s")}, rain,
       coalesce(temp_c, 20) AS temperature,
       {_impute_sql("median", "team_score", "pace_s", "position_change")}, complete_lap_s AS label_s
FROM {_wet_adjusted_sql("qualifying_s * (1 + wet_factor / 100)")}
WHERE complete_lap_s IS NOT NULL
"""

SPAIN_EXAMPLES = f"""
SELECT race_id, driver, {_impute_sql("median", "adjusted_qualifying_s")}, rain,
       coalesce(temp_c, 25) AS temperature,
       {_impute_sql("median", "team_score", "pace_s", "position_change")}, complete_lap_s AS label_s
FROM {_wet_adjusted_sql("qualifying_s * 1.05")}
WHERE complete_lap_s IS NOT NULL
"""

BELGIUM_EXAMPLES = f"""
SELECT * FROM ({SPAIN_EXAMPLES})
WHERE race_id IN (
    SELECT DISTINCT ON (series_id) race_id FROM calendar SEMI JOIN qualifying USING (race_id)
    ORDER BY season DESC, round_no DESC, race_id DESC
)
"""

CAREER_FACTOR_EXAMPLES = f"""
WITH supplied AS (
    SELECT race_id, driver, qualifying_s, rain, complete_lap_s AS label_s,
           list_count([median_change_pct, season_mean_lap_s, gained])::INT AS n_supplied,
           coalesce(median_change_pct, wet_factor) AS wet_factor,
           coalesce(season_mean_lap_s, pace_s) AS pace_s,
           coalesce(gained, position_change) AS position_change
    FROM ({RACE_FEATURES})
    LEFT JOIN ({CAREER_WET_INDEX}) USING (driver)
    LEFT JOIN ({SEASON_MEAN_LAP}) USING (race_id, driver)
    LEFT JOIN (
        SELECT driver, avg(quali_position::BIGINT - finish_position) AS gained
        FROM race_results GROUP BY ALL
    ) USING (driver)
    WHERE complete_lap_s IS NOT NULL
)
SELECT race_id, driver, n_supplied, wet_factor,
       {_impute_sql("median", "adjusted_qualifying_s", "pace_s", "position_change")}, label_s
FROM (
    SELECT *, qualifying_s * if(rain >= 0.75, 1 + wet_factor / 100, 1) AS adjusted_qualifying_s
    FROM supplied
)
"""
