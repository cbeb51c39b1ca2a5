"""Build the race weekend summary table."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.keys import RACE_KEY


def _min_with_name(condition: Column, value: Column, name_col: str) -> Column:
    """Aggregate to the minimum value and its name where ``condition`` holds, breaking ties by name."""
    return F.min(
        F.when(condition, F.struct(value.alias("value"), F.col(name_col).alias("name")))
    )


def build_race_weekend_overview(
    calendar: DataFrame,
    entries: DataFrame,
    weather: DataFrame,
    team_points: DataFrame,
    pace: DataFrame,
) -> DataFrame:
    """Return one summary row per calendar race. Inputs are aggregated to race grain before joining."""
    qualifying_s = F.col("qualifying_s")
    points = F.col("points")
    pace_s = F.col("pace_s")
    qualifying_summary = entries.groupBy(*RACE_KEY).agg(
        F.count("*").alias("n_entrants"),
        _min_with_name(qualifying_s > 0, qualifying_s, "driver").alias("pole"),
    )
    leading_teams = team_points.groupBy(*RACE_KEY).agg(
        _min_with_name(points > 0, -points, "team").alias("leader")
    )
    fastest_drivers = pace.groupBy(*RACE_KEY).agg(
        _min_with_name(pace_s.isNotNull(), pace_s, "driver").alias("fastest")
    )
    return (
        calendar.join(weather, RACE_KEY)
        .join(qualifying_summary, RACE_KEY, "left")
        .join(leading_teams, RACE_KEY, "left")
        .join(fastest_drivers, RACE_KEY, "left")
        .select(
            *RACE_KEY,
            "season",
            "circuit",
            F.coalesce("n_entrants", F.lit(0)).alias("n_entrants"),
            F.col("pole.name").alias("pole_driver"),
            F.col("pole.value").alias("pole_s"),
            "rain",
            "temperature",
            F.col("leader.name").alias("leading_team"),
            F.col("fastest.name").alias("pace_driver"),
            F.col("fastest.value").alias("pace_s"),
        )
    )
