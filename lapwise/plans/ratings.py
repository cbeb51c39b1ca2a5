"""Jobs that compute driver ratings from the full race history."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.operators import duels, ratings, teammates
from lapwise.sources.inputs import RaceData


def adjusted_driver_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's pace, adjusted for circuit, weather and field strength."""
    return ratings.compute_adjusted_driver_pace(RaceData(spark, data_dir).laps)


def teammate_duel_strength(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate each driver's car-independent strength from teammate head-to-head results."""
    data = RaceData(spark, data_dir)
    return duels.teammate_duel_strength(
        data.race_results, data.calendar, data.driver_team
    )


def teammate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of comparable drivers: the connected components of the teammate graph."""
    return teammates.find_teammate_groups(RaceData(spark, data_dir).driver_team)


def running_driver_rating(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's running rating after every active month, across seasons and series."""
    data = RaceData(spark, data_dir)
    return ratings.compute_running_driver_rating(data.race_results, data.calendar)
