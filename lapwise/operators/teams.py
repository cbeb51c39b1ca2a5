"""Team strength and pace."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup, disable_broadcast, with_group_aggregates
from lapwise.functions.text import normalized
from lapwise.keys import CHAMPIONSHIP_KEY, ENTRANT_KEY, RACE_KEY


def team_score(team_points: DataFrame) -> DataFrame:
    """Divide each team's pre-race points by the leader's, whether or not the leader is entered."""
    return with_group_aggregates(
        team_points, RACE_KEY, max_points=F.max("points")
    ).withColumn("team_score", F.try_divide("points", "max_points"))


def with_team(rows: DataFrame, driver_team: DataFrame) -> DataFrame:
    """Add ``team`` by joining on driver and season; null if unknown."""
    return lookup(rows, driver_team, ["driver", "season"])


def lookup_team_score(
    rows: DataFrame, driver_team: DataFrame, team_points: DataFrame
) -> DataFrame:
    """Add ``team`` and ``team_score`` to rows with race, season and driver columns."""
    join_key = [*RACE_KEY, "team"]
    scores = team_score(team_points).select(*join_key, "team_score")
    # Standings compress so well that Spark would otherwise broadcast over a million rows.
    return lookup(with_team(rows, driver_team), disable_broadcast(scores), join_key)


def find_missing_team_scores(
    rows: DataFrame, driver_team: DataFrame, team_points: DataFrame
) -> DataFrame:
    """Return the entrants whose team score is missing, with the ``reason``.

    If a driver code or team name fails to match only because of case or whitespace padding,
    ``suggestion`` holds the matching spelling, provided it is unique.
    """
    join_key = [*RACE_KEY, "team"]
    known_drivers = driver_team.withColumn("is_known", F.lit(True))
    scores = team_score(team_points).select(
        *join_key, "team_score", F.lit(True).alias("is_listed")
    )
    reason = (
        F.when(F.col("season").isNull(), "unknown_race")
        .when(F.col("is_known").isNull(), "unknown_driver")
        .when(F.col("team").isNull(), "no_team")
        .when(F.col("is_listed").isNull(), "unknown_team")
        .otherwise("no_points")
    )
    suggestion = F.when(reason == "unknown_driver", F.col("driver_spelling")).when(
        reason == "unknown_team", F.col("team_spelling")
    )
    return (
        lookup(with_team(rows, known_drivers), scores, join_key)
        .where(F.col("team_score").isNull())
        .transform(_with_suggested_spelling, driver_team, "season", "driver")
        .transform(_with_suggested_spelling, team_points, "race_id", "team")
        .select(
            *ENTRANT_KEY, "team", reason.alias("reason"), suggestion.alias("suggestion")
        )
    )


def _with_suggested_spelling(
    rows: DataFrame, table: DataFrame, scope: str, name: str
) -> DataFrame:
    """Add ``<name>_spelling``: the unique match in ``table`` after normalization, or null."""
    spellings = table.groupBy(scope, normalized(name).alias("plain")).agg(
        F.when(F.count("*") == 1, F.min(name)).alias(f"{name}_spelling")
    )
    normalized_rows = rows.withColumn("plain", normalized(name))
    return lookup(normalized_rows, spellings, [scope, "plain"]).drop("plain")


def compute_team_pace_rollup(pace: DataFrame, driver_team: DataFrame) -> DataFrame:
    """Aggregate pace per kilometre by team, with season and series subtotals and a grand total."""
    grain = (
        F.when(F.grouping("series_id") == 1, "all")
        .when(F.grouping("season") == 1, "series")
        .when(F.grouping("team") == 1, "season")
        .otherwise("team")
    )
    totals = (
        with_team(pace, driver_team)
        .rollup(*CHAMPIONSHIP_KEY, "team")
        .agg(
            F.count_distinct("race_id").alias("n_races"),
            F.count_distinct("driver").alias("n_drivers"),
            F.avg("pace_s_per_km").alias("mean_pace_s_per_km"),
            F.min("pace_s_per_km").alias("best_pace_s_per_km"),
            grain.alias("grain"),
        )
    )
    return totals.select("grain", *totals.drop("grain").columns)
