"""Historical features available before a race: last season's laps, form and positions gained."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.ordered import asof_join
from lapwise.functions.durations import mean_seconds_from_total
from lapwise.keys import CHAMPIONSHIP_KEY, ENTRANT_KEY, RACE_KEY

FORM_RACES = 3
SEASON_DRIVER_KEY = [*CHAMPIONSHIP_KEY, "driver"]


def with_history_race(calendar: DataFrame) -> DataFrame:
    """Add ``history_race_id``: the series' first race at the circuit in the previous season."""
    join_key = [*CHAMPIONSHIP_KEY, "circuit"]
    previous_season = (
        calendar.groupBy(*join_key)
        .agg(F.min(F.struct("round_no", "race_id"))["race_id"].alias("history_race_id"))
        .withColumn("season", F.col("season") + 1)
    )
    return lookup(calendar, previous_season, join_key)


def join_history(
    entrants: DataFrame, metrics: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Add each entrant's ``columns`` from their history race. Unmatched entrants get nulls."""
    history = metrics.select(
        F.col("race_id").alias("history_race_id"), "driver", *columns
    )
    return entrants.join(history, ["history_race_id", "driver"], "left")


def _compute_positions_gained(results: DataFrame, calendar: DataFrame) -> DataFrame:
    positions_gained = F.col("quali_position").cast("long") - F.col("finish_position")
    finishers = results.select(*ENTRANT_KEY, positions_gained.alias("gained")).dropna()
    return lookup(
        finishers, calendar.select(*RACE_KEY, "circuit", "season"), RACE_KEY, "inner"
    )


def compute_mean_position_change(results: DataFrame, calendar: DataFrame) -> DataFrame:
    """Compute mean positions gained from qualifying per circuit and driver, excluding retirements."""
    return (
        _compute_positions_gained(results, calendar)
        .groupBy("circuit", "driver")
        .agg(F.count("*").alias("n_races"), F.avg("gained").alias("position_change"))
    )


def with_position_change(
    entrants: DataFrame, results: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Add ``position_change``: mean positions gained at the race's circuit in earlier seasons.

    The array collected per driver and circuit stays small, with one element per season.
    """
    join_key = ["circuit", "driver"]
    circuit_history = (
        _compute_positions_gained(results, calendar)
        .groupBy(*join_key, "season")
        .agg(F.sum("gained").alias("gained"), F.count("*").alias("races"))
        .groupBy(*join_key)
        .agg(F.collect_list(F.struct("season", "gained", "races")).alias("record"))
    )
    prior_seasons = F.filter("record", lambda x: x["season"] < F.col("season"))
    total_gained, n_races = (
        F.aggregate(prior_seasons[field], F.lit(0).cast("long"), lambda acc, x: acc + x)
        for field in ("gained", "races")
    )
    return lookup(entrants, circuit_history, join_key).select(
        *entrants.columns, F.try_divide(total_gained, n_races).alias("position_change")
    )


def compute_season_mean_lap(
    entrants: DataFrame, means: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Compute each entrant's mean lap time over the championship's earlier rounds.

    Entries and race totals are unioned and partitioned by driver and championship, so each
    window partition holds at most two rows per round.
    """
    rounds = calendar.select(
        *RACE_KEY, *CHAMPIONSHIP_KEY, F.col("round_no").cast("long")
    )
    timeline = (
        means.select(*ENTRANT_KEY, "n_timed", "total_lap_ms")
        .unionByName(entrants.select(*ENTRANT_KEY), allowMissingColumns=True)
        .transform(lookup, rounds, RACE_KEY, "inner")
    )
    prior_rounds_window = (
        Window.partitionBy(*SEASON_DRIVER_KEY)
        .orderBy("round_no")
        .rangeBetween(Window.unboundedPreceding, -1)
    )
    n_laps = F.sum("n_timed").over(prior_rounds_window)
    return (
        timeline.select(
            *ENTRANT_KEY,
            F.count("n_timed").over(prior_rounds_window).alias("n_races"),
            F.coalesce(n_laps, F.lit(0)).alias("n_laps"),
            mean_seconds_from_total(
                F.sum("total_lap_ms").over(prior_rounds_window), n_laps
            ).alias("season_mean_lap_s"),
            F.col("n_timed").isNull().alias("is_entry"),
        )
        .where(F.col("is_entry"))
        .drop("is_entry")
    )


def compute_recent_driver_form(
    entrants: DataFrame, pace: DataFrame, max_races: int = FORM_RACES
) -> DataFrame:
    """Compute each entrant's pace per kilometre over their last ``max_races`` races in any series.

    Both inputs must include ``race_ts``.
    """
    recent_races = asof_join(
        entrants,
        pace,
        ["driver"],
        "race_ts",
        ["race_ts", "race_id"],
        "recent",
        max_races,
    )
    n_races = F.size("recent").cast("long")
    pace_sum = F.aggregate("recent.pace_s_per_km", F.lit(0.0), lambda acc, x: acc + x)
    last_race = F.get("recent", 0)
    return recent_races.select(
        *ENTRANT_KEY,
        n_races.alias("n_races"),
        last_race["race_id"].alias("last_race_id"),
        last_race["pace_s_per_km"].alias("last_pace_s_per_km"),
        F.try_divide(pace_sum, n_races).alias("form_s_per_km"),
    )


def season_pace(pace: DataFrame) -> DataFrame:
    """Compute each driver's mean, best and latest pace per kilometre in each championship."""
    return pace.groupBy(*SEASON_DRIVER_KEY).agg(
        F.count("*").alias("n_races"),
        F.avg("pace_s_per_km").alias("mean_pace_s_per_km"),
        F.min("pace_s_per_km").alias("best_pace_s_per_km"),
        F.max("round_no").alias("last_round_no"),
        F.max_by("pace_s_per_km", F.struct("round_no", "race_id")).alias(
            "last_pace_s_per_km"
        ),
    )
