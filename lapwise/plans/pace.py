"""Jobs based on clean-air pace. See :mod:`lapwise.operators.clean_air` for the definition."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.joins import filter_by_races
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.functions.laps import is_race_session
from lapwise.keys import CHAMPIONSHIP_KEY, ENTRANT_KEY
from lapwise.operators import clean_air, entries, history, teammates, teams
from lapwise.operators.events import resolve_race_filter
from lapwise.sources.exports import FORMAT_OPTIONS, export_seasons, read_export
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store_races


def dominant_compound(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each session's most used tyre compound and its share of the racing laps."""
    return clean_air.dominant_compound(RaceData(spark, data_dir).laps)


def clean_air_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the laps classified as clean-air laps in each session."""
    return clean_air.clean_air_laps(RaceData(spark, data_dir).laps)


def clean_air_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report each race's compound, track length and lap count after each clean-air filter."""
    data = RaceData(spark, data_dir)
    totals = clean_air.aggregate_lap_totals(data.laps.where(is_race_session()))
    return clean_air.clean_air_summary(totals, data.calendar)


def clean_air_race_pace(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Rank drivers by mean clean-air lap time in each race, or only in ``race_id`` if given.

    Writes ``pace_leaderboard`` and ``clean_air_summary``.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    races = resolve_race_filter(data, race_id)
    totals = clean_air.materialize_race_totals(
        data.laps if races is None else filter_by_races(data.laps, races)
    )
    summary = clean_air.clean_air_summary(totals, data.calendar)
    store_races(summary, f"{out_dir}/clean_air_summary", races)
    pace = clean_air.with_pace_per_km(clean_air.session_pace(totals), data.calendar)
    return store_races(
        clean_air.pace_leaderboard(pace), f"{out_dir}/pace_leaderboard", races
    )


def write_results(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    season: int | None = None,
) -> DataFrame:
    """Export the pace leaderboards as Parquet, CSV and JSON Lines, partitioned by season.

    Writes ``leaderboards/<format>/season=<season>`` for use by external tools. Re-exporting a
    season overwrites only that partition. Reads the three exports back and returns their union.
    """
    data, out_dir = RaceData(spark, data_dir), resolve_output_dir(spark, out_dir)
    calendar, laps = data.calendar, data.laps
    if season is not None:
        calendar = calendar.where(F.col("season") == season)
        laps = filter_by_races(laps, calendar)
    pace = clean_air.mean_clean_air_pace(laps, calendar, "season").dropna(
        subset="season"
    )
    leaderboards = materialize(
        teams.with_team(clean_air.pace_leaderboard(pace), data.driver_team).select(
            *ENTRANT_KEY,
            "season",
            "team",
            "compound",
            "pace_s",
            "pace_s_per_km",
            "pace_rank",
        )
    )
    empty_seasons_df = calendar.select("season").subtract(
        leaderboards.select("season").distinct()
    )
    empty_seasons = [row.season for row in empty_seasons_df.collect()]

    def export_and_read_back(file_format: str) -> DataFrame:
        path = f"{out_dir}/leaderboards/{file_format}"
        export_seasons(leaderboards, path, file_format, empty_seasons)
        exported = read_export(spark, path, file_format, leaderboards.schema)
        return exported.select(F.lit(file_format).alias("file_format"), "*")

    return reduce(DataFrame.unionByName, map(export_and_read_back, FORMAT_OPTIONS))


def team_pace_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Roll up clean-air pace per kilometre by series, season and team, with subtotals."""
    data = RaceData(spark, data_dir)
    pace = clean_air.comparable_pace(data.laps, data.calendar, *CHAMPIONSHIP_KEY)
    return teams.compute_team_pace_rollup(pace, data.driver_team)


def teammate_deltas(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare teammates' clean-air pace head to head for each season."""
    data = RaceData(spark, data_dir)
    pace = clean_air.mean_clean_air_pace(data.laps, data.calendar, "season")
    return teammates.compute_teammate_deltas(pace, data.driver_team)


def recent_driver_form(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's mean pace per kilometre over their previous three races."""
    data = RaceData(spark, data_dir)
    return history.compute_recent_driver_form(
        entries.entrants_in_calendar(data.qualifying, data.calendar, "race_ts"),
        clean_air.comparable_pace(data.laps, data.calendar, "race_ts"),
    )
