"""Process manually entered entry lists. Entrants are keyed by race and exact driver code."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup, with_group_aggregates
from lapwise.distributed.workspace import materialize
from lapwise.functions.laps import is_qualifying_session, is_race_session
from lapwise.keys import ENTRANT_KEY, RACE_KEY

TIME_TOLERANCE_S = 0.0005


def distinct_entrants(qualifying: DataFrame) -> DataFrame:
    return qualifying.select(*ENTRANT_KEY).distinct()


def entrants_in_calendar(
    qualifying: DataFrame, calendar: DataFrame, *columns: str
) -> DataFrame:
    """Return the entrants of races in the calendar, with the given calendar columns."""
    return lookup(
        distinct_entrants(qualifying),
        calendar.select(*RACE_KEY, *columns),
        RACE_KEY,
        "inner",
    )


def get_latest_qualifying_entries(qualifying: DataFrame) -> DataFrame:
    """Return the latest entry for each entrant. NaN times become null; zeros are preserved.

    This is a plain aggregation, so it also works on a streaming DataFrame.
    """
    qualifying_time = F.col("qualifying_s")
    status = (
        F.when(qualifying_time.isNull(), "missing")
        .when(qualifying_time <= 0, "not_positive")
        .otherwise("set")
    )
    return (
        qualifying.groupBy(*ENTRANT_KEY)
        .agg(
            F.max("entry_id").alias("entry_id"),
            F.nanvl(F.max_by(qualifying_time, "entry_id"), F.lit(None)).alias(
                "qualifying_s"
            ),
            F.count("*").alias("n_lines"),
        )
        .select(
            *ENTRANT_KEY,
            "entry_id",
            qualifying_time,
            status.alias("time_status"),
            "n_lines"
        )
    )


def distinct_drivers(laps: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Return each race's drivers and whether they appear in the laps, the entry list or both."""
    lap_drivers = laps.where(is_race_session()).select(
        *ENTRANT_KEY, F.lit(True).alias("in_laps")
    )
    entry_drivers = qualifying.select(*ENTRANT_KEY, F.lit(False).alias("in_laps"))
    status = (
        F.when(F.bool_and("in_laps"), "laps_only")
        .when(F.bool_or("in_laps"), "both")
        .otherwise("entry_only")
    )
    drivers = materialize(
        lap_drivers.unionByName(entry_drivers)
        .groupBy(*ENTRANT_KEY)
        .agg(status.alias("status"))
    )
    return with_group_aggregates(
        drivers, RACE_KEY, n_drove=F.count_if(F.col("status") != "entry_only")
    )


def reconcile_qualifying_times(entries: DataFrame, laps: DataFrame) -> DataFrame:
    """Compare each entrant's manually entered time with their best timed lap in qualifying.

    ``verdict`` is ``confirmed`` or ``differs`` if both exist, ``not_typed`` if only the timed lap
    exists, and ``unverifiable`` if there is no timed lap.
    """
    best_laps = (
        laps.where(is_qualifying_session() & (F.col("lap_time_ms") > 0))
        .groupBy(*ENTRANT_KEY)
        .agg((F.min("lap_time_ms") / 1000).alias("timed_s"))
    )
    entered_time_s = F.col("qualifying_s")
    error_s = F.when(entered_time_s > 0, entered_time_s - F.col("timed_s"))
    verdict = (
        F.when(F.col("timed_s").isNull(), "unverifiable")
        .when(error_s.isNull(), "not_typed")
        .when(F.abs(error_s) < TIME_TOLERANCE_S, "confirmed")
        .otherwise("differs")
    )
    return entries.join(best_laps, ENTRANT_KEY, "left").select(
        *ENTRANT_KEY,
        entered_time_s,
        "timed_s",
        error_s.alias("error_s"),
        verdict.alias("verdict")
    )


def current_races(calendar: DataFrame, qualifying: DataFrame) -> DataFrame:
    """Return the latest race with an entry list for each series."""
    return (
        calendar.join(qualifying.select(*RACE_KEY).distinct(), RACE_KEY)
        .groupBy("series_id")
        .agg(F.max(F.struct("season", "round_no", "race_id")).alias("latest"))
        .select("latest.race_id")
    )
