"""Clean-air pace: lap times on the dominant tyre compound with no car directly ahead.

A session's laps pass through four filters: racing laps, on the dominant compound, with a known
position, and with no car one position ahead that has the same lap start time. Cars on other
compounds do not count as blocking. :mod:`lapwise.operators.traffic` uses actual time gaps instead.

:func:`aggregate_lap_totals` scans the laps twice: once for the totals and once for blocked laps.
All other metrics are derived from its output.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.ordered import with_row_number
from lapwise.distributed.workspace import materialize
from lapwise.functions.durations import mean_seconds_from_total
from lapwise.functions.laps import (
    is_race_session,
    has_track_position,
    is_racing_lap,
    pace_per_km,
)
from lapwise.keys import ENTRANT_KEY, LAP_KEY, RACE_KEY, SESSION_KEY, SESSION_DRIVER_KEY

# Lap columns required by the clean-air filters and the pace calculation.
CLEAN_AIR_COLUMNS = [
    *LAP_KEY,
    "is_accurate",
    "compound",
    "lap_start_ms",
    "lap_end_ms",
    "track_position",
    "lap_time_ms",
]

_SESSION_COMPOUND_KEY = [*SESSION_KEY, "compound"]


def filter_valid_racing_laps(laps: DataFrame) -> DataFrame:
    """Return accurate laps with a known compound, excluding the opening lap."""
    return laps.where(is_racing_lap() & F.col("compound").isNotNull())


def _select_dominant_compound(lap_counts: DataFrame) -> DataFrame:
    """Select each session's dominant compound from the racing lap counts in ``n_valid``."""
    most_used = F.min(F.struct((-F.col("count")).alias("minus_count"), "compound"))
    return (
        lap_counts.where((F.col("n_valid") > 0) & F.col("compound").isNotNull())
        .groupBy(*_SESSION_COMPOUND_KEY)
        .agg(F.sum("n_valid").alias("count"))
        .groupBy(*SESSION_KEY)
        .agg(
            most_used["compound"].alias("compound"),
            F.max("count").alias("n_laps"),
            F.count("*").alias("n_compounds"),
            (F.max("count") / F.sum("count")).alias("lap_share"),
        )
    )


def dominant_compound(laps: DataFrame) -> DataFrame:
    """Return each session's most used compound and its lap share, breaking ties alphabetically."""
    return _select_dominant_compound(
        filter_valid_racing_laps(laps).withColumn("n_valid", F.lit(1))
    )


def dominant_compound_from_totals(totals: DataFrame) -> DataFrame:
    """Return each session's dominant compound from :func:`aggregate_lap_totals` output."""
    return _select_dominant_compound(totals).select(*_SESSION_COMPOUND_KEY)


def on_compound(df: DataFrame, dominant_compounds: DataFrame) -> DataFrame:
    """Filter ``df`` to rows on their session's dominant compound."""
    return lookup(
        df,
        dominant_compounds.select(*_SESSION_COMPOUND_KEY),
        _SESSION_COMPOUND_KEY,
        "left_semi",
    )


def _is_candidate() -> Column:
    return is_racing_lap() & F.col("compound").isNotNull() & has_track_position()


def with_clean_air_flag(laps: DataFrame) -> DataFrame:
    """Add ``is_clear``, which flags unblocked racing laps with a known position and compound.

    The flag is computed for every compound, so that callers can aggregate first and then select
    the dominant compound from far fewer rows.

    A lap is blocked if a car one position ahead has the same compound and lap start time. Laps
    that cannot be compared, such as those with a null start time, are also partitioned by driver
    to avoid skew.
    """
    is_comparable = F.col("_is_candidate") & F.col("lap_start_ms").isNotNull()
    position = F.col("_place")
    start_window = Window.partitionBy(
        "lap_start_ms", *_SESSION_COMPOUND_KEY, "_apart"
    ).orderBy(position)
    nearest_ahead = F.max(position).over(
        start_window.rangeBetween(Window.unboundedPreceding, -1)
    )
    is_clear = F.col("_is_candidate") & ~(position - nearest_ahead).eqNullSafe(1)
    return (
        laps.withColumn("_is_candidate", _is_candidate())
        .withColumn(
            "_place", F.when(is_comparable, F.col("track_position").cast("long"))
        )
        .withColumn("_apart", F.when(position.isNull(), F.col("driver")))
        .select(*laps.columns, is_clear.alias("is_clear"))
    )


def filter_laps_with_same_start(
    laps: DataFrame, reference_laps: DataFrame, positions_behind: int
) -> DataFrame:
    """Return laps ``positions_behind`` a reference lap with the same start time and compound."""
    join_key = [*_SESSION_COMPOUND_KEY, "lap_start_ms", "track_position"]
    shifted_laps = reference_laps.withColumn(
        "track_position", F.try_add("track_position", F.lit(positions_behind))
    )
    return laps.join(shifted_laps.select(*join_key), join_key, "left_semi").select(
        *laps.columns
    )


def clean_air_laps(laps: DataFrame) -> DataFrame:
    """Return deduplicated clean-air laps, with each lap's source row count in ``n_copies``."""
    detail_columns = ["compound", "track_position", "lap_start_ms", "lap_time_ms"]
    clear_laps = with_clean_air_flag(laps).where("is_clear")
    deduplicated_laps = clear_laps.groupBy(*LAP_KEY, *detail_columns).agg(
        F.count("*").alias("n_copies")
    )
    return on_compound(deduplicated_laps, dominant_compound(laps)).select(
        *LAP_KEY, "n_copies", *detail_columns
    )


def aggregate_lap_totals(
    laps: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Compute row counts after each filter and clean-air pace per session, driver and compound.

    ``extra_aggs`` are computed in the same pass. Materialize the result, as downstream functions
    read it more than once.

    Laps are aggregated map-side and the blocked laps' totals are then subtracted, so only the few
    columns needed to detect blocking are shuffled at lap level.
    """
    group_key = [*_SESSION_COMPOUND_KEY, "driver"]

    def aggregate_laps_where(condition: Column) -> Column:
        lap_time = F.when(condition, F.col("lap_time_ms"))
        return F.struct(
            F.count_if(condition).alias("laps"),
            F.count(lap_time).alias("timed"),
            F.sum(lap_time).alias("ms"),
        )

    def subtract_blocked(field: str) -> Column:
        return F.col("_candidates")[field] - F.zeroifnull(F.col("_blocked")[field])

    blocked_totals = (
        with_clean_air_flag(laps.where(_is_candidate()))
        .where(~F.col("is_clear"))
        .groupBy(*group_key)
        .agg(aggregate_laps_where(F.lit(True)).alias("_blocked"))
    )
    return (
        laps.groupBy(*group_key)
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(is_racing_lap()).alias("n_valid"),
            F.count_if(is_racing_lap() & has_track_position()).alias("n_positioned"),
            aggregate_laps_where(_is_candidate()).alias("_candidates"),
            *extra_aggs,
        )
        .join(blocked_totals, group_key, "left")
        .withColumns(
            {
                "n_laps": subtract_blocked("laps"),
                "pace_s": mean_seconds_from_total(
                    subtract_blocked("ms"), subtract_blocked("timed")
                ),
            }
        )
        .drop("_candidates", "_blocked")
    )


def materialize_race_totals(
    laps: DataFrame, extra_aggs: Sequence[Column] = ()
) -> DataFrame:
    """Materialize :func:`aggregate_lap_totals` for race sessions only."""
    return materialize(aggregate_lap_totals(laps.where(is_race_session()), extra_aggs))


def session_pace(
    totals: DataFrame, dominant_compounds: DataFrame | None = None
) -> DataFrame:
    """Return the mean clean-air lap time per session and driver.

    Pass ``dominant_compounds`` if ``totals`` covers only some of a session's drivers.
    """
    clean_totals = on_compound(
        totals.where(F.col("n_laps") > 0),
        dominant_compounds or dominant_compound_from_totals(totals),
    )
    return clean_totals.select(*SESSION_DRIVER_KEY, "compound", "n_laps", "pace_s")


def with_pace_per_km(
    pace: DataFrame, calendar: DataFrame, *race_columns: str
) -> DataFrame:
    """Add pace per kilometre and the given calendar columns to races' :func:`session_pace`."""
    return lookup(
        pace, calendar.select(*RACE_KEY, "track_km", *race_columns), RACE_KEY
    ).select(
        *ENTRANT_KEY,
        "compound",
        "n_laps",
        "pace_s",
        pace_per_km("pace_s", "track_km").alias("pace_s_per_km"),
        *race_columns,
    )


def mean_clean_air_pace(
    laps: DataFrame, calendar: DataFrame, *race_columns: str
) -> DataFrame:
    """Return each entrant's mean clean-air pace per lap and per kilometre, with ``race_columns``."""
    return with_pace_per_km(
        session_pace(materialize_race_totals(laps)), calendar, *race_columns
    )


def comparable_pace(
    laps: DataFrame, calendar: DataFrame, *race_columns: str
) -> DataFrame:
    """Return non-null paces per kilometre, which are comparable across circuits."""
    pace = mean_clean_air_pace(laps, calendar, *race_columns)
    return pace.select(*ENTRANT_KEY, "pace_s_per_km", *race_columns).dropna(
        subset="pace_s_per_km"
    )


def pace_leaderboard(pace: DataFrame) -> DataFrame:
    """Rank each race's drivers by pace per kilometre, with nulls last."""
    return with_row_number(
        pace, RACE_KEY, [F.asc_nulls_last("pace_s_per_km"), "driver"], "pace_rank"
    )


def session_leaderboard(pace: DataFrame) -> DataFrame:
    """Rank each session's drivers by :func:`session_pace`, with nulls last."""
    return with_row_number(
        pace, SESSION_KEY, [F.asc_nulls_last("pace_s"), "driver"], "pace_rank"
    )


def clean_air_summary(totals: DataFrame, calendar: DataFrame) -> DataFrame:
    """Summarize each race's dominant compound, track length and row counts after each filter.

    ``totals`` is the output of :func:`materialize_race_totals`.
    """
    compound_totals = totals.groupBy(*RACE_KEY, "compound").agg(
        *[F.sum(name).alias(name) for name in ("n_rows", "n_valid", "n_positioned")],
        F.sum("n_laps").alias("n_clean"),
        F.count_if(F.col("n_laps") > 0).alias("n_drivers"),
    )
    dominant_count_columns = ["n_positioned", "n_clean", "n_drivers"]
    candidate_compound = F.when(
        F.col("compound").isNotNull() & (F.col("n_valid") > 0),
        F.struct(
            (-F.col("n_valid")).alias("minus_valid"),
            "compound",
            *dominant_count_columns,
        ),
    )
    return (
        compound_totals.groupBy(*RACE_KEY)
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.sum("n_valid").alias("n_valid"),
            F.min(candidate_compound).alias("dominant"),
        )
        .join(calendar.select(*RACE_KEY, "track_km"), RACE_KEY, "left")
        .select(
            *RACE_KEY,
            "dominant.compound",
            "track_km",
            "n_rows",
            "n_valid",
            (-F.col("dominant.minus_valid")).alias("n_on_compound"),
            *[f"dominant.{name}" for name in dominant_count_columns],
        )
        .fillna(0, ["n_on_compound", *dominant_count_columns])
    )
