"""Per-driver lap and sector times.

The means are partial aggregates by session and driver, so laps shrink to driver grain before
they are shuffled and a mass race spreads over as many keys as it has drivers.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.joins import with_group_aggregates
from lapwise.distributed.ordered import covers_median_rank, with_row_number_and_previous
from lapwise.distributed.workspace import materialize
from lapwise.functions.durations import (
    mean_seconds,
    ms_to_seconds,
    mean_seconds_from_total,
)
from lapwise.functions.laps import (
    SECTORS_MS,
    SECTORS_S,
    is_race_session,
    is_complete,
    is_racing_lap,
    is_timed,
    total_sector_time,
)
from lapwise.keys import ENTRANT_KEY, LAP_KEY, SESSION_KEY, SESSION_DRIVER_KEY

REPRESENTATIVE_PCT = 107

# The durations that are averaged over fully timed laps, and the names of their means.
_COMPLETE_LAP_COLUMNS = {
    "lap_time_ms": "complete_lap_s",
    **dict(zip(SECTORS_MS, SECTORS_S)),
}


def deduplicate_laps(laps: DataFrame, *columns: str) -> DataFrame:
    """Each lap once, with its key and ``columns``. Repeated deliveries are exact copies."""
    return laps.select(*LAP_KEY, *columns).distinct()


def convert_laps_to_seconds(laps: DataFrame) -> DataFrame:
    """Each lap once, with its durations in seconds."""
    durations = ["lap_time_ms", *SECTORS_MS, "lap_start_ms", "lap_end_ms"]
    details = ["track_position", "compound", "is_accurate"]
    return deduplicate_laps(laps, *durations, *details).select(
        *LAP_KEY,
        *[ms_to_seconds(name).alias(name.replace("_ms", "_s")) for name in durations],
        *details,
        is_complete().alias("is_complete"),
    )


def _sector_mean_exprs() -> list[Column]:
    return [
        mean_seconds(ms, is_complete()).alias(s) for ms, s in zip(SECTORS_MS, SECTORS_S)
    ]


def compute_mean_lap_time(laps: DataFrame) -> DataFrame:
    """Mean lap per session and driver, over timed and over fully timed rows. Nothing is filtered
    as an outlier."""
    return (
        laps.where(is_timed())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.count("*").alias("n_timed"),
            mean_seconds("lap_time_ms").alias("mean_lap_s"),
            F.count_if(is_complete()).alias("n_complete"),
            mean_seconds("lap_time_ms", is_complete()).alias("complete_lap_s"),
        )
    )


def lap_sum_exprs(
    means: Sequence[str] = tuple(_COMPLETE_LAP_COLUMNS.values()),
) -> list[Column]:
    """Aggregates behind :func:`race_means`, which can be taken over parts of a driver's laps.

    Fully timed laps are summed only for the named ``means``; without any, no sector is read.
    """
    complete = [
        F.sum(F.when(is_complete(), F.col(ms))).alias(f"complete_{ms}")
        for ms, name in _COMPLETE_LAP_COLUMNS.items()
        if name in means
    ]
    if complete:
        complete.insert(0, F.count_if(is_complete()).alias("n_complete"))
    return [
        F.count("lap_time_ms").alias("n_timed"),
        F.sum("lap_time_ms").alias("total_lap_ms"),
        *complete,
    ]


def compute_means_from_partial_sums(sums: DataFrame) -> DataFrame:
    """:func:`race_means` from rows of :func:`lap_sums`, any number of them per driver."""
    names = [
        "n_timed",
        "total_lap_ms",
        "n_complete",
        *[f"complete_{ms}" for ms in _COMPLETE_LAP_COLUMNS],
    ]
    totals = [F.sum(name).alias(name) for name in names if name in sums.columns]
    return _finalize_means(sums.groupBy(*ENTRANT_KEY).agg(*totals))


def compute_race_means(laps: DataFrame) -> DataFrame:
    """Lap and sector means per race and driver with a timed lap. Unused ones are never computed."""
    return _finalize_means(
        laps.where(is_race_session() & is_timed())
        .groupBy(*ENTRANT_KEY)
        .agg(*lap_sum_exprs())
    )


def _finalize_means(sums: DataFrame) -> DataFrame:
    return sums.where(F.col("n_timed") > 0).select(
        *ENTRANT_KEY,
        "n_timed",
        "total_lap_ms",
        mean_seconds_from_total(F.col("total_lap_ms"), F.col("n_timed")).alias(
            "mean_lap_s"
        ),
        *[
            mean_seconds_from_total(F.col(f"complete_{ms}"), F.col("n_complete")).alias(
                name
            )
            for ms, name in _COMPLETE_LAP_COLUMNS.items()
            if f"complete_{ms}" in sums.columns
        ],
    )


def compute_mean_sector_times(laps: DataFrame) -> DataFrame:
    """Mean sector times over fully timed laps, and the gap to the session's best in each."""
    means = materialize(
        laps.where(is_complete())
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(F.count("*").alias("n_laps"), *_sector_mean_exprs())
    )
    best = {f"best_{sector}": F.min(sector) for sector in SECTORS_S}
    gaps = [
        (F.col(sector) - F.col(f"best_{sector}")).alias(sector.replace("sector", "gap"))
        for sector in SECTORS_S
    ]
    return with_group_aggregates(means, SESSION_KEY, **best).select(
        *means.columns, total_sector_time().alias("total_sector_s"), *gaps
    )


def compute_representative_lap_time(laps: DataFrame) -> DataFrame:
    """Mean race lap without the laps beyond 107% of the driver's median, beside the raw mean.

    Equal times are counted first, so a window holds one driver's distinct times in one race.
    """
    time = F.col("lap_time_ms").cast("long")
    rows = F.col("count")
    own_laps = Window.partitionBy(*ENTRANT_KEY)
    through = F.sum(rows).over(own_laps.orderBy("lap_time_ms"))
    is_middle = covers_median_rank(rows, through, F.sum(rows).over(own_laps))
    kept = F.when(time * 100 <= F.col("median_ms") * REPRESENTATIVE_PCT, rows)
    return (
        laps.where(is_race_session() & (F.col("lap_time_ms") > 0))
        .groupBy(*ENTRANT_KEY, "lap_time_ms")
        .count()
        .withColumn("middle_ms", F.when(is_middle, time))
        .withColumn("median_ms", F.avg("middle_ms").over(own_laps))
        .groupBy(*ENTRANT_KEY)
        .agg(
            F.sum(rows).alias("n_laps"),
            mean_seconds_from_total(F.sum(time * rows), F.sum(rows)).alias(
                "raw_mean_s"
            ),
            F.max(ms_to_seconds("median_ms")).alias("median_s"),
            F.sum(kept).alias("n_kept"),
            mean_seconds_from_total(F.sum(time * kept), F.sum(kept)).alias(
                "representative_s"
            ),
        )
    )


def number_laps_chronologically(laps: DataFrame) -> DataFrame:
    """Number each session's laps in the order they started, with the time since the last start."""
    numbered = with_row_number_and_previous(
        deduplicate_laps(laps, "lap_start_ms"),
        SESSION_KEY,
        [F.asc_nulls_last("lap_start_ms"), "driver", "lap_number"],
        value="lap_start_ms",
    )
    return numbered.select(
        *LAP_KEY,
        F.col("number").alias("sequence_no"),
        "lap_start_ms",
        (F.col("lap_start_ms").cast("long") - F.col("previous")).alias(
            "since_previous_ms"
        ),
    )


def compute_position_changes(places: DataFrame) -> DataFrame:
    """The places gained or lost between consecutive laps, from each race lap's position.

    ``places`` holds each lap once, so a window holds one driver's laps in one race.
    """
    in_order = Window.partitionBy(*ENTRANT_KEY).orderBy("lap_number")
    follows_on = F.lag("lap_number").over(in_order) + 1 == F.col("lap_number")
    return (
        places.select(
            *ENTRANT_KEY,
            "lap_number",
            F.when(follows_on, F.lag("track_position").over(in_order)).alias(
                "from_position"
            ),
            F.col("track_position").alias("to_position"),
        )
        .withColumn("places_gained", F.col("from_position") - F.col("to_position"))
        .where(F.col("places_gained") != 0)
    )


def compute_tyre_stints(laps: DataFrame) -> DataFrame:
    """Cut each driver's race into runs on one compound, with their pace and its decay.

    Copies are removed first, so a window holds no more laps than one driver drove in one race.
    """
    in_order = Window.partitionBy(*ENTRANT_KEY).orderBy("lap_number")
    new_tyres = ~F.col("compound").eqNullSafe(F.lag("compound").over(in_order))
    measured_s = F.when(is_racing_lap(), ms_to_seconds("lap_time_ms"))
    slope = F.regr_slope(measured_s, "lap_number")
    on_known_tyres = laps.where(is_race_session() & F.col("compound").isNotNull())
    return (
        deduplicate_laps(on_known_tyres, "compound", "is_accurate", "lap_time_ms")
        .withColumn("new_tyres", new_tyres)
        .withColumn("stint_no", F.count_if("new_tyres").over(in_order).cast("int"))
        .groupBy(*ENTRANT_KEY, "stint_no", "compound")
        .agg(
            F.min("lap_number").alias("first_lap"),
            F.max("lap_number").alias("last_lap"),
            F.count("*").alias("n_laps"),
            mean_seconds("lap_time_ms", is_racing_lap()).alias("pace_s"),
            F.when(F.count(measured_s) >= 3, slope).alias("decay_s_per_lap"),
        )
    )
