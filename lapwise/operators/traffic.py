"""Pace in traffic and in clean air, classified by actual time gaps between cars."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from lapwise.functions.durations import mean_seconds_from_total
from lapwise.functions.laps import is_race_session, is_racing_lap
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.operators.lap_times import deduplicate_laps

FOLLOWING_GAP_MS = 2000
GAPS_PER_PERIOD = 30


def compute_clean_vs_dirty_air_pace(
    laps: DataFrame, gap_ms: int = FOLLOWING_GAP_MS
) -> DataFrame:
    """Compute the mean racing lap time in clean air and in dirty air per race and driver.

    A lap is dirty if another driver started any lap at most ``gap_ms`` earlier.
    """
    race_laps = laps.where(
        is_race_session() & F.col("lap_start_ms").isNotNull()
    ).withColumn("measured_ms", F.when(is_racing_lap(), F.col("lap_time_ms")))
    lap_starts = deduplicate_laps(race_laps, "lap_start_ms", "measured_ms")
    clean_starts = _find_clean_air_starts(lap_starts, gap_ms).select(
        *ENTRANT_KEY, "n_clean", "clean_ms"
    )
    n_dirty = F.col("n_laps") - F.col("n_clean")
    clean_s = mean_seconds_from_total(F.col("clean_ms"), F.col("n_clean"))
    dirty_s = mean_seconds_from_total(F.col("total_ms") - F.col("clean_ms"), n_dirty)
    return (
        lap_starts.unionByName(clean_starts, allowMissingColumns=True)
        .groupBy(*ENTRANT_KEY)
        .agg(
            F.count("measured_ms").alias("n_laps"),
            F.sum("measured_ms").alias("total_ms"),
            F.zeroifnull(F.sum("n_clean")).alias("n_clean"),
            F.zeroifnull(F.sum("clean_ms")).alias("clean_ms"),
        )
        .where(F.col("n_laps") > 0)
        .select(
            *ENTRANT_KEY,
            "n_clean",
            n_dirty.alias("n_dirty"),
            clean_s.alias("clean_s"),
            dirty_s.alias("dirty_s"),
            (dirty_s - clean_s).alias("traffic_loss_s"),
        )
    )


def _find_clean_air_starts(lap_starts: DataFrame, gap_ms: int) -> DataFrame:
    """Find lap starts with no other driver starting at the same time or up to ``gap_ms`` earlier.

    Laps are aggregated to one row per start time and partitioned into session time buckets, each
    overlapping the end of the previous one. A window partition therefore holds at most one row per
    millisecond it covers, regardless of field size, and no self-join of laps is needed.
    """
    start = F.col("start")
    bucket_ms = GAPS_PER_PERIOD * (gap_ms + 1)
    start_bucket = F.floor(start / bucket_ms)
    bucketed_starts = (
        lap_starts.groupBy(*RACE_KEY, F.col("lap_start_ms").cast("long").alias("start"))
        .agg(
            F.when(F.min("driver") == F.max("driver"), F.min("driver")).alias("driver"),
            F.count("measured_ms").alias("n_clean"),
            F.sum("measured_ms").alias("clean_ms"),
        )
        .withColumn(
            "period",
            F.explode(F.sequence(start_bucket, F.floor((start + gap_ms) / bucket_ms))),
        )
    )
    window = Window.partitionBy(*RACE_KEY, "period").orderBy("start")
    driver_changed = ~F.col("driver").eqNullSafe(F.lag("driver").over(window))
    return (
        bucketed_starts.withColumn(
            "rival_start", F.when(driver_changed, F.lag(start).over(window))
        )
        .withColumn("rival_start", F.max("rival_start").over(window))
        .where((F.col("period") == start_bucket) & F.col("driver").isNotNull())
        .where(F.col("rival_start").isNull() | (start - F.col("rival_start") > gap_ms))
    )
