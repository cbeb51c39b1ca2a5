"""Validation and data quality reports for raw lap data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.functions.laps import SECTORS_MS, is_complete, is_timed
from lapwise.keys import LAP_KEY, RACE_KEY, SESSION_KEY, SESSION_DRIVER_KEY

ARCHIVE_PARTITION_COLUMNS = ["season", "round_no"]
LATE_AFTER_S = 60


def validate_laps(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Deduplicate laps, adding ``n_copies``, season, round and a ``reason`` for rejected rows."""
    min_value = F.least("lap_number", "track_position", "lap_time_ms", *SECTORS_MS)
    reason = F.when(F.col("season").isNull(), "unknown_race").when(
        min_value < 1, "bad_value"
    )
    deduplicated = laps.groupBy(*laps.columns).agg(F.count("*").alias("n_copies"))
    races = calendar.select(*RACE_KEY, *ARCHIVE_PARTITION_COLUMNS)
    return lookup(deduplicated, races, RACE_KEY).withColumn("reason", reason)


def build_ingest_report(validated: DataFrame, archived: DataFrame) -> DataFrame:
    """Count duplicates, rejected rows by reason, and archived laps for each loaded session.

    ``archived`` is what the load wrote to the archive, so ``validated`` only needs the rejected
    and duplicate laps. Laps without a session type are not counted as stored for any session.
    """
    session_columns = [*SESSION_KEY, *ARCHIVE_PARTITION_COLUMNS]
    stored = archived.select(
        *session_columns, F.col("session_type").isNotNull().alias("is_stored")
    )
    return (
        validated.select(*session_columns, "n_copies", "reason")
        .unionByName(stored, allowMissingColumns=True)
        .groupBy(*SESSION_KEY)
        .agg(
            *[F.max(column).alias(column) for column in ARCHIVE_PARTITION_COLUMNS],
            F.zeroifnull(F.sum(F.col("n_copies") - 1)).alias("n_repeat"),
            F.count_if(F.col("reason") == "unknown_race").alias("n_unknown_race"),
            F.count_if(F.col("reason") == "bad_value").alias("n_bad_value"),
            F.count_if("is_stored").alias("n_stored"),
        )
    )


def build_lap_quality_report(laps: DataFrame) -> DataFrame:
    """Count duplicate, untimed, inconsistent, late-arriving and missing laps per session."""
    sector_sum = sum(F.col(sector).cast("long") for sector in SECTORS_MS)
    delay = F.col("received_at") - F.col("ended_at")
    quality_checks = {
        "n_untimed": ~is_timed(),
        "n_sectors_missing": is_timed() & ~is_complete(),
        "n_sector_mismatch": sector_sum != F.col("lap_time_ms"),
        "n_not_accurate": ~F.col("is_accurate").eqNullSafe(True),
        "n_late": delay > F.make_dt_interval(secs=F.lit(LATE_AFTER_S)),
    }
    lap_number = F.col("lap_number")
    per_driver = (
        laps.groupBy(
            *LAP_KEY,
            *[condition.alias(name) for name, condition in quality_checks.items()],
        )
        .count()
        .groupBy(*SESSION_DRIVER_KEY)
        .agg(
            F.sum("count").alias("n_rows"),
            F.count("*").alias("n_laps"),
            *[F.count_if(name).alias(name) for name in quality_checks],
            (
                F.greatest(F.max(lap_number), F.lit(0)) - F.count_if(lap_number >= 1)
            ).alias("n_lost"),
        )
    )
    count_columns = per_driver.drop(*SESSION_DRIVER_KEY).columns
    return per_driver.groupBy(*SESSION_KEY).agg(
        *[F.sum(name).alias(name) for name in count_columns]
    )
