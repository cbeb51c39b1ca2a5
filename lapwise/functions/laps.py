"""Predicates and metrics over rows of the ``laps`` table."""

from functools import reduce
from operator import add, and_

from pyspark.sql import Column
from pyspark.sql import functions as F

SECTORS_MS = ["sector1_ms", "sector2_ms", "sector3_ms"]
SECTORS_S = ["sector1_s", "sector2_s", "sector3_s"]
RAIN_TYRES = ["INTERMEDIATE", "WET"]


def is_race_session() -> Column:
    """Check whether the lap is from the race session rather than qualifying or a sprint."""
    return F.col("session_type") == "R"


def is_qualifying_session() -> Column:
    return F.col("session_type") == "Q"


def is_timed() -> Column:
    return F.col("lap_time_ms").isNotNull()


def is_complete() -> Column:
    """Check whether the lap time and all three sector times are non-null."""
    return reduce(
        and_, [F.col(sector).isNotNull() for sector in SECTORS_MS], is_timed()
    )


def is_racing_lap() -> Column:
    """Check that the lap is not a standing-start, pit, safety-car or inaccurately timed lap."""
    return (F.col("lap_number") > 1) & F.col("is_accurate")


def has_track_position() -> Column:
    """Check whether the lap's end time and track position are both non-null."""
    return F.col("lap_end_ms").isNotNull() & F.col("track_position").isNotNull()


def is_wet_race(rain_share_col: str) -> Column:
    """Check whether more than half of the race's timed laps were on rain tyres."""
    return F.col(rain_share_col) > 0.5


def total_sector_time() -> Column:
    """Return the sum of the three mean sector times, which may differ from the mean lap time."""
    return reduce(add, [F.col(sector) for sector in SECTORS_S])


def pace_per_km(pace_s: Column | str, track_km: Column | str) -> Column:
    """Return seconds per kilometre, comparable across circuits; null for a null, NaN or 0 length."""
    return F.try_divide(pace_s, F.nanvl(track_km, F.lit(None)))
