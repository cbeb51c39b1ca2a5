"""Column expressions for converting, averaging and parsing durations."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# A manually entered time: minutes and seconds (1:27) or seconds (87), with up to three decimals.
_LAP_TIME_PATTERN = r"\A(?:([0-9]{1,3}):([0-5][0-9])|([0-9]{1,5}))(?:\.([0-9]{1,3}))?\z"


def ms_to_seconds(ms_col: str) -> Column:
    return F.col(ms_col) / 1000


def mean_seconds_from_total(total_ms: Column, count: Column) -> Column:
    """Return the mean in seconds of ``count`` durations summing to ``total_ms``; null if none.

    Integer milliseconds sum exactly and are divided once, so the result does not depend on row
    order or partitioning, and equal means compare exactly equal.
    """
    return F.try_divide(total_ms, count * 1000)


def mean_seconds(ms_col: str, condition: Column | None = None) -> Column:
    """Aggregate non-null milliseconds to a mean in seconds, optionally filtered by ``condition``."""
    values = F.col(ms_col) if condition is None else F.when(condition, F.col(ms_col))
    return mean_seconds_from_total(F.sum(values), F.count(values))


def rounded_mean_ms(total_ms: Column, count: Column) -> Column:
    """Return the exact mean rounded to whole milliseconds, with ties rounded away from zero."""
    magnitude = F.call_function("div", 2 * F.abs(total_ms) + count, 2 * count)
    return F.when(total_ms < 0, -magnitude).otherwise(magnitude)


def parse_lap_time_ms(text: Column | str) -> Column:
    """Parse a time such as ``1:27.615`` or ``87.6`` to milliseconds; null if malformed or zero."""
    trimmed = F.trim(text)
    minutes, clock_seconds, plain_seconds, decimals = (
        F.regexp_extract(trimmed, _LAP_TIME_PATTERN, group) for group in (1, 2, 3, 4)
    )
    whole_seconds = F.coalesce(
        minutes.try_cast("int") * 60 + clock_seconds.try_cast("int"),
        plain_seconds.try_cast("int"),
    )
    return F.nullifzero(whole_seconds * 1000 + F.rpad(decimals, 3, "0").cast("int"))


def percent_change(new: Column, base: Column) -> Column:
    """Return the percentage change from ``base`` to ``new``; null when ``base`` is 0."""
    return F.try_divide(100 * (new - base), base)
