"""Weather defaults and the rules that adjust a qualifying time for rain."""

from pyspark.sql import Column
from pyspark.sql import functions as F

# The minimum rain probability for a race to count as wet, the temperature assumed without a
# forecast, and the time multiplier for the flat wet adjustment.
WET_THRESHOLD = 0.75
DEFAULT_TEMPERATURE_C = 20.0
FLAT_WET_MULTIPLIER = 1.05


def is_wet(rain_col: str = "rain") -> Column:
    return F.col(rain_col) >= WET_THRESHOLD


def rain_probability_or_zero(rain_probability: Column | str) -> Column:
    """Return the forecast rain probability, or 0 if there is no forecast."""
    return F.coalesce(rain_probability, F.lit(0.0))


def temperature_or_default(
    temp_c: Column | str, default: float = DEFAULT_TEMPERATURE_C
) -> Column:
    return F.coalesce(temp_c, F.lit(default))


def rain_percent(rain_col: str = "rain") -> Column:
    return F.col(rain_col) * 100


def _adjust_if_wet(adjusted_time: Column) -> Column:
    return F.when(is_wet(), adjusted_time).otherwise(F.col("qualifying_s"))


def wet_adjust_additive() -> Column:
    """If wet, add the driver's wet factor (a percentage) to the time as if it were seconds."""
    return _adjust_if_wet(F.col("qualifying_s") + F.col("wet_factor"))


def wet_adjust_multiplier() -> Column:
    """If wet, increase the qualifying time by the driver's wet factor as a percentage."""
    return _adjust_if_wet(F.col("qualifying_s") * (1 + F.col("wet_factor") / 100))


def wet_adjust_flat() -> Column:
    """If wet, increase every driver's qualifying time by 5%."""
    return _adjust_if_wet(F.col("qualifying_s") * FLAT_WET_MULTIPLIER)
