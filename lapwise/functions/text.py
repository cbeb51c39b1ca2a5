"""Column expressions for normalising manually entered names and formatting results."""

from pyspark.sql import Column
from pyspark.sql import functions as F

PODIUM_PLACES = ["1st", "2nd", "3rd"]


def normalized(text: Column | str) -> Column:
    """Trim and lowercase the text, preserving accents and inner spaces."""
    return F.lower(F.trim(text))


def is_digits(text: Column) -> Column:
    return text.rlike(r"\A[0-9]+\z")


def format_result(position: Column, driver: Column, seconds: Column) -> Column:
    """Format a result as ``1st Place: ABC12 - 87.615 s``; null if off the podium or untimed."""
    ordinal = F.try_element_at(F.lit(PODIUM_PLACES), position)
    formatted = F.format_string("%s Place: %s - %.3f s", ordinal, driver, seconds)
    return F.when(ordinal.isNotNull() & seconds.isNotNull(), formatted)
