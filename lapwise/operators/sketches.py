"""Archive-wide estimates from mergeable sketches, whose size is independent of rows per circuit."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.functions.laps import is_race_session, is_racing_lap
from lapwise.keys import ENTRANT_KEY, RACE_KEY

# A quantile's relative rank error is at most 1 / QUANTILE_ACCURACY. Estimating a percentile rank
# from PERCENTILE_STEPS such quantiles adds at most half a step of error.
QUANTILE_ACCURACY = 1000
PERCENTILE_STEPS = 100
DISTINCT_RELATIVE_SD = 0.02


def _get_race_laps_with_circuit(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    race_laps = laps.where(is_race_session() & (F.col("lap_time_ms") > 0))
    return lookup(
        race_laps, calendar.select(*RACE_KEY, "circuit", "season"), RACE_KEY, "inner"
    )


def approx_lap_quantiles(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate the 10th, 50th and 90th percentile race lap times per circuit and season."""
    percentiles = [10, 50, 90]
    probabilities = [percentile / 100 for percentile in percentiles]
    quantiles = F.percentile_approx("lap_time_ms", probabilities, QUANTILE_ACCURACY)
    return (
        _get_race_laps_with_circuit(laps, calendar)
        .groupBy("circuit", "season")
        .agg(
            F.count("*").alias("n_laps"),
            *[
                quantiles[i].alias(f"p{percentile}_ms")
                for i, percentile in enumerate(percentiles)
            ],
        )
    )


def approx_distinct_drivers(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Estimate distinct drivers with laps by circuit and season, by circuit, by season and overall."""
    grains = F.lit(["circuit_season", "circuit", "season", "all"])
    races = calendar.select(*RACE_KEY, "circuit", "season")
    return (
        lookup(laps.groupBy(*ENTRANT_KEY).count(), races, RACE_KEY, "inner")
        .cube("circuit", "season")
        .agg(
            grains[F.grouping_id().cast("int")].alias("grain"),
            F.sum("count").alias("n_rows"),
            F.approx_count_distinct("driver", DISTINCT_RELATIVE_SD).alias(
                "approx_drivers"
            ),
        )
        .select("grain", "circuit", "season", "n_rows", "approx_drivers")
    )


def approx_best_lap_percentile(laps: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each entrant's best lap and the estimated fraction of faster laps at that circuit."""
    racing_laps = laps.where(
        is_race_session() & is_racing_lap() & (F.col("lap_time_ms") > 0)
    )
    midpoints = [(step + 0.5) / PERCENTILE_STEPS for step in range(PERCENTILE_STEPS)]
    circuit_quantiles = (
        _get_race_laps_with_circuit(racing_laps, calendar)
        .groupBy("circuit")
        .agg(
            F.percentile_approx("lap_time_ms", midpoints, QUANTILE_ACCURACY).alias(
                "ladder"
            )
        )
    )
    n_faster_quantiles = F.size(
        F.filter("ladder", lambda quantile: quantile < F.col("best_lap_ms"))
    )
    return (
        racing_laps.groupBy(*ENTRANT_KEY)
        .agg(F.min("lap_time_ms").alias("best_lap_ms"))
        .transform(lookup, calendar.select(*RACE_KEY, "circuit"), RACE_KEY, "inner")
        .transform(lookup, circuit_quantiles, ["circuit"], "inner")
        .select(
            *ENTRANT_KEY,
            "circuit",
            "best_lap_ms",
            (n_faster_quantiles / PERCENTILE_STEPS).alias("faster_share"),
        )
    )
