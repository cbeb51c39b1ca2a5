"""Jobs that compute lap time metrics and data quality reports."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.operators import entries, lap_times, quality, sketches, traffic
from lapwise.sources.inputs import RaceData


def mean_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute mean lap time per driver and session, over timed laps and those with all sectors."""
    return lap_times.compute_mean_lap_time(RaceData(spark, data_dir).laps)


def mean_sector_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver's mean sector times per session and the gap to the best in each."""
    return lap_times.compute_mean_sector_times(RaceData(spark, data_dir).laps)


def representative_lap_time(spark: SparkSession, data_dir: str) -> DataFrame:
    """Average each driver's race laps, excluding outliers (pit stops, safety cars, stoppages)."""
    return lap_times.compute_representative_lap_time(RaceData(spark, data_dir).laps)


def chronological_laps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Number each session's laps in order of start time."""
    return lap_times.number_laps_chronologically(RaceData(spark, data_dir).laps)


def tyre_stint_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group each driver's laps into tyre stints and compute their pace and degradation per lap."""
    return lap_times.compute_tyre_stints(RaceData(spark, data_dir).laps)


def clean_vs_dirty_air_pace(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the time each driver loses per lap when within two seconds of a car ahead."""
    return traffic.compute_clean_vs_dirty_air_pace(RaceData(spark, data_dir).laps)


def distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile the drivers with laps in each race against its entry list."""
    data = RaceData(spark, data_dir)
    return entries.distinct_drivers(data.laps, data.qualifying)


def lap_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count duplicate, missing, untimed, inconsistent and late-arriving laps per session."""
    return quality.build_lap_quality_report(RaceData(spark, data_dir).laps)


def approx_lap_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate quantiles for fast, typical and slow race laps per circuit and season."""
    data = RaceData(spark, data_dir)
    return sketches.approx_lap_quantiles(data.laps, data.calendar)


def approx_distinct_drivers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the number of distinct drivers with laps per circuit and season, with totals."""
    data = RaceData(spark, data_dir)
    return sketches.approx_distinct_drivers(data.laps, data.calendar)


def approx_best_lap_percentile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the percentile of each driver's best race lap among the circuit's racing laps."""
    data = RaceData(spark, data_dir)
    return sketches.approx_best_lap_percentile(data.laps, data.calendar)
