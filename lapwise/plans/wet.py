"""Jobs that score drivers' wet-weather performance."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.joins import filter_by_races
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.keys import ENTRANT_KEY
from lapwise.operators import forecasts, lap_times, wet
from lapwise.operators.events import resolve_race_id, resolve_race_filter
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store, store_races


def _compute_mean_laps(laps: DataFrame) -> DataFrame:
    """Materialize mean lap times so that both sides of every pair share one scan of the laps."""
    return materialize(
        lap_times.compute_race_means(laps).select(*ENTRANT_KEY, "mean_lap_s")
    )


def wet_performance_score(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Compute each driver's lap time loss in a wet race relative to its paired dry race.

    Scores all pairs, or only the pair assigned to ``race_id``. Writes ``wet_performance``.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    races = resolve_race_filter(data, race_id)
    pairs = data.session_pairs
    laps = data.laps
    if races is not None:
        pairs = filter_by_races(pairs, races)
        laps = filter_by_races(
            laps, pairs.select(F.explode(F.array(*wet.PAIR_KEY)).alias("race_id"))
        )
    scores = wet.compute_wet_performance_score(pairs, _compute_mean_laps(laps))
    return store_races(scores, f"{out_dir}/wet_performance", races)


def career_wet_index(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate each driver's wet pace loss over all pairs, absolute and relative to the field."""
    data = RaceData(spark, data_dir)
    return wet.compute_career_wet_index(
        data.session_pairs, _compute_mean_laps(data.laps)
    )


def wet_score_from_forecasts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute wet scores by pairing each forecast-wet race with the latest earlier dry race."""
    data = RaceData(spark, data_dir)
    means = _compute_mean_laps(data.laps)
    weather = forecasts.get_race_start_forecast(
        data.calendar, forecasts.parse_forecast(data.forecast_payloads)
    )
    pairs = wet.build_pairs_from_forecasts(data.calendar, weather, means)
    return wet.join_pair_means(pairs, means).select(
        "wet_race_id", "driver", "dry_race_id", "wet_s", "dry_s", "wet_change_pct"
    )


def score_race_pairs(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Compute wet scores for every candidate pair of races with the same series and circuit.

    Writes ``race_pair_scores``.
    """
    data = RaceData(spark, data_dir)
    scores = wet.score_venue_pairs(
        data.calendar, materialize(wet.compute_means_with_tyre_counts(data.laps))
    )
    return store(scores, f"{resolve_output_dir(spark, out_dir)}/race_pair_scores")


def score_race_pair(
    spark: SparkSession, data_dir: str, wet_race: str | int, dry_race: str | int
) -> DataFrame:
    """Compute wet scores for any two races, without validating which one was wet."""
    data = RaceData(spark, data_dir)
    race_ids = [resolve_race_id(data, race) for race in (wet_race, dry_race)]
    pair = (
        spark.range(1)
        .select(*[F.lit(race_id).cast("long") for race_id in race_ids])
        .toDF(*wet.PAIR_KEY)
    )
    laps = data.laps.where(F.col("race_id").isin(race_ids))
    return wet.score_pairs(pair, materialize(wet.compute_means_with_tyre_counts(laps)))


def audit_session_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check that each curated pair has two earlier races at one circuit, one wet and one dry."""
    data = RaceData(spark, data_dir)
    means = materialize(wet.compute_means_with_tyre_counts(data.laps))
    return wet.audit_pairs(data.session_pairs, data.calendar, means)
