"""Wet-weather performance: how much slower a driver laps in a wet race than in a dry one.

``means`` is the result of :func:`lapwise.operators.lap_times.compute_race_means`, so all joins
here are at driver grain.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup, with_group_aggregates
from lapwise.distributed.ordered import exact_median, asof_join
from lapwise.distributed.workspace import materialize
from lapwise.functions.durations import mean_seconds, percent_change
from lapwise.functions.laps import RAIN_TYRES, is_race_session, is_wet_race, is_timed
from lapwise.functions.weather import is_wet
from lapwise.keys import ENTRANT_KEY, RACE_KEY

SIDES = ["wet", "dry"]
PAIR_KEY = ["wet_race_id", "dry_race_id"]


def _select_pair_side(means: DataFrame, side: str) -> DataFrame:
    return means.select(
        F.col("race_id").alias(f"{side}_race_id"),
        "driver",
        F.col("mean_lap_s").alias(f"{side}_s"),
    )


def _wet_change_pct() -> Column:
    return percent_change(F.col("wet_s"), F.col("dry_s"))


def join_pair_means(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Return the means and percent change per ``pairs`` row and driver with a mean in both races.

    The race with fewer drivers is joined first and its drivers are looked up in the other. This
    avoids join fan-out when one very large race is paired with many small ones.
    """
    field_sizes = means.groupBy(*RACE_KEY).count()
    sized_pairs = pairs
    for side in SIDES:
        join_key = f"{side}_race_id"
        sized_pairs = lookup(
            sized_pairs, field_sizes.toDF(join_key, f"{side}_size"), [join_key], "inner"
        )
    wet_is_smaller = F.col("wet_size") <= F.col("dry_size")

    def select_by_size(if_wet_is_smaller: str, otherwise: str) -> Column:
        return F.when(wet_is_smaller, F.col(if_wet_is_smaller)).otherwise(
            F.col(otherwise)
        )

    return (
        sized_pairs.withColumns(
            {
                "small_race_id": select_by_size(*PAIR_KEY),
                "large_race_id": select_by_size(*reversed(PAIR_KEY)),
            }
        )
        .join(_select_pair_side(means, "small"), "small_race_id")
        .join(_select_pair_side(means, "large"), ["large_race_id", "driver"])
        .withColumns(
            {
                "wet_s": select_by_size("small_s", "large_s"),
                "dry_s": select_by_size("large_s", "small_s"),
            }
        )
        .select(
            *pairs.columns,
            "driver",
            "wet_s",
            "dry_s",
            _wet_change_pct().alias("wet_change_pct"),
        )
    )


def compute_wet_performance_score(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Compute each driver's wet-weather time loss, keyed by the pair's target race."""
    return join_pair_means(pairs, means).select(
        *ENTRANT_KEY,
        "wet_s",
        "dry_s",
        (F.col("wet_s") - F.col("dry_s")).alias("lap_time_diff_s"),
        "wet_change_pct",
    )


def with_wet_factor(
    entrants: DataFrame, pairs: DataFrame, means: DataFrame
) -> DataFrame:
    """Add ``wet_factor``. Joining from ``entrants`` avoids scoring the rest of a large field."""
    paired = lookup(entrants, pairs, RACE_KEY)
    for side in SIDES:
        paired = lookup(
            paired, _select_pair_side(means, side), [f"{side}_race_id", "driver"]
        )
    return paired.select(*entrants.columns, _wet_change_pct().alias("wet_factor"))


def compute_career_wet_index(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Aggregate each driver's wet time loss over distinct pairs, raw and relative to the field."""
    distinct_pairs = (
        pairs.select(*PAIR_KEY)
        .where(F.col("wet_race_id") != F.col("dry_race_id"))
        .distinct()
    )
    changes = materialize(
        join_pair_means(distinct_pairs, means)
        .select(*PAIR_KEY, "driver", "wet_change_pct")
        .dropna()
    )
    change = F.col("wet_change_pct")
    return (
        with_group_aggregates(changes, PAIR_KEY, field_pct=F.avg(change))
        .groupBy("driver")
        .agg(
            F.count("*").alias("n_pairs"),
            F.avg(change).alias("mean_change_pct"),
            F.avg(change - F.col("field_pct")).alias("vs_field_pct"),
        )
        .join(
            exact_median(changes, ["driver"], "wet_change_pct", "median_change_pct"),
            "driver",
        )
        .select(
            "driver", "n_pairs", "mean_change_pct", "median_change_pct", "vs_field_pct"
        )
    )


def build_pairs_from_forecasts(
    calendar: DataFrame, weather: DataFrame, means: DataFrame
) -> DataFrame:
    """Pair each race forecast as wet with the series' last race at that circuit forecast as dry.

    Only races with a non-null rain probability in ``weather`` and with timed laps are included.
    """
    venue_key = ["series_id", "circuit"]
    races = materialize(
        calendar.join(weather.select(*RACE_KEY, "pop").dropna(), RACE_KEY)
        .join(means.select(*RACE_KEY).distinct(), RACE_KEY)
        .select(*RACE_KEY, *venue_key, "race_ts", is_wet("pop").alias("is_wet"))
    )
    wet = races.where(F.col("is_wet"))
    dry = races.where(~F.col("is_wet"))
    return asof_join(
        wet, dry, venue_key, "race_ts", ["race_ts", "race_id"], "dry"
    ).select(
        F.col("race_id").alias("wet_race_id"),
        F.explode("dry.race_id").alias("dry_race_id"),
    )


def compute_means_with_tyre_counts(laps: DataFrame) -> DataFrame:
    """Compute each entrant's mean race lap time, with counts of timed laps and rain-tyre laps."""
    return (
        laps.where(is_race_session() & is_timed())
        .groupBy(*ENTRANT_KEY)
        .agg(
            mean_seconds("lap_time_ms").alias("mean_lap_s"),
            F.count("*").alias("n_timed"),
            F.count_if(F.col("compound").isin(RAIN_TYRES)).alias("n_on_rain_tyres"),
        )
    )


def compute_rain_shares(means: DataFrame) -> DataFrame:
    """Compute each race's share of timed laps on rain tyres.

    ``means`` is the result of :func:`compute_means_with_tyre_counts`.
    """
    share = F.sum("n_on_rain_tyres") / F.sum("n_timed")
    return means.groupBy(*RACE_KEY).agg(share.alias("rain_share"))


def _with_rain_shares(pairs: DataFrame, means: DataFrame) -> DataFrame:
    for side in SIDES:
        join_key = f"{side}_race_id"
        pairs = lookup(
            pairs,
            compute_rain_shares(means).toDF(join_key, f"{side}_rain_share"),
            [join_key],
        )
    return pairs


def _compute_pair_scores(paired: DataFrame) -> DataFrame:
    return paired.select(
        *PAIR_KEY,
        "driver",
        "wet_rain_share",
        "dry_rain_share",
        "wet_s",
        "dry_s",
        (F.col("wet_s") - F.col("dry_s")).alias("lap_time_diff_s"),
        _wet_change_pct().alias("wet_change_pct"),
    )


def score_pairs(pairs: DataFrame, means: DataFrame) -> DataFrame:
    """Compute each driver's time loss between the wet and dry race of each pair.

    ``means`` is the result of :func:`compute_means_with_tyre_counts`.
    """
    return _compute_pair_scores(join_pair_means(_with_rain_shares(pairs, means), means))


def score_venue_pairs(calendar: DataFrame, means: DataFrame) -> DataFrame:
    """Compute the :func:`score_pairs` metrics for all race pairs with the same series and circuit.

    The race with the higher rain share is treated as wet, or the later race in a tie. The
    self-join key includes the driver, so the cost is proportional to the output size, and a very
    large race is spread over one key per driver to avoid skew.
    """
    join_key = ["series_id", "circuit", "driver"]
    race_struct = F.struct("rain_share", "race_ts", "race_id", "mean_lap_s")
    enriched_means = lookup(
        means, calendar.join(compute_rain_shares(means), RACE_KEY), RACE_KEY, "inner"
    )
    wet, dry = (
        enriched_means.select(*join_key, race_struct.alias(side)) for side in SIDES
    )
    suffixes = {"race_id": "race_id", "rain_share": "rain_share", "mean_lap_s": "s"}
    side_columns = {
        f"{side}_{suffix}": F.col(side)[name]
        for side in SIDES
        for name, suffix in suffixes.items()
    }
    return _compute_pair_scores(
        wet.join(dry, join_key).where("wet > dry").withColumns(side_columns)
    )


def audit_pairs(pairs: DataFrame, calendar: DataFrame, means: DataFrame) -> DataFrame:
    """Report each manually selected pair's rain shares, common driver count and first failed check."""
    driver_counts = (
        join_pair_means(pairs.select(*PAIR_KEY).distinct(), means)
        .groupBy(*PAIR_KEY)
        .count()
    )
    enriched_pairs = _with_calendar(
        lookup(_with_rain_shares(pairs, means), driver_counts, PAIR_KEY), calendar
    )
    validation_status = (
        F.when(F.col("wet_race_id") == F.col("dry_race_id"), "same_race")
        .when(F.isnull("wet_rain_share") | F.isnull("dry_rain_share"), "no_laps")
        .when(F.isnull("own") | F.isnull("wet") | F.isnull("dry"), "unknown_race")
        .when(F.col("wet.circuit") != F.col("dry.circuit"), "other_circuit")
        .when(~_pair_precedes_race(), "not_earlier")
        .when(~is_wet_race("wet_rain_share"), "not_wet")
        .when(is_wet_race("dry_rain_share"), "not_dry")
        .otherwise("ok")
    )
    return enriched_pairs.select(
        *RACE_KEY,
        *PAIR_KEY,
        "wet_rain_share",
        "dry_rain_share",
        F.zeroifnull("count").alias("n_drivers"),
        validation_status.alias("verdict"),
    )


def filter_point_in_time_pairs(pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Keep point-in-time correct pairs, where both races started before the target race."""
    return (
        _with_calendar(pairs, calendar)
        .where(_pair_precedes_race())
        .select(*pairs.columns)
    )


def _with_calendar(pairs: DataFrame, calendar: DataFrame) -> DataFrame:
    """Add circuit and start time for the target (``own``), ``wet`` and ``dry`` races; null if unknown."""
    for join_key, name in zip([*RACE_KEY, *PAIR_KEY], ["own", *SIDES]):
        races = calendar.select(*RACE_KEY, F.struct("circuit", "race_ts")).toDF(
            join_key, name
        )
        pairs = lookup(pairs, races, [join_key])
    return pairs


def _pair_precedes_race() -> Column:
    target_start = F.col("own.race_ts")
    return (F.col("wet.race_ts") < target_start) & (F.col("dry.race_ts") < target_start)
