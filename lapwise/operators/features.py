"""Build the feature table for all predictions: one row per entrant, with missing values left null."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup, filter_by_races, collect_distinct_if_small
from lapwise.distributed.workspace import materialize
from lapwise.functions.laps import SECTORS_S, is_race_session, pace_per_km
from lapwise.functions.weather import rain_probability_or_zero
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.operators.clean_air import (
    materialize_race_totals,
    session_pace,
    with_pace_per_km,
)
from lapwise.operators.entries import distinct_entrants, get_latest_qualifying_entries
from lapwise.operators.forecasts import get_race_start_forecast, parse_forecast
from lapwise.operators.history import (
    join_history,
    compute_season_mean_lap,
    with_history_race,
    with_position_change,
)
from lapwise.operators.lap_times import (
    lap_sum_exprs,
    compute_means_from_partial_sums,
    compute_race_means,
)
from lapwise.operators.teams import lookup_team_score
from lapwise.operators.wet import PAIR_KEY, compute_career_wet_index, with_wet_factor
from lapwise.sources.inputs import RaceData, require_unique

HISTORY_FEATURES = ["mean_lap_s", "complete_lap_s", *SECTORS_S]
PACE_FEATURES = ["pace_s", "pace_s_per_km"]
FACTORS = ["wet_factor", *PACE_FEATURES, "position_change"]
WEATHER = ["rain", "temp_c"]
ALL_FEATURES = ["qualifying_s", *HISTORY_FEATURES, *FACTORS, "team_score", *WEATHER]
LAP_FEATURES = [*HISTORY_FEATURES, "wet_factor", *PACE_FEATURES]
OVERRIDABLE_FACTORS = ["wet_factor", "pace_s", "position_change"]
# Feature differences within this tolerance are treated as rounding error.
CHANGE_TOLERANCE = 1e-7

_HISTORY_TOTALS = ["n_timed", "total_lap_ms"]


class MissingEntrantError(ValueError):
    """Raised when an entrant has no row in the feature table."""


def race_features(data: RaceData, columns: Sequence[str] = ALL_FEATURES) -> DataFrame:
    """Return the requested feature columns for all entrants.

    Besides :data:`ALL_FEATURES`, ``columns`` may include the race's ``season``, ``circuit`` and
    ``history_race_id``, the entrant's ``team``, and ``n_timed`` and ``total_lap_ms`` of the
    history race.
    """
    entries = get_latest_qualifying_entries(data.qualifying)
    return with_features(entries, data, columns).select(*ENTRANT_KEY, *columns)


def build_validated_race_features(data: RaceData) -> DataFrame:
    """Materialize all :func:`race_features` and validate that each entrant has exactly one row."""
    features_df = require_unique(
        materialize(race_features(data)), ENTRANT_KEY, "race_features"
    )
    if (
        missing_entrant := distinct_entrants(data.qualifying)
        .join(features_df, ENTRANT_KEY, "left_anti")
        .first()
    ):
        raise MissingEntrantError(
            f"race_features lacks an entrant: {missing_entrant.asDict()}"
        )
    return features_df


def get_lap_dependencies(data: RaceData) -> DataFrame:
    """Map each race to the ``source`` races (history or session pair) whose laps its features use."""
    history_deps = with_history_race(data.calendar).select(*RACE_KEY, "history_race_id")
    pair_deps = data.session_pairs.select(
        *RACE_KEY, F.explode(F.array(*PAIR_KEY)).alias("source")
    )
    return pair_deps.union(history_deps)


def get_dependent_races(dependencies: DataFrame, source_races: DataFrame) -> DataFrame:
    """Return the races that depend on ``source_races``, given :func:`get_lap_dependencies` output."""
    source_ids = source_races.select(*RACE_KEY).distinct().toDF("source")
    return (
        lookup(dependencies, source_ids, ["source"], "left_semi")
        .select(*RACE_KEY)
        .distinct()
    )


def build_features_for_races(
    data: RaceData, races: DataFrame, columns: Sequence[str]
) -> DataFrame:
    """Compute :func:`race_features` for ``races``, reading only the laps and forecasts they need."""
    selected_races = materialize(with_history_race(data.calendar).join(races, RACE_KEY))
    source_races = selected_races.select("history_race_id")
    if "wet_factor" in columns:
        pairs = data.session_pairs.join(races, RACE_KEY)
        source_races = source_races.union(pairs.select(F.explode(F.array(*PAIR_KEY))))
    filtered_tables = {
        "qualifying": filter_by_races(data.qualifying, races),
        "laps": filter_by_races(
            data.laps.where(is_race_session()), source_races.toDF(*RACE_KEY)
        ),
    }
    if (
        set(WEATHER) & set(columns)
        and (sites := collect_distinct_if_small(selected_races, "weather_site"))
        is not None
    ):
        site_filter = F.col("weather_site").isin(sites)
        filtered_tables["forecast_payloads"] = data.forecast_payloads.where(site_filter)
    return race_features(data.replacing(**filtered_tables), columns)


def get_drivers_with_history(data: RaceData) -> DataFrame:
    """Return the drivers with lap history for each race, whether or not they have entered it yet."""
    history_drivers = compute_race_means(data.laps).select(
        F.col("race_id").alias("history_race_id"), "driver"
    )
    return (
        with_history_race(data.calendar)
        .join(history_drivers, "history_race_id")
        .select(*ENTRANT_KEY)
    )


def with_features(
    entrants: DataFrame, data: RaceData, columns: Sequence[str]
) -> DataFrame:
    """Add the requested columns except ``qualifying_s``, reading only the tables they need."""

    def filter_requested(*names: str) -> list[str]:
        return [name for name in names if name in columns]

    races = with_history_race(data.calendar).select(
        *RACE_KEY, "season", "circuit", "history_race_id"
    )
    if filter_requested(*WEATHER):
        weather = get_race_start_forecast(
            data.calendar, parse_forecast(data.forecast_payloads)
        )
        races = races.join(weather.select(*RACE_KEY, *WEATHER), RACE_KEY)
    features_df = lookup(entrants, races, RACE_KEY)
    if filter_requested("rain"):
        features_df = features_df.withColumn("rain", rain_probability_or_zero("rain"))

    history_cols = filter_requested(*HISTORY_FEATURES, *_HISTORY_TOTALS)
    if filter_requested(*PACE_FEATURES):
        totals = materialize_race_totals(data.laps, lap_sum_exprs(history_cols))
        features_df = join_history(
            features_df,
            with_pace_per_km(session_pace(totals), data.calendar),
            PACE_FEATURES,
        )
    if history_cols or filter_requested("wet_factor"):
        means = (
            compute_means_from_partial_sums(totals)
            if filter_requested(*PACE_FEATURES)
            else compute_race_means(data.laps)
        )
        if filter_requested("wet_factor"):
            # Up to three joins use these means, so materialize them to avoid recomputation.
            means = materialize(
                means.select(*ENTRANT_KEY, *sorted({"mean_lap_s", *history_cols}))
            )
        if history_cols:
            # This directly follows the pace join on the same key, so it needs no extra shuffle.
            features_df = join_history(features_df, means, history_cols)
        if filter_requested("wet_factor"):
            features_df = with_wet_factor(features_df, data.session_pairs, means)
    if filter_requested("position_change"):
        features_df = with_position_change(
            features_df, data.race_results, data.calendar
        )
    if filter_requested("team", "team_score"):
        features_df = lookup_team_score(features_df, data.driver_team, data.team_points)
    return features_df.select(
        *entrants.columns, *[name for name in columns if name != "qualifying_s"]
    )


def compute_career_factors(data: RaceData) -> DataFrame:
    """Compute factor overrides from long-term data rather than a single pair, race or circuit.

    Returns each entrant's median wet-weather slowdown across all session pairs, season-to-date
    mean lap time, and mean positions gained across all circuits.
    """
    entrants = distinct_entrants(data.qualifying)
    means = materialize(compute_race_means(data.laps))
    wet_index = compute_career_wet_index(data.session_pairs, means).select(
        "driver", "median_change_pct"
    )
    pace = compute_season_mean_lap(entrants, means, data.calendar).select(
        *ENTRANT_KEY, "season_mean_lap_s"
    )
    mean_positions_gained = F.avg(
        F.col("quali_position").cast("long") - F.col("finish_position")
    )
    return (
        entrants.join(wet_index, "driver", "left")
        .join(
            data.race_results.groupBy("driver").agg(
                mean_positions_gained.alias("gained")
            ),
            "driver",
            "left",
        )
        .join(pace, ENTRANT_KEY, "left")
        .select(*ENTRANT_KEY, "median_change_pct", "season_mean_lap_s", "gained")
        .toDF(*ENTRANT_KEY, *OVERRIDABLE_FACTORS)
    )


def apply_factor_overrides(
    features_df: DataFrame, overrides: DataFrame, calendar: DataFrame
) -> DataFrame:
    """Replace computed factors with analyst overrides, counting the overrides in ``n_supplied``.

    Null and NaN overrides fall back to the computed value, and rows for non-entrants are ignored.
    Overriding the pace also updates the pace per kilometre. Duplicate entrants in ``overrides``
    raise an error.
    """
    cleaned_cols = [
        F.nanvl(name, F.lit(None)).alias(name) for name in OVERRIDABLE_FACTORS
    ]
    overrides = require_unique(overrides, ENTRANT_KEY, "The factor sheet")
    joined = features_df.join(
        overrides.select(*ENTRANT_KEY, F.struct(*cleaned_cols).alias("_sheet")),
        ENTRANT_KEY,
        "left",
    )
    override_cols = {name: F.col(f"_sheet.{name}") for name in OVERRIDABLE_FACTORS}
    n_supplied = sum(value.isNotNull().cast("int") for value in override_cols.values())
    if "pace_s_per_km" in features_df.columns:
        joined = lookup(joined, calendar.select(*RACE_KEY, "track_km"), RACE_KEY)
        override_cols["pace_s_per_km"] = pace_per_km(
            override_cols["pace_s"], "track_km"
        )
    coalesced_cols = {
        name: F.coalesce(override_cols[name], name)
        for name in features_df.columns
        if name in override_cols
    }
    return joined.withColumns(coalesced_cols).select(
        *features_df.columns, n_supplied.alias("n_supplied")
    )


def diff_features(
    old_df: DataFrame, new_df: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Return one row per entrant and feature whose ``old_value`` and ``new_value`` differ."""
    feature_struct = F.struct(*features)
    comparisons = [
        F.struct(
            F.lit(name).alias("feature"),
            F.col(f"old.{name}").alias("old_value"),
            F.col(f"new.{name}").alias("new_value"),
        )
        for name in features
    ]
    old_value = F.col("old_value")
    new_value = F.col("new_value")
    return (
        old_df.select(*ENTRANT_KEY, feature_struct.alias("old"))
        .join(new_df.select(*ENTRANT_KEY, feature_struct.alias("new")), ENTRANT_KEY)
        .select(*ENTRANT_KEY, F.inline(F.array(*comparisons)))
        .where(
            (F.abs(old_value - new_value) > CHANGE_TOLERANCE)
            | (old_value.isNull() != new_value.isNull())
        )
    )


def unpivot_features(
    features_df: DataFrame, keys: Sequence[str], features: Sequence[str]
) -> DataFrame:
    """Unpivot to one row per input row and feature, with ``feature`` and ``value`` columns."""
    return features_df.unpivot(list(keys), list(features), "feature", "value")


def profile_features(features_df: DataFrame, features: Sequence[str]) -> DataFrame:
    """Compute null counts and summary statistics per season and feature."""
    return (
        unpivot_features(features_df.dropna(subset="season"), ["season"], features)
        .groupBy("season", "feature")
        .agg(
            F.count("*").alias("n_rows"),
            F.count_if(F.col("value").isNull()).alias("n_missing"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            F.avg("value").alias("mean_value"),
            F.stddev_samp("value").alias("stddev_value"),
        )
    )


def compute_feature_correlations(
    features_df: DataFrame, results: DataFrame, features: Sequence[str]
) -> DataFrame:
    """Compute each feature's Pearson correlation with finishing position, per circuit."""
    finishers = features_df.dropna(subset="circuit").join(
        results.select(*ENTRANT_KEY, "finish_position").dropna(), ENTRANT_KEY
    )
    value = F.col("value")
    position = F.when(value.isNotNull(), F.col("finish_position"))
    is_defined = (
        (F.count(value) >= 3)
        & (F.min(value) < F.max(value))
        & (F.min(position) < F.max(position))
    )
    pearson = F.try_divide(
        F.covar_pop(value, position), F.stddev_pop(value) * F.stddev_pop(position)
    )
    return (
        unpivot_features(finishers, ["circuit", "finish_position"], features)
        .groupBy("circuit", "feature")
        .agg(
            F.count(value).alias("n_pairs"),
            F.when(is_defined, F.nanvl(pearson, F.lit(None))).alias("correlation"),
        )
    )
