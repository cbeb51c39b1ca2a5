"""Jobs that build, impute and profile features for the prediction models."""

from pyspark.sql import DataFrame, SparkSession

from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.functions import weather
from lapwise.functions.laps import SECTORS_S, total_sector_time
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.presets import BAHRAIN, MONACO, SAUDI_ARABIA
from lapwise.operators import entries, features, history, lap_times, preparation, teams
from lapwise.sources.inputs import RaceData, require_unique
from lapwise.sources.tables import store

FACTOR_TABLES = {
    "wet_factors": ["wet_factor"],
    "pace_factors": features.PACE_FEATURES,
    "position_change_factors": ["position_change"],
}


def _build_features(
    spark: SparkSession, data_dir: str, columns: list[str]
) -> DataFrame:
    return features.race_features(RaceData(spark, data_dir), columns)


def store_factors(factors: DataFrame, out_dir: str) -> None:
    """Write each factor group to its own table, dropping entrants whose values are all null."""
    for table, columns in FACTOR_TABLES.items():
        non_null_df = factors.select(*ENTRANT_KEY, *columns).dropna(
            how="all", subset=columns
        )
        store(non_null_df, f"{out_dir}/{table}", ENTRANT_KEY)


def team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each team's pre-race score: its points as a fraction of the leader's."""
    return teams.team_score(RaceData(spark, data_dir).team_points)


def mean_position_change(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean positions gained from qualifying to finish per driver and circuit."""
    data = RaceData(spark, data_dir)
    return history.compute_mean_position_change(data.race_results, data.calendar)


def season_mean_lap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each entrant's mean race lap time over the earlier rounds of the season."""
    data = RaceData(spark, data_dir)
    return history.compute_season_mean_lap(
        entries.distinct_entrants(data.qualifying),
        lap_times.compute_race_means(data.laps),
        data.calendar,
    )


def join_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join entrants to their mean lap and sector times at the same circuit last season."""
    df = _build_features(
        spark, data_dir, ["history_race_id", *features.HISTORY_FEATURES]
    )
    return df.withColumn("total_sector_s", total_sector_time())


def lookup_team_score(spark: SparkSession, data_dir: str) -> DataFrame:
    """Look up each entrant's team and its pre-race score. Fails on duplicate lookup keys."""
    data = RaceData(spark, data_dir)
    require_unique(data.driver_team, ["driver", "season"], "driver_team")
    require_unique(data.team_points, [*RACE_KEY, "team"], "team_points")
    return features.race_features(data, ["team", "team_score"])


def team_score_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report entrants with no team score, with the reason and any suggested spelling fix."""
    data = RaceData(spark, data_dir)
    entrants = features.race_features(data, ["season"])
    return teams.find_missing_team_scores(entrants, data.driver_team, data.team_points)


def check_qualifying_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile manually entered qualifying times with each driver's best lap to catch typos."""
    data = RaceData(spark, data_dir)
    return entries.reconcile_qualifying_times(
        entries.get_latest_qualifying_entries(data.qualifying), data.laps
    )


def lookup_factor(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Look up each entrant's wet factor, last season's clean-air pace and mean position change.

    Writes ``wet_factors``, ``pace_factors`` and ``position_change_factors``.
    """
    factors = materialize(_build_features(spark, data_dir, features.FACTORS))
    store_factors(
        require_unique(factors, ENTRANT_KEY, "factors"),
        resolve_output_dir(spark, out_dir),
    )
    return factors


def race_features(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Build the feature table used by all predictions, before imputation.

    Writes ``race_features``, after checking that every entrant has exactly one row.
    """
    df = features.build_validated_race_features(RaceData(spark, data_dir))
    return store(df, f"{resolve_output_dir(spark, out_dir)}/race_features", ENTRANT_KEY)


def wet_adjust_qualifying(spark: SparkSession, data_dir: str) -> DataFrame:
    """Adjust qualifying times for likely rain using the additive, multiplier and flat rules."""
    return _build_features(
        spark, data_dir, ["qualifying_s", "wet_factor", "rain"]
    ).withColumns(
        {
            "is_wet": weather.is_wet(),
            "additive_s": weather.wet_adjust_additive(),
            "multiplied_s": weather.wet_adjust_multiplier(),
            "flat_s": weather.wet_adjust_flat(),
        }
    )


def complete_cases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag entrants that have all required inputs and list the missing inputs for the rest."""
    required = list(SAUDI_ARABIA.required)
    return preparation.flag_complete_cases(
        materialize(_build_features(spark, data_dir, required)), required
    )


def impute_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute each entrant's missing features and label with the per-race mean."""
    label = "mean_lap_s"
    columns = [
        "qualifying_s",
        *SECTORS_S,
        "wet_factor",
        "pace_s_per_km",
        "team_score",
        label,
    ]
    df = materialize(_build_features(spark, data_dir, columns))
    return preparation.build_imputation_report(
        df, preparation.field_means(df, columns), labels=[label]
    )


def impute_median(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to entrants with lap history and impute missing features with the per-race median."""
    columns = ["qualifying_s", "team_score", "pace_s", "position_change"]
    df = _build_features(spark, data_dir, [*columns, "complete_lap_s"])
    df = materialize(df.dropna(subset="complete_lap_s"))
    return preparation.build_imputation_report(
        df, preparation.field_medians(df, columns)
    )


def holdout_split(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split each race's entrants deterministically using the presets' 20% and 30% holdouts."""
    entrants = entries.distinct_entrants(RaceData(spark, data_dir).qualifying)
    seeds = {preset.test_pct: preset.boosting.seed for preset in (BAHRAIN, MONACO)}
    return preparation.assign_holdout_splits(entrants, seeds)


def feature_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each feature's nulls, range and spread per season to detect drift before training."""
    columns = [
        "qualifying_s",
        "complete_lap_s",
        *features.FACTORS,
        "team_score",
        *features.WEATHER,
    ]
    return features.profile_features(
        _build_features(spark, data_dir, ["season", *columns]), columns
    )


def feature_correlations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each driver-level feature's correlation with finishing position, per circuit."""
    data = RaceData(spark, data_dir)
    columns = ["qualifying_s", "team_score", "wet_factor", "pace_s", "position_change"]
    df = features.race_features(data, ["circuit", *columns])
    return features.compute_feature_correlations(df, data.race_results, columns)
