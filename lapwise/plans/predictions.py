"""Jobs that predict race standings, configured by :mod:`lapwise.models.presets`.

A job trains one model across all the races it processes. Given a ``race_id`` (an ID or a name such
as ``3/2024/Monaco``), it processes only that race and overwrites only that race in its tables.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.boosting import LapTimeModel
from lapwise.models.per_race import predict_per_race
from lapwise.models.prediction import LABEL, fit_preset, split_examples
from lapwise.models.presets import BELGIUM, MONACO, Preset, get_preset
from lapwise.operators.entries import current_races
from lapwise.operators.events import resolve_race_filter
from lapwise.operators.features import (
    compute_career_factors,
    build_features_for_races,
    race_features,
    apply_factor_overrides,
)
from lapwise.operators.standings import (
    POSITION_COL,
    PREDICTION_COL,
    build_feature_effect_data,
    assign_finishing_positions,
    build_podium,
    podium_text,
)
from lapwise.sources.inputs import RaceData, read_factor_sheet
from lapwise.sources.tables import StoredTable, store, store_races


def publish(
    standings: DataFrame,
    model: LapTimeModel,
    preset: Preset,
    output_path: str,
    races: DataFrame | None = None,
) -> DataFrame:
    """Write the standings and the preset's reports, and return the stored standings.

    Writes ``standings``, ``holdout_error`` and ``feature_importances`` under ``output_path``, plus
    ``podiums`` and ``feature_effects`` if the preset enables them. A run on a subset of ``races``
    trains its own model, so importances are keyed by ``model``, and ``race_models`` maps each race
    to the model that ranked it.
    """
    stored_standings = store_races(standings, f"{output_path}/standings", races)
    winners = stored_standings.where(F.col(POSITION_COL) == 1)
    store_races(
        winners.select(*RACE_KEY, "holdout_mae_s"),
        f"{output_path}/holdout_error",
        races,
    )
    model_col = F.lit(_build_model_name(races)).alias("model")
    importances = StoredTable(
        standings.sparkSession, f"{output_path}/feature_importances", ["model"]
    )
    write_importances = importances.replace if races is None else importances.upsert
    write_importances(model.importances(standings.sparkSession).select(model_col, "*"))
    store_races(
        winners.select(*RACE_KEY, model_col), f"{output_path}/race_models", races
    )
    if preset.announces_podium:
        store_races(build_podium(stored_standings), f"{output_path}/podiums", races)
    if preset.effects:
        store_races(
            build_feature_effect_data(stored_standings, preset.effects),
            f"{output_path}/feature_effects",
            races,
        )
    return stored_standings


def _build_model_name(races: DataFrame | None) -> str:
    """Build a model name that identifies the races it was trained on."""
    if races is None:
        return "all races"
    n_races, min_race_id, digest = races.agg(
        F.count("*"), F.min("race_id"), F.hex(F.bit_xor(F.xxhash64("race_id")))
    ).first()
    return (
        f"race {min_race_id}"
        if n_races == 1
        else f"{n_races} races {digest or ''}".strip()
    )


def _predict(
    data: RaceData, preset: Preset, out_dir: str | None, races: DataFrame | None
) -> DataFrame:
    if races is None:
        features = race_features(data, preset.columns)
    else:
        features = build_features_for_races(data, races, preset.columns)
    fit = fit_preset(features, preset)
    output_path = f"{resolve_output_dir(data.spark, out_dir)}/{preset.name}"
    return publish(fit.standings(), fit.model, preset, output_path, races)


def predict(
    spark: SparkSession,
    data_dir: str,
    preset: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings with the named preset and write them to a directory of the same name."""
    data = RaceData(spark, data_dir)
    return _predict(
        data, get_preset(preset), out_dir, resolve_race_filter(data, race_id)
    )


def predict_bahrain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings from qualifying time, last season's sector means and fixed dry weather."""
    return predict(spark, data_dir, "bahrain", out_dir, race_id)


def predict_japan(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings from qualifying, last season's sector means, wet factor and forecast."""
    return predict(spark, data_dir, "japan", out_dir, race_id)


def predict_saudi_arabia(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings from qualifying, weather and team strength, dropping incomplete rows."""
    return predict(spark, data_dir, "saudi_arabia", out_dir, race_id)


def predict_miami(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings from qualifying, weather, team strength and pace per kilometre.

    Missing values are imputed with the mean.
    """
    return predict(spark, data_dir, "miami", out_dir, race_id)


def predict_italy(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings as for Miami, and add podium announcement text."""
    standings = predict(spark, data_dir, "italy", out_dir, race_id)
    return standings.withColumn("podium_text", podium_text())


def predict_monaco(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings for entrants with history, adding pace and positions gained as features.

    Missing values are imputed with the median.
    """
    return predict(spark, data_dir, "monaco", out_dir, race_id)


def predict_spain(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    race_id: str | int | None = None,
) -> DataFrame:
    """Predict standings as for Monaco, with a flat 5% wet penalty, deeper trees and subsampling."""
    return predict(spark, data_dir, "spain", out_dir, race_id)


def predict_belgium(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    series_id: int | None = None,
) -> DataFrame:
    """Predict standings as for Spain, for the current race of every series or of ``series_id``.

    Intended to run each race weekend. Earlier races are preserved in the output tables.
    """
    data = RaceData(spark, data_dir)
    calendar = data.calendar
    if series_id is not None:
        calendar = calendar.where(F.col("series_id") == series_id)
    return _predict(
        data, BELGIUM, out_dir, materialize(current_races(calendar, data.qualifying))
    )


def predict_with_model_per_race(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict standings with the Monaco preset, training a separate model for each race.

    Writes ``per_race_standings``.
    """
    examples = split_examples(
        race_features(RaceData(spark, data_dir), MONACO.columns), MONACO
    )
    standings = assign_finishing_positions(
        predict_per_race(examples, MONACO.features, MONACO.boosting)
    )
    return store(standings, f"{resolve_output_dir(spark, out_dir)}/per_race_standings")


def predict_from_sheet(
    data: RaceData, sheet: DataFrame, preset: Preset, output_path: str
) -> DataFrame:
    """Publish a preset's standings, overriding the computed factors with those in ``sheet``.

    Returns the standings with ``n_supplied``, the ``wet_factor`` used and the other features that
    a sheet can affect.
    """
    base_features = race_features(
        data, list(dict.fromkeys([*preset.columns, "wet_factor"]))
    )
    features = materialize(apply_factor_overrides(base_features, sheet, data.calendar))
    fit = fit_preset(features, preset)
    standings = publish(fit.standings(), fit.model, preset, output_path).drop(
        "wet_factor"
    )
    affected_cols = [
        "adjusted_qualifying_s",
        "pace_s",
        "pace_s_per_km",
        "position_change",
    ]
    return standings.join(
        features.select(*ENTRANT_KEY, "n_supplied", "wet_factor"), ENTRANT_KEY
    ).select(
        *ENTRANT_KEY,
        "n_supplied",
        "wet_factor",
        *[name for name in affected_cols if name in preset.features],
        LABEL,
        "is_test",
        PREDICTION_COL,
        POSITION_COL,
    )


def predict_with_supplied_factors(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    sheet: str | None = None,
    preset: str = "monaco",
) -> DataFrame:
    """Predict standings from analyst-supplied factors, falling back to computed values.

    If ``sheet`` is omitted, each driver's career factors are used. Writes the preset's tables
    under ``<preset>_supplied``.
    """
    data = RaceData(spark, data_dir)
    output_path = f"{resolve_output_dir(spark, out_dir)}/{preset}_supplied"
    factors = read_factor_sheet(spark, sheet) if sheet else compute_career_factors(data)
    return predict_from_sheet(
        data, materialize(factors), get_preset(preset), output_path
    )
