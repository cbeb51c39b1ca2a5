"""Run a preset's pipeline from the feature table to predicted standings.

The label is the driver's mean lap time at the circuit *last* season, and missing values are imputed
before the train/test split. The holdout error therefore measures how well the features describe a
driver. For forecast error, use :func:`lapwise.models.evaluation.walk_forward_backtest`.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.workspace import materialize
from lapwise.functions.weather import rain_percent, temperature_or_default
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.boosting import LapTimeModel, fit_boosted_trees
from lapwise.models.presets import Preset
from lapwise.operators.preparation import impute_missing_values, assign_holdout_split
from lapwise.operators.standings import assign_finishing_positions, compute_holdout_mae

LABEL = "label_s"

_NON_NULL_FEATURES = ("rain", "rain_pct", "temperature")


def derive_features(features_df: DataFrame, preset: Preset) -> DataFrame:
    """Drop entrants missing a required input, then add the preset's derived features and label."""
    valid_df = (
        features_df.dropna(subset=list(preset.required))
        if preset.required
        else features_df
    )
    if "rain" not in preset.inputs:
        valid_df = valid_df.withColumns(
            {"rain": F.lit(0.0), "temp_c": F.lit(preset.temperature_c)}
        )
    derived_columns = {
        "temperature": temperature_or_default("temp_c", preset.temperature_c),
        "rain_pct": rain_percent(),
        LABEL: F.col(preset.label),
    }
    if preset.wet_rule:
        derived_columns["adjusted_qualifying_s"] = preset.wet_rule()
    return valid_df.withColumns(derived_columns)


def _derive_and_impute_features(features_df: DataFrame, preset: Preset) -> DataFrame:
    derived_df = materialize(derive_features(features_df, preset))
    if not preset.fill:
        return derived_df
    columns_to_impute = [
        name for name in preset.features if name not in _NON_NULL_FEATURES
    ]
    if preset.fills_label:
        columns_to_impute.append(LABEL)
    return impute_missing_values(
        derived_df, preset.fill(derived_df, columns_to_impute), labels=[LABEL]
    )


def examples(features_df: DataFrame, preset: Preset) -> DataFrame:
    """Build the preset's examples from the feature table, with missing features imputed."""
    return materialize(_derive_and_impute_features(features_df, preset))


def split_examples(features_df: DataFrame, preset: Preset) -> DataFrame:
    """Return :func:`examples` with the preset's holdout rows flagged in ``is_test``."""
    return materialize(
        assign_holdout_split(
            _derive_and_impute_features(features_df, preset),
            preset.test_pct,
            preset.boosting.seed,
        )
    )


@dataclass(frozen=True)
class FitResult:
    """A fitted model with its training and holdout examples."""

    examples: DataFrame
    model: LapTimeModel

    def scored(self) -> DataFrame:
        columns = [*ENTRANT_KEY, *self.model.features, LABEL, "is_test"]
        return self.model.predict(self.examples.select(*columns))

    def standings(self) -> DataFrame:
        """Return each example with its prediction, finishing position and race's holdout MAE."""
        predictions = materialize(self.scored())
        return lookup(
            assign_finishing_positions(predictions),
            compute_holdout_mae(predictions),
            RACE_KEY,
        )


def train(split_df: DataFrame, preset: Preset) -> LapTimeModel:
    """Fit the preset's model on the training split."""
    return fit_boosted_trees(
        split_df.where(~F.col("is_test")), preset.features, preset.boosting
    )


def fit_preset(features_df: DataFrame, preset: Preset) -> FitResult:
    """Fit a single model across all races in ``features_df``."""
    split_df = split_examples(features_df, preset)
    return FitResult(split_df, train(split_df, preset))
