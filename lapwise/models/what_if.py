"""What-if scenarios and Shapley feature attribution for fitted models."""

import math
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.prediction import FitResult
from lapwise.models.presets import Preset
from lapwise.operators.standings import PREDICTION_COL, assign_finishing_positions
from lapwise.session import get_shuffle_partitions

# Rain probability for each scenario.
SCENARIOS = {"dry": 0.0, "wet": 1.0}

# Feature columns grouped by attribution factor.
FACTOR_FEATURES = {
    "qualifying": ["adjusted_qualifying_s"],
    "weather": ["rain", "temperature"],
    "team": ["team_score"],
    "pace": ["pace_s"],
    "position_change": ["position_change"],
}


def rain_scenario_standings(fit: FitResult, preset: Preset) -> DataFrame:
    """Predict each race's dry and wet standings, reapplying the preset's wet rule."""
    scenarios = [
        F.struct(F.lit(name).alias("scenario"), F.lit(rain).alias("rain"))
        for name, rain in SCENARIOS.items()
    ]
    scenarios_df = (
        fit.examples.drop("rain")
        .select("*", F.inline(F.array(*scenarios)))
        .withColumn("adjusted_qualifying_s", preset.wet_rule())
        .select(*ENTRANT_KEY, "scenario", *preset.features)
    )
    return assign_finishing_positions(
        materialize(fit.model.predict(scenarios_df)), field=[*RACE_KEY, "scenario"]
    )


def explain_predictions(
    fit: FitResult, factors: Mapping[str, Sequence[str]] = FACTOR_FEATURES
) -> DataFrame:
    """Decompose each prediction into ``baseline_s`` and per-factor contributions in seconds.

    The baseline is the prediction with every feature at its training median. Contributions are
    exact Shapley values: each entrant is scored with every subset of factors at their actual
    values and the rest at the median. The baseline and contributions sum to the prediction.
    """
    features = [name for names in factors.values() for name in names]
    medians = (
        fit.examples.where(~F.col("is_test"))
        .agg(*[F.percentile_approx(name, 0.5).alias(name) for name in features])
        .first()
    )
    n_factors = len(factors)
    full_mask = 2**n_factors - 1
    subset_mask = F.col("subset")
    prediction = F.col(PREDICTION_COL)

    def includes_factor(factor_idx: int) -> Column:
        return F.getbit(subset_mask, F.lit(factor_idx)) == 1

    masked_features = {
        name: F.when(includes_factor(factor_idx), F.col(name)).otherwise(
            F.lit(medians[name])
        )
        for factor_idx, names in enumerate(factors.values())
        for name in names
    }
    # A factor's marginal contribution to a subset of size k has weight 1 / (n * C(n - 1, k)).
    weights = F.lit(
        [1 / (n_factors * math.comb(n_factors - 1, k)) for k in range(n_factors)]
    )
    subset_size = F.bit_count(subset_mask)

    def compute_shapley_value(factor_idx: int) -> Column:
        weight = F.when(includes_factor(factor_idx), F.get(weights, subset_size - 1))
        return F.sum(weight.otherwise(-F.get(weights, subset_size)) * prediction)

    # Repartition before the explode to parallelize scoring and avoid shuffling the exploded rows.
    subsets_df = (
        fit.examples.select(*ENTRANT_KEY, *fit.model.features)
        .repartition(get_shuffle_partitions(fit.examples.sparkSession), *ENTRANT_KEY)
        .withColumn("subset", F.explode(F.sequence(F.lit(0), F.lit(full_mask))))
        .withColumns(masked_features)
    )
    return (
        fit.model.predict(subsets_df)
        .groupBy(*ENTRANT_KEY)
        .agg(
            F.max(F.when(subset_mask == full_mask, prediction)).alias(PREDICTION_COL),
            F.max(F.when(subset_mask == 0, prediction)).alias("baseline_s"),
            *[
                compute_shapley_value(idx).alias(f"{factor}_effect_s")
                for idx, factor in enumerate(factors)
            ],
        )
    )
