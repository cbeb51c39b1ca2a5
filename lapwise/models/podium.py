"""Predict podium probabilities with logistic regression trained on earlier seasons."""

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import with_group_aggregates
from lapwise.distributed.ordered import with_row_number
from lapwise.distributed.workspace import materialize, materialize_with_metrics
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.boosting import assemble_features
from lapwise.operators.standings import PODIUM_SIZE, on_podium

RACE_RELATIVE_COLUMNS = [
    "qualifying_s",
    "complete_lap_s",
    "pace_s",
    "wet_factor",
    "position_change",
    "team_score",
]
INPUT_COLUMNS = ["season", "rain", *RACE_RELATIVE_COLUMNS]
MAX_Z_SCORE = 3.0
RIDGE_PENALTY = 1e-3


def podium_probability(features_df: DataFrame, results: DataFrame) -> DataFrame:
    """Score the latest season's entrants with a model trained on the earlier seasons."""
    outcomes = results.select(
        *ENTRANT_KEY, on_podium("finish_position").alias("on_podium")
    )
    feature_columns = _build_feature_columns()
    entrants, metrics = materialize_with_metrics(
        _with_race_statistics(features_df.dropna(subset="season"))
        .withColumns(feature_columns)
        .join(outcomes, ENTRANT_KEY, "left")
        .select(*ENTRANT_KEY, "season", "n_entrants", "on_podium", *feature_columns),
        latest=F.max("season"),
    )
    is_latest_season = F.col("season") == metrics["latest"]
    train_df = (
        entrants.where(~is_latest_season)
        .dropna(subset="on_podium")
        .withColumn("label", F.col("on_podium").cast("double"))
    )
    if train_df.select("label").distinct().count() == 2:
        estimator = LogisticRegression(regParam=RIDGE_PENALTY)
        model = estimator.fit(assemble_features(train_df, list(feature_columns)))
        # Score with a column expression to stay in whole-stage codegen and skip vector assembly.
        weights = zip(feature_columns, model.coefficients.toArray().tolist())
        log_odds = model.intercept + sum(
            F.col(name) * weight for name, weight in weights
        )
        probability = 1 / (1 + F.exp(-log_odds))
    else:
        # Training needs both classes, so fall back to a uniform probability within each race.
        probability = F.least(PODIUM_SIZE / F.col("n_entrants"), F.lit(1.0))
    return entrants.where(is_latest_season).select(
        *ENTRANT_KEY, "on_podium", probability.alias("podium_probability")
    )


def _with_race_statistics(df: DataFrame) -> DataFrame:
    """Add grid position, entrant count, and the per-race mean and stddev of race-relative inputs."""
    qualifying_time = F.col("qualifying_s")
    cleaned_df = materialize(
        df.withColumn("qualifying_s", F.when(qualifying_time > 0, qualifying_time))
    )
    race_stats = {
        f"{name}_field": F.struct(
            F.avg(name).alias("mean"), F.stddev_pop(name).alias("spread")
        )
        for name in RACE_RELATIVE_COLUMNS
    }
    stats_df = with_group_aggregates(cleaned_df, RACE_KEY, **race_stats)
    return with_row_number(
        stats_df,
        RACE_KEY,
        [qualifying_time.asc_nulls_last(), "driver"],
        "grid_place",
        "n_entrants",
    )


def _build_feature_columns() -> dict[str, Column]:
    """Build the feature expressions, with mean imputation and missing-value indicators."""
    has_qualifying_time = F.col("qualifying_s").isNotNull()
    grid_position = F.when(has_qualifying_time, F.col("grid_place")).otherwise(
        (F.col("n_entrants") + 1) / 2
    )
    features = {
        "log_place": F.log(grid_position),
        "place_share": grid_position / F.col("n_entrants"),
        "log_field": F.log("n_entrants"),
        "even_chance": 1 / F.col("n_entrants"),
    }
    for name in RACE_RELATIVE_COLUMNS:
        stats = F.col(f"{name}_field")
        raw_z_score = F.nanvl(
            F.try_divide(F.col(name) - stats["mean"], stats["spread"]), F.lit(0.0)
        )
        z_score = F.coalesce(raw_z_score, F.lit(0.0))
        features[f"{name}_score"] = F.signum(z_score) * F.least(
            F.abs(z_score), F.lit(MAX_Z_SCORE)
        )
        features[f"{name}_missing"] = F.col(name).isNull().cast("double")
    features["wet_exposure"] = F.col("rain") * features["wet_factor_score"]
    return features
