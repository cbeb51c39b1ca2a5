"""Jobs that train and save a model on past seasons, then load it to score the latest season."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from lapwise.distributed.workspace import resolve_output_dir
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.boosting import LapTimeModel, fit_boosted_trees
from lapwise.models.prediction import LABEL, examples
from lapwise.models.presets import SPAIN
from lapwise.operators.events import resolve_race_filter
from lapwise.operators.features import build_features_for_races, race_features
from lapwise.operators.standings import PREDICTION_COL, assign_finishing_positions
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import store_races

_COLUMNS = ["season", *SPAIN.columns]


def _split_by_latest_season(data: RaceData) -> tuple[DataFrame, DataFrame]:
    examples_df = examples(race_features(data, _COLUMNS), SPAIN)
    latest_season = examples_df.agg(F.max("season")).first()[0]
    return examples_df.where(F.col("season") < latest_season), examples_df.where(
        F.col("season") == latest_season
    )


def _train(train_df: DataFrame, out_dir: str) -> LapTimeModel:
    model = fit_boosted_trees(train_df, SPAIN.features, SPAIN.boosting)
    model.save(train_df.sparkSession, f"{out_dir}/season_model")
    return model


def _score(scoring_df: DataFrame, out_dir: str) -> DataFrame:
    """Score with the saved model, overwriting whole races as positions depend on all entrants."""
    model = LapTimeModel.load(scoring_df.sparkSession, f"{out_dir}/season_model")
    n_train = F.lit(model.n_train).cast("long").alias("n_train")
    standings = assign_finishing_positions(
        model.predict(scoring_df).select(*ENTRANT_KEY, LABEL, n_train, PREDICTION_COL)
    )
    return store_races(
        standings,
        f"{out_dir}/season_predictions",
        scoring_df.select(*RACE_KEY).distinct(),
    )


def train_season_model(spark: SparkSession, data_dir: str, out_dir: str) -> DataFrame:
    """Train the Spain preset's model on all seasons before the latest, and save it.

    Writes ``season_model`` and returns its feature importances.
    """
    train_df, _ = _split_by_latest_season(RaceData(spark, data_dir))
    return _train(train_df, out_dir).importances(spark)


def score_season(
    spark: SparkSession, data_dir: str, out_dir: str, race_id: str | int | None = None
) -> DataFrame:
    """Score the latest season, or a single race, with the saved ``season_model``.

    Writes ``season_predictions``.
    """
    data = RaceData(spark, data_dir)
    if (races := resolve_race_filter(data, race_id)) is None:
        _, scoring_df = _split_by_latest_season(data)
    else:
        scoring_df = examples(build_features_for_races(data, races, _COLUMNS), SPAIN)
    return _score(scoring_df, out_dir)


def score_with_saved_model(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Train and save the season model, then reload it to score the latest season."""
    out_dir = resolve_output_dir(spark, out_dir)
    train_df, scoring_df = _split_by_latest_season(RaceData(spark, data_dir))
    _train(train_df, out_dir)
    return _score(scoring_df, out_dir)
