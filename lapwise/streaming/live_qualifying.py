"""Streaming jobs that maintain live tables from incoming qualifying entries."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from lapwise.distributed.joins import with_group_aggregates, filter_to_key_range
from lapwise.distributed.workspace import materialize, resolve_output_dir
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.boosting import LapTimeModel
from lapwise.models.prediction import derive_features, fit_preset
from lapwise.models.presets import SAUDI_ARABIA
from lapwise.operators.entries import get_latest_qualifying_entries
from lapwise.operators.features import get_drivers_with_history, with_features
from lapwise.operators.standings import PREDICTION_COL
from lapwise.sources.inputs import RaceData
from lapwise.sources.tables import StoredTable
from lapwise.sources.versions import VersionStore
from lapwise.streaming.runner import (
    await_output_table,
    rerank_incrementally,
    start_aggregation,
)


def start_qualifying_order(
    entries: DataFrame, path: str, every: str | None = None
) -> StreamingQuery:
    """Maintain each race's provisional order and gap to pole, ranking untimed entrants last.

    Each entrant's entry with the highest ``entry_id`` is used, regardless of arrival order.
    """
    table = StoredTable(entries.sparkSession, path, ENTRANT_KEY)
    valid_time = F.when(F.col("qualifying_s") > 0, F.col("qualifying_s"))
    sort_key = F.struct(
        valid_time.isNull().alias("untimed"), valid_time.alias("time"), "driver"
    )

    def upsert_rankings(updates: DataFrame) -> None:
        reranked = rerank_incrementally(
            updates,
            table,
            RACE_KEY,
            sort_key,
            "provisional_position",
            follow_leader=True,
        )
        pole_s = F.min(F.least(valid_time, "ahead_best.time"))
        table.upsert(
            with_group_aggregates(materialize(reranked), RACE_KEY, pole_s=pole_s)
            .withColumn("gap_to_pole_s", valid_time - F.col("pole_s"))
            .drop("ahead_best", "pole_s")
        )

    latest_entries = get_latest_qualifying_entries(entries).select(
        *ENTRANT_KEY, "qualifying_s"
    )
    return start_aggregation(latest_entries, upsert_rankings, path, every)


def stream_qualifying_order(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Keep ``live_qualifying_order`` current as times are typed in and corrected."""
    path = f"{resolve_output_dir(spark, out_dir)}/live_qualifying_order"
    query = start_qualifying_order(
        RaceData(spark, data_dir).stream("qualifying"), path, every
    )
    return await_output_table(spark, query, path)


def start_scoring(
    entries: DataFrame,
    features: DataFrame,
    model: LapTimeModel,
    path: str,
    every: str | None = None,
) -> StreamingQuery:
    """Maintain a prediction per entrant with complete data, deleting it if their time is cleared.

    ``features`` contains each potential entrant's model inputs except the qualifying time. The
    Saudi Arabia preset does not impute missing values, so entrants can be scored independently.
    """
    table = StoredTable(entries.sparkSession, path, ENTRANT_KEY)

    def upsert_predictions(updates: DataFrame) -> None:
        inputs = updates.join(
            filter_to_key_range(features, updates, "race_id"), ENTRANT_KEY
        )
        predictions = model.predict(derive_features(inputs, SAUDI_ARABIA))
        output_cols = [
            *ENTRANT_KEY,
            "entry_id",
            "adjusted_qualifying_s",
            PREDICTION_COL,
        ]
        table.upsert(predictions.select(*output_cols), withdraw=updates)

    return start_aggregation(
        get_latest_qualifying_entries(entries), upsert_predictions, path, every
    )


def stream_score_entrants(
    spark: SparkSession,
    data_dir: str,
    out_dir: str | None = None,
    every: str | None = None,
) -> DataFrame:
    """Upsert each entrant's predicted lap time into ``live_predictions`` as their entry arrives.

    Scores with ``live_model``, which is first trained on the input tables if it does not exist.
    The other features are computed once at startup for every driver who could be scored.
    """
    data = RaceData(spark, data_dir)
    out_dir = resolve_output_dir(spark, out_dir)
    model_path = f"{out_dir}/live_model"
    path = f"{out_dir}/live_predictions"
    features = with_features(get_drivers_with_history(data), data, SAUDI_ARABIA.columns)
    features = materialize(features.sortWithinPartitions(*RACE_KEY))
    if not VersionStore(spark, model_path).number():
        fit = fit_preset(
            get_latest_qualifying_entries(data.qualifying).join(features, ENTRANT_KEY),
            SAUDI_ARABIA,
        )
        fit.model.save(spark, model_path)
    model = LapTimeModel.load(spark, model_path)
    query = start_scoring(data.stream("qualifying"), features, model, path, every)
    return await_output_table(spark, query, path)
