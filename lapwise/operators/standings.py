"""Build standings, podiums and error metrics from lap-time forecasts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.joins import with_group_aggregates
from lapwise.distributed.ordered import with_row_number
from lapwise.distributed.workspace import materialize
from lapwise.functions.durations import rounded_mean_ms
from lapwise.functions.text import PODIUM_PLACES, format_result
from lapwise.keys import ENTRANT_KEY, RACE_KEY

PREDICTION_COL = "predicted_lap_time_s"
POSITION_COL = "predicted_position"
PODIUM_SIZE = len(PODIUM_PLACES)


def on_podium(position_col: str) -> Column:
    """Return true for positions 1 to 3, and false for any other position or null."""
    return F.col(position_col).between(1, PODIUM_SIZE).eqNullSafe(True)


def absolute_error(label_col: str = "label_s") -> Column:
    return F.abs(F.col(PREDICTION_COL) - F.col(label_col))


def assign_finishing_positions(
    rows: DataFrame, time_col: str = PREDICTION_COL, field: Sequence[str] = RACE_KEY
) -> DataFrame:
    """Rank drivers in each ``field`` group by ``time_col``, nulls last, breaking ties by driver."""
    return with_row_number(
        rows, field, [F.asc_nulls_last(time_col), "driver"], POSITION_COL
    )


def podium_text() -> Column:
    return format_result(F.col(POSITION_COL), F.col("driver"), F.col(PREDICTION_COL))


def build_podium(standings: DataFrame) -> DataFrame:
    """Return the top three positions of each race with formatted result text."""
    return standings.where(on_podium(POSITION_COL)).select(
        *RACE_KEY,
        POSITION_COL,
        "driver",
        PREDICTION_COL,
        podium_text().alias("podium_text"),
    )


def compute_holdout_mae(scored: DataFrame) -> DataFrame:
    """Compute each race's mean absolute error on its labelled test rows; null if it has none."""
    error = F.when(F.col("is_test"), absolute_error())
    return scored.groupBy(*RACE_KEY).agg(F.avg(error).alias("holdout_mae_s"))


def build_feature_effect_data(scored: DataFrame, features: Sequence[str]) -> DataFrame:
    """Build scatter plot data of predictions against each feature, including qualifying time."""
    plot_columns = ["adjusted_qualifying_s", PREDICTION_COL, "gap_to_winner_s"]
    return (
        with_group_aggregates(scored, RACE_KEY, winner_s=F.min(PREDICTION_COL))
        .withColumn("gap_to_winner_s", F.col(PREDICTION_COL) - F.col("winner_s"))
        .unpivot(
            [*ENTRANT_KEY, *plot_columns], list(features), "feature", "feature_value"
        )
        .select(*ENTRANT_KEY, "feature", "feature_value", *plot_columns)
    )


def compute_baseline_standings(history: DataFrame) -> DataFrame:
    """Rank drivers by last season's mean lap time, as a baseline for model evaluation.

    ``history`` contains the mean, plus its total and count to allow exact rounding.
    """
    with_best_time = with_group_aggregates(
        materialize(history), RACE_KEY, best_s=F.min("mean_lap_s")
    )
    rounded_mean_s = rounded_mean_ms(F.col("total_lap_ms"), F.col("n_timed")) / 1000
    result_text = format_result(F.col(POSITION_COL), F.col("driver"), rounded_mean_s)
    return assign_finishing_positions(with_best_time, "mean_lap_s").select(
        *ENTRANT_KEY,
        "mean_lap_s",
        POSITION_COL,
        (F.col("mean_lap_s") - F.col("best_s")).alias("gap_s"),
        result_text.isNotNull().alias("on_podium"),
        result_text.alias("result_text"),
    )


def backtest(
    forecasts: DataFrame, time_col: str, means: DataFrame, results: DataFrame
) -> DataFrame:
    """Evaluate the ``time_col`` forecast against each race's actual mean laps, winner and podium."""
    actual = means.select(*ENTRANT_KEY, F.col("mean_lap_s").alias("actual_s"))
    labelled = materialize(
        forecasts.select(*ENTRANT_KEY, time_col).dropna().join(actual, ENTRANT_KEY)
    )
    error = F.col(time_col) - F.col("actual_s")
    error_metrics = labelled.groupBy(*RACE_KEY).agg(
        F.count("*").alias("n_drivers"),
        F.avg(F.abs(error)).alias("mae_s"),
        F.avg(error).alias("bias_s"),
    )
    # Spark applies a small rank limit before the shuffle, so a task sends three rows per race.
    position = F.row_number().over(
        Window.partitionBy(*RACE_KEY).orderBy(time_col, "driver")
    )
    hit_metrics = (
        labelled.withColumn(POSITION_COL, position)
        .where(F.col(POSITION_COL) <= PODIUM_SIZE)
        .join(results, ENTRANT_KEY, "left")
        .groupBy(*RACE_KEY)
        .agg(
            F.count_if(on_podium("finish_position")).alias("podium_hits"),
            F.bool_or(
                (F.col(POSITION_COL) == 1) & F.col("finish_position").eqNullSafe(1)
            ).alias("winner_hit"),
        )
    )
    return error_metrics.join(hit_metrics, RACE_KEY)
