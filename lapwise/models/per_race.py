"""Fit a separate gradient-boosted model for each race, using only that race's entrants.

Fitting millions of models as individual Spark jobs is impractical, so all races are trained
together using window aggregates partitioned by race and tree node.

Each feature is first discretized into a few quantile bins per race. A tree cannot distinguish
entrants with identical bins, so they are aggregated into one *cell*. The number of cells per race
is bounded by the number of bin combinations, regardless of race size. If a race has no more
training rows than bins, each distinct value gets its own bin.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from lapwise.distributed.joins import lookup
from lapwise.distributed.ordered import running_sum
from lapwise.distributed.workspace import materialize, release
from lapwise.keys import ENTRANT_KEY, RACE_KEY
from lapwise.models.boosting import Boosting, clip_to_finite
from lapwise.models.prediction import LABEL
from lapwise.operators.standings import PREDICTION_COL
from lapwise.session import get_shuffle_partitions

MAX_BINS = 16
TREES_PER_JOB = 4

_CELL_KEY = [*RACE_KEY, "cell"]
_STATE_COLUMNS = [*_CELL_KEY, "n", "mean", "stride"]


def predict_per_race(
    examples: DataFrame, features: Sequence[str], boosting: Boosting
) -> DataFrame:
    """Score each example with a model fitted to its race's training rows; null if there are none."""
    if boosting.sample_share != 1:
        raise ValueError("Per-race models are too small to sample rows or features")
    binned = materialize(_with_cells(examples, features))
    label = F.when(~F.col("is_test"), F.col(LABEL))
    race_window = Window.partitionBy(*RACE_KEY)
    # Decimal sums are exact, so row order cannot affect tie-breaking between splits.
    cell_aggs = [
        F.sum(label.cast("decimal(28,18)")),
        F.count(label),
        F.min(label),
        F.max(label),
    ]
    stat_names = ["total", "n", "low", "high"]
    race_aggs = [
        agg_fn(name).over(race_window)
        for agg_fn, name in zip((F.sum, F.sum, F.min, F.max), stat_names)
    ]
    cells = materialize(
        binned.groupBy(*_CELL_KEY, "strides")
        .agg(*[agg.alias(name) for agg, name in zip(cell_aggs, stat_names)])
        .withColumn("mean", F.zeroifnull(_clamped_mean(*map(F.col, stat_names))))
        .withColumns(
            {
                "n_train": F.sum("n").over(race_window),
                PREDICTION_COL: _clamped_mean(*race_aggs),
            }
        )
    )
    predictions = cells.select(*_CELL_KEY, "n_train").join(
        _boost(cells, boosting), _CELL_KEY, "left"
    )
    return lookup(binned, predictions, _CELL_KEY).select(
        *ENTRANT_KEY, LABEL, "n_train", "is_test", PREDICTION_COL
    )


def _clamped_mean(total: Column, n: Column, low: Column, high: Column) -> Column:
    """Return the mean clamped to ``[low, high]``, so identical labels incur no rounding error."""
    return F.least(F.greatest(F.try_divide(total.cast("double"), n), low), high)


def _with_cells(examples: DataFrame, features: Sequence[str]) -> DataFrame:
    """Bin the features and add each entrant's ``cell`` id and its race's ``strides``.

    The cell id encodes the bin indices as base-``MAX_BINS`` digits, and a stride is the place value
    of a feature's digit. ``strides`` lists the features that vary within the race, plus the first
    feature so that it is never empty. Thresholds are the midpoints between adjacent bins.
    """
    inputs = F.array(*[clip_to_finite(name) for name in features])
    feature_key = [*RACE_KEY, "feature"]
    values = examples.where(~F.col("is_test")).select(*RACE_KEY, F.posexplode(inputs))
    counts = values.toDF(*feature_key, "value").groupBy(*feature_key, "value").count()
    thresholds = (
        running_sum(counts, feature_key, ["value"], F.col("count"))
        .groupBy(
            *feature_key,
            F.expr(f"(running - count) * {MAX_BINS} div total").alias("bin"),
        )
        .agg(F.min("value").alias("low"), F.max("value").alias("high"))
        .withColumn(
            "below", F.lag("high").over(Window.partitionBy(*feature_key).orderBy("bin"))
        )
        .select(*feature_key, ((F.col("below") + F.col("low")) / 2).alias("at"))
        .dropna()
        .withColumn("stride", F.pow(float(MAX_BINS), "feature").cast("long"))
        .groupBy(*RACE_KEY)
        .agg(F.collect_list(F.struct("feature", "stride", "at")).alias("cuts"))
    )
    exceeded = F.filter(
        "cuts", lambda threshold: inputs[threshold["feature"]] > threshold["at"]
    )
    cell = F.aggregate(
        exceeded["stride"], F.lit(0).cast("long"), lambda acc, stride: acc + stride
    )
    strides = F.array_union(
        F.array(F.lit(1).cast("long")), F.coalesce("cuts.stride", F.array())
    )
    return lookup(examples, thresholds, RACE_KEY).select(
        *ENTRANT_KEY,
        LABEL,
        "is_test",
        F.zeroifnull(cell).alias("cell"),
        strides.alias("strides"),
    )


def _boost(cells: DataFrame, boosting: Boosting) -> DataFrame:
    """Run boosting and return each cell's prediction. The state has one row per cell and feature."""
    cell_features = cells.where(F.col("n_train") > 0).withColumn(
        "stride", F.explode("strides")
    )
    state = materialize(cell_features.select(*_STATE_COLUMNS, PREDICTION_COL))
    projections = _build_tree_projections(boosting)
    n_trees = 0 if state.isEmpty() else boosting.trees
    for first_tree in range(0, n_trees, TREES_PER_JOB):
        # All windows in the job reuse one shuffle, and Spark must not coalesce its partitions.
        df = state.repartition(get_shuffle_partitions(state.sparkSession), *RACE_KEY)
        for columns in projections * min(TREES_PER_JOB, n_trees - first_tree):
            df = df.select(*columns)
        previous_state, state = state, materialize(df)
        release(previous_state)
    return state.where(F.col("stride") == 1).select(*_CELL_KEY, PREDICTION_COL)


def _bin_index(stride_col: str) -> Column:
    return F.expr(f"cell div {stride_col} % {MAX_BINS}")


def _build_tree_projections(boosting: Boosting) -> list[list[Column]]:
    """Build the projections that add one tree to the state, one level at a time.

    Running sums over each feature give the gain (squared-error reduction) of splitting after each
    bin. A split after the last bin has zero gain and leaves the node unsplit.
    """
    state = [F.col(name) for name in _STATE_COLUMNS]
    prediction = F.col(PREDICTION_COL)
    node = F.col("node")
    n = F.col("n")
    residual = n * (F.col("mean") - prediction)
    bin_window = Window.partitionBy(*RACE_KEY, "node", "stride").orderBy(
        _bin_index("stride"), "cell"
    )
    running_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    full_window = bin_window.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )
    split_stats = [
        F.sum(n).over(running_window).cast("double").alias("n_left"),
        F.sum(n).over(full_window).cast("double").alias("n_all"),
        F.sum(residual).over(running_window).alias("sum_left"),
        F.sum(residual).over(full_window).alias("sum_all"),
        F.lead(_bin_index("stride")).over(bin_window).alias("next_bin"),
    ]

    n_left = F.col("n_left")
    n_right = F.col("n_all") - F.col("n_left")
    left_mean = F.try_divide("sum_left", n_left)
    right_mean = F.try_divide(F.col("sum_all") - F.col("sum_left"), n_right)
    error_reduction = (
        (left_mean - right_mean) * (left_mean - right_mean) * n_left * n_right
    )
    gain = F.when(F.isnull("next_bin"), 0.0).when(
        F.col("next_bin") > _bin_index("stride"), error_reduction
    )
    candidate_split = F.struct(
        gain.alias("gain"),
        (-F.col("stride")).alias("earliness"),
        "stride",
        _bin_index("stride").alias("bin"),
        left_mean.alias("left"),
        right_mean.alias("right"),
    )
    best_split = (
        F.max(candidate_split).over(Window.partitionBy(*RACE_KEY, "node")).alias("best")
    )

    goes_right = _bin_index("best.stride") > F.col("best.bin")
    leaf_value = F.when(goes_right, F.col("best.right")).otherwise(F.col("best.left"))
    split_projections = [
        [*state, prediction, node, *split_stats],
        [*state, prediction, node, best_split],
    ]
    child_projection = [
        *state,
        prediction,
        (2 * node + goes_right.cast("int")).alias("node"),
    ]
    return [
        [*state, prediction, F.lit(0).alias("node")],
        *[*split_projections, child_projection] * (boosting.max_depth - 1),
        *split_projections,
        [
            *state,
            (prediction + boosting.learning_rate * leaf_value).alias(PREDICTION_COL),
        ],
    ]
