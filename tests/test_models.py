"""Tests for the models on synthetic data with a known feature-label relationship."""

import subprocess
import sys
import threading
import time
from dataclasses import replace
from pathlib import Path

import numpy as np
import pytest
from py4j.protocol import Py4JJavaError
from pyspark.sql import functions as F

from lapwise.distributed.workspace import materialize
from lapwise.models import boosting, what_if
from lapwise.models.boosting import Boosting, LapTimeModel, fit_boosted_trees
from lapwise.models.per_race import MAX_BINS, predict_per_race
from lapwise.models.prediction import FitResult
from lapwise.operators.standings import PREDICTION_COL, absolute_error
from lapwise.sources.schemas import SchemaError
from tests.support import collect_sorted_rows

FEATURES = ["strong", "weak", "constant"]
SMALL_BOOSTING_CONFIG = Boosting(trees=8, learning_rate=0.7, max_depth=3, seed=1)


@pytest.fixture(scope="module")
def examples(spark):
    """Build labeled rows: one holdout row for race 0, 300 rows for race 1, ~12 per other race."""
    row_id = F.col("id")
    race_id = F.when(row_id == 0, 0).when(row_id <= 300, 1).otherwise(2 + row_id % 25)
    df = spark.range(600).select(
        race_id.alias("race_id"),
        row_id.cast("string").alias("driver"),
        (row_id * 37 % 101 / 100).alias("strong"),
        (row_id * 53 % 89 / 88).alias("weak"),
        F.lit(20.0).alias("constant"),
        (row_id % 4 == 0).alias("is_test"),
    )
    return materialize(
        df.withColumn("label_s", 80 + 10 * F.col("strong") + 2 * F.col("weak"))
    )


@pytest.fixture(scope="module")
def model(examples):
    return fit_boosted_trees(
        examples.where("NOT is_test"), FEATURES, SMALL_BOOSTING_CONFIG
    )


def test_holdout_mae_is_well_below_mean_baseline(examples, model):
    holdout_df = model.predict(examples.where("is_test"))
    mae_exprs = [
        F.avg(absolute_error()),
        F.avg(F.abs(F.col("label_s") - model.mean_label)),
    ]
    model_mae, baseline_mae = holdout_df.agg(*mae_exprs).first()
    assert model_mae < baseline_mae / 5


def test_each_tree_reduces_residual_by_learning_rate(spark):
    train_df = spark.createDataFrame(
        [
            (1, f"{a}{b}", a, b, 100.0 * a + 2.0 * b)
            for a in (0.0, 1.0)
            for b in (0.0, 1.0)
        ],
        "race_id long, driver string, a double, b double, label_s double",
    )
    stump_model = fit_boosted_trees(
        train_df, ["a", "b"], Boosting(2, learning_rate=0.7, max_depth=1)
    )
    residuals_df = stump_model.predict(train_df).select(absolute_error())
    assert [error for (error,) in collect_sorted_rows(residuals_df)] == pytest.approx(
        [0.3] * 4
    )


def test_feature_importance_ranking_matches_true_weights(spark, model):
    ranked = collect_sorted_rows(
        model.importances(spark), "importance_rank", "feature", "importance"
    )
    assert [feature for _, feature, _ in ranked] == FEATURES
    assert sum(importance for *_, importance in ranked) == pytest.approx(1)
    assert ranked[-1][-1] == 0


def test_subsampled_fit_is_independent_of_partitioning_and_row_order(examples):
    subsample_config = replace(SMALL_BOOSTING_CONFIG, trees=3, sample_share=0.8)
    original_predictions, repartitioned_predictions = (
        collect_sorted_rows(
            fit_boosted_trees(df, FEATURES, subsample_config).predict(examples)
        )
        for df in (examples, examples.repartition(5).sortWithinPartitions("weak"))
    )
    assert original_predictions == repartitioned_predictions


@pytest.mark.parametrize(
    ("n_rows", "tasks"),
    [(1, 1), (10_000, 2), (150_000, 8), (1_000_000, 8), (6_000_000, 24)],
)
def test_training_partition_count_scales_with_row_count(examples, n_rows, tasks):
    train_df = boosting._build_training_set(examples, FEATURES, "label_s", n_rows)
    assert train_df.rdd.getNumPartitions() == tasks
    assert train_df.count() == examples.count()


@pytest.mark.parametrize(("n_rows", "at_once"), [(0, 6), (10_000, 6), (10**9, 2)])
def test_fit_concurrency_is_limited_for_large_inputs(spark, n_rows, at_once):
    barrier = threading.Barrier(at_once, timeout=60)
    thread_ids = set()

    def fake_fit(item):
        thread_ids.add(threading.get_ident())
        time.sleep(0.5)
        barrier.wait()
        return item

    assert boosting.fit_concurrently(spark, fake_fit, range(6), n_rows) == list(
        range(6)
    )
    assert len(thread_ids) == at_once


SAMPLED_FIT = """
import sys
from lapwise.models.boosting import Boosting, fit_boosted_trees
from lapwise.session import build_session

rows = build_session(sys.argv[1]).range(10_000).selectExpr(
    "id % 7 AS race_id", "string(id) AS driver", "sin(id) AS a", "cos(3 * id) AS b", "a + b AS y"
)
model = fit_boosted_trees(rows, ["a", "b"], Boosting(3, 0.5, 3, sample_share=0.8), "y")
print(sorted(round(row[-1], 8) for row in model.predict(rows).collect()))
"""


def test_subsampled_fit_is_independent_of_core_count():
    repo_root = Path(__file__).parents[1]
    commands = [
        [sys.executable, "-c", SAMPLED_FIT, f"local[{cores}]"] for cores in (2, 4)
    ]
    processes = [
        subprocess.Popen(command, cwd=repo_root, stdout=subprocess.PIPE)
        for command in commands
    ]
    two_core_output, four_core_output = (
        process.communicate()[0].splitlines()[-1] for process in processes
    )
    assert [process.returncode for process in processes] == [0, 0]
    assert two_core_output == four_core_output


def test_saved_model_round_trips_and_rejects_missing_feature_columns(
    spark, examples, model, out_dir
):
    model.save(spark, out_dir)
    loaded_model = LapTimeModel.load(spark, out_dir)
    assert replace(loaded_model, ensemble=None) == replace(model, ensemble=None)
    assert collect_sorted_rows(loaded_model.predict(examples)) == collect_sorted_rows(
        model.predict(examples)
    )
    with pytest.raises(SchemaError, match="weak"):
        loaded_model.predict(examples.drop("weak"))


def test_predict_raises_on_null_feature(examples, model):
    null_feature_df = examples.withColumn(
        "weak", F.when(F.col("driver") != "5", F.col("weak"))
    )
    with pytest.raises(Py4JJavaError, match="Encountered null"):
        model.predict(null_feature_df).collect()


def test_model_fitted_on_empty_input_predicts_null(spark, examples, out_dir):
    fit_boosted_trees(examples.limit(0), FEATURES, SMALL_BOOSTING_CONFIG).save(
        spark, out_dir
    )
    predictions_df = LapTimeModel.load(spark, out_dir).predict(examples)
    assert collect_sorted_rows(predictions_df.select(PREDICTION_COL).distinct()) == [
        (None,)
    ]


def test_model_fitted_on_single_row_with_infinite_feature_predicts_its_label(examples):
    single_row_df = examples.where("driver = '0'").withColumn(
        "weak", F.lit(float("inf"))
    )
    fitted_model = fit_boosted_trees(
        single_row_df, FEATURES, replace(SMALL_BOOSTING_CONFIG, sample_share=0.5)
    )
    assert collect_sorted_rows(
        fitted_model.predict(examples).select(PREDICTION_COL).distinct()
    ) == [(80.0,)]


def test_feature_effects_are_additive_and_zero_for_unused_features(examples, model):
    factors = {name: [name] for name in FEATURES}
    explained_df = what_if.explain_predictions(FitResult(examples, model), factors)
    effects_pdf = explained_df.join(examples, ["race_id", "driver"]).toPandas()
    total = (
        effects_pdf.baseline_s + effects_pdf.strong_effect_s + effects_pdf.weak_effect_s
    )
    np.testing.assert_allclose(total, effects_pdf[PREDICTION_COL])
    np.testing.assert_allclose(effects_pdf.constant_effect_s, 0, atol=1e-9)
    np.testing.assert_allclose(
        effects_pdf.strong_effect_s, 10 * (effects_pdf.strong - 0.5), atol=1.5
    )


def _predict_per_race(df):
    return predict_per_race(df, FEATURES, SMALL_BOOSTING_CONFIG)


def test_per_race_models_fit_races_of_any_size(examples):
    scored_pdf = _predict_per_race(examples).toPandas()
    assert len(scored_pdf) == 600
    assert (scored_pdf[PREDICTION_COL].isna() == (scored_pdf.n_train == 0)).all()
    for _, race_pdf in scored_pdf[~scored_pdf.is_test].groupby("race_id"):
        assert (race_pdf.n_train == len(race_pdf)).all()
        assert (
            (race_pdf[PREDICTION_COL] - race_pdf.label_s) ** 2
        ).mean() < race_pdf.label_s.var() / 20


def test_per_race_model_is_independent_of_other_races(examples):
    single_race_df = _predict_per_race(examples.where("race_id = 7"))
    assert collect_sorted_rows(
        _predict_per_race(examples).where("race_id = 7")
    ) == collect_sorted_rows(single_race_df)


def _fit_reference_tree(x, residual, depth):
    """Fit a greedy regression tree by exhaustive split search and return its fitted values."""
    split_masks = [
        x[:, f] <= threshold
        for f in range(x.shape[1])
        for threshold in np.unique(x[:, f])[:-1]
    ]
    if not depth or not split_masks:
        return np.full(len(x), residual.mean())
    left_mask = min(
        split_masks,
        key=lambda split: sum(residual[m].var() * m.sum() for m in (split, ~split)),
    )
    fitted = np.empty(len(x))
    for mask in (left_mask, ~left_mask):
        fitted[mask] = _fit_reference_tree(x[mask], residual[mask], depth - 1)
    return fitted


def test_per_race_models_match_exhaustive_search_on_binned_features(spark):
    row_id = F.col("id")
    race_id = (
        F.when(row_id < 1, 0).when(row_id < 13, 1).when(row_id < 99, 2).otherwise(3)
    )
    random_cols = [
        (F.xxhash64(row_id, F.lit(name)) / 2.0**63).alias(name)
        for name in ("a", "b", "c")
    ]
    df = spark.range(60_000).select(
        race_id.alias("race_id"), row_id.alias("driver"), *random_cols
    )
    df = df.selectExpr("*", "false AS is_test", "90 + 3 * a * b + a + c AS label_s")
    scored = predict_per_race(df, ["a", "b"], replace(SMALL_BOOSTING_CONFIG, trees=3))
    scored = (
        df.join(scored.select("driver", PREDICTION_COL), "driver").toArrow().to_pandas()
    )
    for _, race_pdf in scored.groupby("race_id"):
        bins = (
            (race_pdf[["a", "b"]].rank(method="min") - 1) * MAX_BINS // len(race_pdf)
        ).to_numpy()
        labels = race_pdf.label_s.to_numpy()
        expected = np.full(len(race_pdf), labels.mean())
        for _ in range(3):
            expected += 0.7 * _fit_reference_tree(bins, labels - expected, 3)
        np.testing.assert_allclose(race_pdf[PREDICTION_COL], expected)


def test_per_race_model_with_single_training_row_predicts_its_label(examples):
    race_df = examples.where("race_id = 1").withColumn(
        "is_test", F.col("driver") != "7"
    )
    ((label,),) = collect_sorted_rows(race_df.where("NOT is_test"), "label_s")
    assert collect_sorted_rows(
        _predict_per_race(race_df).select(PREDICTION_COL).distinct()
    ) == [(label,)]
