"""End-to-end tests for the prediction jobs, from input tables to written results.

These tests check rows, features, splits and outputs, so they limit MLlib to a few trees.
``test_models.py`` covers model training, and the last test here trains a full-size model.
"""

import math
import re
from pathlib import Path

import numpy as np
import pytest
from pyspark.sql import functions as F

from lapwise.models import boosting
from lapwise.models.presets import PRESETS
from lapwise.operators.standings import POSITION_COL, PREDICTION_COL
from lapwise.plans import (
    answers,
    answers_sql,
    loading_sql,
    predictions,
    predictions_sql,
    rebuild,
    saved_model,
)
from lapwise.sources.inputs import DuplicateKeyError
from lapwise.sources.schemas import SCHEMAS, SchemaError
from lapwise.streaming import live_qualifying, live_qualifying_sql
from tests import awkward, league
from tests.support import (
    Interrupted,
    assert_tables_equal,
    append_input_rows,
    interrupt_before_publish,
    make_qualifying_entry,
    make_request,
    collect_sorted_rows,
    sql,
    read_stored_table,
)

EXAMPLES = {
    "bahrain": predictions_sql.BAHRAIN_EXAMPLES,
    "japan": predictions_sql.JAPAN_EXAMPLES,
    "saudi_arabia": predictions_sql.SAUDI_ARABIA_EXAMPLES,
    "miami": predictions_sql.MIAMI_EXAMPLES,
    "italy": predictions_sql.MIAMI_EXAMPLES,
    "monaco": predictions_sql.MONACO_EXAMPLES,
    "spain": predictions_sql.SPAIN_EXAMPLES,
    "belgium": predictions_sql.BELGIUM_EXAMPLES,
}

# (holdout percentage, number of trees, learning rate, max depth, subsampling rate, seed)
HYPERPARAMETERS = {
    "bahrain": (20, 200, 0.1, 3, 1.0, 38),
    "japan": (20, 200, 0.1, 3, 1.0, 38),
    "saudi_arabia": (20, 200, 0.1, 3, 1.0, 38),
    "miami": (20, 200, 0.1, 3, 1.0, 38),
    "italy": (20, 200, 0.1, 3, 1.0, 38),
    "monaco": (30, 100, 0.7, 3, 1.0, 37),
    "spain": (30, 100, 0.1, 6, 0.8, 37),
    "belgium": (30, 100, 0.1, 6, 0.8, 37),
}


@pytest.fixture
def few_trees(monkeypatch):
    """Limit every fit to three trees and record the parameters passed to ``GBTRegressor``."""
    regressor_cls = boosting.GBTRegressor
    captured_params = []

    def make_small_regressor(**kwargs):
        captured_params.append(kwargs)
        return regressor_cls(**kwargs).setMaxIter(3)

    monkeypatch.setattr(boosting, "GBTRegressor", make_small_regressor)
    return captured_params


def _assert_ranked_by_prediction(standings_pdf, group_cols=("race_id",)):
    sorted_pdf = standings_pdf.sort_values([*group_cols, PREDICTION_COL, "driver"])
    assert (
        sorted_pdf.groupby(list(group_cols)).cumcount() + 1 == sorted_pdf[POSITION_COL]
    ).all()


def _mean_absolute_error(pdf, label_col="label_s"):
    return (pdf[PREDICTION_COL] - pdf[label_col]).abs().mean()


@pytest.mark.parametrize("preset", EXAMPLES)
def test_preset_job(spark, awkward_dir, out_dir, few_trees, preset):
    result_df = getattr(predictions, f"predict_{preset}")(spark, awkward_dir, out_dir)
    expected = sql(awkward_dir, EXAMPLES[preset])
    assert expected.num_rows
    assert_tables_equal(result_df.select(*expected.column_names), expected)

    test_pct, n_trees, learning_rate, max_depth, subsampling_rate, seed = (
        HYPERPARAMETERS[preset]
    )
    (params,) = few_trees
    assert (params["maxIter"], 2 * params["stepSize"], params["maxDepth"]) == (
        n_trees,
        learning_rate,
        max_depth,
    )
    assert (
        params["subsamplingRate"]
        == float(params["featureSubsetStrategy"])
        == subsampling_rate
    )
    assert params["seed"] == seed

    standings_pdf = result_df.toPandas()
    preset_config = PRESETS[preset]
    assert np.isfinite(standings_pdf[PREDICTION_COL]).all()
    _assert_ranked_by_prediction(standings_pdf)
    for _, race_pdf in standings_pdf.groupby("race_id"):
        assert race_pdf.is_test.sum() == math.ceil(len(race_pdf) * test_pct / 100)
        np.testing.assert_allclose(
            race_pdf.holdout_mae_s, _mean_absolute_error(race_pdf[race_pdf.is_test])
        )

    preset_dir = f"{out_dir}/{preset}"
    errors_df = result_df.select("race_id", "holdout_mae_s").distinct()
    assert_tables_equal(
        read_stored_table(spark, f"{preset_dir}/holdout_error"), errors_df
    )
    assert read_stored_table(spark, f"{preset_dir}/feature_importances").count() == len(
        preset_config.features
    )
    if preset_config.effects:
        assert read_stored_table(spark, f"{preset_dir}/feature_effects").count() == len(
            standings_pdf
        )
    if preset_config.announces_podium:
        podiums = collect_sorted_rows(read_stored_table(spark, f"{preset_dir}/podiums"))
        assert len(podiums) == (standings_pdf[POSITION_COL] <= 3).sum()
        for _, position, driver, seconds, text in podiums:
            pattern = rf"{position}(?:st|nd|rd) Place: {re.escape(driver)} - (-?\d+\.\d\d\d) s"
            assert float(re.fullmatch(pattern, text)[1]) == pytest.approx(
                seconds, abs=0.00051
            )
    if preset == "italy":
        podium_df = result_df.select(
            "race_id", POSITION_COL, "driver", PREDICTION_COL, "podium_text"
        )
        assert collect_sorted_rows(podium_df.dropna()) == podiums


def test_single_race_run_preserves_pooled_feature_importances(
    spark, league_dir, out_dir, few_trees
):
    predictions.predict_bahrain(spark, league_dir, out_dir)
    pooled_importances = collect_sorted_rows(
        read_stored_table(spark, f"{out_dir}/bahrain/feature_importances")
    )
    predictions.predict_bahrain(spark, league_dir, out_dir, race_id="0/2023/2")
    importances = collect_sorted_rows(
        read_stored_table(spark, f"{out_dir}/bahrain/feature_importances")
    )
    assert importances[:6] == pooled_importances
    assert [row[0] for row in importances] == ["all races"] * 6 + ["race 4"] * 6
    model_by_race = dict(
        collect_sorted_rows(read_stored_table(spark, f"{out_dir}/bahrain/race_models"))
    )
    assert (model_by_race.pop(4), set(model_by_race.values())) == (
        "race 4",
        {"all races"},
    )


def test_race_requests_return_pace_leader_and_predicted_podium(
    spark, sample_dir, out_dir, few_trees
):
    result_df = answers.answer_race_requests(spark, sample_dir, out_dir)
    expected = sql(sample_dir, answers_sql.PACE_LEADER_ANSWERS)
    assert_tables_equal(result_df.select(*expected.column_names), expected)
    standings_df = predictions.predict_monaco(spark, sample_dir)
    requested_df = standings_df.join(result_df, "race_id", "left_semi")
    assert_tables_equal(
        read_stored_table(spark, f"{out_dir}/requests/standings"), requested_df
    )
    rows_by_race_position = {
        (row.race_id, row[POSITION_COL]): row.asDict() for row in standings_df.collect()
    }
    for row in result_df.collect():
        podium = [
            rows_by_race_position.get((row.race_id, position), {})
            for position in (1, 2, 3)
        ]
        assert [row.p1_driver, row.p2_driver, row.p3_driver] == [
            p.get("driver") for p in podium
        ]
        assert row.winner_lap_s == pytest.approx(podium[0].get(PREDICTION_COL))


def test_single_race_request_matches_batch_request(spark, tables, few_trees):
    data_dir = tables(
        **league.tables(n_series=2), event_requests=[make_request(0, "2")]
    )
    answer_df = answers.answer_race_request(spark, data_dir, "1/2024/ 02")
    expected = sql(data_dir, answers_sql.PACE_LEADER_ANSWERS)
    assert_tables_equal(answer_df.dropna().select(*expected.column_names), expected)


def test_falls_back_to_career_factors_without_factor_sheet(
    spark, awkward_dir, few_trees
):
    result_df = predictions.predict_with_supplied_factors(spark, awkward_dir)
    expected = sql(awkward_dir, predictions_sql.CAREER_FACTOR_EXAMPLES)
    assert_tables_equal(
        result_df.drop("is_test", PREDICTION_COL, POSITION_COL), expected
    )
    _assert_ranked_by_prediction(result_df.toPandas())


def test_factor_sheet_overrides_features_and_missing_values_are_computed(
    spark, league_dir, tmp_path, few_trees
):
    def predict_with_sheet(*lines, preset="monaco"):
        sheet_path = tmp_path / f"{len(lines)}.csv"
        sheet_path.write_text(
            "\n".join(["race_id,driver,wet_factor,pace_s,position_change", *lines])
        )
        job = predictions.predict_with_supplied_factors
        return job(spark, league_dir, sheet=str(sheet_path), preset=preset)

    baseline_df = predictions.predict_monaco(spark, league_dir)
    no_overrides_df = predict_with_sheet("1,nobody,1,1,1").drop(
        "n_supplied", "wet_factor"
    )
    assert_tables_equal(no_overrides_df, baseline_df.select(*no_overrides_df.columns))

    track_length_query = (
        "SELECT race_id, driver, track_km FROM qualifying NATURAL JOIN calendar"
    )
    race_id, driver, track_km = collect_sorted_rows(
        sql(league_dir, f"{track_length_query} WHERE track_km > 0")
    )[0]
    with_overrides_df = predict_with_sheet(
        f"{race_id},{driver},0,-3,NaN", "1,nobody,,,", preset="miami"
    )
    supplied = collect_sorted_rows(
        with_overrides_df.where("n_supplied > 0"),
        "n_supplied",
        "wet_factor",
        "pace_s_per_km",
    )
    assert supplied == [(2, 0.0, -3 / track_km)]
    with pytest.raises(DuplicateKeyError):
        predict_with_sheet("1,A,1,,", "1,A,,2,", "1,B,,,")


def test_weekend_run_preserves_races_from_previous_runs(
    spark, league_dir, out_dir, few_trees
):
    series_query = (
        f"SELECT DISTINCT series_id FROM ({EXAMPLES['belgium']}) NATURAL JOIN calendar"
    )
    first_df, second_df = (
        predictions.predict_belgium(spark, league_dir, out_dir, series_id)
        for (series_id,) in collect_sorted_rows(sql(league_dir, series_query))[:2]
    )
    combined_df = first_df.unionByName(second_df)
    assert combined_df.select("race_id").distinct().count() == 2
    assert_tables_equal(
        read_stored_table(spark, f"{out_dir}/belgium/standings"), combined_df
    )


def test_weekend_run_trains_only_on_current_races(spark, league_dir, few_trees):
    standings_pdf = predictions.predict_belgium(spark, league_dir).toPandas()
    holdout_pdf = standings_pdf[standings_pdf.is_test]
    train_mean = standings_pdf[~standings_pdf.is_test].label_s.mean()
    assert standings_pdf.race_id.nunique() == 12
    assert (
        _mean_absolute_error(holdout_pdf)
        < (holdout_pdf.label_s - train_mean).abs().mean() / 3
    )


@pytest.mark.parametrize("data", ["league_dir", "awkward_dir"])
def test_per_race_training_error_does_not_exceed_mean_baseline(spark, request, data):
    data_dir = request.getfixturevalue(data)
    compare_cols = ["race_id", "driver", "label_s"]
    result_df = predictions.predict_with_model_per_race(spark, data_dir)
    assert_tables_equal(
        result_df.select(*compare_cols),
        sql(data_dir, EXAMPLES["monaco"]).select(compare_cols),
    )
    standings_pdf = result_df.toPandas()
    _assert_ranked_by_prediction(standings_pdf)
    assert (standings_pdf[PREDICTION_COL].isna() == (standings_pdf.n_train == 0)).all()
    for _, race_pdf in standings_pdf[~standings_pdf.is_test].groupby("race_id"):
        assert (
            (race_pdf[PREDICTION_COL] - race_pdf.label_s) ** 2
        ).mean() <= race_pdf.label_s.var(ddof=0)


def test_predict_returns_only_requested_race(spark, league_dir, few_trees):
    standings_df = predictions.predict(spark, league_dir, "japan", race_id=2)
    expected = sql(league_dir, f"FROM ({EXAMPLES['japan']}) WHERE race_id = 2")
    assert_tables_equal(standings_df.select(*expected.column_names), expected)


def _make_feature_df(spark):
    feature_cols = [
        (F.col("id") % 7 + 80.0).alias(name) for name in PRESETS["bahrain"].columns
    ]
    key_cols = [
        (F.col("id") % 6).alias("race_id"),
        F.col("id").cast("string").alias("driver"),
    ]
    return spark.range(60).select(*key_cols, *feature_cols)


def test_rescoring_race_reuses_saved_model(
    spark, awkward_dir, out_dir, few_trees, monkeypatch
):
    season_df = saved_model.score_with_saved_model(spark, awkward_dir, out_dir)
    expected_query = f"""
        SELECT race_id, driver, label_s, rank() OVER (ORDER BY season) - 1 AS n_train
        FROM ({EXAMPLES["spain"]}) JOIN calendar USING (race_id) QUALIFY season = 2024
    """
    assert_tables_equal(
        season_df.drop(PREDICTION_COL, POSITION_COL), sql(awkward_dir, expected_query)
    )
    monkeypatch.delattr(boosting, "GBTRegressor")
    race_id = season_df.first().race_id
    rescored_df = saved_model.score_season(spark, awkward_dir, out_dir, race_id)
    assert_tables_equal(rescored_df, season_df.where(F.col("race_id") == race_id))
    assert_tables_equal(
        read_stored_table(spark, f"{out_dir}/season_predictions"), season_df
    )


def test_streaming_scores_use_latest_entry_and_saved_model(
    spark, tables, out_dir, few_trees
):
    data_dir = tables(**awkward.tables(seed=1))
    cleared_row, updated_row, *_ = live_qualifying.stream_score_entrants(
        spark, data_dir, out_dir
    ).collect()
    new_entries = [
        make_qualifying_entry(
            2000, cleared_row.driver, float("nan"), cleared_row.race_id
        ),
        make_qualifying_entry(2001, updated_row.driver, 70.0, updated_row.race_id),
        make_qualifying_entry(0, updated_row.driver, None, updated_row.race_id),
    ]
    append_input_rows(data_dir, "qualifying", new_entries)
    live_df = live_qualifying.stream_score_entrants(spark, data_dir, out_dir)
    assert_tables_equal(
        live_df.drop(PREDICTION_COL), sql(data_dir, live_qualifying_sql.SCORED_ENTRANTS)
    )
    model = boosting.LapTimeModel.load(spark, f"{out_dir}/live_model")
    batch_df = model.predict(
        spark.createDataFrame(sql(data_dir, EXAMPLES["saudi_arabia"]))
    )
    compare_cols = ["race_id", "driver", PREDICTION_COL]
    assert_tables_equal(live_df.select(*compare_cols), batch_df.select(*compare_cols))


def test_resumed_rebuild_matches_uninterrupted_run(
    spark, tables, awkward_dir, out_dir, few_trees
):
    uninterrupted_df = rebuild.rebuild_from_corrected_laps(spark, awkward_dir)
    corrected_laps = sql(awkward_dir, loading_sql.CORRECTED_LAPS).to_pylist()
    corrected_dir = tables(**awkward.tables(seed=1) | {"laps": corrected_laps})
    compare_cols = ["race_id", "driver", "adjusted_qualifying_s", "pace_s", "label_s"]
    assert_tables_equal(
        uninterrupted_df.select(*compare_cols),
        sql(corrected_dir, EXAMPLES["monaco"]).select(compare_cols),
    )

    for stage in ["examples", "podiums"]:
        with interrupt_before_publish(stage), pytest.raises(Interrupted):
            rebuild.rebuild_from_corrected_laps(spark, awkward_dir, out_dir)
        with pytest.raises(FileNotFoundError):
            rebuild.read_release(spark, out_dir, "standings")
    for _ in range(2):
        resumed_df = rebuild.rebuild_from_corrected_laps(spark, awkward_dir, out_dir)
        assert collect_sorted_rows(resumed_df) == collect_sorted_rows(uninterrupted_df)
    assert not list(Path(out_dir).glob("**/versions/00000002.json"))
    assert not rebuild.read_release(spark, out_dir, "podiums").isEmpty()


def test_rebuild_validates_all_input_schemas_before_writing(
    spark, tmp_path, empty_dir, out_dir
):
    for table in SCHEMAS:
        source = "laps" if table == "team_points" else table
        (tmp_path / f"{table}.parquet").symlink_to(f"{empty_dir}/{source}.parquet")
    with pytest.raises(SchemaError, match="team_points"):
        rebuild.rebuild_from_corrected_laps(spark, str(tmp_path), out_dir)
    assert not Path(out_dir).exists()


def test_full_size_model_outperforms_mean_baseline(spark, sample_dir):
    standings_pdf = predictions.predict_monaco(spark, sample_dir).toPandas()
    holdout_pdf = standings_pdf[standings_pdf.is_test]
    train_mean = standings_pdf[~standings_pdf.is_test].label_s.mean()
    assert (
        _mean_absolute_error(holdout_pdf)
        < (holdout_pdf.label_s - train_mean).abs().mean() / 5
    )
