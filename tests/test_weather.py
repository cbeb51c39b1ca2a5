"""Tests for forecast parsing and weather rules. The malformed payloads are synthetic."""

import json
from datetime import datetime

import pytest
from pyspark.sql import functions as F

from lapwise.functions import weather as rules
from lapwise.operators import forecasts
from lapwise.plans import weather
from lapwise.sources.inputs import RaceData
from tests.support import (
    NOON,
    get_executed_plan,
    hours,
    lap,
    payload,
    race,
    collect_sorted_rows,
    slot,
    read_stored_table,
)


def test_payloads_without_slots_are_quarantined_with_reason(spark, tables, out_dir):
    reasons = {
        None: "missing",
        "": "invalid_json",
        '{"list": [{"pop": 1}': "invalid_json",
        '{"list": [{"pop": 1}]}] trailing': "invalid_json",
        '{"cod": 401}': "no_list",
        '{"list": 3}': "no_list",
        '{"list": []}': "empty_list",
    }
    payloads = [
        payload(n, body) for n, body in enumerate([*reasons, [slot(NOON, 0.5)]])
    ]
    slots = weather.parse_forecast(spark, tables(forecast_payloads=payloads), out_dir)
    rejected_df = read_stored_table(spark, f"{out_dir}/rejected_payloads")
    assert collect_sorted_rows(slots, "slot_ts", "pop", "temp_c") == [(NOON, 0.5, 15.0)]
    assert collect_sorted_rows(rejected_df, "payload_id", "reason") == list(
        enumerate(reasons.values())
    )


def _parse_forecast_payloads(spark, tables, bodies):
    data_dir = tables(
        forecast_payloads=[payload(n, body) for n, body in enumerate(bodies)]
    )
    slots = forecasts.parse_forecast(RaceData(spark, data_dir).forecast_payloads)
    return collect_sorted_rows(slots, "payload_id", "pop")


def test_well_formed_payload_is_parsed_only_once(spark, tables, monkeypatch):
    error_expr = F.raise_error(F.col("payload")).cast("boolean")
    monkeypatch.setattr(forecasts, "_is_one_json_value", lambda: error_expr)
    assert _parse_forecast_payloads(
        spark, tables, [[slot(NOON, 0.5)], '{"cod": 401}']
    ) == [(0, 0.5)]


def test_rejects_trailing_content_other_than_whitespace(spark, tables):
    suffixes = [
        " \n",
        "x",
        ",",
        ",null",
        ",{}",
        "{}",
        "]",
        "]}",
        '],"pair":[{"list":[{"pop":0}]}',
    ]
    assert _parse_forecast_payloads(
        spark, tables, ['{"list":[{"pop":1}]}' + suffix for suffix in suffixes]
    ) == [(0, 1.0)]


def test_forecast_lookup_uses_first_exact_timestamp_match(spark, tables):
    data_dir = tables(
        calendar=[race(1), race(2, race_ts=NOON + hours(1.5))],
        forecast_payloads=[
            payload(1, [slot(NOON, 0.8, 11), slot(NOON, 0.1)]),
            payload(2, [slot(NOON, 0.0)], fetched_at=NOON + hours(1)),
        ],
    )
    assert collect_sorted_rows(
        weather.forecast_at(spark, data_dir), "race_id", "rain", "temperature"
    ) == [
        (1, 0.8, 11.0),
        (2, 0.0, 20.0),
    ]


def test_interpolation_is_linear_across_dst_transition(spark, tables):
    midnight = datetime(2024, 3, 10)
    data_dir = tables(
        calendar=[
            race(n, race_ts=midnight + hours(h)) for n, h in enumerate([0, 2.25, 5, 6])
        ],
        forecast_payloads=[
            payload(1, [slot(midnight, 0, 10), slot(midnight + hours(3), 1, 14)])
        ],
    )
    assert collect_sorted_rows(weather.interpolate_race_weather(spark, data_dir)) == [
        (0, "exact", 0.0, 10.0),
        (1, "interpolated", 0.75, 13.0),
        (2, "nearest", 1.0, 14.0),
        (3, "none", None, None),
    ]


@pytest.mark.parametrize(
    ("rain", "wet_factor", "expected"),
    [
        (0.74, 25, (80, 80, 80)),
        (0.75, 25, (105, 100, 84)),
        (0.74, "NULL", (80, 80, 80)),
        (0.75, "NULL", (None, None, 84)),
    ],
)
def test_wet_rules_apply_from_75_percent(spark, rain, wet_factor, expected):
    df = spark.sql(
        f"SELECT 80D AS qualifying_s, {rain}D AS rain, {wet_factor} + 0D AS wet_factor"
    )
    adjusted_cols = [
        rules.wet_adjust_additive(),
        rules.wet_adjust_multiplier(),
        rules.wet_adjust_flat(),
    ]
    assert tuple(df.select(*adjusted_cols).first()) == expected


def test_double_encoded_slot_is_not_parsed(spark, tables):
    payload_row = payload(1, [json.dumps(slot(NOON, 0.9)), slot(NOON, 0.5), None])
    slots = weather.parse_forecast(spark, tables(forecast_payloads=[payload_row]))
    actual = collect_sorted_rows(slots, "slot_index", "slot_ts", "pop")
    assert actual == [(0, None, None), (1, NOON, 0.5), (2, None, None)]


@pytest.mark.parametrize("quote", ['"', "u0022"])
def test_double_encoded_slot_is_not_parsed_with_duplicate_keys_and_escapes(
    spark, tables, quote
):
    escaped_slot_json = json.dumps(slot(NOON, 0.9)).replace('"', f"\\{quote}")
    valid_slot_json = json.dumps({"note": 'a "gust" \\', **slot(NOON, 0.5)})
    payload_row = payload(
        1, f'{{"cod": 1, "cod": 2, "list": ["{escaped_slot_json}", {valid_slot_json}]}}'
    )
    slots = weather.parse_forecast(spark, tables(forecast_payloads=[payload_row]))
    assert collect_sorted_rows(slots, "slot_index", "slot_ts", "pop") == [
        (0, None, None),
        (1, NOON, 0.5),
    ]


def test_backtest_threshold_is_inclusive_and_wet_label_requires_rain_tyre_majority(
    spark, tables
):
    tyres = {1: ["WET"], 2: ["WET", None], 3: ["INTERMEDIATE"]}
    data_dir = tables(
        calendar=[race(n, race_ts=NOON + hours(3 * n)) for n in (1, 2, 3, 4)],
        laps=[
            lap("A", n, compound=c, race_id=r)
            for r in tyres
            for n, c in enumerate(tyres[r])
        ],
        forecast_payloads=[
            payload(1, [slot(NOON + hours(3), 0.55), slot(NOON + hours(6), 0.6)])
        ],
    )
    assert collect_sorted_rows(weather.rain_threshold_backtest(spark, data_dir))[
        10:13
    ] == [
        (55, 1, 1, 1, 0, 1, 0.5, 1.0),
        (60, 0, 2, 1, 0, 1, 0.0, 1.0),
        (65, 0, 2, 0, 1, 1, 0.0, 0.0),
    ]


def test_forecast_lookup_parses_each_slot_timestamp_once(spark, tables):
    data_dir = tables(
        calendar=[race()], forecast_payloads=[payload(1, [slot(NOON, 0.8)])]
    )
    matched_df = weather.forecast_at(spark, data_dir)
    assert (
        get_executed_plan(matched_df).split("== Initial Plan ==")[0].count("RLIKE") == 1
    )
    assert collect_sorted_rows(matched_df, "pop") == [(0.8,)]
