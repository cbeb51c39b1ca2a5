"""Flatten stored weather API responses into forecast slots and match them to race starts."""

import uuid

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from lapwise.distributed.joins import keep_latest_per_key, lookup
from lapwise.distributed.ordered import asof_join, with_preceding_values
from lapwise.distributed.workspace import materialize
from lapwise.functions.laps import is_wet_race
from lapwise.functions.weather import (
    is_wet,
    rain_probability_or_zero,
    rain_percent,
    temperature_or_default,
)
from lapwise.keys import RACE_KEY, FORECAST_SLOT_KEY, RACE_START_KEY

SLOT_SCHEMA = "STRUCT<dt_txt: STRING, pop: DOUBLE, main: STRUCT<temp: DOUBLE>>"
SLOT_SPACING_S = 3 * 3600
DAY_S = 24 * 3600
THRESHOLDS_PCT = range(5, 101, 5)

_STRICT_JSON = {"allowSingleQuotes": "false", "allowNonNumericNumbers": "false"}
_ESCAPED_QUOTE_OR_BACKSLASH = r'\\(?:"|u0022|\\)'
_SLOT_TIME = r"\A[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}\z"


def _from_json(text: Column | str, schema: str) -> Column:
    return F.from_json(text, schema, _STRICT_JSON)


def _is_one_json_value() -> Column:
    """Check that the payload is exactly one JSON value.

    ``from_json`` ignores trailing text, so wrap the payload in an array, where it is an error.
    """
    length = F.json_array_length(F.concat(F.lit("["), "payload", F.lit(",0]")))
    return length.eqNullSafe(2)


def _extract_slot_json() -> Column:
    """Extract the JSON text of each element in the payload's ``list`` array.

    String elements are returned unquoted and could be mistaken for objects, so escaped quotes
    are masked first. None of the parsed field names or timestamps contain quotes.
    """
    masked = F.regexp_replace("payload", _ESCAPED_QUOTE_OR_BACKSLASH, "?")
    return _from_json(masked, "list ARRAY<STRING>")["list"]


def _with_slots(payloads: DataFrame) -> DataFrame:
    """Parse the payload's ``list`` into ``slots``; null if the JSON is invalid or has no list.

    The payload is wrapped in an array ending in a sentinel, so the same pass detects trailing
    text. The wrapper and sentinel use a random field name that no payload can collide with.
    Payloads that do not match the schema are reparsed slot by slot, so a malformed element or
    field does not affect the others.
    """
    sentinel = f"end_{uuid.uuid4().hex}"
    wrapped_json = F.concat(
        F.lit(f'{{"{sentinel}":['), "payload", F.lit(f',{{"{sentinel}":true}}]}}')
    )
    element_schema = f"STRUCT<list: ARRAY<{SLOT_SCHEMA}>, {sentinel}: BOOLEAN>"
    schema = f"{sentinel} ARRAY<{element_schema}>, _corrupt_record STRING"
    parsed = payloads.withColumn("answer", _from_json(wrapped_json, schema))
    payload_element, sentinel_element = (
        F.get(f"answer.{sentinel}", index) for index in (0, 1)
    )
    matches_schema = (
        F.col("answer._corrupt_record").isNull() & sentinel_element[sentinel]
    )
    fallback_slots = F.transform(
        _extract_slot_json(), lambda text: _from_json(text, SLOT_SCHEMA)
    )
    slots = F.when(matches_schema, payload_element["list"]).when(
        _is_one_json_value(), fallback_slots
    )
    return parsed.withColumn("slots", slots)


def _seconds_between(start: Column, end: Column) -> Column:
    """Return elapsed seconds with microsecond precision, independent of the session time zone."""
    return (end - start).cast("decimal(18,6)")


def parse_forecast(payloads: DataFrame) -> DataFrame:
    """Return one typed row per slot. Invalid payloads are dropped and invalid fields become null."""
    metadata_cols = ["weather_site", "fetched_at"]
    time_text = F.col("slot.dt_txt")
    slot_ts = F.when(time_text.rlike(_SLOT_TIME), time_text.try_cast("timestamp_ntz"))
    # A non-outer explode would make Spark infer a filter that reparses every payload.
    exploded_slots = F.posexplode_outer("slots").alias("slot_index", "slot")
    return (
        _with_slots(payloads)
        .select("payload_id", *metadata_cols, exploded_slots)
        .where(F.col("slot_index").isNotNull())
        .select(
            "payload_id",
            "slot_index",
            *metadata_cols,
            # Without the explode, every filter and join on the timestamp would reparse it.
            F.explode(F.array(slot_ts)).alias("slot_ts"),
            "slot.pop",
            F.col("slot.main.temp").alias("temp_c"),
        )
    )


def rejected_payloads(payloads: DataFrame) -> DataFrame:
    """Return the payloads that produce no slots, with a rejection ``reason``."""
    raw_slots = _extract_slot_json()
    reason = (
        F.when(F.col("payload").isNull(), "missing")
        .when(~_is_one_json_value(), "invalid_json")
        .when(raw_slots.isNull(), "no_list")
        .otherwise("empty_list")
    )
    has_slots = _is_one_json_value() & (F.array_size(raw_slots) > 0).eqNullSafe(True)
    return payloads.where(~has_slots).withColumn("reason", reason)


def get_latest_slots(slots: DataFrame) -> DataFrame:
    """Return the latest forecast per site and slot time, keeping the first duplicate in a payload."""
    order_by = ["fetched_at", "payload_id", -F.col("slot_index")]
    return keep_latest_per_key(
        slots.dropna(subset="slot_ts"), FORECAST_SLOT_KEY, order_by
    )


def _filter_fetched_before_slot(slots: DataFrame) -> DataFrame:
    return slots.where(F.col("fetched_at") <= F.col("slot_ts"))


def _deduplicate_payload_slots(slots: DataFrame) -> DataFrame:
    return keep_latest_per_key(
        slots, [*FORECAST_SLOT_KEY, "payload_id"], [-F.col("slot_index")]
    )


def get_race_starts(calendar: DataFrame) -> DataFrame:
    """Return distinct (site, start time) pairs, so a start shared by races is processed once."""
    return calendar.select(*RACE_START_KEY).dropna().distinct()


def get_slots_at_race_start(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return the slots that exactly match a race start and were fetched at or before it."""
    race_starts = get_race_starts(calendar).withColumnRenamed("race_ts", "slot_ts")
    return lookup(
        _filter_fetched_before_slot(slots), race_starts, FORECAST_SLOT_KEY, "left_semi"
    )


def get_race_start_forecast(calendar: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the latest forecast for each race's exact start time, with defaults if none exists."""
    latest_slots = get_latest_slots(
        get_slots_at_race_start(slots, calendar)
    ).withColumnRenamed("slot_ts", "race_ts")
    return (
        lookup(
            calendar.select(*RACE_KEY, *RACE_START_KEY), latest_slots, RACE_START_KEY
        )
        .withColumn("rain", rain_probability_or_zero("pop"))
        .select(
            *RACE_KEY,
            F.col("payload_id").isNotNull().alias("forecast_matched"),
            "payload_id",
            "fetched_at",
            "pop",
            "temp_c",
            "rain",
            rain_percent().alias("rain_pct"),
            temperature_or_default("temp_c").alias("temperature"),
            is_wet().alias("is_wet"),
        )
    )


def interpolate_race_weather(calendar: DataFrame, slots: DataFrame) -> DataFrame:
    """Estimate race weather from the slot at the start time, or interpolate from adjacent slots."""
    offset = _seconds_between(F.col("race_ts"), F.col("slot_ts")).cast("double")
    reading = F.struct(offset.alias("offset"), "pop", "temp_c")
    adjacent_slots = (
        _get_latest_nearby_slots(get_race_starts(calendar), slots)
        .groupBy(*RACE_START_KEY)
        .agg(
            F.max(F.when(offset <= 0, reading)).alias("before"),
            F.min(F.when(offset > 0, reading)).alias("after"),
        )
    )
    before, after = F.col("before"), F.col("after")
    basis = (
        F.when(before["offset"] == 0, "exact")
        .when(before.isNotNull() & after.isNotNull(), "interpolated")
        .when(before.isNotNull() | after.isNotNull(), "nearest")
        .otherwise("none")
    )
    weight = before["offset"] / (before["offset"] - after["offset"])

    def interpolate(field: str) -> Column:
        interpolated = before[field] + weight * (after[field] - before[field])
        return F.coalesce(interpolated, before[field], after[field])

    return lookup(
        calendar.select(*RACE_KEY, *RACE_START_KEY), adjacent_slots, RACE_START_KEY
    ).select(
        *RACE_KEY,
        basis.alias("basis"),
        interpolate("pop").alias("rain"),
        interpolate("temp_c").alias("temp_c"),
    )


def _get_latest_nearby_slots(race_starts: DataFrame, slots: DataFrame) -> DataFrame:
    """Return the latest forecast, as of each race start, for slots less than three hours from it.

    Starts are joined only to distinct slot times in the same or adjacent time buckets. An as-of
    join then selects the forecast, which avoids joining each race to every payload at a
    high-volume site.
    """

    def to_time_bucket(timestamp_col: str) -> Column:
        epoch = F.lit("1970-01-01").cast("timestamp_ntz")
        return F.floor(
            _seconds_between(epoch, F.col(timestamp_col)) / SLOT_SPACING_S
        ).cast("long")

    bucket_key = ["weather_site", "period"]
    adjacent_buckets = F.sequence(
        to_time_bucket("race_ts") - 1, to_time_bucket("race_ts") + 1
    )
    start_buckets = race_starts.withColumn("period", F.explode(adjacent_buckets))
    candidate_slots = materialize(
        slots.withColumns(
            {"period": to_time_bucket("slot_ts"), "precedence": -F.col("slot_index")}
        )
        .dropna(subset=["pop", "temp_c"])
        .transform(
            lookup,
            start_buckets.select(*bucket_key).distinct(),
            bucket_key,
            "left_semi",
        )
    )
    nearby_slots = (
        start_buckets.join(
            candidate_slots.select(*bucket_key, "slot_ts").distinct(), bucket_key
        )
        .where(
            F.abs(_seconds_between(F.col("race_ts"), F.col("slot_ts"))) < SLOT_SPACING_S
        )
        .select(*RACE_START_KEY, "slot_ts")
    )
    order_by = ["fetched_at", "payload_id", "precedence"]
    latest_slots = asof_join(
        nearby_slots,
        candidate_slots,
        FORECAST_SLOT_KEY,
        "race_ts",
        order_by,
        "known",
        inclusive=True,
    )
    return latest_slots.select(*RACE_START_KEY, "slot_ts", F.inline("known"))


def compute_forecast_drift_by_lead(slots: DataFrame) -> DataFrame:
    """Compare earlier forecasts with each slot's final forecast, by lead time in whole days."""
    forecasts = materialize(
        _deduplicate_payload_slots(_filter_fetched_before_slot(slots).dropna())
    )
    final_forecasts = get_latest_slots(forecasts).select(
        *FORECAST_SLOT_KEY, F.struct("fetched_at", "pop", "temp_c").alias("final")
    )
    lead_s = _seconds_between(F.col("fetched_at"), F.col("slot_ts")).cast("long")
    return (
        lookup(forecasts, final_forecasts, FORECAST_SLOT_KEY, "inner")
        .where(F.col("fetched_at") < F.col("final.fetched_at"))
        .groupBy(F.floor(lead_s / DAY_S).cast("int").alias("lead_days"))
        .agg(
            F.count("*").alias("n_forecasts"),
            F.avg(F.abs(F.col("pop") - F.col("final.pop"))).alias("mean_pop_change"),
            F.avg(F.abs(F.col("temp_c") - F.col("final.temp_c"))).alias(
                "mean_temp_change_c"
            ),
            F.count_if(is_wet("pop") != is_wet("final.pop")).alias("n_wet_flips"),
        )
    )


def get_rain_readings(slots: DataFrame, calendar: DataFrame) -> DataFrame:
    """Return each payload's rain probability for every race start it covers."""
    return (
        _deduplicate_payload_slots(get_slots_at_race_start(slots, calendar))
        .withColumnRenamed("slot_ts", "race_ts")
        .select(*RACE_START_KEY, "payload_id", "fetched_at", "pop")
        .dropna(subset="pop")
    )


def detect_rain_alerts(readings: DataFrame) -> DataFrame:
    """Return the readings that change a race start's wet/dry state. The initial state is dry."""
    states = readings.withColumn("alert", F.when(is_wet("pop"), "wet").otherwise("dry"))
    return (
        with_preceding_values(
            states, RACE_START_KEY, ["fetched_at", "payload_id"], "alert", "earlier"
        )
        .where(F.col("alert") != F.coalesce(F.get("earlier", 0), F.lit("dry")))
        .drop("earlier")
    )


def backtest_rain_thresholds(weather: DataFrame, rain_shares: DataFrame) -> DataFrame:
    """Compute the wet-race confusion matrix, hit rate and false alarm rate per rain threshold.

    ``weather`` is the output of :func:`get_race_start_forecast`, and ``rain_shares`` holds the
    ``rain_share`` of each race that has been run. All thresholds are evaluated in one pass.
    """
    actual_wet = is_wet_race("rain_share")

    def count_outcomes(threshold_pct: int) -> Column:
        predicted_wet = F.col("rain") >= threshold_pct / 100
        return F.struct(
            F.lit(threshold_pct).alias("threshold_pct"),
            F.count_if(actual_wet & predicted_wet).alias("n_hits"),
            F.count_if(actual_wet & ~predicted_wet).alias("n_misses"),
            F.count_if(~actual_wet & predicted_wet).alias("n_false_alarms"),
            F.count_if(~actual_wet & ~predicted_wet).alias("n_correct_dry"),
            F.count_if(actual_wet & ~predicted_wet & F.col("pop").isNull()).alias(
                "n_misses_unforecast"
            ),
        )

    def compute_rate(positives_col: str, negatives_col: str) -> Column:
        return F.try_divide(positives_col, F.col(positives_col) + F.col(negatives_col))

    return (
        weather.join(rain_shares, RACE_KEY)
        .agg(F.array(*map(count_outcomes, THRESHOLDS_PCT)).alias("outcomes"))
        .select(F.inline("outcomes"))
        .withColumn("hit_rate", compute_rate("n_hits", "n_misses"))
        .withColumn("false_alarm_rate", compute_rate("n_false_alarms", "n_correct_dry"))
    )
