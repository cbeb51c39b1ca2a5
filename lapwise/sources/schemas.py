"""Declared schemas of the input tables. Timestamps are UTC; durations are integer milliseconds."""

from pyspark.sql.types import (
    ArrayType,
    BooleanType,
    DataType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
)


class SchemaError(ValueError):
    """Raised when a required column is missing or has the wrong type."""


def _build_schema(**columns: DataType) -> StructType:
    return StructType(
        [StructField(name, data_type) for name, data_type in columns.items()]
    )


SCHEMAS = {
    "laps": _build_schema(
        race_id=LongType(),
        session_type=StringType(),
        driver=StringType(),
        lap_number=IntegerType(),
        lap_time_ms=IntegerType(),
        sector1_ms=IntegerType(),
        sector2_ms=IntegerType(),
        sector3_ms=IntegerType(),
        lap_start_ms=IntegerType(),
        lap_end_ms=IntegerType(),
        track_position=IntegerType(),
        compound=StringType(),
        is_accurate=BooleanType(),
        ended_at=TimestampNTZType(),
        received_at=TimestampNTZType(),
    ),
    "calendar": _build_schema(
        race_id=LongType(),
        series_id=LongType(),
        season=IntegerType(),
        round_no=IntegerType(),
        circuit=StringType(),
        aliases=ArrayType(StringType()),
        track_km=DoubleType(),
        weather_site=StringType(),
        race_ts=TimestampNTZType(),
    ),
    "qualifying": _build_schema(
        entry_id=LongType(),
        race_id=LongType(),
        driver=StringType(),
        qualifying_s=DoubleType(),
        entered_at=TimestampNTZType(),
    ),
    "race_results": _build_schema(
        race_id=LongType(),
        driver=StringType(),
        quali_position=IntegerType(),
        finish_position=IntegerType(),
    ),
    "team_points": _build_schema(
        race_id=LongType(), team=StringType(), points=LongType()
    ),
    "driver_team": _build_schema(
        driver=StringType(), season=IntegerType(), team=StringType()
    ),
    "session_pairs": _build_schema(
        race_id=LongType(), wet_race_id=LongType(), dry_race_id=LongType()
    ),
    "forecast_payloads": _build_schema(
        payload_id=LongType(),
        weather_site=StringType(),
        fetched_at=TimestampNTZType(),
        payload=StringType(),
    ),
    "event_requests": _build_schema(
        request_id=LongType(),
        series_id=LongType(),
        season=IntegerType(),
        event_text=StringType(),
        session_type=StringType(),
    ),
    "lap_corrections": _build_schema(
        correction_id=LongType(),
        race_id=LongType(),
        session_type=StringType(),
        driver=StringType(),
        lap_number=IntegerType(),
        lap_time_text=StringType(),
        is_deleted=BooleanType(),
        issued_at=TimestampNTZType(),
    ),
}

FACTOR_SHEET_SCHEMA = _build_schema(
    race_id=LongType(),
    driver=StringType(),
    wet_factor=DoubleType(),
    pace_s=DoubleType(),
    position_change=DoubleType(),
)


def check_schema(
    table: str, actual: StructType, expected: StructType | None = None
) -> None:
    """Raise ``SchemaError`` for missing columns or type mismatches. Extra columns are allowed."""
    actual_types = {field.name: field.dataType.simpleString() for field in actual}
    errors = [
        f"{field.name} should be {field.dataType.simpleString()} "
        f"but is {actual_types.get(field.name, 'missing')}"
        for field in expected or SCHEMAS[table]
        if actual_types.get(field.name) != field.dataType.simpleString()
    ]
    if errors:
        raise SchemaError(f"{table}: {'; '.join(errors)}")
