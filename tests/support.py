"""Helpers for building small test inputs and comparing results. All rows built here are synthetic."""

import json
import math
from contextlib import contextmanager
from datetime import datetime, timedelta
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrameWriter
from pyspark.sql.pandas.types import to_arrow_schema

from lapwise.sources.schemas import SCHEMAS
from lapwise.sources.tables import StoredTable
from lapwise.sources.versions import VersionStore

NOON = datetime(2024, 3, 10, 12)


def hours(count):
    return timedelta(hours=count)


def lap(driver="A", lap_number=2, lap_time_ms=90_000, **overrides):
    return {
        "race_id": 1,
        "session_type": "R",
        "driver": driver,
        "lap_number": lap_number,
        "lap_time_ms": lap_time_ms,
        "sector1_ms": 30_000,
        "sector2_ms": 30_000,
        "sector3_ms": 30_000,
        "lap_start_ms": 100_000 * lap_number,
        "lap_end_ms": 100_000 * lap_number + 90_000,
        "track_position": 1,
        "compound": "SOFT",
        "is_accurate": True,
        "ended_at": NOON,
        "received_at": NOON,
    } | overrides


def race(race_id=1, **overrides):
    return {
        "race_id": race_id,
        "series_id": 1,
        "season": 2024,
        "round_no": race_id,
        "circuit": "Ring",
        "aliases": [],
        "track_km": 5.0,
        "weather_site": "Town",
        "race_ts": NOON,
    } | overrides


def make_qualifying_entry(entry_id, driver, qualifying_s, race_id=1):
    return {
        "entry_id": entry_id,
        "race_id": race_id,
        "driver": driver,
        "qualifying_s": qualifying_s,
        "entered_at": NOON,
    }


def result(race_id, driver, finish_position, quali_position=None):
    return {
        "race_id": race_id,
        "driver": driver,
        "quali_position": quali_position,
        "finish_position": finish_position,
    }


def make_pair(race_id, wet_race_id, dry_race_id):
    return {"race_id": race_id, "wet_race_id": wet_race_id, "dry_race_id": dry_race_id}


def make_driver_team(driver, team, season=2024):
    return {"driver": driver, "season": season, "team": team}


def slot(time, pop, temp=15.0):
    return {"dt_txt": f"{time:%Y-%m-%d %H:%M:%S}", "pop": pop, "main": {"temp": temp}}


def payload(payload_id, content, fetched_at=NOON - hours(24), weather_site="Town"):
    """Build a weather API response row from a list of forecast slots or raw response text."""
    text = json.dumps({"list": content}) if isinstance(content, list) else content
    return {
        "payload_id": payload_id,
        "weather_site": weather_site,
        "fetched_at": fetched_at,
        "payload": text,
    }


def make_request(request_id, event_text, **overrides):
    return {
        "request_id": request_id,
        "series_id": 1,
        "season": 2024,
        "event_text": event_text,
        "session_type": "R",
    } | overrides


def make_correction(correction_id, lap_time_text, lap_number=2, **overrides):
    return {
        "correction_id": correction_id,
        "race_id": 1,
        "session_type": "R",
        "driver": "A",
        "lap_number": lap_number,
        "lap_time_text": lap_time_text,
        "is_deleted": False,
        "issued_at": NOON + hours(correction_id),
    } | overrides


def _make_arrow_table(table_name, rows):
    return pa.Table.from_pylist(list(rows), to_arrow_schema(SCHEMAS[table_name]))


def make_df(spark, table_name, rows):
    return spark.createDataFrame(
        _make_arrow_table(table_name, rows), SCHEMAS[table_name]
    )


def append_input_rows(data_dir, table_name, rows):
    """Append rows to an input table as a new Parquet file."""
    table_dir = Path(data_dir) / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    pq.write_table(_make_arrow_table(table_name, rows), table_dir / "_arriving")
    (table_dir / "_arriving").rename(
        table_dir / f"{len(list(table_dir.iterdir()))}.parquet"
    )


def write_tables(data_dir, **rows_by_table):
    for table_name in SCHEMAS:
        append_input_rows(data_dir, table_name, rows_by_table.get(table_name, []))
    return str(data_dir)


def read_input_rows(data_dir, table_name):
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def sql(data_dir, query):
    """Run a DuckDB query against the tables in ``data_dir``."""
    with duckdb.connect() as conn:
        for table_name in SCHEMAS:
            conn.from_arrow(pq.read_table(f"{data_dir}/{table_name}.parquet")).create(
                table_name
            )
        return conn.sql(query).to_arrow_table()


def read_stored_table(spark, path):
    return StoredTable.open(spark, path).read()


def read_last_write(spark, path):
    """Read the rows from the most recent write to a stored table."""
    store = VersionStore(spark, path)
    return spark.read.parquet(store.folder(store.current()["parts"][-1]["rows"]))


def collect_sorted_rows(table, *columns):
    """Return the rows of a Spark DataFrame or Arrow table as tuples, sorted with nulls last."""
    table = table if isinstance(table, pa.Table) else table.toArrow()
    rows = zip(*[table[column].to_pylist() for column in columns or table.column_names])
    return sorted(rows, key=lambda row: [(value is None, value) for value in row])


def _values_match(actual, expected):
    if isinstance(actual, float) and isinstance(expected, float):
        both_nan = math.isnan(actual) and math.isnan(expected)
        return both_nan or math.isclose(actual, expected, rel_tol=1e-9, abs_tol=1e-9)
    return actual == expected


def assert_tables_equal(actual, expected):
    """Assert two Spark or Arrow tables have the same columns, types and rows, ignoring row order."""
    actual, expected = (
        t if isinstance(t, pa.Table) else t.toArrow() for t in (actual, expected)
    )
    assert actual.column_names == expected.column_names
    assert actual.schema.types == expected.schema.types
    assert actual.num_rows == expected.num_rows
    for actual_row, expected_row in zip(
        collect_sorted_rows(actual), collect_sorted_rows(expected)
    ):
        assert all(
            map(_values_match, actual_row, expected_row)
        ), f"{actual_row} != {expected_row}"


@contextmanager
def configured(spark, settings):
    original_settings = {name: spark.conf.get(name, None) for name in settings}
    for name, value in settings.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_settings.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)


class Interrupted(Exception):
    pass


def interrupt_before_publish(table_name):
    """Simulate a job failure after the files for ``table_name`` are written but not yet published."""
    original_publish = VersionStore.publish

    def publish_or_interrupt(store, manifest):
        if store._path.endswith(f"/{table_name}"):
            raise Interrupted(table_name)
        original_publish(store, manifest)

    return mock.patch.object(VersionStore, "publish", publish_or_interrupt)


@contextmanager
def written_plans():
    """Capture the physical plan of each DataFrame written to Parquet inside the block."""
    original_write = DataFrameWriter.parquet
    plans = []

    def capture_plan_and_write(writer, *args):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args)

    with mock.patch.object(DataFrameWriter, "parquet", capture_plan_and_write):
        yield plans


def get_executed_plan(df):
    """Execute ``df`` and return its final physical plan as text, after adaptive query execution."""
    df.collect()
    return df._jdf.queryExecution().executedPlan().toString()


def count_shuffled_rows(df):
    """Execute ``df`` and return the total number of shuffle records written."""

    def sum_shuffle_records(node):
        node_type = node.getClass().getSimpleName()
        if node_type == "AdaptiveSparkPlanExec":
            return sum_shuffle_records(node.executedPlan())
        if node_type.endswith("QueryStageExec"):
            return sum_shuffle_records(node.plan())
        children = node.children()
        metric = node.metrics().get("shuffleRecordsWritten")
        node_records = metric.get().value() if metric.isDefined() else 0
        return node_records + sum(
            sum_shuffle_records(children.apply(i)) for i in range(children.size())
        )

    df.collect()
    return sum_shuffle_records(df._jdf.queryExecution().executedPlan())
