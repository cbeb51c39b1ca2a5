"""Tests for input validation and the fault tolerance of stored tables."""

import random
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from lapwise.sources import tables as stored_tables
from lapwise.sources.exports import export_seasons, read_export
from lapwise.sources.inputs import RaceData
from lapwise.sources.schemas import SCHEMAS, SchemaError
from lapwise.sources.tables import StoredTable
from lapwise.sources.versions import VersionStore
from tests.support import make_correction, collect_sorted_rows, read_stored_table


def _rows(spark, *pairs):
    keys, notes = zip(*pairs) if pairs else ((), ())
    return spark.createDataFrame(
        pa.table(
            {
                "race_id": pa.array(keys, pa.int64()),
                "note": pa.array(notes, pa.string()),
            }
        )
    )


def test_rejects_missing_columns_and_type_mismatches(spark, tmp_path):
    pq.write_table(
        pa.table({"race_id": ["1"], "team": ["Red"]}), tmp_path / "team_points.parquet"
    )
    with pytest.raises(
        SchemaError, match="race_id should be bigint.*points .* missing"
    ):
        RaceData(spark, str(tmp_path)).check(["team_points"])


def test_extra_columns_are_ignored(spark, tmp_path):
    table = pa.table({"note": ["x"], "points": [3], "team": ["Red"], "race_id": [1]})
    pq.write_table(table, tmp_path / "team_points.parquet")
    assert RaceData(spark, str(tmp_path)).team_points.schema == SCHEMAS["team_points"]


def test_upsert_replaces_and_deletes_rows_by_key(spark, out_dir):
    table = StoredTable(spark, out_dir, ["race_id"])
    snapshot_df = table.upsert(
        _rows(spark, (1, "a"), (1, "b"), (2, "c"), (3, "d"))
    ).read()
    table.upsert(
        _rows(spark, (1, "e"), (4, "f")), withdraw=_rows(spark, (2, ""), (4, ""))
    )
    assert collect_sorted_rows(read_stored_table(spark, out_dir)) == [
        (1, "e"),
        (3, "d"),
        (4, "f"),
    ]
    assert collect_sorted_rows(snapshot_df) == [(1, "a"), (1, "b"), (2, "c"), (3, "d")]
    assert collect_sorted_rows(table.replace(_rows(spark, (9, "z"))).read()) == [
        (9, "z")
    ]


def test_appends_accumulate_and_are_visible_to_existing_reader(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_PARTS", 2)
    writer = StoredTable(spark, out_dir, partition_by=["note"]).append(_rows(spark))
    reader = StoredTable.open(spark, out_dir)
    for count in range(1, 5):
        writer.append(_rows(spark, (1, "a")))
        assert collect_sorted_rows(reader.read()) == [(1, "a")] * count
    with pytest.raises(ValueError, match="no key"):
        writer.upsert(_rows(spark))


def test_failed_write_preserves_previous_version(spark, out_dir):
    table = StoredTable(spark, out_dir, ["race_id"]).replace(_rows(spark, (1, "a")))
    note = F.when(F.col("id") == 7, F.raise_error("disk lost")).otherwise("b")
    with pytest.raises(PySparkException, match="disk lost"):
        table.upsert(
            spark.range(8).select(F.col("id").alias("race_id"), note.alias("note"))
        )
    assert collect_sorted_rows(table.read()) == [(1, "a")]
    assert collect_sorted_rows(table.upsert(_rows(spark, (2, "b"))).read()) == [
        (1, "a"),
        (2, "b"),
    ]


def test_upsert_rejects_schema_mismatch(spark, out_dir):
    table = StoredTable(spark, out_dir, ["race_id"]).replace(_rows(spark, (1, "a")))
    with pytest.raises(SchemaError):
        table.upsert(_rows(spark, (1, "a")).withColumn("note", F.lit(1)))


def test_compaction_preserves_rows_without_rewriting_large_base_part(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stored_tables, "MAX_PARTS", 3)
    rng = random.Random(5)
    expected = {key: str(rng.random()) for key in range(2000)}
    table = StoredTable(spark, out_dir, ["race_id"]).replace(
        _rows(spark, *expected.items())
    )
    (base_part,) = VersionStore(spark, out_dir).current()["parts"]
    for step in range(8):
        deleted_key, upserted_key = rng.sample(range(6), 2)
        expected.pop(deleted_key, None)
        expected[upserted_key] = str(step)
        table.upsert(
            _rows(spark, (upserted_key, str(step))),
            withdraw=_rows(spark, (deleted_key, "")),
        )
    parts = VersionStore(spark, out_dir).current()["parts"]
    assert parts[0] == base_part and len(parts) <= 3
    assert collect_sorted_rows(table.read()) == sorted(expected.items())


@pytest.mark.parametrize("file_format", ["parquet", "csv", "json"])
def test_export_round_trips_special_characters(spark, out_dir, file_format):
    # Generate random strings from tokens that commonly cause escaping or encoding errors.
    rng = random.Random(7)
    tokens = [
        '"',
        ",",
        "\\",
        "\n",
        "\r",
        " ",
        "\t",
        "#",
        "'",
        "é",
        "車",
        "😀",
        "null",
        "\\N",
    ]
    strings = [None, ""] + [
        "".join(rng.choices(tokens, k=rng.randrange(1, 5))) for _ in range(2000)
    ]
    df = _rows(spark, *enumerate(strings)).withColumns(
        {"ratio": 1 / (F.col("race_id") + 7), "season": F.lit(2024)}
    )
    export_seasons(df, out_dir, file_format, emptied=[])
    assert collect_sorted_rows(
        read_export(spark, out_dir, file_format, df.schema)
    ) == collect_sorted_rows(df)
    assert list(Path(out_dir).glob(f"season=2024/*.{file_format}"))


def test_writer_deletes_only_its_own_superseded_directories(
    spark, out_dir, monkeypatch
):
    monkeypatch.setattr(stored_tables, "KEPT_VERSIONS", 1)
    StoredTable(spark, out_dir).replace(_rows(spark, (0, "earlier run")))
    table = StoredTable(spark, out_dir)
    for step in range(1, 5):
        table.replace(_rows(spark, (step, "this run")))
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/data/*"), "race_id") == [
        (0,),
        (3,),
        (4,),
    ]


def test_upsert_rejects_key_mismatch(spark, out_dir):
    StoredTable(spark, out_dir, ["race_id"]).replace(_rows(spark, (1, "a")))
    with pytest.raises(SchemaError, match="key"):
        StoredTable(spark, out_dir, ["note"]).upsert(_rows(spark, (1, "b")))


def test_overwriting_file_in_place_changes_input_state(spark, tables):
    data = RaceData(spark, tables(lap_corrections=[make_correction(1, "1:27.615")]))
    updated_data = RaceData(
        spark, tables(lap_corrections=[make_correction(1, "1:29.615")])
    )
    (old_file,), (new_file,) = (
        Path(source.path("lap_corrections")).iterdir()
        for source in (data, updated_data)
    )
    initial_state = data.state(list(SCHEMAS))
    assert data.state(list(SCHEMAS)) == initial_state
    assert old_file.stat().st_size == new_file.stat().st_size
    old_file.write_bytes(new_file.read_bytes())
    assert data.state(list(SCHEMAS)) != initial_state


def test_input_state_includes_single_file_tables(spark, tiny_dir):
    data = RaceData(spark, tiny_dir)
    assert data.state(["laps"]) != data.state(["laps", "calendar"])
