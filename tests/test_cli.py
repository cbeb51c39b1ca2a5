"""Tests for the command-line interface."""

import pytest

from lapwise import cli
from tests.support import lap, race, collect_sorted_rows, read_stored_table


def test_help_describes_every_job(capsys):
    with pytest.raises(SystemExit):
        cli.main(["--help"])
    help_text = capsys.readouterr().out
    assert all(
        name in help_text
        for name in ["predict_monaco", "stream_rain_alerts", "score_season"]
    )
    for name in cli.discover_jobs():
        with pytest.raises(SystemExit) as exc_info:
            cli.main([name, "--help"])
        assert exc_info.value.code == 0


def test_runs_job_with_cli_options(spark, tables, out_dir, capsys):
    data_dir = tables(
        laps=[lap("AAA1"), lap("BBB2", race_id=2)], calendar=[race(1), race(2)]
    )
    options = [
        "--data-dir",
        data_dir,
        "--out-dir",
        out_dir,
        "--save",
        f"{out_dir}/copy",
    ]
    cli.main(["clean_air_race_pace", "--race-id", "2", *options], spark)
    assert "BBB2" in capsys.readouterr().out
    assert collect_sorted_rows(
        read_stored_table(spark, f"{out_dir}/pace_leaderboard"), "driver"
    ) == [("BBB2",)]
    assert collect_sorted_rows(spark.read.parquet(f"{out_dir}/copy"), "driver") == [
        ("BBB2",)
    ]
