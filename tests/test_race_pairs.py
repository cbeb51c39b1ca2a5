"""Tests for race name resolution and wet/dry pair selection and validation, using hand-computed cases."""

import pytest

from lapwise.operators.events import UnresolvedRaceError
from lapwise.plans import answers, pace, wet
from tests.support import (
    NOON,
    hours,
    lap,
    make_pair,
    race,
    collect_sorted_rows,
    write_tables,
)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory):
    """Write inputs where races 1 and 4 are dry, 2 and 3 are wet, 5 has no laps and 9 is not in the calendar."""
    laps = {
        1: (100, "SOFT"),
        2: (110, "WET"),
        3: (132, "WET"),
        4: (80, None),
        9: (90, "WET"),
    }
    return write_tables(
        tmp_path_factory.mktemp("pairs"),
        calendar=[
            race(1, aliases=["Ring", "Opener"]),
            race(2, aliases=["Ring"], race_ts=NOON + hours(2)),
            race(3, race_ts=NOON + hours(3)),
            race(4, aliases=["Park/Lake"], circuit="Park"),
            *[race(race_id, race_ts=NOON + hours(5)) for race_id in range(10, 17)],
            race(5),
        ],
        laps=[
            lap("A", 2, 1000 * s, race_id=r, compound=tyre)
            for r, (s, tyre) in laps.items()
        ]
        + [lap("B", compound="WET")],
        session_pairs=[
            make_pair(2, 2, 1),
            make_pair(10, 2, 1),
            make_pair(11, 1, 1),
            make_pair(12, 5, 1),
            make_pair(13, 9, 1),
            make_pair(14, 2, 4),
            make_pair(15, 1, 2),
            make_pair(16, 2, 3),
        ],
    )


def test_races_at_same_circuit_are_paired_once(spark, data_dir):
    assert collect_sorted_rows(wet.score_race_pairs(spark, data_dir)) == [
        (2, 1, "A", 1.0, 0.5, 110.0, 100.0, 10.0, 10.0),
        (3, 1, "A", 1.0, 0.5, 132.0, 100.0, 32.0, 32.0),
        (3, 2, "A", 1.0, 1.0, 132.0, 110.0, 22.0, 20.0),
    ]


def test_explicit_race_pair_is_scored_as_specified(spark, data_dir):
    scores = wet.score_race_pair(
        spark, data_dir, wet_race="1/2024/ PARK/lake", dry_race=1
    )
    assert collect_sorted_rows(scores) == [
        (4, 1, "A", 0.0, 0.5, 80.0, 100.0, -20.0, -20.0)
    ]


def test_pair_audit_reports_first_failed_check(spark, data_dir):
    assert collect_sorted_rows(
        wet.audit_session_pairs(spark, data_dir), "race_id", "n_drivers", "verdict"
    ) == [
        (2, 1, "not_earlier"),
        (10, 1, "ok"),
        (11, 2, "same_race"),
        (12, 0, "no_laps"),
        (13, 1, "unknown_race"),
        (14, 1, "other_circuit"),
        (15, 1, "not_wet"),
        (16, 1, "not_dry"),
    ]


def test_job_resolves_race_by_round_number(spark, data_dir):
    assert collect_sorted_rows(
        pace.clean_air_race_pace(spark, data_dir, race_id="1/2024/3"), "pace_s"
    ) == [(132.0,)]


@pytest.mark.parametrize(
    ("name", "complaint"),
    [
        ("1/2024/Ring", "ambiguous"),
        ("1/2023/Opener", "unknown"),
        ("Opener", "series/season"),
    ],
)
def test_unresolvable_race_name_raises(spark, data_dir, name, complaint):
    with pytest.raises(UnresolvedRaceError, match=complaint):
        wet.score_race_pair(spark, data_dir, name, 1)
    with pytest.raises(UnresolvedRaceError, match=complaint):
        answers.answer_race_request(spark, data_dir, name)
