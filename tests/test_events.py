"""Tests for resolving event requests to races. The misspelled names are synthetic."""

import random
import re

import pytest

from lapwise.plans import events
from tests.support import (
    read_input_rows,
    lap,
    race,
    make_request,
    collect_sorted_rows,
    read_stored_table,
)


def _edit_distance(a, b):
    row = list(range(len(b) + 1))
    for i, char_a in enumerate(a, 1):
        prev_row, row = row, [i]
        for j, char_b in enumerate(b, 1):
            row.append(
                min(prev_row[j] + 1, row[-1] + 1, prev_row[j - 1] + (char_a != char_b))
            )
    return row[-1]


def _brute_force_nearest_events(data_dir):
    calendar = read_input_rows(data_dir, "calendar")
    for request in read_input_rows(data_dir, "event_requests"):
        name = (request["event_text"] or "").strip(" ").lower()
        if re.fullmatch("[0-9]*", name):
            continue
        candidates = [
            (_edit_distance(name, alias), entry["round_no"], alias, entry["race_id"])
            for entry in calendar
            if (entry["series_id"], entry["season"])
            == (request["series_id"], request["season"])
            for alias in {
                (alias or "").strip(" ").lower() for alias in entry["aliases"] or []
            }
            if alias
        ]
        distance, _, alias, race_id = min(candidates, default=(3, None, None, None))
        if distance > 2:
            yield request["request_id"], None, None, None
        elif distance:
            yield request["request_id"], race_id, alias, distance


@pytest.fixture
def near_misses_dir(tables):
    rng = random.Random(11)

    def generate_word():
        return "".join(rng.choices("aBé😀", [4, 4, 1, 1], k=rng.randrange(1, 11)))

    return tables(
        calendar=[
            race(n, series_id=n % 5, aliases=[generate_word(), generate_word()])
            for n in range(15)
        ],
        event_requests=[
            make_request(n, generate_word(), series_id=n % 6) for n in range(3000)
        ],
    )


@pytest.mark.parametrize(
    "data", ["sample_dir", "awkward_dir", "near_misses_dir", "empty_dir"]
)
def test_fuzzy_event_matching_agrees_with_brute_force(spark, request, data):
    data_dir = request.getfixturevalue(data)
    actual = collect_sorted_rows(events.match_misspelled_events(spark, data_dir))
    assert actual == sorted(_brute_force_nearest_events(data_dir))


def test_reports_unknown_and_ambiguous_requests(spark, tables, out_dir):
    data_dir = tables(
        calendar=[race(1, aliases=["North", "Ring"]), race(2, aliases=["ring "])],
        event_requests=[
            make_request(n, text)
            for n, text in enumerate([" NORTH", "01", "Ring", "9"])
        ],
        laps=[lap(), lap(), lap(race_id=2), lap(session_type="Q")],
    )
    laps_df = events.scan_laps(spark, data_dir, out_dir)
    unresolved_df = read_stored_table(spark, f"{out_dir}/unresolved_requests")
    assert collect_sorted_rows(laps_df, "race_id", "session_type", "lap_time_s") == [
        (1, "R", 90.0)
    ]
    assert collect_sorted_rows(unresolved_df, "event_text", "status") == [
        ("9", "unknown"),
        ("Ring", "ambiguous"),
    ]
