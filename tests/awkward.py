"""Synthetic, deliberately corrupted tables with a high rate of edge cases that are rare in real data.

Values have low cardinality, so ties, boundary values, unmatched keys and duplicates are frequent.
"""

import json
import random
from datetime import timedelta
from itertools import product

from tests.support import (
    NOON,
    make_correction,
    hours,
    lap,
    make_qualifying_entry,
    payload,
    race,
    make_request,
    result,
    make_driver_team,
    slot,
)

DRIVERS = ["AAA1", "aaa1", " AAA1", "BBB2", "CCC3", "ÉÉÉ4", "ｚ5", "😀6", ""]
TEAMS = ["Red", "Red", "red ", 'Écurie "A", 車隊', "two\r\nlines\\", "", None]
COMPOUNDS = ["SOFT", "SOFT", "SOFT", "HARD", "HARD", "HARD", "soft", "HARD ", "", None]
SITES = ["Town", "Town", "town", "1.5,2.5"]
EVENT_NAMES = [
    "Ring",
    " ring ",
    "Århus",
    "ÅRHUS",
    "Arhus",
    "Lake Side",
    "Lake  Side",
    "2",
    "",
    None,
]
INT32_MAX = 2**31 - 1
RAW_LAP_TIMES = (
    "1:27.6|87.60| 87.600 |0:00.001|999:59.999|99999.999|090|1:27|0|0:00.000|100000|1000:00|1:60|"
    "1:7|1:27.|.5|87.6155|-87|+87|87,6|1e2|８７|87\n|\t87|1: 27|1:02:03|| |no time"
).split("|")
MALFORMED_PAYLOADS = [
    None,
    "",
    "null",
    "<html></html>",
    '{"cod": 401}',
    '{"list": []}',
    '{"list": {"pop": 1}}',
    '{"list": [{"pop": 1}], "cut',
    '{"list": [{"pop": 1}]} and more',
    '[{"list": [{"pop": 1}]}]',
    "{'list': [{'pop': 1}]}",
]


def tables(seed):
    rng = random.Random(seed)
    calendar = _generate_calendar(rng)
    race_ids = [row["race_id"] for row in calendar] + [900, 901]
    race_entries = [entry for entry in product(race_ids, DRIVERS) if rng.random() < 0.8]
    positions = [None, 0, 1, 1, 2, 3, 4, 5]
    return {
        "calendar": calendar,
        "laps": _generate_laps(rng, [entry for entry in race_entries if entry[0] % 11]),
        "qualifying": [
            make_qualifying_entry(
                entry_id,
                rng.choice(DRIVERS),
                rng.choice(
                    [
                        None,
                        float("nan"),
                        0.0,
                        -1.0,
                        80.0,
                        80.0,
                        80.5,
                        81.25,
                        82.0,
                        90.125,
                    ]
                ),
                rng.choice(race_ids[2:]),
            )
            for entry_id in rng.sample(range(1, 1000), 400)
        ],
        "race_results": [
            result(*entry, rng.choice(positions), rng.choice(positions))
            for entry in race_entries[20:]
        ],
        "team_points": [
            {
                "race_id": race_id,
                "team": team,
                "points": rng.choice([None, 0, 0, 10, 40, 40, -5]),
            }
            for race_id, team in product(race_ids, TEAMS[1:-1])
            if rng.random() < 0.8
        ],
        "driver_team": [
            make_driver_team(driver, rng.choice(TEAMS), season)
            for driver, season in product(DRIVERS, [2022, 2023, 2024])
            if rng.random() < 0.9
        ],
        "session_pairs": [
            {
                "race_id": race_id,
                "wet_race_id": rng.choice([1, 2, 3, 4, 11, 900]),
                "dry_race_id": rng.choice([3, 4, 5, 6]),
            }
            for race_id in rng.sample(race_ids, 30)
        ],
        "forecast_payloads": _generate_payloads(rng),
        "event_requests": _generate_requests(rng),
        "lap_corrections": _generate_corrections(rng),
    }


def _with_duplicates(rng, rows):
    rows = rows + rng.choices(rows, k=len(rows) // 8) + rows[:1] * 30
    rng.shuffle(rows)
    return rows


def _generate_calendar(rng):
    rounds = product([1, 2, 3], [2022, 2023, 2024], [1, 2, 3, 4])
    return [
        race(
            race_id,
            series_id=series_id,
            season=season,
            round_no=round_no if rng.random() < 0.85 else 2,
            circuit=rng.choice(["Ring", "Ring", "ring", "Lake"]),
            aliases=(
                rng.choices(EVENT_NAMES, k=rng.randrange(4))
                if rng.random() < 0.9
                else None
            ),
            track_km=rng.choice([5.0, 5.0, 5.0, 4.25, 4.25, 0.0, None, float("nan")]),
            weather_site=rng.choice([*SITES, *SITES, None]),
            race_ts=NOON
            + hours(3 * rng.randrange(-5, 3) + rng.choice([0, 0, 0, 0, 1, 2.5])),
        )
        for race_id, (series_id, season, round_no) in zip(
            rng.sample(range(1, 37), 36), rounds
        )
    ]


def _generate_laps(rng, race_entries):
    def maybe_corrupt(value, *bad_values):
        return value if rng.random() < 0.88 else rng.choice([None, *bad_values])

    rows = []
    for (race_id, driver), session_type in product(race_entries, "RQ"):
        for lap_no in rng.sample(
            range(9), rng.randrange(1, 9) if session_type == "R" else 1
        ):
            time_ms = rng.choice(
                [100_000, 100_000, 100_001, 107_000, 107_001, 99_999, 140_000]
            )
            ended_at = (
                NOON
                - hours(9.6)
                + timedelta(seconds=60 * lap_no - rng.choice([0, 1e-6]))
            )
            start_ms = 60_030 * lap_no + rng.choice(
                [-2001, -2000, -1, 0, 0, 0, 2000, 4001, 60_030]
            )
            overrides = {
                "race_id": race_id,
                "session_type": session_type,
                "sector1_ms": maybe_corrupt(30_000 + lap_no, 0, INT32_MAX),
                "sector2_ms": maybe_corrupt(40_000 - lap_no),
                "sector3_ms": maybe_corrupt(time_ms - 70_000) if race_id % 13 else None,
                "lap_start_ms": maybe_corrupt(start_ms, INT32_MAX, -INT32_MAX),
                "lap_end_ms": maybe_corrupt(1),
                "track_position": maybe_corrupt(rng.randrange(1, 4), 0, INT32_MAX),
                "compound": rng.choice(COMPOUNDS) if race_id % 17 else None,
                "is_accurate": maybe_corrupt(race_id % 19 > 0, False),
                "ended_at": maybe_corrupt(ended_at),
                "received_at": ended_at
                + timedelta(seconds=rng.choice([1, 60, 60.000001, 9000])),
            }
            time_ms = (
                0
                if (race_id, driver) == (5, "BBB2")
                else maybe_corrupt(time_ms, 0, -1, INT32_MAX)
            )
            rows.append(lap(driver, lap_no, time_ms, **overrides))
    return _with_duplicates(rng, rows)


def _generate_payloads(rng):
    def generate_slot():
        slot_ts = NOON + hours(
            3 * rng.randrange(-5, 3) + rng.choice([0, 0, 0, 0, 0, 2])
        )
        valid_slot = slot(
            slot_ts,
            rng.choice([0, 0.2, 0.74, 0.75, 0.9, 1]),
            rng.choice([-2, 11.5, 30.25]),
        )
        bad_field = rng.choice(
            [
                {"pop": None},
                {"pop": "0.9"},
                {"pop": True},
                {"main": 5},
                {"main": {"temp": "NaN"}},
                {"dt_txt": slot_ts.isoformat()},
                {"dt_txt": f"{slot_ts.date()}"},
                {"dt_txt": f" {slot_ts}"},
                {"dt_txt": "2024-02-30 12:00:00"},
                {"dt_txt": 7},
            ]
        )
        return rng.choices(
            [valid_slot, valid_slot | bad_field, None, 3, [valid_slot]],
            [40, 10, 1, 1, 1],
        )[0]

    contents = MALFORMED_PAYLOADS + [
        json.dumps(
            {"list": [generate_slot() for _ in range(5)], "cnt": 5},
            indent=rng.choice([None, 1]),
        )
        for _ in range(45)
    ]
    rng.shuffle(contents)
    return [
        payload(
            payload_id,
            content,
            NOON + hours(rng.choice([-60, -36, -36, -12, -8, 0])),
            site,
        )
        for payload_id, (content, site) in enumerate(
            zip(contents, rng.choices(SITES, k=99))
        )
    ]


def _generate_requests(rng):
    texts = [
        *EVENT_NAMES,
        "1",
        " 002 ",
        "0",
        "9" * 30,
        "0" * 30 + "3",
        "-1",
        "٣",
        "rng",
        "lakeside",
    ]
    return [
        make_request(
            request_id,
            rng.choice(texts),
            series_id=rng.randrange(1, 5),
            season=rng.randrange(2022, 2025),
            session_type=rng.choice("RRQr"),
        )
        for request_id in range(200)
    ]


def _generate_corrections(rng):
    rows = [
        make_correction(
            correction_id,
            raw_time,
            rng.randrange(1, 11),
            race_id=rng.choice([1, 2, 11]),
            driver=rng.choice(DRIVERS[:2]),
            is_deleted=rng.random() < 0.15,
            issued_at=NOON + hours(rng.randrange(3)),
        )
        for correction_id, raw_time in enumerate([*RAW_LAP_TIMES, None] * 6)
    ]
    return _with_duplicates(rng, rows)
