"""Synthetic league data whose lap times follow a known formula, giving models a learnable signal.

Lap time is the circuit's base time scaled by driver, team and rain factors.
The data includes occasional nulls, invalid values, duplicate rows and new drivers.
"""

import random
from collections import defaultdict
from datetime import datetime
from itertools import count, product

from tests.support import (
    hours,
    lap,
    make_qualifying_entry,
    payload,
    race,
    result,
    make_driver_team,
    slot,
)

SEASONS = [2022, 2023, 2024, 2025]
ROUNDS = [1, 2]
FIELD_SIZE = 10


def tables(n_series, seed=1):
    rng = random.Random(seed)
    rows = defaultdict(list)
    race_ids = count(1)
    for series_id in range(n_series):
        base_lap_s = {round_no: rng.uniform(70, 120) for round_no in ROUNDS}
        drivers = [f"S{series_id}D{index}" for index in range(FIELD_SIZE)]
        driver_effects = defaultdict(lambda: rng.gauss(0, 0.01))
        for season in SEASONS:
            drivers[rng.randrange(FIELD_SIZE)] = f"S{series_id}N{season}"
            pace_factors = {
                d: 1 + driver_effects[d] + 0.005 * (n // 2)
                for n, d in enumerate(drivers)
            }
            rows["driver_team"] += [
                make_driver_team(
                    driver, _maybe_corrupt(rng, f"S{series_id}T{index // 2}"), season
                )
                for index, driver in enumerate(drivers)
            ]
            for round_no in ROUNDS:
                event = race(
                    next(race_ids),
                    series_id=series_id,
                    season=season,
                    round_no=round_no,
                    circuit=f"S{series_id}C{round_no}",
                    track_km=_maybe_corrupt(rng, base_lap_s[round_no] / 18, 0.0),
                    weather_site=f"S{series_id}",
                    race_ts=datetime(
                        season, 4 + round_no * (series_id % 2), round_no, 12
                    ),
                )
                _add_weekend(rng, rows, event, base_lap_s[round_no], pace_factors)
    return rows


def _maybe_corrupt(rng, value, *bad_values):
    return value if rng.random() < 0.96 else rng.choice([None, *bad_values])


def _add_weekend(rng, rows, event, base_lap_s, pace_factors):
    race_id = event["race_id"]
    race_ts = event["race_ts"]
    rain_prob = rng.choice([0, 0.1, 0.3, 0.9])
    forecast = _maybe_corrupt(
        rng, [slot(race_ts, rain_prob, rng.randrange(10, 30))], "{"
    )
    rows["calendar"].append(event)
    rows["forecast_payloads"].append(
        payload(race_id, forecast, race_ts - hours(9), event["weather_site"])
    )
    first_race_id = race_id - (race_id - 1) % (len(SEASONS) * len(ROUNDS))
    rows["session_pairs"].append(
        {
            "race_id": race_id,
            "wet_race_id": first_race_id + len(ROUNDS),
            "dry_race_id": first_race_id,
        }
    )
    rows["team_points"] += [
        {
            "race_id": race_id,
            "team": f"S{event['series_id']}T{team}",
            "points": 100 - 20 * team,
        }
        for team in range(FIELD_SIZE // 2)
    ]
    race_pace = {
        driver: factor + rng.gauss(0, 0.003) for driver, factor in pace_factors.items()
    }
    for position, driver in enumerate(sorted(race_pace, key=race_pace.get), 1):
        qualifying_s = _maybe_corrupt(
            rng, 0.95 * base_lap_s * pace_factors[driver], 0.0, float("nan")
        )
        rows["qualifying"].append(
            make_qualifying_entry(
                len(rows["qualifying"]), driver, qualifying_s, race_id
            )
        )
        rows["race_results"].append(
            result(race_id, driver, _maybe_corrupt(rng, position), rng.randint(1, 9))
        )
    for driver, lap_no in product(race_pace, [2, 3]):
        time_ms = round(1000 * base_lap_s * race_pace[driver] * (1 + 0.02 * rain_prob))
        lap_row = lap(driver, lap_no, _maybe_corrupt(rng, time_ms), race_id=race_id)
        rows["laps"] += [lap_row] * rng.choice([1, 1, 1, 2])
