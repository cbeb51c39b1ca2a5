"""Tests comparing driver ratings with dense, single-machine reference implementations."""

import math
import random
from collections import defaultdict

import numpy as np
import pytest

from lapwise.distributed import joins
from lapwise.operators import teammates
from lapwise.plans import pace, pace_sql, ratings, ratings_sql
from tests.support import (
    assert_tables_equal,
    lap,
    race,
    result,
    collect_sorted_rows,
    make_driver_team,
    sql,
    written_plans,
)


def _least_squares_pace(data_dir):
    log_pace_query = """
        SELECT race_id, driver, ln(avg(lap_time_ms) / 1000) FROM laps
        WHERE session_type = 'R' AND lap_number > 1 AND is_accurate AND lap_time_ms > 0 GROUP BY ALL
    """
    race_ids, driver_names, y = zip(*collect_sorted_rows(sql(data_dir, log_pace_query)))
    races = sorted(set(race_ids))
    drivers = sorted(set(driver_names))
    race_one_hot = np.array(
        [[r == race_id for race_id in races] for r in race_ids], float
    )
    driver_one_hot = np.array(
        [[d == driver for driver in drivers] for d in driver_names], float
    )
    design = np.hstack([driver_one_hot, race_one_hot])
    penalty = np.diag([3.0] * len(drivers) + [0.0] * len(races))
    effects = np.linalg.solve(design.T @ design + penalty, design.T @ np.array(y))
    return list(zip(drivers, driver_one_hot.sum(axis=0), np.exp(effects)))


def _duel_strengths(data_dir):
    duels_query = """
        WITH seats AS (
            FROM race_results JOIN calendar USING (race_id) JOIN driver_team USING (driver, season)
        )
        SELECT a.driver AS winner, b.driver AS loser FROM seats a JOIN seats b USING (race_id, team)
        WHERE a.finish_position < b.finish_position
    """
    pairs = collect_sorted_rows(sql(data_dir, duels_query))
    drivers = sorted({driver for pair in pairs for driver in pair})
    wins = np.zeros((len(drivers), len(drivers)))
    for winner, loser in pairs:
        wins[drivers.index(winner), drivers.index(loser)] += 1
    duel_counts = wins + wins.T
    strength = np.ones(len(drivers))
    prev_strength = 0
    while not np.allclose(strength, prev_strength, rtol=1e-13, atol=0):
        exposure = (duel_counts / (strength[:, None] + strength)).sum(axis=1) + 6 / (
            strength + 1
        )
        prev_strength = strength
        strength = (wins.sum(axis=1) + 3) / exposure
    return list(zip(drivers, duel_counts.sum(axis=1), wins.sum(axis=1), strength))


def _monthly_ratings(data_dir):
    results_query = """
        SELECT date_trunc('month', race_ts)::DATE, race_id, list(driver), list(finish_position)
        FROM race_results JOIN calendar USING (race_id) WHERE finish_position IS NOT NULL
        GROUP BY ALL HAVING count(*) > 1
    """
    races_by_month = defaultdict(list)
    rating = defaultdict(lambda: 1500.0)
    for month, _, drivers, positions in collect_sorted_rows(
        sql(data_dir, results_query)
    ):
        races_by_month[month].append(dict(zip(drivers, positions)))
    for month, races in races_by_month.items():
        residuals_by_driver = defaultdict(list)
        for positions in races:
            for driver, position in positions.items():
                opponents = [other for other in positions if other != driver]
                score = np.mean(
                    [
                        (np.sign(positions[other] - position) + 1) / 2
                        for other in opponents
                    ]
                )
                rating_gap = (
                    np.mean([rating[other] for other in opponents]) - rating[driver]
                )
                residuals_by_driver[driver].append(
                    score - 1 / (1 + 10 ** (rating_gap / 400))
                )
        for driver, residuals in residuals_by_driver.items():
            rating[driver] += 32 * math.fsum(residuals)
            yield driver, month, len(residuals), rating[driver]


def _assert_close(actual_df, expected):
    """Assert that the last column matches to a relative tolerance of 1e-8 and the rest exactly."""
    actual, expected = collect_sorted_rows(actual_df), sorted(expected)
    assert [row[:-1] for row in actual] == [row[:-1] for row in expected]
    assert [row[-1] for row in actual] == pytest.approx(
        [row[-1] for row in expected], rel=1e-8
    )


REFERENCE_IMPLEMENTATIONS = {
    ratings.adjusted_driver_pace: _least_squares_pace,
    ratings.teammate_duel_strength: _duel_strengths,
    ratings.running_driver_rating: _monthly_ratings,
}


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
@pytest.mark.parametrize("data", ["sample_dir", "league_dir", "awkward_dir"])
def test_rating_matches_reference_implementation(spark, request, job, data):
    data_dir = request.getfixturevalue(data)
    _assert_close(job(spark, data_dir), REFERENCE_IMPLEMENTATIONS[job](data_dir))


@pytest.mark.parametrize("job", REFERENCE_IMPLEMENTATIONS, ids=lambda job: job.__name__)
def test_empty_input_returns_no_ratings(spark, empty_dir, job):
    assert job(spark, empty_dir).isEmpty()


def test_large_team_duel_strengths_match_dense_reference(spark, tables):
    rng = random.Random(6)
    teams = {
        f"D{number}": "Privateer" if number < 300 else "Works" for number in range(303)
    }
    data_dir = tables(
        calendar=[race(number) for number in range(4)],
        driver_team=[make_driver_team(driver, team) for driver, team in teams.items()],
        race_results=[
            result(n, driver, rng.randint(1, 40)) for n in range(4) for driver in teams
        ],
    )
    _assert_close(
        ratings.teammate_duel_strength(spark, data_dir), _duel_strengths(data_dir)
    )


def test_small_teams_are_fitted_without_grid_approximation(spark, tables):
    data_dir = tables(
        calendar=[race(number) for number in range(5)],
        driver_team=[make_driver_team(driver, "Works") for driver in "AB"],
        race_results=[result(n, "A", 2) for n in range(5)]
        + [result(n, "B", n + 1) for n in range(5)],
    )
    with written_plans() as plans:
        _assert_close(
            ratings.teammate_duel_strength(spark, data_dir), _duel_strengths(data_dir)
        )
    assert plans and not any("stencil#" in plan for plan in plans)


def test_pace_iterations_avoid_broadcasts_and_support_chunked_races(
    spark, tables, monkeypatch
):
    monkeypatch.setattr(joins, "MAX_LISTED_VALUES", 2)
    drivers_by_race = {1: "ABCDE", 2: "AB", 3: "ACE", 4: "F"}
    data_dir = tables(
        laps=[
            lap(driver, 2, 90_000 + 700 * race_id * position, race_id=race_id)
            for race_id, drivers in drivers_by_race.items()
            for position, driver in enumerate(drivers)
        ]
    )
    with written_plans() as plans:
        _assert_close(
            ratings.adjusted_driver_pace(spark, data_dir), _least_squares_pace(data_dir)
        )
    iteration_plans = [plan for plan in plans if "residual#" in plan]
    assert iteration_plans and not any("Broadcast" in plan for plan in iteration_plans)


def test_teammate_groups_match_sql_for_squads_above_collect_limit(spark, tables):
    rng = random.Random(4)
    teams = ["Privateer"] * 60 + [None, *map(str, range(60))]
    data_dir = tables(
        driver_team=[
            make_driver_team(f"D{number}", rng.choice(teams), season)
            for number in range(220)
            for season in (2022, 2023, 2024)
            if rng.random() < 0.8
        ]
    )
    groups = ratings.teammate_groups(spark, data_dir)
    assert (
        max(collect_sorted_rows(groups, "n_teammates"))[0]
        > teammates.MAX_COLLECTED_SQUAD_SIZE
    )
    assert_tables_equal(groups, sql(data_dir, ratings_sql.TEAMMATE_GROUPS))


def test_chunked_squad_preserves_all_teammate_pairs(spark, tables):
    drivers = [
        f"D{number}" for number in range(2 * teammates.MAX_COLLECTED_SQUAD_SIZE + 1)
    ]
    data_dir = tables(
        calendar=[race()],
        driver_team=[make_driver_team(driver, "Privateer") for driver in drivers],
        laps=[
            lap(driver, 2, 90_000 + number % 7) for number, driver in enumerate(drivers)
        ],
    )
    assert_tables_equal(
        pace.teammate_deltas(spark, data_dir), sql(data_dir, pace_sql.TEAMMATE_DELTAS)
    )
