"""Team ratings against a dense least-squares solution, on made-up games."""

import numpy as np
import pytest

from parlay.plans.college_ratings import team_ratings

GAMES = "CATEGORY_SEASON int, HOME string, AWAY string, HOMESCORE smallint, AWAYSCORE smallint, IS_NEUTRAL tinyint"


@pytest.fixture(scope="module")
def names(spark):
    return spark.createDataFrame([(f"T{n}", f"TEAM {n}") for n in range(9)] + [("OLD0", "TEAM 0"), (" ", "")],
                                 "raw_name string, canonical_name string")


def rated(spark, names, games):
    return {(r.season, r.team): r for r in team_ratings(spark.createDataFrame(games, GAMES), names).collect()}


def test_ratings_equal_a_dense_solution(spark, names):
    chance = np.random.default_rng(4)
    games = []
    for _ in range(60):
        home, away = chance.choice(9, 2, replace=False)
        games.append((2020, f"T{home}", f"T{away}", int(chance.integers(50, 99)), int(chance.integers(50, 99)), int(chance.integers(2))))
    left_out = [(None, "T1", "T2", 90, 1, 0), (2020, "T1", "T2", None, 1, 0), (2020, "T0", "OLD0", 90, 1, 0),
                (2020, "T1", " ", 90, 1, 0), (2020, None, "T1", 90, 1, 0)]
    neutral = [(2021, "T1", "T2", 70, 60, 1), (2021, "T1", "T2", 70, 60, 1)]
    found = rated(spark, names, games + left_out + neutral)

    rows, margins = np.zeros((len(games) + 9, 10)), np.zeros(len(games) + 9)
    for at, (_, home, away, made, gave, is_neutral) in enumerate(games):
        rows[at, [int(home[1]), int(away[1]), 9]] = 1, -1, 1 - is_neutral
        margins[at] = made - gave
    rows[len(games):, :9] = np.eye(9)
    wanted = np.linalg.lstsq(rows, margins, rcond=None)[0]
    for team in range(9):
        own = found[2020, f"TEAM {team}"]
        assert (own.rating, own.home_advantage) == pytest.approx((wanted[team], wanted[9]), abs=1e-8)
        each = [(g[3] - g[4]) * (1 if g[1] == f"T{team}" else -1) for g in games if f"T{team}" in g[1:3]]
        assert (own.games, own.mean_margin) == (len(each), pytest.approx(np.mean(each)))
    # Two neutral games won by 10: 2 (10 - 2r) = r.
    assert found[2021, "TEAM 1"].rating == pytest.approx(4) and found[2021, "TEAM 1"].home_advantage == 0
    swapped = rated(spark, names, [(2021, "T1", "T2", 70, 60, 1), (2021, "T2", "T1", 60, 70, 1)])
    assert swapped[2021, "TEAM 2"].rating == pytest.approx(-4)


def test_no_games_give_no_ratings(spark, names):
    assert rated(spark, names, []) == {}
