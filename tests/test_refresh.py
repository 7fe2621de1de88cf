"""Refresh runs that read their own state, versioned tables and player histories, on made-up matches."""

import datetime as dt
import os

import pytest

from parlay.plans import tennis
from parlay.session import fresh_work_path

MATCHES = ("division string, fetched_for long, fetched_at timestamp, id long, date string, complete string, "
           "player1Id long, player2Id long")


def match(number, date, players, complete=None, division="atp", fetched_for=1):
    return (division, fetched_for, dt.datetime(2026, 5, 1), number, date, complete, *players)


@pytest.fixture(scope="module")
def landed(spark):
    return spark.createDataFrame([
        match(1, "2026-06-01T10:00", (1, 2), division=" ATP"), match(2, "2026-06-03", (3, 9)), match(3, "2026-06-06", (4, 1)),
        match(4, "2026-06-01", (4, 5), complete="x"), match(5, "bad", (5, 6)), match(6, "2026-06-01", (1, 2), division="wta")],
        MATCHES)


@pytest.fixture(scope="module")
def ranked(spark):
    return spark.createDataFrame([("atp", n, n) for n in range(1, 6)] + [("wta", 7, 1)],
                                 "division string, player_id long, position int")


def refreshed(spark, landed, ranked, root, day):
    return sorted((row.division, row.player_id, row.reason)
                  for row in tennis.refresh_day(spark, landed, ranked, root, day, 5).collect())


def test_each_run_refreshes_players_with_fixtures_since_the_last_one(spark, landed, ranked):
    root = fresh_work_path(spark, "refresh")
    assert len(refreshed(spark, landed, ranked, root, "2026-06-01")) == 6
    assert refreshed(spark, landed, ranked, root, "2026-06-01") == []
    assert refreshed(spark, landed, ranked, root, "2026-06-02") == [("atp", 1, "fixture"), ("atp", 2, "fixture")]
    # Match 3 lies beyond the fixtures that the run of June 2 saved up to the day before this one.
    assert refreshed(spark, landed, ranked, root, "2026-06-05") == [("atp", 3, "fixture")]


def test_player_rows_know_earlier_days_only(spark):
    def day(n):
        return dt.date(2026, 1, n)

    feed = spark.createDataFrame([
        (1, day(1), "atp", "COMPLETED", "A", "B"), (2, day(3), "atp", "RETIRED", "B", "A"), (3, day(3), "atp", "COMPLETED", "A", "C"),
        (4, day(9), "atp", "INCOMPLETE", "A", "B"), (5, day(9), "wta", "COMPLETED", "A", "B"), (6, None, "atp", "COMPLETED", "A", "B"),
        (7, day(2), "atp", "COMPLETED", "UNKNOWN", "B"), (8, day(2), "atp", "COMPLETED", "A", "A")],
        "LABEL_SOURCE_MATCH_ID long, LABEL_DATE date, CATEGORY_DIVISION string, CATEGORY_STATUS string, SERIES_WINNER string, "
        "SERIES_LOSER string")
    found = {(row.LABEL_SOURCE_MATCH_ID, row.SERIES_PLAYER): row for row in tennis.player_training_table(feed).collect()}
    assert len(found) == 10
    known = {key: (row.FEATURE_MATCH_COUNT, row.FEATURE_DAYS_SINCE_LAST_MATCH, row.FEATURE_H2H_WINS, row.FEATURE_H2H_LOSSES,
                   row.TARGET_WIN) for key, row in found.items()}
    assert known[1, "A"] == (0, None, 0, 0, 1.0) and known[5, "B"] == (0, None, 0, 0, 0.0)
    assert known[2, "A"] == (1, 2, 1, 0, 0.0) and known[2, "B"] == (1, 2, 0, 1, 1.0)
    assert known[3, "A"] == (1, 2, 0, 0, 1.0)
    assert known[4, "A"] == (3, 6, 1, 1, None) and known[4, "B"] == (2, 6, 1, 1, None)
    decay = 1 - 2 / 7
    assert found[2, "A"].FEATURE_WIN_EWM_S == found[3, "A"].FEATURE_WIN_EWM_S == 1
    assert found[4, "A"].FEATURE_WIN_EWM_S == pytest.approx((decay**2 + 1) / (decay**2 + decay + 1))
    assert found[1, "A"].FEATURE_WIN_EWM_S is None
