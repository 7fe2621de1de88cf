"""Training tables: features known before the day, class labels, and checks before publishing."""

import datetime as dt

import pytest

from parlay.ml.prepare import bucket_labels
from parlay.plans import model_queries
from parlay.plans import college

GAMES = ("file_name string, line_no int, LABEL_DATE date, AWAY string, HOME string, AWAYSCORE smallint, "
         "HOMESCORE smallint, IS_COMPLETE tinyint, IS_NEUTRAL tinyint")
NAMES = [("a.", "A"), ("B", "B"), ("C", "C"), ("?", "")]


def day(n: int) -> dt.date:
    return dt.date(2025, 1, n)


@pytest.fixture(scope="module")
def college_rows(spark):
    games = [
        ("f", 1, day(1), "B", "a.", 60, 70, 1, 0),      # A +10
        ("f", 2, day(3), "a.", "C", 80, 60, 1, 1),      # A +20
        ("f", 3, day(3), "B", "a.", 90, 60, 1, 0),      # A -30, on the same day
        ("f", 4, day(4), "C", "a.", None, 60, 1, 0),    # no score
        ("schedule", None, day(6), "a.", "B", 0, 0, 0, 0),
        ("f", 5, None, "B", "a.", 60, 70, 1, 0),        # dropped: no date
        ("f", 6, day(5), "?", "a.", 60, 70, 1, 0),      # dropped: no name
    ]
    rows = college.team_games(spark.createDataFrame(games, GAMES),
                              spark.createDataFrame(NAMES, "raw_name string, canonical_name string"))
    return college.team_training_table(rows).collect()


def test_college_form_uses_earlier_days_only(college_rows):
    a = {(r.LABEL_DATE.day, r.LABEL_SOURCE_LINE): r for r in college_rows if r.SERIES_TEAM == "A"}
    assert sorted(a, key=str) == sorted([(1, 1), (3, 2), (3, 3), (4, 4), (6, None)], key=str)
    assert a[1, 1].FEATURE_DELTA_SCORE_EWM_S is None and a[1, 1].FEATURE_DAYS_SINCE_LAST_MATCH is None
    for line in (2, 3):
        assert a[3, line].FEATURE_DELTA_SCORE_EWM_S == pytest.approx(10)
        assert a[3, line].FEATURE_DAYS_SINCE_LAST_MATCH == 2
    b = 1 - 2 / 7
    form = (10 * b * b + 20 * b - 30) / (b * b + b + 1)
    assert a[4, 4].FEATURE_DELTA_SCORE_EWM_S == pytest.approx(form)
    assert a[6, None].FEATURE_DELTA_SCORE_EWM_S == pytest.approx(form)
    assert a[6, None].FEATURE_DAYS_SINCE_LAST_MATCH == 2


def test_college_rows_of_games_without_scores(college_rows):
    assert len(college_rows) == 10
    scheduled = [r for r in college_rows if r.IS_COMPLETE == 0]
    assert {(r.SERIES_TEAM, r.IS_HOME) for r in scheduled} == {("A", 0), ("B", 1)}
    assert all(r.LABEL_SOURCE_FILE is None and r.TARGET_DELTA_SCORE is None and r.TARGET_TYPE_DELTA_SCORE == -1
               for r in scheduled)
    won = next(r for r in college_rows if r.SERIES_TEAM == "A" and r.LABEL_SOURCE_LINE == 1)
    assert (won.TARGET_DELTA_SCORE, won.TARGET_TOTAL_SCORE, won.SERIES_CONTRA) == (10, 130, "B")


def test_bucket_labels_name_each_class_once(spark):
    table = spark.createDataFrame([(0, "LTE_0", 2, "POS_Q02"), (0, "LTE_0", -1, None), (None, None, 2, "POS_Q02")],
                                  "TARGET_TYPE_X int, TARGET_CLASS_X string, TARGET_TYPE_Y int, TARGET_CLASS_Y string")
    assert sorted(tuple(r) for r in bucket_labels(table).collect()) == [("X", 0, "LTE_0"), ("Y", 2, "POS_Q02")]


def test_football_test_rows_are_the_last_by_date(spark, sf001):
    rows = model_queries.split_by_rows(spark, sf001).toPandas()
    test = rows[rows.is_test]
    assert len(test) == round(0.2 * len(rows)) and rows[~rows.is_test].LABEL_DATE.max() <= test.LABEL_DATE.min()
