"""Jobs keep every row that belongs to their result, and none that does not."""

import datetime as dt

import pytest

from parlay.functions.tennis import set_score_columns
from parlay.operators.types import narrowest_types
from parlay.ml.prepare import split_by_rows
from parlay.plans import tennis
from parlay.sources.college import matchup_columns

BARS = ("fetch_id long, symbol string, bar_date string, open string, high string, low string, close string, "
        "adjusted_close string, volume string, fetched_at timestamp")
ENVELOPES = ("fetch_id long, source string, item_id string, pass_no byte, requested_at timestamp, status_code short, "
             "error_message string, note string, information string, record_count int")


def bar(fetch, symbol, day, close="10"):
    return (fetch, symbol, day, "10", "11", "9", close, "10", "5", dt.datetime(2026, 1, fetch))


def test_undated_rows_are_in_one_of_both_splits(spark):
    rows = [(None if at % 7 == 0 else dt.date(2026, 1, 1 + at % 20), at) for at in range(100)]
    found = split_by_rows(spark.createDataFrame(rows, "day date, id int"), ["day", "id"], 0.2, min_rows=10)
    assert found.where("is_test is null").count() == 0 and found.where("is_test").count() == 20


def test_schedule_ends_before_its_last_day(spark):
    book = [("k", "Book", [("h2h",)])]
    events = [(day, "tennis_atp", "ATP", f"2026-06-{day}T15:00:00Z", "A", "B", book, dt.datetime(2026, 5, 1))
              for day in ("08", "09", "10")]
    found = tennis.schedule_table(spark.createDataFrame(
        events, "id string, sport_key string, sport_title string, commence_time string, home_team string, "
                "away_team string, bookmakers array<struct<key: string, title: string, markets: array<struct<key: string>>>>, "
                "fetched_at timestamp"), "America/New_York", "2026-05-27", 14)
    assert [row.LABEL_SOURCE_EVENT_ID for row in found.collect()] == ["08", "09"]


def test_a_player_whose_only_records_are_new_is_refreshed(spark):
    records = spark.createDataFrame(
        [(1, dt.datetime(2026, 5, 1), "2026-01-01", "complete", 1, 2), (3, dt.datetime(2026, 6, 2), "2026-01-01", "complete", 3, 4)],
        "fetched_for long, fetched_at timestamp, date string, complete string, player1Id long, player2Id long")
    ranked = spark.createDataFrame([("atp", 1, 1), ("atp", 3, 2)], "division string, player_id long, position int")
    cached, _ = tennis.split_cache(records, "2026-06-01")
    work = tennis.refresh_worklist(cached, ranked, "2026-05-30", "2026-06-01").collect()
    assert [(row.player_id, row.reason) for row in work] == [(3, "no_history")]


def test_tied_sets_count_for_the_loser(spark):
    rows = spark.createDataFrame([("6-2 3-3 ret.", True), ("4-4 2-6", False)], "r string, p1 boolean")
    found = rows.select(*[column.alias(name) for name, column in set_score_columns("r", "p1").items()]).collect()
    assert [(row.WSETS, row.LSETS) for row in found] == [(1.0, 1.0), (1.0, 1.0)]


def test_ranks_are_cut_only_at_word_starts(spark):
    games = spark.createDataFrame([("UNR at Beta",), ("NR Gamma vs. 12 Delta",), ("A@B at C",)], "Game string")
    found = games.select(*[column.alias(name) for name, column in matchup_columns("Game", []).items()]).collect()
    assert [(row.AWAY, row.HOME) for row in found] == [("UNR", "Beta"), ("Gamma", "Delta"), ("A@B", "C")]


def test_long_ids_keep_their_type(spark):
    table = spark.sql("select cast(18446744073709551615 as decimal(20,0)) as id, cast(7 as decimal(20,0)) as small, 2.5D as x")
    found = {row.column_name: row.compact_type for row in narrowest_types(table).collect()}
    assert found == {"id": "decimal(20,0)", "small": "tinyint", "x": "float"}
