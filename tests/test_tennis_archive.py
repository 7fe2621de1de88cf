"""Season sheets, repaired dates and player links, on made-up matches."""

import datetime as dt

import pytest
from parlay.plans import tennis_archive

SHEETS = "file_name string, row_no int, Location string, Tournament string, Date string, Round string, Winner string, Loser string"
ALIASES = [("location", "PORT ALBA", "ALBA"), ("tournament", "BANK ALBA OPEN", "ALBA OPEN"),
           ("tournament", "ALBA OPEN", "ALBA CUP"), ("round", "THE FINAL", "FINAL")]


@pytest.fixture(scope="module")
def aliases(spark):
    return spark.createDataFrame(ALIASES, "field string, raw string, canonical string")


@pytest.fixture(scope="module")
def sheet_rows(spark):
    def row(file, number, place, title, date, winner="Berg A.", loser="Lund B.", round_name=" The Final "):
        return (f"{file}.csv", number, place, title, date, round_name, winner, loser)

    rows = [
        row("men/2019_000", 1, "Alba", "Alba Cup", "2019-05-03"),
        row("men/2020_000", 1, "Port Alba", "Bank Alba Open", "2020-05-02"),
        row("men/2020_000", 2, "Alba", "Bank Alba Open", None, "BERG A.", " Lund B. "),
        row("women/2020_000", 1, "Alba", "Bank Alba Open", "2020-02-30", "Øst C.", "Van De Berg A."),
        row("women/2020_000", 2, "Port Alba", "Bank Alba Open", "2020-05-04", "Øst C.", None),
        row("men/2021_000", 1, "Alba", "Alba Open", "n/a", "Berg A.", "Berg A."),
        row("men/2021_000", 2, "Alba", "Bank Alba Open", "", None, " "),
        row("men/2021_000", 3, None, None, "31/12/2021"),
        row("men/2022_000", 1, None, " ", "2022-01-01"),
    ]
    return spark.createDataFrame(rows + rows[:3], SHEETS)


def test_missing_dates_follow_the_last_date_of_their_event(sheet_rows, aliases):
    repaired = tennis_archive.repair_dates(tennis_archive.season_sheets(sheet_rows, aliases))
    found = sorted((r.LABEL_SEASON, r.CATEGORY_DIVISION, r.CATEGORY_TOURNAMENT, str(r.LABEL_DATE), r.IS_DATE_REPAIRED)
                   for r in repaired.collect())
    assert found == [
        (2019, "ATP", "ALBA CUP", "2019-05-03", 0),
        (2020, "ATP", "ALBA OPEN", "2020-05-02", 0),
        (2020, "ATP", "ALBA OPEN", "2020-05-05", 1),
        (2020, "WTA", "ALBA OPEN", "2020-05-04", 0),
        (2020, "WTA", "ALBA OPEN", "2020-05-05", 1),
        # An alias is applied once, so ALBA OPEN itself is the cup, last played in 2019.
        (2021, "ATP", "ALBA CUP", "2019-05-04", 1),
        (2021, "ATP", "ALBA OPEN", "2020-05-05", 1),
        (2021, "ATP", "UNKNOWN", "None", 0),
        (2022, "ATP", "UNKNOWN", "2022-01-01", 0)]


def test_archive_holds_every_sheet_match_and_the_schedule(spark, sheet_rows, aliases):
    events = spark.createDataFrame(
        [("e1", "2026-06-01T18:00:00Z", "Ana Berg", "Bo Lund", dt.datetime(2026, 5, 30), "tennis_atp", "ATP",
          [("b", "Book", [("h2h",)])])],
        "id string, commence_time string, home_team string, away_team string, fetched_at timestamp, sport_key string, "
        "sport_title string, bookmakers array<struct<key:string,title:string,markets:array<struct<key:string>>>>")
    table = tennis_archive.archive_table(sheet_rows, aliases, events, "America/New_York", "2026-06-01", 1)
    assert table.columns == [c for prefix in ("LABEL_", "FEATURE_", "IS_", "CATEGORY_", "SERIES_")
                             for c in sorted(table.columns) if c.startswith(prefix)]
    assert table.count() == 10
    scheduled = table.where("IS_COMPLETE = 0").collect()
    assert [(r.SERIES_WINNER, r.SERIES_LOSER, r.CATEGORY_DIVISION) for r in scheduled] == [("BERG A", "LUND B", "ATP")]
    ids = {r.SERIES_WINNER_ID for r in table.where("SERIES_WINNER = 'BERG A'").collect()}
    assert ids == {scheduled[0].SERIES_WINNER_ID}
    assert {r.CATEGORY_ROUND for r in table.where("IS_COMPLETE = 1").collect()} == {"FINAL"}


def test_sheet_players_are_linked_where_one_feed_player_has_their_name(spark, sheet_rows):
    feed = spark.createDataFrame(
        [("atp", 1, "Ana Berg"), ("ATP ", 1, "ANA  BERG"), ("atp", 2, "Bo Lund"), ("atp", 3, "Bea Lund"),
         ("wta", 4, "Ana Van De Berg"), ("wta", 5, "cleo ost"), ("atp", None, "Ana Berg"), ("atp", 6, None), ("atp", 7, " ")],
        "division string, player_id long, name string")
    linked = {tuple(r) for r in tennis_archive.link_players(sheet_rows, feed).collect()}
    assert linked == {("ATP", "BERG A", 6, 1, 1), ("ATP", "LUND B", 5, 2, None),
                      ("WTA", "OST C", 2, 1, 5), ("WTA", "VANDE A", 1, 1, 4)}
