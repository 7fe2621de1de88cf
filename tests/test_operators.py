"""Operators on small rows built here, checked against brute-force Python results.

The rows include the awkward cases the feeds contain: nulls, repeated keys,
ties, blanks and a value that fills a third of a column.
"""

import math
import random

import numpy as np
import pandas as pd
import pytest
from pyspark.sql import functions as F

from parlay.functions.numbers import log_ratio, parse_amount, parse_decimal
from parlay.functions.tennis import court_surface, set_score_columns
from parlay.ml.prepare import split_by_rows
from parlay.operators.buckets import bucket_columns, collect_edges, exact_quantile_edges
from parlay.operators.form import add_prior_ewm
from parlay.operators.names import containment_candidates
from parlay.operators.series import pivot_on_date
from parlay.sources.college import status_flags


def test_ewm_matches_worked_example(spark):
    # Span 6 on 2, 0, null, 3, 1, null gives null, 2, 0.833333, 0.833333, 1.807339, 1.495495.
    rows = [("A", i, v) for i, v in enumerate([2.0, 0.0, None, 3.0, 1.0, None])]
    df = spark.createDataFrame(rows, "team string, pos int, x double")
    out = add_prior_ewm(df, ["team"], ["pos"], ["x"], 6, 16).orderBy("pos").collect()
    got = [r["x_EWM_S"] for r in out]
    want = [None, 2.0, 0.833333, 0.833333, 1.807339, 1.495495]
    for g, w in zip(got, want):
        assert (g is None and w is None) or abs(g - w) < 1e-6


def test_ewm_matches_pandas_with_long_null_runs(spark):
    rnd = random.Random(7)
    rows = []
    for team in ["A", "B", "C"]:
        for i in range(700):
            v = None if (i % 97) < 40 or rnd.random() < 0.2 else rnd.uniform(-3, 3)
            rows.append((team, i, v))
    df = spark.createDataFrame(rows, "team string, pos int, x double")
    got = add_prior_ewm(df, ["team"], ["pos"], ["x"], 6, 16).toPandas().sort_values(["team", "pos"])
    pdf = pd.DataFrame(rows, columns=["team", "pos", "x"]).sort_values(["team", "pos"])
    for span, suffix in ((6, "S"), (16, "L")):
        want = pdf.groupby("team")["x"].transform(
            lambda s, sp=span: s.shift(1).ewm(span=sp, min_periods=1, ignore_na=True).mean())
        np.testing.assert_allclose(got[f"x_EWM_{suffix}"].to_numpy(float), want.to_numpy(float),
                                   rtol=1e-9, atol=1e-12)


def test_quantile_edges_match_numpy_with_a_hot_value(spark):
    rnd = random.Random(3)
    values = [1.5] * 3000 + [rnd.uniform(-1, 5) for _ in range(6000)] + [float("nan"), float("inf"), None] * 5
    rows = [("g", i, v) for i, v in enumerate(values)]
    df = spark.createDataFrame(rows, "g string, k int, x double")
    edges = collect_edges(exact_quantile_edges(df, ["g"], "x", 9, tiebreak_cols=["k"], partitions=7), "g")["g"]
    pos = np.array([v for v in values if v is not None and np.isfinite(v) and v > 0])
    want = np.quantile(pos, [i / 9 for i in range(1, 9)])
    np.testing.assert_allclose(edges, want, rtol=1e-12)


def test_bucket_rules(spark):
    df = spark.createDataFrame([(None,), (float("nan"),), (float("inf"),), (-1.0,), (0.0,), (1.0,), (2.0,), (9.0,)],
                               "x double")
    cols = bucket_columns("x", "X", [1.0, 2.0], 3)
    out = df.select("x", *[c.alias(k) for k, c in cols.items()]).collect()
    types = [r["TARGET_TYPE_X"] for r in out]
    assert types == [-1, -1, -1, 0, 0, 2, 3, 3]
    for r in out:
        ones = sum(r[f"TARGET_BUCKET_X_{i:02d}"] for i in range(4))
        assert ones == (0 if r["TARGET_TYPE_X"] == -1 else 1)
    assert out[5]["TARGET_CLASS_X"] == "POS_Q02" and out[3]["TARGET_CLASS_X"] == "LTE_0"


def test_containment_candidates_match_brute_force(spark):
    known = ["DE MINAUR A", "DEL POTRO J", "ALCARAZ C", "ANDERSON K", "A", "MEDVEDEV D", "SINNER J"]
    unknown = ["DE MINAUR", "ALCA", "  MED  VED", "A", "ZZZ", "", "DEL"]
    kdf = spark.createDataFrame([(k,) for k in known], "known_name string")
    udf_ = spark.createDataFrame([(u,) for u in unknown], "unknown_name string")
    got = {(r[0], r[1]) for r in containment_candidates(udf_, "unknown_name", kdf, "known_name").collect()}
    want = set()
    for u in unknown:
        tokens = u.split()
        if not tokens:
            continue
        for k in known:
            if tokens[0] in k:
                want.add((u, k))
    assert got == want


def test_set_scores_and_courts(spark):
    df = spark.createDataFrame([("6-4 6-7(5) 7-5", True), ("6-4 6-7(5) 7-5", False), ("6-2 2-2 ret.", True),
                                ("w/o", True), ("", True), (None, True)], "r string, p1 boolean")
    out = df.select(*[c.alias(k) for k, c in set_score_columns("r", "p1").items()]).collect()
    assert (out[0]["WSETS"], out[0]["LSETS"], out[0]["STATUS"]) == (2.0, 1.0, "COMPLETED")
    assert (out[1]["W1"], out[1]["L1"]) == (4.0, 6.0)
    # A set broken off at 2-2 counts for the loser.
    assert (out[2]["WSETS"], out[2]["LSETS"], out[2]["STATUS"]) == (1.0, 1.0, "RETIRED")
    assert out[3]["STATUS"] == "WALKOVER" and out[3]["WSETS"] is None
    assert out[4]["STATUS"] == "INCOMPLETE" and out[5]["STATUS"] == "INCOMPLETE"
    courts = spark.createDataFrame([("Clay",), ("Indoor Hard",), ("Carpet",), ("",), (None,)], "c string")
    got = [(r[0], r[1]) for r in courts.select(*[v for v in court_surface("c").values()]).collect()]
    assert got == [("CLAY", 0), ("HARD", 1), ("CARPET", 1), ("", 0), (None, 0)]


def test_status_flags(spark):
    df = spark.createDataFrame([("",), ("N",), ("2N",), ("1",), (None,)], "s string")
    got = [(r[0], r[1]) for r in df.select(*[v for v in status_flags("s").values()]).collect()]
    assert got == [(0, 0.0), (1, 0.0), (1, 2.0), (0, 1.0), (0, 0.0)]


def test_numbers(spark):
    df = spark.createDataFrame([("$1,250,000",), ("-5",), ("1.000.000",), ("NaN",), ("1e400",), (" 2.5 ",), ("1d",)],
                               "t string")
    out = df.select(parse_amount("t").alias("a"), parse_decimal("t").alias("d"),
                    log_ratio(parse_decimal("t"), F.lit(1.0)).alias("l")).collect()
    assert [r["a"] for r in out[:3]] == [1250000.0, 5.0, None]
    assert [r["d"] for r in out] == [None, -5.0, None, None, None, 2.5, None]
    assert out[1]["l"] is None and math.isclose(out[5]["l"], math.log(2.5))


def test_split_by_rows_matches_sorted_tail(spark):
    rows = [(f"2024-01-{1 + i % 9:02d}", f"m{i % 13}", f"t{i}") for i in range(101)]
    df = spark.createDataFrame(rows, "d string, m string, t string")
    got = {r["t"] for r in split_by_rows(df, ["d", "m", "t"], 0.2).where("is_test").collect()}
    want = {t for _, _, t in sorted(rows)[-20:]}
    assert got == want


@pytest.mark.parametrize("partitions", [1, 6])
def test_dedupe_does_not_depend_on_partitioning(spark, partitions):
    from parlay.operators.dedupe import keep_by_order

    rows = [(k % 5, k, f"v{k}") for k in range(60)] + [(0, 59, "tie-a"), (0, 59, "tie-b")]
    df = spark.createDataFrame(rows, "key int, t int, v string").repartition(partitions)
    got = {r["key"]: r["v"] for r in keep_by_order(df, ["key"], ["t", "v"]).collect()}
    assert got == {0: "tie-b", 1: "v56", 2: "v57", 3: "v58", 4: "v59"}


def test_fill_values_median_and_mode(spark):
    from parlay.ml.prepare import fill_values

    rows = [(1.0, "b"), (4.0, "a"), (None, "b"), (2.0, None), (10.0, "a"), (3.0, "c")]
    df = spark.createDataFrame(rows, "x double, c string")
    got = {r["column_name"]: (r["fill_number"], r["fill_text"]) for r in fill_values(df, ["x"], ["c"]).collect()}
    assert got["x"][0] == 3.0
    assert got["c"][1] == "a"


def test_series_sources_and_aliases(spark):
    from parlay.operators.names import apply_alias_table
    from parlay.plans.market import resolve_series_sources

    ids = spark.createDataFrame([("bmk ",), ("BMK",), ("RATE3M",), ("BOTH",), ("NONE",), (" ",), (None,)], "item_id string")
    prices = spark.createDataFrame([("BMK",), ("BOTH",)], "symbol string")
    macro = spark.createDataFrame([("RATE3M",), ("BOTH",)], "series_id string")
    got = [tuple(r) for r in resolve_series_sources(ids, prices, macro).orderBy("item_id").collect()]
    assert got == [("BMK", "price"), ("BOTH", "ambiguous"), ("NONE", "unresolved"), ("RATE3M", "macro")]
    games = spark.createDataFrame([(" queens club ", "r1"), ("Paris", None)], "location string, round string")
    aliases = spark.createDataFrame([("location", "QUEENS CLUB", "LONDON"), ("round", "R1", "FIRST")],
                                    "field string, raw string, canonical string")
    out = {tuple(r) for r in apply_alias_table(games, aliases, ["location", "round"]).collect()}
    assert out == {("LONDON", "FIRST"), ("PARIS", None)}


def test_schedule_matchups(spark):
    from parlay.sources.college import schedule_matchups

    # Made-up schedule lines in the feed's format.
    rows = [("2026-06-01", "12 Alpha at 7 Beta ACC"), ("2026-06-01", "NR Gamma vs. Delta-T"),
            ("2026-06-02", "St. Eta vs. 25 Theta's Big East-T"), ("2026-06-03", "Iota at NR Kappa A&M MVC NCAA")]
    df = spark.createDataFrame(rows, "schedule_date string, Game string")
    got = [(r["AWAY"], r["HOME"], r["IS_NEUTRAL"])
           for r in schedule_matchups(df, ["ACC", "BIG EAST", "MVC"]).collect()]
    assert got[0] == ("Alpha", "Beta", 0)
    assert got[1] == ("Gamma", "Delta", 1)
    assert got[2] == ("St. Eta", "Theta's", 1)
    assert got[3][0] == "Iota" and got[3][2] == 0


def test_resolve_names_aliases_latest_names_and_new_ids(spark):
    from parlay.plans.college import resolve_names

    # Made-up team reference: team 10 renamed in 2021, team 20 unchanged.
    seasons = spark.createDataFrame(
        [(2020, "Old Alpha", 10), (2021, "Alpha State", 10), (2020, "Beta", 20), (2021, None, 20)],
        "SEASON int, TEAMNAME string, TEAMID bigint")
    aliases = spark.createDataFrame([("ALPHA ST", "ALPHA STATE")], "TEAMNAME string, CANONICALNAME string")
    raw = spark.createDataFrame([("Alpha St.",), ("Beta*",), ("Zeta",), ("Eta 2",), ("Beta*",), (None,),
                                 ("old alpha",)],
                                "raw_name string")
    got = {r["raw_name"]: (r["canonical_name"], r["team_id"], r["matched"])
           for r in resolve_names(raw, seasons, aliases).collect()}
    assert got["Alpha St."] == ("ALPHA STATE", 10, True)
    assert got["Beta*"] == ("BETA", 20, True)
    assert got["Eta 2"] == ("ETA", 21, False)
    assert got["Zeta"] == ("ZETA", 22, False)
    assert got["old alpha"] == ("ALPHA STATE", 10, True)
    assert len(got) == 5


def test_enrich_both_sides_with_misses(spark):
    from parlay.plans.college import enrich_both_sides

    games = spark.createDataFrame([(2021, "Alpha St.", "Beta*"), (2022, "Alpha St.", "Zeta")],
                                  "CATEGORY_SEASON int, AWAY string, HOME string")
    resolved = spark.createDataFrame([("Alpha St.", "ALPHA STATE", 10), ("Beta*", "BETA", 20), ("Zeta", "ZETA", 21)],
                                     "raw_name string, canonical_name string, team_id bigint")
    reference = spark.createDataFrame(
        [(2021, 10, "ACC", 1, "SMITH JO", 4), (2021, 20, "SEC", 2, "JONES AL", 3), (2022, 10, "ACC", 1, "SMITH JO", 4)],
        "CATEGORY_SEASON int, TEAMID bigint, CONFERENCE string, CONFERENCEID bigint, COACH string, COACHID bigint")
    out = {(r["CATEGORY_SEASON"], r["HOME"]): r for r in enrich_both_sides(games, resolved, reference).collect()}
    a = out[(2021, "Beta*")]
    assert (a["SERIES_HOME"], a["SERIES_HOME_ID"], a["CATEGORY_HOME_CONFERENCE"], a["CATEGORY_HOME_COACHID"]) == \
        ("BETA", 20, "SEC", 3)
    assert (a["SERIES_AWAY"], a["CATEGORY_AWAY_CONFERENCE"]) == ("ALPHA STATE", "ACC")
    b = out[(2022, "Zeta")]
    assert (b["CATEGORY_HOME_CONFERENCE"], b["CATEGORY_HOME_CONFERENCEID"], b["CATEGORY_HOME_COACH"],
            b["CATEGORY_HOME_COACHID"]) == ("OTHER", 3, "OTHER", 5)
    assert len(out) == 2


def test_ewm_keeps_a_long_history_across_batches(spark):
    # The first value is so large that it still counts hundreds of matches later.
    rnd = random.Random(5)
    rows = [("A", i, 1e60 if i == 0 else None if rnd.random() < 0.2 else rnd.uniform(-3, 3)) for i in range(4000)]
    rows += [(None, i, float(i)) for i in range(50)]
    df = spark.createDataFrame(rows, "team string, pos int, x double")
    size = "spark.sql.execution.arrow.maxRecordsPerBatch"
    before = spark.conf.get(size)
    spark.conf.set(size, 97)
    try:
        got = add_prior_ewm(df, ["team"], ["pos"], ["x"], 6, 16).toPandas().sort_values(["team", "pos"])
    finally:
        spark.conf.set(size, before)
    pdf = pd.DataFrame(rows, columns=["team", "pos", "x"]).sort_values(["team", "pos"])
    for span, suffix in ((6, "S"), (16, "L")):
        want = pdf.groupby("team", dropna=False)["x"].transform(
            lambda s, sp=span: s.shift(1).ewm(span=sp, ignore_na=True).mean())
        np.testing.assert_allclose(got[f"x_EWM_{suffix}"].to_numpy(float), want.to_numpy(float), rtol=1e-7, atol=1e-9)


def test_ewm_columns_sharing_a_null_mask_match_pandas(spark):
    rnd = random.Random(11)
    rows = []
    for team in ["A", "B"]:
        for i in range(300):
            done = rnd.random() > 0.15
            x = rnd.uniform(-2, 2) if done else None
            rows.append((team, i, x, None if x is None else x * 2, rnd.uniform(0, 1) if rnd.random() > 0.3 else None))
    df = spark.createDataFrame(rows, "team string, pos int, a double, b double, c double")
    got = add_prior_ewm(df, ["team"], ["pos"], ["a", "b", "c"], 6, 16).toPandas().sort_values(["team", "pos"])
    pdf = pd.DataFrame(rows, columns=["team", "pos", "a", "b", "c"]).sort_values(["team", "pos"])
    for col in ["a", "b", "c"]:
        want = pdf.groupby("team")[col].transform(
            lambda s: s.shift(1).ewm(span=16, min_periods=1, ignore_na=True).mean())
        np.testing.assert_allclose(got[f"{col}_EWM_L"].to_numpy(float), want.to_numpy(float), rtol=1e-9, atol=1e-12)


def test_apply_decisions_renames_and_deletes_on_both_sides(spark):
    from parlay.operators.names import apply_decisions

    # Made-up fixtures and a decisions table.
    fixtures = spark.createDataFrame([(1, "ALCARAS C", "SINNER J"), (2, "ZED X", "ALCARAS C"), (3, "A B", "C D")],
                                     "id int, SERIES_WINNER string, SERIES_LOSER string")
    decisions = spark.createDataFrame([("ALCARAS C", "rename", "ALCARAZ C"), ("ZED X", "delete", None),
                                       ("C D", "keep", None)], "name string, action string, replacement string")
    got = {r["id"]: (r["SERIES_WINNER"], r["SERIES_LOSER"])
           for r in apply_decisions(fixtures, decisions, ["SERIES_WINNER", "SERIES_LOSER"]).collect()}
    assert got == {1: ("ALCARAZ C", "SINNER J"), 3: ("A B", "C D")}


def test_json_archive_round_trip_with_a_damaged_line(spark, tmp_path):
    from parlay.sources.sinks import read_json_archive, write_json_archive

    events = spark.createDataFrame([("e1", "ATP", 3), ("e2", None, 0)], "id string, sport string, books int")
    write_json_archive(events, str(tmp_path / "archive"))
    # A deliberately corrupted line, made up for the test.
    (tmp_path / "archive" / "extra.json").write_text('{"id": "e3", "sport": "WTA", "books": 1}\n{"id": "e4", \n')
    good, bad = read_json_archive(spark, str(tmp_path / "archive"), events.schema)
    assert sorted(r["id"] for r in good.collect()) == ["e1", "e2", "e3"]
    assert bad.count() == 1


def test_pivot_on_date_reads_a_row_once_for_all_series(spark):
    names = [f"S{at}" for at in range(40)]
    rows = [("2024-01-01", "S3", 2.0), ("2024-01-01", "S7", None), ("2024-01-02", "S7", -1.0), ("2024-01-03", "other", 5.0)]
    wide = pivot_on_date(spark.createDataFrame(rows, "LABEL_DATE string, s string, v double"), "s", "v", names, str.lower)
    assert wide.columns[:3] == ["LABEL_DATE", "s0", "s0_SQUARED"] and len(wide.columns) == 81
    found = {row.LABEL_DATE: {name: value for name, value in row.asDict().items() if value is not None} for row in wide.collect()}
    assert {date: len(values) for date, values in found.items()} == {"2024-01-01": 3, "2024-01-02": 3, "2024-01-03": 1}
    assert (found["2024-01-01"]["s3_SQUARED"], found["2024-01-02"]["s7"]) == (4.0, -1.0)
    assert wide._jdf.queryExecution().optimizedPlan().toString().count("CASE WHEN") == 0


def test_parse_decimal_matches_its_pattern_once(spark):
    rows = spark.createDataFrame([("1e400",), (" -2.5 ",), ("NaN",), ("1d",), (None,)], "t string")
    parsed = rows.select(parse_decimal("t").alias("d"))
    assert [row.d for row in parsed.collect()] == [None, -2.5, None, None, None]
    assert parsed._jdf.queryExecution().analyzed().toString().count("RLIKE") == 1
