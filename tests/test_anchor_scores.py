"""Correlations of series changes with later returns, on made-up numbers and against all pairs."""

import datetime as dt

import numpy as np
import pytest

from parlay.plans import model_queries
from parlay.plans.market import return_correlations


def test_correlations_equal_those_of_all_pairs(spark):
    chance = np.random.default_rng(3)
    day = [dt.date(2024, 1, 1) + dt.timedelta(days=n) for n in range(20)]
    targets = [(day[n], float(chance.normal(5))) for n in chance.integers(0, 15, 200)]
    changes = [("price", "A", d, float(chance.normal(100, 1e-3))) for d in day]
    changes += [("macro", "A", d, float(n)) for n, d in enumerate(day[:6])] + [("price", "NONE", day[19], 1.0)]
    changes += [("price", "FLAT", d, 0.1) for d in day] + [("price", "EMPTY", day[0], None)]
    found = {(r.source, r.series_id): (r.n_rows, r.correlation) for r in return_correlations(
        spark.createDataFrame(changes, "source string, series_id string, LABEL_DATE date, change double"),
        spark.createDataFrame(targets, "LABEL_DATE date, target double")).collect()}
    assert len(found) == 5
    for name in (("price", "A"), ("macro", "A")):
        own = {c[2]: c[3] for c in changes if c[:2] == name}
        pairs = np.array([(own[d], y) for d, y in targets if d in own])
        assert found[name] == (len(pairs), pytest.approx(np.corrcoef(pairs.T)[0, 1], abs=1e-9))
    assert found["price", "NONE"] == found["price", "EMPTY"] == (0, None)
    assert found["price", "FLAT"] == (200, None)


def test_every_stored_series_is_scored(spark, sf001):
    from parlay.plans.market import load_stores

    scores = model_queries.anchor_candidates(spark, sf001).toPandas()
    bars, observations = load_stores(spark, sf001)
    stored = {("price", r[0]) for r in bars.select("SERIES_SYMBOL").distinct().collect()}
    stored |= {("macro", r[0]) for r in observations.select("SERIES_ID").distinct().collect()}
    assert set(zip(scores.source, scores.series_id, strict=True)) == stored and len(scores) == len(stored)
    rows = model_queries.market_rows(spark, sf001).toPandas()
    cut = sorted(rows.LABEL_DATE.unique())[int(rows.LABEL_DATE.nunique() * 0.8)]
    known = rows[rows.LABEL_TARGET_DATE_5 < cut]
    pairs = known[["LABEL_DATE", "TARGET_EXCESS_LOG_RETURN_5"]].merge(
        rows[["LABEL_DATE", "FEATURE_ANCHOR_BMK_LOG_RETURN"]].drop_duplicates().dropna())
    (benchmark,) = scores[scores.series_id == "BMK"].itertuples()
    assert benchmark.n_rows == len(pairs)
    assert benchmark.correlation == pytest.approx(
        np.corrcoef(pairs.TARGET_EXCESS_LOG_RETURN_5, pairs.FEATURE_ANCHOR_BMK_LOG_RETURN)[0, 1], abs=1e-9)
