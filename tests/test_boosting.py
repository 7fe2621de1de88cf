"""Boosted models, their calibration and game predictions on made-up rows with a planted signal."""

import datetime as dt

import numpy as np
import pytest
from parlay.plans.model_queries import reliability


@pytest.fixture(scope="module")
def planted(spark):
    """Class 0 or 2 by the sign of x, mostly; class 1 never occurs; z is noise, and y follows x."""
    rng = np.random.default_rng(1)
    rows = []
    for at in range(3000):
        x, z = rng.normal(size=2)
        rows.append((dt.date(2020, 1, 1) + dt.timedelta(days=at // 10), float(x) if at % 50 else None, float(z),
                     2 * int((x > 0) != (rng.random() < 0.1)), float(3 * x)))
    return spark.createDataFrame(rows, "LABEL_DATE date, x double, z double, kind int, y double").repartition(5).checkpoint()


def test_calibration_counts_every_row_once_for_each_class(spark):
    rows = [("t", 0, [1.0, 0.0]), ("t", 1, [0.25, 0.75]), ("t", 1, [0.29, 0.71]), ("u", 0, [0.1, 0.9])]
    found = reliability(spark.createDataFrame(rows, "target string, actual int, probabilities array<double>")).toPandas()
    per_class = found.groupby(["target", "class_id"])["n_rows"].sum()
    assert set(per_class["t"]) == {3} and set(per_class["u"]) == {1}
    for share in ("observed_share", "mean_predicted"):
        assert np.isclose((found["n_rows"] * found[share])[found["target"] == "t"].sum(), 3)
    one = found[(found["target"] == "t") & (found["class_id"] == 1) & (found["bin"] == 7)].iloc[0]
    assert (one["n_rows"], one["observed_share"]) == (2, 1.0) and np.isclose(one["mean_predicted"], 0.73)
    assert found[found["mean_predicted"] == 1]["bin"].tolist() == [9]
