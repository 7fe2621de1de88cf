"""Sequence statistics against windows actually built and flattened."""

import numpy as np
from pyspark.sql import functions as F

from parlay.plans import model_queries as mq


def test_standardize_matches_flattened_training_windows(spark, sf001):
    cut = mq.date_cut(mq.market_rows(spark, sf001))
    windows = mq.sequence_windows(spark, sf001).where(F.col("LABEL_DATE") < F.lit(cut)).collect()
    assert windows
    flat = np.array([[np.nan if v is None else v for v in vec] for w in windows for vec in w["window"]], dtype=float)
    got = {r["feature_index"]: (r["mean"], r["std"]) for r in mq.standardize_sequences(spark, sf001).collect()}
    for i in range(flat.shape[1]):
        col = flat[:, i]
        col = col[np.isfinite(col)]
        std = col.std()
        assert np.isclose(got[i][0], col.mean(), rtol=1e-9, atol=1e-12)
        assert np.isclose(got[i][1], std if std >= 1e-8 else 1.0, rtol=1e-9, atol=1e-12)
