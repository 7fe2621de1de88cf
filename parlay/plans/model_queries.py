"""Model preparation, training, scoring and evaluation over the training tables.

Each function takes ``(spark, tables_dir)`` and returns a DataFrame. The
football models follow the team-perspective table with a row split; the
market models follow the market table with a date split.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from parlay.functions.numbers import finite
from parlay.ml import boosting, models as ml
from parlay.ml.convolutions import with_pattern_matches
from parlay.ml.prepare import bucket_counts, bucket_labels, fill_values, split_by_rows as row_split
from parlay.operators.ranking import rank_distinct
from parlay.operators.series import previous_row_change
from parlay.operators.sizing import broadcast_bounded
from parlay.plans import football as fb
from parlay.plans import college_queries, football_queries, market, market_queries
from parlay.sources.tables import run_root
from parlay.session import checkpointed

FOOTBALL_TARGET = "TARGET_DELTA_SCORE"
FOOTBALL_BUCKETS = "TARGET_TYPE_DELTA_SCORE"
FOOTBALL_KEY = ["SERIES_TEAM", "LABEL_DATE", "LABEL_MATCHID"]
FOOTBALL_ORDER = ["LABEL_DATE", "LABEL_MATCHID", "SERIES_TEAM"]
MARKET_TARGET = "TARGET_EXCESS_LOG_RETURN_5"
MARKET_BUCKETS = "TARGET_TYPE_EXCESS_LOG_RETURN_5"
WINDOW_ROWS = 60
TEST_FRACTION = 0.2


# ---------------------------------------------------------------- splits

def date_cut(df: DataFrame, date_col: str = "LABEL_DATE", test_fraction: float = TEST_FRACTION):
    """Cut date d[floor(n (1 - f))] of the sorted distinct dates, ranked without a single-task window."""
    dates = df.select(date_col).where(F.col(date_col).isNotNull()).distinct()
    n = dates.count()
    if n == 0:
        return None
    idx = min(int(n * (1 - test_fraction)), n - 1)
    ranked = rank_distinct(dates, [date_col], "__i")
    return ranked.where(F.col("__i") == idx + 1).first()[0]


def market_rows(spark, tables_dir) -> DataFrame:
    t = market_queries.market_training_table(spark, tables_dir)
    return t.where(finite(F.col(MARKET_TARGET)))


def split_by_date(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Market training rows marked test from the cut date on."""
    rows = checkpointed(market_rows(spark, tables_dir).select("SERIES_SYMBOL", "LABEL_DATE"))
    cut = date_cut(rows)
    return rows.select("SERIES_SYMBOL", "LABEL_DATE", (F.col("LABEL_DATE") >= F.lit(cut)).alias("is_test"))


def anchor_candidates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How each stored price and macro series' daily change goes with later excess returns, on training rows only."""
    bars, observations = market.load_stores(spark, tables_dir)
    changes = market.add_price_features(bars).select(
        F.lit("price").alias("source"), F.col("SERIES_SYMBOL").alias("series_id"), "LABEL_DATE",
        F.col("FEATURE_LOG_ADJ_CLOSE_RETURN").alias("change")).unionByName(
        previous_row_change(observations, "SERIES_ID", "FEATURE_VALUE", "change").select(
            F.lit("macro").alias("source"), F.col("SERIES_ID").alias("series_id"), "LABEL_DATE", "change"))
    rows = checkpointed(market_rows(spark, tables_dir).select("LABEL_DATE", "LABEL_TARGET_DATE_5", MARKET_TARGET))
    known = rows.where(F.col("LABEL_TARGET_DATE_5") < F.lit(date_cut(rows)))
    return market.return_correlations(checkpointed(changes), known.select("LABEL_DATE", F.col(MARKET_TARGET).alias("target")))


def football_rows(spark, tables_dir) -> DataFrame:
    t = football_queries.team_match_training_table(spark, tables_dir)
    return row_split(t.where(finite(F.col(FOOTBALL_TARGET))), FOOTBALL_ORDER, TEST_FRACTION)


def split_by_rows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Football training rows with the last 20% (by date, match, team) marked test."""
    return football_rows(spark, tables_dir).select(*FOOTBALL_KEY, "is_test")


# ---------------------------------------------------------------- inputs

SAME_MATCH = set(fb.OUTCOME_FEATURES + fb.HALF_TIME_FEATURES + ["FEATURE_MADE_HT_SCORE", "FEATURE_GAVE_HT_SCORE"])


def football_inputs(train: DataFrame) -> tuple[list[str], list[str]]:
    """Inputs of the football models: earlier-match form, rest, calendar; no same-match outcomes."""
    exclude = [c for c in train.columns if c in SAME_MATCH or (c.startswith("FEATURE_MVG_") and "_EWM_" not in c)]
    return ml.select_features(train, exclude=exclude)


def impute_features(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Training medians of FEATURE_ columns and modes of CATEGORY_ columns."""
    train = checkpointed(football_rows(spark, tables_dir).where(~F.col("is_test")))
    feats = [c for c in train.columns if c.startswith("FEATURE_")]
    cats = [c for c in train.columns if c.startswith("CATEGORY_")]
    return fill_values(train, feats, cats)


# ---------------------------------------------------------------- football models

def _football_fit(spark, tables_dir):
    rows = checkpointed(football_rows(spark, tables_dir))
    train, test = rows.where(~F.col("is_test")), rows.where(F.col("is_test"))
    numeric, cats = football_inputs(train)
    fills = ml.fit_fills(train, numeric, cats)
    return rows, ml.prepare(train, numeric, cats, fills), ml.prepare(test, numeric, cats, fills), numeric, cats, fills


def train_forest_regressor(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Random-forest predictions of the delta-score target on the test rows."""
    _, train, test, numeric, cats, _ = _football_fit(spark, tables_dir)
    model = ml.fit_forest_regressor(train, FOOTBALL_TARGET, numeric, cats)
    return model.transform(test).select(
        "SERIES_TEAM", "LABEL_MATCHID", F.col(FOOTBALL_TARGET).alias("TARGET_ACTUAL_DELTA_SCORE"),
        F.col("prediction").alias("TARGET_PRED_DELTA_SCORE"))


def _classifier_output(spark, tables_dir, fitted=None):
    _, train, test, numeric, cats, fills = fitted or _football_fit(spark, tables_dir)
    train = train.where(F.col(FOOTBALL_BUCKETS) >= 0)
    test = test.where(F.col(FOOTBALL_BUCKETS) >= 0)
    n_classes = int(train.agg(F.max(FOOTBALL_BUCKETS)).first()[0] or 0) + 1
    if train.select(FOOTBALL_BUCKETS).distinct().limit(2).count() < 2:
        return None, None
    model = ml.fit_forest_classifier(train, FOOTBALL_BUCKETS, numeric, cats)
    scored = model.transform(test).select(
        "SERIES_TEAM", "LABEL_MATCHID", F.col(FOOTBALL_BUCKETS).cast("smallint").alias("actual_class"),
        ml.class_probabilities(None, n_classes).alias("probabilities"))
    scored = scored.select("SERIES_TEAM", "LABEL_MATCHID", "actual_class",
                           ml.argmax(F.col("probabilities")).cast("smallint").alias("pred_class"), "probabilities")
    return scored, model


def train_forest_classifier(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Class-balanced forest over delta-score buckets: test rows with class probabilities.

    Every class weighs the same in training, so rare buckets are found about as
    often as common ones; probabilities and predicted class are the forest's own.
    """
    scored, _ = _classifier_output(spark, tables_dir)
    if scored is None:
        return spark.createDataFrame([], "SERIES_TEAM string, LABEL_MATCHID string, actual_class smallint, "
                                         "pred_class smallint, probabilities array<double>")
    return scored


def regression_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """MAE, RMSE and R-squared of the forest regressor on the test rows."""
    pred = train_forest_regressor(spark, tables_dir)
    return ml.regression_metrics(pred, "TARGET_ACTUAL_DELTA_SCORE", "TARGET_PRED_DELTA_SCORE")


def classification_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Accuracy and mean log loss of the forest classifier on the test rows."""
    return ml.classification_metrics(train_forest_classifier(spark, tables_dir), "actual_class", "pred_class",
                                     "probabilities")


def prediction_report(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Test rows with their labels, actual target, predicted value, class, its label and class probabilities."""
    fitted = _football_fit(spark, tables_dir)
    rows, train, test, numeric, cats, _ = fitted
    reg = ml.fit_forest_regressor(train, FOOTBALL_TARGET, numeric, cats)
    context = [c for c in rows.columns if c.startswith(("LABEL_", "SERIES_"))]
    report = reg.transform(test).select(*context, F.col(FOOTBALL_TARGET).alias("TARGET_ACTUAL_DELTA_SCORE"),
                                        F.col("prediction").alias("TARGET_PRED_DELTA_SCORE"))
    classes, _ = _classifier_output(spark, tables_dir, fitted)
    if classes is None:
        return report
    n = len(classes.select("probabilities").first()[0]) if classes.limit(1).count() else 0
    probs = classes.select("SERIES_TEAM", "LABEL_MATCHID", F.col("pred_class").alias("TARGET_PRED_CLASS_DELTA_SCORE"),
                           *[F.col("probabilities")[i].alias(f"TARGET_PROB_DELTA_SCORE_{i:02d}") for i in range(n)])
    labels = bucket_labels(rows.select(FOOTBALL_BUCKETS, "TARGET_CLASS_DELTA_SCORE")).select(
        F.col("class_id").cast("smallint").alias("TARGET_PRED_CLASS_DELTA_SCORE"),
        F.col("class_label").alias("TARGET_PRED_LABEL_DELTA_SCORE"))
    return (report.join(probs, ["SERIES_TEAM", "LABEL_MATCHID"], "left")
            .join(labels, "TARGET_PRED_CLASS_DELTA_SCORE", "left"))


def persist_models(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Save the fitted football models with inputs, bucket count, fill values and metrics; list them."""
    import json

    out = run_root(spark, tables_dir, "models")
    fitted = _football_fit(spark, tables_dir)
    rows, train, test, numeric, cats, fills = fitted
    reg = ml.fit_forest_regressor(train, FOOTBALL_TARGET, numeric, cats)
    reg.write().overwrite().save(f"{out}/forest_regressor")
    reg_metrics = {r["metric"]: r["value"] for r in ml.regression_metrics(
        reg.transform(test), FOOTBALL_TARGET, "prediction").collect()}
    entries = [("forest_regressor", f"{out}/forest_regressor", json.dumps(numeric + cats), None,
                json.dumps(fills), json.dumps(reg_metrics))]
    scored, clf = _classifier_output(spark, tables_dir, fitted)
    if clf is not None:
        clf.write().overwrite().save(f"{out}/forest_classifier")
        k = int(train.agg(F.max(FOOTBALL_BUCKETS)).first()[0]) + 1
        m = {r["metric"]: r["value"] for r in ml.classification_metrics(
            scored, "actual_class", "pred_class", "probabilities").collect()}
        entries.append(("forest_classifier", f"{out}/forest_classifier", json.dumps(numeric + cats), k,
                        json.dumps(fills), json.dumps(m)))
    meta = spark.createDataFrame(entries, "model string, path string, inputs string, bucket_count int, "
                                          "fill_values string, metrics string")
    meta.write.mode("overwrite").json(f"{out}/metadata")
    return spark.read.schema(meta.schema).json(f"{out}/metadata")


# ---------------------------------------------------------------- market models

def train_and_evaluate(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Forest regressor and bucket classifier on the market table; test metrics.

    Saves both models with their inputs, bucket count, fill values and test
    metrics, and writes the test predictions with class probabilities.
    """
    import json

    rows = checkpointed(market_rows(spark, tables_dir))
    cut = date_cut(rows)
    train, test = rows.where(F.col("LABEL_DATE") < F.lit(cut)), rows.where(F.col("LABEL_DATE") >= F.lit(cut))
    numeric, cats = ml.select_features(train)
    fills = ml.fit_fills(train, numeric, cats)
    train, test = ml.prepare(train, numeric, cats, fills), ml.prepare(test, numeric, cats, fills)
    spec = ml.ForestSpec()
    reg = ml.fit_forest_regressor(train, MARKET_TARGET, numeric, cats, spec)
    ctrain = train.where(F.col(MARKET_BUCKETS) >= 0)
    n_classes = int(ctrain.agg(F.max(MARKET_BUCKETS)).first()[0]) + 1
    clf = ml.fit_forest_classifier(ctrain, MARKET_BUCKETS, numeric, cats, spec)
    out = run_root(spark, tables_dir, "market_models")
    reg.write().overwrite().save(f"{out}/regressor")
    clf.write().overwrite().save(f"{out}/classifier")
    reg_scored = reg.transform(test).select("SERIES_SYMBOL", "LABEL_DATE", MARKET_TARGET, MARKET_BUCKETS,
                                            F.col("prediction").alias("__pred"))
    priors = ml.class_priors(ctrain, MARKET_BUCKETS, n_classes)
    clf_scored = clf.transform(test.where(F.col(MARKET_BUCKETS) >= 0)).select(
        "SERIES_SYMBOL", "LABEL_DATE",
        ml.prior_corrected(ml.class_probabilities(None, n_classes), priors).alias("__probs"))
    clf_scored = clf_scored.withColumn("__class", ml.argmax(F.col("__probs")).cast("double"))
    preds = reg_scored.join(clf_scored, ["SERIES_SYMBOL", "LABEL_DATE"], "left")
    preds.write.mode("overwrite").parquet(f"{out}/test_predictions")
    written = spark.read.parquet(f"{out}/test_predictions")
    metrics = ml.regression_metrics(written, MARKET_TARGET, "__pred").unionByName(
        ml.classification_metrics(written.where(F.col("__class").isNotNull()), MARKET_BUCKETS, "__class", "__probs"))
    measured = {row["metric"]: row["value"] for row in metrics.collect()}
    spark.createDataFrame([(json.dumps(numeric + cats), n_classes, json.dumps(fills), json.dumps(measured))],
                          "inputs string, bucket_count int, fill_values string, metrics string"
                          ).write.mode("overwrite").json(f"{out}/metadata")
    return metrics


def boosted_buckets(rows: DataFrame, cut, out: str) -> DataFrame:
    """Probabilities of every class of every bucket target, for all rows; the models are saved below ``out``.

    They learn from rows dated before ``cut``. SERIES_SYMBOL, LABEL_DATE, target and probabilities.
    """
    inputs = [c for c in rows.columns if c.startswith(("FEATURE_", "IS_", "CATEGORY_"))]
    key, scored = ["SERIES_SYMBOL", "LABEL_DATE"], []
    for target, classes in bucket_counts(rows).items():
        train = rows.where((F.col("LABEL_DATE") < F.lit(cut)) & (F.col(target) >= 0))
        known_on = f"LABEL_TARGET_DATE_{target.rsplit('_', 1)[1]}"
        model = boosting.fit_boosted(train, target, inputs, classes, known_on=known_on)
        model.save(rows.sparkSession, f"{out}/{target}", target=target)
        scored.append(boosting.predict(rows.select(*key, *inputs), model, "probabilities").select(
            *key, F.lit(target).alias("target"), F.col("probabilities").cast("array<float>").alias("probabilities")))
    return reduce(DataFrame.unionByName, scored)


def train_boosted_buckets(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Boosted bucket probabilities for every market row and every bucket target."""
    rows = checkpointed(market_queries.market_training_table(spark, tables_dir))
    return boosted_buckets(rows, date_cut(rows.where(finite(F.col(MARKET_TARGET)))),
                           run_root(spark, tables_dir, "boosted_buckets"))


def reliability(scored: DataFrame) -> DataFrame:
    """Predicted against observed shares, per target, class and tenth of the predicted probability.

    ``scored`` has target, actual (class id) and probabilities. Every row counts once for each class.
    """
    each = scored.select("target", "actual", F.posexplode("probabilities").alias("class_id", "p"))
    return (each.groupBy("target", "class_id", F.least(F.floor(F.col("p") * 10), F.lit(9)).cast("int").alias("bin"))
            .agg(F.count("*").alias("n_rows"), F.avg("p").alias("mean_predicted"),
                 F.avg((F.col("actual") == F.col("class_id")).cast("double")).alias("observed_share")))


def bucket_calibration(spark: SparkSession, tables_dir: str) -> DataFrame:
    """How often each bucket came true on the test rows, by the probability that the boosted models gave it."""
    rows = checkpointed(market_queries.market_training_table(spark, tables_dir))
    cut = date_cut(rows.where(finite(F.col(MARKET_TARGET))))
    scored = boosted_buckets(rows, cut, run_root(spark, tables_dir, "calibrated_buckets"))
    types = F.array(*[F.struct(F.lit(name).alias("target"), F.col(name).cast("int").alias("actual"))
                      for name in bucket_counts(rows)])
    actual = rows.where(F.col("LABEL_DATE") >= F.lit(cut)).select("SERIES_SYMBOL", "LABEL_DATE", F.inline(types))
    return reliability(actual.where("actual >= 0").join(scored, ["SERIES_SYMBOL", "LABEL_DATE", "target"]))


# ---------------------------------------------------------------- college games

def predict_games(table: DataFrame, start: str, out: str, spec: boosting.BoostSpec = boosting.BoostSpec()) -> DataFrame:
    """Home margin and bucket probabilities of every game from ``start`` on, played or not.

    ``table`` has two rows per game, one for each team. A game's inputs are both teams' features. The two
    models learn from all earlier rows with a score, and are saved below ``out`` with their test metrics.
    """
    spark, target, buckets = table.sparkSession, "TARGET_DELTA_SCORE", "TARGET_TYPE_DELTA_SCORE"
    features = [c for c in table.columns if c.startswith("FEATURE_")]
    flags = [c for c in table.columns if c.startswith("IS_") and c != "IS_COMPLETE"]
    # Played games are told apart by their place in the files. Scheduled ones have none, but one day's
    # rows of one pairing have the same features, so any of them can stand for the opponent.
    game = ["LABEL_DATE", "LABEL_SOURCE_FILE", "LABEL_SOURCE_LINE", "SERIES_TEAM", "SERIES_CONTRA"]
    contra = table.groupBy(F.struct(*game[:3], "SERIES_CONTRA", "SERIES_TEAM", (1 - F.col("IS_HOME")).cast("tinyint")
                                    .alias("IS_HOME")).alias("of")).agg(
        F.first(F.struct(*features)).alias("own")).select(
        "of", *[F.col(f"own.{c}").alias(f"{c}_CONTRA") for c in features])
    rows = checkpointed(table.withColumn("of", F.struct(*game, "IS_HOME")).join(contra, "of", "left").drop("of"))
    inputs = [*features, *(f"{c}_CONTRA" for c in features), *flags]
    train = rows.where((F.col("LABEL_DATE") < start) & F.col(target).isNotNull())
    margin = boosting.fit_boosted(train, target, inputs, spec=spec)
    chances = boosting.fit_boosted(train.where(F.col(buckets) >= 0), buckets, inputs, classes=10, spec=spec)
    games = boosting.predict(rows.where((F.col("LABEL_DATE") >= start) & (F.col("IS_HOME") == 1)), margin,
                             "TARGET_PRED_DELTA_SCORE")
    found = checkpointed(boosting.predict(games, chances, "probabilities").select(
        "LABEL_DATE", F.col("SERIES_TEAM").alias("SERIES_HOME"), F.col("SERIES_CONTRA").alias("SERIES_AWAY"), "IS_COMPLETE",
        F.col(target).alias("TARGET_ACTUAL_DELTA_SCORE"), "TARGET_PRED_DELTA_SCORE", "probabilities"))
    played = found.where("TARGET_ACTUAL_DELTA_SCORE is not null")
    metrics = {row.metric: row.value for row in ml.regression_metrics(
        played, "TARGET_ACTUAL_DELTA_SCORE", "TARGET_PRED_DELTA_SCORE").collect()}
    margin.save(spark, f"{out}/margin", target=target, metrics=metrics)
    chances.save(spark, f"{out}/buckets", target=buckets, held_out_log_loss=min(chances.losses, default=None))
    return found


def predict_scheduled_games(spark: SparkSession, tables_dir: str, start: str = "2025-08-01") -> DataFrame:
    """Predictions for the college games of the current season, those not played yet included."""
    return predict_games(college_queries.college_team_training_table(spark, tables_dir), start,
                         run_root(spark, tables_dir, "college", "models"))


# ---------------------------------------------------------------- sequences

def sequence_windows(spark: SparkSession, tables_dir: str, length: int = WINDOW_ROWS) -> DataFrame:
    """The previous ``length`` feature vectors of every symbol row, oldest first, itself excluded.

    A bounded frame (``length`` rows back) keeps each row's work and memory
    fixed; the inner array keeps null features in place.
    """
    from parlay.plans.market import PRICE_FEATURES

    feats = market_queries.price_return_features(spark, tables_dir)
    w = Window.partitionBy("SERIES_SYMBOL").orderBy("LABEL_DATE").rowsBetween(-length, -1)
    vec = F.array(*[F.col(c) for c in PRICE_FEATURES])
    return (feats.select("SERIES_SYMBOL", "LABEL_DATE", F.collect_list(vec).over(w).alias("window"))
            .where(F.size("window") == length))


def standardize_sequences(spark: SparkSession, tables_dir: str, length: int = WINDOW_ROWS, cut=None) -> DataFrame:
    """Per-feature mean and population deviation over flattened training windows.

    Flattening repeats a row once per window that contains it. Instead of
    materializing the windows, each row gets that count as a weight: with rows
    numbered p = 0, 1, ... per symbol and the last training window at
    position T, row p lies in the windows q with max(L, p + 1) <= q <= min(p + L, T).
    """
    from parlay.plans.market import PRICE_FEATURES

    if cut is None:
        cut = date_cut(market_rows(spark, tables_dir))
    feats = market_queries.price_return_features(spark, tables_dir)
    w = Window.partitionBy("SERIES_SYMBOL").orderBy("LABEL_DATE")
    whole = w.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)
    pos = feats.withColumn("__p", F.row_number().over(w) - 1).withColumn(
        "__t", F.max(F.when(F.col("LABEL_DATE") < F.lit(cut), F.col("__p"))).over(whole)).where("__t is not null")
    # Read twice, for the means and for the deviations from them.
    weighted = checkpointed(pos.select(*PRICE_FEATURES, F.greatest(
        F.lit(0), F.least(F.col("__p") + length, F.col("__t")) - F.greatest(F.lit(length), F.col("__p") + 1) + 1
    ).cast("double").alias("__w")).where(F.col("__w") > 0))
    stacked = weighted.select("__w", F.posexplode(F.array(*[F.col(c) for c in PRICE_FEATURES])).alias("feature_index",
                                                                                                       "__x"))
    stacked = stacked.where(finite(F.col("__x")))
    means = stacked.groupBy("feature_index").agg((F.sum(F.col("__w") * F.col("__x")) / F.sum("__w")).alias("mean"))
    dev = stacked.join(broadcast_bounded(means, len(PRICE_FEATURES)), "feature_index").groupBy("feature_index", "mean").agg(
        F.sqrt(F.sum(F.col("__w") * (F.col("__x") - F.col("mean")) ** 2) / F.sum("__w")).alias("__std"))
    return dev.select(F.col("feature_index").cast("int"), "mean",
                      F.when(F.col("__std") < 1e-8, F.lit(1.0)).otherwise(F.col("__std")).alias("std"))


def train_sequence_classifier(spark: SparkSession, tables_dir: str, length: int = WINDOW_ROWS) -> DataFrame:
    """Bucket probabilities of test rows from what fixed random patterns find in their standardized history windows."""
    from parlay.plans.market import PRICE_FEATURES

    known_on, width = "LABEL_TARGET_DATE_5", len(PRICE_FEATURES)
    rows = checkpointed(market_rows(spark, tables_dir).select("SERIES_SYMBOL", "LABEL_DATE", known_on, MARKET_BUCKETS))
    cut = date_cut(rows)
    stats = {r["feature_index"]: (r["mean"], r["std"])
             for r in standardize_sequences(spark, tables_dir, length, cut=cut).collect()}
    means, deviations = ([float(stats.get(i, (0.0, 1.0))[part]) for i in range(width)] for part in (0, 1))
    windows = sequence_windows(spark, tables_dir, length).join(rows, ["SERIES_SYMBOL", "LABEL_DATE"])
    data, inputs = with_pattern_matches(windows.where(F.col(MARKET_BUCKETS) >= 0), "window", length, means, deviations)
    data = checkpointed(data)
    classes = int(rows.agg(F.max(MARKET_BUCKETS)).first()[0]) + 1
    model = boosting.fit_boosted(data.where(F.col("LABEL_DATE") < F.lit(cut)), MARKET_BUCKETS, inputs, classes,
                                 known_on=known_on)
    model.save(spark, run_root(spark, tables_dir, "sequence_classifier"), target=MARKET_BUCKETS, window_rows=length)
    return boosting.predict(data.where(F.col("LABEL_DATE") >= F.lit(cut)), model, "probabilities").select(
        "SERIES_SYMBOL", "LABEL_DATE", F.col("probabilities").cast("array<float>").alias("probabilities"))
