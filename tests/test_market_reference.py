"""Market queries against plain-SQL statements of the same results."""

import pytest

from parlay.plans import market_queries as q
from parlay.plans import market_sql as sql
from tests.compare import check_against_sql

CASES = [
    ("parse_price_payloads", sql.PARSE_PRICE_PAYLOADS_SQL),
    ("parse_macro_payloads", sql.PARSE_MACRO_PAYLOADS_SQL),
    ("check_price_bars", sql.CHECK_PRICE_BARS_SQL),
    ("quarantine_failed_fetches", sql.QUARANTINE_FAILED_FETCHES_SQL),
    ("filter_observation_window", sql.FILTER_OBSERVATION_WINDOW_SQL),
    ("series_catalog", sql.SERIES_CATALOG_SQL),
    ("price_return_features", sql.PRICE_RETURN_FEATURES_SQL),
    ("forward_excess_targets", sql.FORWARD_EXCESS_TARGETS_SQL),
    ("positive_quantile_edges", sql.POSITIVE_QUANTILE_EDGES_SQL),
    ("calendar_categories", sql.CALENDAR_CATEGORIES_SQL),
    ("check_unique_keys", sql.CHECK_UNIQUE_KEYS_SQL),
    ("price_revisions", sql.PRICE_REVISIONS_SQL),
]


@pytest.mark.parametrize("name,reference", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, sf01, name, reference):
    df = getattr(q, name)(spark, sf01)
    check_against_sql(df, reference, sf01)


def test_price_store_matches_accepted_bars(spark, sf01):
    df = q.price_store_ingest(spark, sf01).drop("SERIES_SYMBOL_ID")
    check_against_sql(df, sql.ACCEPTED_BARS_SQL, sf01)


def test_macro_store_matches_accepted_series(spark, sf01):
    df = q.macro_store_ingest(spark, sf01).drop("SERIES_ID_ID")
    check_against_sql(df, sql.ACCEPTED_MACRO_SQL, sf01)


@pytest.mark.parametrize("name,reference,columns", [
    ("anchor_return_columns", sql.ANCHOR_BMK_RETURNS_SQL,
     ["LABEL_DATE", "FEATURE_ANCHOR_BMK_LOG_RETURN", "FEATURE_ANCHOR_BMK_LOG_RETURN_SQUARED"]),
    ("macro_return_columns", sql.MACRO_RATE3M_RETURNS_SQL,
     ["LABEL_DATE", "FEATURE_FRED_RATE3M_LOG_RETURN", "FEATURE_FRED_RATE3M_LOG_RETURN_SQUARED"]),
], ids=["anchor", "macro"])
def test_date_aligned_returns_match_reference_sql(spark, sf01, name, reference, columns):
    check_against_sql(getattr(q, name)(spark, sf01), reference, sf01, columns=columns)


def test_bucket_targets_match_reference_sql(spark, sf01):
    check_against_sql(q.quantile_bucket_targets(spark, sf01), sql.QUANTILE_BUCKET_TARGETS_SQL, sf01)


def test_split_by_date_matches_reference_sql(spark, sf01):
    from parlay.plans import model_queries

    check_against_sql(model_queries.split_by_date(spark, sf01), sql.SPLIT_BY_DATE_SQL, sf01)


def test_dataset_profile_matches_reference_sql(spark, sf01):
    check_against_sql(q.dataset_profile(spark, sf01), sql.DATASET_PROFILE_SQL, sf01)


def test_rejected_macro_series_match_reference_sql(spark, sf01):
    check_against_sql(q.rejected_macro_series(spark, sf01), sql.REJECTED_MACRO_SERIES_SQL, sf01)


def test_rejected_price_symbols_match_reference_sql(spark, sf01):
    check_against_sql(q.rejected_price_symbols(spark, sf01), sql.REJECTED_PRICE_SYMBOLS_SQL, sf01)
