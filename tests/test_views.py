import os

import pytest

from homeledger.operators import affordability_sql, audits_sql, trends_sql
from homeledger.operators.cards_sql import CARD_SQL
from homeledger.plans import jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("consumer_lag", audits_sql.CONSUMER_LAG_SQL, False),
    ("late_messages", audits_sql.LATE_MESSAGES_SQL, False),
    ("repeated_messages", audits_sql.REPEATED_MESSAGES_SQL, False),
    ("repeated_listing_rows", audits_sql.REPEATED_LISTING_ROWS_SQL, False),
    ("observation_revisions", audits_sql.OBSERVATION_REVISIONS_SQL, False),
    ("run_counts", audits_sql.RUN_COUNTS_SQL, False),
    ("cast_failure_counts", audits_sql.CAST_FAILURE_COUNTS_SQL, False),
    ("scan_listings_csv", audits_sql.SCAN_LISTINGS_CSV_SQL, False),
    ("city_affordability", affordability_sql.CITY_AFFORDABILITY_SQL, False),
    ("segment_affordability", affordability_sql.SEGMENT_AFFORDABILITY_SQL, True),
    ("state_segment_matrix", affordability_sql.STATE_SEGMENT_MATRIX_SQL, False),
    ("state_price_trend", trends_sql.STATE_PRICE_TREND_SQL, False),
    ("indicator_history", trends_sql.INDICATOR_HISTORY_SQL, False),
    ("property_price_history", trends_sql.PROPERTY_PRICE_HISTORY_SQL, False),
    ("served_freshness", audits_sql.SERVED_FRESHNESS_SQL, False),
    ("listing_field_completeness", trends_sql.LISTING_FIELD_COMPLETENESS_SQL, False),
] + [(name, sql, True) for name, sql in CARD_SQL.items()]


@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, data_dir, name, sql, ordered):
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, ordered)


ODD_CASES = [c for c in CASES if not c[0].startswith("card_")]


@pytest.mark.parametrize("name,sql,ordered", ODD_CASES, ids=[c[0] for c in ODD_CASES])
def test_odd_rows_match_reference_sql(spark, name, sql, ordered):
    odd = os.path.join(os.environ["TEST_DATA_DIR"], "odd")
    assert_same_rows(getattr(jobs, name)(spark, odd), duck(odd), sql, ordered)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_affordability_history(spark, folder):
    data = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    history = jobs.affordability_history(spark, data).cache()
    assert_same_rows(history.select("batch_stamp", "state", "avg_price", "current_mortgage_rate"),
                     duck(data), trends_sql.AFFORDABILITY_HISTORY_SQL)
    newest = history.agg({"batch_stamp": "max"}).first()[0]
    now = history.where(history["batch_stamp"] == newest).drop("batch_stamp")
    assert sorted(now.collect()) == sorted(jobs.gold_affordability(spark, data).collect())
