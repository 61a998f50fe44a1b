import os

import pytest

from homeledger.operators import marts_sql, staging_sql
from homeledger.plans import jobs
from tests.oracle import assert_same_rows, duck

CASES = [
    ("stage_listings", staging_sql.STAGE_LISTINGS_SQL, False),
    ("stage_indicators", staging_sql.STAGE_INDICATORS_SQL, False),
    ("latest_indicators", staging_sql.LATEST_INDICATORS_SQL, False),
    ("latest_mortgage_rate", staging_sql.LATEST_MORTGAGE_RATE_SQL, False),
    ("latest_per_series", staging_sql.LATEST_PER_SERIES_SQL, False),
    ("gold_price_stats", marts_sql.GOLD_PRICE_STATS_SQL, False),
    ("gold_city_stats", marts_sql.GOLD_CITY_STATS_SQL, False),
    ("gold_property_segments", marts_sql.GOLD_PROPERTY_SEGMENTS_SQL, True),
    ("gold_affordability", marts_sql.GOLD_AFFORDABILITY_SQL, True),
    ("gold_market_overview", marts_sql.GOLD_MARKET_OVERVIEW_SQL, False),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("name,sql,ordered", CASES, ids=[c[0] for c in CASES])
def test_matches_reference_sql(spark, folder, name, sql, ordered):
    data_dir = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    df = getattr(jobs, name)(spark, data_dir)
    assert_same_rows(df, duck(data_dir), sql, ordered)
