import os

"""A small hand-checked fixture: ten made-up listings and seven made-up observations."""

import pytest

from homeledger.operators import marts
from homeledger.operators.quality import model_tests
from homeledger.operators.staging import stage_indicators, stage_listings

LISTING_COLUMNS = ["city", "state", "zip_code", "price", "bed", "bath", "house_size", "acre_lot"]
LISTINGS = [
    ("Springfield", "IL", "62701", "100000", "2.0", "1", "1000", "0.25"),
    ("Springfield", "IL", "62702", "200000", "3.0", "2", "2000", "0.5"),
    ("Chicago", "IL", "60601", "150000", "0.0", "1", "0", None),
    ("Springfield", "MA", "01101", "300000", "3.0", "2", "1500", "0.25"),
    ("Boston", "MA", "02108", "400000", None, None, None, None),
    ("Seattle", "WA", "98101", "500000", "4.0", "3", "2000", "0.125"),
    (None, "WA", "98102", "700000", "1.0", "1", "1000", None),
    ("Hilo", "HI", "96720", "900000", "6.0", "4", "3000", "2.0"),
    ("Nowhere", None, None, "50000", "-1.0", "1", "500", "1.0"),
    ("Seattle", "WA", "98103", None, "2.0", "1", "900", "0.25"),
]
OBSERVATIONS = [
    ("MORTGAGE30US", "2024-01-04", "6.5"), ("MORTGAGE30US", "2024-01-11", "6.0"),
    ("MORTGAGE30US", "2024-01-18", "."), ("MORTGAGE30US", None, "9.9"),
    ("CSUSHPINSA", "2023-11-01", "310.5"), ("CSUSHPINSA", "2023-12-01", "312.25"),
    ("CSUSHPINSA", "2024-01-01", None),
]


@pytest.fixture()
def staged(spark):
    listings = spark.createDataFrame(LISTINGS, ", ".join(f"{c} string" for c in LISTING_COLUMNS))
    obs = spark.createDataFrame(OBSERVATIONS, "series_id string, date string, value string")
    return stage_listings(listings), stage_indicators(obs)


def rows(df):
    return [tuple(r) for r in df.collect()]


def test_staging_counts(staged):
    listings, indicators = staged
    assert listings.count() == 9
    assert indicators.count() == 4


def test_market_overview(staged):
    listings, indicators = staged
    assert rows(marts.gold_market_overview(listings, indicators)) == [
        (9, 4, 6, 366666.67, 300000.0, 250.0, 6.0, 312.25)]


def test_price_stats(staged):
    got = sorted(rows(marts.gold_price_stats(*staged)))
    assert got == [
        ("HI", 1, 900000.0, 300.0, 900000.0, 900000.0, 6.0, 312.25),
        ("IL", 3, 150000.0, 100.0, 200000.0, 100000.0, 6.0, 312.25),
        ("MA", 2, 350000.0, 200.0, 400000.0, 300000.0, 6.0, 312.25),
        ("WA", 2, 600000.0, 475.0, 700000.0, 500000.0, 6.0, 312.25),
    ]


def test_city_stats(staged):
    got = sorted(rows(marts.gold_city_stats(staged[0])))
    assert got == [
        ("HI", "Hilo", 1, 900000.0, 900000.0, 300.0, 6.0, 3000.0),
        ("IL", "Chicago", 1, 150000.0, 150000.0, 0.0, 0.0, 0.0),
        ("IL", "Springfield", 2, 150000.0, 150000.0, 100.0, 2.5, 1500.0),
        ("MA", "Boston", 1, 400000.0, 400000.0, 0.0, None, None),
        ("MA", "Springfield", 1, 300000.0, 300000.0, 200.0, 3.0, 1500.0),
        ("WA", "Seattle", 1, 500000.0, 500000.0, 250.0, 4.0, 2000.0),
    ]


def test_property_segments_in_order(staged):
    assert rows(marts.gold_property_segments(staged[0])) == [
        ("Studio", 0, 1, 150000.0, 0.0, 0.0, None),
        ("1-Bed", 1, 1, 700000.0, 700.0, 1000.0, None),
        ("2-Bed", 2, 1, 100000.0, 100.0, 1000.0, 0.25),
        ("3-Bed", 3, 2, 250000.0, 150.0, 1750.0, 0.375),
        ("4-Bed", 4, 1, 500000.0, 250.0, 2000.0, 0.125),
        ("5+ Bed", 5, 2, 475000.0, 200.0, 1750.0, 1.5),
        ("Unknown", 6, 1, 400000.0, 0.0, None, None),
    ]


def test_affordability_in_order(staged):
    assert rows(marts.gold_affordability(*staged)) == [
        ("IL", 150000.0, 6.0, 719.46, "$"),
        ("MA", 350000.0, 6.0, 1678.74, "$$"),
        ("WA", 600000.0, 6.0, 2877.84, "$$$"),
        ("HI", 900000.0, 6.0, 4316.76, "$$$$"),
    ]


def test_all_model_tests_pass_on_clean_fixture(staged):
    listings, indicators = staged
    built = {
        "stg_listings": listings, "stg_economic_indicators": indicators,
        "gold_price_stats": marts.gold_price_stats(listings, indicators),
        "gold_city_stats": marts.gold_city_stats(listings),
        "gold_property_segments": marts.gold_property_segments(listings),
        "gold_affordability": marts.gold_affordability(listings, indicators),
        "gold_market_overview": marts.gold_market_overview(listings, indicators),
    }
    report = rows(model_tests(built))
    assert len(report) == 15 and all(r[-1] for r in report)


def test_unparseable_price_is_kept_and_fails_not_null(spark):
    bad = LISTINGS + [("Hilo", "HI", "96720", "abc", "2.0", "1", "900", "0.25")]
    listings = stage_listings(spark.createDataFrame(
        bad, ", ".join(f"{c} string" for c in LISTING_COLUMNS)))
    assert listings.count() == 10
    assert listings.where("price IS NULL").count() == 1


def test_missing_mortgage_series_empties_affordability(spark, staged):
    listings, _ = staged
    only_index = stage_indicators(spark.createDataFrame(
        [o for o in OBSERVATIONS if o[0] != "MORTGAGE30US"],
        "series_id string, date string, value string"))
    assert marts.gold_affordability(listings, only_index).count() == 0
    stats = rows(marts.gold_price_stats(listings, only_index))
    assert all(r[6] is None and r[7] == 312.25 for r in stats)


def test_zero_rate_gives_top_tier(spark, staged):
    listings, _ = staged
    zero = stage_indicators(spark.createDataFrame(
        [("MORTGAGE30US", "2024-02-01", "0")], "series_id string, date string, value string"))
    got = rows(marts.gold_affordability(listings, zero))
    assert all(r[3] is None and r[4] == "$$$$" for r in got)


def test_no_listings_overview(spark, staged):
    _, indicators = staged
    empty = stage_listings(spark.createDataFrame(
        [], ", ".join(f"{c} string" for c in LISTING_COLUMNS)))
    assert rows(marts.gold_market_overview(empty, indicators)) == [
        (0, 0, 0, None, None, 0.0, 6.0, 312.25)]


def test_publishing_twice_doubles_only_counts(spark, staged):
    listings, indicators = staged
    twice = listings.unionByName(listings)
    one = rows(marts.gold_market_overview(listings, indicators))[0]
    two = rows(marts.gold_market_overview(twice, indicators))[0]
    assert two[0] == 2 * one[0] and two[1:] == one[1:]


def test_views_answer_sql(spark, small_dir):
    from homeledger.plans import jobs
    jobs.gold_price_stats(spark, small_dir)
    names = jobs.register_views(spark, small_dir)
    assert {"stg_listings", "stg_economic_indicators", "gold_price_stats"} <= set(names)
    n = spark.sql("SELECT COUNT(*) AS n FROM stg_listings").first().n
    assert n == jobs.stage_listings(spark, small_dir).count()
    assert spark.sql("SELECT COUNT(*) AS n FROM gold_price_stats").first().n > 0


def test_missing_indicator_feed_reads_as_empty(spark, small_dir, scratch_dir):
    """Without an indicator table the marts still build: rates are NULL, affordability empty."""
    from homeledger.plans import jobs
    from homeledger.sources import tables
    data = os.path.join(scratch_dir, "only_listings")
    tables.read_table(spark, small_dir, "listing_records").write.parquet(
        f"{data}/listing_records.parquet")
    overview = jobs.gold_market_overview(spark, data).first()
    assert overview.total_listings > 0 and overview.current_mortgage_rate is None
    assert jobs.gold_affordability(spark, data).count() == 0
