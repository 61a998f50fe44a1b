"""Marts are published only after every check passed, and publications are logged."""

import pytest

from homeledger.operators.audits import served_freshness
from homeledger.operators.cards import CARDS, dashboard
from homeledger.operators.marts import MART_NAMES
from homeledger.operators.quarantine import counted, split_listings, split_observations
from homeledger.plans import jobs
from homeledger.plans.refresh import publish, refresh_marts
from homeledger.plans.store import TableStore
from homeledger.sources.listings_csv import read_listings_csv
from homeledger.sources.warehouse import CatalogWarehouse

LISTINGS = ("batch_stamp string, state string, city string, zip_code string, price string, "
            "bed string, bath string, house_size string, acre_lot string")


def _listings(spark, *prices):
    return spark.createDataFrame([("20260105_020000", "Florida", "Harrow Bay", "00601", price, "3", "2",
                                   "1000", "0.1") for price in prices], LISTINGS)


def _observations(spark, *series):
    return spark.createDataFrame([("20260106_020000", "2026-01-01", "6.5", s) for s in series],
                                 "batch_stamp string, date string, value string, series_id string")


def test_only_checked_marts_are_served(spark, scratch_dir):
    gold = TableStore(spark, scratch_dir, "checked_gold")
    served = CatalogWarehouse(spark, scratch_dir, "checked_serving")
    rates = _observations(spark, "MORTGAGE30US", "CSUSHPINSA")
    good = refresh_marts(spark, _listings(spark, "100000", "200000"), rates, gold, served)
    assert good.published and good.report.count() == 19
    assert all(served.read(name).count() == 1 for name in MART_NAMES)

    bad = refresh_marts(spark, _listings(spark, "100000", "TBD", "TBD"), rates, gold, served)
    assert not bad.published
    assert [(r.column_name, r.failures) for r in bad.report.where("not passed").collect()] == [
        ("price", 2)]
    assert served.read("gold_market_overview").first().total_listings == 2

    log = spark.read.parquet(gold.path("mart_publications"))
    assert log.count() == 10 and log.where("replaced_at is null").count() == 5
    later = _listings(spark, "1").selectExpr("'20260107_020000' AS batch_stamp")
    fresh = served_freshness(log, later, rates).collect()
    assert {r.table_name for r in fresh} == set(MART_NAMES)
    assert all((r.batch_stamps, r.pending_runs) == (["20260105_020000", "20260106_020000"], 1)
               for r in fresh)


def test_quarantine_sets_failing_rows_aside(spark):
    kept, bad = split_listings(_listings(spark, "1", "TBD", "TBD", None, "-5"))
    kept_rates, bad_rates = split_observations(_observations(spark, "MORTGAGE30US", None))
    assert (kept.count(), kept_rates.count()) == (3, 1)
    assert sorted(tuple(r) for r in counted(bad, bad_rates).collect()) == [
        ("listing_records", "price", "20260105_020000", "TBD", 2),
        ("observation_records", "series_id", "20260106_020000", None, 1)]


def test_csv_fields_keep_line_breaks(spark, scratch_dir):
    path = f"{scratch_dir}/listings.csv"
    with open(path, "w", encoding="utf-8", newline="") as file:
        file.write('price,street,city\n100,"1 Main St\nUnit ""B"", rear",Harrow Bay\n200,,Elm\n')
    rows = [tuple(r) for r in read_listings_csv(spark, path, multi_line=True).collect()]
    assert rows == [("100", '1 Main St\nUnit "B", rear', "Harrow Bay"), ("200", None, "Elm")]


def test_served_marts_change_together_or_not_at_all(spark, scratch_dir):
    gold = TableStore(spark, scratch_dir, "together_gold")
    served = CatalogWarehouse(spark, scratch_dir, "together_serving")
    rates = _observations(spark, "MORTGAGE30US", "CSUSHPINSA")
    assert dashboard(spark, served.served()).count() == 0
    refresh_marts(spark, _listings(spark, "100000", "200000"), rates, gold, served)
    before = {name: df.collect() for name, df in served.served().items()}

    new = refresh_marts(spark, _listings(spark, "5", "6", "7"), rates, gold).marts
    broken = new["gold_property_segments"].selectExpr("raise_error('made-up failure') AS avg_price")
    with pytest.raises(Exception, match="made-up failure"):
        publish(served, {**new, "gold_property_segments": broken})
    assert {name: df.collect() for name, df in served.served().items()} == before
    assert spark.table("together_serving.gold_price_stats").collect() == before["gold_price_stats"]

    held = served.read("gold_market_overview")
    publish(served, new)
    assert held.first().total_listings == 2
    assert spark.table("together_serving.gold_market_overview").first().total_listings == 3
    shown = {r.column_name: r.number_value for r in dashboard(spark, served.served()).collect()
             if r.card == "card_total_listings"}
    assert shown == {"total_listings": 3.0}


def test_the_dashboard_shows_the_cards_in_their_order(spark, small_dir):
    shown = jobs.refresh_dashboard(spark, small_dir).collect()
    served = jobs.serving_warehouse(spark).served()
    assert {r.card for r in shown} == {card.__name__ for card in CARDS} and len(CARDS) == 17
    for card, mart in CARDS.items():
        rows = card(served[mart]).collect()
        cells = {(r.position, r.column_name): r.text_value if r.number_value is None else r.number_value
                 for r in shown if r.card == card.__name__}
        assert cells == {(n, c): v for n, row in enumerate(rows, 1) for c, v in row.asDict().items()}
