"""Incremental refresh equals a full rebuild, run by run, and a rerun changes nothing."""

import os

from homeledger.operators import marts
from homeledger.plans import jobs
from homeledger.plans.incremental import PartialState
from homeledger.session import checkpoint_root, input_tag
from homeledger.sources import tables
from tests.oracle import normalize

MARTS = ("gold_price_stats", "gold_city_stats", "gold_property_segments", "gold_affordability",
         "gold_market_overview")


def _full(spark, data_dir):
    listings = jobs.stage_listings(spark, data_dir)
    indicators = jobs.stage_indicators(spark, data_dir)
    return {
        "gold_price_stats": marts.gold_price_stats(listings, indicators),
        "gold_city_stats": marts.gold_city_stats(listings),
        "gold_property_segments": marts.gold_property_segments(listings),
        "gold_affordability": marts.gold_affordability(listings, indicators),
        "gold_market_overview": marts.gold_market_overview(listings, indicators),
    }


def _assert_stored_equal_full(spark, data_dir):
    full = _full(spark, data_dir)
    for name in MARTS:
        stored = jobs.gold_store(spark).read(name)
        assert normalize([tuple(r) for r in stored.collect()]) == \
            normalize([tuple(r) for r in full[name].collect()]), name


def test_incremental_refresh_matches_full_rebuild(spark, data_dir, scratch_dir):
    data = os.path.join(scratch_dir, "tables")
    records = tables.read_table(spark, data_dir, "listing_records")
    stamps = sorted(r.batch_stamp for r in records.select("batch_stamp").distinct().collect())
    cut = stamps[len(stamps) // 2]
    records.where(records.batch_stamp < cut).write.parquet(f"{data}/listing_records.parquet")
    tables.read_table(spark, data_dir, "observation_records").write.parquet(
        f"{data}/observation_records.parquet")

    first = jobs.incremental_refresh(spark, data).collect()
    assert len(first) == 19
    _assert_stored_equal_full(spark, data)

    records.where(records.batch_stamp >= cut).write.mode("append").parquet(
        f"{data}/listing_records.parquet")
    jobs.incremental_refresh(spark, data)
    _assert_stored_equal_full(spark, data)

    state = PartialState(spark, f"{checkpoint_root(spark)}/incremental/"
                                f"{input_tag(tables.table_path(data, 'listing_records'))}")
    slot = state.current()
    jobs.incremental_refresh(spark, data)
    assert state.current() == slot
    assert state.runs().count() == len(stamps)
    assert state.read(slot, "partials").count() < jobs.stage_listings(spark, data).count()
    _assert_stored_equal_full(spark, data)
