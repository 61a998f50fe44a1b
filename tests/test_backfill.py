"""Listings files loaded straight into bronze."""

import os

import pytest
from pyspark.sql import functions as F

from homeledger.functions.text import LISTING_RECORD_FIELDS
from homeledger.operators import marts
from homeledger.operators.staging import stage_listings
from homeledger.plans import jobs
from homeledger.plans.backfill import load_listings_file, loaded_listings
from homeledger.plans.corrections import correct_landing_run
from homeledger.sources import tables
from tests.oracle import normalize

# made-up listings with awkward field text
AWKWARD = r'''state,price,street,city,zip_code,bed
Ohio,100,"12 Elm
Road, ""rear""",Akron,00601,NA
 ohio ,nan,a\b,"",601.0,3.0
,,,,,
Ohio,100,"12 Elm
Road, ""rear""",Akron,00601,NA
'''


def as_tuples(rows):
    return sorted(((r.state, r.price, r.street, r.city, r.zip_code, r.bed) for r in rows), key=str)


@pytest.fixture()
def file(scratch_dir):
    path = os.path.join(scratch_dir, "listings.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write(AWKWARD)
    return path


def test_fields_keep_their_text(spark, scratch_dir, file):
    landed = load_listings_file(spark, file, f"{scratch_dir}/bronze", "20260301_060000")
    assert landed.columns == ["batch_stamp", *LISTING_RECORD_FIELDS]
    rows = landed.collect()
    elm = ("Ohio", "100", '12 Elm\nRoad, "rear"', "Akron", "00601", None)
    assert as_tuples(rows) == sorted([
        elm, elm, (" ohio ", None, "a\\b", None, "601.0", "3.0"), (None,) * 6], key=str)
    assert {r.batch_stamp for r in rows} == {"20260301_060000"}
    assert {r.status for r in rows} == {None}


def test_a_run_loaded_again_is_replaced_and_others_stay(spark, scratch_dir, file):
    bronze = f"{scratch_dir}/bronze"
    assert loaded_listings(spark, bronze).count() == 0
    first = load_listings_file(spark, file, bronze, "20260301_060000")
    load_listings_file(spark, file, bronze, "20260302_060000")
    load_listings_file(spark, file, bronze, "20260301_060000")
    counts = {r.batch_stamp: r["count"]
              for r in loaded_listings(spark, bronze).groupBy("batch_stamp").count().collect()}
    assert counts == {"20260301_060000": 4, "20260302_060000": 4}
    assert first.count() == 4


def test_a_file_without_line_breaks_in_fields_is_split(spark, scratch_dir):
    path = os.path.join(scratch_dir, "plain.csv")
    with open(path, "w", encoding="utf-8") as out:
        out.write("state,price\n" + "".join(f"Ohio,{n}\n" for n in range(1_000)))
    spark.conf.set("spark.sql.files.maxPartitionBytes", "4000")
    try:
        landed = load_listings_file(spark, path, f"{scratch_dir}/bronze", multi_line=False)
    finally:
        spark.conf.unset("spark.sql.files.maxPartitionBytes")
    assert len(landed.inputFiles()) > 1
    assert sorted(int(r.price) for r in landed.collect()) == list(range(1_000))


def test_a_missing_file_is_an_error(spark, scratch_dir):
    with pytest.raises(Exception, match="PATH_NOT_FOUND"):
        load_listings_file(spark, f"{scratch_dir}/none.csv", f"{scratch_dir}/bronze")


def test_a_corrected_run_changes_the_marts_as_a_full_rebuild_would(spark, small_dir, scratch_dir):
    records = tables.listing_records(spark, small_dir)
    stamp = records.agg(F.max("batch_stamp")).first()[0]
    run = records.where(F.col("batch_stamp") == stamp).drop("batch_stamp")
    raised = run.withColumn("price", F.when(F.col("price").isNotNull(), F.lit("123456")))
    others = records.where(F.col("batch_stamp") != stamp)
    indicators = jobs.stage_indicators(spark, small_dir)
    for name, rows in (("raised", raised), ("none", run.limit(0))):  # as many rows as before, then none
        file = f"{scratch_dir}/{name}"
        rows.coalesce(1).write.option("header", True).option("escape", '"').csv(file)
        for _ in range(2):  # correcting again changes nothing
            found = correct_landing_run(spark, small_dir, file, f"{scratch_dir}/bronze").collect()
            whole = stage_listings(others.drop("batch_stamp").unionByName(rows))
            for mart, df in marts.build_marts(whole, indicators).items():
                stored = jobs.gold_store(spark).read(mart)
                assert normalize([tuple(r) for r in stored.collect()]) == normalize(
                    [tuple(r) for r in df.collect()]), mart
        before = {r.state: r.total_listings for r in marts.gold_price_stats(
            stage_listings(records), indicators).collect()}
        after = {r.state: r.total_listings for r in marts.gold_price_stats(whole, indicators).collect()}
        assert {r.state: (r.listings_before, r.listings_after) for r in found} == {
            state: (before.get(state, 0), after.get(state, 0)) for state in before.keys() | after.keys()}
