"""Physical-plan properties the jobs rely on at scale, read from the planned query."""

from pyspark.sql import functions as F

from homeledger.operators import marts
from homeledger.plans import jobs
from homeledger.sources import tables


def _plan(df) -> str:
    """The physical plan as text, with scan metadata (pushed filters, schema) written in full."""
    spark = df.sparkSession
    spark.conf.set("spark.sql.maxMetadataStringLength", "100000")
    try:
        return df._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.maxMetadataStringLength")


def test_staging_pushes_filters_and_prunes_columns(spark, data_dir):
    plan = _plan(marts.gold_price_stats(jobs.stage_listings(spark, data_dir),
                                        jobs.stage_indicators(spark, data_dir)))
    assert "IsNotNull(price)" in plan and "IsNotNull(state)" in plan
    listing_scan = [line for line in plan.splitlines()
                    if "ReadSchema" in line and "listing_records" in line]
    assert listing_scan and all("brokered_by" not in line and "street" not in line
                                for line in listing_scan)


def test_keyed_medians_never_gather_into_one_partition(spark, data_dir):
    plan = _plan(marts.gold_city_stats(jobs.stage_listings(spark, data_dir)))
    assert "SinglePartition" not in plan
    assert "hashpartitioning(state" in plan


def test_indicators_attach_through_a_broadcast(spark, data_dir):
    plan = _plan(marts.gold_market_overview(jobs.stage_listings(spark, data_dir),
                                            jobs.stage_indicators(spark, data_dir)))
    assert "BroadcastNestedLoopJoin" in plan and "BroadcastExchange" in plan


def test_message_decoding_is_arrow_batched(spark, data_dir):
    plan = _plan(jobs.route_messages(spark, data_dir))
    assert "ArrowEvalPython" in plan and "BatchEvalPython" not in plan


def test_new_runs_are_read_through_a_pushed_filter(spark, data_dir):
    records = tables.listing_records(spark, data_dir)
    plan = _plan(records.where(F.col("batch_stamp").isin(["20260105_000000",
                                                          "20260106_000000"])))
    assert "In(batch_stamp, [20260105_000000,20260106_000000])" in plan
