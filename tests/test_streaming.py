"""Streaming jobs agree with the batch path, and reruns or restarts never duplicate a message."""

import os

import pytest
from pyspark.sql import functions as F

from homeledger.operators import marts
from homeledger.operators.indicators import latest_per_series
from homeledger.operators.messages import bronze_rows, feed_counts, route_messages
from homeledger.operators.partials import listing_partials
from homeledger.operators.staging import stage_indicators, stage_listings
from homeledger.plans import stream_jobs
from homeledger.sources import tables
from homeledger.streaming import aggregates, ingest
from homeledger.streaming.topic import read_topic_stream


def _key_rows(df):
    return sorted(tuple(r) for r in df.select(
        "topic_partition", "message_offset", "feed", "city", "state", "zip_code", "price", "bed",
        "bath", "house_size", "acre_lot", "series_id", "date", "value",
        F.to_json("extra").alias("extra")).collect())


@pytest.fixture(scope="module", params=["sf0.001", "odd"])
def folder(request):
    return os.path.join(os.environ["TEST_DATA_DIR"], request.param)


@pytest.fixture(scope="module")
def batch_routed(spark, folder):
    return bronze_rows(route_messages(tables.topic_messages(spark, folder)))


def test_ingest_matches_batch_routing_and_rerun_adds_nothing(spark, folder, batch_routed):
    first = stream_jobs.ingest_bronze(spark, folder)
    assert _key_rows(first) == _key_rows(batch_routed)
    again = stream_jobs.ingest_bronze(spark, folder)
    assert again.count() == first.count()


def test_continuous_ingest_across_restarts(spark, folder, scratch_dir, batch_routed):
    topic_dir = os.path.join(scratch_dir, "topic")
    messages = tables.topic_messages(spark, folder)
    messages.where("message_offset % 2 = 0").coalesce(1).write.parquet(f"{topic_dir}/seg=0")
    paths = ingest.IngestPaths(os.path.join(scratch_dir, "state"))

    def stream():
        return read_topic_stream(spark, topic_dir + "/*", max_files_per_trigger=1)

    def landed():
        return sum(r["listing"] + r["indicator"] + r["rejected"]
                   for r in ingest.batch_counts(spark, paths).collect())

    assert landed() == ingest.read_batches(spark, paths).count() == 0
    ingest.run_continuous(stream(), paths, "1 second")
    assert landed() == messages.where("message_offset % 2 = 0").count() > 0
    messages.where("message_offset % 2 = 1").coalesce(1).write.parquet(f"{topic_dir}/seg=1")
    ingest.run_continuous(stream(), paths, "1 second")
    ingest.run_continuous(stream(), paths, "1 second")
    assert landed() == messages.count()
    assert _key_rows(ingest.read_batches(spark, paths)) == _key_rows(batch_routed)


def test_repeated_and_unfinished_batches_count_once(spark, small_dir, scratch_dir):
    rows = ingest.bronze_stream(tables.topic_messages(spark, small_dir))
    even, odd = rows.where("message_offset % 2 = 0"), rows.where("message_offset % 2 = 1")
    paths = ingest.IngestPaths(scratch_dir)
    for batch, batch_id in ((even, 0), (odd, 1), (odd, 1), (rows.limit(0), 2)):
        ingest.land_batch(batch, batch_id, paths)
    # a batch whose run stopped before it was logged
    even.write.partitionBy("feed").parquet(f"{paths.batches}/folder=b0-stopped")
    assert _key_rows(ingest.read_batches(spark, paths)) == _key_rows(rows)
    counts = {r.batch_id: r.listing + r.indicator + r.rejected
              for r in ingest.batch_counts(spark, paths).collect()}
    assert counts == {0: even.count(), 1: odd.count(), 2: 0}


def test_an_earlier_result_stays_readable(spark, small_dir, scratch_dir):
    topic, result, state = (os.path.join(scratch_dir, name) for name in ("topic", "result", "state"))
    messages = tables.topic_messages(spark, small_dir)
    schema = stream_jobs.FEED_COUNT_SCHEMA
    results = []
    for part in range(2):
        messages.where(f"message_offset % 2 = {part}").coalesce(1).write.parquet(f"{topic}/seg={part}")
        aggregates.run_complete(aggregates.feed_count_stream(read_topic_stream(spark, topic + "/*")), result, state)
        results.append(aggregates.read_result(spark, result, schema))
    totals = [r.agg(F.sum("messages")).first()[0] for r in results]
    assert totals == [messages.where("message_offset % 2 = 0").count(), messages.count()]


def test_resume_reads_only_after_committed_positions(spark, folder, batch_routed):
    got = stream_jobs.resume_ingest(spark, folder)
    commits = tables.offset_commits(spark, folder)
    starts = ingest.start_positions(commits, "bronze_loader")
    want = (batch_routed.join(starts, "topic_partition", "left")
            .where(F.col("message_offset") >= F.coalesce("_start", F.lit(0))).drop("_start"))
    assert _key_rows(got) == _key_rows(want)
    assert stream_jobs.resume_ingest(spark, folder).count() == got.count()


def test_stream_feed_counts_equal_batch(spark, folder, batch_routed):
    got = sorted(tuple(r) for r in stream_jobs.stream_feed_counts(spark, folder).collect())
    want = sorted(tuple(r) for r in feed_counts(batch_routed).collect())
    assert got == want


def test_stream_state_counts_equal_batch(spark, folder, batch_routed):
    staged = stage_listings(batch_routed.where("feed = 'listing'"))
    want = sorted(tuple(r) for r in staged.where("state IS NOT NULL").groupBy("state").count()
                  .collect())
    got = sorted(tuple(r) for r in
                 stream_jobs.stream_state_listing_counts(spark, folder).collect())
    assert got == want


def test_stream_latest_indicators_equal_batch(spark, folder, batch_routed):
    staged = stage_indicators(batch_routed.where("feed = 'indicator'"))
    want = sorted(tuple(r) for r in latest_per_series(staged).collect())
    got = sorted(tuple(r) for r in stream_jobs.stream_latest_indicators(spark, folder).collect())
    assert got == want


def test_stream_overview_equals_batch_overview(spark, folder, batch_routed):
    listings = stage_listings(batch_routed.where("feed = 'listing'"))
    indicators = stage_indicators(batch_routed.where("feed = 'indicator'"))
    want = [tuple(r) for r in marts.gold_market_overview(listings, indicators).collect()]
    got = [tuple(r) for r in stream_jobs.stream_market_overview(spark, folder).collect()]
    assert got == want


def test_overview_merges_only_new_batches(spark, small_dir, scratch_dir):
    routed = route_messages(tables.topic_messages(spark, small_dir)).persist()
    listings = stage_listings(routed.where("feed = 'listing'"))
    indicators = stage_indicators(routed.where("feed = 'indicator'"))
    assert aggregates.merged_overview(spark, scratch_dir).first().total_listings == 0
    # an attempt that stopped half-way
    listing_partials(listings).write.parquet(f"{scratch_dir}/batches/0-stopped/listings")
    third = F.pmod("message_offset", F.lit(3))
    for batch_id in range(3):
        for _ in range(1 + batch_id % 2):  # the second batch is repeated, as after a failure
            aggregates.write_overview_partials(routed.where(third == batch_id), batch_id, scratch_dir)
        if batch_id != 1:
            got = aggregates.merged_overview(spark, scratch_dir)
    assert [tuple(r) for r in got.collect()] == [
        tuple(r) for r in marts.gold_market_overview(listings, indicators).collect()]
    # a call without new batches reads the merged tables alone
    partials, _ = aggregates.merge_batches(spark, scratch_dir)
    assert all("/merged/2-" in name for name in partials.inputFiles())


def test_continuous_ingest_reports_per_batch_counts(spark, small_dir):
    rows = stream_jobs.continuous_ingest(spark, small_dir).collect()
    paths = ingest.IngestPaths(stream_jobs._state_dir(spark, "continuous_ingest",
                                                      stream_jobs._source_tag(spark, small_dir)))
    report = spark.read.parquet(f"{paths.root}/batch_feed_counts")
    totals = report.agg(F.sum("listing").alias("l"), F.sum("indicator").alias("i"),
                        F.sum("rejected").alias("r")).first()
    by_feed = {r.feed: r.messages for r in
               feed_counts(route_messages(tables.topic_messages(spark, small_dir))).collect()}
    assert len(rows) == sum(by_feed.values())
    assert (totals.l, totals.i, totals.r) == (by_feed.get("listing", 0),
                                              by_feed.get("indicator", 0),
                                              by_feed.get("rejected", 0))
