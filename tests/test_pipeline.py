"""Publishing round trips through the topic, offsets stay gap-free, and the daily run counts
the re-sent file again without ingesting any message twice."""

import os

import pytest

from pyspark.sql import functions as F

from homeledger.functions.text import LISTING_FIELDS
from homeledger.operators.messages import route_messages
from homeledger.plans import jobs, stream_jobs
from homeledger.plans.pipeline import produce
from homeledger.sources import tables
from homeledger.sources.listings_csv import listing_text
from homeledger.sources.responses import explode_observations
from homeledger.sources.topic_log import FileTopic


def test_published_messages_route_back_to_their_inputs(spark, small_dir, scratch_dir):
    topic = FileTopic(spark, os.path.join(scratch_dir, "topic"), partitions=3)
    listings_file = tables.listing_csv(spark, small_dir).repartition(5)
    responses = tables.series_responses(spark, small_dir)
    produce(listings_file, responses, topic)
    written = topic.read()
    routed = route_messages(written)

    # listings: the file's text with missing-value tokens nulled, as a multiset
    want = sorted((tuple(r) for r in listing_text(listings_file, LISTING_FIELDS).collect()), key=repr)
    got = sorted((tuple(r) for r in routed.where("feed = 'listing'").select(*LISTING_FIELDS)
                  .collect()), key=repr)
    assert got == want

    # indicators: one per object element of the successful responses
    obs = explode_observations(responses)
    want_obs = sorted((tuple(r) for r in obs.select("series_id", "date", "value").collect()),
                      key=repr)
    got_obs = sorted((tuple(r) for r in routed.where("feed = 'indicator'")
                      .select("series_id", "date", "value").collect()), key=repr)
    assert got_obs == want_obs
    assert routed.where("feed = 'rejected'").count() == 0

    # offsets of every partition run 0..n-1 without gaps or repeats
    stats = written.groupBy("topic_partition").agg(
        F.min("message_offset").alias("lo"), F.max("message_offset").alias("hi"),
        F.count(F.lit(1)).alias("n"), F.count_distinct("message_offset").alias("d")).collect()
    for s in stats:
        assert s.lo == 0 and s.hi == s.n - 1 and s.d == s.n

    # a second append continues each partition where it ended
    produce(listings_file, responses, topic)
    again = topic.read().groupBy("topic_partition").agg(
        F.max("message_offset").alias("hi"), F.count(F.lit(1)).alias("n"),
        F.count_distinct("message_offset").alias("d")).collect()
    for s in again:
        assert s.hi == s.n - 1 and s.d == s.n


def test_daily_run_counts_the_file_again_and_ingests_once(spark, small_dir):
    first = {(r.suite, r.table_name, r.check_name, r.column_name): r.failures
             for r in stream_jobs.daily_refresh(spark, small_dir).collect()}
    overview1 = jobs.gold_store(spark).read("gold_market_overview").first()
    stream_jobs.daily_refresh(spark, small_dir)
    overview2 = jobs.gold_store(spark).read("gold_market_overview").first()
    priced = listing_text(tables.listing_csv(spark, small_dir), LISTING_FIELDS)
    file_rows = priced.where(F.col("price").isNotNull()).count()
    assert overview2.total_listings - overview1.total_listings == file_rows
    assert len(first) == 19


def test_listings_csv_round_trip(spark, small_dir, scratch_dir):
    """A CSV written from the listings table reads back, by header, to the same text."""
    from homeledger.sources.listings_csv import read_listings_csv
    source = tables.listing_csv(spark, small_dir)
    path = os.path.join(scratch_dir, "listings_csv")
    # shuffled column order: the reader must bind by header name, not position
    cols = list(reversed(source.columns))
    (source.select(*cols).write.option("header", "true").option("quoteAll", "true")
     .option("ignoreLeadingWhiteSpace", "false").option("ignoreTrailingWhiteSpace", "false")
     .csv(path))
    back = listing_text(read_listings_csv(spark, path), LISTING_FIELDS)
    want = listing_text(source, LISTING_FIELDS)
    assert sorted((tuple(r) for r in back.collect()), key=repr) == \
        sorted((tuple(r) for r in want.collect()), key=repr)


def test_published_marts_keep_descriptions(spark, small_dir):
    counts = {r.table_name: r.rows for r in jobs.publish_warehouse(spark, small_dir).collect()}
    assert set(counts) == {"gold_price_stats", "gold_city_stats", "gold_property_segments",
                           "gold_affordability", "gold_market_overview"}
    for name, rows in counts.items():
        assert rows == jobs.gold_store(spark).read(name).count()
    info = {r.col_name: r.data_type for r in
            spark.sql("DESCRIBE TABLE EXTENDED serving.gold_price_stats").collect()}
    assert info.get("Comment", "").startswith("Listing price summary")
    columns = {r.col_name: r.comment for r in
               spark.sql("DESCRIBE TABLE serving.gold_price_stats").collect()}
    assert columns["max_price"] == "Highest parsed price."


def test_cards_reuse_a_mart_only_while_its_inputs_are_unchanged(spark, small_dir, scratch_dir):
    data = os.path.join(scratch_dir, "tables")
    for name in ("listing_records", "observation_records"):
        tables.read_table(spark, small_dir, name).write.parquet(f"{data}/{name}.parquet")
    first = jobs.card_total_listings(spark, data).first().total_listings
    marker = jobs.gold_store(spark).built_from("gold_market_overview")
    assert marker is not None
    assert jobs.card_total_listings(spark, data).first().total_listings == first
    assert jobs.gold_store(spark).built_from("gold_market_overview") == marker
    extra = tables.read_table(spark, small_dir, "listing_records").limit(7)
    extra.write.mode("append").parquet(f"{data}/listing_records.parquet")
    added = extra.where("price IS NOT NULL").count()
    assert jobs.card_total_listings(spark, data).first().total_listings == first + added


def test_session_settings_select_the_connectors(spark, small_dir):
    from homeledger import session
    from homeledger.sources.warehouse import CatalogWarehouse, JdbcWarehouse
    assert isinstance(jobs.serving_warehouse(spark), CatalogWarehouse)
    spark.conf.set(session.WAREHOUSE_JDBC_URL, "jdbc:postgresql://warehouse.example/db")
    spark.conf.set(session.KAFKA_SERVERS, "broker.example:9092")
    spark.conf.set(session.KAFKA_TOPIC, "listings")
    try:
        assert isinstance(jobs.serving_warehouse(spark), JdbcWarehouse)
        # the Kafka connector is not installed here: choosing it fails when the source loads
        with pytest.raises(Exception, match="(?i)kafka"):
            stream_jobs.topic_stream(spark, small_dir)
    finally:
        for key in (session.WAREHOUSE_JDBC_URL, session.KAFKA_SERVERS, session.KAFKA_TOPIC):
            spark.conf.unset(key)
    assert stream_jobs.topic_stream(spark, small_dir).isStreaming


def test_file_stream_paths(spark, small_dir, scratch_dir):
    from homeledger.streaming.topic import file_stream_path
    single = tables.table_path(small_dir, "topic_messages")
    assert file_stream_path(spark, single).endswith("/[t]opic_messages.parquet")
    assert file_stream_path(spark, scratch_dir + "/") == scratch_dir
