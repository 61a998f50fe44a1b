"""The daily pipeline: publish the listings file and indicator responses to the topic, ingest
new messages into bronze from the consumer group's committed positions, then refresh, check
and publish the marts (incrementally, from compacted partials that absorb each new run).

Nothing deduplicates listings (they carry no key), so every run that re-sends the whole file
counts its rows again; the ingestion checkpoint and committed positions make sure no message is
ingested twice.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators.messages import (FEED_INDICATOR, FEED_LISTING, listing_messages,
                                           message_value)
from homeledger.plans.incremental import PartialState, incremental_refresh
from homeledger.plans.refresh import RefreshResult
from homeledger.plans.store import TableStore
from homeledger.session import path_exists
from homeledger.sources import responses as resp
from homeledger.sources.landed_files import FILE, LandedFiles, landed_files
from homeledger.sources.listings_csv import listing_text
from homeledger.sources.topic_log import FileTopic
from homeledger.streaming import ingest
from homeledger.streaming.topic import read_topic_stream

MESSAGE_SCHEMA = T.StructType([
    T.StructField("source", T.StringType()), T.StructField("series_id", T.StringType()),
    T.StructField("payload", T.MapType(T.StringType(), T.StringType()))])


@dataclass
class ProduceResult:
    messages: DataFrame
    counts: DataFrame


def outgoing_messages(listings_file: DataFrame, responses: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Both feeds as (source, series_id, payload) and the count of skipped responses."""
    parsed = resp.parsed_responses(responses)
    listing_fields = [c for c in listings_file.columns]
    listings = listing_messages(listing_text(listings_file, listing_fields), listing_fields)
    indicators = resp.indicator_messages(responses, parsed)
    return listings.unionByName(indicators), resp.skipped_responses(parsed)


def decode_values(segment: DataFrame) -> DataFrame:
    """Read written message values back into (source, series_id, payload)."""
    doc = F.from_json(F.decode(F.col("message_value"), "UTF-8"), MESSAGE_SCHEMA)
    return segment.select(doc.alias("_m")).select("_m.source", "_m.series_id", "_m.payload")


def produce(listings_file: DataFrame, responses: DataFrame, topic: FileTopic,
            report: TableStore | None = None) -> ProduceResult:
    """Publish both feeds to the topic as UTF-8 JSON values; return the messages written."""
    messages, skipped = outgoing_messages(listings_file, responses)
    segment = topic.append(message_value(messages))
    written = decode_values(segment)
    counts = (written.agg(F.count_if(F.col("source") == "dataset").alias("listing_messages"),
                          F.count_if(F.col("source") == "api").alias("indicator_messages"))
              .crossJoin(skipped))
    if report is not None:
        counts = report.replace("produce_report", counts,
                                "Messages published and responses skipped by the last run.")
    return ProduceResult(messages=written, counts=counts)


def to_listing_records(bronze: DataFrame, *carried: str) -> DataFrame:
    """Bronze listing rows in the landed listing-record layout (fields kept in ``extra``
    return to their own columns), with any further columns carried along."""
    extra = F.col("extra")
    return bronze.where(F.col("feed") == FEED_LISTING).select(
        "batch_stamp", extra["brokered_by"].alias("brokered_by"), extra["status"].alias("status"),
        "price", "bed", "bath", "acre_lot", extra["street"].alias("street"), "city", "state",
        "zip_code", "house_size", extra["prev_sold_date"].alias("prev_sold_date"), *carried)


def to_observation_records(bronze: DataFrame) -> DataFrame:
    extra = F.col("extra")
    return bronze.where(F.col("feed") == FEED_INDICATOR).select(
        "batch_stamp", extra["realtime_start"].alias("realtime_start"),
        extra["realtime_end"].alias("realtime_end"), "date", "value", "series_id")


def ingest_from_commits(spark: SparkSession, topic: FileTopic, commits: DataFrame, group: str,
                        paths: ingest.IngestPaths) -> DataFrame:
    """Drain the topic's messages at or after the group's positions into bronze, then commit
    the new positions; return the commit log including them."""
    streams = [read_topic_stream(spark, p) for p in topic.base_paths]
    streams.append(read_topic_stream(spark, f"{topic.segments_dir}/*"))
    stream = streams[0]
    for s in streams[1:]:
        stream = stream.unionByName(s)
    starts = ingest.start_positions(commits, group)
    ingest.drain(ingest.from_positions(stream, starts), paths)
    return ingest.commit_positions(spark, ingest.read_bronze(spark, paths), group, paths.commits)


def daily_run(spark: SparkSession, listings_file: DataFrame, responses: DataFrame,
              topic: FileTopic, offset_commits: DataFrame, listing_records: LandedFiles,
              observation_records: DataFrame, state: str, gold: TableStore, warehouse,
              group: str = "bronze_loader") -> RefreshResult:
    """Produce, ingest from committed positions, then refresh, check and publish."""
    produce(listings_file, responses, topic, TableStore(spark, state, "reports"))
    paths = ingest.IngestPaths(f"{state}/ingest")
    own_commits_exist = path_exists(spark, paths.commits)
    commits = offset_commits.select("consumer_group", "topic_partition", "committed_offset",
                                    "committed_at")
    if own_commits_exist:
        commits = commits.unionByName(spark.read.parquet(paths.commits))
    ingest_from_commits(spark, topic, commits, group, paths)
    landed = spark.read.parquet(paths.bronze)
    observations = observation_records.unionByName(to_observation_records(landed))
    # the marts are folded from compacted partials: only files not seen before are read
    bronze = landed_files(spark, paths.bronze, streamed=True)
    listings = LandedFiles(
        {file: stamp for file, stamp in bronze.states.items() if f"/feed={FEED_LISTING}/" in file},
        lambda files: to_listing_records(bronze.read(files), FILE))
    return incremental_refresh([listing_records, listings], observations,
                               PartialState(spark, f"{state}/partials"), gold, warehouse)
