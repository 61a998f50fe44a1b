"""Streaming ingestion of the topic into the bronze table.

Messages are decoded and routed per micro-batch (``operators.messages.route_messages``) and
appended to one Parquet table partitioned by ``feed``.  Spark's file sink records each batch in
its commit log only after the files are written, and the checkpoint records the consumed input,
so a restarted or repeated run neither loses nor duplicates a message.  Rejected messages land
in ``feed=rejected`` with their raw bytes and reason (the quarantine).
"""

from __future__ import annotations

import time
import uuid
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators.audits import latest_commits
from homeledger.operators.messages import (BRONZE_COLUMNS, FEED_INDICATOR, FEED_LISTING, FEED_REJECTED,
                                           ROUTED_FIELDS, route_messages)
from homeledger.session import path_exists

BATCH_STAMP_FORMAT = "%Y%m%d_%H%M%S"
FEEDS = (FEED_LISTING, FEED_INDICATOR, FEED_REJECTED)


@dataclass
class IngestPaths:
    """Where one ingestion pipeline keeps its bronze table, checkpoint and commit log."""
    root: str

    @property
    def bronze(self) -> str:
        return f"{self.root}/bronze"

    @property
    def checkpoint(self) -> str:
        return f"{self.root}/checkpoint"

    @property
    def batches(self) -> str:
        return f"{self.root}/batches"

    @property
    def batch_feed_counts(self) -> str:
        return f"{self.root}/batch_feed_counts"

    @property
    def commits(self) -> str:
        return f"{self.root}/offset_commits"


def bronze_stream(messages: DataFrame) -> DataFrame:
    """Routed messages in the stored bronze layout: the routed columns, plus the landing run's
    ``batch_stamp`` (when it started, the same for all its micro-batches), the publish time, and for rejected rows the raw value and the reason."""
    routed = route_messages(messages, keep=("topic_partition", "message_offset", "published_at",
                                            "message_value"))
    rejected = F.col("feed") == F.lit(FEED_REJECTED)
    return routed.select(
        *BRONZE_COLUMNS,
        F.lit(datetime.now(timezone.utc).strftime(BATCH_STAMP_FORMAT)).alias("batch_stamp"),
        "published_at",
        F.when(rejected, F.col("message_value")).alias("raw_value"),
        F.when(rejected, F.col("reason")).alias("reject_reason"))


def start_bronze_sink(stream: DataFrame, paths: IngestPaths, trigger: dict, name: str | None = None):
    writer = (bronze_stream(stream).writeStream.format("parquet").partitionBy("feed")
              .option("checkpointLocation", paths.checkpoint).outputMode("append")
              .trigger(**trigger))
    if name:
        writer = writer.queryName(name)
    return writer.start(paths.bronze)


BRONZE_TYPES = T.StructType(
    [T.StructField("topic_partition", T.IntegerType()),
     T.StructField("message_offset", T.LongType()), T.StructField("feed", T.StringType())]
    + [T.StructField(f, T.StringType()) for f in ROUTED_FIELDS]
    + [T.StructField("extra", T.MapType(T.StringType(), T.StringType()))])


def read_bronze(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The bronze table as committed by the sink (its commit log hides partial writes)."""
    if not path_exists(spark, paths.bronze):
        return spark.createDataFrame([], BRONZE_TYPES)
    return spark.read.parquet(paths.bronze).select(*BRONZE_COLUMNS)


def drain(stream: DataFrame, paths: IngestPaths) -> None:
    """Consume everything available now into bronze, then stop."""
    start_bronze_sink(stream, paths, {"availableNow": True}).awaitTermination()


BATCH_COUNTS = "batch_id long, folder string, " + ", ".join(f"{feed} long" for feed in FEEDS)


def land_batch(batch: DataFrame, batch_id: int, paths: IngestPaths) -> None:
    """Store a micro-batch of bronze rows, then log its folder with its messages per feed.

    Rows count as landed once their folder is logged.  A batch that is repeated after a failure gets a
    new folder and a new log row, and the newest counts.
    """
    folder, seen = f"b{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", Observation()
    (batch.observe(seen, *[F.count_if(F.col("feed") == feed).alias(feed) for feed in FEEDS])
     .write.partitionBy("feed").parquet(f"{paths.batches}/folder={folder}"))
    row = (batch_id, folder, *[seen.get[feed] for feed in FEEDS])
    (batch.sparkSession.createDataFrame([row], BATCH_COUNTS).coalesce(1)
     .write.mode("append").parquet(paths.batch_feed_counts))


def run_continuous(stream: DataFrame, paths: IngestPaths, interval: str = "5 seconds",
                   stop_when_idle: bool = True) -> None:
    """Ingest in periodic micro-batches, each stored and counted by ``land_batch``.

    With ``stop_when_idle`` the query stops once all input available at the start is processed
    (the checkpoint lets a later run resume where it stopped); otherwise it runs until stopped.
    """
    query = (stream.transform(bronze_stream).writeStream
             .foreachBatch(lambda batch, batch_id: land_batch(batch, batch_id, paths))
             .option("checkpointLocation", f"{paths.checkpoint}-batches")
             .trigger(processingTime=interval).start())
    if stop_when_idle:
        query.processAllAvailable()
        query.stop()
    else:
        query.awaitTermination()


def batch_counts(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """Messages per feed of every micro-batch that ``run_continuous`` landed, and its folder."""
    if not path_exists(spark, paths.batch_feed_counts):
        return spark.createDataFrame([], BATCH_COUNTS)
    log = spark.read.schema(BATCH_COUNTS).parquet(paths.batch_feed_counts)
    return log.groupBy("batch_id").agg(F.max(F.struct("folder", *FEEDS)).alias("newest")).select(
        "batch_id", "newest.*")


def read_batches(spark: SparkSession, paths: IngestPaths) -> DataFrame:
    """The bronze rows that ``run_continuous`` landed, each once."""
    if not path_exists(spark, paths.batches):
        return spark.createDataFrame([], BRONZE_TYPES)
    stored = spark.read.schema(T.StructType([*BRONZE_TYPES, T.StructField("folder", T.StringType())]))
    landed = batch_counts(spark, paths).select("folder")
    return stored.parquet(paths.batches).join(landed, "folder", "left_semi").select(*BRONZE_COLUMNS)


def start_positions(commits: DataFrame, group: str) -> DataFrame:
    """Per topic partition, the group's newest committed position (the next offset to read)."""
    return (latest_commits(commits.where(F.col("consumer_group") == F.lit(group)))
            .select("topic_partition", F.col("committed_offset").alias("_start")))


def from_positions(stream: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after their partition's start position (offset 0 without a commit).

    The start table has one row per topic partition, so it is broadcast to the stream.
    """
    return (stream.join(F.broadcast(starts), "topic_partition", "left")
            .where(F.col("message_offset") >= F.coalesce(F.col("_start"), F.lit(0)))
            .drop("_start"))


def commit_positions(spark: SparkSession, ingested: DataFrame, group: str,
                     commits_path: str) -> DataFrame:
    """Append the group's new positions (greatest ingested offset + 1 per partition)."""
    new = (ingested.groupBy("topic_partition")
           .agg((F.max("message_offset") + 1).alias("committed_offset"))
           .select(F.lit(group).alias("consumer_group"), "topic_partition", "committed_offset",
                   F.current_timestamp().alias("committed_at")))
    new.write.mode("append").parquet(commits_path)
    return spark.read.parquet(commits_path)
