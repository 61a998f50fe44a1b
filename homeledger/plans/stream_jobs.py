"""Streaming jobs over a data folder's topic.

Each job keeps its checkpoint and outputs under the session's checkpoint folder, in a
sub-folder tagged by the input topic, so a rerun over the same topic resumes (and adds nothing
when no new messages arrived) while a different topic starts fresh.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators.messages import BRONZE_COLUMNS
from homeledger.plans import jobs
from homeledger.plans.pipeline import daily_run, produce
from homeledger.plans.store import TableStore
from homeledger.session import (KAFKA_SERVERS, KAFKA_TOPIC, checkpoint_root, input_state,
                                input_tag, is_file, path_exists, setting)
from homeledger.sources import tables
from homeledger.sources.landed_files import landed_files
from homeledger.sources.topic_log import FileTopic
from homeledger.streaming import aggregates as agg
from homeledger.streaming import ingest
from homeledger.streaming.ingest import bronze_stream
from homeledger.streaming.landings import Landings, missing_ranges, ranges_from, starts_at
from homeledger.streaming.topic import read_kafka_batch, read_kafka_stream, read_topic_stream

DEFAULT_GROUP = "bronze_loader"


def _state_dir(spark: SparkSession, job: str, *inputs: str) -> str:
    return f"{checkpoint_root(spark)}/{job}/{input_tag(*inputs)}"


def _topic(data_dir: str) -> str:
    return tables.table_path(data_dir, tables.TOPIC_MESSAGES)


def _kafka(spark: SparkSession) -> tuple[str, str] | None:
    servers, topic = setting(spark, KAFKA_SERVERS), setting(spark, KAFKA_TOPIC)
    return (servers, topic) if servers and topic else None


def topic_stream(spark: SparkSession, data_dir: str, max_bytes_per_trigger: int | None = None
                 ) -> DataFrame:
    """The message topic as a stream: Kafka when the session names a broker and topic
    (``spark.homeledger.kafka.bootstrapServers``, ``spark.homeledger.kafka.topic``), otherwise
    the data folder's topic table."""
    kafka = _kafka(spark)
    if kafka:
        return read_kafka_stream(spark, *kafka)
    return read_topic_stream(spark, _topic(data_dir),
                             max_bytes_per_trigger=max_bytes_per_trigger)


def _source_tag(spark: SparkSession, data_dir: str) -> str:
    """What a stream's state belongs to.  A topic folder grows by new files and keeps its state;
    a topic that is one file is identified by that file too, so replacing it starts afresh."""
    kafka = _kafka(spark)
    if kafka:
        return f"kafka://{kafka[0]}/{kafka[1]}"
    path = _topic(data_dir)
    return f"{path}@{input_state(spark, [path])}" if is_file(spark, path) else path


def ingest_bronze(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drain the whole topic into the bronze table as a stream, then stop; the bronze rows."""
    paths = ingest.IngestPaths(_state_dir(spark, "ingest_bronze", _source_tag(spark, data_dir)))
    ingest.drain(topic_stream(spark, data_dir), paths)
    return ingest.read_bronze(spark, paths)


def continuous_ingest(spark: SparkSession, data_dir: str, interval: str = "1 second",
                      batch_bytes: int = 64 << 30) -> DataFrame:
    """Ingest in periodic micro-batches until the available input is read; resumable.

    A micro-batch takes topic files up to ``batch_bytes``, so a backlog is read at the rate of the
    cluster and not of its number of files.
    """
    paths = ingest.IngestPaths(_state_dir(spark, "continuous_ingest",
                                          _source_tag(spark, data_dir)))
    ingest.run_continuous(topic_stream(spark, data_dir, batch_bytes), paths, interval)
    return ingest.read_batches(spark, paths).select("topic_partition", "message_offset", "feed")


def _landing_state(spark: SparkSession, data_dir: str, group: str) -> tuple[DataFrame, Landings, str]:
    """The topic's messages, what a consumer group has landed of them, and its own commit log."""
    root = _state_dir(spark, f"landings/{group}", _source_tag(spark, data_dir))
    kafka = _kafka(spark)
    messages = read_kafka_batch(spark, *kafka) if kafka else tables.topic_messages(spark, data_dir)
    return messages, Landings(spark, root), f"{root}/offset_commits"


def _committed(spark: SparkSession, commits: DataFrame, own: str) -> DataFrame:
    return commits.unionByName(spark.read.parquet(own)) if path_exists(spark, own) else commits


def _land(spark: SparkSession, messages: DataFrame, landings: Landings, starts: DataFrame, group: str,
          own_commits: str, again: bool = False) -> DataFrame:
    """Land the messages from the starts on that bronze lacks, or all of them ``again``, commit the ends
    and return the landed messages from the starts on."""
    wanted = ranges_from(messages, starts)
    landings.land(messages, wanted if again else missing_ranges(wanted, landings.ranges()))
    if wanted:
        ends = [(group, r.topic_partition, r.stop) for r in wanted]
        (spark.createDataFrame(ends, "consumer_group string, topic_partition int, committed_offset long")
         .withColumn("committed_at", F.current_timestamp()).coalesce(1)
         .write.mode("append").parquet(own_commits))
    landed = landings.read(wanted)
    if landed is None:
        landed = bronze_stream(messages.limit(0))
    return landed.select(*BRONZE_COLUMNS)


def resume_ingest(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                  own_commits: bool = False) -> DataFrame:
    """The messages at or after the group's committed positions, landed in bronze.

    Only messages that bronze lacks are read from the topic.  So a group can be set back to any earlier
    position and still gets every message from there, each once.  The ends reached are committed in
    a log of the job's own after the write.  With ``own_commits`` they count as well, so that the next
    run starts behind them; otherwise the same committed positions give the same rows again.
    """
    messages, landings, own = _landing_state(spark, data_dir, group)
    commits = tables.offset_commits(spark, data_dir)
    starts = ingest.start_positions(_committed(spark, commits, own) if own_commits else commits, group)
    return _land(spark, messages, landings, starts, group, own)


def replay_from_time(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP,
                     moment: str = "2026-10-01 00:00:00+00:00") -> DataFrame:
    """Land a group's messages again from a moment on, in place of what bronze holds of them.

    The backlog is landed first.  Then every partition is read again from its first message
    published at or after ``moment``; partitions without one are left alone.  Mends bronze after a
    faulty ingestion.
    """
    resume_ingest(spark, data_dir, group)
    messages, landings, own = _landing_state(spark, data_dir, group)
    starts = starts_at(messages, moment)
    again = messages.join(F.broadcast(starts.select("topic_partition")), "topic_partition", "left_semi")
    return _land(spark, again, landings, starts, group, own, again=True)


FEED_COUNT_SCHEMA = T.StructType([T.StructField("feed", T.StringType()),
                                  T.StructField("messages", T.LongType())])
STATE_COUNT_SCHEMA = T.StructType([T.StructField("state", T.StringType()),
                                   T.StructField("total_listings", T.LongType())])
LATEST_SCHEMA = T.StructType([
    T.StructField("series_id", T.StringType()),
    T.StructField("latest", T.StructType([T.StructField("d", T.DateType()),
                                          T.StructField("v", T.DoubleType())]))])


def _complete(spark, data_dir, job, build, schema) -> DataFrame:
    root = _state_dir(spark, job, _source_tag(spark, data_dir))
    agg.run_complete(build(topic_stream(spark, data_dir)), f"{root}/result", f"{root}/checkpoint")
    return agg.read_result(spark, f"{root}/result", schema)


def stream_feed_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running count of messages per feed, kept by a streaming aggregation."""
    return _complete(spark, data_dir, "stream_feed_counts", agg.feed_count_stream,
                     FEED_COUNT_SCHEMA)


def stream_latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Newest observation of every series, kept by a streaming aggregation."""
    latest = _complete(spark, data_dir, "stream_latest_indicators", agg.latest_indicator_stream,
                       LATEST_SCHEMA)
    return latest.select("series_id", F.col("latest.d").alias("observation_date"),
                         F.col("latest.v").alias("indicator_value"))


def stream_state_listing_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Running number of staged listings per state, kept by a streaming aggregation."""
    return _complete(spark, data_dir, "stream_state_listing_counts", agg.state_count_stream,
                     STATE_COUNT_SCHEMA)


def stream_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    """The national overview row, merged from partial aggregates of each micro-batch."""
    root = _state_dir(spark, "stream_market_overview", _source_tag(spark, data_dir))
    agg.run_overview_partials(topic_stream(spark, data_dir), f"{root}/partials",
                              f"{root}/checkpoint")
    return agg.merged_overview(spark, f"{root}/partials")


# ---- publishing and the daily run ---------------------------------------------------------

def produce_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the listings file and landed responses to a file-transport topic; the messages
    written, as (source, series_id, payload)."""
    listings_path = tables.table_path(data_dir, tables.LISTING_CSV)
    responses_path = tables.table_path(data_dir, tables.SERIES_RESPONSES)
    root = _state_dir(spark, "produce_messages", listings_path, responses_path)
    topic = FileTopic(spark, f"{root}/topic")
    result = produce(tables.listing_csv(spark, data_dir), tables.series_responses(spark, data_dir),
                     topic, TableStore(spark, root, "reports"))
    return result.messages


def daily_refresh(spark: SparkSession, data_dir: str, group: str = DEFAULT_GROUP) -> DataFrame:
    """The whole daily run over a data folder; the 19-row check report of its refresh."""
    names = (tables.LISTING_CSV, tables.SERIES_RESPONSES, tables.TOPIC_MESSAGES,
             tables.OFFSET_COMMITS, tables.LISTING_RECORDS, tables.OBSERVATION_RECORDS)
    root = _state_dir(spark, "daily_refresh", *[tables.table_path(data_dir, n) for n in names])
    base = tables.topic_messages(spark, data_dir)
    partitions = base.agg(F.max("topic_partition")).first()[0]
    topic = FileTopic(spark, f"{root}/topic", [_topic(data_dir)],
                      partitions=(partitions + 1) if partitions is not None else 1)
    result = daily_run(spark, tables.listing_csv(spark, data_dir),
                       tables.series_responses(spark, data_dir), topic,
                       tables.offset_commits(spark, data_dir),
                       landed_files(spark, tables.table_path(data_dir, tables.LISTING_RECORDS)),
                       tables.observation_records(spark, data_dir), root,
                       jobs.gold_store(spark), jobs.serving_warehouse(spark), group)
    return result.report
