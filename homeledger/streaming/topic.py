"""Reading the message topic as a stream.

Two transports give the same columns (``topic_partition``, ``message_offset``, ``published_at``,
``message_key``, ``message_value``): Kafka, and a file transport where the topic is Parquet
files (one file, or a folder of segment files that grows by appending files).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.session import is_file
from homeledger.sources.tables import TOPIC_SCHEMA


def file_stream_path(spark: SparkSession, path: str) -> str:
    """A path the streaming file source accepts: folders as they are, and a single file as a
    glob that matches only that file (the source lists folders or patterns, not files)."""
    path = path.rstrip("/")
    if not is_file(spark, path):
        return path
    folder, _, name = path.rpartition("/")
    return f"{folder}/[{name[0]}]{name[1:]}"


def read_topic_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None,
                      max_bytes_per_trigger: int | None = None) -> DataFrame:
    """The file-transport topic as a stream, from its earliest file.

    Micro-batches can be limited by files or by bytes, not by both.
    """
    reader = spark.readStream.schema(TOPIC_SCHEMA)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    if max_bytes_per_trigger:
        reader = reader.option("maxBytesPerTrigger", str(max_bytes_per_trigger))
    return reader.parquet(file_stream_path(spark, path))


def _topic_columns(records: DataFrame) -> DataFrame:
    return records.select(
        F.col("partition").alias("topic_partition"), F.col("offset").alias("message_offset"),
        F.col("timestamp").alias("published_at"), F.col("key").alias("message_key"),
        F.col("value").alias("message_value"))


def read_kafka_stream(spark: SparkSession, bootstrap_servers: str, topic: str,
                      starting_offsets: str = "earliest",
                      max_offsets_per_trigger: int | None = None,
                      min_partitions: int | None = None) -> DataFrame:
    """A Kafka topic as a stream, renamed to the topic columns used throughout.

    ``starting_offsets`` is "earliest" or Kafka's JSON form.  A Kafka source reads one task per topic
    partition unless told otherwise, so ``min_partitions`` (default: the cluster's parallelism)
    splits offset ranges to decode every micro-batch on all cores without a shuffle.  Needs the
    Kafka connector on the classpath.
    """
    parallelism = min_partitions or spark.sparkContext.defaultParallelism
    reader = (spark.readStream.format("kafka")
              .option("kafka.bootstrap.servers", bootstrap_servers)
              .option("subscribe", topic).option("startingOffsets", starting_offsets)
              .option("minPartitions", str(parallelism))
              .option("failOnDataLoss", "true"))
    if max_offsets_per_trigger:
        reader = reader.option("maxOffsetsPerTrigger", str(max_offsets_per_trigger))
    return _topic_columns(reader.load())


def read_kafka_batch(spark: SparkSession, bootstrap_servers: str, topic: str) -> DataFrame:
    """All messages that a Kafka topic holds now, with the topic columns used throughout.

    Filters on ``message_offset`` and ``published_at`` are applied after the broker has sent them.
    """
    return _topic_columns(spark.read.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
                          .option("subscribe", topic)
                          .option("minPartitions", str(spark.sparkContext.defaultParallelism)).load())
