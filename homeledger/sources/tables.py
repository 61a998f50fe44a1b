"""Readers for the landed tables of a data folder.

A data folder holds one Parquet dataset per table, named ``<table>.parquet``.  Readers select
columns by name so that Catalyst prunes the scan to the columns a job uses.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T

from homeledger.session import path_exists

LISTING_RECORDS = "listing_records"
LISTING_CSV = "listing_csv"
TOPIC_MESSAGES = "topic_messages"
OFFSET_COMMITS = "offset_commits"
OBSERVATION_RECORDS = "observation_records"
SERIES_RESPONSES = "series_responses"
MART_PUBLICATIONS = "mart_publications"

TOPIC_SCHEMA = T.StructType([
    T.StructField("topic_partition", T.IntegerType()),
    T.StructField("message_offset", T.LongType()),
    T.StructField("published_at", T.TimestampType()),
    T.StructField("message_key", T.BinaryType()),
    T.StructField("message_value", T.BinaryType()),
])


def _strings(*names: str) -> T.StructType:
    return T.StructType([T.StructField(n, T.StringType()) for n in names])


_LISTING_TEXT = ("brokered_by", "status", "price", "bed", "bath", "acre_lot", "street", "city",
                 "state", "zip_code", "house_size", "prev_sold_date")

SCHEMAS = {
    LISTING_RECORDS: _strings("batch_stamp", *_LISTING_TEXT),
    LISTING_CSV: _strings(*_LISTING_TEXT),
    TOPIC_MESSAGES: TOPIC_SCHEMA,
    OFFSET_COMMITS: T.StructType([
        T.StructField("consumer_group", T.StringType()),
        T.StructField("topic_partition", T.IntegerType()),
        T.StructField("committed_offset", T.LongType()),
        T.StructField("committed_at", T.TimestampType())]),
    OBSERVATION_RECORDS: _strings("batch_stamp", "realtime_start", "realtime_end", "date",
                                  "value", "series_id"),
    SERIES_RESPONSES: T.StructType([
        T.StructField("response_id", T.LongType()), T.StructField("series_id", T.StringType()),
        T.StructField("requested_at", T.TimestampType()),
        T.StructField("status_code", T.IntegerType()), T.StructField("body", T.StringType())]),
    MART_PUBLICATIONS: T.StructType([
        T.StructField("publication_id", T.LongType()), T.StructField("table_name", T.StringType()),
        T.StructField("started_at", T.TimestampType()),
        T.StructField("replaced_at", T.TimestampType()),
        T.StructField("batch_stamps", T.ArrayType(T.StringType()))]),
}

# Feeds that may be absent: a missing one reads as an empty table instead of failing the job.
OPTIONAL = {OBSERVATION_RECORDS, SERIES_RESPONSES, LISTING_CSV, OFFSET_COMMITS,
            MART_PUBLICATIONS}


def table_path(data_dir: str, name: str) -> str:
    return f"{data_dir.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """A landed table; an absent optional feed reads as an empty table with its schema."""
    path = table_path(data_dir, name)
    if name in OPTIONAL and not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[name])
    return spark.read.parquet(path)


def listing_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze listings: one row per landed listing record, every field as text."""
    return read_table(spark, data_dir, LISTING_RECORDS)


def observation_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bronze indicator observations: one row per landed observation, every field as text."""
    return read_table(spark, data_dir, OBSERVATION_RECORDS)


def topic_messages(spark: SparkSession, data_dir: str) -> DataFrame:
    """The message topic in its file transport: partition, offset, time, key and value bytes."""
    return read_table(spark, data_dir, TOPIC_MESSAGES)


def offset_commits(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, OFFSET_COMMITS)


def series_responses(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, SERIES_RESPONSES)


def mart_publications(spark: SparkSession, data_dir: str) -> DataFrame:
    """The log of attempts to replace served marts."""
    return read_table(spark, data_dir, MART_PUBLICATIONS)


def listing_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """The listings file as a text table (one row per data line, fields by header name)."""
    return read_table(spark, data_dir, LISTING_CSV)
