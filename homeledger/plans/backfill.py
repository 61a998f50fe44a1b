"""Backfills: listings files landed in bronze as one landing run each, without the topic.

Every load is written to a folder of its own and then named in a small log.  The newest load of a
landing run counts, so loading a run again replaces its rows, and neither a running query nor a
load that stopped half-way is affected.
"""

from __future__ import annotations

import time
import uuid
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.text import LISTING_RECORD_FIELDS
from homeledger.session import path_exists
from homeledger.sources.listings_csv import listing_text, read_listings_csv
from homeledger.sources.tables import LISTING_RECORDS, SCHEMAS
from homeledger.streaming.ingest import BATCH_STAMP_FORMAT

LOADS_SCHEMA = "batch_stamp string, load string"


def load_listings_file(spark: SparkSession, file: str, bronze: str,
                       batch_stamp: str | None = None, multi_line: bool = True) -> DataFrame:
    """Land a listings CSV (a file or a folder of files) below ``bronze``; the rows landed.

    Fields are found by header name and keep their text, line breaks included; missing-value tokens
    become NULL.  All rows carry ``batch_stamp``, by default the time of the call.  With
    ``multi_line`` Spark reads each file in one task; turn it off for a large file whose fields hold
    no line breaks, so that many tasks share it.
    """
    stamp = batch_stamp or datetime.now(timezone.utc).strftime(BATCH_STAMP_FORMAT)
    load = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
    raw = read_listings_csv(spark, file, missing_ok=False, multi_line=multi_line)
    target = f"{bronze}/rows/load={load}"
    (listing_text(raw, LISTING_RECORD_FIELDS)
     .select(F.lit(stamp).alias("batch_stamp"), *LISTING_RECORD_FIELDS).write.parquet(target))
    (spark.createDataFrame([(stamp, load)], LOADS_SCHEMA).coalesce(1)
     .write.mode("append").parquet(f"{bronze}/loads"))
    return spark.read.schema(SCHEMAS[LISTING_RECORDS]).parquet(target)


def loaded_listings(spark: SparkSession, bronze: str) -> DataFrame:
    """The rows of every landing run loaded below ``bronze``, laid out as landed listing records."""
    schema = SCHEMAS[LISTING_RECORDS]
    if not path_exists(spark, f"{bronze}/loads"):
        return spark.createDataFrame([], schema)
    newest = (spark.read.schema(LOADS_SCHEMA).parquet(f"{bronze}/loads")
              .groupBy("batch_stamp").agg(F.max("load").alias("load")))
    rows = spark.read.option("basePath", f"{bronze}/rows").schema(
        f"{', '.join(f'{name} string' for name in schema.names)}, load string").parquet(f"{bronze}/rows")
    return rows.join(newest.select("load"), "load", "left_semi").select(*schema.names)
