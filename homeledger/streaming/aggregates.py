"""Running results maintained from the message stream.

Per-feed counts, the newest value of each indicator series and per-state listing counts are
Spark stateful aggregations: the state store keeps one row per group and each micro-batch
publishes the complete (small) result table.  The national overview needs exact distinct counts
and an exact median, which a streaming aggregation cannot keep, so each micro-batch writes its
own mergeable partials (idempotently, keyed by batch id).  Reading the overview merges the batches
since the last reading into one stored table, with the code that builds the marts incrementally.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from homeledger.operators.indicators import latest_per_series
from homeledger.operators.marts import gold_market_overview
from homeledger.operators.messages import FEED_INDICATOR, FEED_LISTING, route_messages
from homeledger.operators.partials import SCHEMA, listing_partials, merge_partials
from homeledger.operators.staging import stage_indicators, stage_listings
from homeledger.session import folder_names, path_exists, read_text, write_text


def routed_stream(messages: DataFrame) -> DataFrame:
    return route_messages(messages)


def feed_count_stream(messages: DataFrame) -> DataFrame:
    return routed_stream(messages).groupBy("feed").agg(F.count(F.lit(1)).alias("messages"))


def latest_indicator_stream(messages: DataFrame) -> DataFrame:
    """Newest (date, value) per series; a late message with an older date never wins."""
    staged = stage_indicators(routed_stream(messages).where(F.col("feed") == FEED_INDICATOR))
    point = F.struct(F.col("observation_date").alias("d"), F.col("indicator_value").alias("v"))
    return (staged.where(F.col("series_id").isNotNull()).groupBy("series_id")
            .agg(F.max(point).alias("latest")))


def state_count_stream(messages: DataFrame) -> DataFrame:
    staged = stage_listings(routed_stream(messages).where(F.col("feed") == FEED_LISTING))
    return (staged.where(F.col("state").isNotNull()).groupBy("state")
            .agg(F.count(F.lit(1)).alias("total_listings")))


def run_complete(result: DataFrame, result_path: str, checkpoint: str,
                 trigger: dict | None = None) -> None:
    """Run a streaming aggregation that stores its whole result after every batch.

    Each result has a folder of its own, and a pointer written last names the newest, so a result that
    was read earlier stays readable.
    """
    def publish(batch: DataFrame, batch_id: int) -> None:
        version = f"{batch_id}-{uuid.uuid4().hex[:8]}"
        batch.write.parquet(f"{result_path}/{version}")
        write_text(batch.sparkSession, f"{result_path}/_newest", version)

    (result.writeStream.outputMode("complete").foreachBatch(publish)
     .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
     .start().awaitTermination())


def read_result(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    version = read_text(spark, f"{path}/_newest")
    return spark.read.parquet(f"{path}/{version}") if version else spark.createDataFrame([], schema)


# ---- the national overview from per-batch partials ---------------------------------------

PARTIALS = "listings"
LATEST = "indicators"
COMPLETE = "_complete"


def write_overview_partials(batch: DataFrame, batch_id: int, root: str) -> None:
    """One micro-batch of routed messages as mergeable partials: its listing partials
    (``operators.partials``) and the newest point of each indicator series, in a folder of
    this attempt.  A marker written last completes it, so an attempt that failed is never read."""
    attempt = f"{root}/batches/{batch_id}-{uuid.uuid4().hex[:8]}"
    batch = batch.persist()
    try:
        listings = stage_listings(batch.where(F.col("feed") == FEED_LISTING))
        indicators = stage_indicators(batch.where(F.col("feed") == FEED_INDICATOR))
        listing_partials(listings).write.parquet(f"{attempt}/{PARTIALS}")
        latest_per_series(indicators).write.parquet(f"{attempt}/{LATEST}")
        write_text(batch.sparkSession, f"{attempt}/{COMPLETE}", str(batch_id))
    finally:
        batch.unpersist()


def run_overview_partials(messages: DataFrame, root: str, checkpoint: str,
                          trigger: dict | None = None) -> None:
    (routed_stream(messages).writeStream
     .foreachBatch(lambda df, batch_id: write_overview_partials(df, batch_id, root))
     .option("checkpointLocation", checkpoint).trigger(**(trigger or {"availableNow": True}))
     .start().awaitTermination())


_LATEST_SCHEMA = "series_id string, observation_date date, indicator_value double"


def merge_batches(spark: SparkSession, root: str) -> tuple[DataFrame, DataFrame]:
    """Listing partials and the newest point per series over all batches, each as a stored table.

    Only batches after those merged before are read, together with the last merged tables, so the
    cost of a call does not grow with the life of the stream.  Call it while the stream is stopped:
    all its batches are complete then.  A pointer written last names the newest merged tables.
    """
    pointer = f"{root}/_merged"
    current = read_text(spark, pointer)
    last = int(current.partition("-")[0]) if current else -1
    attempts = {int(name.partition("-")[0]): name for name in folder_names(spark, f"{root}/batches")
                if int(name.partition("-")[0]) > last and path_exists(spark, f"{root}/batches/{name}/{COMPLETE}")}
    new = sorted(attempts)  # complete attempts at a batch hold the same messages, so one of them is enough

    def parts(kind: str, schema: str) -> DataFrame:
        paths = [f"{root}/batches/{attempts[batch]}/{kind}" for batch in new]
        if current:
            paths.append(f"{root}/merged/{current}/{kind}")
        return spark.read.schema(schema).parquet(*paths) if paths else spark.createDataFrame([], schema)

    if new:
        merged = f"{new[-1]}-{uuid.uuid4().hex[:8]}"
        merge_partials(parts(PARTIALS, SCHEMA)).write.parquet(f"{root}/merged/{merged}/{PARTIALS}")
        latest_per_series(parts(LATEST, _LATEST_SCHEMA)).write.parquet(f"{root}/merged/{merged}/{LATEST}")
        write_text(spark, pointer, merged)
        current, new = merged, []
    return parts(PARTIALS, SCHEMA), parts(LATEST, _LATEST_SCHEMA)


def merged_overview(spark: SparkSession, root: str) -> DataFrame:
    """The national overview row from the partials of all batches.

    The newest points per batch stand in for the staged indicators (the newest of the newest is the
    newest), so the rules are those of the batch mart.
    """
    return gold_market_overview(*merge_batches(spark, root))
