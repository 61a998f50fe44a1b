"""Messages landed by position: every message once, whatever is read again.

Each landing is a folder of its own and holds whole stretches of topic offsets.  A log says which
stretches a landing brought.  Where landings overlap, the newest one counts, so landing messages again
replaces them.  A landing that stopped before it reached the log is never read.
"""

from __future__ import annotations

import functools
import operator
import time
import uuid
from collections.abc import Iterable
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.session import path_exists
from homeledger.streaming.ingest import bronze_stream

RANGES = "topic_partition int, first long, stop long, landing string"


class Range(NamedTuple):
    """The offsets ``first`` to ``stop - 1`` of a topic partition, and the landing that holds them."""
    topic_partition: int
    first: int
    stop: int
    landing: str | None = None


def current_ranges(log: Iterable[Range]) -> list[Range]:
    """Which landing counts for which offsets: the newest that brought them."""
    left: dict[int, list[Range]] = {}
    for new in sorted(log, key=lambda r: r.landing):
        kept = []
        for old in left.get(new.topic_partition, []):
            kept += [old._replace(stop=min(old.stop, new.first)), old._replace(first=max(old.first, new.stop))]
        left[new.topic_partition] = [r for r in kept if r.first < r.stop] + [new]
    return [r for ranges in left.values() for r in ranges]


def missing_ranges(wanted: Iterable[Range], landed: Iterable[Range]) -> list[Range]:
    """The parts of the wanted ranges that no landing holds."""
    gaps = list(wanted)
    for have in landed:
        gaps = [part for gap in gaps for part in (
            (gap,) if gap.topic_partition != have.topic_partition else
            (gap._replace(stop=min(gap.stop, have.first)), gap._replace(first=max(gap.first, have.stop))))
            if part.first < part.stop]
    return gaps


def within(ranges: Iterable[Range]) -> Column:
    """Whether a message lies in one of the ranges.  Made of constants, so a Parquet scan skips the row
    groups that lie outside."""
    each = [(F.col("topic_partition") == r.topic_partition) & (F.col("message_offset") >= r.first)
            & (F.col("message_offset") < r.stop) for r in ranges]
    return functools.reduce(operator.or_, each, F.lit(False))


@dataclass
class Landings:
    """Bronze messages below ``root``.  The log has a row per landing and topic partition, which the
    driver reads as it reads a file listing."""
    spark: SparkSession
    root: str

    def ranges(self) -> list[Range]:
        if not path_exists(self.spark, f"{self.root}/log"):
            return []
        log = self.spark.read.schema(RANGES).parquet(f"{self.root}/log")
        return current_ranges(Range(*row) for row in log.collect())

    def land(self, messages: DataFrame, ranges: list[Range]) -> None:
        """Decode and route the topic's messages of these ranges, store them, then log them."""
        if not ranges:
            return
        landing = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        bronze_stream(messages.where(within(ranges))).write.parquet(f"{self.root}/rows/landing={landing}")
        log = [tuple(r._replace(landing=landing)) for r in ranges]
        self.spark.createDataFrame(log, RANGES).coalesce(1).write.mode("append").parquet(f"{self.root}/log")

    def read(self, wanted: list[Range]) -> DataFrame | None:
        """The landed messages of the wanted ranges, each once; None before anything was landed."""
        ranges = self.ranges()
        if not ranges:
            return None
        counts = self.spark.createDataFrame(
            [tuple(r) for r in ranges], RANGES.replace("topic_partition", "of_partition"))
        folders = [f"{self.root}/rows/landing={name}" for name in sorted({r.landing for r in ranges})]
        rows = (self.spark.read.option("basePath", f"{self.root}/rows").parquet(*folders)
                .where(within(wanted)).withColumn("landing", F.col("landing").cast("string")))
        return rows.join(counts.withColumnRenamed("landing", "of_landing"), (
            F.col("landing") == F.col("of_landing")) & (F.col("topic_partition") == F.col("of_partition"))
            & (F.col("message_offset") >= F.col("first")) & (F.col("message_offset") < F.col("stop")), "left_semi")


def ranges_from(messages: DataFrame, starts: DataFrame) -> list[Range]:
    """Per topic partition, the offsets from its start (``_start``; 0 without one) to its end."""
    ends = messages.groupBy("topic_partition").agg((F.max("message_offset") + 1).alias("stop"))
    found = ends.join(starts, "topic_partition", "left").select(
        "topic_partition", F.coalesce("_start", F.lit(0)).cast("long").alias("first"), "stop")
    return [Range(*row) for row in found.where("first < stop").collect()]  # one row per partition


def starts_at(messages: DataFrame, moment: str) -> DataFrame:
    """Per topic partition, the lowest offset published at or after ``moment``, a UTC timestamp text;
    partitions without one are left out."""
    return (messages.where(F.col("published_at") >= F.lit(moment).cast("timestamp"))
            .groupBy("topic_partition").agg(F.min("message_offset").alias("_start")))
