"""Publishing messages to the topic.

With a broker, ``publish_kafka`` writes the values and the broker assigns offsets.  In the file
transport a topic is Parquet files (existing base files plus appended segment folders) and
appending must assign each partition's offsets itself, gap-free and continuing from the
partition's end.  It does so without funnelling rows through one task: the values are first
written to a staging folder, where file name and row position name every row for good; the rows of
a file are dealt to the topic partitions in turn, and a small table (one row per file and topic
partition) says at which offset each file's share starts.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from homeledger.session import path_exists
from homeledger.sources.tables import TOPIC_SCHEMA


def publish_kafka(values: DataFrame, bootstrap_servers: str, topic: str) -> None:
    """Write unkeyed values (a ``message_value`` column) to a Kafka topic."""
    (values.select(F.lit(None).cast("binary").alias("key"), F.col("message_value").alias("value"))
     .write.format("kafka").option("kafka.bootstrap.servers", bootstrap_servers)
     .option("topic", topic).save())


class FileTopic:
    """A topic in the file transport: base files plus segments appended under ``root``."""

    def __init__(self, spark: SparkSession, root: str, base_paths=(), partitions: int = 4):
        self.spark = spark
        self.root = root.rstrip("/")
        self.base_paths = list(base_paths)
        self.partitions = partitions

    @property
    def segments_dir(self) -> str:
        return f"{self.root}/segments"

    def read(self) -> DataFrame:
        """All messages: base files and every appended segment."""
        parts = [self.spark.read.schema(TOPIC_SCHEMA).parquet(p) for p in self.base_paths]
        if path_exists(self.spark, self.segments_dir):
            parts.append(self.spark.read.schema(TOPIC_SCHEMA).parquet(f"{self.segments_dir}/*"))
        if not parts:
            return self.spark.createDataFrame([], TOPIC_SCHEMA)
        out = parts[0]
        for p in parts[1:]:
            out = out.unionByName(p)
        return out

    def ends(self) -> DataFrame:
        """Per topic partition 0..partitions-1, the next offset to assign."""
        known = self.read().groupBy("topic_partition").agg(
            (F.max("message_offset") + 1).alias("_end"))
        every = self.spark.range(self.partitions).select(F.col("id").cast("int")
                                                         .alias("topic_partition"))
        return every.join(known, "topic_partition", "left").select(
            "topic_partition", F.coalesce("_end", F.lit(0)).cast("long").alias("_end"))

    def append(self, values: DataFrame) -> DataFrame:
        """Append ``message_value`` rows as one new segment; return the written messages."""
        run = uuid.uuid4().hex
        staging = f"{self.root}/staging/{run}"
        values.select("message_value").write.parquet(f"{staging}/values")
        row = F.col("_metadata.row_index")
        numbered = self.spark.read.parquet(f"{staging}/values").select(
            "message_value", F.col("_metadata.file_name").alias("_file"),
            F.floor(row / self.partitions).alias("_pos"),
            (row % self.partitions).cast("int").alias("topic_partition"))
        per_file = numbered.groupBy("_file", "topic_partition").agg(F.count(F.lit(1)).alias("_n"))
        before = Window.partitionBy("topic_partition").orderBy("_file").rowsBetween(
            Window.unboundedPreceding, -1)
        (per_file.join(self.ends(), "topic_partition")
         .select("_file", "topic_partition",
                 (F.col("_end") + F.coalesce(F.sum("_n").over(before), F.lit(0))).alias("_first"))
         .write.parquet(f"{staging}/firsts"))
        # stored, its size is known when the join is planned
        firsts = self.spark.read.parquet(f"{staging}/firsts")
        published = F.current_timestamp()
        segment = (numbered.join(firsts, ["_file", "topic_partition"])
                   .select("topic_partition",
                           (F.col("_first") + F.col("_pos")).alias("message_offset"),
                           published.alias("published_at"),
                           F.lit(None).cast("binary").alias("message_key"), "message_value"))
        target = f"{self.segments_dir}/segment-{run}"
        segment.write.parquet(target)
        return self.spark.read.schema(TOPIC_SCHEMA).parquet(target)
