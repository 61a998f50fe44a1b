"""Audits of the topic and the bronze tables: lag, late and repeated messages, repeated listing
records, revised observations, per-run counts and parse failures.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.numbers import parse_bedrooms, parse_decimal
from homeledger.functions.text import LISTING_RECORD_FIELDS
from homeledger.operators.marts import MART_NAMES

# Offsets per block when a per-partition running value is computed in two levels.
OFFSET_BLOCK = 1 << 16


def latest_commits(commits: DataFrame) -> DataFrame:
    """Newest commit per (group, partition): greatest committed_at, ties by greatest offset."""
    newest = F.max(F.struct("committed_at", "committed_offset"))
    return (commits.groupBy("consumer_group", "topic_partition").agg(newest.alias("_n"))
            .select("consumer_group", "topic_partition",
                    F.col("_n.committed_offset").alias("committed_offset")))


def partition_ends(messages: DataFrame) -> DataFrame:
    """End of each topic partition: its greatest offset plus one."""
    return messages.groupBy("topic_partition").agg(
        (F.max("message_offset") + 1).alias("end_offset"))


def consumer_lag(messages: DataFrame, commits: DataFrame) -> DataFrame:
    """Every (consumer group, topic partition) pair with the partition end, the group's newest
    committed position (NULL if none) and the lag between them.

    The partition ends are gathered into one row (one array entry per topic partition, a count
    fixed by the topic's configuration); each group receives that row and explodes it, so the
    pairing never multiplies two tables of unknown size.
    """
    ends = partition_ends(messages).agg(
        F.collect_list(F.struct("topic_partition", "end_offset")).alias("_ends"))
    groups = commits.select("consumer_group").distinct()
    pairs = (groups.crossJoin(F.broadcast(ends))
             .select("consumer_group", F.explode("_ends").alias("_e"))
             .select("consumer_group", "_e.topic_partition", "_e.end_offset"))
    return (pairs.join(latest_commits(commits), ["consumer_group", "topic_partition"], "left")
            .select("consumer_group", "topic_partition", "end_offset", "committed_offset",
                    (F.col("end_offset") - F.coalesce("committed_offset", F.lit(0)))
                    .alias("lag")))


def late_messages(messages: DataFrame, block: int = OFFSET_BLOCK) -> DataFrame:
    """Messages published earlier than some message at a lower offset of the same partition.

    The running maximum of earlier publish times is computed in two levels so no topic
    partition is ranked in a single task: offsets are cut into blocks, each block's maximum is
    carried forward over the (few) blocks of its partition, and rows are ranked only within
    their block.
    """
    m = (messages.where(F.col("published_at").isNotNull())
         .select("topic_partition", "message_offset", "published_at")
         .withColumn("_blk", F.floor(F.col("message_offset") / F.lit(block))))
    blocks = (m.groupBy("topic_partition", "_blk").agg(F.max("published_at").alias("_bmax"))
              .withColumn("_carry", F.max("_bmax").over(
                  Window.partitionBy("topic_partition").orderBy("_blk")
                  .rowsBetween(Window.unboundedPreceding, -1)))
              .select("topic_partition", "_blk", "_carry"))
    within = Window.partitionBy("topic_partition", "_blk").orderBy("message_offset") \
        .rowsBetween(Window.unboundedPreceding, -1)
    ranked = (m.join(blocks, ["topic_partition", "_blk"], "inner")
              .withColumn("_prev", F.greatest(F.max("published_at").over(within), F.col("_carry"))))
    lateness = (F.unix_micros(F.col("_prev")) - F.unix_micros(F.col("published_at"))) / F.lit(1e6)
    return (ranked.where(F.col("published_at") < F.col("_prev"))
            .select("topic_partition", "message_offset", "published_at",
                    lateness.alias("lateness_seconds")))


def repeated_messages(messages: DataFrame) -> DataFrame:
    """Messages whose value bytes equal those of a lower offset in the same partition.

    Values are compared by their SHA-256 digest, so only digests are shuffled.  The first offset of
    each (partition, digest) is a combinable minimum, so the aggregation is partial on the map side;
    the join back to the messages is an equi-join that adaptive execution splits when one value
    repeats very often.
    """
    valued = messages.where(F.col("message_value").isNotNull()).select(
        "topic_partition", "message_offset", F.sha2("message_value", 256).alias("digest"))
    firsts = valued.groupBy("topic_partition", "digest").agg(
        F.min("message_offset").alias("first_offset"))
    return (valued.join(firsts, ["topic_partition", "digest"], "inner")
            .where(F.col("message_offset") > F.col("first_offset"))
            .select("topic_partition", "message_offset", "first_offset"))


def repeated_listing_rows(records: DataFrame) -> DataFrame:
    """Distinct listing field combinations (NULL equal to NULL) landed more than once, with the
    number of copies and of distinct landing runs."""
    return (records.groupBy(*LISTING_RECORD_FIELDS)
            .agg(F.count(F.lit(1)).alias("copies"),
                 F.count_distinct("batch_stamp").alias("runs"))
            .where(F.col("copies") > 1))


def observation_revisions(staged: DataFrame) -> DataFrame:
    """(series, date) pairs whose landed values disagree."""
    clean = staged.where(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull()
                         & F.col("indicator_value").isNotNull()
                         & ~F.isnan("indicator_value"))
    return (clean.groupBy("series_id", "observation_date")
            .agg(F.count_distinct("indicator_value").alias("distinct_values"),
                 F.min("indicator_value").alias("min_value"),
                 F.max("indicator_value").alias("max_value"),
                 F.count(F.lit(1)).alias("landings"))
            .where(F.col("distinct_values") >= 2))


def run_counts(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """Rows per landing run in each bronze table (0 where a run landed nothing there).

    Each side is counted on its own and the two small results are unioned and summed, so no
    join is needed.
    """
    lc = listings.groupBy("batch_stamp").agg(F.count(F.lit(1)).alias("listing_rows")) \
        .withColumn("observation_rows", F.lit(0).cast("long"))
    oc = observations.groupBy("batch_stamp").agg(F.count(F.lit(1)).alias("observation_rows")) \
        .withColumn("listing_rows", F.lit(0).cast("long"))
    return (lc.unionByName(oc).groupBy("batch_stamp")
            .agg(F.sum("listing_rows").alias("listing_rows"),
                 F.sum("observation_rows").alias("observation_rows")))


NUMERIC_LISTING_FIELDS = ("price", "bed", "bath", "house_size", "acre_lot")


def cast_failure_counts(records: DataFrame) -> DataFrame:
    """Per numeric listing field: records with NULL text and records whose text does not parse
    under the staging rules.  One pass over the table, then an unpivot of the single row."""
    aggs = []
    for f in NUMERIC_LISTING_FIELDS:
        staged = parse_bedrooms(f) if f == "bed" else parse_decimal(f)
        aggs.append(F.count_if(F.col(f).isNull()).alias(f"{f}__raw_nulls"))
        aggs.append(F.count_if(F.col(f).isNotNull() & staged.isNull()).alias(f"{f}__unparseable"))
    wide = records.agg(*aggs)
    entries = F.array(*[F.struct(F.lit(f).alias("column_name"),
                                 F.col(f"{f}__raw_nulls").alias("raw_nulls"),
                                 F.col(f"{f}__unparseable").alias("unparseable"))
                        for f in NUMERIC_LISTING_FIELDS])
    return wide.select(F.inline(entries))


def served_freshness(publications: DataFrame, listings: DataFrame, observations: DataFrame
                     ) -> DataFrame:
    """Per mart: when its served copy was last replaced, from which landing runs, and how many landed
    runs it lacks.  A mart that was never replaced lacks all of them.

    Attempts that replaced nothing do not count; of equal times the greatest id is the last.
    """
    marts = publications.sparkSession.createDataFrame([(n,) for n in MART_NAMES], "table_name string")
    stamps = F.sort_array(F.array_distinct(F.array_compact("_last.batch_stamps")))
    last = (publications.where(F.col("replaced_at").isNotNull())
            .groupBy("table_name")
            .agg(F.max(F.struct("replaced_at", "publication_id", "batch_stamps")).alias("_last")))
    served = marts.join(last, "table_name", "left").select(
        "table_name", F.col("_last.replaced_at").alias("replaced_at"),
        F.coalesce(stamps, F.array().cast("array<string>")).alias("batch_stamps"))
    landed = listings.select("batch_stamp").unionByName(observations.select("batch_stamp")).distinct()
    present = (served.select("table_name", F.explode("batch_stamps").alias("batch_stamp"))
               .join(landed, "batch_stamp").groupBy("table_name")
               .agg(F.count(F.lit(1)).alias("_present")))
    return (served.join(present, "table_name", "left")
            .crossJoin(F.broadcast(landed.agg(F.count("batch_stamp").alias("_landed"))))
            .select("table_name", "replaced_at", "batch_stamps",
                    (F.col("_landed") - F.coalesce("_present", F.lit(0))).alias("pending_runs")))
