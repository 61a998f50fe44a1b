"""Shards that each hold the same mixture of sources."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.ranking import add_rank, bucket_count
from homeledger.llm.storage import stored

ROW_OVERHEAD = 16


def interleave_sources(docs: DataFrame, shards: int = 40, seed: int = 17) -> DataFrame:
    """Deal documents into shards of equal row counts in which every source has its share.

    Each source is shuffled by a seeded hash and ranked.  A row's fractional rank is its place
    within its source, from 0 to 1, shifted by a seeded part of one rank.  Sorted by it, the sources are interleaved in proportion, and
    cutting this order into equal runs gives the shards.  Only ids, sizes and hashes are shuffled,
    and no source is sorted in one task.

    Returns ``doc_id, size, text_crc32, law, shard, slot, grown_shard``: ``size`` is the UTF-8 length
    plus 16, counts differ by at most one (law ``rows``), slots run from 0 without gaps.  A
    missing text has length 0, a missing source counts as the source ''.  Repeated rows each get a
    slot.  An empty table gives an empty result.
    """
    text = F.coalesce(F.col("text"), F.lit(""))
    rows = stored(docs.select(
        "doc_id", F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        (F.octet_length(text) + ROW_OVERHEAD).cast("long").alias("size"),
        F.crc32(text.cast("binary")).alias("text_crc32"),
        F.xxhash64(F.lit(seed), F.col("doc_id"), text).alias("order")), "shard-rows")
    total = rows.count()
    buckets = bucket_count(total)

    ranked = add_rank(rows, "source", "order", ["doc_id", "size", "text_crc32"], buckets)
    # each source starts at a place of its own, so that small sources are spread as well
    phase = (F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 20)) + 0.5) / (1 << 20)
    placed = stored(ranked.select(
        "doc_id", "size", "text_crc32", "order",
        ((F.col("rank") + phase) / F.col("group_rows")).alias("fraction")).withColumn(
        "stretch", F.floor(F.col("fraction") * buckets).cast("int")), "shard-order")

    before = Window.orderBy("stretch").rowsBetween(Window.unboundedPreceding, -1)
    starts = placed.groupBy("stretch").agg(F.count(F.lit(1)).alias("n")).select(
        "stretch", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    inside = Window.partitionBy("stretch").orderBy("fraction", "order", "doc_id", "size",
                                                   "text_crc32")
    position = F.col("start") + F.col("inside") - 1
    return (placed.withColumn("inside", F.row_number().over(inside)).join(starts, "stretch")
            .withColumn("position", position)
            .withColumn("shard", F.expr(f"((position + 1) * {shards} - 1) div {max(total, 1)}"))
            .select("doc_id", "size", "text_crc32", F.lit("rows").alias("law"),
                    F.col("shard").cast("int").alias("shard"),
                    F.expr(f"position - (shard * {total}) div {shards}").alias("slot"),
                    F.lit(None).cast("int").alias("grown_shard")))
