"""Global ranks without sorting any group in one task."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ROWS_PER_BUCKET = 50_000
LEAST_BUCKETS = 256


def bucket_count(rows: int) -> int:
    """How many ordered buckets to deal each group into, so that a group with all rows fits."""
    return LEAST_BUCKETS + rows // ROWS_PER_BUCKET


def hash_bucket(order: Column, buckets: int) -> Column:
    """The bucket of a 64-bit hash; buckets follow the order of the hashes."""
    top = F.shiftright(order, 40) + F.lit(1 << 23)
    return F.floor(top * F.lit(buckets) / F.lit(1 << 24)).cast("int")


def add_rank(rows: DataFrame, group: str, order: str, ties: list[str], buckets: int) -> DataFrame:
    """Add ``rank`` (from 0, by ``order``, a 64-bit hash) and ``group_rows`` within ``group``.

    Rows are ranked inside (group, bucket) only.  What lies before a bucket comes from a table of
    bucket counts, so a group with most of the rows is spread over as many tasks as it has buckets.
    ``rows`` is read twice and has to be stored.  Equal rows get different ranks.
    """
    rows = rows.withColumn("bucket", hash_bucket(F.col(order), buckets))
    whole = Window.partitionBy(group)
    before = whole.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    counts = (rows.groupBy(group, "bucket").agg(F.count(F.lit(1)).alias("in_bucket"))
              .select(group, "bucket",
                      F.coalesce(F.sum("in_bucket").over(before), F.lit(0)).alias("rows_before"),
                      F.sum("in_bucket").over(whole).alias("group_rows")))
    inside = Window.partitionBy(group, "bucket").orderBy(order, *ties)
    return (rows.withColumn("rank_inside", F.row_number().over(inside))
            .join(counts, [group, "bucket"])
            .withColumn("rank", F.col("rows_before") + F.col("rank_inside") - 1)
            .drop("bucket", "rank_inside", "rows_before"))
