"""Exact interpolated medians that stay distributed when one group holds most of the rows.

The median of a group is the mean of the values at 0-based positions floor((n-1)/2) and
floor(n/2) of its sorted values.  Finding them takes three passes, none of which gathers a whole
group into one task:

1. Count each distinct (group, value); the shuffle is keyed by the value too, so a hot group is
   spread over many tasks, and map-side partial counting shrinks repeated values first.
2. Sum those counts per (group, band), where a band is a narrow, order-preserving slice of the
   value range (1/64 of a decade).  A group has at most a few thousand bands, so a running sum
   over its bands is small even for the hottest group, and it tells which band holds each of
   the two middle positions and how many values precede it.
3. Only the distinct values inside those (at most two) bands are ranked, with a running sum that
   starts from the band's offset.

An optional weight column gives each row a multiplicity, which lets callers feed pre-counted
values (for example per-batch partial counts of a stream).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

BANDS_PER_DECADE = 64
_BAND_OFFSET = 100_000
_BAND_POS_INF = 400_000
_BAND_NAN = 500_000


def value_band(v: Column) -> Column:
    """A monotone non-decreasing LONG key of a double: equal for values in the same narrow band."""
    mag = F.floor(F.log10(F.abs(v)) * F.lit(BANDS_PER_DECADE)) + F.lit(_BAND_OFFSET)
    return (F.when(F.isnan(v), F.lit(_BAND_NAN))
            .when(v == F.lit(float("inf")), F.lit(_BAND_POS_INF))
            .when(v == F.lit(float("-inf")), F.lit(-_BAND_POS_INF))
            .when(v > 0, mag)
            .when(v < 0, -mag)
            .otherwise(F.lit(0))).cast("long")


def _null_safe_join(left: DataFrame, right: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Inner join on ``keys`` where NULL matches NULL; the right side's key copies are dropped."""
    renamed = right.select(*[F.col(c).alias(f"_r{c}" if c in keys else c) for c in right.columns])
    cond = None
    for k in keys:
        c = F.col(k).eqNullSafe(F.col(f"_r{k}"))
        cond = c if cond is None else cond & c
    return left.join(renamed, cond, "inner").drop(*[f"_r{k}" for k in keys])


def exact_median(df: DataFrame, keys: Sequence[str], value: str, weight: str | None = None,
                 alias: str = "median") -> DataFrame:
    """Per group of ``keys``: the exact interpolated median of non-NULL ``value``.

    Groups without any non-NULL value have no row; callers left-join the result.  With no keys
    the result has one row when any value exists.
    """
    keys = list(keys)
    w = F.col(weight).cast("long") if weight else F.lit(1).cast("long")
    counts = (df.where(F.col(value).isNotNull())
              .groupBy(*keys, F.col(value).alias("_v"))
              .agg(F.sum(w).alias("_c"))
              .where(F.col("_c") > 0)
              .withColumn("_b", value_band(F.col("_v"))))

    by_group = Window.partitionBy(*keys) if keys else Window.partitionBy()
    bands = (counts.groupBy(*keys, "_b").agg(F.sum("_c").alias("_bc"))
             .withColumn("_end", F.sum("_bc").over(
                 by_group.orderBy("_b").rowsBetween(Window.unboundedPreceding, Window.currentRow)))
             .withColumn("_n", F.sum("_bc").over(by_group))
             .withColumn("_start", F.col("_end") - F.col("_bc"))
             .withColumn("_plo", F.floor((F.col("_n") - 1) / 2))
             .withColumn("_phi", F.floor(F.col("_n") / 2))
             .where(((F.col("_start") <= F.col("_plo")) & (F.col("_plo") < F.col("_end")))
                    | ((F.col("_start") <= F.col("_phi")) & (F.col("_phi") < F.col("_end"))))
             .select(*keys, "_b", "_start", "_plo", "_phi"))

    in_bands = _null_safe_join(counts, bands, keys + ["_b"])
    by_band = (Window.partitionBy(*keys, "_b").orderBy("_v")
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    ranked = (in_bands
              .withColumn("_hi_pos", F.col("_start") + F.sum("_c").over(by_band))
              .withColumn("_lo_pos", F.col("_hi_pos") - F.col("_c")))

    def holds(pos: str) -> Column:
        return (F.col("_lo_pos") <= F.col(pos)) & (F.col(pos) < F.col("_hi_pos"))

    lo = F.max(F.when(holds("_plo"), F.col("_v")))
    hi = F.max(F.when(holds("_phi"), F.col("_v")))
    grouped = ranked.groupBy(*keys) if keys else ranked.groupBy()
    mid = F.when(lo == hi, lo).otherwise(lo + (hi - lo) * F.lit(0.5))
    return grouped.agg(mid.alias(alias))
