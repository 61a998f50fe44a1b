"""Mergeable listing partials, from which every mart is computed.

Listings carry no key and every landing run re-sends the whole file, so bronze grows with the
number of runs while the set of distinct listing attributes does not.  Every mart statistic is
additive over rows: counts and sums (means), extremes, per-price counts (exact medians) and the
key values themselves (distinct counts).  Partials keyed by (state, city, price, bedrooms) keep
exactly those; merging two partial tables is a sum by key, so one compacted table can absorb
each new landing run and stays about as large as the distinct listings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.numbers import price_per_sqft

KEYS = ("state", "city", "price", "bedrooms")
SCHEMA = ("state string, city string, price double, bedrooms int, n long, ppsf_sum double, "
          "ppsf_n long, sqft_sum double, sqft_n long, lot_sum double, lot_n long")
SUMS = ("n", "ppsf_sum", "ppsf_n", "sqft_sum", "sqft_n", "lot_sum", "lot_n")


def as_partials(listings: DataFrame, *carried: str) -> DataFrame:
    """Staged listings as partials of one row each; a table of partials stays as it is."""
    if "ppsf_sum" in listings.columns:
        return listings
    measures = {"ppsf": price_per_sqft("price", "sqft"), "sqft": F.col("sqft"),
                "lot": F.col("acre_lot")}
    columns = [F.lit(1).cast("long").alias("n")]
    for name, value in measures.items():
        columns += [value.alias(f"{name}_sum"), value.isNotNull().cast("long").alias(f"{name}_n")]
    return listings.select(*carried, *KEYS, *columns)


def merge_partials(*parts: DataFrame, within: tuple[str, ...] = ()) -> DataFrame:
    """Sum partial tables by key, within further columns if named; NULL keys group together."""
    union = parts[0]
    for p in parts[1:]:
        union = union.unionByName(p)
    return union.groupBy(*within, *KEYS).agg(*[F.sum(c).alias(c) for c in SUMS])


def listing_partials(listings: DataFrame, *within: str) -> DataFrame:
    """Staged listings reduced to one row per (state, city, price, bedrooms), NULLs included."""
    return merge_partials(as_partials(listings, *within), within=within)


def replace_partials(partials: DataFrame, gone: list[DataFrame], new: list[DataFrame]) -> DataFrame:
    """Partials without the rows of ``gone``, which they hold, and with those of ``new``.

    Counts stay exact.  Sums can differ in their last bits from those of a table built anew, because
    they are added in another order.
    """
    negative = [part.select(*KEYS, *[(-F.col(c)).alias(c) for c in SUMS]) for part in gone]
    merged = merge_partials(partials, *negative, *new).where("n > 0")
    sums = {c: F.when(F.col(c.replace("_sum", "_n")) > 0, F.col(c)) for c in SUMS if c.endswith("_sum")}
    return merged.withColumns(sums)
