"""Newest values of the indicator series.

"Newest" is the greatest observation date (NULL dates last); among equal dates the greatest
value wins (NULL last, NaN above every number).  Spark orders structs field by field with NULL
lowest and NaN highest, so ``max(struct(date, value))`` picks exactly that row.  It is a plain
aggregate with map-side partial results, so it needs no sort and no per-series window.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MORTGAGE_SERIES = "MORTGAGE30US"
PRICE_INDEX_SERIES = "CSUSHPINSA"


def _latest_of(series_id: str) -> Column:
    point = F.struct(F.col("observation_date").alias("d"), F.col("indicator_value").alias("v"))
    return F.max(F.when(F.col("series_id") == F.lit(series_id), point))


def latest_indicators(staged: DataFrame, mortgage_series: str = MORTGAGE_SERIES,
                      index_series: str = PRICE_INDEX_SERIES) -> DataFrame:
    """One row: ``current_mortgage_rate`` and ``current_case_shiller_index``.

    A global aggregate always yields exactly one row, so a missing series gives NULL.
    """
    return staged.agg(
        _latest_of(mortgage_series)["v"].alias("current_mortgage_rate"),
        _latest_of(index_series)["v"].alias("current_case_shiller_index"),
    )


def latest_mortgage_rate(staged: DataFrame, mortgage_series: str = MORTGAGE_SERIES) -> DataFrame:
    """One row with ``mortgage_rate`` (possibly NULL), or no row when the series is absent."""
    latest = staged.agg(_latest_of(mortgage_series).alias("latest"))
    return latest.where(F.col("latest").isNotNull()).select(
        F.col("latest")["v"].alias("mortgage_rate"))


def latest_per_series(staged: DataFrame) -> DataFrame:
    """Newest (observation_date, indicator_value) of every non-NULL series."""
    point = F.struct(F.col("observation_date").alias("d"), F.col("indicator_value").alias("v"))
    return (staged.where(F.col("series_id").isNotNull())
            .groupBy("series_id").agg(F.max(point).alias("latest"))
            .select("series_id", F.col("latest")["d"].alias("observation_date"),
                    F.col("latest")["v"].alias("indicator_value")))
