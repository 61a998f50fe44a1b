"""Staging: typed views over the bronze text tables.

Filters look at the raw text first and casts run afterwards, so a record whose price text does
not parse is kept with a NULL price and is still counted by the marts.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.numbers import (parse_bedrooms, parse_decimal, parse_indicator_value,
                                          parse_iso_date)

STG_LISTINGS_COLUMNS = ("city", "state", "zip_code", "price", "bedrooms", "bathrooms", "sqft",
                        "acre_lot")
STG_INDICATOR_COLUMNS = ("observation_date", "indicator_value", "series_id")


def stage_listings(raw: DataFrame, *carried: str) -> DataFrame:
    """Bronze listing text to ``stg_listings``: keep records with raw price text, then type them.

    city, state and zip_code stay as written; price, bath, house_size and acre_lot become
    doubles (NULL when the text is not a decimal number); bed becomes an INT rounded half to
    even.  Every record counts, across runs and repeats.  ``carried`` columns are kept as well.
    """
    return (raw.where(F.col("price").isNotNull())
            .select(
                F.col("city").cast("string").alias("city"),
                F.col("state").cast("string").alias("state"),
                F.col("zip_code").cast("string").alias("zip_code"),
                parse_decimal("price").alias("price"),
                parse_bedrooms("bed").alias("bedrooms"),
                parse_decimal("bath").alias("bathrooms"),
                parse_decimal("house_size").alias("sqft"),
                parse_decimal("acre_lot").alias("acre_lot"), *carried,
            ))


def stage_indicators(raw: DataFrame) -> DataFrame:
    """Bronze observations to ``stg_economic_indicators``.

    Keeps rows whose date and value text are present and whose value is not the unpublished
    marker ``.``; a malformed date or value survives as NULL.
    """
    return (raw.where(F.col("date").isNotNull() & F.col("value").isNotNull()
                      & (F.col("value") != F.lit(".")))
            .select(
                parse_iso_date("date").alias("observation_date"),
                parse_indicator_value("value").alias("indicator_value"),
                F.col("series_id").cast("string").alias("series_id"),
            ))
