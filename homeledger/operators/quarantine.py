"""Landed rows that would fail the column tests of the staging tables, set apart from the others."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.numbers import parse_decimal


def _split(records: DataFrame, failing: F.Column) -> tuple[DataFrame, DataFrame]:
    return records.where(~failing), records.where(failing)


def split_listings(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records to keep, and those whose price text is present but is no number."""
    return _split(records, F.col("price").isNotNull() & parse_decimal("price").isNull())


def split_observations(records: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Records to keep, and those that staging would keep although they name no series."""
    staged = (F.col("date").isNotNull() & F.col("value").isNotNull()
              & F.coalesce(F.col("value") != F.lit("."), F.lit(False)))
    return _split(records, staged & F.col("series_id").isNull())


def counted(listings: DataFrame, observations: DataFrame) -> DataFrame:
    """Quarantined rows per table, failing column, landing run and text as landed."""
    def rows(records: DataFrame, table: str, column: str) -> DataFrame:
        return (records.groupBy("batch_stamp", F.col(column).alias("raw_value"))
                .agg(F.count(F.lit(1)).alias("rows"))
                .select(F.lit(table).alias("table_name"), F.lit(column).alias("column_name"),
                        "batch_stamp", "raw_value", "rows"))

    return rows(listings, "listing_records", "price").unionByName(
        rows(observations, "observation_records", "series_id"))
