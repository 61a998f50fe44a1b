"""The listings file: a CSV with a header line, read by header name with every field as text."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.text import LISTING_FIELDS, null_missing_token
from homeledger.session import path_exists
from homeledger.sources.tables import LISTING_CSV, SCHEMAS


def read_listings_csv(spark: SparkSession, path: str, missing_ok: bool = True,
                      multi_line: bool = False) -> DataFrame:
    """Read a listings CSV file (or folder of them) with all fields as strings.

    Columns are bound by the header's names, not by position, and no type is inferred, so
    leading zeros and number formats survive as written.  Empty fields read as NULL and the
    missing-value tokens are nulled by ``listing_text``.  A missing file reads as an empty
    table when ``missing_ok`` (the listings feed is optional), and raises otherwise.
    Set ``multi_line`` for files whose quoted fields hold line breaks: Spark then reads each file in
    one task, so deliver large listings in several files.
    """
    if missing_ok and not path_exists(spark, path):
        return spark.createDataFrame([], SCHEMAS[LISTING_CSV])
    return (spark.read.option("header", "true").option("inferSchema", "false")
            .option("escape", '"').option("multiLine", multi_line).csv(path))


def listing_text(raw: DataFrame, fields=LISTING_FIELDS) -> DataFrame:
    """The listing fields as text, NULL for missing fields and missing-value tokens."""
    return raw.select(*[(null_missing_token(f) if f in raw.columns
                         else F.lit(None).cast("string")).alias(f) for f in fields])
