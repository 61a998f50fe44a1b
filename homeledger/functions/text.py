"""Text helpers for raw listing fields."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Field texts that a CSV reader with common defaults treats as a missing value.  Matching is
# exact: case and surrounding blanks matter, so " NA" and "na" stay as text.
MISSING_VALUE_TOKENS = (
    "", "#N/A", "#N/A N/A", "#NA", "-1.#IND", "-1.#QNAN", "-NaN", "-nan", "1.#IND", "1.#QNAN",
    "<NA>", "N/A", "NA", "NULL", "NaN", "None", "n/a", "nan", "null",
)

# The eight listing fields that staging reads, in the order the text tables carry them.
LISTING_FIELDS = ("city", "state", "zip_code", "price", "bed", "bath", "house_size", "acre_lot")

# All twelve fields of a listing record as the listings file names them.
LISTING_RECORD_FIELDS = ("brokered_by", "status", "price", "bed", "bath", "acre_lot", "street",
                         "city", "state", "zip_code", "house_size", "prev_sold_date")


def null_missing_token(c) -> Column:
    """The text unchanged, or NULL when it is NULL or exactly one of the missing-value tokens."""
    col = F.col(c) if isinstance(c, str) else c
    return F.when(~col.isin(*MISSING_VALUE_TOKENS), col)
