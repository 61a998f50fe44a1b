"""Embeddings as whole numbers."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

LARGEST = 1 << 15  # keeps squares and products of scaled components within 64 bits


def whole_numbers(vector: str, scale: int) -> Column:
    """``floor(scale * x)`` of every component, as ``array<long>``.

    NULL where the vector is missing or has a missing, non-finite or very large component
    (``LARGEST`` or more in size, which no embedding model gives).
    """
    fits = F.forall(vector, lambda x: F.coalesce(F.abs(x.cast("double")) < LARGEST, F.lit(False)))
    return F.when(fits, F.transform(vector, lambda x: F.floor(x.cast("double") * scale)))
