"""Connected components of a graph that is too large for one machine."""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.storage import stored


def spanning(i: np.ndarray, j: np.ndarray, nodes: int) -> np.ndarray:
    """For each node the smallest node that the pairs connect it with."""
    low = np.arange(nodes)
    while True:
        pair = np.minimum(low[i], low[j])
        new = low.copy()
        np.minimum.at(new, i, pair)
        np.minimum.at(new, j, pair)
        new = new[new]
        if (new == low).all():
            return low
        low = new


def _hook(edges: DataFrame, larger: bool) -> DataFrame:
    """Point the neighbours of every node at the smallest node around it.

    ``edges`` has ``a > b``.  With ``larger``, each node passes its minimum on to its larger
    neighbours; otherwise to its smaller ones and itself.
    """
    seen = edges
    if larger:
        seen = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = seen.groupBy("a").agg(F.min("b").alias("low"))
    lowest = stored(lowest.select(F.col("a").alias("node"), F.least("a", "low").alias("low")),
                    "lowest")
    moved = seen.join(lowest, F.col("a") == F.col("node"))
    if larger:
        moved = moved.where("b > a").select(F.col("b").alias("a"), F.col("low").alias("b"))
    else:
        moved = moved.select(F.col("b").alias("a"), F.col("low").alias("b")).unionByName(
            lowest.select(F.col("node").alias("a"), F.col("low").alias("b")))
    return moved.where("a > b").distinct()


def connected(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component`` (its smallest node).

    ``links`` has pairs ``a, b`` of comparable ids, in any direction and with repeats; a pair of
    equal or missing ids links nothing.  Alternating steps over larger and smaller neighbours turn
    every component into a star around its smallest node in a few rounds.  A node with very many
    neighbours is reduced by a partial minimum and never gathered.
    """
    edges = stored(links.where("a <> b").select(
        F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct(), "links")
    mark = None
    while True:
        edges = stored(_hook(_hook(edges, True), False), "links")
        now = edges.select(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == mark:
            break
        mark = now
    stars = edges.select(F.col("a").alias("node"), F.col("b").alias("component"))
    return stars.unionByName(stars.select(F.col("component").alias("node"), "component").distinct())
