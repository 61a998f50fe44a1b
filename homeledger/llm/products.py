"""The highest inner products, found block by block."""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.storage import stored
from homeledger.session import ship_package

SHARD_FLOATS = 1 << 21  # numbers in the vectors that a task searches
QUERY_FLOATS = 1 << 19  # numbers in the queries that it answers
BLOCK = 64


def _alike_together(vectors: np.ndarray) -> np.ndarray:
    """An order in which every ``BLOCK`` consecutive vectors are alike.

    The widest dimension is halved again and again, which keeps the blocks' maxima low.
    """
    done, todo = [], [np.arange(len(vectors))]
    while todo:
        rows = todo.pop()
        if len(rows) <= BLOCK:
            done.append(rows)
            continue
        own = vectors[rows]
        half = -(-len(rows) // BLOCK) // 2 * BLOCK
        split = np.argpartition(own[:, np.ptp(own, axis=0).argmax()], half)
        todo += [rows[split[half:]], rows[split[:half]]]
    return np.concatenate(done)


class Blocks:
    """Vectors in blocks, each with the least and greatest component of every dimension."""

    def __init__(self, ids: np.ndarray, vectors: np.ndarray):
        order = _alike_together(vectors)
        self.ids, self.vectors = ids[order], vectors[order]
        self.starts = np.arange(0, len(ids), BLOCK)
        self.low = np.minimum.reduceat(self.vectors, self.starts)
        self.high = np.maximum.reduceat(self.vectors, self.starts)

    def top(self, query_ids: np.ndarray, queries: np.ndarray, k: int) -> tuple[np.ndarray, ...]:
        """(query, id, score) of the ``k`` highest products per query, without its own id.

        A query takes blocks in the order of the highest score that they could hold, in growing
        waves, until no further block can reach its k-th best score.
        """
        bound = np.maximum(queries, 0) @ self.high.T + np.minimum(queries, 0) @ self.low.T
        order = np.argsort(-bound, axis=1, kind="stable")
        bound = np.take_along_axis(bound, order, 1)
        best = [np.zeros(0, np.int64)] * 2 + [np.zeros(0, queries.dtype)]
        # a bound on the k-th best score so far; equal scores can still win by their id
        least = np.full(len(queries), np.iinfo(np.int64).min if queries.dtype == np.int64 else -np.inf,
                        queries.dtype)
        done, wave = 0, 1
        while done < len(self.starts):
            query, at = np.nonzero(bound[:, done:done + wave] >= least[:, None])
            if not len(query):
                break
            block = order[query, done + at]
            by_block = np.argsort(block, kind="stable")
            query, block = query[by_block], block[by_block]
            cuts = np.flatnonzero(np.diff(block, prepend=-1, append=-1))
            found = [best]
            for a, b in zip(cuts, cuts[1:]):
                rows = slice(self.starts[block[a]], self.starts[block[a]] + BLOCK)
                own, ids = query[a:b], self.ids[rows]
                score = queries[own] @ self.vectors[rows].T
                i, j = np.nonzero((score >= least[own, None]) & (ids != query_ids[own, None]))
                found.append([own[i], ids[j], score[i, j]])
            best = _highest(*(np.concatenate(x) for x in zip(*found, strict=True)), k)
            last = np.flatnonzero(np.bincount(best[0], minlength=len(queries)) == k)
            least[last] = best[2][np.searchsorted(best[0], last, "right") - 1]
            done, wave = done + wave, 2 * wave
        return tuple(best)


def _highest(query, ids, score, k) -> list[np.ndarray]:
    """The k best of each query, in order."""
    order = np.lexsort((ids, -score, query))
    query, ids, score = query[order], ids[order], score[order]
    rank = np.arange(len(query)) - np.searchsorted(query, query)
    return [x[rank < k] for x in (query, ids, score)]


def top_products(queries: DataFrame, vectors: DataFrame, k: int = 5) -> DataFrame:
    """For each query, the ``k`` vectors with the highest inner product, ties to the smaller id.

    Both tables have ``vec_id`` and ``vector``, an ``array<long>``.  Returns ``query_id, rank, vec_id,
    score``, with ranks from 1.  A query doesn't find vectors of its own id, nor those of another length;
    where fewer than ``k`` are left, it gets them all.  Missing ids and missing or empty vectors take no part.  Of
    several rows with one id the smallest vector counts.  Other columns are ignored.

    Vectors are dealt into shards and queries into groups, both of bounded size, and every group is
    answered in every shard.  Only the ``k`` best of each leave a task.
    """
    ship_package(vectors.sparkSession)
    rows = stored(vectors.select("vec_id", "vector", F.lit(False).alias("asks")).unionByName(
        queries.select("vec_id", "vector", F.lit(True).alias("asks"))).where(
        "vec_id is not null and size(vector) > 0").withColumn("dims", F.size("vector")), "product-rows")
    sizes = rows.groupBy("dims").agg(
        F.ceil(F.count_if(~F.col("asks")) * F.col("dims") / SHARD_FLOATS).alias("shards"),
        F.ceil(F.count_if("asks") * F.col("dims") / QUERY_FLOATS).alias("groups")).where("shards > 0 and groups > 0")
    key = F.xxhash64("vec_id")
    each = F.when(F.col("asks"), F.col("shards")).otherwise(F.col("groups"))
    other = F.explode(F.sequence(F.lit(0).cast("long"), each - 1))
    dealt = rows.join(sizes, "dims").withColumn("other", other).select(
        "vec_id", "vector", "asks", "dims",
        F.when(F.col("asks"), F.col("other")).otherwise(F.pmod(key, F.col("shards"))).alias("shard"),
        F.when(F.col("asks"), F.pmod(key, F.col("groups"))).otherwise(F.col("other")).alias("group"))

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        sides = []
        for asks in (True, False):
            own = frame[frame["asks"] == asks]
            ids, matrix = own["vec_id"].to_numpy(np.int64), np.array(own["vector"].tolist(), np.int64)
            order = np.lexsort((*matrix.reshape(len(ids), -1).T[::-1], ids))
            order = order[np.unique(ids[order], return_index=True)[1]]
            sides.append((ids[order], matrix.reshape(len(ids), -1)[order]))
        (query_ids, asked), (ids, there) = sides
        if len(ids) and len(query_ids):
            largest = float(np.abs(asked).max(initial=0)) * np.abs(there).max(initial=0) * asked.shape[1]
            exact = np.float64 if largest < 2 ** 52 else np.int64  # floats multiply faster
            query, ids, score = Blocks(ids, there.astype(exact)).top(query_ids, asked.astype(exact), k)
        else:
            query, ids, score = np.zeros((3, 0), np.int64)
        return pd.DataFrame({"query_id": query_ids[query], "vec_id": ids, "score": score.astype(np.int64)})

    found = dealt.groupBy("dims", "shard", "group").applyInPandas(
        search, "query_id long, vec_id long, score long")
    best = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    return found.withColumn("rank", F.row_number().over(best)).where(F.col("rank") <= k).select(
        "query_id", "rank", "vec_id", "score")
