"""Near-equal vectors found through navigable small-world graphs."""

from __future__ import annotations

import io
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.components import connected, spanning
from homeledger.llm.storage import stored
from homeledger.session import ship_package

SHARD_FLOATS = 1 << 20  # numbers in the vectors of a shard
SHARD_ROWS = 8_192
DEGREE = 16
LEVEL_RATIO = 16
AT_ONCE = 4  # beam members whose neighbours are looked at together
QUERIES = 256
AUDITED = 64
AUDITED_PAIRS = 500
ROUNDING = 1e-5  # of cosines in single precision


class SmallWorld:
    """A hierarchical navigable small-world graph over unit vectors, searched for many at once.

    Every node is on level 0 and one in ``LEVEL_RATIO`` on each level above.  Nodes join in growing
    batches: each is linked with the nearest nodes that a search of the graph so far finds.
    """

    def __init__(self, vectors: np.ndarray, links: list[np.ndarray] | None = None):
        self.vectors = np.ascontiguousarray(vectors, np.float32)
        n = len(vectors)
        if links is not None:
            self.links = links
            return
        levels, size = 1, n
        while size > LEVEL_RATIO:
            levels, size = levels + 1, size // LEVEL_RATIO
        self.links = [np.full((-(-n // LEVEL_RATIO ** k), 3 * DEGREE), -1, np.int32)
                      for k in range(levels)]
        done = 1
        while done < n:
            new = np.arange(done, min(n, done + max(1, done // 4)))
            self._join(new, done)
            done = new[-1] + 1

    def _join(self, new: np.ndarray, done: int) -> None:
        """Link new nodes.  Node i is on level k when i is a multiple of LEVEL_RATIO ** k."""
        for level, links in enumerate(self.links):
            scale = LEVEL_RATIO ** level
            own = new[new % scale == 0]
            if not len(own) or done <= 0:
                continue
            near, score = self._search(self.vectors[own], 2 * DEGREE, level)
            for node, to, s in zip(own // scale, near, score, strict=True):
                to = to[np.isfinite(s)][:DEGREE] // scale
                links[node, :len(to)] = to
                for other in to.tolist():
                    self._link_back(links, other, node, scale)

    def _link_back(self, links: np.ndarray, node: int, to: int, scale: int) -> None:
        """Add a link, in place of the farthest of the later ones where there is no room.

        The first ``DEGREE`` links lead to earlier nodes and stay, which keeps the graph connected.
        """
        row = links[node]
        free = np.flatnonzero(row[DEGREE:] < 0)
        if len(free):
            row[DEGREE + free[0]] = to
            return
        near = self.vectors[row[DEGREE:] * scale] @ self.vectors[node * scale]
        worst = int(near.argmin())
        if near[worst] < self.vectors[to * scale] @ self.vectors[node * scale]:
            row[DEGREE + worst] = to

    def _search(self, queries: np.ndarray, beam: int, level: int = 0) -> tuple[np.ndarray, ...]:
        """Nodes of a level near each query, best first, and their cosines (-inf: no node)."""
        found = [self._search_block(queries[a:a + QUERIES], beam, level)
                 for a in range(0, len(queries), QUERIES)]
        return tuple(np.concatenate(x) for x in zip(*found, strict=True))

    def _search_block(self, queries, beam, level):
        entry = np.zeros(len(queries), np.int64)
        for k in range(len(self.links) - 1, level, -1):
            entry = self._beam(queries, entry[:, None], 1, k)[0][:, 0]
        return self._beam(queries, entry[:, None], beam, level)

    def _beam(self, queries, entry, beam, level):
        links, scale = self.links[level], LEVEL_RATIO ** level
        q = np.arange(len(queries))[:, None]
        seen = np.zeros((len(queries), len(links) + 1), bool)
        ids = np.full((len(queries), beam), -1, np.int64)
        score = np.full((len(queries), beam), -np.inf, np.float32)
        ids[:, :1] = entry // scale
        score[:, 0] = np.einsum("qd,qd->q", queries, self.vectors[entry[:, 0]])
        seen[q, ids[:, :1]] = True
        open_ = score > -np.inf
        width = min(AT_ONCE, beam)
        while open_.any():
            rank = np.where(open_, score, -np.inf)
            pick = np.argpartition(-rank, width - 1, axis=1)[:, :width]
            valid = np.take_along_axis(open_, pick, 1)
            np.put_along_axis(open_, pick, False, 1)
            near = np.where(valid[:, :, None], links[np.take_along_axis(ids, pick, 1)], -1)
            near = np.sort(near.reshape(len(queries), -1), axis=1)
            near[:, 1:][near[:, 1:] == near[:, :-1]] = -1
            fresh = (near >= 0) & ~seen[q, near]
            seen[q, np.where(fresh, near, len(links))] = True
            row, column = np.nonzero(fresh)
            cosine = np.full(near.shape, -np.inf, np.float32)
            cosine[row, column] = np.einsum(
                "nd,nd->n", queries[row], self.vectors[near[row, column] * scale])
            ids, score = np.hstack([ids, near]), np.hstack([score, cosine])
            open_ = np.hstack([open_, fresh])
            best = np.argpartition(-score, beam - 1, axis=1)[:, :beam]
            ids, score, open_ = (np.take_along_axis(x, best, 1) for x in (ids, score, open_))
        order = np.argsort(-score, axis=1, kind="stable")
        return np.take_along_axis(ids, order, 1) * scale, np.take_along_axis(score, order, 1)

    def near(self, queries: np.ndarray, least: float, recall: float) -> tuple[np.ndarray, ...]:
        """Pairs (query, node) whose cosine is at least ``least``, their cosines, and crowded queries.

        A crowded query has a whole beam of nodes that near, and perhaps more.  It has no pairs here and
        is left to ``compare``.  Some of the others are audited against all vectors.  Unless the search
        found the share ``recall`` of their pairs, it is repeated with twice the beam.  A beam as wide as
        the graph leaves every query to ``compare``.
        """
        todo, crowded, beam = np.arange(len(queries)), [], 32
        while len(todo) and beam < len(self.vectors):
            ids, score = self._search(queries[todo], beam)
            close = score >= least
            full = close.all(axis=1)
            crowded.append(todo[full])
            todo, ids, score, close = (x[~full] for x in (todo, ids, score, close))
            if self._recall(queries[todo], close.sum(axis=1), least) >= recall:
                i, j = np.nonzero(close)
                return todo[i], ids[i, j], score[i, j], np.concatenate(crowded)
            beam *= 2
        none = np.zeros(0, np.int64)
        return none, none, none.astype(np.float32), np.concatenate([*crowded, todo])

    def _recall(self, queries: np.ndarray, found: np.ndarray, least: float) -> float:
        """The share of all pairs that was found, from queries spread over all of them.

        Queries without any partner tell nothing, so more are compared until ``AUDITED_PAIRS`` pairs were
        seen or no query is left.
        """
        order = np.random.default_rng(0).permutation(len(queries))
        seen = there = 0
        for a in range(0, len(order), AUDITED):
            part = order[a:a + AUDITED]
            there += np.count_nonzero(queries[part] @ self.vectors.T >= least)
            seen += found[part].sum()
            if there >= AUDITED_PAIRS:
                break
        return seen / there if there else 1.0

    def compare(self, queries: np.ndarray, which: np.ndarray, least: float) -> Iterator[tuple[np.ndarray, ...]]:
        """All pairs of the queries ``which``, in blocks of (query, node, cosine)."""
        for a in range(0, len(which), QUERIES):
            part = which[a:a + QUERIES]
            score = queries[part] @ self.vectors.T
            i, j = np.nonzero(score >= least)
            yield part[i], j, score[i, j]


def _links(graph: SmallWorld, own: np.ndarray, others: np.ndarray | None, copies: np.ndarray,
           least: float, recall: float) -> tuple[np.ndarray, np.ndarray]:
    """Per vector, the copies it links with and the smallest vector that its links lead to.

    Vectors are numbered through ``own``, which the graph holds, and ``others``, which query it; without
    others, the graph's own vectors do.  Cosines too close to ``least`` for single precision are computed
    again in double precision.  Pairs are counted block by block and never held together.
    """
    asking, first = (own, 0) if others is None else (others, len(own))
    queries = asking.astype(np.float32)
    query, node, cosine, crowded = graph.near(queries, least - ROUNDING, recall)
    whole = np.zeros(len(copies), bool)
    whole[crowded + first] = True  # they meet all their partners in compare()
    links, low = np.zeros(len(copies)), np.arange(len(copies))

    def count(i: np.ndarray, j: np.ndarray, cosine: np.ndarray) -> None:
        nonlocal links, low
        near = cosine >= least + ROUNDING
        doubt = np.flatnonzero(~near)
        near[doubt] = np.einsum("nd,nd->n", asking[i[doubt]], own[j[doubt]]) >= least
        i = i + first
        near &= i != j
        i, j = i[near], j[near]
        if others is None and not whole[i].all():  # found from one side or from both
            alone = ~whole[i] & ~whole[j]
            i, j = np.unique(np.sort(np.stack([i[alone], j[alone]]), axis=0), axis=1)
        back = ~whole[j]
        links += np.bincount(i, copies[j], len(links))
        links += np.bincount(j[back], copies[i[back]], len(links))
        apart = low[i] != low[j]
        low = spanning(low[i[apart]], low[j[apart]], len(low))[low]

    count(query, node, cosine)
    for block in graph.compare(queries, crowded, least - ROUNDING):
        count(*block)
    return links.astype(np.int64), low


def _pack(arrays: list[np.ndarray]) -> bytes:
    out = io.BytesIO()
    np.savez(out, *arrays)
    return out.getvalue()


def _unpack(data: bytes) -> list[np.ndarray]:
    with np.load(io.BytesIO(data)) as found:
        return [found[name] for name in found.files]


def _unit(vectors: np.ndarray) -> np.ndarray:
    wide = vectors.astype(np.float64)
    return wide / np.linalg.norm(wide, axis=1, keepdims=True)


def _shards(distinct: DataFrame, shard_rows: int) -> DataFrame:
    """One row per shard: its vectors with their ids and copies, and its graph."""
    sizes = distinct.groupBy("label", "dims").agg(F.count(F.lit(1)).alias("n"))
    rows = F.least(F.lit(shard_rows), F.greatest(F.lit(64), F.lit(SHARD_FLOATS) / F.col("dims")))
    dealt = distinct.join(sizes, ["label", "dims"]).withColumn(
        "shards", F.ceil(F.col("n") / rows).cast("int")).withColumn(
        "shard", F.pmod(F.xxhash64("vector_key"), F.col("shards")).cast("int"))

    def build(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("vector_key", ignore_index=True)
        vectors = np.stack(frame["embedding"].to_numpy())
        graph = SmallWorld(_unit(vectors))
        return pd.DataFrame({
            **{c: frame[c].iloc[:1] for c in ("label", "dims", "shards", "shard")},
            "rows": [_pack([vectors, frame["keep_id"].to_numpy(), frame["copies"].to_numpy(),
                            np.frombuffer(b"".join(frame["vector_key"]), "V16")])],
            "graph": [_pack(graph.links)]})

    return dealt.groupBy("label", "dims", "shard").applyInPandas(
        build, "label string, dims int, shards int, shard int, rows binary, graph binary")


def _linked(shards: DataFrame, least: float, recall: float) -> DataFrame:
    """Query the graph of each shard with the vectors of every shard that is not before it."""

    def search(frame: pd.DataFrame) -> pd.DataFrame:
        frame = frame.sort_values("shard", ignore_index=True)
        parts = [_unpack(x) for x in frame["rows"]]
        vectors = [_unit(p[0]) for p in parts]
        graph = SmallWorld(vectors[0], _unpack(frame["graph"][0]))
        ids, copies, keys = (np.concatenate([p[k] for p in parts]) for k in (1, 2, 3))
        links, low = _links(graph, vectors[0], vectors[1] if len(parts) > 1 else None, copies, least, recall)
        some = links > 0
        return pd.DataFrame({"vector_key": [k.tobytes() for k in keys[some]],
                             "keep_id": ids[some], "links": links[some],
                             "other": ids[low][some]})

    other = F.explode(F.sequence(F.lit(0), F.col("shards") - 1))
    pairs = shards.withColumn("other", other).select(
        "label", "dims", "shard", "rows", F.least("shard", "other").alias("low"),
        F.greatest("shard", "other").alias("high"),
        F.when(F.col("shard") <= F.col("other"), F.col("graph")).alias("graph"))
    return pairs.groupBy("label", "dims", "low", "high").applyInPandas(
        search, "vector_key binary, keep_id long, links long, other long")


def near_vectors(vectors: DataFrame, least: float = 0.98, recall: float = 0.99,
                 shard_rows: int = SHARD_ROWS) -> DataFrame:
    """Per vector: ``vec_id, n_links, component_id, kept``.

    ``vectors`` has ``vec_id, embedding, label``.  Two vectors of one label link when their cosine, in
    double precision, is at least ``least``.  ``n_links`` counts the others linked directly, and
    ``component_id`` is the smallest id that links lead to.  Vectors that are missing, zero or not
    finite, or that have no label or id, link with nothing.  Vectors of different lengths do not
    link.  Repeated rows count as copies of each other.  Other columns are ignored.

    Equal vectors are searched once.  The others are dealt into shards with a graph each, and all
    vectors of the label query every shard; ``shard_rows`` bounds a shard's vectors.  Tasks return counts and spanning links, never pairs.
    """
    ship_package(vectors.sparkSession)
    size = F.coalesce(F.aggregate("embedding", F.lit(0.0), lambda s, x: s + x.cast("double") ** 2),
                      F.lit(0.0))
    good = (F.col("vec_id").isNotNull() & F.col("label").isNotNull() & (size > 0)
            & ~F.isnan(size) & (size < float("inf")))
    rows = stored(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        "embedding", F.when(good, F.unhex(F.md5(F.concat_ws(
            ":", F.col("label").cast("string"), F.col("embedding").cast("string")))))
        .alias("vector_key")), "vectors")
    distinct = rows.where("vector_key is not null").groupBy("vector_key").agg(
        F.min("vec_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"),
        F.any_value("label").alias("label"), F.any_value("embedding").alias("embedding"))
    distinct = stored(distinct.withColumn("dims", F.size("embedding")), "distinct-vectors")
    found = stored(_linked(stored(_shards(distinct, shard_rows), "vector-graphs"), least, recall), "vector-links")

    classes = connected(found.select(F.col("keep_id").alias("a"), F.col("other").alias("b")))
    links = found.groupBy("vector_key").agg(F.sum("links").alias("links"))
    per_vector = stored(distinct.join(links, "vector_key", "left").join(
        classes, F.col("keep_id") == F.col("node"), "left").select(
        "vector_key", F.coalesce("component", "keep_id").alias("component_id"),
        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")), "vector-classes")
    component = F.coalesce("component_id", "vec_id")
    return rows.join(per_vector, "vector_key", "left").select(
        "vec_id", F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links"),
        component.alias("component_id"), F.col("vec_id").eqNullSafe(component).alias("kept"))
