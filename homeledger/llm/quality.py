"""Text quality scored by a small convolutional network over bytes."""

from __future__ import annotations

from collections.abc import Iterable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from homeledger.session import ship_package

WIDTH = 4  # bytes under a filter
STRIDE = 256  # bytes from one chunk to the next; chunks overlap by WIDTH - 1
BLOCK = 1 << 20  # bytes scored at once
SMALL_BATCH = 32  # texts in a training step


def _joined(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """All texts with padding after each, the starts of their chunks, and each text's first chunk."""
    data = np.frombuffer(b"".join(t + bytes(WIDTH) for t in texts), np.uint8)
    lengths = np.array([len(t) + WIDTH for t in texts])
    begins = np.cumsum(lengths) - lengths
    per_text = -(-(lengths - WIDTH + 1) // STRIDE)
    firsts = np.cumsum(per_text) - per_text
    nth = np.arange(per_text.sum()) - np.repeat(firsts, per_text)
    return data, np.repeat(begins, per_text) + nth * STRIDE, firsts


def _across(starts: np.ndarray, firsts: np.ndarray) -> np.ndarray:
    """The windows that would reach from the end of one text into the next."""
    return np.sort((starts[firsts[1:], None] - np.arange(1, WIDTH)).ravel())


@dataclass
class ByteNetwork:
    """Filters over ``WIDTH`` bytes, the largest response per chunk, and a logistic output.

    Every chunk of a document counts: the output sees the mean and the maximum over all chunks.
    """

    filters: np.ndarray  # (WIDTH, 256, filters)
    bias: np.ndarray
    weights: np.ndarray  # for means, then maxima
    offset: float

    @classmethod
    def fresh(cls, filters: int, seed: int) -> ByteNetwork:
        draw = np.random.default_rng(seed)
        return cls(draw.normal(0, 0.2, (WIDTH, 256, filters)).astype(np.float32),
                   np.zeros(filters, np.float32), draw.normal(0, 0.1, 2 * filters), 0.0)

    def _pair_tables(self) -> list[np.ndarray]:
        """Responses to two neighbouring bytes at a time, so scoring needs half the lookups."""
        return [(self.filters[k + 1][:, None] + self.filters[k][None]).reshape(65_536, -1)
                for k in range(0, WIDTH, 2)]

    def features(self, texts: list[bytes], tables: list[np.ndarray]) -> np.ndarray:
        """Mean and maximum over the chunks of each text."""
        data, starts, firsts = _joined(texts)
        pairs = data[:-1].astype(np.int32) | data[1:].astype(np.int32) << 8
        peaks, across = [], _across(starts, firsts)
        for a in range(0, len(starts), BLOCK // STRIDE):
            own = starts[a:a + BLOCK // STRIDE]
            stop = starts[a + len(own)] if a + len(own) < len(starts) else len(data)
            at = pairs[own[0]:stop + WIDTH]
            n = min(stop, len(data) - WIDTH + 1) - own[0]
            response = tables[0].take(at[:n], axis=0)
            response += tables[1].take(at[2:n + 2], axis=0)
            first, last = np.searchsorted(across, [own[0], own[0] + n])
            response[across[first:last] - own[0]] = -np.inf
            peaks.append(np.maximum.reduceat(response, own - own[0], axis=0))
        peak = np.maximum(np.concatenate(peaks) + self.bias, 0)
        counts = np.diff(np.append(firsts, len(starts)))
        return np.concatenate([np.add.reduceat(peak, firsts, axis=0) / counts[:, None],
                               np.maximum.reduceat(peak, firsts, axis=0)], axis=1)

    def probability(self, features: np.ndarray) -> np.ndarray:
        return 1 / (1 + np.exp(-np.clip(features @ self.weights + self.offset, -30, 30)))

    def score(self, texts: Iterable[bytes]) -> np.ndarray:
        """The probability that each text is of good quality; empty texts are scored too."""
        tables, scores, held, size = self._pair_tables(), [], [], 0
        for text in texts:
            held.append(text)
            size += len(text)
            if size > BLOCK:
                scores.append(self.probability(self.features(held, tables)))
                held, size = [], 0
        if held:
            scores.append(self.probability(self.features(held, tables)))
        return np.concatenate(scores) if scores else np.zeros(0)

    def _gradients(self, texts: list[bytes], labels: np.ndarray) -> list[np.ndarray]:
        data, starts, firsts = _joined(texts)
        n = self.filters.shape[2]
        response = sum(self.filters[k][data[k:len(data) - WIDTH + 1 + k]] for k in range(WIDTH))
        response[_across(starts, firsts)] = -np.inf
        last = np.append(starts[1:], len(response))
        peak_at = np.stack([a + response[a:b].argmax(axis=0) for a, b in
                            zip(starts, np.minimum(last, starts + STRIDE), strict=True)])
        raw = np.take_along_axis(response, peak_at, axis=0) + self.bias
        peak, counts = np.maximum(raw, 0), np.diff(np.append(firsts, len(starts)))
        means = np.add.reduceat(peak, firsts, axis=0) / counts[:, None]
        tops = np.maximum.reduceat(peak, firsts, axis=0)
        features = np.concatenate([means, tops], axis=1)
        error = (self.probability(features) - labels) / len(labels)
        owner = np.repeat(np.arange(len(texts)), counts)
        back = error[owner, None] * (self.weights[:n] / counts[owner, None]
                                     + self.weights[n:] * (peak == tops[owner]))
        back = np.where(raw > 0, back, 0)
        filters = np.zeros_like(self.filters)
        for k in range(WIDTH):
            np.add.at(filters[k], (data[peak_at + k], np.arange(n)), back)
        return [filters, back.sum(axis=0), features.T @ error, np.array(error.sum())]

    def fit(self, texts: list[bytes], labels: np.ndarray, steps: int, seed: int) -> ByteNetwork:
        """Adam on the log loss: ``steps`` small batches, however many texts there are."""
        draw = np.random.default_rng(seed)
        moments = [[np.zeros_like(np.asarray(p, float)) for p in self._parameters()]
                   for _ in range(2)]
        order = np.concatenate([draw.permutation(len(texts))
                                for _ in range(-(-steps * SMALL_BATCH // len(texts)))])
        for step in range(1, steps + 1):
            own = order[(step - 1) * SMALL_BATCH:step * SMALL_BATCH]
            found = self._gradients([texts[i] for i in own], labels[own])
            rate = 0.02 * (1 - step / (steps + 1)) * np.sqrt(1 - 0.999 ** step) / (1 - 0.9 ** step)
            moved = []
            for p, g, m, v in zip(self._parameters(), found, *moments, strict=True):
                m += 0.1 * (g - m)
                v += 0.001 * (g * g - v)
                moved.append(p - rate * m / (np.sqrt(v) + 1e-8))
            self.filters, self.bias = (x.astype(np.float32) for x in moved[:2])
            self.weights, self.offset = moved[2], float(moved[3])
        return self

    def _parameters(self) -> list:
        return [self.filters, self.bias, self.weights, self.offset]


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept from training: one id in five, by hash."""
    return F.coalesce(F.crc32(doc_id.cast("string").cast("binary")) % 5 == 0, F.lit(False))


def train(docs: DataFrame, labels: DataFrame, sample: int = 2_000, filters: int = 8,
          steps: int = 400, seed: int = 5) -> ByteNetwork | None:
    """Fit the network on at most ``sample`` labelled documents that are not held out.

    The sample is drawn by a hash of the id, so it is bounded at any size and the same each time.
    Without any label there is no model.
    """
    known = (labels.where(~held_out(F.col("doc_id")) & F.col("doc_id").isNotNull()
                          & F.col("quality").isNotNull())
             .select("doc_id", "quality").orderBy(F.xxhash64(F.lit(seed), "doc_id"), "quality")
             .limit(sample))
    rows = (docs.select("doc_id", F.coalesce("text", F.lit("")).cast("binary").alias("text"))
            .join(F.broadcast(known), "doc_id")
            .orderBy(F.xxhash64(F.lit(seed), "doc_id"), "quality", "text").limit(sample).collect())
    if not rows:
        return None
    return ByteNetwork.fresh(filters, seed).fit(
        [bytes(r["text"]) for r in rows], np.array([float(r["quality"]) for r in rows]), steps, seed)


def _with_score(rows: DataFrame, model: ByteNetwork | None, score: str,
                keep_text: bool) -> DataFrame:
    """Add ``score``, made from ``text``, which stays only if wanted.  A missing text counts as empty."""
    kept = [i for i, name in enumerate(rows.columns) if keep_text or name != "text"]
    at = rows.columns.index("text")
    schema = (rows if keep_text else rows.drop("text")).withColumn(score, F.lit(0.0)).schema

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = (value.as_py() or b"" for value in batch.column(at).cast(pa.binary()))
            scores = model.score(texts) if model else np.full(batch.num_rows, 0.5)
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(i) for i in kept), pa.array(scores, pa.float64())],
                names=[*(batch.schema.names[i] for i in kept), score])

    ship_package(rows.sparkSession)
    return rows.mapInArrow(run, schema)


def score_quality(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """Score every whole document: ``doc_id, held_out, score, predicted``.

    Only the text enters a score.  A missing text counts as empty, a missing id as not held out.
    Without labels every score is 0.5.  Repeated rows get equal scores; other columns are ignored.
    """
    rows = docs.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "text")
    scored = _with_score(rows, train(docs, labels), "score", keep_text=False)
    return scored.withColumn("predicted", (F.col("score") >= threshold).cast("int"))


def keep_good(docs: DataFrame, labels: DataFrame, threshold: float = 0.3) -> DataFrame:
    """The documents whose score is at least ``threshold``, with all their columns as they are."""
    score = "_".join(["score", *docs.columns])  # longer than any of their names
    scored = _with_score(docs, train(docs, labels), score, keep_text=True)
    return scored.where(F.col(f"`{score}`") >= threshold).select(*docs.columns)
