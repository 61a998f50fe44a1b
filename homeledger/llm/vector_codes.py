"""Vectors compressed to one byte for each of their parts."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.storage import stored
from homeledger.llm.vectors import whole_numbers
from homeledger.session import ship_package

GUESSES = 16
AT_ONCE = 1_024  # vectors compared together


class Slices:
    """The nearest of a codebook's entries, found by cutting slices along every dimension.

    Each dimension keeps the entries' coordinates in order and, for every prefix of that order, a
    bit mask of its entries.  The entries within a radius along one dimension are then the difference
    of two prefix masks, and the AND over the dimensions leaves few candidates to compare exactly.
    """

    def __init__(self, entries: np.ndarray):
        self.entries = entries.astype(np.int64)
        n, dims = entries.shape
        order = np.argsort(self.entries, axis=0, kind="stable")
        self.sorted = np.take_along_axis(self.entries, order, 0).T.copy()
        words = -(-n // 64)
        own = np.zeros((n, words), np.uint64)
        own[np.arange(n), np.arange(n) // 64] = np.uint64(1) << (np.arange(n) % 64).astype(np.uint64)
        self.prefix = np.zeros((dims, n + 1, words), np.uint64)
        for d in range(dims):
            self.prefix[d, 1:] = np.bitwise_or.accumulate(own[order[:, d]], axis=0)

    def _within(self, parts: np.ndarray, radius: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Pairs (part, entry), in order, that are at most the radius apart in every dimension."""
        mask = ~np.zeros((len(parts), self.prefix.shape[2]), np.uint64)
        for column, values, prefix in zip(parts.T, self.sorted, self.prefix, strict=True):
            mask &= (prefix[np.searchsorted(values, column + radius, "right")]
                     ^ prefix[np.searchsorted(values, column - radius, "left")])
        bits = np.unpackbits(mask.astype("<u8").view(np.uint8), axis=1, bitorder="little")
        return np.nonzero(bits)

    def _best(self, parts, row, entry) -> tuple[np.ndarray, ...]:
        """The rows that have candidates, with their nearest entry (lowest index first) and its
        squared distance."""
        distance = ((parts[row] - self.entries[entry]) ** 2).sum(axis=1)
        some, first = np.unique(row, return_index=True)
        least = np.minimum.reduceat(distance, first) if len(first) else distance
        hit = np.flatnonzero(distance == np.repeat(least, np.diff(np.append(first, len(row)))))
        hit = hit[np.unique(row[hit], return_index=True)[1]]
        return some, entry[hit], least

    def nearest(self, parts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Each part's nearest entry and the squared distance to it; ties go to the lower index.

        The nearest of some spread entries gives a radius that surely holds the answer.  A search
        within half of it mostly finds a nearer entry, which narrows the exact search.
        """
        few = self.entries[:: -(-len(self.entries) // GUESSES)]
        bound = np.min([((parts - entry) ** 2).sum(axis=1) for entry in few], axis=0)
        radius = np.ceil(np.sqrt(bound)).astype(np.int64) + 1
        some, _, least = self._best(parts, *self._within(parts, radius // 2))
        radius[some] = np.minimum(radius[some], np.ceil(np.sqrt(least)).astype(np.int64) + 1)
        _, entry, least = self._best(parts, *self._within(parts, radius))
        return entry, least


def _portions(batches: Iterator[pa.RecordBatch], width: int):
    """Slices of the batches with their vectors as a matrix."""
    for batch in (whole.slice(k, AT_ONCE) for whole in batches for k in range(0, whole.num_rows, AT_ONCE)):
        yield batch, batch.column("vector").flatten().to_numpy().reshape(-1, width)


def _sums(vectors: DataFrame, books: np.ndarray) -> np.ndarray:
    """Per part and entry, the sum of the parts nearest to it, and in the last place their number.

    The result is as large as the codebooks, whatever the number of vectors.
    """
    parts, size, width = books.shape

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices, total = [Slices(book) for book in books], np.zeros((parts, size, width + 1), np.int64)
        for _, matrix in _portions(batches, parts * width):
            for p, part in enumerate(np.split(matrix, parts, axis=1)):
                entry, _ = slices[p].nearest(part)
                np.add.at(total[p], entry, np.pad(part, ((0, 0), (0, 1)), constant_values=1))
        place = np.flatnonzero(total)
        yield pa.RecordBatch.from_arrays([pa.array(place), pa.array(total.ravel()[place])],
                                         names=["place", "total"])

    found = vectors.select("vector").mapInArrow(run, "place long, total long").groupBy("place").agg(
        F.sum("total").alias("total")).toArrow()
    total = np.zeros(parts * size * (width + 1), np.int64)
    total[found["place"].to_numpy()] = found["total"].to_numpy()
    return total.reshape(parts, size, width + 1)


def _first_entries(vectors: DataFrame, parts: int, size: int) -> np.ndarray:
    """The parts of the vectors with the smallest ids, as codebooks."""
    ids = [r.vec_id for r in vectors.select("vec_id").where("vec_id is not null").distinct()
           .orderBy("vec_id").limit(size).collect()]
    first = vectors.where(F.col("vec_id").isin(ids)).groupBy("vec_id").agg(F.min("vector").alias("vector"))
    entries = np.array([r.vector for r in first.orderBy("vec_id").collect()], np.int64)
    return np.stack(np.split(entries, parts, axis=1))


def compress_vectors(vectors: DataFrame, parts: int = 4, size: int = 256, rounds: int = 4,
                     scale: int = 1024) -> tuple[DataFrame, np.ndarray]:
    """Replace each part of every vector by the number of the nearest entry of its codebook.

    ``vectors`` has ``vec_id, embedding, label``.  Components become ``floor(scale * x)`` and vectors
    are cut into equal consecutive parts.  The codebooks start with the parts of the ``size`` smallest
    ids.  Each round assigns all parts and moves every entry to the floored mean of its parts; an
    unused entry stays.

    Returns ``vec_id, label, codes, error`` per vector, where ``error`` is the sum of the squared
    distances, and the codebooks (part, entry, component).  A vector that is missing or holds missing
    or non-finite components has no row.  One that differs in length from the vector with the smallest
    id, or that can't be cut evenly, has NULL codes.  Repeated rows are coded each; of rows with one id
    the smallest vector serves as an entry.  Other columns are ignored.
    """
    ship_package(vectors.sparkSession)
    kept = stored(vectors.select(
        F.col("vec_id").cast("long").alias("vec_id"), F.col("label").cast("string").alias("label"),
        whole_numbers("embedding", scale).alias("vector")).where("vector is not null"), "whole-vectors")
    first = kept.orderBy(F.col("vec_id").asc_nulls_last(), "vector").select(F.size("vector")).first()
    width = first[0] // parts if first and first[0] % parts == 0 else 0
    usable = kept.where((F.size("vector") == width * parts) & (F.size("vector") > 0))
    others = kept.where((F.size("vector") != width * parts) | (F.size("vector") == 0)).select(
        "vec_id", "label", F.lit(None).cast("array<int>").alias("codes"),
        F.lit(None).cast("long").alias("error"))
    if not usable.where("vec_id is not null").head(1):
        return others, np.zeros((parts, 0, 0), np.int64)
    books = _first_entries(usable, parts, size)
    for _ in range(rounds):
        total = _sums(usable, books)
        count = total[:, :, -1:]
        books = np.where(count > 0, total[:, :, :-1] // np.maximum(count, 1), books)

    def code(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        slices = [Slices(book) for book in books]
        for batch, matrix in _portions(batches, parts * width):
            found = [s.nearest(part) for s, part in zip(slices, np.split(matrix, parts, axis=1), strict=True)]
            codes = np.stack([entry for entry, _ in found], axis=1).astype(np.int32)
            yield pa.RecordBatch.from_arrays(
                [batch.column("vec_id"), batch.column("label"),
                 pa.ListArray.from_arrays(pa.array(np.arange(len(codes) + 1, dtype=np.int32) * parts),
                                          pa.array(codes.ravel())),
                 pa.array(sum(least for _, least in found))], names=["vec_id", "label", "codes", "error"])

    return usable.mapInArrow(
        code, "vec_id long, label string, codes array<int>, error long").unionByName(others), books


def compression_report(vectors: DataFrame) -> DataFrame:
    """``compress_vectors`` as ``vec_id, code, error, label_error, codebooks_sha256``.

    ``code`` has two hexadecimal digits for each part, ``label_error`` adds the errors of all vectors
    with the same label, missing labels together, and the digest is taken over all components of the
    codebooks in decimals joined by commas.
    """
    coded, books = compress_vectors(vectors)
    coded = stored(coded, "vector-codes")
    digest = hashlib.sha256(",".join(map(str, books.ravel().tolist())).encode()).hexdigest()
    by_label = coded.groupBy(F.col("label").alias("of")).agg(F.sum("error").alias("label_error"))
    code = F.lower(F.array_join(F.transform("codes", lambda c: F.lpad(F.hex(c), 2, "0")), ""))
    return coded.join(by_label, F.col("label").eqNullSafe(F.col("of"))).select(
        "vec_id", code.alias("code"), "error", "label_error", F.lit(digest).alias("codebooks_sha256"))
