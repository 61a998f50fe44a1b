"""Tokens of two tokenizers matched by the places where both end."""

from __future__ import annotations

import functools
import hashlib
import os
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm import byte_bpe
from homeledger.llm.chunks import pick, portions
from homeledger.llm.storage import stored
from homeledger.session import ship_package

STRETCH = 1 << 18  # tokens spelled at once
PORTION = 1 << 20  # bytes of text aligned at once


def common_ends(left: np.ndarray, right: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The index pairs (i, j) with ``left[i] == right[j]`` of two strictly ascending arrays.

    While the arrays agree at one shift between their indexes, doubling stretches are compared at
    once.  Where they part, the smaller value is passed until they agree again, at a new shift.
    """
    n, m = len(left), len(right)
    x, y = left.tolist(), right.tolist()
    # different last values stop every comparison at the ends
    a = np.append(left, -1).astype(np.int64).tobytes()
    b = np.append(right, -2).astype(np.int64).tobytes()
    i = j = 0
    runs = []
    while i < n and j < m:
        if x[i] < y[j]:
            i += 1
        elif x[i] > y[j]:
            j += 1
        else:
            run, step, growing = 1, 1, True
            while step:
                p, q = 8 * (i + run), 8 * (j + run)
                if a[p:p + 8 * step] == b[q:q + 8 * step]:
                    run += step
                    step <<= growing
                else:
                    growing = False
                    step >>= 1
            runs.append((i, j, run))
            i, j = i + run, j + run
    first_left, first_right, lengths = np.array(runs, np.int64).reshape(-1, 3).T
    along = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    return np.repeat(first_left, lengths) + along, np.repeat(first_right, lengths) + along


def _table(spelled: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """Texts as runs of one byte array, for ``chunks.pick``."""
    return np.cumsum([0, *map(len, spelled)]), np.frombuffer(b"".join(spelled), np.uint8)


def _joined(table: tuple[np.ndarray, np.ndarray], ids: np.ndarray) -> tuple[bytes, np.ndarray]:
    """The runs ``ids`` of a table joined, and where each ends (with 0 in front)."""
    data = b"".join(pick(*table, ids[k:k + STRETCH])[0].tobytes() for k in range(0, len(ids), STRETCH))
    return data, np.append(0, np.cumsum(np.diff(table[0])[ids]))


@dataclass
class Aligned:
    """Tokens of several texts in a row.  ``*_stops`` say where each text's tokens or groups end, and
    ``*_last`` which tokens are the last ones of the groups."""
    a_ids: np.ndarray
    b_ids: np.ndarray
    a_stops: np.ndarray
    b_stops: np.ndarray
    a_last: np.ndarray
    b_last: np.ndarray
    stops: np.ndarray


class Aligner:
    def __init__(self, vocabulary: str, model: bytes):
        import sentencepiece

        self.encode_a = byte_bpe.encoder(vocabulary, special=False)
        self.library = sentencepiece.SentencePieceProcessor(model_proto=model)
        a = {i: token for token, i in byte_bpe.token_bytes(vocabulary).items()}
        self.a_size, self.b_size = max(a) + 1, self.library.get_piece_size()
        self.a_bytes = _table([a.get(i, b"") for i in range(self.a_size)])
        pieces = [(self.library.id_to_piece(i), self.library.is_byte(i)) for i in range(self.b_size)]
        self.b_bytes = _table([bytes([int(piece[3:5], 16)]) if is_byte else
                               piece.replace("▁", " ").encode() for piece, is_byte in pieces])
        self.digits = _table([b"%d%c" % (i, end) for size, ends in
                              ((self.a_size, b",|"), (self.b_size, b",;")) for end in ends
                              for i in range(size)])

    def _tokens(self, texts: list[str]):
        """Ids, where each text's ids end, and where each token ends in the texts' joined bytes; texts
        that the tokens of either side don't spell have none."""
        spaced = [" " + text if text else "" for text in texts]
        plain = [text.encode() for text in spaced]
        b_found = [np.array(ids, np.int32) for ids in self.library.encode(texts, num_threads=1)]
        sides = [(*self.encode_a(spaced), self.a_bytes),
                 (np.concatenate([np.zeros(0, np.int32), *b_found]),
                  np.cumsum([len(ids) for ids in b_found], dtype=np.int64), self.b_bytes)]
        right, spelled = np.ones(len(texts), bool), []
        for ids, stops, table in sides:
            data, ends = _joined(table, ids)
            at = ends[np.append(0, stops)].tolist()
            right &= [data[p:q] == text for p, q, text in zip(at[:-1], at[1:], plain, strict=True)]
        for ids, stops, table in sides:
            sizes = np.diff(stops, prepend=0)
            ids = ids[np.repeat(right, sizes)]
            spelled.append((ids, np.cumsum(np.where(right, sizes, 0)), np.cumsum(np.diff(table[0])[ids])))
        return spelled

    def __call__(self, texts: list[str]) -> Aligned:
        (a_ids, a_stops, a_ends), (b_ids, b_stops, b_ends) = self._tokens(texts)
        a_last, b_last = common_ends(a_ends, b_ends)
        return Aligned(a_ids, b_ids, a_stops, b_stops, a_last, b_last,
                       np.searchsorted(a_last, a_stops))

    def listed(self, found: Aligned) -> tuple[bytes, np.ndarray]:
        """All groups as ``a1,a2|b1;a3|b2,b3;`` and where each text's groups end there."""
        before_a, before_b = np.append(-1, found.a_last), np.append(-1, found.b_last)
        sizes_a, sizes_b = np.diff(before_a), np.diff(before_b)
        codes = np.zeros(len(found.a_ids) + len(found.b_ids), np.int64)
        codes[np.arange(len(found.a_ids)) + np.repeat(before_b[:-1] + 1, sizes_a)] = found.a_ids
        codes[np.arange(len(found.b_ids)) + np.repeat(found.a_last + 1, sizes_b)] = (
            found.b_ids + 2 * self.a_size)
        codes[found.a_last + before_b[:-1] + 1] += self.a_size
        codes[found.a_last + found.b_last + 1] += self.b_size
        data, ends = _joined(self.digits, codes)
        return data, ends[found.a_stops + found.b_stops]


@functools.lru_cache(maxsize=1)
def _aligner(vocabulary: str, model: bytes) -> Aligner:
    return Aligner(vocabulary, model)


def _lists(values: np.ndarray, stops: np.ndarray) -> pa.Array:
    return pa.ListArray.from_arrays(pa.array(np.append(0, stops), pa.int32()), pa.array(values, pa.int32()))


def _contents(vocabulary: str | None, model: str | None) -> tuple[str, bytes]:
    with open(model or os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"), "rb") as file:
        return byte_bpe.read_vocabulary(vocabulary), file.read()


def _texts(docs: DataFrame) -> DataFrame:
    ship_package(docs.sparkSession)
    return docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                       F.coalesce("text", F.lit("")).alias("text"))


def align_tokens(docs: DataFrame, vocabulary: str | None = None, model: str | None = None
                 ) -> DataFrame:
    """The tokens of every whole text by a byte-level BPE (a) and a SentencePiece model (b).

    Returns ``doc_id, a_ids, b_ids, a_last, b_last``.  Where tokens of both end at the same byte, they
    close a group; ``a_last`` and ``b_last`` are the places of the groups' last tokens.  Both encode
    the text with a blank in front.  Names of special tokens are plain text.  Missing and empty texts,
    and those that the tokens don't spell byte by byte, have none.  Repeated rows give repeated
    results, and other columns are ignored.
    """
    contents = _contents(vocabulary, model)

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(*contents)
        for batch in (part for whole in batches for part in portions(whole, "text", PORTION)):
            found = align(batch.column("text").to_pylist())
            groups = np.diff(found.stops, prepend=0)
            a_first, b_first = (np.repeat(stops - np.diff(stops, prepend=0), groups)
                                for stops in (found.a_stops, found.b_stops))
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), _lists(found.a_ids, found.a_stops),
                 _lists(found.b_ids, found.b_stops), _lists(found.a_last - a_first, found.stops),
                 _lists(found.b_last - b_first, found.stops)],
                names=["doc_id", "a_ids", "b_ids", "a_last", "b_last"])

    return _texts(docs).mapInArrow(
        run, "doc_id long, a_ids array<int>, b_ids array<int>, a_last array<int>, b_last array<int>")


def alignment_report(docs: DataFrame, vocabulary: str | None = None, model: str | None = None
                     ) -> DataFrame:
    """How well the ids of the two tokenizers of ``align_tokens`` stand for each other.

    Tokens that end together are linked; a pair of ids counts as often as the corpus links it.
    Returns per document ``doc_id, n_a, n_b, n_groups, n_links, n_best, count_sum, groups_sha256``:
    ``n_best`` links have the highest count of their b id, ``count_sum`` adds the counts of all, and
    the digest is taken over ``a1,a2|b1;a3|b2,b3`` ('' without tokens).

    Of two linked tokens the shorter is a suffix of the longer.  So the vocabularies bound the number
    of different pairs, however large the corpus is, and the table of counts is sent to all tasks.
    """
    contents = _contents(vocabulary, model)
    spark = docs.sparkSession

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        align = _aligner(*contents)
        for batch in (part for whole in batches for part in portions(whole, "text", PORTION)):
            found = align(batch.column("text").to_pylist())
            listed, ends = align.listed(found)
            pairs = found.a_ids[found.a_last].astype(np.int64) << 32 | found.b_ids[found.b_last]
            digests = [hashlib.sha256(memoryview(listed)[p:q - 1]).hexdigest() if q > p else ""
                       for p, q in zip([0, *ends.tolist()], ends.tolist())]
            counts = [np.diff(stops, prepend=0) for stops in (found.a_stops, found.b_stops, found.stops)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("doc_id"), *map(pa.array, counts), pa.array(digests, pa.string()),
                 pa.ListArray.from_arrays(pa.array(np.append(0, found.stops), pa.int32()), pa.array(pairs))],
                names=["doc_id", "n_a", "n_b", "n_groups", "groups_sha256", "pairs"])

    found = stored(_texts(docs).mapInArrow(
        run, "doc_id long, n_a long, n_b long, n_groups long, groups_sha256 string, pairs array<long>"),
        "token-links")
    counted = found.select(F.explode("pairs").alias("pair")).groupBy("pair").count().toArrow()
    order = np.argsort(counted["pair"].to_numpy())
    pair, count = (counted[x].to_numpy()[order] for x in ("pair", "count"))
    b_id = pair & 0xFFFFFFFF
    highest = np.zeros(b_id.max(initial=0) + 1, np.int64)
    np.maximum.at(highest, b_id, count)
    table = spark.sparkContext.broadcast((pair, count, count == highest[b_id]))

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pair, count, best = table.value
        for batch in batches:
            links = batch.column("pairs")
            stops = np.append(0, np.cumsum(batch.column("n_groups").to_numpy()))
            at = np.searchsorted(pair, links.flatten().to_numpy())
            sums = [np.diff(np.append(0, np.cumsum(x[at], dtype=np.int64))[stops]) for x in (best, count)]
            columns = [batch.column(x) for x in ("doc_id", "n_a", "n_b", "n_groups", "n_groups")]
            yield pa.RecordBatch.from_arrays(
                [*columns, *map(pa.array, sums), batch.column("groups_sha256")],
                names=["doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum",
                       "groups_sha256"])

    return found.mapInArrow(add, "doc_id long, n_a long, n_b long, n_groups long, n_links long, "
                                 "n_best long, count_sum long, groups_sha256 string")
