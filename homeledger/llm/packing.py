"""Training sequences filled by best fit, planned on counts of lengths."""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.llm.byte_bpe import encoder, read_vocabulary
from homeledger.llm.chunks import portions
from homeledger.llm.ranking import add_rank, bucket_count
from homeledger.llm.storage import stored
from homeledger.session import ship_package

PIECES = "doc_id long, piece int, start long, length long"
TOKENS = {False: "ids array<int>", True: "ids_crc32 long"}
PLACES = "sequence_id long, offset long"


def token_pieces(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                 vocabulary: str | None = None, digest: bool = False) -> DataFrame:
    """Encode each whole text, end it with ``end_id`` and cut it into pieces.

    Only documents longer than ``capacity`` are cut: all pieces are full but perhaps the first.
    Returns ``doc_id, piece, start, length, ids``, or ``ids_crc32`` instead of the ids: their checksum
    as 32-bit numbers, lowest byte first.
    """
    content = read_vocabulary(vocabulary)

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(content)
        for batch in (part for whole in batches for part in portions(whole, "text")):
            ids, ends = encode(batch.column("text").to_pylist())
            ids = np.insert(ids, ends, end_id)
            sizes = np.diff(ends, prepend=0) + 1
            rows = []
            for doc_id, n in zip(batch.column("doc_id").to_pylist(), sizes.tolist(), strict=True):
                start = 0
                for piece, stop in enumerate(range((n - 1) % capacity + 1, n + 1, capacity)):
                    rows.append((doc_id, piece, start, stop - start))
                    start = stop
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            types = [pa.int64(), pa.int32(), pa.int64(), pa.int64()]
            stops = np.cumsum([0, *columns[3]])
            if digest:
                data, ends = memoryview(ids.astype("<u4").tobytes()), (4 * stops).tolist()
                tokens = pa.array([zlib.crc32(data[a:b]) for a, b in zip(ends, ends[1:])], pa.int64())
            else:
                tokens = pa.ListArray.from_arrays(pa.array(stops, pa.int32()), pa.array(ids, pa.int32()))
            yield pa.RecordBatch.from_arrays(
                [*(pa.array(c, t) for c, t in zip(columns, types, strict=True)), tokens],
                names=["doc_id", "piece", "start", "length", TOKENS[digest].split()[0]])

    ship_package(docs.sparkSession)
    texts = docs.select(F.col("doc_id").cast("long").alias("doc_id"),
                        F.coalesce("text", F.lit("")).alias("text"))
    return texts.mapInArrow(cut, f"{PIECES}, {TOKENS[digest]}")


def plan_best_fit(counts: dict[int, int], capacity: int) -> np.ndarray:
    """Place ``counts[length]`` pieces of each length into sequences, longest first.

    Each piece goes to the fullest sequence that still has room for it.  Sequences in the same state
    are handled together as one run, so the work and the plan depend on the number of different
    lengths, not on the number of pieces.

    Returns rows (length, first rank, pieces per sequence, first sequence, offset): from its first
    rank on, the pieces of this length fill sequence after sequence.
    """
    free: list[list[tuple[int, int]]] = [[] for _ in range(capacity + 1)]  # (first, n) by room
    plan, sequences = [], 0
    for length in sorted((n for n, c in counts.items() if c), reverse=True):
        left, rank, room = counts[length], 0, length
        while left:
            while room < capacity and not free[room]:
                room += 1
            each = room // length
            if free[room]:
                first, n = free[room].pop()
            else:
                first, n = sequences, -(-left // each)
                sequences += n
            plan.append((length, rank, each, first, capacity - room))
            full, rest = min(n, left // each), 0
            if full < n:
                rest = left - full * each
            free[room - each * length].append((first, full)) if full else None
            if rest:
                free[room - rest * length].append((first + full, 1))
            if n > full + bool(rest):
                free[room].append((first + full + bool(rest), n - full - bool(rest)))
            rank, left = rank + full * each + rest, left - full * each - rest
    return np.array(plan, np.int64).reshape(-1, 5)


def pack(pieces: DataFrame, capacity: int = 1024) -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to the ``token_pieces`` of ``length`` 1 to ``capacity``.

    The histogram of lengths, at most ``capacity`` numbers, is planned by ``plan_best_fit``.  Every
    piece is ranked among those of its length and takes the planned place of its rank.
    """
    columns, schema = pieces.columns, f"{PIECES}, {TOKENS['ids_crc32' in pieces.columns]}, {PLACES}"
    pieces = stored(pieces.withColumn("order", F.xxhash64("doc_id", "piece", columns[-1])), "pieces")
    counts = {row["length"]: row["count"] for row in pieces.groupBy("length").count().collect()}
    plan = plan_best_fit(counts, capacity)
    plan = plan[np.lexsort((plan[:, 1], plan[:, 0]))]
    lengths, starts = np.unique(plan[:, 0], return_index=True)
    stops = np.append(starts[1:], len(plan))

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            length, rank = (batch.column(x).to_numpy() for x in ("length", "rank"))
            row = np.zeros(len(length), np.int64)
            for one in np.unique(length):
                k = np.searchsorted(lengths, one)
                own = length == one
                own_ranks = plan[starts[k]:stops[k], 1]
                row[own] = starts[k] + np.searchsorted(own_ranks, rank[own], "right") - 1
            _, first_rank, each, first, offset = plan[row].T
            nth = rank - first_rank
            kept = batch.select(columns)
            yield pa.RecordBatch.from_arrays(
                [*kept.columns, pa.array(first + nth // each),
                 pa.array(offset + nth % each * length)],
                names=[*kept.schema.names, "sequence_id", "offset"])

    rows, tokens = sum(counts.values()), sum(length * n for length, n in counts.items())
    ranked = add_rank(pieces, "length", "order", ["doc_id", "piece", columns[-1]],
                      bucket_count(max(rows, tokens // 64)))  # long pieces in smaller buckets
    return ranked.mapInArrow(place, schema)


def pack_documents(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                   vocabulary: str | None = None) -> DataFrame:
    """Pack whole documents into as few sequences of at most ``capacity`` tokens as best fit can.

    Returns one row per piece: ``doc_id, piece, start, length, ids, sequence_id, offset``.  The
    ``ids`` of a sequence's pieces, joined by ``offset``, are the sequence.  A missing or empty text
    is a piece that holds only the end id.  A missing ``doc_id`` stays missing.  Repeated rows are
    packed each.  Other columns are ignored.
    """
    return pack(token_pieces(docs, capacity, end_id, vocabulary), capacity)


def packing_report(docs: DataFrame, capacity: int = 1024, end_id: int = 2,
                   vocabulary: str | None = None) -> DataFrame:
    """What ``pack_documents`` returns, with ``ids_crc32`` instead of the ids.

    The ids stay in the tasks that make them; only places and checksums are stored and sorted.
    """
    return pack(token_pieces(docs, capacity, end_id, vocabulary, digest=True), capacity)
