"""Long byte strings that occur more than once, found with suffix arrays and removed.

A string of ``LENGTH`` bytes contains many short grams.  The one with the smallest hash is its anchor;
equal strings have equal anchors.  So strings only need to be compared with those of the same
anchor, and an anchor that occurs once settles all strings around it.
"""

from __future__ import annotations

import functools
import hashlib
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, StructType

from homeledger.llm.storage import stored
from homeledger.session import ship_package

LENGTH = 200
GRAM, LONG_GRAM = 32, 128
SEPARATOR = 0xFF  # in no UTF-8 text
BATCH = 1 << 20
SUFFIXES = 40_000
MOST_VARIANTS = 1_000
ODD = 0x9E3779B97F4A7C15


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    values = np.random.default_rng(3).integers(1, 2 ** 63, 256, np.uint64)
    up, down = (np.full(size, x, np.uint64) for x in (ODD, pow(ODD, -1, 2 ** 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), values


class _Hashes:
    """Hashes of any stretch of some bytes, from running sums."""

    def __init__(self, data: np.ndarray):
        self.up, down, values = _powers(1 << max(21, (len(data) + 1).bit_length()))
        self.sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(values[data] * down[:len(data)], out=self.sums[1:])

    def of(self, begin: np.ndarray, end: np.ndarray) -> np.ndarray:
        return self._mixed((self.sums[end] - self.sums[begin]) * self.up[begin])

    def of_all(self, size: int) -> np.ndarray:
        n = len(self.sums) - size
        return self._mixed((self.sums[size:] - self.sums[:n]) * self.up[:n])

    @staticmethod
    def _mixed(x: np.ndarray) -> np.ndarray:
        x ^= x >> np.uint64(31)
        x *= np.uint64(0xBF58476D1CE4E5B9)
        x ^= x >> np.uint64(29)
        return x


def anchors(texts: list[bytes], gram: int = GRAM) -> tuple[np.ndarray, ...]:
    """The anchors of all strings in the texts: text, key, content hash, first start and count.

    Neighbouring strings share an anchor; together they are one stretch of the text.
    """
    reach = LENGTH - gram + 1  # grams inside a string
    data = np.frombuffer(b"".join(texts), np.uint8)
    lengths = np.array([len(t) for t in texts], np.int64)
    strings = np.maximum(lengths - LENGTH + 1, 0)
    if not strings.sum():
        none, hashed = np.zeros(0, np.int64), np.zeros(0, np.uint64)
        return none, hashed, hashed, none, none
    hashes = _Hashes(data)
    low = hashes.of_all(gram)
    keys = low.copy()
    low &= np.uint64(0xFFFFFFFF00000000)
    low |= np.arange(len(low), dtype=np.uint64)
    span = 1
    while span * 2 <= reach:
        low = np.minimum(low[:-span], low[span:])
        span *= 2
    low = np.minimum(low[:len(low) - (reach - span)], low[reach - span:])
    begins = np.cumsum(lengths) - lengths
    owner = np.repeat(np.arange(len(texts)), strings)
    nth = np.arange(len(owner)) - np.repeat(np.cumsum(strings) - strings, strings)
    start = begins[owner] + nth
    anchor = (low[start] & np.uint64(0xFFFFFFFF)).astype(np.int64)
    new = np.flatnonzero(np.diff(anchor, prepend=-1) | (nth == 0))
    count = np.diff(np.append(new, len(start)))
    first = start[new]
    return (owner[new], keys[anchor[new]], hashes.of(first, first + count - 1 + LENGTH), nth[new],
            count)


def suffix_array(segments: list[bytes]) -> tuple[np.ndarray, ...]:
    """Sort the suffixes of at least ``LENGTH`` bytes of some short segments.

    Returns, in suffix order, each suffix's segment and start, and the length of the prefix that it
    shares with the suffix before it.
    """
    lengths = np.array([len(s) for s in segments])
    width = int(lengths.max())
    data = np.frombuffer(b"".join(s + bytes([SEPARATOR]) for s in segments)
                         + bytes([SEPARATOR]) * width, np.uint8)
    counts = lengths - LENGTH + 1
    owner = np.repeat(np.arange(len(segments)), counts)
    start = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = (np.cumsum(lengths + 1) - lengths - 1)[owner] + start
    rows = np.lib.stride_tricks.sliding_window_view(data, width)[at]
    order = np.argsort(rows.view(f"S{width}").ravel(), kind="stable")
    rows, owner, start = rows[order], owner[order], start[order]
    shared = np.zeros(len(order), np.int64)
    differ = rows[1:] != rows[:-1]
    shared[1:] = np.where(differ.any(axis=1), differ.argmax(axis=1), width)
    rest = lengths[owner] - start
    shared[1:] = np.minimum(shared[1:], np.minimum(rest[1:], rest[:-1]))
    return owner, start, shared


def repeat_groups(shared: np.ndarray, left: np.ndarray) -> Iterator[tuple[int, int, int]]:
    """The maximal repeats of at least ``LENGTH`` bytes: (length, first, last) in suffix order.

    ``left`` has the byte before each suffix, or -1 where a segment begins.  A scan with a stack
    builds the tree of common-prefix intervals from the bottom up.  An interval cannot be extended to
    the right; it is maximal when its suffixes do not all follow the same byte.  All suffixes
    of the interval are occurrences of the repeat.
    """
    long = shared >= LENGTH
    firsts = np.flatnonzero(long & ~np.append(False, long[:-1])) - 1
    lasts = np.flatnonzero(long & ~np.append(long[1:], False))
    change = np.append(0, np.cumsum((left[1:] != left[:-1]) | (left[1:] < 0)))
    varied = change[lasts] > change[firsts]
    for first, last in zip(firsts[varied].tolist(), lasts[varied].tolist(), strict=True):
        stack: list[tuple[int, int]] = []
        for i, depth in enumerate([*shared[first + 1:last + 1].tolist(), 0], first + 1):
            begin = i - 1
            while stack and stack[-1][0] > depth:
                length, begin = stack.pop()
                if change[i - 1] > change[begin]:
                    yield length, begin, i - 1
            if depth and (not stack or stack[-1][0] < depth):
                stack.append((depth, begin))


def covered(segments: list[bytes]) -> list[list[tuple[int, int]]]:
    """The stretches of each segment that lie in a string which another place repeats."""
    owner, start, shared = suffix_array(segments)
    lengths = np.array([len(s) for s in segments])
    data = np.frombuffer(b"".join(segments), np.uint8)
    at = (np.cumsum(lengths) - lengths)[owner] + start
    left = np.where(start > 0, data[at - 1].astype(np.int16), -1)
    reach = np.zeros(len(at), np.int64)
    for length, first, last in sorted(repeat_groups(shared, left)):
        reach[first:last + 1] = length
    step = np.zeros(len(data) + len(segments) + 1, np.int64)
    at, kept = at + owner, reach > 0  # one free place after each segment
    np.add.at(step, at[kept], 1)
    np.add.at(step, (at + reach)[kept], -1)
    edge = np.diff(np.cumsum(step) > 0, prepend=False, append=False)
    edges = np.flatnonzero(edge).reshape(-1, 2)
    begins = np.cumsum(lengths + 1) - lengths - 1
    found: list[list[tuple[int, int]]] = [[] for _ in segments]
    for k, (a, b) in zip(np.searchsorted(begins, edges[:, 0], "right") - 1, edges.tolist(),
                         strict=True):
        found[k].append((int(a - begins[k]), int(b - begins[k])))
    return found


ANCHORS = ArrayType(StructType().add("key", "long").add("segment", "long").add("start", "integer")
                    .add("strings", "integer"))


def _anchored(docs: DataFrame, carried: list[str]) -> DataFrame:
    """Per document a row number, the carried columns, the compressed text and its anchors."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        press = zstandard.ZstdCompressor(level=3, write_content_size=True)
        for batch in batches:
            texts = batch.column("text").to_pylist()
            parts, held, size, first = [], [], 0, 0
            for k, text in enumerate(texts):
                held.append(text)
                size += len(text)
                if size > BATCH or k == len(texts) - 1:
                    found = anchors(held)
                    parts.append((found[0] + first, *found[1:]))
                    held, size, first = [], 0, k + 1
            owner, key, segment, start, count = (
                np.concatenate(x) for x in zip(*parts, strict=True)) if parts else [np.zeros(0)] * 5
            ends = np.searchsorted(owner, np.arange(len(texts) + 1))
            struct = pa.StructArray.from_arrays(
                [pa.array(key.view(np.int64)), pa.array(segment.view(np.int64)),
                 pa.array(start.astype(np.int32)), pa.array(count.astype(np.int32))],
                names=["key", "segment", "start", "strings"])
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("rest"),
                 pa.array([press.compress(t) for t in texts], pa.binary()),
                 pa.ListArray.from_arrays(pa.array(ends, pa.int32()), struct)],
                names=["row", "rest", "packed", "anchors"])

    rows = docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*carried).alias("rest"),
                       F.coalesce("text", F.lit("")).cast("binary").alias("text"))
    schema = rows.drop("text").withColumn("packed", F.lit(b"")).schema
    return rows.mapInArrow(run, schema.add("anchors", ANCHORS))


def _segments(texts: DataFrame, wanted: DataFrame) -> DataFrame:
    """The bytes of the wanted segments: one row for each."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            rows = []
            for packed, places in zip(batch.column("packed").to_pylist(),
                                      batch.column("places").to_pylist(), strict=True):
                text = unpack.decompress(packed)
                rows += [(p["key"], p["segment"], p["many"],
                          text[p["start"]:p["start"] + p["strings"] + LENGTH - 1]) for p in places]
            columns = list(zip(*rows, strict=True)) or [[]] * 4
            yield pa.RecordBatch.from_arrays(
                [pa.array(columns[0], pa.int64()), pa.array(columns[1], pa.int64()),
                 pa.array(columns[2], pa.bool_()), pa.array(columns[3], pa.binary())],
                names=["key", "segment", "many", "bytes"])

    places = wanted.groupBy("row").agg(F.collect_list(
        F.struct("key", "segment", "many", "start", "strings")).alias("places"))
    return texts.select("row", "packed").join(places, "row").drop("row").mapInArrow(
        run, "key long, segment long, many boolean, bytes binary")


SPANS = "key long, segment long, spans array<struct<begin: int, end: int>>"


def _covered_by_suffixes(segments: DataFrame) -> DataFrame:
    """Compare the segments of each anchor with a suffix array over many anchors at a time."""

    def solve(held: list[pd.DataFrame]) -> pd.DataFrame:
        frame = pd.concat(held, ignore_index=True)
        spans = covered(frame["bytes"].tolist())
        return pd.DataFrame({"key": frame["key"], "segment": frame["segment"],
                             "spans": [[{"begin": a, "end": b} for a, b in s] for s in spans]})

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        held: list[pd.DataFrame] = []
        size = 0
        for frame in frames:
            cuts = np.flatnonzero(np.diff(frame["key"].to_numpy())) + 1
            strings = np.cumsum(frame["bytes"].str.len().to_numpy() - LENGTH + 1)
            begin, before = 0, 0
            for cut in [0, *cuts.tolist()]:  # a new anchor may begin here
                done = strings[cut - 1] if cut else 0
                same = not cut and held and held[-1]["key"].iloc[-1] == frame["key"].iloc[0]
                if size + done - before >= SUFFIXES and not same:
                    held.append(frame.iloc[begin:cut])
                    yield solve(held)
                    held, size, begin, before = [], 0, cut, done
            held.append(frame.iloc[begin:])
            size += strings[-1] - before if len(strings) else 0
        if held and sum(map(len, held)):
            yield solve(held)

    return (segments.select("key", "segment", "bytes").repartition("key")
            .sortWithinPartitions("key").mapInPandas(run, SPANS))


def _with_long_repeats(segments: DataFrame) -> DataFrame:
    """The segments that can hold a repeated string.

    A common phrase is the anchor of many strings that have nothing else in common.  Equal strings
    also have equal anchors of ``LONG_GRAM`` bytes, which few others share.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a in range(0, len(frame), 4_096):
                part = frame.iloc[a:a + 4_096]
                owner, long_key, *_ = anchors(part["bytes"].tolist(), LONG_GRAM)
                yield pd.DataFrame({"key": part["key"].to_numpy()[owner],
                                    "segment": part["segment"].to_numpy()[owner],
                                    "long_key": long_key.view(np.int64)})

    found = stored(segments.select("key", "segment", "bytes").mapInPandas(
        run, "key long, segment long, long_key long"), "long-anchors")
    repeated = found.groupBy("long_key").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    kinds = found.join(repeated, "long_key").select("key", "segment").distinct()
    return segments.join(kinds, ["key", "segment"])


def _covered_by_hash(segments: DataFrame) -> DataFrame:
    """The same for anchors with very many different segments, which would not fit one task.

    Strings are counted by a 128-bit hash, so those of one anchor are spread over all tasks.
    """

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for frame in frames:
            for a in range(0, len(frame), 4_096):
                part = frame.iloc[a:a + 4_096]
                data = np.frombuffer(b"".join(part["bytes"]), np.uint8)
                sizes = part["bytes"].str.len().to_numpy()
                counts = sizes - LENGTH + 1
                owner = np.repeat(np.arange(len(part)), counts)
                nth = np.arange(len(owner)) - np.repeat(np.cumsum(counts) - counts, counts)
                at = (np.cumsum(sizes) - sizes)[owner] + nth
                hashes = _Hashes(data)
                yield pd.DataFrame({
                    "key": part["key"].to_numpy()[owner], "segment": part["segment"].to_numpy()[owner],
                    "nth": nth.astype(np.int32),
                    "head": hashes.of(at, at + LENGTH // 2).view(np.int64),
                    "tail": hashes.of(at + LENGTH // 2, at + LENGTH).view(np.int64)})

    strings = stored(_with_long_repeats(segments).select("key", "segment", "bytes").mapInPandas(
        run, "key long, segment long, nth int, head long, tail long"), "strings")
    repeated = stored(strings.groupBy("head", "tail").agg(F.count(F.lit(1)).alias("n"))
                      .where("n > 1").drop("n"), "repeated-strings")
    return strings.join(repeated, ["head", "tail"]).groupBy("key", "segment").agg(
        F.transform(F.collect_list("nth"), lambda i: F.struct(
            i.alias("begin"), (i + LENGTH).alias("end"))).alias("spans"))


def _to_characters(text: bytes, begin: int, stop: int) -> tuple[int, int]:
    """A span of UTF-8 text, widened to the whole of the characters at its ends."""
    while begin and text[begin] & 0xC0 == 0x80:
        begin -= 1
    while stop < len(text) and text[stop] & 0xC0 == 0x80:
        stop += 1
    return begin, stop


def _cut(rows: DataFrame, characters: bool) -> DataFrame:
    """Remove the spans of each document, if wanted as whole characters, and describe what is left."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        import zstandard

        unpack = zstandard.ZstdDecompressor()
        for batch in batches:
            kept, figures = [], []
            for packed, spans in zip(batch.column("packed").to_pylist(),
                                     batch.column("spans").to_pylist(), strict=True):
                text = unpack.decompress(packed)
                left, at, removed, runs, end = [], 0, 0, 0, -1
                places = sorted((s["begin"], s["end"]) for s in spans or ())
                if characters:
                    places = [_to_characters(text, *place) for place in places]
                for begin, stop in places:
                    if begin > end:
                        left.append(text[at:begin])
                        runs += 1
                        end = begin
                    removed += max(0, stop - end)
                    at = end = max(end, stop)
                kept.append(b"".join([*left, text[at:]]))
                figures.append((len(text), removed, runs))
            columns = list(zip(*figures, strict=True)) or [[]] * 3
            yield pa.RecordBatch.from_arrays(
                [batch.column("row"), batch.column("rest"),
                 *(pa.array(c, pa.int64()) for c in columns), pa.array(kept, pa.binary())],
                names=["row", "rest", "n_bytes", "n_removed", "n_spans", "kept"])

    schema = rows.select("row", "rest").schema
    for figure in ("n_bytes", "n_removed", "n_spans"):
        schema = schema.add(figure, "long")
    return rows.mapInArrow(run, schema.add("kept", "binary"))


def cut_repeats(docs: DataFrame, carried: list[str], characters: bool = False) -> DataFrame:
    """Remove every byte that lies in a 200-byte string which also starts anywhere else.

    Returns per document ``row`` (a number of its own), ``rest`` (a struct of the carried columns),
    ``n_bytes, n_removed, n_spans`` (runs removed) and ``kept``, the bytes left.  With ``characters`` a
    character of which some bytes are removed goes as a whole.  Texts are UTF-8; a missing text is
    empty.  Strings may overlap and may repeat within one document, but do not cross documents.
    Repeated rows repeat each other's strings.  Texts shorter than 200 bytes stay whole.  Other columns are ignored.

    Segments around an anchor that are all equal are repeated as a whole and need no comparison.
    Where they differ, one of each kind is compared with a suffix array.
    """
    ship_package(docs.sparkSession)
    texts = stored(_anchored(docs, carried), "anchored")
    places = texts.select("row", F.inline("anchors"))
    keys = stored(places.groupBy("key").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("key"),
                  "repeated-anchors")
    places = stored(places.join(keys, "key"), "places")

    kinds = stored(places.groupBy("key", "segment").agg(
        (F.count(F.lit(1)) > 1).alias("common"),
        F.min(F.struct("row", "start", "strings")).alias("place")), "segment-kinds")
    variants = stored(kinds.groupBy("key").agg(F.count(F.lit(1)).alias("variants"))
                      .where("variants > 1"), "variants")
    many = F.col("variants") > MOST_VARIANTS
    segments = _segments(texts, kinds.join(variants, "key").select(
        "key", "segment", many.alias("many"), "place.*"))
    if variants.where(many).limit(1).count():
        segments = stored(segments, "segments")  # read twice, so that the texts are moved once
        spans = _covered_by_suffixes(segments.where("not many")).unionByName(
            _covered_by_hash(segments.where("many")))
    else:
        spans = _covered_by_suffixes(segments)
    spans = spans.where(F.size("spans") > 0)

    whole = F.array(F.struct(F.lit(0).alias("begin"), (F.col("strings") + LENGTH - 1).alias("end")))
    judged = stored(kinds.select("key", "segment", "common").join(spans, ["key", "segment"], "left")
                    .where("common or spans is not null"), "judged")
    found = places.join(judged, ["key", "segment"]).select(
        "row", "start", F.when(F.col("common"), whole).otherwise(F.col("spans")).alias("spans"))
    per_row = found.groupBy("row").agg(F.flatten(F.collect_list(F.transform(
        "spans", lambda s: F.struct((s["begin"] + F.col("start")).alias("begin"),
                                    (s["end"] + F.col("start")).alias("end"))))).alias("spans"))
    return _cut(texts.select("row", "rest", "packed").join(per_row, "row", "left"), characters)


def repeat_report(docs: DataFrame) -> DataFrame:
    """What ``cut_repeats`` removes: ``doc_id, n_bytes, n_removed, n_spans, kept_sha256``."""
    return cut_repeats(docs, ["doc_id"]).select("rest.doc_id", "n_bytes", "n_removed", "n_spans",
                                                F.sha2("kept", 256).alias("kept_sha256"))


def without_repeats(docs: DataFrame) -> DataFrame:
    """The documents with repeated passages cut from their texts.

    A character of which only some bytes were repeated goes as a whole.  ``n_chars``, if there is
    such a column, follows the text.  Other columns stay as they are, and so does the text of a
    document in which nothing repeats.  No document is dropped, even if nothing of it is left.
    """
    others = [c for c in docs.columns if c not in ("text", "n_chars")]
    cut = cut_repeats(docs, others, characters=True).select(
        "rest.*", F.col("kept").cast("string").alias("text"))
    if "n_chars" in docs.columns:
        kind = docs.schema["n_chars"].dataType
        cut = cut.withColumn("n_chars", F.length("text").cast(kind))
    return cut.select(*docs.columns)
