"""Documents joined by the Jaccard similarity of their word n-grams."""

from __future__ import annotations

import functools
import math
from collections.abc import Iterator

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.llm.components import connected, spanning
from homeledger.llm.storage import stored
from homeledger.session import ship_package

WORDS = 5
BLOCK_ROWS = 512
MOST_HASHES = 96
MIX = (0x9E3779B97F4A7C15, 0xBF58476D1CE4E5B9, 0x94D049BB133111EB)


def banding(similarity: float, recall: float) -> tuple[int, int]:
    """Bands and rows per band that find pairs of this similarity with at least this recall.

    Longer bands bring fewer false candidates, so they are as long as ``MOST_HASHES`` allow.
    """
    for rows in range(12, 0, -1):
        bands = math.ceil(math.log(1 - recall) / math.log(1 - similarity ** rows))
        if bands * rows <= MOST_HASHES or rows == 1:
            return bands, rows
    raise AssertionError


@functools.lru_cache(maxsize=1)
def _powers(size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Powers of an odd number, of its inverse modulo 2^64, and a random number for each byte."""
    base = MIX[1]
    values = np.random.default_rng(11).integers(1, 2 ** 63, 256, np.uint64)
    up, down = (np.full(size, x, np.uint64) for x in (base, pow(base, -1, 2 ** 64)))
    up[0] = down[0] = 1
    return np.cumprod(up), np.cumprod(down), values


def _mixed(x: np.ndarray) -> np.ndarray:
    x = (x ^ x >> np.uint64(30)) * np.uint64(MIX[1])
    x = (x ^ x >> np.uint64(27)) * np.uint64(MIX[2])
    return x ^ x >> np.uint64(31)


def shingles(texts: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes of the word n-grams of all texts in a row, and how many each text has.

    Words are runs of bytes other than ASCII white space.  A text of fewer words than ``WORDS`` has
    one n-gram of all its words, and a text without words has none.
    """
    data = np.frombuffer(b"\n" + b"\n".join(texts) + b"\n", np.uint8)
    size = 1 << max(20, len(data).bit_length())
    up, down, values = _powers(size)
    inside = np.ones(256, bool)
    inside[[9, 10, 11, 12, 13, 32]] = False
    change = np.flatnonzero(np.diff(inside[data])) + 1
    begin, end = change[::2], change[1::2]
    total = np.cumsum(values[data] * down[:len(data)])
    words = _mixed((total[end - 1] - total[begin - 1]) * up[begin])

    text_ends = np.cumsum([len(t) + 1 for t in texts])
    per_text = np.diff(np.searchsorted(begin, text_ends), prepend=0)
    firsts = np.cumsum(per_text) - per_text
    counts = np.where(per_text > 0, np.maximum(per_text - WORDS + 1, 1), 0)
    padded = np.concatenate([words, np.zeros(WORDS, np.uint64)])
    nth = np.arange(counts.sum()) - np.repeat(np.cumsum(counts) - counts, counts)
    at = np.repeat(firsts, counts) + nth
    length = np.repeat(np.minimum(per_text, WORDS), counts)
    found = length.astype(np.uint64)
    for k in range(WORDS):
        found = found * np.uint64(MIX[0]) + np.where(k < length, padded[at + k], np.uint64(0))
    return _mixed(found), counts


def band_hashes(texts: list[bytes], bands: int, rows: int) -> tuple[np.ndarray, np.ndarray]:
    """Per text the hash of every band of its MinHash signature, and whether it has n-grams."""
    grams, counts = shingles(texts)
    has = counts > 0
    result = np.zeros((len(texts), bands), np.uint64)
    if not len(grams):
        return result, has
    starts = (np.cumsum(counts) - counts)[has]
    draw = np.random.default_rng(29)
    scratch = np.empty_like(grams)
    for band in range(bands):
        key = np.full(len(starts), band + 1, np.uint64)
        for _ in range(rows):
            np.multiply(grams, draw.integers(1, 2 ** 62, dtype=np.uint64) * np.uint64(2)
                        + np.uint64(1), out=scratch)
            np.bitwise_xor(scratch, scratch >> np.uint64(32), out=scratch)
            key = _mixed(key * np.uint64(MIX[0]) + np.minimum.reduceat(scratch, starts))
        result[has, band] = key
    return result, has


def linked_rows(left: list[bytes], right: list[bytes] | None,
                similarity: float) -> tuple[np.ndarray, np.ndarray]:
    """Pairs (i, j) with at least this Jaccard similarity of their whole n-gram sets.

    ``right`` None compares ``left`` with itself, each pair once.  Only n-grams that occur in
    two texts can add to an overlap, so overlaps are products of 0/1 matrices over those.
    """
    grams, counts = shingles(left + (right or []))
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((owner, grams))
    grams, owner = grams[order], owner[order]
    new = np.ones(len(grams), bool)
    new[1:] = (grams[1:] != grams[:-1]) | (owner[1:] != owner[:-1])
    grams, owner = grams[new], owner[new]
    sizes = np.bincount(owner, minlength=len(counts))
    first = np.flatnonzero(np.diff(grams, prepend=grams[:1] + np.uint64(1)))
    df = np.diff(np.append(first, len(grams)))
    column = np.repeat(np.cumsum(df > 1) - 1, df)
    shared = np.repeat(df > 1, df)
    owner, column = owner[shared], column[shared]
    n = len(left)
    a0, b0 = (0, n), ((n, len(counts)) if right is not None else (0, n))
    overlap = np.zeros((n, b0[1] - b0[0]), np.float32)
    width = 8_192
    width = min(width, int(column[-1]) + 1) if len(column) else 1
    cuts = np.searchsorted(column, np.arange(0, (column[-1] if len(column) else -1) + width + 1, width))
    for k, (a, b) in enumerate(zip(cuts, cuts[1:])):
        if a == b:
            continue
        grid = np.zeros((len(counts), width), np.float32)
        grid[owner[a:b], column[a:b] - k * width] = 1
        overlap += grid[slice(*a0)] @ grid[slice(*b0)].T
    union = sizes[slice(*a0), None] + sizes[None, slice(*b0)] - overlap
    close = (overlap >= similarity * union - 1e-6) & (overlap > 0)
    if right is None:
        close = np.triu(close, 1)
    return np.nonzero(close)


def _fingerprints(docs: DataFrame, bands: int, rows: int) -> DataFrame:
    """Per document an id of its n-gram sequence and its band hashes; NULL without words."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts = batch.column("text").to_pylist()
            held, size, hashes, has = [], 0, [], []
            for k, text in enumerate(texts):
                held.append(text)
                size += len(text)
                if size > 1 << 20 or k == len(texts) - 1:
                    found = band_hashes(held, bands, rows)
                    hashes.append(found[0])
                    has.append(found[1])
                    held, size = [], 0
            flat = pa.array(np.concatenate(hashes).ravel().view(np.int64) if hashes else [], pa.int64())
            lists = pa.ListArray.from_arrays(
                pa.array(np.arange(len(texts) + 1) * bands, pa.int32()), flat)
            yield pa.RecordBatch.from_arrays(
                [*batch.drop_columns(["text"]).columns, lists,
                 pa.array(np.concatenate(has) if has else [], pa.bool_())],
                names=["doc_id", "words_id", "bands", "has_words"])

    blank = F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " ")
    plain = F.trim(blank)
    rows_in = docs.select("doc_id", F.unhex(F.md5(plain)).alias("words_id"),
                          plain.cast("binary").alias("text"))
    id_type = docs.schema["doc_id"].dataType.simpleString()
    return rows_in.mapInArrow(
        run, f"doc_id {id_type}, words_id binary, bands array<long>, has_words boolean")


def _compare(groups: DataFrame, similarity: float) -> DataFrame:
    """Compare the texts of each (cluster, block pair): links per text, and links that span them."""

    def run(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        frame = pd.concat(list(frames), ignore_index=True)
        frame = frame.sort_values(["block", "words_id"], ignore_index=True)
        left = frame["block"] == frame["low_block"]
        texts, split = frame["text"].tolist(), int(left.sum())
        alone = split == len(frame)
        i, j = linked_rows(texts[:split], None if alone else texts[split:], similarity)
        j = j if alone else j + split
        size = frame["copies"].to_numpy()
        links = (np.bincount(i, size[j], len(frame)) + np.bincount(j, size[i], len(frame)))
        low = spanning(i, j, len(frame))
        yield pd.DataFrame({"words_id": frame["words_id"], "links": links.astype(np.int64),
                            "other": frame["keep_id"].to_numpy()[low], "keep_id": frame["keep_id"]})

    id_type = groups.schema["keep_id"].dataType.simpleString()
    return groups.groupBy("cluster", "low_block", "high_block").applyInPandas(
        run, f"words_id binary, links long, other {id_type}, keep_id {id_type}")


def near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """Per document: ``doc_id, class_id, n_links, kept``.

    Two documents link when the sets of their five-word sequences have at least this Jaccard
    similarity.  ``n_links`` counts the other documents linked directly, copies included.
    ``class_id`` is the smallest id that links lead to, and ``kept`` marks that document.  A text
    without words links with nothing.  Rows without an id are returned as kept, outside any class.
    Repeated rows count as copies of each other.  Other columns are ignored.

    Texts of equal words are compared once.  The others are shuffled by the hashes of MinHash
    bands, each linked with the first of its bucket, which gives clusters of candidates.  Inside a
    cluster all n-gram sets are compared exactly.  A large cluster is cut into blocks, and every
    pair of blocks is its own task; tasks return counts and spanning links, never pairs.
    """
    spark = docs.sparkSession
    ship_package(spark)
    bands, rows = banding(similarity, recall)
    known = docs.where("doc_id is not null").select("doc_id", "text")
    marked = stored(_fingerprints(known, bands, rows), "fingerprints")
    distinct = stored(marked.where("has_words").groupBy("words_id").agg(
        F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("copies"),
        F.any_value("bands").alias("bands")), "distinct-words")

    banded = distinct.select("keep_id", F.posexplode("bands").alias("band", "hash"))
    buckets = banded.groupBy("band", "hash").agg(F.min("keep_id").alias("b"),
                                                 F.count(F.lit(1)).alias("n")).where("n > 1")
    candidates = banded.join(buckets, ["band", "hash"]).select(F.col("keep_id").alias("a"), "b")
    clusters = connected(candidates.distinct())

    members = clusters.join(distinct.drop("bands"), clusters["node"] == distinct["keep_id"]).select(
        "keep_id", "words_id", "copies", F.col("component").alias("cluster"))
    sizes = members.groupBy("cluster").agg(F.count(F.lit(1)).alias("members"))
    blocks = F.ceil(F.col("members") / BLOCK_ROWS).cast("int")
    members = members.join(sizes, "cluster").withColumn("blocks", blocks).withColumn(
        "block", F.pmod(F.xxhash64("words_id"), F.col("blocks")).cast("int"))
    plain = F.trim(F.regexp_replace(F.coalesce("text", F.lit("")), r"[\x09-\x0D\x20]+", " "))
    texts = known.select(F.col("doc_id").alias("keep_id"), plain.alias("text")).withColumn(
        "words_id", F.unhex(F.md5("text"))).withColumn("text", F.col("text").cast("binary"))
    texts = texts.join(members, ["keep_id", "words_id"]).dropDuplicates(["keep_id", "words_id"])
    pairs = texts.withColumn("other", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1))).select(
        "keep_id", "words_id", "copies", "cluster", "text", "block",
        F.least("block", "other").alias("low_block"), F.greatest("block", "other").alias("high_block"))
    compared = stored(_compare(pairs, similarity), "compared")

    classes = connected(compared.where("other <> keep_id").select(
        F.col("keep_id").alias("a"), F.col("other").alias("b")))
    links = compared.groupBy("words_id").agg(F.sum("links").alias("links"))
    per_text = (distinct.select("words_id", "keep_id", "copies")
                .join(links, "words_id", "left")
                .join(classes, F.col("keep_id") == F.col("node"), "left")
                .select("words_id", F.coalesce("component", "keep_id").alias("class_id"),
                        (F.coalesce("links", F.lit(0)) + F.col("copies") - 1).alias("n_links")))
    found = (marked.select("doc_id", F.when(F.col("has_words"), F.col("words_id")).alias("words_id"))
             .join(per_text, "words_id", "left")
             .select("doc_id", F.coalesce("class_id", "doc_id").alias("class_id"),
                     F.coalesce("n_links", F.lit(0)).cast("long").alias("n_links")))
    lost = docs.where("doc_id is null").select(
        "doc_id", F.col("doc_id").alias("class_id"), F.lit(0).cast("long").alias("n_links"))
    return found.unionByName(lost).withColumn("kept", F.col("doc_id").eqNullSafe(F.col("class_id")))


def drop_near_copies(docs: DataFrame, similarity: float = 0.8, recall: float = 0.999) -> DataFrame:
    """One document of each class of near copies, the one with the smallest id, as it is."""
    gone = near_copies(docs, similarity, recall).where("not kept").select("doc_id").distinct()
    return docs.join(gone, "doc_id", "left_anti").select(*docs.columns)
