"""Exact copies of documents, found by content hash and confirmed by their bytes."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Matches every run of white space except a single blank, which stands for itself.
UNEVEN_SPACE = r"[\x09-\x0D][\x09-\x0D\x20]*|\x20[\x09-\x0D\x20]+"


def normalised(text: Column) -> Column:
    """The text with every run of ASCII white space as one blank; a missing text is empty."""
    return F.regexp_replace(F.coalesce(text, F.lit("")), UNEVEN_SPACE, " ")


def _keyed(docs: DataFrame) -> DataFrame:
    return (docs.withColumn("_plain", normalised(F.col("text")))
            .withColumn("_hash", F.unhex(F.md5("_plain"))))


def _groups(docs: DataFrame) -> DataFrame:
    """One row per distinct text: ``_hash, _sha, keep_id, group_size``.

    Grouping by hash and text compares the bytes of texts whose 128-bit hashes agree, so a
    collision never merges two texts.  Copies combine before the shuffle, however many there are.
    A group is known afterwards by its hash together with its SHA-256, so that no other step has to
    move texts.
    """
    return (_keyed(docs.select("doc_id", "text")).groupBy("_hash", "_plain")
            .agg(F.min("doc_id").alias("keep_id"), F.count(F.lit(1)).alias("group_size"))
            .select("_hash", F.sha2("_plain", 256).alias("_sha"), "keep_id", "group_size"))


def copy_groups(docs: DataFrame) -> DataFrame:
    """Per document: ``doc_id, keep_id, group_size, kept, text_sha256``.

    The smallest ``doc_id`` of equal texts stays.  Missing texts count as empty.  A missing
    ``doc_id`` gives way to any other; where all are missing, ``keep_id`` is NULL and the rows count
    as kept.  Rows that share the smallest id and the text are the same document, so all count as
    kept; ``drop_copies`` leaves one of them.  Columns besides ``doc_id`` and ``text`` are ignored.
    """
    rows = _keyed(docs.select("doc_id", "text")).select(
        "doc_id", "_hash", F.sha2("_plain", 256).alias("_sha"))
    return rows.join(_groups(docs), ["_hash", "_sha"]).select(
        "doc_id", "keep_id", "group_size",
        F.col("doc_id").eqNullSafe(F.col("keep_id")).alias("kept"), F.col("_sha").alias("text_sha256"))


def drop_copies(docs: DataFrame) -> DataFrame:
    """The documents without copies: of equal texts, the row with the smallest ``doc_id`` stays.

    All columns of ``docs`` are returned as they are.  The join and the removal of repeated rows
    share one partitioning that includes ``doc_id``, so many copies of one text are spread.
    """
    first = _groups(docs).select(F.col("_hash").alias("_first_hash"), F.col("_sha").alias("_first_sha"),
                                 F.col("keep_id").alias("_first_id"))
    rows = _keyed(docs.select("doc_id", "text", F.struct("*").alias("_row"))).select(
        "doc_id", "_row", "_hash", F.sha2("_plain", 256).alias("_sha"))
    return (rows.join(first, (F.col("_hash") == F.col("_first_hash"))
                      & (F.col("_sha") == F.col("_first_sha"))
                      & F.col("doc_id").eqNullSafe(F.col("_first_id")), "left_semi")
            .dropDuplicates(["_hash", "_sha", "doc_id"]).select("_row.*"))
