"""Jobs over a folder of Parquet tables, each a function of (spark, folder)."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from homeledger.llm import (alignment, copies, neighbours, ngrams, packing, pieces, products,
                            quality, repeats, shards, token_files, vector_codes)
from homeledger.llm.vectors import whole_numbers


def _documents(spark: SparkSession, folder: str) -> DataFrame:
    return spark.read.parquet(f"{folder}/documents.parquet")


def exact_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Which documents repeat an earlier text exactly, up to the width of white space."""
    return copies.copy_groups(_documents(spark, folder))


def interleaved_shards(spark: SparkSession, folder: str) -> DataFrame:
    """Forty training shards with equal row counts and the same mixture of sources."""
    return shards.interleave_sources(_documents(spark, folder))


def packed_sequences(spark: SparkSession, folder: str) -> DataFrame:
    """Where every document's tokens stand in training sequences of at most 1,024."""
    return packing.packing_report(_documents(spark, folder))


def sentence_pieces(spark: SparkSession, folder: str) -> DataFrame:
    """SentencePiece ids of every document, and the text decoded from them, as digests."""
    return pieces.piece_report(_documents(spark, folder))


def quality_scores(spark: SparkSession, folder: str) -> DataFrame:
    """How likely each document is of good quality, learned from the table of labels."""
    labels = spark.read.parquet(f"{folder}/labels.parquet")
    return quality.score_quality(_documents(spark, folder), labels)


def near_copies(spark: SparkSession, folder: str) -> DataFrame:
    """Classes of documents that share at least 80% of their five-word sequences."""
    return ngrams.near_copies(_documents(spark, folder))


def repeated_passages(spark: SparkSession, folder: str) -> DataFrame:
    """What is left of each document without the 200-byte strings that occur twice."""
    return repeats.repeat_report(_documents(spark, folder))


def near_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Groups of embeddings of one label that point almost the same way."""
    return neighbours.near_vectors(spark.read.parquet(f"{folder}/embeddings.parquet"))


def coded_token_ids(spark: SparkSession, folder: str) -> DataFrame:
    """The corpus written as range-coded token ids, described as read back from the files."""
    return token_files.token_file_report(_documents(spark, folder))


def compressed_vectors(spark: SparkSession, folder: str) -> DataFrame:
    """Every embedding in four bytes, with what the compression loses."""
    return vector_codes.compression_report(spark.read.parquet(f"{folder}/embeddings.parquet"))


def highest_products(spark: SparkSession, folder: str) -> DataFrame:
    """The five embeddings with the highest inner product for every fiftieth id."""
    vectors = spark.read.parquet(f"{folder}/embeddings.parquet").select(
        "vec_id", whole_numbers("embedding", 256).alias("vector"))
    return products.top_products(vectors.where("vec_id % 50 = 0"), vectors)


def aligned_tokens(spark: SparkSession, folder: str) -> DataFrame:
    """How far two tokenizers cut every document at the same places."""
    return alignment.alignment_report(_documents(spark, folder))
