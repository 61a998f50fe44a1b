"""The files of a landed table, so that a job can tell which of them changed."""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.session import file_states, is_file, metadata_path

FILE = "landed_file"


@dataclass
class LandedFiles:
    """How each file of a table stands now, and a way to read the rows of some of them.

    ``states`` maps files, named as in ``_metadata.file_path``, to their size and time.  ``read`` gives
    the rows of the files named, each with its file in the column ``FILE``.
    """
    states: dict[str, str]
    read: Callable[[list[str]], DataFrame]


def landed_files(spark: SparkSession, path: str, streamed: bool = False) -> LandedFiles:
    """The files below ``path``, or the one file that it is.

    Of a table that a stream writes, only the files that it has committed.
    """
    states = file_states(spark, path)
    if streamed and states:
        committed = {metadata_path(file) for file in spark.read.parquet(path).inputFiles()}
        states = {file: state for file, state in states.items() if file in committed}

    def read(files: list[str]) -> DataFrame:
        reader = spark.read if is_file(spark, path) else spark.read.option("basePath", path)
        return reader.parquet(*map(unquote, files)).select("*", F.col("_metadata.file_path").alias(FILE))

    return LandedFiles(states, read)
