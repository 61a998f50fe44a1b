"""Incremental refresh: the marts follow the landed files without reading history again.

All listings are kept as compacted partials.  A ledger names every file that they cover, with its
size and time, and each file's own partials stay beside them.  A refresh lists the files and compares
them with the ledger: new files are read and added, and what a replaced or removed file had given is
subtracted.  Nothing else is read.

Every change is a new version in a folder of its own, and a pointer written last names the newest one.
A run that stops half-way leaves the pointer on the old, complete version.
"""

from __future__ import annotations

import functools
import time
import uuid
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.functions.text import LISTING_RECORD_FIELDS
from homeledger.operators import partials as P
from homeledger.operators.staging import stage_indicators, stage_listings
from homeledger.plans.refresh import RefreshResult, check_and_publish, store_marts
from homeledger.plans.store import TableStore
from homeledger.session import read_text, write_text
from homeledger.sources.landed_files import FILE, LandedFiles

LEDGER = f"{FILE} string, state string, version string, batch_stamps array<string>"


@dataclass
class PartialState:
    spark: SparkSession
    root: str

    @property
    def pointer(self) -> str:
        return f"{self.root}/_current"

    def current(self) -> str | None:
        return read_text(self.spark, self.pointer)

    def read(self, version: str, part: str) -> DataFrame:
        return self.spark.read.parquet(f"{self.root}/{version}/{part}")

    def runs(self) -> DataFrame:
        """The landing runs of the files covered, as ``batch_stamp``."""
        return self.read(self.current(), "ledger").select(
            F.explode("batch_stamps").alias("batch_stamp")).distinct()


def _given_by(state: PartialState, files: dict[str, str]) -> DataFrame:
    """The partials that some files gave, each read from the version that it was added in."""
    spark = state.spark
    versions = [f"{state.root}/{version}/files" for version in sorted(set(files.values()))]
    named = spark.createDataFrame([(file,) for file in files], f"{FILE} string")
    return spark.read.parquet(*versions).join(named, FILE, "left_semi")


def fold_landed_files(state: PartialState, *tables: LandedFiles) -> DataFrame:
    """Bring the partials up to date with the files of all tables of listing records; return them."""
    spark, current = state.spark, state.current()
    now = {file: stamp for table in tables for file, stamp in table.states.items()}
    ledger = state.read(current, "ledger").collect() if current else []  # one row per file
    same = [row for row in ledger if now.get(row[FILE]) == row.state]
    if current and len(same) == len(ledger) == len(now):
        return state.read(current, "partials")
    covered = {row[FILE] for row in same}
    gone = {row[FILE]: row.version for row in ledger if row[FILE] not in covered}
    new = [(table, [file for file in table.states if file not in covered]) for table in tables]
    rows = [table.read(files).select("batch_stamp", FILE, *LISTING_RECORD_FIELDS) for table, files in new if files]

    version, added, stamps = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}", [], {}
    if rows:
        fresh = functools.reduce(DataFrame.unionByName, rows)
        P.listing_partials(stage_listings(fresh, FILE), FILE).write.parquet(f"{state.root}/{version}/files")
        added = [state.read(version, "files").drop(FILE)]
        stamps = {row[FILE]: row.stamps for row in fresh.groupBy(FILE).agg(
            F.collect_set("batch_stamp").alias("stamps")).collect()}
    if same:  # a file that changed after the ledger was written is found again next time
        subtracted = [_given_by(state, gone).drop(FILE)] if gone else []
        partials = P.replace_partials(state.read(current, "partials"), subtracted, added)
    else:
        partials = P.merge_partials(*added) if added else spark.createDataFrame([], P.SCHEMA)
    partials.write.parquet(f"{state.root}/{version}/partials")
    entries = [tuple(row) for row in same] + [
        (file, now[file], version, stamps.get(file, [])) for file in now if file not in covered]
    spark.createDataFrame(entries, LEDGER).coalesce(1).write.parquet(f"{state.root}/{version}/ledger")
    write_text(spark, state.pointer, version)
    return state.read(version, "partials")


def incremental_refresh(listings: list[LandedFiles], observation_records: DataFrame,
                        state: PartialState, gold: TableStore, warehouse=None,
                        inputs: str | None = None) -> RefreshResult:
    """Rebuild and store the marts from up-to-date partials, run the nineteen checks, and
    publish only when all pass; the same outputs as a full refresh over all bronze rows."""
    partials = fold_landed_files(state, *listings)
    indicators = stage_indicators(observation_records)
    stored = store_marts(gold, partials, indicators, inputs)
    staged = {"stg_listings": partials, "stg_economic_indicators": indicators}
    return check_and_publish(gold, staged, stored, warehouse, state.runs(), observation_records)
