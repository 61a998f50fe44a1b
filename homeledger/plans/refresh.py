"""The refresh plan: bronze to staged tables to stored marts, checks, then publishing.

Checks run on the stored marts before anything is published, so a failing check leaves the
served tables as they were.  Listings are read once, into partials that all five marts share.
"""

from __future__ import annotations

import time
from dataclasses import dataclass
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import marts, quality
from homeledger.operators.partials import listing_partials
from homeledger.operators.staging import stage_indicators, stage_listings
from homeledger.plans.store import TableStore, run_concurrently
from homeledger.sources.warehouse import Published

REPORT_TABLE = "quality_report"


@dataclass
class RefreshResult:
    report: DataFrame
    marts: dict[str, DataFrame]
    published: bool


def full_report(spark: SparkSession, staged: dict[str, DataFrame],
                stored: dict[str, DataFrame], overview: DataFrame) -> DataFrame:
    """The nineteen checks: fifteen model tests and four overview expectations."""
    tables = dict(staged)
    tables.update(stored)
    return quality.union_all([quality.model_tests(tables),
                              quality.overview_expectations(spark, overview)])


def store_marts(gold: TableStore, partials: DataFrame, indicators: DataFrame,
                inputs: str | None = None) -> dict[str, DataFrame]:
    """Replace every stored mart (concurrently) from listing partials; return the stored tables."""
    return run_concurrently({
        name: (lambda n=name, df=df: gold.replace(
            n, df, marts.MART_DESCRIPTIONS[n], marts.column_descriptions(n, df.columns), inputs))
        for name, df in marts.build_marts(partials, indicators).items()})


def rebuild_marts(gold: TableStore, listings: DataFrame, indicators: DataFrame,
                  inputs: str | None = None) -> tuple[dict[str, DataFrame], dict[str, DataFrame]]:
    """Store the marts; return what the checks read for the staged tables, and the marts.

    The staged listings are read once, into stored partials that all marts and checks share.
    """
    partials = gold.replace("listing_partials", listing_partials(listings),
                            "Staged listings summed by state, city, price and bedrooms.")
    stored = store_marts(gold, partials, indicators, inputs)
    return {"stg_listings": partials, "stg_economic_indicators": indicators}, stored


def publish(warehouse, stored: dict[str, DataFrame]) -> dict[str, datetime]:
    """Replace the served marts with their stored content, all or none; return when each was replaced."""
    warehouse.publish({name: Published(df, marts.MART_DESCRIPTIONS[name],
                                       marts.column_descriptions(name, df.columns))
                       for name, df in stored.items()})
    return dict.fromkeys(stored, datetime.now(timezone.utc))


def publish_logged(gold: TableStore, warehouse, stored: dict[str, DataFrame], *landed: DataFrame) -> None:
    """Publish marts without checking them, and log that."""
    started = datetime.now(timezone.utc)
    replaced = publish(warehouse, stored)
    log_publications(gold, started, replaced, *landed, names=tuple(stored))


def log_publications(gold: TableStore, started: datetime, replaced: dict[str, datetime],
                     *landed: DataFrame, names: tuple[str, ...] = marts.MART_NAMES) -> None:
    """Append one row per mart to ``mart_publications``: when its served copy was replaced (NULL if
    it was not) and the landing runs that its content came from."""
    first = time.time_ns() // 1000
    rows = [(first + i, name, started, replaced.get(name)) for i, name in enumerate(names)]
    runs = landed[0].select("batch_stamp")
    for records in landed[1:]:
        runs = runs.unionByName(records.select("batch_stamp"))
    attempts = gold.spark.createDataFrame(
        rows, "publication_id long, table_name string, started_at timestamp, replaced_at timestamp")
    stamps = runs.agg(F.sort_array(F.collect_set("batch_stamp")).alias("batch_stamps"))
    (attempts.crossJoin(F.broadcast(stamps)).coalesce(1)
     .write.mode("append").parquet(gold.path("mart_publications")))


def check_and_publish(gold: TableStore, staged: dict[str, DataFrame], stored: dict[str, DataFrame],
                      warehouse, *landed: DataFrame) -> RefreshResult:
    """Run the nineteen checks, store their report, and publish only when all of them pass.

    The report is stored next to the marts whatever the outcome; callers that must stop a
    failed run call ``quality.enforce`` on it.
    """
    started = datetime.now(timezone.utc)
    report = gold.replace(REPORT_TABLE, full_report(gold.spark, staged, stored,
                                                    stored["gold_market_overview"]))
    published = quality.gate_passed(report) and warehouse is not None
    replaced = publish(warehouse, stored) if published else {}
    if warehouse is not None:
        log_publications(gold, started, replaced, *landed)
    return RefreshResult(report=report, marts=stored, published=published)


def refresh_marts(spark: SparkSession, listing_records: DataFrame, observation_records: DataFrame,
                  gold: TableStore, warehouse=None, inputs: str | None = None) -> RefreshResult:
    """Rebuild and store the marts, run the checks, publish only when all of them pass."""
    staged, stored = rebuild_marts(gold, stage_listings(listing_records),
                                   stage_indicators(observation_records), inputs)
    return check_and_publish(gold, staged, stored, warehouse, listing_records, observation_records)


def served_row_counts(warehouse, names) -> DataFrame:
    """Row count of each served table, read back from the warehouse."""
    parts = [warehouse.read(n).agg(F.count(F.lit(1)).alias("rows"))
             .select(F.lit(n).alias("table_name"), "rows") for n in names]
    return quality.union_all(parts)
