"""Landing runs corrected by a new file, without reading the other runs again."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators.marts import gold_price_stats
from homeledger.operators.partials import listing_partials, replace_partials
from homeledger.operators.staging import stage_indicators, stage_listings
from homeledger.plans import jobs
from homeledger.plans.backfill import load_listings_file
from homeledger.plans.incremental import PartialState, fold_landed_files
from homeledger.plans.refresh import check_and_publish, store_marts
from homeledger.session import checkpoint_root, input_tag
from homeledger.sources import tables
from homeledger.sources.landed_files import landed_files


def compared_states(before: DataFrame, after: DataFrame) -> DataFrame:
    """Listings and mean price of every state in two versions of the state mart."""
    def figures(mart: DataFrame, version: str) -> DataFrame:
        return mart.select("state", F.col("total_listings").alias(f"listings_{version}"),
                           F.col("avg_price").alias(f"avg_price_{version}"))

    listings = [F.coalesce(f"listings_{v}", F.lit(0)).cast("long").alias(f"listings_{v}")
                for v in ("before", "after")]
    return figures(before, "before").join(figures(after, "after"), "state", "full").select(
        "state", *listings, "avg_price_before", "avg_price_after")


def correct_landing_run(spark: SparkSession, data_dir: str, file: str, bronze: str,
                        batch_stamp: str | None = None) -> DataFrame:
    """Let the listings of a file take the place of one landing run's, and refresh the marts.

    The run is by default the newest.  The file's rows are landed below ``bronze`` under the run's
    stamp; the landed table itself stays as it is.  The partials of all listings lose those of the
    run and gain those of the file, so besides these two nothing is read again.  The marts are stored,
    checked and, if every check passes, published.  Returns each state's figures before and after.
    """
    records = tables.listing_records(spark, data_dir)
    stamp = batch_stamp or records.agg(F.max("batch_stamp")).first()[0]
    path = tables.table_path(data_dir, tables.LISTING_RECORDS)
    state = PartialState(spark, f"{checkpoint_root(spark)}/incremental/{input_tag(path)}")
    landed = fold_landed_files(state, landed_files(spark, path))
    observations = tables.observation_records(spark, data_dir)
    indicators = stage_indicators(observations)

    replaced = records.where(F.col("batch_stamp") == stamp)
    corrected = load_listings_file(spark, file, bronze, stamp)
    gold = jobs.gold_store(spark)
    partials = gold.replace("listing_partials", replace_partials(
        landed, [listing_partials(stage_listings(replaced))], [listing_partials(stage_listings(corrected))]),
        "Staged listings summed by state, city, price and bedrooms.")
    marts = store_marts(gold, partials, indicators)
    check_and_publish(gold, {"stg_listings": partials, "stg_economic_indicators": indicators}, marts,
                      jobs.serving_warehouse(spark), state.runs(), observations)
    return compared_states(gold_price_stats(landed, indicators), marts["gold_price_stats"])
