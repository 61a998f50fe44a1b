"""Dashboard result sets over the marts.

Cards copy mart columns and sort them the way the dashboard shows them.  Descending sorts put
NULL first and ascending sorts put it last, the convention of the serving database, and ties
break on state (then city) so the order is fully determined.
"""

from __future__ import annotations

import functools

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

TOP_K = 20


def _single(overview: DataFrame, column: str) -> DataFrame:
    return overview.select(column)


def card_total_listings(overview: DataFrame) -> DataFrame:
    return _single(overview, "total_listings")


def card_avg_price(overview: DataFrame) -> DataFrame:
    return _single(overview, "national_avg_price")


def card_median_price(overview: DataFrame) -> DataFrame:
    return _single(overview, "national_median_price")


def card_mortgage_rate(overview: DataFrame) -> DataFrame:
    return _single(overview, "current_mortgage_rate")


def card_price_index(overview: DataFrame) -> DataFrame:
    return _single(overview, "current_case_shiller_index")


def card_price_per_sqft(overview: DataFrame) -> DataFrame:
    return _single(overview, "national_avg_price_per_sqft")


def card_payment_by_state(affordability: DataFrame) -> DataFrame:
    return (affordability.orderBy(F.asc_nulls_last("est_monthly_payment"), F.asc("state"))
            .select("state", "est_monthly_payment", "affordability_tier"))


def card_tier_distribution(affordability: DataFrame) -> DataFrame:
    return (affordability.groupBy("affordability_tier").agg(F.count(F.lit(1)).alias("count"))
            .orderBy(F.asc_nulls_last("affordability_tier")))


def _by_state_desc(price_stats: DataFrame, key: str, *columns: str) -> DataFrame:
    return price_stats.orderBy(F.desc_nulls_first(key), F.asc("state")).select(*columns)


def card_price_by_state(price_stats: DataFrame) -> DataFrame:
    return _by_state_desc(price_stats, "avg_price", "state", "avg_price")


def card_sqft_price_by_state(price_stats: DataFrame) -> DataFrame:
    return _by_state_desc(price_stats, "avg_price_per_sqft", "state", "avg_price_per_sqft")


def card_listings_by_state(price_stats: DataFrame) -> DataFrame:
    return _by_state_desc(price_stats, "total_listings", "state", "total_listings")


def card_price_range_by_state(price_stats: DataFrame) -> DataFrame:
    return _by_state_desc(price_stats, "max_price", "state", "min_price", "max_price")


def _by_segment(segments: DataFrame, *columns: str) -> DataFrame:
    return segments.orderBy(F.asc("segment_sort_order")).select(*columns)


def card_price_by_segment(segments: DataFrame) -> DataFrame:
    return _by_segment(segments, "bedroom_segment", "avg_price")


def card_listings_by_segment(segments: DataFrame) -> DataFrame:
    return _by_segment(segments, "bedroom_segment", "total_listings")


def card_sqft_by_segment(segments: DataFrame) -> DataFrame:
    return _by_segment(segments, "bedroom_segment", "avg_sqft")


def card_top_cities_by_price(city_stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k cities with the highest average price (a top-k report: the limit is the feature)."""
    return (city_stats.orderBy(F.desc_nulls_first("avg_price"), F.asc("state"), F.asc("city"))
            .limit(k)
            .select("city", "state", "avg_price", "median_price", "avg_price_per_sqft",
                    "total_listings"))


def card_top_cities_by_listings(city_stats: DataFrame, k: int = TOP_K) -> DataFrame:
    """The k cities with the most listings (a top-k report: the limit is the feature)."""
    return (city_stats.orderBy(F.desc("total_listings"), F.asc("state"), F.asc("city"))
            .limit(k)
            .select("city", "state", "total_listings", "avg_price", "median_price",
                    "avg_bedrooms", "avg_sqft"))


# The dashboard: each card and the mart that it shows.
CARDS = {
    card_total_listings: "gold_market_overview",
    card_avg_price: "gold_market_overview",
    card_median_price: "gold_market_overview",
    card_mortgage_rate: "gold_market_overview",
    card_price_index: "gold_market_overview",
    card_price_per_sqft: "gold_market_overview",
    card_payment_by_state: "gold_affordability",
    card_tier_distribution: "gold_affordability",
    card_price_by_state: "gold_price_stats",
    card_sqft_price_by_state: "gold_price_stats",
    card_listings_by_state: "gold_price_stats",
    card_price_range_by_state: "gold_price_stats",
    card_price_by_segment: "gold_property_segments",
    card_listings_by_segment: "gold_property_segments",
    card_sqft_by_segment: "gold_property_segments",
    card_top_cities_by_price: "gold_city_stats",
    card_top_cities_by_listings: "gold_city_stats",
}
DASHBOARD = "card string, position long, column_name string, text_value string, number_value double"


def _cells(card: DataFrame, name: str) -> DataFrame:
    """A card's cells in rows, numbered in the card's own order.

    A card has at most a row per state, so one task can number them.
    """
    cells = []
    for field in card.schema:
        value, text = F.col(field.name), isinstance(field.dataType, T.StringType)
        cells.append(F.struct(
            F.lit(field.name).alias("column_name"),
            (value if text else F.lit(None).cast("string")).alias("text_value"),
            (F.lit(None) if text else value).cast("double").alias("number_value")))
    placed = card.withColumn("_at", F.monotonically_increasing_id()).select(
        F.row_number().over(Window.orderBy("_at")).cast("long").alias("position"),
        F.array(*cells).alias("cells"))
    return placed.select(F.lit(name).alias("card"), "position", F.explode("cells").alias("cell")).select(
        "card", "position", "cell.*")


def dashboard(spark: SparkSession, marts: dict[str, DataFrame]) -> DataFrame:
    """All cards in one table: a row per card, card row and column; none before all marts are served."""
    if not set(CARDS.values()) <= set(marts):
        return spark.createDataFrame([], DASHBOARD)
    cards = [_cells(card(marts[mart]), card.__name__) for card, mart in CARDS.items()]
    return functools.reduce(DataFrame.unionByName, cards)
