"""The five marts: state, city, bedroom-segment, affordability and national summaries.

Marts take staged listings, or partials of them (see ``partials``), and give the same rows for both.
Every mart aggregates first and attaches the one-row indicator table afterwards.  That table
comes from a global aggregate, so it has exactly one row (at most one for the mortgage rate)
and broadcasting it is always safe.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from homeledger.functions.numbers import (affordability_tier, bedroom_segment, monthly_payment,
                                          price_per_sqft, round_half_away, segment_sort_order)
from homeledger.operators.indicators import latest_indicators, latest_mortgage_rate
from homeledger.operators.median import exact_median
from homeledger.operators.partials import as_partials

MART_NAMES = ("gold_price_stats", "gold_city_stats", "gold_property_segments",
              "gold_affordability", "gold_market_overview")

MART_DESCRIPTIONS = {
    "gold_price_stats": "Listing price summary per state with the current mortgage rate and "
                        "home price index.",
    "gold_city_stats": "Listing summary per state and city with mean and median price.",
    "gold_property_segments": "Listing summary per bedroom segment over all listings.",
    "gold_affordability": "Estimated monthly payment on the average home per state, in tiers.",
    "gold_market_overview": "One national row of listing counts, prices and indicators.",
}


_COMMON_COLUMNS = {
    "state": "State text as landed (case and blanks kept).",
    "city": "City text as landed.",
    "total_listings": "Landed listing records with price text, repeats and all runs included.",
    "avg_price": "Mean parsed price, rounded to cents.",
    "avg_price_per_sqft": "Mean of price / square feet over rows with both (non-zero size); 0 if none.",
    "current_mortgage_rate": "Newest 30-year mortgage rate, percent.",
    "current_case_shiller_index": "Newest home price index value.",
}

MART_COLUMN_DESCRIPTIONS = {
    "gold_price_stats": {**_COMMON_COLUMNS,
                         "max_price": "Highest parsed price.", "min_price": "Lowest parsed price."},
    "gold_city_stats": {**_COMMON_COLUMNS,
                        "median_price": "Interpolated median parsed price, rounded to cents.",
                        "avg_bedrooms": "Mean bedrooms, one decimal.",
                        "avg_sqft": "Mean square feet (zeros included), whole number."},
    "gold_property_segments": {**_COMMON_COLUMNS,
                               "bedroom_segment": "Studio, 1-Bed to 4-Bed, 5+ Bed or Unknown.",
                               "segment_sort_order": "Display order of the segment, 0 to 6.",
                               "avg_sqft": "Mean square feet, whole number.",
                               "avg_acre_lot": "Mean lot size in acres, three decimals."},
    "gold_affordability": {**_COMMON_COLUMNS,
                           "est_monthly_payment": "Payment on 80% of the rounded mean price over "
                                                  "30 years at the current rate, in cents.",
                           "affordability_tier": "$ below 1000, $$ below 2000, $$$ below 3500, "
                                                 "else $$$$."},
    "gold_market_overview": {**_COMMON_COLUMNS,
                             "total_states": "Distinct state texts.",
                             "total_cities": "Distinct city texts (a name in two states once).",
                             "national_avg_price": "Mean parsed price, rounded to cents.",
                             "national_median_price": "Interpolated median price, in cents.",
                             "national_avg_price_per_sqft": "Mean price per square foot; 0 if none."},
}


def column_descriptions(name: str, columns) -> dict[str, str]:
    described = MART_COLUMN_DESCRIPTIONS.get(name, {})
    return {c: described[c] for c in columns if c in described}


def avg_price() -> F.Column:
    return round_half_away(F.avg("price"), 2)


def avg_price_per_sqft() -> F.Column:
    """Mean of per-row price/sqft over rows with both values and non-zero sqft, R_2; 0 if none."""
    return F.coalesce(round_half_away(F.avg(price_per_sqft("price", "sqft")), 2), F.lit(0.0))


def with_segments(listings: DataFrame) -> DataFrame:
    return listings.withColumns({
        "bedroom_segment": bedroom_segment("bedrooms"),
        "segment_sort_order": segment_sort_order("bedrooms"),
    })


def _mean_of(value: str) -> F.Column:
    """Mean of a key column over listings, NULLs left out."""
    n = F.when(F.col(value).isNotNull(), F.col("n"))
    return F.try_divide(F.sum(F.col(value) * n), F.sum(n).cast("double"))


def _mean(measure: str) -> F.Column:
    return F.try_divide(F.sum(f"{measure}_sum"), F.sum(f"{measure}_n").cast("double"))


def _price_stats() -> list[F.Column]:
    return [F.sum("n").alias("total_listings"),
            round_half_away(_mean_of("price"), 2).alias("avg_price"),
            F.coalesce(round_half_away(_mean("ppsf"), 2), F.lit(0.0)).alias("avg_price_per_sqft")]


def gold_price_stats(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    per_state = (as_partials(listings).where(F.col("state").isNotNull()).groupBy("state")
                 .agg(*_price_stats(), F.max("price").alias("max_price"),
                      F.min("price").alias("min_price")))
    return per_state.crossJoin(F.broadcast(latest_indicators(indicators))).select(
        "state", "total_listings", "avg_price", "avg_price_per_sqft", "max_price", "min_price",
        "current_mortgage_rate", "current_case_shiller_index")


def gold_city_stats(listings: DataFrame) -> DataFrame:
    keys = ["state", "city"]
    placed = as_partials(listings).where(F.col("state").isNotNull() & F.col("city").isNotNull())
    per_city = placed.groupBy(*keys).agg(
        *_price_stats(),
        round_half_away(_mean_of("bedrooms"), 1).alias("avg_bedrooms"),
        round_half_away(_mean("sqft"), 0).alias("avg_sqft"))
    medians = exact_median(placed, keys, "price", weight="n", alias="_median")
    return (per_city.join(medians, keys, "left")
            .select("state", "city", "total_listings", "avg_price",
                    round_half_away(F.col("_median"), 2).alias("median_price"),
                    "avg_price_per_sqft", "avg_bedrooms", "avg_sqft"))


def gold_property_segments(listings: DataFrame) -> DataFrame:
    return (with_segments(as_partials(listings))
            .groupBy("bedroom_segment", "segment_sort_order")
            .agg(*_price_stats(),
                 round_half_away(_mean("sqft"), 0).alias("avg_sqft"),
                 round_half_away(_mean("lot"), 3).alias("avg_acre_lot"))
            .orderBy("segment_sort_order"))


def add_payment(averages: DataFrame) -> DataFrame:
    """The payment on the rounded average price at ``current_mortgage_rate``, and its tier."""
    payment = monthly_payment(F.col("avg_price"), F.col("current_mortgage_rate"))
    return (averages.withColumn("est_monthly_payment", round_half_away(payment, 2))
            .withColumn("affordability_tier", affordability_tier("est_monthly_payment")))


def with_payment(averages: DataFrame, indicators: DataFrame) -> DataFrame:
    """Attach the latest mortgage rate, the payment on the rounded average price and its tier.

    The rate table has no row when the mortgage series is absent, so the result is empty then.
    """
    rate = latest_mortgage_rate(indicators).withColumnRenamed("mortgage_rate",
                                                              "current_mortgage_rate")
    return add_payment(averages.crossJoin(F.broadcast(rate)))


def gold_affordability(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    per_state = (as_partials(listings).where(F.col("state").isNotNull()).groupBy("state")
                 .agg(round_half_away(_mean_of("price"), 2).alias("avg_price")))
    return (with_payment(per_state, indicators)
            .select("state", "avg_price", "current_mortgage_rate", "est_monthly_payment",
                    "affordability_tier")
            .orderBy(F.asc_nulls_last("est_monthly_payment"), F.asc("state")))


def gold_market_overview(listings: DataFrame, indicators: DataFrame) -> DataFrame:
    partials = as_partials(listings)
    total, mean, per_sqft = _price_stats()
    stats = partials.agg(total, mean, per_sqft, F.count_distinct("state").alias("total_states"),
                         F.count_distinct("city").alias("total_cities"))
    median = exact_median(partials, [], "price", weight="n", alias="_median")
    return (stats.crossJoin(F.broadcast(median))
            .crossJoin(F.broadcast(latest_indicators(indicators)))
            .select(F.coalesce("total_listings", F.lit(0)).cast("long").alias("total_listings"),
                    "total_states", "total_cities", F.col("avg_price").alias("national_avg_price"),
                    round_half_away(F.col("_median"), 2).alias("national_median_price"),
                    F.col("avg_price_per_sqft").alias("national_avg_price_per_sqft"),
                    "current_mortgage_rate", "current_case_shiller_index"))


def build_mart(name: str, listings: DataFrame, indicators: DataFrame) -> DataFrame:
    if name == "gold_city_stats":
        return gold_city_stats(listings)
    if name == "gold_property_segments":
        return gold_property_segments(listings)
    both = {"gold_price_stats": gold_price_stats, "gold_affordability": gold_affordability,
            "gold_market_overview": gold_market_overview}
    return both[name](listings, indicators)


def build_marts(listings: DataFrame, indicators: DataFrame) -> dict[str, DataFrame]:
    return {name: build_mart(name, listings, indicators) for name in MART_NAMES}
