"""Reference SQL (DuckDB dialect) for the dashboard cards, over the marts' reference SQL."""

from homeledger.operators import marts_sql as m


def _over(mart_sql: str, select: str, order: str = "", limit: str = "") -> str:
    return f"SELECT {select} FROM ({mart_sql}) AS mart {order} {limit}"


CARD_SQL = {
    "card_total_listings": _over(m.GOLD_MARKET_OVERVIEW_SQL, "total_listings"),
    "card_avg_price": _over(m.GOLD_MARKET_OVERVIEW_SQL, "national_avg_price"),
    "card_median_price": _over(m.GOLD_MARKET_OVERVIEW_SQL, "national_median_price"),
    "card_mortgage_rate": _over(m.GOLD_MARKET_OVERVIEW_SQL, "current_mortgage_rate"),
    "card_price_index": _over(m.GOLD_MARKET_OVERVIEW_SQL, "current_case_shiller_index"),
    "card_price_per_sqft": _over(m.GOLD_MARKET_OVERVIEW_SQL, "national_avg_price_per_sqft"),
    "card_payment_by_state": _over(m.GOLD_AFFORDABILITY_SQL,
                                   "state, est_monthly_payment, affordability_tier",
                                   "ORDER BY est_monthly_payment ASC NULLS LAST, state"),
    "card_tier_distribution": _over(m.GOLD_AFFORDABILITY_SQL,
                                    "affordability_tier, CAST(COUNT(*) AS BIGINT) AS count",
                                    "GROUP BY affordability_tier ORDER BY affordability_tier"),
    "card_price_by_state": _over(m.GOLD_PRICE_STATS_SQL, "state, avg_price",
                                 "ORDER BY avg_price DESC NULLS FIRST, state"),
    "card_sqft_price_by_state": _over(m.GOLD_PRICE_STATS_SQL, "state, avg_price_per_sqft",
                                      "ORDER BY avg_price_per_sqft DESC NULLS FIRST, state"),
    "card_listings_by_state": _over(m.GOLD_PRICE_STATS_SQL, "state, total_listings",
                                    "ORDER BY total_listings DESC NULLS FIRST, state"),
    "card_price_range_by_state": _over(m.GOLD_PRICE_STATS_SQL, "state, min_price, max_price",
                                       "ORDER BY max_price DESC NULLS FIRST, state"),
    "card_price_by_segment": _over(m.GOLD_PROPERTY_SEGMENTS_SQL, "bedroom_segment, avg_price",
                                   "ORDER BY segment_sort_order"),
    "card_listings_by_segment": _over(m.GOLD_PROPERTY_SEGMENTS_SQL,
                                      "bedroom_segment, total_listings",
                                      "ORDER BY segment_sort_order"),
    "card_sqft_by_segment": _over(m.GOLD_PROPERTY_SEGMENTS_SQL, "bedroom_segment, avg_sqft",
                                  "ORDER BY segment_sort_order"),
    "card_top_cities_by_price": _over(
        m.GOLD_CITY_STATS_SQL,
        "city, state, avg_price, median_price, avg_price_per_sqft, total_listings",
        "ORDER BY avg_price DESC NULLS FIRST, state, city", "LIMIT 20"),
    "card_top_cities_by_listings": _over(
        m.GOLD_CITY_STATS_SQL,
        "city, state, total_listings, avg_price, median_price, avg_bedrooms, avg_sqft",
        "ORDER BY total_listings DESC, state, city", "LIMIT 20"),
}
