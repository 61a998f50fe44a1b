"""Reference SQL (DuckDB dialect) for the marts, used to check the Spark mart plans."""

from homeledger.operators.staging_sql import (LATEST_INDICATORS_CTE, PPSF, STG_INDICATORS_CTE,
                                              STG_LISTINGS_CTE, r)

_BOTH = f"WITH {STG_LISTINGS_CTE}, {STG_INDICATORS_CTE}, {LATEST_INDICATORS_CTE}"

GOLD_PRICE_STATS_SQL = f"""{_BOTH},
of_state AS (
    SELECT state, COUNT(*) AS total_listings, {r('AVG(price)', 2)} AS avg_price,
           {PPSF} AS avg_price_per_sqft, MAX(price) AS max_price, MIN(price) AS min_price
    FROM stg_listings WHERE state IS NOT NULL GROUP BY state
)
SELECT *, (SELECT current_mortgage_rate FROM latest_indicators) AS current_mortgage_rate,
       (SELECT current_case_shiller_index FROM latest_indicators) AS current_case_shiller_index
FROM of_state"""

GOLD_CITY_STATS_SQL = f"""WITH {STG_LISTINGS_CTE}
SELECT state, city, CAST(COUNT(*) AS BIGINT) AS total_listings, {r('AVG(price)', 2)} AS avg_price,
       {r('quantile_cont(price, 0.5)', 2)} AS median_price,
       {PPSF} AS avg_price_per_sqft,
       {r('AVG(bedrooms)', 1)} AS avg_bedrooms, {r('AVG(sqft)', 0)} AS avg_sqft
FROM stg_listings
WHERE state IS NOT NULL AND city IS NOT NULL
GROUP BY state, city"""

SEGMENT_CASE = """CASE WHEN bedrooms IS NULL THEN 'Unknown' WHEN bedrooms = 0 THEN 'Studio'
            WHEN bedrooms BETWEEN 1 AND 4 THEN CAST(bedrooms AS VARCHAR) || '-Bed'
            ELSE '5+ Bed' END"""
SEGMENT_ORDER_CASE = """CAST(CASE WHEN bedrooms IS NULL THEN 6 WHEN bedrooms BETWEEN 0 AND 4 THEN bedrooms
            ELSE 5 END AS INTEGER)"""

GOLD_PROPERTY_SEGMENTS_SQL = f"""WITH {STG_LISTINGS_CTE}
SELECT {SEGMENT_CASE} AS bedroom_segment, {SEGMENT_ORDER_CASE} AS segment_sort_order,
       CAST(COUNT(*) AS BIGINT) AS total_listings, {r('AVG(price)', 2)} AS avg_price,
       {PPSF} AS avg_price_per_sqft, {r('AVG(sqft)', 0)} AS avg_sqft,
       {r('AVG(acre_lot)', 3)} AS avg_acre_lot
FROM stg_listings
GROUP BY 1, 2
ORDER BY segment_sort_order"""


def payment_sql(price: str, rate: str) -> str:
    rr = f"({rate} / 100.0 / 12)"
    g = f"POWER(1 + {rr}, 360)"
    return r(f"({price} * 0.80) * ({rr} * {g}) / NULLIF({g} - 1, 0)", 2)


def tier_sql(payment: str) -> str:
    return (f"CASE WHEN {payment} < 1000 THEN '$' WHEN {payment} < 2000 THEN '$$' "
            f"WHEN {payment} < 3500 THEN '$$$' ELSE '$$$$' END")


GOLD_AFFORDABILITY_SQL = f"""{_BOTH},
paid AS (
    SELECT state, {r('AVG(price)', 2)} AS avg_price, ANY_VALUE(mortgage_rate) AS current_mortgage_rate,
           {payment_sql(r('AVG(price)', 2), 'ANY_VALUE(mortgage_rate)')} AS est_monthly_payment
    FROM stg_listings, latest_mortgage WHERE state IS NOT NULL GROUP BY state
)
SELECT *, {tier_sql('est_monthly_payment')} AS affordability_tier
FROM paid ORDER BY est_monthly_payment NULLS LAST, state"""

GOLD_MARKET_OVERVIEW_SQL = f"""{_BOTH},
stats AS (
    SELECT CAST(COUNT(*) AS BIGINT) AS total_listings,
           CAST(COUNT(DISTINCT state) AS BIGINT) AS total_states,
           CAST(COUNT(DISTINCT city) AS BIGINT) AS total_cities,
           {r('AVG(price)', 2)} AS national_avg_price,
           {r('quantile_cont(price, 0.5)', 2)} AS national_median_price,
           {PPSF} AS national_avg_price_per_sqft
    FROM stg_listings
)
SELECT s.*, i.current_mortgage_rate, i.current_case_shiller_index
FROM stats s CROSS JOIN latest_indicators i"""
