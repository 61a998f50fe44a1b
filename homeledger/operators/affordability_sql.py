"""Reference SQL (DuckDB dialect) for the affordability and breakdown views."""

from homeledger.operators.marts_sql import (SEGMENT_CASE, SEGMENT_ORDER_CASE, payment_sql,
                                            tier_sql)
from homeledger.operators.staging_sql import (LATEST_INDICATORS_CTE, PPSF, STG_INDICATORS_CTE,
                                              STG_LISTINGS_CTE, r)

_BOTH = f"WITH {STG_LISTINGS_CTE}, {STG_INDICATORS_CTE}, {LATEST_INDICATORS_CTE}"

CITY_AFFORDABILITY_SQL = f"""{_BOTH},
c AS (SELECT state, city, COUNT(*) AS total_listings, {r('AVG(price)', 2)} AS avg_price
      FROM stg_listings WHERE state IS NOT NULL AND city IS NOT NULL GROUP BY state, city),
p AS (SELECT c.*, {payment_sql('c.avg_price', 'm.mortgage_rate')} AS est_monthly_payment
      FROM c CROSS JOIN latest_mortgage m)
SELECT state, city, CAST(total_listings AS BIGINT) AS total_listings, avg_price,
       est_monthly_payment, {tier_sql('est_monthly_payment')} AS affordability_tier FROM p"""

SEGMENT_AFFORDABILITY_SQL = f"""{_BOTH},
s AS (SELECT {SEGMENT_CASE} AS bedroom_segment, {SEGMENT_ORDER_CASE} AS segment_sort_order,
             {r('AVG(price)', 2)} AS avg_price FROM stg_listings GROUP BY 1, 2),
p AS (SELECT s.*, {payment_sql('s.avg_price', 'm.mortgage_rate')} AS est_monthly_payment
      FROM s CROSS JOIN latest_mortgage m)
SELECT bedroom_segment, segment_sort_order, avg_price, est_monthly_payment,
       {tier_sql('est_monthly_payment')} AS affordability_tier FROM p ORDER BY segment_sort_order"""

STATE_SEGMENT_MATRIX_SQL = f"""WITH {STG_LISTINGS_CTE}
SELECT state, {SEGMENT_CASE} AS bedroom_segment, {SEGMENT_ORDER_CASE} AS segment_sort_order,
       CAST(COUNT(*) AS BIGINT) AS total_listings, {r('AVG(price)', 2)} AS avg_price,
       {PPSF} AS avg_price_per_sqft
FROM stg_listings WHERE state IS NOT NULL GROUP BY 1, 2, 3"""
