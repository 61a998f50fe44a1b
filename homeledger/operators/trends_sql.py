"""Reference SQL (DuckDB dialect) for the trend views."""

from homeledger.operators.staging_sql import NUMBER_RE, PPSF, STG_LISTINGS_CTE, parsed, r

STATE_PRICE_TREND_SQL = f"""
WITH s AS (
    SELECT state, batch_stamp, {parsed('price')} AS price, {parsed('house_size')} AS sqft
    FROM listing_records WHERE price IS NOT NULL AND state IS NOT NULL
)
SELECT state, batch_stamp, CAST(COUNT(*) AS BIGINT) AS total_listings,
       {r('AVG(price)', 2)} AS avg_price, {PPSF} AS avg_price_per_sqft
FROM s GROUP BY state, batch_stamp"""

INDICATOR_HISTORY_SQL = f"""
WITH typed AS (
    SELECT series_id, batch_stamp,
           CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(date AS DATE) END AS observation_date,
           CASE WHEN regexp_full_match(value, {NUMBER_RE}) THEN TRY_CAST(trim(value) AS DOUBLE)
                WHEN trim(value) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS indicator_value
    FROM observation_records
),
clean AS (
    SELECT * FROM typed WHERE series_id IS NOT NULL AND observation_date IS NOT NULL
      AND indicator_value IS NOT NULL AND NOT isnan(indicator_value)
),
newest AS (
    SELECT series_id, observation_date,
           arg_max(indicator_value, (batch_stamp, indicator_value)) AS indicator_value,
           COUNT(*) AS landings
    FROM clean GROUP BY series_id, observation_date
),
ranked AS (
    SELECT *, date_trunc('month', observation_date) AS month,
           ROW_NUMBER() OVER (PARTITION BY series_id, date_trunc('month', observation_date)
                              ORDER BY observation_date DESC) AS rn
    FROM newest
)
SELECT series_id, CAST(month AS DATE) AS month, observation_date, indicator_value,
       CAST(landings AS BIGINT) AS landings
FROM ranked WHERE rn = 1"""

LISTING_FIELD_COMPLETENESS_SQL = "WITH " + STG_LISTINGS_CTE + """
SELECT state, CAST(COUNT(*) AS BIGINT) AS total_listings,
       COUNT(price) / COUNT(*) AS price_share, COUNT(bedrooms) / COUNT(*) AS bedrooms_share,
       COUNT(bathrooms) / COUNT(*) AS bathrooms_share, COUNT(sqft) / COUNT(*) AS sqft_share,
       COUNT(acre_lot) / COUNT(*) AS acre_lot_share
FROM stg_listings GROUP BY state"""


# Every run is computed on its own from all rows landed by then.
AFFORDABILITY_HISTORY_SQL = f"""
WITH runs AS (
    SELECT batch_stamp FROM listing_records UNION SELECT batch_stamp FROM observation_records
),
listed AS MATERIALIZED (
    SELECT batch_stamp, state, {parsed('price')} AS price
    FROM listing_records WHERE price IS NOT NULL AND state IS NOT NULL
),
observed AS MATERIALIZED (
    SELECT DISTINCT batch_stamp,
           COALESCE(CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                         THEN TRY_CAST(date AS DATE) END, DATE '0001-01-01') AS day,
           {parsed('value')} AS rate
    FROM observation_records
    WHERE series_id = 'MORTGAGE30US' AND date IS NOT NULL AND value IS NOT NULL AND value <> '.'
),
newest AS (
    SELECT batch_stamp, MAX({{'day': day, 'rate': COALESCE(rate, -1e300)}}) AS point
    FROM observed GROUP BY batch_stamp
),
rates AS (
    SELECT runs.batch_stamp, NULLIF(MAX(point).rate, -1e300) AS rate
    FROM runs JOIN newest o ON o.batch_stamp <= runs.batch_stamp GROUP BY runs.batch_stamp
),
prices AS (
    SELECT runs.batch_stamp, state, {r("AVG(price)", 2)} AS avg_price
    FROM runs JOIN listed l ON l.batch_stamp <= runs.batch_stamp GROUP BY runs.batch_stamp, state
)
SELECT batch_stamp, state, avg_price, rate AS current_mortgage_rate
FROM prices JOIN rates USING (batch_stamp)"""

PROPERTY_PRICE_HISTORY_SQL = f"""
WITH per_run AS (
    SELECT street, city, state,
           CASE WHEN round_even({parsed('bed')}, 0) BETWEEN -2147483648 AND 2147483647
                THEN CAST(round_even({parsed('bed')}, 0) AS INTEGER) END AS bedrooms,
           {parsed('bath')} AS bathrooms, {parsed('house_size')} AS sqft,
           {parsed('acre_lot')} AS acre_lot, batch_stamp, MIN({parsed('price')}) AS price
    FROM listing_records WHERE street IS NOT NULL GROUP BY ALL
),
numbered AS (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY street, city, state, bedrooms, bathrooms, sqft, acre_lot
                                 ORDER BY batch_stamp)
            - ROW_NUMBER() OVER (PARTITION BY street, city, state, bedrooms, bathrooms, sqft, acre_lot,
                                 price ORDER BY batch_stamp) AS island
    FROM per_run
),
spells AS (
    SELECT street, city, state, bedrooms, bathrooms, sqft, acre_lot, MIN(batch_stamp) AS first_run,
           MAX(batch_stamp) AS last_run, COUNT(*) AS runs, price
    FROM numbered GROUP BY street, city, state, bedrooms, bathrooms, sqft, acre_lot, price, island
)
SELECT *, LAG(price) OVER (PARTITION BY street, city, state, bedrooms, bathrooms, sqft, acre_lot
                           ORDER BY first_run) AS previous_price
FROM spells"""
