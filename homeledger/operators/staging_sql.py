"""Reference SQL (DuckDB dialect) for the staging rules, used to check the Spark staging plans.

The fragments are common table expressions over views named like the bronze tables.
"""

NUMBER_RE = r"'\s*[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\s*'"


def parsed(col: str) -> str:
    return f"CASE WHEN regexp_full_match({col}, {NUMBER_RE}) THEN TRY_CAST(trim({col}) AS DOUBLE) END"


STG_LISTINGS_CTE = f"""
stg_listings AS (
    SELECT city, state, zip_code,
           {parsed('price')} AS price,
           CASE WHEN round_even({parsed('bed')}, 0) BETWEEN -2147483648 AND 2147483647
                THEN CAST(round_even({parsed('bed')}, 0) AS INTEGER) END AS bedrooms,
           {parsed('bath')} AS bathrooms,
           {parsed('house_size')} AS sqft,
           {parsed('acre_lot')} AS acre_lot
    FROM listing_records
    WHERE price IS NOT NULL
)"""

STG_INDICATORS_CTE = f"""
stg_economic_indicators AS (
    SELECT CASE WHEN regexp_full_match(date, '[0-9]{{4}}-[0-9]{{2}}-[0-9]{{2}}')
                THEN TRY_CAST(date AS DATE) END AS observation_date,
           CASE WHEN regexp_full_match(value, {NUMBER_RE}) THEN TRY_CAST(trim(value) AS DOUBLE)
                WHEN trim(value) = 'NaN' THEN CAST('NaN' AS DOUBLE) END AS indicator_value,
           series_id
    FROM observation_records
    WHERE date IS NOT NULL AND value IS NOT NULL AND value <> '.'
)"""

def _newest(series: str) -> str:
    return f"""(SELECT indicator_value FROM stg_economic_indicators WHERE series_id = '{series}'
     ORDER BY observation_date DESC NULLS LAST, indicator_value DESC NULLS LAST LIMIT 1)"""


LATEST_INDICATORS_CTE = f"""
latest_indicators AS (
    SELECT {_newest('MORTGAGE30US')} AS current_mortgage_rate,
           {_newest('CSUSHPINSA')} AS current_case_shiller_index
),
latest_mortgage AS (
    SELECT current_mortgage_rate AS mortgage_rate FROM latest_indicators
    WHERE 'MORTGAGE30US' IN (SELECT series_id FROM stg_economic_indicators
                             WHERE series_id IS NOT NULL)
)"""


def r(expr: str, places: int) -> str:
    """R_d in SQL: scale, round half away from zero, scale back."""
    scale = f"{10 ** places}.0"
    return f"(ROUND(({expr}) * {scale}) / {scale})"


PPSF = f"COALESCE({r('AVG(price / NULLIF(sqft, 0))', 2)}, 0.0)"

STAGE_LISTINGS_SQL = f"WITH {STG_LISTINGS_CTE} SELECT * FROM stg_listings"

STAGE_INDICATORS_SQL = f"WITH {STG_INDICATORS_CTE} SELECT * FROM stg_economic_indicators"

LATEST_INDICATORS_SQL = (f"WITH {STG_INDICATORS_CTE}, {LATEST_INDICATORS_CTE} "
                         "SELECT * FROM latest_indicators")

LATEST_MORTGAGE_RATE_SQL = (f"WITH {STG_INDICATORS_CTE}, {LATEST_INDICATORS_CTE} "
                            "SELECT mortgage_rate FROM latest_mortgage")

LATEST_PER_SERIES_SQL = f"""WITH {STG_INDICATORS_CTE}
SELECT series_id, observation_date, indicator_value FROM (
    SELECT *, ROW_NUMBER() OVER (PARTITION BY series_id ORDER BY observation_date DESC NULLS LAST,
                                 indicator_value DESC NULLS LAST) AS rn
    FROM stg_economic_indicators WHERE series_id IS NOT NULL)
WHERE rn = 1"""
