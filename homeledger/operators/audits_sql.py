"""Reference SQL (DuckDB dialect) for the topic and bronze audits."""

from homeledger.operators.staging_sql import STG_INDICATORS_CTE, parsed

LATEST_COMMITS_CTE = """
latest_commits AS (
    SELECT consumer_group, topic_partition, committed_offset FROM (
        SELECT *, ROW_NUMBER() OVER (PARTITION BY consumer_group, topic_partition
                                     ORDER BY committed_at DESC, committed_offset DESC) AS rn
        FROM offset_commits) WHERE rn = 1
)"""

CONSUMER_LAG_SQL = f"""WITH {LATEST_COMMITS_CTE},
ends AS (SELECT topic_partition, MAX(message_offset) + 1 AS end_offset
         FROM topic_messages GROUP BY topic_partition),
groups AS (SELECT DISTINCT consumer_group FROM offset_commits)
SELECT g.consumer_group, e.topic_partition, CAST(e.end_offset AS BIGINT) AS end_offset,
       CAST(c.committed_offset AS BIGINT) AS committed_offset,
       CAST(e.end_offset - COALESCE(c.committed_offset, 0) AS BIGINT) AS lag
FROM groups g CROSS JOIN ends e
LEFT JOIN latest_commits c ON c.consumer_group = g.consumer_group
                          AND c.topic_partition = e.topic_partition"""

LATE_MESSAGES_SQL = """
SELECT topic_partition, message_offset, CAST(published_at AS TIMESTAMP) AS published_at,
       (epoch_us(prev) - epoch_us(published_at)) / 1e6 AS lateness_seconds
FROM (SELECT *, MAX(published_at) OVER (PARTITION BY topic_partition ORDER BY message_offset
                ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS prev
      FROM topic_messages WHERE published_at IS NOT NULL)
WHERE published_at < prev"""

REPEATED_MESSAGES_SQL = """
SELECT topic_partition, message_offset, first_offset
FROM (SELECT *, MIN(message_offset) OVER (PARTITION BY topic_partition, message_value) AS first_offset
      FROM topic_messages WHERE message_value IS NOT NULL)
WHERE message_offset > first_offset"""

_FIELDS = ("brokered_by, status, price, bed, bath, acre_lot, street, city, state, zip_code, "
           "house_size, prev_sold_date")

REPEATED_LISTING_ROWS_SQL = f"""
SELECT {_FIELDS}, CAST(COUNT(*) AS BIGINT) AS copies,
       CAST(COUNT(DISTINCT batch_stamp) AS BIGINT) AS runs
FROM listing_records GROUP BY ALL HAVING COUNT(*) > 1"""

OBSERVATION_REVISIONS_SQL = f"""WITH {STG_INDICATORS_CTE}
SELECT series_id, observation_date,
       CAST(COUNT(DISTINCT indicator_value) AS BIGINT) AS distinct_values,
       MIN(indicator_value) AS min_value, MAX(indicator_value) AS max_value,
       CAST(COUNT(*) AS BIGINT) AS landings
FROM stg_economic_indicators
WHERE series_id IS NOT NULL AND observation_date IS NOT NULL AND indicator_value IS NOT NULL
  AND NOT isnan(indicator_value)
GROUP BY series_id, observation_date HAVING COUNT(DISTINCT indicator_value) >= 2"""

RUN_COUNTS_SQL = """
WITH l AS (SELECT batch_stamp, COUNT(*) AS n FROM listing_records GROUP BY 1),
     o AS (SELECT batch_stamp, COUNT(*) AS n FROM observation_records GROUP BY 1)
SELECT COALESCE(l.batch_stamp, o.batch_stamp) AS batch_stamp,
       CAST(COALESCE(l.n, 0) AS BIGINT) AS listing_rows,
       CAST(COALESCE(o.n, 0) AS BIGINT) AS observation_rows
FROM l FULL OUTER JOIN o ON l.batch_stamp = o.batch_stamp"""


def _failure_row(field: str) -> str:
    staged = parsed(field)
    if field == "bed":
        staged = (f"CASE WHEN round_even({staged}, 0) BETWEEN -2147483648 AND 2147483647 "
                  f"THEN round_even({staged}, 0) END")
    return (f"SELECT '{field}' AS column_name, CAST(COUNT(*) FILTER (WHERE {field} IS NULL) AS BIGINT) "
            f"AS raw_nulls, CAST(COUNT(*) FILTER (WHERE {field} IS NOT NULL AND ({staged}) IS NULL) "
            f"AS BIGINT) AS unparseable FROM listing_records")


CAST_FAILURE_COUNTS_SQL = "\nUNION ALL\n".join(
    _failure_row(f) for f in ("price", "bed", "bath", "house_size", "acre_lot"))

_TOKENS = ("'', '#N/A', '#N/A N/A', '#NA', '-1.#IND', '-1.#QNAN', '-NaN', '-nan', '1.#IND', "
           "'1.#QNAN', '<NA>', 'N/A', 'NA', 'NULL', 'NaN', 'None', 'n/a', 'nan', 'null'")


def _token_null(c: str) -> str:
    return f"CASE WHEN {c} IN ({_TOKENS}) THEN NULL ELSE {c} END AS {c}"


SCAN_LISTINGS_CSV_SQL = "SELECT " + ", ".join(
    _token_null(c) for c in ("city", "state", "zip_code", "price", "bed", "bath", "house_size",
                             "acre_lot")) + " FROM listing_csv"

SERVED_FRESHNESS_SQL = """
WITH runs AS (
    SELECT batch_stamp FROM listing_records UNION SELECT batch_stamp FROM observation_records
),
served AS (
    SELECT table_name, last.replaced_at AS replaced_at,
           COALESCE(list_sort(list_distinct(last.batch_stamps)), []) AS batch_stamps
    FROM unnest(['gold_price_stats', 'gold_city_stats', 'gold_property_segments',
                 'gold_affordability', 'gold_market_overview']) AS m(table_name)
    LEFT JOIN (SELECT table_name,
                      arg_max({'replaced_at': replaced_at, 'batch_stamps': batch_stamps},
                              (replaced_at, publication_id)) AS last
               FROM mart_publications WHERE replaced_at IS NOT NULL GROUP BY table_name)
        USING (table_name)
)
SELECT *, (SELECT COUNT(*) FROM runs WHERE NOT list_contains(served.batch_stamps, batch_stamp))
          AS pending_runs
FROM served"""
