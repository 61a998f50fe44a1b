"""Jobs over a data folder: each takes a session and the folder that holds the landed tables.

These are the entry points a scheduler or a notebook calls.  Each builds its plan from the
operators, lets Catalyst optimise it, and returns the resulting DataFrame.  Marts are stored as
tables (replaced on every run) and returned as stored.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from homeledger.operators import affordability as _afford
from homeledger.operators import audits as _audits
from homeledger.operators import cards, marts
from homeledger.operators import messages as _messages
from homeledger.functions.numbers import parse_bedrooms, parse_decimal
from homeledger.operators import price_model as _price_model
from homeledger.operators import quality as _quality
from homeledger.operators import quarantine as _quarantine
from homeledger.operators import trends as _trends
from homeledger.operators.indicators import latest_indicators as _latest_indicators
from homeledger.operators.indicators import latest_mortgage_rate as _latest_mortgage_rate
from homeledger.operators.indicators import latest_per_series as _latest_per_series
from homeledger.operators.staging import stage_indicators as _stage_indicators
from homeledger.operators.staging import stage_listings as _stage_listings
from homeledger.plans import incremental as _incremental
from homeledger.plans import refresh as _refresh
from homeledger.plans.store import TableStore
from homeledger.session import (WAREHOUSE_JDBC_PASSWORD, WAREHOUSE_JDBC_SCHEMA,
                                WAREHOUSE_JDBC_URL, WAREHOUSE_JDBC_USER, checkpoint_root,
                                input_state, input_tag, setting, warehouse_root)
from homeledger.sources import responses as _responses
from homeledger.sources import tables
from homeledger.sources.landed_files import landed_files
from homeledger.sources.listings_csv import listing_text
from homeledger.sources.warehouse import CatalogWarehouse, JdbcWarehouse

GOLD_DATABASE = "gold"


def gold_store(spark: SparkSession) -> TableStore:
    return TableStore(spark, warehouse_root(spark), GOLD_DATABASE)


# ---- staging -----------------------------------------------------------------------------

def stage_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed listings from the bronze listing records."""
    return _stage_listings(tables.listing_records(spark, data_dir))


def stage_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Typed indicator observations from the bronze observation records."""
    return _stage_indicators(tables.observation_records(spark, data_dir))


def latest_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """One row with the newest mortgage rate and home price index."""
    return _latest_indicators(stage_indicators(spark, data_dir))


def latest_per_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest observation date and value of every indicator series."""
    return _latest_per_series(stage_indicators(spark, data_dir))


def latest_mortgage_rate(spark: SparkSession, data_dir: str) -> DataFrame:
    """The newest mortgage rate, or no row when the series is absent."""
    return _latest_mortgage_rate(stage_indicators(spark, data_dir))


# ---- marts -------------------------------------------------------------------------------

def _mart_order(name: str) -> list | None:
    if name == "gold_property_segments":
        return [F.asc("segment_sort_order")]
    if name == "gold_affordability":
        return [F.asc_nulls_last("est_monthly_payment"), F.asc("state")]
    return None


def _ordered(name: str, stored: DataFrame) -> DataFrame:
    order = _mart_order(name)
    return stored.orderBy(*order) if order else stored


def _mart_inputs(spark: SparkSession, data_dir: str) -> str:
    return input_state(spark, [tables.table_path(data_dir, tables.LISTING_RECORDS),
                               tables.table_path(data_dir, tables.OBSERVATION_RECORDS)])


def store_mart(spark: SparkSession, name: str, df: DataFrame, inputs: str | None = None
               ) -> DataFrame:
    """Replace the stored mart and return its stored rows, in the mart's order if it has one."""
    stored = gold_store(spark).replace(name, df, marts.MART_DESCRIPTIONS[name],
                                       marts.column_descriptions(name, df.columns), inputs)
    return _ordered(name, stored)


def served_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """The newest stored mart that was built from exactly the current input files; if there is none,
    the mart's rows computed from those files.  Dashboard cards read marts this way and never replace a
    stored mart, which belongs to the job that refreshes it."""
    stored = gold_store(spark).built_on(name, _mart_inputs(spark, data_dir))
    return _ordered(name, stored if stored is not None else _build_mart(spark, data_dir, name))


def _build_mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    return marts.build_mart(name, stage_listings(spark, data_dir), stage_indicators(spark, data_dir))


def _mart(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    inputs = _mart_inputs(spark, data_dir)
    return store_mart(spark, name, _build_mart(spark, data_dir, name), inputs)


def gold_price_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "gold_price_stats")


def gold_city_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "gold_city_stats")


def gold_property_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "gold_property_segments")


def gold_affordability(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "gold_affordability")


def gold_market_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return _mart(spark, data_dir, "gold_market_overview")


# ---- dashboard cards ---------------------------------------------------------------------

def card_total_listings(spark, data_dir):
    return cards.card_total_listings(served_mart(spark, data_dir, "gold_market_overview"))


def card_avg_price(spark, data_dir):
    return cards.card_avg_price(served_mart(spark, data_dir, "gold_market_overview"))


def card_median_price(spark, data_dir):
    return cards.card_median_price(served_mart(spark, data_dir, "gold_market_overview"))


def card_mortgage_rate(spark, data_dir):
    return cards.card_mortgage_rate(served_mart(spark, data_dir, "gold_market_overview"))


def card_price_index(spark, data_dir):
    return cards.card_price_index(served_mart(spark, data_dir, "gold_market_overview"))


def card_price_per_sqft(spark, data_dir):
    return cards.card_price_per_sqft(served_mart(spark, data_dir, "gold_market_overview"))


def card_payment_by_state(spark, data_dir):
    return cards.card_payment_by_state(served_mart(spark, data_dir, "gold_affordability"))


def card_tier_distribution(spark, data_dir):
    return cards.card_tier_distribution(served_mart(spark, data_dir, "gold_affordability"))


def card_price_by_state(spark, data_dir):
    return cards.card_price_by_state(served_mart(spark, data_dir, "gold_price_stats"))


def card_sqft_price_by_state(spark, data_dir):
    return cards.card_sqft_price_by_state(served_mart(spark, data_dir, "gold_price_stats"))


def card_listings_by_state(spark, data_dir):
    return cards.card_listings_by_state(served_mart(spark, data_dir, "gold_price_stats"))


def card_price_range_by_state(spark, data_dir):
    return cards.card_price_range_by_state(served_mart(spark, data_dir, "gold_price_stats"))


def card_price_by_segment(spark, data_dir):
    return cards.card_price_by_segment(served_mart(spark, data_dir, "gold_property_segments"))


def card_listings_by_segment(spark, data_dir):
    return cards.card_listings_by_segment(served_mart(spark, data_dir, "gold_property_segments"))


def card_sqft_by_segment(spark, data_dir):
    return cards.card_sqft_by_segment(served_mart(spark, data_dir, "gold_property_segments"))


def card_top_cities_by_price(spark, data_dir):
    return cards.card_top_cities_by_price(served_mart(spark, data_dir, "gold_city_stats"))


def card_top_cities_by_listings(spark, data_dir):
    return cards.card_top_cities_by_listings(served_mart(spark, data_dir, "gold_city_stats"))


# ---- more views over the staged tables ----------------------------------------------------


def city_affordability(spark, data_dir):
    """Payment and tier for the average home of each city at the current rate."""
    return _afford.city_affordability(stage_listings(spark, data_dir),
                                      stage_indicators(spark, data_dir))


def segment_affordability(spark, data_dir):
    """Payment and tier for the average home of each bedroom segment."""
    return _afford.segment_affordability(stage_listings(spark, data_dir),
                                         stage_indicators(spark, data_dir))


def state_segment_matrix(spark, data_dir):
    """Listing count, average price and price per sqft per state and bedroom segment."""
    return _afford.state_segment_matrix(stage_listings(spark, data_dir))


def tier_threshold_rates(spark, data_dir):
    """Per state, the mortgage rates at which the average home reaches each tier boundary."""
    return _afford.tier_threshold_rates(stage_listings(spark, data_dir))


def approx_city_median_prices(spark, data_dir):
    """Per city, exact counts and an approximate median price from mergeable sketches."""
    return _afford.approx_city_median_prices(stage_listings(spark, data_dir))


def approx_national_median_price(spark, data_dir):
    """National exact count and approximate median price."""
    return _afford.approx_national_median_price(stage_listings(spark, data_dir))


def approx_distinct_cities(spark, data_dir):
    """HyperLogLog estimates of distinct states and city names."""
    return _afford.approx_distinct_cities(stage_listings(spark, data_dir))


def repeated_listing_rows(spark, data_dir):
    """Listing records landed more than once, with copies and runs."""
    return _audits.repeated_listing_rows(tables.listing_records(spark, data_dir))


def observation_revisions(spark, data_dir):
    """Observations whose value differs between landings."""
    return _audits.observation_revisions(stage_indicators(spark, data_dir))


def run_counts(spark, data_dir):
    """Landed listing and observation rows per landing run."""
    return _audits.run_counts(tables.listing_records(spark, data_dir),
                              tables.observation_records(spark, data_dir))


def cast_failure_counts(spark, data_dir):
    """Per numeric listing field: missing texts and texts that do not parse."""
    return _audits.cast_failure_counts(tables.listing_records(spark, data_dir))


def consumer_lag(spark, data_dir):
    """Per consumer group and partition: end of the topic, committed position and lag."""
    return _audits.consumer_lag(tables.topic_messages(spark, data_dir),
                                tables.offset_commits(spark, data_dir))


def late_messages(spark, data_dir):
    """Messages published earlier than a message at a lower offset of their partition."""
    return _audits.late_messages(tables.topic_messages(spark, data_dir))


def repeated_messages(spark, data_dir):
    """Messages whose bytes repeat an earlier offset of the same partition."""
    return _audits.repeated_messages(tables.topic_messages(spark, data_dir))


# ---- listings file, responses and messages ------------------------------------------------

def scan_listings_csv(spark, data_dir):
    """The listings file's eight staged fields as text, missing-value tokens nulled."""
    return listing_text(tables.listing_csv(spark, data_dir))


def explode_observations(spark, data_dir):
    """One row per observation of each successful landed API response."""
    return _responses.explode_observations(tables.series_responses(spark, data_dir))


def route_messages(spark, data_dir):
    """The feed (listing, indicator or rejected) of every topic message."""
    return _messages.route_messages(tables.topic_messages(spark, data_dir)).select(
        "topic_partition", "message_offset", "feed")


def feed_counts(spark, data_dir):
    """Messages per feed over the whole topic."""
    return _messages.feed_counts(_messages.route_messages(tables.topic_messages(spark, data_dir)))


QUARANTINE_DATABASE = "quarantine"


def rejected_messages(spark, data_dir):
    """Messages the consumer cannot route, stored apart from bronze with their raw bytes."""
    store = TableStore(spark, warehouse_root(spark), QUARANTINE_DATABASE)
    rejected = _messages.rejected_messages(tables.topic_messages(spark, data_dir))
    return store.replace("rejected_messages", rejected,
                         "Messages that could not be routed, kept for review.")


# ---- checks, refresh and publishing -------------------------------------------------------

SERVING_DATABASE = "serving"


def serving_warehouse(spark: SparkSession):
    """The warehouse the dashboards read: a JDBC database when the session names one
    (``spark.homeledger.warehouse.jdbc.url`` and its user, password and schema settings),
    otherwise the catalog database ``serving``."""
    url = setting(spark, WAREHOUSE_JDBC_URL)
    if url:
        props = {k: v for k, v in (("user", setting(spark, WAREHOUSE_JDBC_USER)),
                                   ("password", setting(spark, WAREHOUSE_JDBC_PASSWORD)))
                 if v}
        return JdbcWarehouse(spark, url, props, setting(spark, WAREHOUSE_JDBC_SCHEMA))
    return CatalogWarehouse(spark, warehouse_root(spark), SERVING_DATABASE)


def _rebuild_marts(spark, data_dir):
    return _refresh.rebuild_marts(gold_store(spark), stage_listings(spark, data_dir),
                                  stage_indicators(spark, data_dir), _mart_inputs(spark, data_dir))


def model_tests(spark, data_dir):
    """The fifteen column tests on the staging tables and the five marts (report stored)."""
    staged, stored = _rebuild_marts(spark, data_dir)
    return gold_store(spark).replace("model_tests_report", _quality.model_tests(staged | stored))


def overview_expectations(spark, data_dir):
    """The four expectations, run on the overview as served (published, then read back)."""
    warehouse = serving_warehouse(spark)
    _refresh.publish_logged(gold_store(spark), warehouse,
                            {"gold_market_overview": gold_market_overview(spark, data_dir)},
                            *_landed(spark, data_dir))
    return _quality.overview_expectations(spark, warehouse.read("gold_market_overview"))


def _landed(spark, data_dir):
    return tables.listing_records(spark, data_dir), tables.observation_records(spark, data_dir)


def quality_gate(spark, data_dir):
    """All nineteen checks on freshly stored marts as one stored report; nothing is published.
    ``quality.enforce`` turns a failure into an error for runs that must stop."""
    staged, stored = _rebuild_marts(spark, data_dir)
    return _refresh.check_and_publish(gold_store(spark), staged, stored, None).report


def refresh_marts(spark, data_dir):
    """Rebuild and store the marts, check them, and publish them only when all checks pass."""
    result = _refresh.refresh_marts(spark, tables.listing_records(spark, data_dir),
                                    tables.observation_records(spark, data_dir),
                                    gold_store(spark), serving_warehouse(spark),
                                    _mart_inputs(spark, data_dir))
    return result.report


def quarantine_refresh(spark, data_dir):
    """Set landed rows that fail the staging checks aside, whole, in the ``quarantine`` database, and
    refresh the marts from all other rows; the quarantined rows counted by run and raw text."""
    store = TableStore(spark, warehouse_root(spark), QUARANTINE_DATABASE)
    listings, bad_listings = _quarantine.split_listings(tables.listing_records(spark, data_dir))
    observations, bad_observations = _quarantine.split_observations(
        tables.observation_records(spark, data_dir))
    kept = {name: store.replace(name, rows, "Landed rows set aside by the staging checks.")
            for name, rows in ((tables.LISTING_RECORDS, bad_listings),
                               (tables.OBSERVATION_RECORDS, bad_observations))}
    _refresh.refresh_marts(spark, listings, observations, gold_store(spark),
                           serving_warehouse(spark))
    return _quarantine.counted(kept[tables.LISTING_RECORDS], kept[tables.OBSERVATION_RECORDS])


def refresh_dashboard(spark, data_dir):
    """``quarantine_refresh``, then every card of the dashboard as its readers see it."""
    quarantine_refresh(spark, data_dir)
    return served_dashboard(spark)


def served_dashboard(spark):
    """Every card from the served marts, whichever job published them; nothing is recomputed."""
    return cards.dashboard(spark, serving_warehouse(spark).served())


def publish_warehouse(spark, data_dir):
    """Replace the five served marts with their current content; report served row counts."""
    warehouse = serving_warehouse(spark)
    _refresh.publish_logged(gold_store(spark), warehouse, _rebuild_marts(spark, data_dir)[1],
                            *_landed(spark, data_dir))
    return _refresh.served_row_counts(warehouse, marts.MART_NAMES)


def served_freshness(spark, data_dir):
    """Per served mart: its last replacement, the landing runs in it and how many it still lacks."""
    return _audits.served_freshness(tables.mart_publications(spark, data_dir),
                                    tables.listing_records(spark, data_dir),
                                    tables.observation_records(spark, data_dir))


def price_model(spark, data_dir):
    """Fit the listing-price model on priced records and estimate every record without one.

    The fit's figures (training rows, R squared and RMSE of log price) are stored in
    ``gold.price_model_metrics`` so the model's quality can be followed from run to run."""
    records = tables.listing_records(spark, data_dir)
    # every step of the fit reads these rows, so their text is parsed once
    typed = gold_store(spark).replace("price_model_listings", records.select(
        "city", "state", "zip_code", parse_decimal("price").alias("price"),
        parse_bedrooms("bed").alias("bedrooms"), parse_decimal("bath").alias("bathrooms"),
        parse_decimal("house_size").alias("sqft"), parse_decimal("acre_lot").alias("acre_lot")),
        "Typed listings that the price model was fitted on or estimates.")
    model = _price_model.fit(typed.where(F.col("price").isNotNull()))
    metrics = _price_model.fit_metrics(model)
    gold_store(spark).replace("price_model_metrics", spark.createDataFrame([metrics]),
                              "Fit of the listing-price model on log price.")
    return _price_model.estimate_missing_prices(typed, model)


def register_views(spark, data_dir) -> list[str]:
    """Name the staged tables (and any stored marts) as temporary views for SQL users.

    ``stg_listings`` and ``stg_economic_indicators`` are views over the bronze tables, not
    stored copies, so every query over them reads the landed data as it is now.
    """
    stage_listings(spark, data_dir).createOrReplaceTempView("stg_listings")
    stage_indicators(spark, data_dir).createOrReplaceTempView("stg_economic_indicators")
    names = ["stg_listings", "stg_economic_indicators"]
    store = gold_store(spark)
    for name in marts.MART_NAMES:
        if store.exists(name):
            store.read(name).createOrReplaceTempView(name)
            names.append(name)
    return names


def state_price_trend(spark, data_dir):
    """Per state and landing run: listings, mean price and price per square foot."""
    return _trends.state_price_trend(tables.listing_records(spark, data_dir))


def affordability_history(spark, data_dir):
    """The affordability mart as it stood after each landing run."""
    return _trends.affordability_history(tables.listing_records(spark, data_dir),
                                         tables.observation_records(spark, data_dir))


def property_price_history(spark, data_dir):
    """Asking-price history of every property: one row per spell at one price."""
    return _trends.property_price_history(tables.listing_records(spark, data_dir))


def indicator_history(spark, data_dir):
    """Per series and month: the month's last observation, as most recently landed."""
    return _trends.indicator_history(tables.observation_records(spark, data_dir))


def incremental_refresh(spark, data_dir):
    """The refresh of ``refresh_marts``, but reading only files that landed or changed since the last
    one; everything else comes from compacted partials kept below the checkpoint folder.  Returns the
    same 19-row report."""
    records_path = tables.table_path(data_dir, tables.LISTING_RECORDS)
    state = _incremental.PartialState(
        spark, f"{checkpoint_root(spark)}/incremental/{input_tag(records_path)}")
    result = _incremental.incremental_refresh(
        [landed_files(spark, records_path)], tables.observation_records(spark, data_dir), state,
        gold_store(spark), serving_warehouse(spark), _mart_inputs(spark, data_dir))
    return result.report


def listing_field_completeness(spark, data_dir):
    """Per state: staged listings and the share whose price, bedrooms, bathrooms, size and lot
    parsed."""
    return _trends.listing_field_completeness(stage_listings(spark, data_dir))
