"""Views over time: how the state markets move between landing runs, and a clean monthly
history of each indicator series."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from homeledger.functions.numbers import (parse_bedrooms, parse_decimal, parse_indicator_value,
                                          parse_iso_date, round_half_away)
from homeledger.operators.indicators import MORTGAGE_SERIES
from homeledger.operators.marts import add_payment, avg_price, avg_price_per_sqft


def state_price_trend(records: DataFrame) -> DataFrame:
    """Per state and landing run: staged listings, mean price and price per square foot.

    Staged as the marts stage them (records with raw price text, NULL states left out), but kept
    apart per ``batch_stamp`` so each run's market can be compared with the previous ones.
    """
    staged = (records.where(F.col("price").isNotNull() & F.col("state").isNotNull())
              .select("batch_stamp", "state", parse_decimal("price").alias("price"),
                      parse_decimal("house_size").alias("sqft")))
    return staged.groupBy("state", "batch_stamp").agg(
        F.count(F.lit(1)).alias("total_listings"),
        avg_price().alias("avg_price"),
        avg_price_per_sqft().alias("avg_price_per_sqft"))


def affordability_history(records: DataFrame, observations: DataFrame,
                          mortgage_series: str = MORTGAGE_SERIES) -> DataFrame:
    """The affordability mart as it stood after each landing run: one row per run and state.

    A run's rows use only what had landed by then, in text order of ``batch_stamp``, so later runs
    never change them.  A state appears from its first staged listing on.  Runs before the first
    mortgage rate have no rows.  Running values are taken over one row per run (and state).
    """
    order = Window.orderBy("batch_stamp")
    point = F.struct(parse_iso_date("date").alias("d"), parse_indicator_value("value").alias("v"))
    staged = (F.col("date").isNotNull() & F.col("value").isNotNull() & (F.col("value") != ".")
              & (F.col("series_id") == mortgage_series))
    runs = (observations.select("batch_stamp", F.when(staged, point).alias("_rate"))
            .unionByName(records.select("batch_stamp"), allowMissingColumns=True)
            .groupBy("batch_stamp").agg(F.max("_rate").alias("_rate"))
            .select("batch_stamp", F.row_number().over(order).alias("run"),
                    F.count(F.lit(1)).over(Window.partitionBy()).alias("runs"),
                    F.max("_rate").over(order).alias("_rate")))
    rates = runs.where(F.col("_rate").isNotNull()).select(
        "run", "batch_stamp", F.col("_rate.v").alias("current_mortgage_rate"))

    landed = (records.where(F.col("price").isNotNull() & F.col("state").isNotNull())
              .select("batch_stamp", "state", parse_decimal("price").alias("price"))
              .groupBy("state", "batch_stamp")
              .agg(F.sum("price").alias("total"), F.count("price").alias("prices"))
              .join(runs.select("batch_stamp", "run", "runs"), "batch_stamp"))
    by_state = Window.partitionBy("state").orderBy("run")
    mean = F.try_divide(F.sum("total").over(by_state), F.sum("prices").over(by_state).cast("double"))
    # a state's totals hold from their run until its next one
    last = F.coalesce(F.lead("run").over(by_state) - 1, F.col("runs").cast("int"))
    held = landed.select("state", round_half_away(mean, 2).alias("avg_price"), "run",
                         last.alias("last"))
    per_run = held.select("state", "avg_price", F.explode(F.sequence("run", "last")).alias("run"))
    return add_payment(per_run.join(rates, "run")).select(
        "batch_stamp", "state", "avg_price", "current_mortgage_rate", "est_monthly_payment",
        "affordability_tier")


PROPERTY = ("street", "city", "state", "bedrooms", "bathrooms", "sqft", "acre_lot")


def property_price_history(records: DataFrame) -> DataFrame:
    """Asking prices of every property through the landing runs, one row per spell at one price.

    A property is what shares ``PROPERTY`` (NULL equals NULL); without a street it cannot be followed.
    Its price in a run is the lowest there, or NULL.  A spell is a longest series of the property's
    successive runs with the same price.
    """
    per_run = (records.where(F.col("street").isNotNull())
               .select("street", "city", "state", parse_bedrooms("bed").alias("bedrooms"),
                       parse_decimal("bath").alias("bathrooms"),
                       parse_decimal("house_size").alias("sqft"),
                       parse_decimal("acre_lot").alias("acre_lot"), "batch_stamp",
                       parse_decimal("price").alias("price"))
               .groupBy(*PROPERTY, "batch_stamp").agg(F.min("price").alias("price")))
    by_run = Window.partitionBy(*PROPERTY).orderBy("batch_stamp")
    changed = (F.row_number().over(by_run) == 1) | ~F.col("price").eqNullSafe(F.col("_before"))
    return (per_run.withColumn("_before", F.lag("price").over(by_run))
            .withColumn("_starts", changed.cast("long"))
            .withColumn("_spell", F.sum("_starts").over(by_run))
            .groupBy(*PROPERTY, "_spell")
            .agg(F.min(F.struct("batch_stamp", "price", "_before")).alias("_first"),
                 F.max("batch_stamp").alias("last_run"), F.count(F.lit(1)).alias("runs"))
            .select(*PROPERTY, F.col("_first.batch_stamp").alias("first_run"), "last_run", "runs",
                    F.col("_first.price").alias("price"),
                    F.col("_first._before").alias("previous_price")))


def indicator_history(records: DataFrame) -> DataFrame:
    """Per series and calendar month: the month's last observation as most recently landed.

    A (series, date) pair landed several times keeps the value of its newest landing run (the
    greatest ``batch_stamp``; ties by greatest value).  Rows without a series, a valid date or a
    number are left out, as are NaN values.  Both steps are combinable aggregates keyed by the
    series, so a long history is spread by date before it is reduced per month.
    """
    typed = (records.select("series_id", "batch_stamp",
                            parse_iso_date("date").alias("observation_date"),
                            parse_indicator_value("value").alias("indicator_value"))
             .where(F.col("series_id").isNotNull() & F.col("observation_date").isNotNull()
                    & F.col("indicator_value").isNotNull() & ~F.isnan("indicator_value")))
    newest = (typed.groupBy("series_id", "observation_date")
              .agg(F.max(F.struct("batch_stamp", "indicator_value")).alias("_n"),
                   F.count(F.lit(1)).alias("landings"))
              .select("series_id", "observation_date",
                      F.col("_n.indicator_value").alias("indicator_value"), "landings"))
    monthly = (newest.withColumn("month", F.trunc("observation_date", "month"))
               .groupBy("series_id", "month")
               .agg(F.max(F.struct("observation_date", "indicator_value", "landings"))
                    .alias("_m")))
    return monthly.select("series_id", "month", F.col("_m.observation_date").alias("observation_date"),
                          F.col("_m.indicator_value").alias("indicator_value"),
                          F.col("_m.landings").alias("landings"))


COMPLETENESS_FIELDS = ("price", "bedrooms", "bathrooms", "sqft", "acre_lot")


def listing_field_completeness(staged: DataFrame) -> DataFrame:
    """Per state (NULL state as its own row): staged listings and, for each numeric field, the
    share of them whose value parsed, to show where the landed data is thin."""
    shares = [F.try_divide(F.count(f).cast("double"), F.count(F.lit(1)).cast("double"))
              .alias(f"{f}_share") for f in COMPLETENESS_FIELDS]
    return staged.groupBy("state").agg(F.count(F.lit(1)).alias("total_listings"), *shares)
