"""Data-quality checks.

Every check yields one report row ``(suite, table_name, check_name, column_name, failures,
passed)``.  Checks over data are aggregations, so only the small report reaches the driver; the
column-set check reads the schema only.
"""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

REPORT_SCHEMA = T.StructType([
    T.StructField("suite", T.StringType()),
    T.StructField("table_name", T.StringType()),
    T.StructField("check_name", T.StringType()),
    T.StructField("column_name", T.StringType()),
    T.StructField("failures", T.LongType()),
    T.StructField("passed", T.BooleanType()),
])

MODEL_TESTS = "model_tests"
EXPECTATIONS = "expectations"


class QualityGateFailed(RuntimeError):
    """Raised after the report is written when at least one check failed."""


def _row(suite: str, table: str, check: str, column: str | None, failures) -> DataFrame:
    """Shape a one-row failure count into a report row."""
    return failures.select(
        F.lit(suite).alias("suite"), F.lit(table).alias("table_name"),
        F.lit(check).alias("check_name"), F.lit(column).cast("string").alias("column_name"),
        F.col("failures").cast("long").alias("failures"),
        (F.col("failures") == 0).alias("passed"))


def check_not_null(df: DataFrame, suite: str, table: str, column: str) -> DataFrame:
    """Rows where the column is NULL."""
    return _row(suite, table, "not_null", column,
                df.agg(F.count_if(F.col(column).isNull()).alias("failures")))


def check_unique(df: DataFrame, suite: str, table: str, column: str) -> DataFrame:
    """Distinct non-NULL values that occur more than once."""
    dup = (df.where(F.col(column).isNotNull()).groupBy(column).agg(F.count(F.lit(1)).alias("_n"))
           .agg(F.count_if(F.col("_n") > 1).alias("failures")))
    return _row(suite, table, "unique", column, dup)


def check_row_count(df: DataFrame, suite: str, table: str, minimum: int = 1,
                    maximum: int | None = None) -> DataFrame:
    """0 when the row count lies within the inclusive bounds, else 1."""
    n = F.count(F.lit(1))
    ok = n >= F.lit(minimum)
    if maximum is not None:
        ok = ok & (n <= F.lit(maximum))
    return _row(suite, table, "row_count", None,
                df.agg(F.when(ok, F.lit(0)).otherwise(F.lit(1)).alias("failures")))


def check_between(df: DataFrame, suite: str, table: str, column: str, minimum=None,
                  maximum=None) -> DataFrame:
    """Non-NULL values outside the inclusive bounds (NULL never fails)."""
    c = F.col(column)
    bad = F.lit(False)
    if minimum is not None:
        bad = bad | (c < F.lit(minimum))
    if maximum is not None:
        bad = bad | (c > F.lit(maximum))
    return _row(suite, table, "between", column,
                df.agg(F.count_if(c.isNotNull() & bad).alias("failures")))


def check_column_set(spark: SparkSession, df: DataFrame, suite: str, table: str,
                     names: Iterable[str]) -> DataFrame:
    """0 when the column names equal the expected set in any order, else 1."""
    failures = 0 if set(df.columns) == set(names) else 1
    return _row(suite, table, "column_set", None,
                spark.range(1).select(F.lit(failures).alias("failures")))


def union_all(parts: Sequence[DataFrame]) -> DataFrame:
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def check_not_null_columns(df: DataFrame, suite: str, table: str, columns) -> DataFrame:
    """not_null for several columns of one table in a single pass, one report row each.

    A row of listing partials fails as often as the listings that it stands for (its ``n``)."""
    rows = F.col("n") if "ppsf_sum" in df.columns else F.lit(1)
    counts = df.agg(*[F.coalesce(F.sum(F.when(F.col(c).isNull(), rows)), F.lit(0)).alias(f"_{i}")
                      for i, c in enumerate(columns)])
    rows = F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(f"_{i}").alias("failures"))
                     for i, c in enumerate(columns)])
    exploded = counts.select(F.inline(rows))
    return exploded.select(
        F.lit(suite).alias("suite"), F.lit(table).alias("table_name"),
        F.lit("not_null").alias("check_name"), F.col("column_name").cast("string"),
        F.col("failures").cast("long").alias("failures"), (F.col("failures") == 0).alias("passed"))


# The column tests: per table, the columns that must not be NULL and those that must be unique.
MODEL_TEST_COLUMNS = (
    ("stg_listings", ("price",), ()),
    ("stg_economic_indicators", ("series_id",), ()),
    ("gold_price_stats", ("state",), ("state",)),
    ("gold_city_stats", ("state", "city", "total_listings"), ()),
    ("gold_property_segments", ("bedroom_segment", "total_listings"), ("bedroom_segment",)),
    ("gold_affordability", ("state", "affordability_tier"), ("state",)),
    ("gold_market_overview", ("total_listings", "national_avg_price"), ()),
)


def model_tests(tables: dict[str, DataFrame]) -> DataFrame:
    """The fifteen column tests over the staging tables and the five marts."""
    checks = []
    for table, not_null, unique in MODEL_TEST_COLUMNS:
        checks.append(check_not_null_columns(tables[table], MODEL_TESTS, table, not_null))
        checks.extend(check_unique(tables[table], MODEL_TESTS, table, c) for c in unique)
    return union_all(checks)


OVERVIEW_COLUMNS = ("total_listings", "total_states", "total_cities", "national_avg_price",
                    "national_median_price", "national_avg_price_per_sqft",
                    "current_mortgage_rate", "current_case_shiller_index")


def overview_expectations(spark: SparkSession, overview: DataFrame) -> DataFrame:
    """The four expectations on the served national overview table."""
    s, t = EXPECTATIONS, "gold_market_overview"
    return union_all([
        check_row_count(overview, s, t, minimum=1),
        check_not_null(overview, s, t, "total_listings"),
        check_between(overview, s, t, "national_avg_price", minimum=1),
        check_column_set(spark, overview, s, t, OVERVIEW_COLUMNS),
    ])


def gate_passed(report: DataFrame) -> bool:
    """True when every check passed (an empty report passes)."""
    row = report.agg(F.count_if(~F.col("passed")).alias("failed")).first()
    return row["failed"] == 0


def enforce(report: DataFrame) -> DataFrame:
    """Raise ``QualityGateFailed`` when any check in the report failed; else return it."""
    if not gate_passed(report):
        failed = report.where(~F.col("passed")).select("table_name", "check_name",
                                                       "column_name").collect()
        names = ", ".join(f"{r.table_name}.{r.column_name or '*'}:{r.check_name}" for r in failed)
        raise QualityGateFailed(f"quality gate failed: {names}")
    return report
