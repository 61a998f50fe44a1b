"""The price model beats a place-blind baseline on held-out listings."""

from pyspark.sql import functions as F

from homeledger.functions.numbers import parse_decimal
from homeledger.operators import price_model
from homeledger.plans import jobs


def test_held_out_accuracy_beats_baseline(spark, data_dir):
    listings = jobs.stage_listings(spark, data_dir)
    bucket = F.pmod(F.xxhash64(*listings.columns), F.lit(5))
    train = listings.where(bucket != 0)
    held_out = price_model.training_rows(listings.where(bucket == 0))
    model = price_model.fit(train)
    scored = model.predict(held_out)
    median_price = train.where(F.col("price") > 0).agg(F.median("price")).first()[0]
    errors = scored.agg(
        F.median(F.abs(F.log("estimated_price") - F.log("price"))).alias("model"),
        F.median(F.abs(F.log(F.lit(float(median_price))) - F.log("price"))).alias("baseline"),
    ).first()
    assert errors["model"] < errors["baseline"]


def test_estimates_every_listing_without_a_price(spark, data_dir):
    out = jobs.price_model(spark, data_dir)
    records = spark.read.parquet(f"{data_dir}/listing_records.parquet")
    missing = records.where(parse_decimal("price").isNull()).count()
    assert out.count() == missing
    assert out.where(F.col("estimated_price").isNull() | (F.col("estimated_price") <= 0)).count() == 0


def test_fit_metrics_are_stored(spark, data_dir):
    jobs.price_model(spark, data_dir).count()
    metrics = jobs.gold_store(spark).read("price_model_metrics").first()
    assert metrics.training_rows > 0
    assert 0.0 < metrics.r2_log_price <= 1.0
    assert metrics.rmse_log_price > 0
