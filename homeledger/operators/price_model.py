"""A listing-price model: learn price from bedrooms, bathrooms, size, lot and place, and
estimate the price of listings that have none.

The model is a linear regression on log price.  Place enters through smoothed target
encodings: the mean log price of the listing's state, and of its city within the state, each
shrunk toward the wider mean in proportion to how few listings back it.  The encodings are
group-by aggregates joined back by key, so high-cardinality places need no one-hot vectors,
and the regression itself is fit by Spark ML's distributed optimiser.  Training uses positive
prices inside the central 99% of the price distribution, so typos and placeholder prices do not
steer the fit.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.ml.regression import LinearRegression, LinearRegressionModel
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SMOOTHING = 20.0
TRIM = (0.005, 0.995)
NUMERIC = ("bedrooms", "bathrooms", "sqft", "acre_lot")
FEATURES = ("bed_f", "bath_f", "log_sqft", "log_lot", "sqft_missing", "lot_missing",
            "bed_missing", "bath_missing", "state_effect", "city_effect")


def _base_features(listings: DataFrame) -> DataFrame:
    def clipped(c, hi):
        return F.least(F.greatest(F.col(c).cast("double"), F.lit(0.0)), F.lit(hi))

    return listings.withColumns({
        "bed_f": F.coalesce(clipped("bedrooms", 12.0), F.lit(3.0)),
        "bath_f": F.coalesce(clipped("bathrooms", 12.0), F.lit(2.0)),
        "log_sqft": F.coalesce(F.log1p(F.when(F.col("sqft") > 0, F.col("sqft"))), F.lit(7.5)),
        "log_lot": F.coalesce(F.log1p(F.when(F.col("acre_lot") > 0, F.col("acre_lot"))),
                              F.lit(0.2)),
        "sqft_missing": F.when(F.col("sqft") > 0, 0.0).otherwise(1.0),
        "lot_missing": F.when(F.col("acre_lot") > 0, 0.0).otherwise(1.0),
        "bed_missing": F.when(F.col("bedrooms").isNotNull(), 0.0).otherwise(1.0),
        "bath_missing": F.when(F.col("bathrooms").isNotNull(), 0.0).otherwise(1.0),
    })


@dataclass
class PriceModel:
    overall: float
    states: DataFrame
    cities: DataFrame
    regression: LinearRegressionModel

    def features(self, listings: DataFrame) -> DataFrame:
        placed = (_base_features(listings)
                  .join(self.states, F.col("state").eqNullSafe(self.states["_s_state"]), "left")
                  .join(self.cities, F.col("state").eqNullSafe(self.cities["_c_state"])
                        & F.col("city").eqNullSafe(self.cities["_c_city"]), "left"))
        state_effect = F.coalesce(F.col("_state_mean"), F.lit(self.overall))
        return (placed.withColumn("state_effect", state_effect)
                .withColumn("city_effect", F.coalesce(F.col("_city_mean"), state_effect))
                .drop("_s_state", "_state_mean", "_c_state", "_c_city", "_city_mean"))

    def predict(self, listings: DataFrame) -> DataFrame:
        """Adds ``estimated_price`` to each listing."""
        assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features") \
            .transform(self.features(listings))
        scored = self.regression.transform(assembled)
        return scored.withColumn("estimated_price", F.round(F.exp("_log_price_hat"), 2)) \
            .drop("_features", "_log_price_hat", *FEATURES)


def training_rows(listings: DataFrame) -> DataFrame:
    """Listings with a usable positive price inside the central part of the distribution."""
    positive = listings.where((F.col("price") > 0) & ~F.isnan("price")
                              & (F.col("price") < F.lit(float("inf"))))
    bounds = positive.agg(F.percentile_approx("price", list(TRIM), 10_000).alias("b")).first()["b"]
    if bounds is None:
        return positive.where(F.lit(False))
    return positive.where(F.col("price").between(bounds[0], bounds[1]))


def fit(listings: DataFrame, smoothing: float = SMOOTHING, reg: float = 0.01) -> PriceModel:
    """Fit the model on staged listings (rows without a usable price are ignored)."""
    train = training_rows(listings).withColumn("_y", F.log("price"))
    overall = train.agg(F.avg("_y")).first()[0] or 0.0
    m = F.lit(smoothing)
    states = (train.groupBy("state").agg(F.sum("_y").alias("_sum"), F.count(F.lit(1)).alias("_n"))
              .select(F.col("state").alias("_s_state"),
                      ((F.col("_sum") + m * F.lit(overall)) / (F.col("_n") + m))
                      .alias("_state_mean")))
    cities = (train.groupBy("state", "city").agg(F.sum("_y").alias("_sum"),
                                                 F.count(F.lit(1)).alias("_n"))
              .join(states, F.col("state").eqNullSafe(states["_s_state"]), "left")
              .select(F.col("state").alias("_c_state"), F.col("city").alias("_c_city"),
                      ((F.col("_sum") + m * F.coalesce("_state_mean", F.lit(overall)))
                       / (F.col("_n") + m)).alias("_city_mean")))
    model = PriceModel(overall, states, cities, None)
    assembled = VectorAssembler(inputCols=list(FEATURES), outputCol="_features") \
        .transform(model.features(train))
    model.regression = LinearRegression(featuresCol="_features", labelCol="_y",
                                        predictionCol="_log_price_hat", regParam=reg,
                                        elasticNetParam=0.0).fit(assembled)
    return model


def fit_metrics(model: PriceModel) -> dict:
    """Training-fit figures of the regression on log price: rows, R squared and RMSE."""
    summary = model.regression.summary
    return {"training_rows": int(summary.numInstances),
            "r2_log_price": float(summary.r2),
            "rmse_log_price": float(summary.rootMeanSquaredError)}


def estimate_missing_prices(listings: DataFrame, model: PriceModel | None = None) -> DataFrame:
    """Listings without a price (missing or unparseable text), each with an estimated price."""
    model = model or fit(listings.where(F.col("price").isNotNull()))
    missing = listings.where(F.col("price").isNull())
    return model.predict(missing).select(
        "state", "city", "zip_code", "bedrooms", "bathrooms", "sqft", "acre_lot",
        "estimated_price")
