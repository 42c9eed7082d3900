"""Nightly price prediction."""

import math
from collections.abc import Callable
from datetime import date

from pyspark.ml import Pipeline
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    col,
    cos,
    count,
    dayofyear,
    exp,
    greatest,
    lit,
    log,
    percentile_approx,
    sin,
    zeroifnull,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.functions.numbers import clamp
from stayflow.operators.combine import lookup_join
from stayflow.schemas import LISTINGS
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

TRAIN_CUTOFF_DATE = date(2026, 10, 1)

CATEGORICAL_FEATURES = ["city_id", "property_type_id", "number_of_bedrooms"]
NUMERIC_FEATURES = ["season_sine", "season_cosine", "log_party", "log_nights"]
NUM_HASH_FEATURES = 1024
RIDGE_REG_PARAM = 1e-3

OUTLIER_FACTOR = 12
PRIOR_BOOKINGS = 0.5
DEFAULT_NIGHTLY_PRICE = 100.0
MAX_EXPONENT = 700.0


def nightly_price_model(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    plausible_factor: float = OUTLIER_FACTOR,
) -> DataFrame:
    """Train on bookings made before ``train_before`` and predict nightly prices for the later ones.

    Regression labels are clipped to within a factor of ``plausible_factor`` of the median price in either direction,
    because amounts reported in cents would bias the fit. Pass ``math.inf`` to disable clipping.
    """
    tables = Tables(spark, data_dir)
    bookings = tables.current(BOOKINGS).filter(stays.stay_nights() > 0)
    season_angle = dayofyear(stays.check_in_day()) * (2 * math.pi / 365.25)
    features_df = materialize(
        lookup_join(
            bookings, tables.dimension(LISTINGS, *CATEGORICAL_FEATURES), "listing_id"
        ).select(
            "booking_id",
            "listing_id",
            *CATEGORICAL_FEATURES,
            sin(season_angle).alias("season_sine"),
            cos(season_angle).alias("season_cosine"),
            log(greatest("no_of_guests", lit(1))).alias("log_party"),
            log(stays.stay_nights()).alias("log_nights"),
            stays.nightly_price().alias("nightly_price"),
            (stays.booking_day() < train_before).alias("is_training"),
        )
    )
    predict = fit_nightly_price_model(
        features_df.filter("is_training"), plausible_factor
    )
    return predict(features_df.filter("NOT is_training")).select(
        "booking_id", "nightly_price", "predicted_nightly_price"
    )


def fit_nightly_price_model(
    train_df: DataFrame, plausible_factor: float
) -> Callable[[DataFrame], DataFrame]:
    """Fit the model and return a function that adds ``predicted_nightly_price`` to a DataFrame.

    A ridge regression predicts log price from location, property and seasonal features, which also covers listings
    with no history. A per-listing premium is added on top: the median of the listing's residuals, which is robust
    to a few prices reported in cents, shrunk towards zero when the listing has few bookings.
    """
    log_price = log("nightly_price")
    median = train_df.agg(percentile_approx(log_price, 0.5)).first()[0]
    if median is None:
        return lambda df: df.withColumn(
            "predicted_nightly_price", lit(DEFAULT_NIGHTLY_PRICE)
        )

    # The approximate median depends on partitioning, so round it to keep the clipping bounds stable.
    centre = round(median, 1)
    max_deviation = math.log(plausible_factor)
    hasher = FeatureHasher(
        numFeatures=NUM_HASH_FEATURES,
        inputCols=CATEGORICAL_FEATURES + NUMERIC_FEATURES,
        categoricalCols=CATEGORICAL_FEATURES,
        outputCol="features",
    )
    model = Pipeline(
        stages=[hasher, LinearRegression(solver="normal", regParam=RIDGE_REG_PARAM)]
    ).fit(
        train_df.withColumn(
            "label", clamp(log_price, centre - max_deviation, centre + max_deviation)
        )
    )
    shrinkage_factor = count("*") / (count("*") + PRIOR_BOOKINGS)
    premium = percentile_approx(log_price - col("prediction"), 0.5) * shrinkage_factor
    premiums_df = (
        model.transform(train_df).groupBy("listing_id").agg(premium.alias("premium"))
    )

    def predict(df: DataFrame) -> DataFrame:
        predicted_log_price = clamp(
            col("prediction") + zeroifnull("premium"), -MAX_EXPONENT, MAX_EXPONENT
        )
        scored_df = lookup_join(model.transform(df), premiums_df, "listing_id")
        return scored_df.select(
            *df.columns, exp(predicted_log_price).alias("predicted_nightly_price")
        )

    return predict
