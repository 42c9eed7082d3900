"""Rating prediction from review text."""

from collections.abc import Callable
from datetime import date

from pyspark.ml import PipelineModel
from pyspark.ml.feature import ElementwiseProduct, HashingTF, Normalizer
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import avg, col, count, isnotnull, lit, stddev

from stayflow.feeds import REVIEWS
from stayflow.functions.numbers import clamp
from stayflow.functions.text import terms
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

TRAIN_CUTOFF_DATE = date(2026, 10, 1)

LOWEST_RATING = 1.0
MIDDLE_RATING = 3.0
HIGHEST_RATING = 5.0
NUM_HASH_FEATURES = 1 << 17
# L2 regularization strength, equivalent to this many average-rated reviews per term that contain only that term.
PRIOR_REVIEWS = 1.0
# Training stops when an iteration's relative improvement in loss falls below this value.
TOLERANCE = 1e-3
MAX_ITERATIONS = 2**31 - 1


def missing_rating_estimate(
    spark: SparkSession, data_dir: str, train_before: date = TRAIN_CUTOFF_DATE
) -> DataFrame:
    """Impute ratings from review text, so unrated reviews need not use the placeholder value 0.

    Trains on rated reviews delivered before ``train_before`` and scores all other reviews. The scored reviews
    that have a rating serve as a holdout set for evaluation.
    """
    is_training = isnotnull("rating") & (col("feed_date") < train_before)
    reviews = Tables(spark, data_dir).current(REVIEWS)
    reviews = materialize(
        reviews.select(
            "review_id",
            "rating",
            terms("review_text").alias("terms"),
            is_training.alias("is_training"),
        )
    )
    predict = fit_rating_model(reviews.filter("is_training"))
    return predict(reviews.filter("NOT is_training")).select(
        "review_id",
        "rating",
        clamp(col("prediction"), LOWEST_RATING, HIGHEST_RATING).alias(
            "estimated_rating"
        ),
    )


def fit_rating_model(
    train_df: DataFrame, num_features: int = NUM_HASH_FEATURES
) -> Callable[[DataFrame], DataFrame]:
    """Regress ``rating`` on binary ``terms`` features and return a function that adds ``prediction``.

    Terms are hashed into ``num_features`` buckets rather than limited to a vocabulary, so rare terms are included.
    Feature vectors are L2-normalized so that a longer review is not treated as a stronger opinion. Terms unseen
    in training are masked out before normalization.
    """
    num_reviews, mean_rating, rating_stddev = train_df.agg(
        count("*"), avg("rating"), stddev("rating")
    ).first()
    if not rating_stddev:
        return lambda df: df.withColumn("prediction", lit(mean_rating or MIDDLE_RATING))
    regression = LinearRegression(
        labelCol="rating",
        solver="l-bfgs",
        regParam=PRIOR_REVIEWS * rating_stddev / num_reviews,
        standardization=False,
        tol=TOLERANCE,
        maxIter=MAX_ITERATIONS,
    )
    hasher = HashingTF(
        numFeatures=num_features, binary=True, inputCol="terms", outputCol="used"
    )
    normalizer = Normalizer(inputCol="known", outputCol="features")
    model = regression.fit(
        normalizer.transform(
            hasher.transform(train_df).withColumnRenamed("used", "known")
        )
    )
    known_term_mask = (model.coefficients.toArray() != 0).astype(float)
    known_term_filter = ElementwiseProduct(
        scalingVec=known_term_mask, inputCol="used", outputCol="known"
    )
    return PipelineModel([hasher, known_term_filter, normalizer, model]).transform
