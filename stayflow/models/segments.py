"""Guest segmentation using k-means clustering."""

import sys

from pyspark.ml import Pipeline
from pyspark.ml.clustering import KMeans
from pyspark.ml.feature import StandardScaler, VectorAssembler
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import least, lit, log

from stayflow.feeds import BOOKINGS
from stayflow.reports.guests import summarize_guest_activity
from stayflow.sources.tables import Tables

NUM_SEGMENTS = 5
MAX_ITERATIONS = 2**31 - 1

# K-means converges when no centroid moves by more than this many standard deviations.
TOLERANCE = 0.01


def guest_segments(
    spark: SparkSession, data_dir: str, count: int = NUM_SEGMENTS, seed: int = 0
) -> DataFrame:
    """Assign each guest to one of ``count`` segments based on booking frequency, spend and recency.

    Segments are k-means clusters of the standardised features. Frequency and spend are log-transformed so that
    an outlier, such as an agency, does not get its own cluster and compress the scale for all other guests.
    """
    guests = summarize_guest_activity(Tables(spark, data_dir).current(BOOKINGS))
    guests = guests.select("guest_id", "booking_count", "total_spend", "recency_days")
    if guests.isEmpty():
        return guests.withColumn("segment", lit(0))
    capped_spend = least("total_spend", lit(sys.float_info.max))
    features_df = guests.withColumns(
        {"log_count": log("booking_count"), "log_spend": log(capped_spend)}
    )
    stages = [
        VectorAssembler(
            inputCols=["log_count", "log_spend", "recency_days"], outputCol="point"
        ),
        StandardScaler(inputCol="point", outputCol="features", withMean=True),
        KMeans(
            k=count,
            solver="row",
            maxIter=MAX_ITERATIONS,
            tol=TOLERANCE,
            seed=seed,
            predictionCol="segment",
        ),
    ]
    return (
        Pipeline(stages=stages)
        .fit(features_df)
        .transform(features_df)
        .select(*guests.columns, "segment")
    )
