"""Incrementally maintained listing ratings that reflect review corrections.

The state store holds each review's current version, even when versions arrive late or out of order, along with the
month partition it was first assigned to. A changelog records what has been counted: a version is inserted with
weight 1 and retracted with weight -1. Only previously seen reviews are looked up in the changelog, and only in
their own month partitions. Net counts per listing, day and rating are hash-bucketed by listing, and each
micro-batch rewrites only the buckets it affects.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    current_timestamp,
    isnull,
    lit,
    pmod,
    struct,
    try_divide,
    when,
    xxhash64,
)

from stayflow.feeds import REVIEWS
from stayflow.functions.dates import month_start
from stayflow.operators.combine import collect_distinct_values
from stayflow.schemas import BIGINT, DATE, DOUBLE, STRING, columns
from stayflow.scratch import materialized
from stayflow.sinks.versions import VersionedTable
from stayflow.storage import join
from stayflow.streaming.base import (
    run_available_now,
    foreach_batch_writer,
    read_feed_stream,
)
from stayflow.targets import Targets

LISTING_BUCKETS = 16

REVIEW_VERSION_COLUMNS = ["review_id", "listing_id", "feed_date", "rating"]
CHANGELOG_SCHEMA = columns(
    review_id=STRING,
    listing_id=STRING,
    feed_date=DATE,
    rating=DOUBLE,
    filed_under=DATE,
    weight=BIGINT,
)
RATING_COUNTS_SCHEMA = columns(
    bucket=BIGINT, listing_id=STRING, feed_date=DATE, rating=DOUBLE, weight=BIGINT
)
LISTING_RATINGS_SCHEMA = columns(
    bucket=BIGINT,
    listing_id=STRING,
    review_count=BIGINT,
    rated_count=BIGINT,
    mean_rating=DOUBLE,
    last_feed_date=DATE,
)


def update_listing_ratings(
    spark: SparkSession,
    source_dir: str,
    targets: Targets,
    files_per_batch: int | None = None,
    num_buckets: int = LISTING_BUCKETS,
) -> DataFrame:
    """Apply new reviews from ``source_dir`` to the stored ratings and return the updated ratings.

    ``num_buckets`` is fixed by the first batch; later values are ignored.
    """
    changelog_table = VersionedTable(
        spark, join(targets.state, "rating_journal"), CHANGELOG_SCHEMA, "filed_under"
    )
    counts_table = VersionedTable(
        spark, join(targets.state, "rating_tallies"), RATING_COUNTS_SCHEMA, "bucket"
    )
    ratings_table = VersionedTable(
        spark,
        join(targets.warehouse, "listing_ratings"),
        LISTING_RATINGS_SCHEMA,
        "bucket",
    )

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with materialized(
            batch_df.withColumn("weight", lit(1).cast(BIGINT))
        ) as current_df:
            existing_df = current_df.filter("NOT is_new")
            history_df = changelog_table.all(
                batch_id,
                collect_distinct_values(existing_df, "filed_under") if batch_id else (),
            )
            retractions_df = history_df.join(
                existing_df, "review_id", "left_semi"
            ).withColumn("weight", -col("weight"))
            changes_df = changelog_table.store(
                batch_id,
                _sum_net_weights(
                    retractions_df.unionByName(current_df.drop("is_new")),
                    CHANGELOG_SCHEMA.names,
                ),
            )
        bucket_spec = counts_table.note(before=batch_id) or {"buckets": num_buckets}
        changes_df = changes_df.withColumn(
            "bucket", pmod(xxhash64("listing_id"), lit(bucket_spec["buckets"]))
        )
        affected_buckets = collect_distinct_values(changes_df, "bucket")
        counts_df = _sum_net_weights(
            counts_table.latest(batch_id, affected_buckets).unionByName(
                changes_df.select(*RATING_COUNTS_SCHEMA.names)
            ),
            RATING_COUNTS_SCHEMA.names,
        )
        ratings_table.commit(
            batch_id,
            _aggregate_ratings(
                counts_table.store(
                    batch_id, counts_df, note=bucket_spec, replaces=affected_buckets
                )
            ),
            replaces=affected_buckets,
        )

    reviews_df = read_feed_stream(
        spark, REVIEWS, source_dir, files_per_batch
    ).withColumn("batch_time", current_timestamp())
    first_seen = F.min(struct("batch_time", "feed_date"))
    tracking_aggs = {
        "filed_under": month_start(first_seen["feed_date"]),
        "is_new": first_seen["batch_time"] == F.max("batch_time"),
    }
    run_available_now(
        spark,
        targets,
        listing_ratings=foreach_batch_writer(
            REVIEWS.current(reviews_df, *REVIEW_VERSION_COLUMNS, **tracking_aggs),
            process_batch,
        ),
    )
    return ratings_table.latest().drop("bucket")


def _aggregate_ratings(counts_df: DataFrame) -> DataFrame:
    """Aggregate per listing. Counts are net, so retracted ratings leave no stale date or floating-point error."""
    rated_count = F.sum(when(isnull("rating"), 0).otherwise(col("weight")))
    return counts_df.groupBy("bucket", "listing_id").agg(
        F.sum("weight").alias("review_count"),
        rated_count.alias("rated_count"),
        try_divide(F.sum(col("rating") * col("weight")), rated_count).alias(
            "mean_rating"
        ),
        F.max("feed_date").alias("last_feed_date"),
    )


def _sum_net_weights(df: DataFrame, column_names: list[str]) -> DataFrame:
    group_keys = [name for name in column_names if name != "weight"]
    return (
        df.groupBy(*group_keys)
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") != 0)
    )
