"""Approximate aggregations using fixed-size sketches, where exact results would shuffle every distinct value."""

import math
from datetime import date

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    explode,
    expr,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union_agg,
    isnotnull,
    lit,
    percentile_approx,
    spark_partition_id,
    when,
    xxhash64,
)
from pyspark.sql.types import BinaryType

from stayflow.feeds import BOOKINGS, Feed
from stayflow.functions import stays
from stayflow.functions.dates import date_in
from stayflow.operators.combine import collect_distinct_values, lookup_join
from stayflow.schemas import DATE, LISTINGS, STRING, columns
from stayflow.scratch import materialize, materialized
from stayflow.sinks.versions import VersionedTable
from stayflow.sources.changes import detect_changes
from stayflow.sources.tables import Tables
from stayflow.storage import join
from stayflow.targets import Targets

# 2^14 HyperLogLog buckets: 8 KB per sketch and a standard error of 0.8%.
GUEST_SKETCH_BITS = 14

PRICE_QUANTILES = {"p50": 0.5, "p90": 0.9, "p99": 0.99}
# Higher accuracy means larger quantile sketches, and each city's sketches are merged in a single task.
RANK_ACCURACY = 2000

FOREIGN_KEY_COLUMNS = {
    "bookings": ["listing_id", "guest_id"],
    "payments": ["booking_id"],
    "reviews": ["listing_id", "guest_id"],
}
HEAVY_HITTER_THRESHOLD = 0.002
SKETCH_SHARDS = 32


def guest_sketch_table(spark: SparkSession, targets: Targets) -> VersionedTable:
    schema = columns(
        feed_date=DATE, country_id=STRING, booking_month=DATE, guests=BinaryType()
    )
    return VersionedTable(spark, join(targets.warehouse, "guest_sketches"), schema)


def update_guest_sketches(
    deliveries: DataFrame, listing_countries: DataFrame, targets: Targets
) -> list[date]:
    """Update the HLL guest sketches of valid bookings per feed date, country and month; return the rebuilt dates.

    A date is rebuilt if it is new or corrected, or has a booking for a listing whose country has changed.
    """
    spark = deliveries.sparkSession
    table = guest_sketch_table(spark, targets)
    country_snapshots = VersionedTable(
        spark, join(targets.state, "sketched_countries"), listing_countries.schema
    )
    version = table.next_number()
    changes = detect_changes(deliveries, table.note())
    stale_dates = {*changes.added, *changes.corrected}
    if version:
        previous = country_snapshots.latest(before=version).withColumnRenamed(
            "country_id", "earlier"
        )
        changed = listing_countries.join(previous, "listing_id", "full").filter(
            "country_id IS DISTINCT FROM earlier"
        )
        with materialized(changed.select("listing_id")) as changed_ids:
            stale_dates |= collect_distinct_values(
                deliveries.join(changed_ids, "listing_id", "left_semi"), "feed_date"
            )
    if stale_dates:
        bookings = deliveries.filter(date_in(stale_dates) & BOOKINGS.is_valid())
        sketches = (
            lookup_join(
                bookings,
                country_snapshots.store(version, listing_countries),
                "listing_id",
            ).groupBy(
                "feed_date", "country_id", stays.booking_month().alias("booking_month")
            )
            # Hash the ID first because the sketch ignores empty strings.
            .agg(
                hll_sketch_agg(xxhash64("guest_id"), GUEST_SKETCH_BITS).alias("guests")
            )
        )
        table.commit(
            version,
            table.latest().filter(~date_in(stale_dates)).union(sketches),
            changes.found,
        )
    return sorted(stale_dates)


def estimate_distinct_guests(sketches: DataFrame) -> DataFrame:
    """Estimate monthly and cumulative distinct guests per country using only the sketches."""
    cumulative_window = Window.partitionBy("country_id").orderBy("booking_month")
    return (
        sketches.groupBy("country_id", "booking_month")
        .agg(hll_union_agg("guests").alias("guests"))
        .select(
            "country_id",
            "booking_month",
            hll_sketch_estimate("guests").alias("month_guests"),
            hll_sketch_estimate(hll_union_agg("guests").over(cumulative_window)).alias(
                "guests_to_date"
            ),
        )
    )


def approx_distinct_guests(
    spark: SparkSession, data_dir: str, targets: Targets | None = None
) -> DataFrame:
    """Estimate monthly and cumulative distinct guests per destination country, and store the sketches."""
    tables = Tables(spark, data_dir)
    targets = targets or Targets.trial(spark)
    update_guest_sketches(
        tables.delivered(BOOKINGS), tables.dimension(LISTINGS, "country_id"), targets
    )
    return estimate_distinct_guests(guest_sketch_table(spark, targets).latest())


def approx_price_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate nightly price quantiles per city. Each is an observed price within 0.05% of the target rank."""
    tables = Tables(spark, data_dir)
    prices = tables.current(BOOKINGS).filter(stays.stay_nights() > 0)
    prices = prices.select("listing_id", stays.nightly_price().alias("nightly_price"))
    quantiles = percentile_approx(
        "nightly_price", list(PRICE_QUANTILES.values()), RANK_ACCURACY
    )
    return (
        lookup_join(prices, tables.dimension(LISTINGS, "city_id"), "listing_id")
        .groupBy("city_id")
        .agg(
            count("*").alias("booking_count"),
            *(quantiles[i].alias(p) for i, p in enumerate(PRICE_QUANTILES)),
        )
    )


def approx_frequent_keys(
    spark: SparkSession, data_dir: str, share: float = HEAVY_HITTER_THRESHOLD
) -> DataFrame:
    """Find heavy hitters: keys with at least ``share`` of a feed column, such as resorts, agencies and placeholders.

    The first pass builds a frequent-items sketch per column and shard of partitions, so no single task merges
    them all. A key that reaches ``share`` overall also reaches it in some shard, so it is in that shard's top k.
    The second pass counts these candidates and groups all other keys together. Both passes shuffle only counters.
    """

    def unpivot_foreign_keys(feed: Feed, df: DataFrame) -> DataFrame:
        return df.unpivot(
            [], FOREIGN_KEY_COLUMNS[feed.name], "column_name", "key_value"
        ).dropna()

    foreign_keys = Tables(spark, data_dir).for_each_feed(unpivot_foreign_keys)
    group_cols = ["feed", "column_name"]
    # This many counters keeps the error below a quarter of ``share``, so a heavy hitter stays in the top k.
    top_k = math.ceil(2 / share)
    max_items_tracked = math.ceil(16 / share)
    candidates = materialize(
        foreign_keys.withColumn("lane", spark_partition_id() % SKETCH_SHARDS)
        .groupBy(*group_cols, "lane")
        .agg(
            expr(f"approx_top_k(key_value, {top_k}, {max_items_tracked})").alias(
                "leaders"
            )
        )
        .select(
            *group_cols,
            explode("leaders.item").alias("key_value"),
            lit(True).alias("is_candidate"),
        )
        .distinct()
    )
    return (
        lookup_join(foreign_keys, candidates, "key_value", *group_cols)
        .groupBy(
            *group_cols, when(col("is_candidate"), col("key_value")).alias("key_value")
        )
        .agg(count("*").alias("estimated_rows"))
        .withColumn(
            "total_rows", F.sum("estimated_rows").over(Window.partitionBy(*group_cols))
        )
        .filter(
            isnotnull("key_value")
            & (col("estimated_rows") >= share * col("total_rows"))
        )
    )
