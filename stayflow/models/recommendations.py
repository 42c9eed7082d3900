"""Listing recommendations based on what similar guests booked.

Label propagation over guests' listing-to-listing transitions clusters listings into communities (the ``circle``
column). Each guest is then recommended popular listings from the communities they have booked in, blended with
global popularity. Every step is linear in the number of guest-listing pairs; there are no pairwise comparisons
of guests or listings.
"""

from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    bool_and,
    ceil,
    coalesce,
    col,
    desc,
    explode,
    floor,
    isnotnull,
    isnull,
    lead,
    least,
    length,
    lit,
    pmod,
    row_number,
    sequence,
    shiftright,
    stack,
    struct,
    unix_seconds,
    when,
    xxhash64,
    zeroifnull,
)

from stayflow.feeds import BOOKINGS
from stayflow.functions import stays
from stayflow.operators.combine import lookup_join, union_by_name
from stayflow.operators.latest import top_n_per_key
from stayflow.operators.running import add_running_totals
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

TRAIN_CUTOFF_DATE = date(2026, 10, 1)
NUM_RECOMMENDATIONS = 10

# Visits are sorted within time buckets of this size, so a hot guest key (e.g. an agency) is spread across tasks.
TIME_BUCKET_SECONDS = 6 * 3600
PROPAGATION_STEPS = 4
CHECKPOINT_INTERVAL = 4

# A listing's vote is weighted by 1 / (guest count + this), so hub listings don't absorb other communities.
VOTE_DAMPING = 20
# Self-loop weight relative to a listing's strongest edge; prevents labels from oscillating between two listings.
COMMUNITY_AFFINITY = 0.9
# Weight of the global popularity prior, as an equivalent number of the guest's own visits.
PRIOR_VISITS = 5
TIE_BUCKETS = 256

# Target number of candidates each task generates or filters, so more guests means more tasks, not larger ones.
CANDIDATES_PER_TASK = 500_000
# Each replica of a ranking page yields at most this fraction of a task's candidates, so hash partitions stay even.
REPLICATION_FRACTION = 1 / 16
FIRST_PAGE_BITS = 4


def listing_recommendations(
    spark: SparkSession,
    data_dir: str,
    train_before: date = TRAIN_CUTOFF_DATE,
    count: int = NUM_RECOMMENDATIONS,
    steps: int = PROPAGATION_STEPS,
) -> DataFrame:
    """Recommend the top ``count`` unvisited listings for each guest who booked before ``train_before``.

    Labels propagate up to ``steps`` hops between listings; more steps give fewer, larger communities.
    """
    visits = materialize(
        Tables(spark, data_dir)
        .current(BOOKINGS, "guest_id", "listing_id", "booking_date")
        .filter(stays.booking_day() < train_before)
        .groupBy("guest_id", "listing_id")
        .agg(F.min("booking_date").alias("first_booked"))
    )
    return recommend(visits, detect_communities(visits, steps), count)


def detect_communities(visits: DataFrame, steps: int = PROPAGATION_STEPS) -> DataFrame:
    """Return each visited listing with its guest count (``guests``) and community label (``circle``)."""
    listings = visits.groupBy("listing_id").agg(F.count("*").alias("guests"))
    neighbours = listings.select(col("listing_id").alias("voter"), "guests")
    edges = lookup_join(count_transitions(visits), neighbours, "voter").select(
        "listing_id",
        "voter",
        (col("moves") / (col("guests") + VOTE_DAMPING)).alias("weight"),
    )
    max_weights = (
        union_by_name([edges, listings])
        .groupBy("listing_id")
        .agg(zeroifnull(F.max("weight")).alias("weight"))
    )
    self_loops = max_weights.withColumns(
        {"voter": col("listing_id"), "weight": col("weight") * COMMUNITY_AFFINITY}
    )
    all_edges = materialize(union_by_name([edges, self_loops]))

    votes = all_edges.withColumn("circle", xxhash64("voter"))
    for step in range(1, steps + 1):
        communities = (
            votes.groupBy("listing_id", "circle")
            .agg(F.round(F.sum("weight"), 9).alias("weight"))
            .groupBy("listing_id")
            .agg(F.max(struct("weight", "circle"))["circle"].alias("circle"))
        )
        if step % CHECKPOINT_INTERVAL == 0 and step < steps:
            communities = materialize(communities)
        votes = lookup_join(
            all_edges, communities.withColumnRenamed("listing_id", "voter"), "voter"
        )
    return materialize(listings.join(communities, "listing_id"))


def count_transitions(
    visits: DataFrame, bucket_seconds: int = TIME_BUCKET_SECONDS
) -> DataFrame:
    """Count guest transitions between listings at most two bookings apart, in either direction.

    Transitions within a time bucket are computed per bucket. Cross-bucket transitions involve only a bucket's first
    two and last two visits, so only those rows are shuffled to one task per guest. The result does not depend on
    ``bucket_seconds``.
    """
    order_cols = ("first_booked", "listing_id")
    bucket_window = Window.partitionBy("guest_id", "span").orderBy(*order_cols)

    def next_two_visits(window: WindowSpec) -> Column:
        return array(
            *(
                lead(struct("listing_id", "span"), offset).over(window)
                for offset in (1, 2)
            )
        )

    bucketed_visits = visits.withColumn(
        "span", floor(unix_seconds("first_booked") / bucket_seconds)
    ).withColumns(
        {
            "following": next_two_visits(bucket_window),
            "place": row_number().over(bucket_window),
        }
    )
    boundary_visits = bucketed_visits.filter(
        (col("place") <= 2) | col("following")[1].isNull()
    )
    in_later_buckets = F.filter("following", lambda visit: visit["span"] != col("span"))
    cross_bucket = boundary_visits.withColumn(
        "following",
        next_two_visits(Window.partitionBy("guest_id").orderBy(*order_cols)),
    )
    transitions = (
        union_by_name(
            [bucketed_visits, cross_bucket.withColumn("following", in_later_buckets)]
        )
        .select(
            col("listing_id").alias("origin"),
            explode("following.listing_id").alias("target"),
        )
        .dropna()
    )
    both_directions = stack(lit(2), "origin", "target", "target", "origin").alias(
        "listing_id", "voter"
    )
    return (
        transitions.select(both_directions)
        .groupBy("listing_id", "voter")
        .agg(F.count("*").alias("moves"))
    )


def recommend(
    visits: DataFrame,
    communities: DataFrame,
    count: int = NUM_RECOMMENDATIONS,
    offers_per_task: int = CANDIDATES_PER_TASK,
) -> DataFrame:
    """Return each guest's exact top ``count`` listings among those they have not visited.

    A listing's score is its guest count times (``PRIOR_VISITS`` / total visits + the guest's visits to its
    community / total visits to that community). Within a community this is popularity order, so a guest with n
    visits there needs only its top n + ``count`` listings as candidates. The same holds for the global ranking,
    represented by a null ``circle``. The result does not depend on ``offers_per_task``.
    """
    community_and_global = explode(array("circle", lit(None)))
    tie_bucket = pmod(xxhash64("listing_id"), lit(TIE_BUCKETS))
    ranking_entries = communities.withColumn("circle", community_and_global).withColumn(
        "places", lit(1)
    )
    rankings = add_running_totals(
        ranking_entries,
        ["circle"],
        struct(-col("guests"), tie_bucket),
        "listing_id",
        ["places", "guests"],
    )

    guest_communities = materialize(
        lookup_join(visits, communities, "listing_id")
        .select("guest_id", community_and_global.alias("circle"))
        .groupBy("guest_id", "circle")
        .agg(F.count("*").alias("visits"))
        .withColumn("depth", col("visits") + count)
    )
    max_candidates = guest_communities.agg(zeroifnull(F.sum("depth"))).first()[0]
    num_partitions = max(
        max_candidates // offers_per_task + 1,
        visits.sparkSession.sparkContext.defaultParallelism,
    )
    affinity = when(isnull("circle"), 0.0).otherwise(
        col("visits") / col("guests_total")
    )
    score = col("guests") * (PRIOR_VISITS / max(visits.count(), 1) + affinity)
    candidates = generate_candidates(
        guest_communities, rankings, num_partitions, offers_per_task
    )

    # Repartition first: rows with the same key rarely share a partition, so map-side aggregation would waste memory.
    key_cols = ["guest_id", "listing_id"]
    unvisited = (
        union_by_name(
            [
                candidates.select(*key_cols, score.alias("score")),
                visits.select(*key_cols),
            ]
        )
        .repartition(num_partitions, *key_cols)
        .groupBy(*key_cols)
        .agg(
            F.max("score").alias("score"), bool_and(isnotnull("score")).alias("is_new")
        )
        .filter("is_new")
    )
    top_listings = top_n_per_key(
        unvisited, ["guest_id"], [desc("score"), tie_bucket, "listing_id"], count
    )
    return top_listings.select("guest_id", "rank_no", "listing_id")


def generate_candidates(
    guest_communities: DataFrame, rankings: DataFrame, tasks: int, offers_per_task: int
) -> DataFrame:
    """Join each guest-community pair to the community's top ``depth`` listings, balanced over ``tasks`` partitions.

    Spark sizes and splits a join by its input bytes, but this join fans out and is skewed: every guest reads the
    first page of a ranking. The join key is therefore salted. Each hot page is replicated in proportion to its
    output rows, and each guest joins to one replica.
    """
    page_keys = ["circle", "page"]
    guest_pages = guest_communities.withColumn(
        "page", explode(sequence(lit(0), _page_for_rank(col("depth") - 1)))
    )
    estimated_rows = F.count("*") * F.pow(2, col("page") + FIRST_PAGE_BITS)
    required_replicas = least(
        ceil(estimated_rows / (offers_per_task * REPLICATION_FRACTION)), F.count("*")
    )
    hot_pages = materialize(
        guest_pages.groupBy(*page_keys)
        .agg(required_replicas.alias("copies"))
        .filter(col("copies") > 1)
    )

    def salt_and_repartition(df: DataFrame, salt: Column) -> DataFrame:
        salted = lookup_join(df, hot_pages, *page_keys).withColumn("copy", salt)
        # A struct join key is null-safe in its fields, so the global ranking (null ``circle``) still matches.
        return (
            salted.withColumn("copy", struct(*page_keys, "copy"))
            .repartition(tasks, "copy")
            .drop(*page_keys, "copies")
        )

    num_replicas = coalesce("copies", lit(1))
    ranking_pages = salt_and_repartition(
        rankings.withColumn("page", _page_for_rank(col("places_before"))),
        explode(sequence(lit(0), num_replicas - 1)),
    )
    candidates = salt_and_repartition(
        guest_pages, pmod(xxhash64("guest_id"), num_replicas)
    ).join(ranking_pages, "copy")
    return (
        candidates.filter(col("places_before") < col("depth"))
        .select("copy.circle", "*")
        .drop("copy")
    )


def _page_for_rank(rank: Column) -> Column:
    """Return the page index for a zero-based rank. Page sizes double, so even a large ``depth`` needs few pages."""
    return length(F.bin(shiftright(rank, FIRST_PAGE_BITS) + 1)) - 1
