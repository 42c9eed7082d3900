"""Reviewer bias correction and review ring detection."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, isnotnull, lit, struct, when

from stayflow.operators.combine import lookup_join
from stayflow.operators.components import connected_components
from stayflow.schemas import LISTINGS
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables

NUM_ITERATIONS = 10
CHECKPOINT_INTERVAL = 3
PRIOR_REVIEWS = 5

TOP_RATING = 5
MIN_TOP_RATINGS = 3


def bias_adjusted_ratings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each listing's rating, adjusted for the rating bias of its guests.

    A rating is modelled as global mean + listing effect + guest bias. Effects and biases are fitted by alternating
    least squares, each shrunk towards zero as if it had ``PRIOR_REVIEWS`` extra reviews at the mean.
    """
    reviews = (
        Tables(spark, data_dir).current_ratings().dropna(subset=["guest_id", "rating"])
    )
    pair_totals = materialize(
        reviews.groupBy("listing_id", "guest_id").agg(
            count("*").alias("reviews"), F.sum("rating").alias("stars")
        )
    )
    global_mean = pair_totals.agg(F.sum("stars") / F.sum("reviews")).first()[0] or 0.0
    residual = col("stars") - col("reviews") * (global_mean + col("offset"))
    offset = F.sum(residual) / (F.sum("reviews") + PRIOR_REVIEWS)

    # The ``offset`` column holds the term kept fixed: guest bias when fitting listing effects, and vice versa.
    with_biases = pair_totals.withColumn("offset", lit(0.0))
    for iteration in range(1, NUM_ITERATIONS):
        listing_effects = with_biases.groupBy("listing_id").agg(offset.alias("offset"))
        guest_biases = (
            lookup_join(pair_totals, listing_effects, "listing_id")
            .groupBy("guest_id")
            .agg(offset.alias("offset"))
        )
        if iteration % CHECKPOINT_INTERVAL == 0:
            guest_biases = materialize(guest_biases)
        with_biases = lookup_join(pair_totals, guest_biases, "guest_id")
    return with_biases.groupBy("listing_id").agg(
        F.sum("reviews").alias("review_count"),
        (F.sum("stars") / F.sum("reviews")).alias("mean_rating"),
        (global_mean + offset).alias("adjusted_rating"),
    )


def review_ring_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find groups of guests and hosts linked by repeated top ratings, as leads for fraud investigation.

    A guest and a host share an edge if the guest gave that host's listings at least ``MIN_TOP_RATINGS`` top ratings.
    Each group is a connected component of this graph, identified by its smallest host id.
    """
    tables = Tables(spark, data_dir)
    top_ratings = tables.current_ratings().filter(
        (col("rating") == TOP_RATING) & isnotnull("guest_id")
    )
    edges = (
        lookup_join(
            top_ratings,
            tables.dimension(LISTINGS, "host_id").dropna(),
            "listing_id",
            how="inner",
        )
        .groupBy("host_id", "guest_id")
        .count()
        .filter(col("count") >= MIN_TOP_RATINGS)
    )
    # Hosts sort before guests, so a component's minimum node is the host with the smallest id.
    node_cols = [
        struct(
            lit(role == "guest").alias("is_guest"), col(f"{role}_id").alias("id")
        ).alias(role)
        for role in ("host", "guest")
    ]
    members = connected_components(edges.select(*node_cols)).select(
        when(col("node.is_guest"), "guest").otherwise("host").alias("member_type"),
        col("node.id").alias("member_id"),
        col("component.id").alias("group_id"),
    )
    group_sizes = members.groupBy("group_id").agg(
        *(
            count_if(col("member_type") == role).alias(f"{role}_count")
            for role in ("guest", "host")
        )
    )
    return lookup_join(members, materialize(group_sizes), "group_id")
