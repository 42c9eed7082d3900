"""Consistency checks for individually valid rows that duplicate or conflict with rows under a different id."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, isnull, max_by, struct

from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.functions.numbers import round_to_cents
from stayflow.functions.text import normalize_text
from stayflow.operators.combine import lookup_join
from stayflow.schemas import GUESTS, LISTINGS
from stayflow.scratch import materialize
from stayflow.sources.tables import Tables


def double_charges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return refund candidates: amounts charged more than once for a booking overpaid by at least that amount.

    Equal instalments are not reported, since they do not overpay the booking.
    """
    tables = Tables(spark, data_dir)
    payments_df = tables.current(PAYMENTS, "booking_id", "amount", "feed_date")
    charges_df = payments_df.groupBy("booking_id", "amount").agg(
        count("*").alias("charge_count"), F.max("feed_date").alias("last_feed_date")
    )
    overpaid_df = (
        payments_df.groupBy("booking_id")
        .agg(F.sum("amount").alias("paid"))
        .join(tables.current(BOOKINGS), "booking_id")
        .select(
            "booking_id",
            round_to_cents(col("paid") - col("price")).alias("overpaid_amount"),
        )
        .filter(col("overpaid_amount") > 0)
    )
    candidates_df = lookup_join(
        charges_df.filter(col("charge_count") > 1),
        overpaid_df,
        "booking_id",
        how="inner",
    )
    return candidates_df.filter(col("overpaid_amount") >= col("amount"))


def duplicate_guest_accounts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return guests who share an email address, ignoring case and surrounding spaces, with their primary account.

    The primary account has the earliest join date, with nulls last and ties broken by the lowest id.
    """
    accounts_df = (
        Tables(spark, data_dir)
        .dimension(GUESTS, "email", "joined_on")
        .withColumn("email", normalize_text("email"))
        .filter(col("email") != "")
    )
    sort_key = struct(isnull("joined_on"), "joined_on", "guest_id")
    email_groups_df = accounts_df.groupBy("email").agg(
        count("*").alias("account_count"),
        F.min(sort_key)["guest_id"].alias("primary_guest_id"),
    )
    return lookup_join(
        accounts_df,
        email_groups_df.filter(col("account_count") > 1),
        "email",
        how="inner",
    ).drop("joined_on")


def listing_country_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return listings whose country differs from the one shared by more than half of the listings in their city."""
    listings_df = (
        Tables(spark, data_dir).dimension(LISTINGS, "city_id", "country_id").dropna()
    )
    majority_countries_df = (
        listings_df.groupBy("city_id", "country_id")
        .agg(count("*").alias("listings"))
        .groupBy("city_id")
        .agg(
            max_by("country_id", "listings").alias("usual_country_id"),
            (F.max("listings") / F.sum("listings")).alias("usual_share"),
        )
        .filter(col("usual_share") > 0.5)
    )
    joined_df = lookup_join(
        listings_df, materialize(majority_countries_df), "city_id", how="inner"
    )
    return joined_df.filter(col("country_id") != col("usual_country_id"))
