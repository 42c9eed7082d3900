"""Payment reports: reconciliation, receivables aging and payment method mix."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_list,
    count,
    datediff,
    explode,
    isnull,
    last_day,
    lead,
    when,
    zeroifnull,
)

from stayflow.feeds import BOOKINGS, PAYMENTS
from stayflow.functions import stays
from stayflow.functions.dates import month_start
from stayflow.functions.numbers import round_to_cents
from stayflow.operators.combine import union_by_name
from stayflow.operators.transforms import normalize_payments
from stayflow.sources.tables import Tables

OPEN_BALANCE_THRESHOLD = 0.005


def paid_vs_booked(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile each booking's price with its payments and classify it as unpaid, underpaid, settled or overpaid."""
    tables = Tables(spark, data_dir)
    payment_totals = (
        tables.current(PAYMENTS, "booking_id", "amount")
        .groupBy("booking_id")
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("paid_amount"))
    )
    status = (
        when(col("payment_count") == 0, "unpaid")
        .when(col("balance") > 0, "underpaid")
        .when(col("balance") < 0, "overpaid")
        .otherwise("settled")
    )
    return (
        tables.current(BOOKINGS, "booking_id", "price")
        .join(payment_totals, "booking_id", "left")
        .fillna(0, ["payment_count", "paid_amount"])
        .withColumn("balance", round_to_cents(col("price") - col("paid_amount")))
        .withColumn("status", status)
    )


def receivables_aging(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the outstanding balance at the end of each month with deliveries, bucketed by booking age.

    A booking's balance changes only in months with a payment. The constant-balance intervals are aggregated
    across bookings before being exploded by month end. An overpayment does not offset other bookings' balances.
    """
    tables = Tables(spark, data_dir)
    charges = tables.current(BOOKINGS).select(
        "booking_id", "price", stays.booking_day().alias("booking_day")
    )
    payments = tables.current(PAYMENTS, "booking_id", "amount", "feed_date")
    ledger_entries = union_by_name(
        [
            charges.withColumn("since", last_day("booking_day")),
            payments.withColumn("since", last_day("feed_date")),
        ]
    )
    monthly_deltas = ledger_entries.groupBy("booking_id", "since").agg(
        (zeroifnull(F.sum("price")) - zeroifnull(F.sum("amount"))).alias("change"),
        F.max("booking_day").alias("booking_day"),
    )
    booking_window = Window.partitionBy("booking_id").orderBy("since")
    balance_intervals = (
        monthly_deltas.select(
            F.max("booking_day").over(booking_window).alias("booking_day"),
            "since",
            lead("since").over(booking_window).alias("until"),
            F.sum("change").over(booking_window).alias("owed"),
        )
        .filter(col("owed") > OPEN_BALANCE_THRESHOLD)
        .groupBy("booking_day", "since", "until")
        .agg(count("*").alias("bookings"), F.sum("owed").alias("owed"))
    )

    month_ends = (
        tables.delivered(BOOKINGS)
        .select(last_day("feed_date").alias("month_end"))
        .distinct()
    )
    month_end = col("month_end")
    age = datediff(month_end, "booking_day")
    age_band = (
        when(age <= 30, "0-30")
        .when(age <= 60, "31-60")
        .when(age <= 90, "61-90")
        .otherwise("91+")
    )
    return (
        balance_intervals.withColumn(
            "month_ends", month_ends.agg(collect_list("month_end")).scalar()
        )
        .withColumn("month_end", explode("month_ends"))
        .filter(
            (month_end >= col("since")) & (isnull("until") | (month_end < col("until")))
        )
        .groupBy(month_end, age_band.alias("age_band"))
        .agg(
            F.sum("bookings").alias("open_bookings"), F.sum("owed").alias("open_amount")
        )
    )


def payment_method_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each payment method's monthly volume and share of the total amount. Methods are only case-normalized."""
    month_total = F.sum("total_amount").over(Window.partitionBy("feed_month"))
    return (
        normalize_payments(Tables(spark, data_dir).current(PAYMENTS))
        .groupBy(month_start("feed_date").alias("feed_month"), "payment_method")
        .agg(count("*").alias("payment_count"), F.sum("amount").alias("total_amount"))
        .withColumn("amount_share", col("total_amount") / month_total)
    )
