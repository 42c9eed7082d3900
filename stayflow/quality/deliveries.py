"""Validation metrics for feed deliveries by day and by rule, and warnings for suspicious rows that pass."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    explode,
    inline,
    lit,
    split,
    struct,
    unix_date,
    when,
    zeroifnull,
)

from stayflow.feeds import Feed
from stayflow.operators.gate import count_rows_by_feed_date
from stayflow.operators.rules import (
    Rule,
    violates_any_rule,
    failure_reasons,
    finite,
    in_order,
    required,
    non_empty_trimmed,
)
from stayflow.sources.tables import Tables

BASELINE_DAYS = 28
MIN_BASELINE_DAYS = 7
VOLUME_FACTOR = 2
QUALITY_FACTOR = 3
MIN_INVALID_ROWS = 5

# Non-blocking checks that flag suspicious rows accepted by validation.
WARNING_RULES = {
    "bookings": (
        finite("not_finite", "price"),
        Rule("no_guests", "no_of_guests IS NULL OR no_of_guests < 1"),
        Rule("zero_length", "check_in_time = check_out_time"),
        in_order("booked_after_check_in", "booking_date", "check_in_time"),
        non_empty_trimmed("untidy_id", "booking_id", "listing_id", "guest_id"),
    ),
    "payments": (
        finite("not_finite", "amount"),
        non_empty_trimmed("untidy_id", "payment_id", "booking_id"),
    ),
    "reviews": (
        required("not_rated", "rating"),
        non_empty_trimmed("untidy_id", "review_id", "listing_id", "guest_id"),
    ),
}


def daily_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered rows per feed and day, split into invalid, loaded and dropped as duplicates."""

    def compute_daily_counts(feed: Feed, df: DataFrame) -> DataFrame:
        distinct_df = df.groupBy(*df.columns).agg(count("*").alias("copies"))
        is_valid = feed.is_valid()
        return distinct_df.groupBy("feed_date").agg(
            F.sum("copies").alias("rows_read"),
            F.sum(when(is_valid, 0).otherwise(col("copies"))).alias("invalid_rows"),
            count_if(is_valid).alias("valid_rows"),
            F.sum(when(is_valid, col("copies") - 1).otherwise(0)).alias(
                "repeated_rows"
            ),
        )

    daily_counts_df = Tables(spark, data_dir).for_each_feed(compute_daily_counts)
    return daily_counts_df.withColumn(
        "invalid_share", col("invalid_rows") / col("rows_read")
    )


def rule_violation_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows each rule rejects, and how many of them violate only that rule."""

    def count_violations(feed: Feed, df: DataFrame) -> DataFrame:
        daily_aggs = [count("*").alias("rows")]
        rule_totals = []
        for rule in feed.rules:
            other_rules = [other for other in feed.rules if other != rule]
            daily_aggs.append(count_if(rule.is_broken()).alias(rule.name))
            daily_aggs.append(
                count_if(rule.is_broken() & ~violates_any_rule(other_rules)).alias(
                    f"only_{rule.name}"
                )
            )
            rule_totals.append(
                struct(
                    lit(rule.name).alias("rule_name"),
                    zeroifnull(F.sum("rows")).alias("rows_checked"),
                    zeroifnull(F.sum(rule.name)).alias("violations"),
                    zeroifnull(F.sum(f"only_{rule.name}")).alias("sole_violations"),
                    count_if(col(rule.name) > 0).alias("days_affected"),
                )
            )
        totals_df = (
            df.groupBy("feed_date")
            .agg(*daily_aggs)
            .agg(array(*rule_totals).alias("rules"))
        )
        return totals_df.select(inline("rules"))

    return Tables(spark, data_dir).for_each_feed(count_violations)


def feed_anomaly_days(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag deliveries whose row count or invalid share deviates sharply from a trailing four-week baseline.

    A day is evaluated only if its baseline has at least ``MIN_BASELINE_DAYS`` deliveries. Ratios are compared by
    cross-multiplying integers, so rounding error cannot trigger an alert for a day exactly on a threshold.
    """
    baseline_window = (
        Window.partitionBy("feed")
        .orderBy(unix_date("feed_date"))
        .rangeBetween(-BASELINE_DAYS, -1)
    )
    daily_counts_df = Tables(spark, data_dir).for_each_feed(
        lambda feed, df: count_rows_by_feed_date(df, feed.rules)
    )
    rows_read = col("rows_read")
    invalid_rows = col("invalid_rows")
    baseline_days, baseline_rows, baseline_invalid = (
        c.over(baseline_window)
        for c in (count("*"), F.sum(rows_read), F.sum(invalid_rows))
    )
    has_baseline = baseline_days >= MIN_BASELINE_DAYS
    is_volume_spike = (
        _multiply_exact(rows_read, baseline_days) > VOLUME_FACTOR * baseline_rows
    )
    is_volume_drop = (
        _multiply_exact(VOLUME_FACTOR * rows_read, baseline_days) < baseline_rows
    )
    is_invalid_spike = _multiply_exact(invalid_rows, baseline_rows) > _multiply_exact(
        QUALITY_FACTOR * baseline_invalid, rows_read
    )
    return daily_counts_df.withColumns(
        {
            "usual_rows": when(has_baseline, baseline_rows / baseline_days),
            "usual_invalid_share": when(has_baseline, baseline_invalid / baseline_rows),
            "volume_alert": has_baseline & (is_volume_spike | is_volume_drop),
            "quality_alert": has_baseline
            & (invalid_rows >= MIN_INVALID_ROWS)
            & is_invalid_spike,
        }
    )


def _multiply_exact(left: Column, right: Column) -> Column:
    """Multiply two row counts as decimals, since the product can overflow 64 bits."""
    return left.cast("decimal(18,0)") * right.cast("decimal(18,0)")


def gate_blind_spots(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows that pass validation but violate a warning rule, per feed, id and warning."""

    def find_warnings(feed: Feed, df: DataFrame) -> DataFrame:
        warning_rules = WARNING_RULES[feed.name]
        return df.filter(feed.is_valid() & violates_any_rule(warning_rules)).select(
            col(feed.key).alias("record_id"),
            explode(split(failure_reasons(warning_rules), ",")).alias("warning"),
        )

    warnings_df = Tables(spark, data_dir).for_each_feed(find_warnings)
    return warnings_df.groupBy("feed", "record_id", "warning").agg(
        count("*").alias("row_count")
    )
