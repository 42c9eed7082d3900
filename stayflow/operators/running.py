"""Running totals and exact percentiles for groups too large to sort in a single task."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    count,
    floor,
    log1p,
    signum,
    when,
    zeroifnull,
)

from stayflow.operators.combine import lookup_join

BUCKETS_PER_LOG_UNIT = 64


def log_bucket(value: Column | str) -> Column:
    """Return a log-scale bucket number that increases with ``value``. Each bucket is about 1.6% wide."""
    return floor(signum(value) * log1p(F.abs(value)) * BUCKETS_PER_LOG_UNIT)


def add_running_totals(
    df: DataFrame,
    keys: Sequence[str],
    bucket: Column,
    order_col: str,
    measures: Sequence[str],
) -> DataFrame:
    """Add ``M_before`` (sum of the group's preceding rows) and ``M_total`` (group total) for each measure M.

    Rows within a group are ordered by ``bucket`` and then ``order_col``, which must have no ties. Each bucket
    is summed independently, so only the bucket totals are combined in a single task.
    """
    df = df.withColumn("block", bucket)
    group_window = Window.partitionBy(*keys)
    preceding_buckets = group_window.orderBy("block").rowsBetween(
        Window.unboundedPreceding, -1
    )
    preceding_rows = (
        Window.partitionBy(*keys, "block")
        .orderBy(order_col)
        .rowsBetween(Window.unboundedPreceding, -1)
    )

    bucket_totals_df = df.groupBy(*keys, "block").agg(
        *(F.sum(name).alias(name) for name in measures)
    )
    offsets_df = bucket_totals_df.select(
        *keys,
        "block",
        *(
            zeroifnull(F.sum(name).over(preceding_buckets)).alias(f"{name}_offset")
            for name in measures
        ),
        *(F.sum(name).over(group_window).alias(f"{name}_total") for name in measures),
    )
    running_totals = {
        f"{name}_before": col(f"{name}_offset")
        + zeroifnull(F.sum(name).over(preceding_rows))
        for name in measures
    }
    joined_df = lookup_join(df, offsets_df, *keys, "block", how="inner")
    return joined_df.withColumns(running_totals).drop(
        "block", *(f"{name}_offset" for name in measures)
    )


def compute_value_ranks(
    df: DataFrame, keys: Sequence[str], value_col: str
) -> DataFrame:
    """Count equal (``rows``), smaller (``rows_before``) and all (``rows_total``) non-null values per group and value."""
    value_counts_df = (
        df.filter(col(value_col).isNotNull())
        .groupBy(*keys, value_col)
        .agg(count("*").alias("rows"))
    )
    return add_running_totals(
        value_counts_df, keys, log_bucket(value_col), value_col, ["rows"]
    )


def compute_exact_percentiles(
    df: DataFrame, keys: Sequence[str], value_col: str, **fractions: float
) -> DataFrame:
    """Compute ``value_count`` and each named exact percentile per group, interpolated at position p(n - 1)."""

    def value_at(position: Column) -> Column:
        offset = position - col("rows_before")
        return F.max(
            when((offset >= 0) & (offset < col("rows")), col(value_col).cast("double"))
        )

    def percentile(fraction: float) -> Column:
        position = (col("rows_total") - 1) * float(fraction)
        low = value_at(floor(position))
        high = value_at(ceil(position))
        weight = F.max(position - floor(position))
        return when(low == high, low).otherwise(low * (1 - weight) + high * weight)

    percentile_exprs = [
        percentile(fraction).alias(name) for name, fraction in fractions.items()
    ]
    return (
        compute_value_ranks(df, keys, value_col)
        .groupBy(*keys)
        .agg(F.sum("rows").alias("value_count"), *percentile_exprs)
    )
