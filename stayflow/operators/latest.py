"""Operators that select the maximum row or top N rows per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, row_number, struct


def max_row_per_key(
    df: DataFrame, keys: Sequence[str], columns: Sequence[str], **aggregates: Column
) -> DataFrame:
    """Return the maximum row per key, comparing ``columns`` left to right with nulls lowest.

    Partial aggregation means each task shuffles one row per key, regardless of how many versions or duplicates
    the key has. Any additional ``aggregates`` are computed per key in the same pass.
    """
    agg_exprs = [aggregate.alias(name) for name, aggregate in aggregates.items()]
    grouped_df = df.groupBy(*keys).agg(
        F.max(struct(*columns)).alias("greatest"), *agg_exprs
    )
    return grouped_df.select(*keys, "greatest.*", *aggregates)


def top_n_per_key(
    df: DataFrame, keys: Sequence[str], order_by: Sequence[Column | str], n: int
) -> DataFrame:
    """Return the top ``n`` rows per key, with a 1-based ``rank_no`` column.

    For ``n`` up to 1,000, Spark also applies the limit in each task before the shuffle, so a large group is
    never sent to a single task in full.
    """
    rank = row_number().over(Window.partitionBy(*keys).orderBy(*order_by))
    return df.withColumn("rank_no", rank).filter(col("rank_no") <= n)
