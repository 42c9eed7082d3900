"""Skew handling that processes hot keys with a separate query plan."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from stayflow.operators.combine import lookup_join
from stayflow.scratch import materialize

HOT_KEY_THRESHOLD = 100_000


def find_hot_keys(
    df: DataFrame, key: str, threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return the ``key`` values with more than ``threshold`` rows, using exact counts. Reads only that column."""
    return materialize(
        df.groupBy(key).count().filter(col("count") > threshold).select(key)
    )


def apply_with_skew_handling(
    df: DataFrame,
    hot_keys_df: DataFrame,
    default_transform: Callable[[DataFrame], DataFrame],
    hot_key_transform: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Apply ``hot_key_transform`` to rows with a key in ``hot_keys_df`` and ``default_transform`` to the rest.

    Both transforms must produce the same result. ``default_transform`` may process a whole group in one task,
    which usually takes a single shuffle. ``hot_key_transform`` must spread each group across tasks; the extra
    shuffles this requires apply only to the hot keys.
    """
    if hot_keys_df.isEmpty():
        return default_transform(df)
    regular_df = lookup_join(df, hot_keys_df, *hot_keys_df.columns, how="left_anti")
    skewed_df = materialize(
        lookup_join(df, hot_keys_df, *hot_keys_df.columns, how="left_semi")
    )
    return default_transform(regular_df).unionByName(hot_key_transform(skewed_df))
