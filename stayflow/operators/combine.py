"""Union, join and collect helpers for DataFrames."""

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql.functions import col


def union_by_name(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union the DataFrames by column name, filling missing columns with null."""
    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True), dfs
    )


def collect_distinct_values(df: DataFrame, column: str) -> set:
    """Collect the distinct values of a low-cardinality column, such as dates or bucket numbers."""
    return {row[0] for row in df.select(column).distinct().collect()}


def lookup_join(
    df: DataFrame, lookup_df: DataFrame, *keys: str, how: str = "left"
) -> DataFrame:
    """Join ``df``, whose join keys may be heavily skewed, to ``lookup_df`` using null-safe equality.

    Spark broadcasts ``lookup_df`` if it is small enough. Otherwise adaptive query execution (AQE) splits a hot
    key across tasks, but only when both sides come directly from a shuffle and nothing downstream relies on the
    join's partitioning. Grouping by the join key, either on the lookup side or after the join, silently disables
    this optimisation. A null-safe join has its own partitioning, so skew handling always applies.

    If ``df`` may have very few distinct keys, pass a materialized ``lookup_df``. Otherwise Spark only discovers
    that it is small after shuffling ``df``, which limits parallelism to the number of distinct keys.
    """
    key_aliases = {key: f"lookup_{key}" for key in keys}
    join_conditions = [
        col(key).eqNullSafe(col(alias)) for key, alias in key_aliases.items()
    ]
    return df.join(
        lookup_df.withColumnsRenamed(key_aliases), join_conditions, how
    ).drop(*key_aliases.values())
