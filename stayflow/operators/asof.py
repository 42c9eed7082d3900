"""As-of join: match each row to the latest event for its key on or before its date."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, last, lit, struct

from stayflow.operators.combine import lookup_join, union_by_name


def asof_join(
    df: DataFrame, events_df: DataFrame, keys: Sequence[str], date_col: str
) -> DataFrame:
    """Add an ``event`` column with the latest row of ``events_df`` on or before each row's date.

    Both DataFrames must contain ``keys`` and ``date_col``. ``event`` is a struct of ``date_col`` and the other
    non-key columns of ``events_df``, or null if nothing matches. Ties on the date are broken by taking the
    greatest struct. Null keys never match.

    Both sides are first aggregated to one row per key and date. This limits the forward-fill window to one
    row per calendar day for each key and avoids a many-to-many join.
    """
    payload_cols = [
        column for column in events_df.columns if column not in (*keys, date_col)
    ]
    event_structs_df = events_df.dropna(subset=[*keys, date_col]).select(
        *keys, date_col, struct(date_col, *payload_cols).alias("event")
    )
    lookup_keys_df = df.select(*keys, date_col, lit(True).alias("asked"))
    timeline_df = (
        union_by_name([event_structs_df, lookup_keys_df])
        .groupBy(*keys, date_col)
        .agg(F.max("event").alias("event"), bool_or("asked").alias("asked"))
    )
    fill_window = (
        Window.partitionBy(*keys)
        .orderBy(date_col)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    filled_df = timeline_df.withColumn(
        "event", last("event", ignorenulls=True).over(fill_window)
    )
    return lookup_join(df, filled_df.filter("asked").drop("asked"), *keys, date_col)
