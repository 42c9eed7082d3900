"""Monthly column profiles and data drift metrics, for gradual changes that row-level checks cannot detect."""

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    lag,
    lit,
    log10,
    map_from_entries,
    map_values,
    map_zip_with,
    rint,
    struct,
    transform_values,
    when,
    zeroifnull,
)
from pyspark.sql.types import NumericType

from stayflow.feeds import Feed
from stayflow.functions.dates import month_start
from stayflow.functions.numbers import is_finite
from stayflow.operators.profile import profile_cells, unpivot_to_cells
from stayflow.sources.tables import Tables

BUCKETS_PER_POWER_OF_TEN = 5


def feed_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile the nulls, blanks, distinct values and numeric range of every feed column by month to expose drift."""
    cells_df = Tables(spark, data_dir).for_each_feed(
        lambda _, df: unpivot_to_cells(_with_feed_month(df), ["feed_month"])
    )
    return profile_cells(cells_df, ["feed", "feed_month"]).drop("text_length")


def feed_value_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure each numeric column's distribution drift since the previous month with deliveries.

    ``drift`` is the total variation distance between the two months' histograms. It is normally near 0, and near 1
    when a source switches currency or scale. Both valid and invalid rows are included.
    """

    def bucketize_numeric_columns(feed: Feed, df: DataFrame) -> DataFrame:
        numeric_cols = [
            field.name
            for field in feed.schema
            if isinstance(field.dataType, NumericType)
        ]
        unpivoted_df = _with_feed_month(df).unpivot(
            "feed_month", numeric_cols, "column_name", "number"
        )
        return unpivoted_df.select(
            "column_name", "feed_month", _histogram_bucket(col("number")).alias("band")
        )

    group_cols = ["feed", "column_name", "feed_month"]
    histogram = map_from_entries(collect_list(struct("band", "count")))
    histograms_df = (
        Tables(spark, data_dir)
        .for_each_feed(bucketize_numeric_columns)
        .groupBy(*group_cols, "band")
        .count()
        .groupBy(*group_cols)
        .agg(F.sum("count").alias("row_count"), histogram.alias("counts"))
        .withColumn(
            "shares",
            transform_values("counts", lambda _, count: count / col("row_count")),
        )
    )
    month_window = Window.partitionBy("feed", "column_name").orderBy("feed_month")
    share_diffs = map_zip_with(
        "shares",
        "earlier",
        lambda _, curr, prev: F.abs(zeroifnull(curr) - zeroifnull(prev)),
    )
    return histograms_df.withColumn("earlier", lag("shares").over(month_window)).select(
        *group_cols,
        "row_count",
        lag("feed_month").over(month_window).alias("previous_month"),
        (
            aggregate(map_values(share_diffs), lit(0.0), lambda acc, x: acc + x) / 2
        ).alias("drift"),
    )


def _with_feed_month(df: DataFrame) -> DataFrame:
    return df.withColumn("feed_month", month_start("feed_date")).drop("feed_date")


def _histogram_bucket(value: Column) -> Column:
    """Return the log-scale bucket of a value. Doubles span about 630 powers of ten, which bounds the histogram size."""
    return (
        when(value.isNull(), "missing")
        .when(~is_finite(value), "not finite")
        .when(value <= 0, "not positive")
        .otherwise(
            rint(log10(value) * BUCKETS_PER_POWER_OF_TEN).cast("int").cast("string")
        )
    )
