"""Overwrite multiple daily partitions in a single Spark job."""

from collections.abc import Callable, Mapping
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql.functions import lit, pmod, unix_date

from stayflow.scratch import create_scratch_dir
from stayflow.storage import Storage, join

SMALL_PARTITION_ROWS = 100_000


def partition_name(day: date) -> str:
    return f"feed_date={day.isoformat()}"


def overwrite_daily_partitions(
    df: DataFrame,
    daily_row_counts: Mapping[date, int],
    output_dir: str,
    partition_name_fn: Callable[[date], str] = partition_name,
    source: str = "parquet",
    **options: str | int,
) -> None:
    """Overwrite the given days' partitions in ``output_dir`` with ``df``, leaving other partitions unchanged.

    ``daily_row_counts`` may be approximate, but a count may be zero only if that day has no rows. An empty day
    is left without a directory. Output is staged and published only after every row is written.
    """
    spark = df.sparkSession
    storage = Storage(spark)
    nonzero_counts = {
        day: row_count for day, row_count in daily_row_counts.items() if row_count
    }
    staged_paths = {}
    if nonzero_counts:
        staging_dir = create_scratch_dir(spark, "_staging", output_dir)
        writer = (
            _repartition_by_day(df, nonzero_counts)
            .write.mode("append")
            .partitionBy("feed_date")
        )
        writer.format(source).options(**options).save(staging_dir)
        staged_paths = {
            name: join(staging_dir, name) for name in storage.names(staging_dir)
        }
    storage.publish(
        output_dir,
        {
            partition_name_fn(day): staged_paths.get(partition_name(day))
            for day in daily_row_counts
        },
    )


def _repartition_by_day(
    df: DataFrame, daily_row_counts: Mapping[date, int]
) -> DataFrame:
    """Repartition by ``feed_date`` so that tasks do not each write a small file for every day.

    Small days are assigned to partitions round-robin by date and produce one file each. If any day is large, a
    rebalance hint is used instead, which splits it based on its runtime size.
    """
    if len(daily_row_counts) == 1:
        return df
    if max(daily_row_counts.values()) > SMALL_PARTITION_ROWS:
        return df.hint("rebalance", "feed_date")
    num_partitions = min(
        len(daily_row_counts), df.sparkSession.sparkContext.defaultParallelism
    )
    return df.repartitionById(
        num_partitions, pmod(unix_date("feed_date"), lit(num_partitions))
    )
