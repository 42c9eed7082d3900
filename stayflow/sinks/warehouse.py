"""Target tables for loading validated rows."""

from collections.abc import Mapping
from dataclasses import dataclass
from datetime import date
from typing import Protocol

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, lit
from pyspark.sql.types import StructField, StructType

from stayflow.catalog import create_database, create_table
from stayflow.feeds import Feed
from stayflow.functions.dates import date_in
from stayflow.schemas import DATE
from stayflow.scratch import materialize, create_scratch_dir
from stayflow.sinks.by_day import overwrite_daily_partitions
from stayflow.sources.literals import create_empty_df
from stayflow.storage import Storage, join
from stayflow.targets import Targets


class DailyTable(Protocol):
    """A table of a feed's rows, partitioned by feed date. Reloading a day overwrites its partition."""

    def write(self, df: DataFrame, day_sizes: Mapping[date, int]) -> None:
        """Write the rows for the given feed dates. Each size is an upper bound, and is zero for an empty day."""

    def prepare(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Convert validated rows to the table's schema, followed by ``extra_columns``."""

    def read(self) -> DataFrame:
        """Read all rows, with ``feed_date`` as the last column."""


@dataclass(frozen=True)
class FeedTable:
    """A feed's transformed rows in ``root/FEED``, as Parquet partitioned by ``feed_date``."""

    spark: SparkSession
    root: str
    feed: Feed

    @property
    def folder(self) -> str:
        return join(self.root, self.feed.name)

    def write(self, df: DataFrame, day_sizes: Mapping[date, int]) -> None:
        overwrite_daily_partitions(self.prepare(df), day_sizes, self.folder)

    def prepare(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        transformed_df = self.feed.transform(df)
        trailing_columns = ("feed_date", *extra_columns)
        return transformed_df.select(
            *(name for name in transformed_df.columns if name not in trailing_columns),
            *trailing_columns,
        )

    def read(self) -> DataFrame:
        Storage(self.spark).make_folder(self.folder)
        schema = self.prepare(create_empty_df(self.spark, self.feed.row_schema)).schema
        return self.spark.read.schema(schema).parquet(self.folder)


class FactTable:
    """A feed's fact table in the catalog, created in the warehouse's ``facts`` folder if it does not exist.

    The files are partitioned by feed date, but the catalog exposes only the declared columns. If a connector is
    configured, new rows are appended to it before the table is written. Connector writes cannot be rolled back.
    """

    def __init__(self, spark: SparkSession, targets: Targets, feed: Feed):
        self.spark = spark
        self.feed = feed
        self._connector = targets.connector
        self.name = f"{create_database(spark, targets.warehouse, targets.database)}.{feed.fact.table}"
        self._root = facts_folder(targets.warehouse)
        self._folder = join(self._root, feed.fact.table)
        create_table(
            spark,
            self.name,
            feed.fact.schema,
            self._folder,
            "parquet",
            recursiveFileLookup="true",
        )

    def write(self, df: DataFrame, day_sizes: Mapping[date, int]) -> None:
        facts_df = self.prepare(df)
        if self._connector:
            facts_df = materialize(facts_df)
            self._forward(facts_df.exceptAll(self.read().filter(date_in(day_sizes))))
        overwrite_daily_partitions(facts_df, day_sizes, self._folder)
        self.spark.catalog.refreshTable(self.name)

    def append(self, df: DataFrame) -> None:
        """Append rows with a null ``feed_date``, so that reloading a day does not affect them."""
        facts_df = self.prepare(df).withColumn("feed_date", lit(None).cast(DATE))
        if self._connector:
            self._forward(facts_df)
        facts_df.write.mode("append").partitionBy("feed_date").parquet(self._folder)
        self.spark.catalog.refreshTable(self.name)

    def replace(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        """Overwrite the table with ``df`` and read it back. ``extra_columns`` are stored but not in the catalog."""
        stored_df = overwrite_table(
            self.prepare(df, *extra_columns),
            self._root,
            self.feed.fact.table,
            "feed_date",
        )
        self.spark.catalog.refreshTable(self.name)
        return stored_df.drop("feed_date")

    def prepare(self, df: DataFrame, *extra_columns: str) -> DataFrame:
        column_mapping = zip(self.feed.schema.names, self.feed.fact.schema)
        fact_columns = [
            col(name).cast(field.dataType).alias(field.name)
            for name, field in column_mapping
        ]
        return self.feed.fact_transform(df).select(
            *fact_columns, "feed_date", *extra_columns
        )

    def read(self) -> DataFrame:
        schema = StructType([*self.feed.fact.schema, StructField("feed_date", DATE)])
        return self.spark.read.schema(schema).parquet(self._folder)

    def declared(self) -> DataFrame:
        """Read the table through the catalog, with only its declared columns."""
        return self.spark.table(self.name)

    def _forward(self, facts_df: DataFrame) -> None:
        writer = (
            facts_df.drop("feed_date")
            .write.mode("append")
            .format(self._connector.source)
        )
        writer.options(
            **self._connector.options_for(self.feed.name, self.feed.fact.table)
        ).save()


def facts_folder(root: str) -> str:
    return join(root, "facts")


def overwrite_table(
    df: DataFrame, root: str, name: str, *partition_by: str
) -> DataFrame:
    """Overwrite the Parquet table ``root/name`` with ``df`` and read it back. A failed write keeps the old data."""
    spark = df.sparkSession
    staging_path = join(create_scratch_dir(spark, "_staging", root), name)
    (df.hint("rebalance", *partition_by) if partition_by else df).write.partitionBy(
        *partition_by
    ).parquet(staging_path)
    Storage(spark).publish(root, {name: staging_path})
    return spark.read.schema(df.schema).parquet(join(root, name))
