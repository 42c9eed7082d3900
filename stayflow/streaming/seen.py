"""Table-backed deduplication state for streams. It needs no watermark, so late data is never dropped."""

from collections.abc import Callable, Collection
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.types import StructField, StructType

from stayflow.functions.dates import date_in, month_start
from stayflow.operators.combine import collect_distinct_values, lookup_join
from stayflow.operators.transforms import unchanged
from stayflow.schemas import DATE
from stayflow.sinks.versions import VersionedTable


class SeenRowStore:
    """Stores the distinct rows seen across a stream's micro-batches. Rows must have a ``feed_date``.

    Data is partitioned by batch and month, and sorted by date within each partition. A lookup by date prunes other
    months and skips the row groups of other dates, so a batch's cost depends only on the dates it covers. Rows are
    clustered by ``cluster_columns`` first, so filters on those columns also benefit from row group skipping.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        schema: StructType,
        *cluster_columns: Column
    ):
        self._columns = schema.names
        table_schema = StructType([*schema, StructField("month", DATE)])
        self._versions = VersionedTable(
            spark,
            folder,
            table_schema,
            "month",
            sort_by=(*cluster_columns, "feed_date"),
        )

    def add(
        self,
        batch_df: DataFrame,
        batch_id: int,
        observe: Callable[[DataFrame], DataFrame] = unchanged,
    ) -> DataFrame:
        """Store and return the distinct rows of ``batch_df`` that did not appear in any earlier batch.

        Use ``observe`` to collect metrics on those rows as they are written.
        """
        new_df = batch_df.select(*self._columns).distinct()
        if batch_id:
            seen_df = self.before(
                batch_id, collect_distinct_values(batch_df, "feed_date")
            )
            new_df = lookup_join(new_df, seen_df, *self._columns, how="left_anti")
        return self._versions.store(
            batch_id, observe(new_df).withColumn("month", month_start("feed_date"))
        ).drop("month")

    def before(self, batch_id: int, dates: Collection[date]) -> DataFrame:
        """Return the rows for the given feed dates from batches before ``batch_id``."""
        return (
            self._versions.all(batch_id, {day.replace(day=1) for day in dates})
            .filter(date_in(dates))
            .drop("month")
        )
