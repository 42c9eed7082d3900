"""Upserts on plain Parquet."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, struct
from pyspark.sql.types import StructField, StructType

from stayflow.functions.dates import month_start
from stayflow.operators.combine import collect_distinct_values
from stayflow.schemas import DATE
from stayflow.scratch import materialize, materialized
from stayflow.sinks.versions import VersionedTable


class KeyedTable:
    """A table with one row per key, maintained by upserts.

    Rows are partitioned by the month in which their key was first stored. A merge finds the affected partitions with
    a key-only scan, then reads and rewrites only those, so its cost depends on how late corrections arrive.
    """

    def __init__(
        self, spark: SparkSession, table_dir: str, schema: StructType, key: str
    ):
        self.key = key
        self.values = [name for name in schema.names if name != key]
        storage_schema = StructType([*schema, StructField("stored_month", DATE)])
        self._versions = VersionedTable(
            spark, table_dir, storage_schema, "stored_month"
        )

    def exists(self) -> bool:
        return bool(self._versions.committed())

    def read(self) -> DataFrame:
        return self._versions.latest().drop("stored_month")

    def note(self) -> dict:
        """Return the metadata of the latest commit."""
        return self._versions.note()

    def create(self, df: DataFrame, metadata: dict | None = None) -> None:
        """Write the initial version. ``df`` must have one row per key and a ``feed_date`` column."""
        if self.exists():
            raise FileExistsError(self._versions.folder)
        self._versions.commit(
            0, df.withColumn("stored_month", month_start("feed_date")), metadata
        )

    def merge(
        self,
        incoming: DataFrame,
        resolve: Callable[[DataFrame], DataFrame],
        deleted_keys: DataFrame | None = None,
        metadata: dict | None = None,
    ) -> DataFrame:
        """Delete the rows matching ``deleted_keys``, then upsert ``incoming``.

        ``incoming`` must have one row per key. ``resolve`` receives each incoming key with the structs ``stored``
        (null for a new key) and ``incoming``, and adds the ``merged`` struct to write. Its output is returned as
        the change log of the merge.
        """
        key, versions = self.key, self._versions
        with materialized(
            incoming.select(key, struct(*self.values).alias("incoming"))
        ) as incoming:
            deleted_keys = (
                incoming.select(key).limit(0) if deleted_keys is None else deleted_keys
            )
            keys = incoming.select(key).union(deleted_keys)
            matched_partitions = collect_distinct_values(
                versions.latest().join(keys, key, "left_semi"), "stored_month"
            )
            matched = (
                versions.latest(partitions=matched_partitions)
                .join(keys, key, "left_semi")
                .join(deleted_keys, key, "left_anti")
            )
            stored = matched.select(
                key, struct(*self.values).alias("stored"), "stored_month"
            )
            stored_month = coalesce("stored_month", month_start("incoming.feed_date"))
            changes = materialize(
                resolve(incoming.join(stored, key, "left")).withColumn(
                    "stored_month", stored_month
                )
            )

            affected_partitions = matched_partitions | collect_distinct_values(
                changes, "stored_month"
            )
            unchanged = versions.latest(partitions=affected_partitions).join(
                keys, key, "left_anti"
            )
            merged = unchanged.unionByName(
                changes.select(key, "merged.*", "stored_month")
            )
            versions.commit(
                versions.next_number(), merged, metadata, replaces=affected_partitions
            )
        return changes.drop("stored_month")
