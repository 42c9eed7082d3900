"""Versioned Parquet tables. Each commit adds a numbered folder, so a failed write never corrupts existing data.

Concurrent writers are not supported.
"""

import json
from collections.abc import Collection, Iterable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import col
from pyspark.sql.types import StructType

from stayflow.sources.literals import create_empty_df
from stayflow.storage import Storage, base_name, join, new_run_id

COMMIT_MARKER = "_COMMITTED"
METADATA_FILE = "_note.json"
PARTITION_COLUMN = "part"


@dataclass(frozen=True)
class VersionedTable:
    """A table of immutable, numbered version folders. A version becomes visible once its commit marker exists.

    With ``partition_by``, each version has one subfolder per value of that column, which allows partition pruning.
    Partition files are sorted by ``sort_by``, so that filters on those columns can skip row groups.
    """

    spark: SparkSession
    folder: str
    schema: StructType
    partition_by: str | None = None
    sort_by: tuple[Column | str, ...] = ()

    def committed(self, before: int | None = None) -> dict[int, str]:
        """Map committed versions to their paths in ascending order, optionally only those below ``before``."""
        paths = (
            marker.parent
            for marker in Storage(self.spark).glob(
                join(self.folder, "*", COMMIT_MARKER)
            )
        )
        versions = sorted(
            (int(base_name(path).partition("-")[0]), path) for path in paths
        )
        return {
            version: path
            for version, path in versions
            if before is None or version < before
        }

    def next_number(self) -> int:
        return max(self.committed(), default=-1) + 1

    def commit(
        self,
        version: int,
        df: DataFrame,
        note: dict | None = None,
        replaces: Collection = (),
    ) -> str:
        """Write ``df`` and the optional ``note`` metadata as ``version``, and return its path.

        The partitions in ``replaces`` get a subfolder even if they are now empty. A replayed streaming batch
        commits the same version again; only the later of the two folders is ever read.
        """
        storage = Storage(self.spark)
        path = join(self.folder, f"{version:010d}-{new_run_id()}")
        df = df.select(*self.schema.names)
        if self.partition_by:
            rebalanced_df = df.withColumn(
                PARTITION_COLUMN, col(self.partition_by)
            ).hint("rebalance", PARTITION_COLUMN)
            rebalanced_df.sortWithinPartitions(
                PARTITION_COLUMN, *self.sort_by
            ).write.partitionBy(PARTITION_COLUMN).parquet(path)
        else:
            df.write.parquet(path)
        for name in {f"{PARTITION_COLUMN}={value}" for value in replaces} - set(
            storage.names(path)
        ):
            storage.make_folder(join(path, name))
        if note:
            storage.write_bytes(join(path, METADATA_FILE), json.dumps(note).encode())
        storage.make_marker(join(path, COMMIT_MARKER))
        return path

    def store(self, version: int, df: DataFrame, **commit_kwargs) -> DataFrame:
        """Commit ``df`` and read the new version back."""
        return self.read([self.commit(version, df, **commit_kwargs)])

    def note(self, before: int | None = None) -> dict:
        """Return the metadata of the latest version."""
        storage = Storage(self.spark)
        paths = [
            join(path, METADATA_FILE)
            for path in list(self.committed(before).values())[-1:]
        ]
        return (
            json.loads(storage.read_note(paths[0]))
            if paths and storage.exists(paths[0])
            else {}
        )

    def latest(
        self, before: int | None = None, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the latest version of a snapshot table, or of each partition if the table is partitioned."""
        return self.read(dict(self._folders(before, partitions)).values())

    def all(
        self, before: int | None = None, partitions: Collection | None = None
    ) -> DataFrame:
        """Read the union of all versions of an append-only table."""
        return self.read(path for _, path in self._folders(before, partitions))

    def read(self, paths: Iterable[str]) -> DataFrame:
        paths = list(paths)
        if not paths:
            return create_empty_df(self.spark, self.schema)
        return self.spark.read.schema(self.schema).parquet(
            *paths, recursiveFileLookup=True
        )

    def _folders(
        self, before: int | None, partitions: Collection | None
    ) -> list[tuple[str, str]]:
        storage = Storage(self.spark)
        version_paths = self.committed(before).values()
        if not self.partition_by:
            return [("", path) for path in version_paths]
        folders = [
            (name, join(path, name))
            for path in version_paths
            for name in storage.names(path)
        ]
        if partitions is None:
            return [
                folder
                for folder in folders
                if folder[0].startswith(f"{PARTITION_COLUMN}=")
            ]
        partition_names = {f"{PARTITION_COLUMN}={value}" for value in partitions}
        return [folder for folder in folders if folder[0] in partition_names]
