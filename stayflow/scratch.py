"""Scratch storage that is shared by all executors and survives executor loss."""

import re
import tempfile
from collections.abc import Callable, Iterator
from contextlib import ExitStack, contextmanager
from pathlib import Path
from weakref import WeakKeyDictionary

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession

from stayflow.storage import Storage, join, new_run_id

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"

_MATERIALIZED_DIRS: WeakKeyDictionary[DataFrame, str] = WeakKeyDictionary()


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory. Only local mode may fall back to the system temp directory."""
    sc = spark.sparkContext
    checkpoint_dir = spark.conf.get(CHECKPOINT_DIR_KEY, None) or sc.getCheckpointDir()
    if checkpoint_dir:
        return checkpoint_dir
    if not re.fullmatch(r"local(\[.*\])?", sc.master):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR_KEY} to a folder that all executors share"
        )
    return Path(tempfile.gettempdir()).as_uri()


def create_scratch_dir(
    spark: SparkSession, prefix: str, parent_dir: str | None = None
) -> str:
    """Create an empty directory unique to this application, under the checkpoint directory by default.

    It is deleted when the application exits, so use it only for intermediate data.
    """
    storage = Storage(spark)
    scratch_dir = join(
        parent_dir or get_checkpoint_dir(spark), f"{prefix}-{new_run_id()}"
    )
    storage.make_folder(scratch_dir)
    file_system, hadoop_path = storage.resolve(scratch_dir)
    file_system.deleteOnExit(hadoop_path)
    return scratch_dir


def materialize(rows: DataFrame) -> DataFrame:
    """Write ``rows`` to a scratch directory as Parquet and return a DataFrame that reads them back.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate size
    statistics, so a later join broadcasts the data if it is small and shuffles it otherwise.
    """
    spark = rows.sparkSession
    scratch_dir = create_scratch_dir(spark, "stayflow-rows")
    rows.write.mode("append").parquet(scratch_dir)
    materialized_df = spark.read.schema(rows.schema).parquet(scratch_dir)
    _MATERIALIZED_DIRS[materialized_df] = scratch_dir
    return materialized_df


def release_materialized(*dfs: DataFrame) -> None:
    """Delete the directories that ``materialize`` created for these DataFrames. They must not be read afterwards."""
    for df in dfs:
        if scratch_dir := _MATERIALIZED_DIRS.pop(df, None):
            file_system, hadoop_path = Storage(df.sparkSession).resolve(scratch_dir)
            file_system.cancelDeleteOnExit(hadoop_path)
            file_system.delete(hadoop_path, True)


@contextmanager
def materialized(rows: DataFrame) -> Iterator[DataFrame]:
    """Materialize ``rows`` for the duration of a ``with`` block."""
    materialized_df = materialize(rows)
    try:
        yield materialized_df
    finally:
        release_materialized(materialized_df)


@contextmanager
def temporary_caches() -> Iterator[Callable[[DataFrame], DataFrame]]:
    """Yield a function that persists DataFrames to executor disk until exit. Lost partitions are recomputed."""
    with ExitStack() as stack:

        def cache(rows: DataFrame) -> DataFrame:
            stack.callback(rows.unpersist)
            return rows.persist(StorageLevel.DISK_ONLY)

        yield cache
