"""Helpers for running NumPy and Arrow code on DataFrames, in size-bounded batches and across shuffles."""

from collections.abc import Callable, Iterable, Iterator
from contextlib import ExitStack, contextmanager

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, GroupedData, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    lit,
    max_by,
    pmod,
    struct,
    xxhash64,
)

from stayflow.llm.arrays import to_binary_array, find_run_offsets
from stayflow.llm.texts import Texts
from stayflow.scratch import materialize
from stayflow.session import default_settings
from stayflow.tasks import ship_package

TEXT_BATCH_BYTES = 1 << 20
ENTRIES_PER_BUCKET = 1 << 20
MAX_BROADCAST_BYTES = 32 << 20

ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"

Batches = Iterator[pa.RecordBatch]


def deduplicate_by_key(
    rows: DataFrame, key: str = "doc_id", order_by: str = "text"
) -> DataFrame:
    """Return one row per non-null ``key``, keeping a row with the greatest ``order_by`` value.

    The duplicate check shuffles only the keys, so input with unique keys avoids a full shuffle.
    """
    non_null_df = rows.filter(col(key).isNotNull())
    if (
        non_null_df.groupBy(key)
        .agg(count("*").alias("rows"))
        .filter("rows > 1")
        .count()
        == 0
    ):
        return non_null_df
    max_row = max_by(struct("*"), coalesce(order_by, lit("")))
    return non_null_df.groupBy(key).agg(max_row.alias("row")).select("row.*")


def unique_column_name(rows: DataFrame, name: str) -> str:
    existing_names = {column.lower() for column in rows.columns}
    while name.lower() in existing_names:
        name += "_"
    return name


def checkpoint(rows: DataFrame) -> DataFrame:
    """Materialize ``rows`` to shared storage and immediately clean up their shuffle files."""
    with default_settings(
        rows.sparkSession,
        {"spark.sql.classic.shuffleDependency.fileCleanup.enabled": "true"},
    ):
        return materialize(rows)


def total(rows: DataFrame, column: Column | str) -> int:
    return rows.agg(F.sum(column)).first()[0] or 0


def apply_join_hint(lookup_df: DataFrame, row_bytes: Column) -> DataFrame:
    """Add a join hint to a materialized ``lookup_df`` that will be joined with full document texts.

    Up to ``MAX_BROADCAST_BYTES``, use a broadcast join to avoid shuffling the texts. Above that, use a shuffle
    hash join, which shuffles the texts but does not sort them.
    """
    return lookup_df.hint(
        "broadcast"
        if total(lookup_df, row_bytes) <= MAX_BROADCAST_BYTES
        else "shuffle_hash"
    )


@contextmanager
def temporary_broadcasts(
    spark: SparkSession,
) -> Iterator[Callable[[object], Broadcast]]:
    """Yield a function that creates broadcast variables, which are destroyed on exit.

    Results that depend on them must be materialized inside the ``with`` block.
    """
    with ExitStack() as stack:

        def broadcast(value: object) -> Broadcast:
            broadcast_var = spark.sparkContext.broadcast(value)
            stack.callback(broadcast_var.destroy)
            return broadcast_var

        yield broadcast


def _configure_session(spark: SparkSession) -> None:
    """Ship the package to executors and set a small Arrow batch size, unless one is already configured.

    The executor JVM allocates Arrow batches off-heap and retains the memory used by the largest ones.
    """
    ship_package(spark)
    if spark.conf.get(ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_CONF, TEXT_BATCH_BYTES * 15 // 16)


def make_text_udf(
    spark: SparkSession, func: Callable[[Texts], pa.Array], return_type: str
) -> Callable[..., Column]:
    """Create an Arrow UDF that returns one value per text. ``func`` receives about 1 MB of text per call."""
    _configure_session(spark)

    def process_texts(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for strings in batches:
            for _, texts in Texts.of(strings).portions(TEXT_BATCH_BYTES):
                yield func(texts)
        _release_unused_memory()

    # Mark as nondeterministic so the optimizer does not duplicate the call in every filter on its result.
    return arrow_udf(process_texts, return_type).asNondeterministic()


def map_batches(
    rows: DataFrame, task: Callable[[Batches], Iterable[pa.RecordBatch]], schema: str
) -> DataFrame:
    _configure_session(rows.sparkSession)

    def process_batches(batches: Batches) -> Batches:
        _release_unused_memory()
        for result in task(batches):
            chunk_rows = max(1, len(result) * TEXT_BATCH_BYTES // max(result.nbytes, 1))
            yield from (
                result[start : start + chunk_rows]
                for start in range(0, len(result), chunk_rows)
            )
        _release_unused_memory()

    return rows.mapInArrow(process_batches, schema)


def iter_text_batches(
    batches: Batches, max_bytes: int
) -> Iterator[tuple[pa.RecordBatch, Texts]]:
    """Yield a task's rows and their ``text`` in batches of about ``max_bytes``, regardless of input batch size."""

    def flush(buffer: list[pa.RecordBatch]) -> Iterator[tuple[pa.RecordBatch, Texts]]:
        rows = pa.concat_batches(buffer)
        buffer.clear()
        return (
            (rows[row_slice], texts)
            for row_slice, texts in Texts.of(rows["text"]).portions(max_bytes)
        )

    buffer = []
    for batch in batches:
        if buffer and sum(rows["text"].nbytes for rows in (*buffer, batch)) > max_bytes:
            yield from flush(buffer)
        buffer.append(batch)
    if buffer:
        yield from flush(buffer)


def _release_unused_memory() -> None:
    """Return unused memory to the OS, so a reused worker does not carry one stage's peak usage into the next."""
    pa.default_memory_pool().release_unused()
    pa.system_memory_pool().release_unused()


def map_documents(
    docs: DataFrame,
    func: Callable[[np.ndarray, Texts], pa.RecordBatch],
    schema: str,
    batch_bytes: int = TEXT_BATCH_BYTES,
) -> DataFrame:
    """Apply ``func`` to the ids and texts of each batch of documents. Ids must not be null."""

    def process_documents(batches: Batches) -> Batches:
        return (
            func(rows["doc_id"].to_numpy(), texts)
            for rows, texts in iter_text_batches(batches, batch_bytes)
        )

    return map_batches(
        docs.select(col("doc_id").cast("long"), "text"), process_documents, schema
    )


def map_groups(
    rows: DataFrame, func: Callable[[pa.Table], pa.RecordBatch], schema: str
) -> DataFrame:
    """Group ``rows`` by ``address`` and apply ``func`` to each group. The caller must keep group sizes bounded."""
    _configure_session(rows.sparkSession)

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(group)])

    return _group_by_address(rows).applyInArrow(process_group, schema)


def map_cogroups(
    left: DataFrame,
    right: DataFrame,
    func: Callable[[pa.Table, pa.Table], pa.RecordBatch],
    schema: str,
) -> DataFrame:
    """Like ``map_groups``, but cogroup two DataFrames by ``address``. Either side of a cogroup may be empty."""
    _configure_session(left.sparkSession)

    def process_cogroup(left_group: pa.Table, right_group: pa.Table) -> pa.Table:
        return pa.Table.from_batches([func(left_group, right_group)])

    return (
        _group_by_address(left)
        .cogroup(_group_by_address(right))
        .applyInArrow(process_cogroup, schema)
    )


def _group_by_address(rows: DataFrame) -> GroupedData:
    """Group by ``address``, assigning bucket ids (addresses of type int) to partitions round-robin.

    Hash partitioning on so few keys would cause heavy partition skew.
    """
    if dict(rows.dtypes)["address"] == "int":
        rows = rows.repartitionById(
            _get_shuffle_partitions(rows.sparkSession), "address"
        )
    return rows.groupBy("address")


def _get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def choose_num_buckets(spark: SparkSession, num_entries: int) -> int:
    """Return a bucket count high enough that each bucket fits in task memory and every shuffle partition is used."""
    return max(-(-num_entries // ENTRIES_PER_BUCKET), _get_shuffle_partitions(spark))


def assign_buckets(hashes: np.ndarray, num_buckets: int) -> np.ndarray:
    """Map hashes to equal-width range buckets, so sorting by hash also sorts by bucket."""
    return ((hashes >> 32) * np.uint64(num_buckets) >> 32).astype(np.int32)


def pack_by_address(addresses: np.ndarray, **columns: np.ndarray) -> pa.RecordBatch:
    """Pack each run of equal ``addresses`` into one row, storing each column's slice as a binary value.

    Packed rows add little shuffle overhead to the raw data, whereas one row per entry costs several times as
    much.
    """
    offsets = find_run_offsets(addresses)
    packed_columns = {
        name: to_binary_array(values, offsets) for name, values in columns.items()
    }
    return pa.record_batch({"address": addresses[offsets[:-1]], **packed_columns})


def split_by_hash(rows: DataFrame, size: Column, max_size: int) -> list[DataFrame]:
    """Split ``rows`` by hash into the fewest blocks that keep each block's total ``size`` near or under ``max_size``."""
    num_blocks = max(1, -(-total(rows, size) // max_size))
    return [
        rows.filter(pmod(xxhash64(*rows.columns), lit(num_blocks)) == block)
        for block in range(num_blocks)
    ]
