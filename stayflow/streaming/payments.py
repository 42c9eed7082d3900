"""Deduplicate the payment stream and forward each payment exactly once."""

from pyspark.sql import DataFrame, SparkSession

from stayflow.feeds import PAYMENTS
from stayflow.operators.gate import rejected
from stayflow.operators.transforms import normalize_payments
from stayflow.sinks.csv_files import LOSSLESS_CSV_OPTIONS
from stayflow.sinks.versions import VersionedTable
from stayflow.storage import join
from stayflow.streaming.base import (
    run_available_now,
    deduplicate_stream,
    foreach_batch_writer,
    read_feed_stream,
)
from stayflow.targets import Targets


def forward_new_payments(
    spark: SparkSession,
    source_dir: str,
    targets: Targets,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Append valid, previously unseen payments from ``source_dir`` and return all payments forwarded so far.

    The deduplication key is the payment ID, booking ID, amount and lowercased method. Duplicates can arrive
    arbitrarily late, so there is no watermark and every payment stays in the state store. Invalid rows are written
    to the ``payments-stream`` quarantine folder.
    """
    forwarded_table = VersionedTable(
        spark, join(targets.warehouse, "unique_payments"), PAYMENTS.schema
    )
    payments_df = read_feed_stream(spark, PAYMENTS, source_dir, files_per_batch)
    valid_df = normalize_payments(payments_df.filter(PAYMENTS.is_valid())).drop(
        "feed_date"
    )
    quarantine_writer = rejected(payments_df, PAYMENTS.rules).writeStream.format("csv")
    run_available_now(
        spark,
        targets,
        unique_payments=foreach_batch_writer(
            deduplicate_stream(valid_df),
            lambda batch_df, batch_id: forwarded_table.commit(batch_id, batch_df),
        ),
        invalid_payments=quarantine_writer.options(
            **LOSSLESS_CSV_OPTIONS, path=join(targets.quarantine, "payments-stream")
        ),
    )
    return forwarded_table.all()
