"""Five-stage pipeline that turns raw documents into training sequences.

Each stage takes the Spark session, the previous stage's output, and the directory of stored tables. All stages
except the last preserve the columns of ``documents``.
"""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, size, when

from stayflow.llm.decontamination import drop_contaminated
from stayflow.llm.frames import checkpoint, unique_column_name
from stayflow.llm.jaccard import drop_near_duplicates
from stayflow.llm.packing import bucket_sequences, decompose_documents
from stayflow.llm.queries import (
    CONTEXT_TOKENS,
    EOD_TOKEN_ID,
    PACKING_TOKENIZER,
    read_documents,
    read_table,
)
from stayflow.llm.substring_dedup import remove_duplicate_spans
from stayflow.llm.tokenization import resolve_tokenizer_path
from stayflow.llm.toxicity import drop_toxic, fit_toxicity_model
from stayflow.scratch import release_materialized


def without_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents flagged as toxic by a classifier trained on ``labels``. Keep all if there are no labels."""
    return drop_toxic(
        docs, fit_toxicity_model(docs, read_table(spark, sf_dir, "labels"))
    )


def without_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the lowest-id document per near-duplicate group. Texts with no words and rows with a null id are kept."""
    return drop_near_duplicates(docs)


def without_repeated_passages(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Remove spans duplicated from an earlier document, update ``n_chars``, and drop documents left empty.

    Texts that were already null or empty are kept, as are rows with a null id.
    """
    spans_column = unique_column_name(docs, "removed_spans")
    deduped_df = remove_duplicate_spans(docs, spans_column=spans_column)
    has_removed_spans = size(spans_column) > 0
    if "n_chars" in docs.columns:
        deduped_df = deduped_df.withColumn(
            "n_chars", when(has_removed_spans, length("text")).otherwise(col("n_chars"))
        )
    return deduped_df.filter(~has_removed_spans | (col("text") != "")).drop(
        spans_column
    )


def without_benchmark_leaks(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Drop documents that contain a ``benchmark`` item. Null and empty texts never match."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def as_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row of token ``ids`` per training sequence. Null or empty text yields one end-of-document token."""
    return bucket_sequences(
        decompose_documents(
            docs,
            resolve_tokenizer_path(PACKING_TOKENIZER),
            EOD_TOKEN_ID,
            CONTEXT_TOKENS,
        )
    )


STAGES = [
    ("toxicity", without_toxic),
    ("near_duplicates", without_near_duplicates),
    ("substring_dedup", without_repeated_passages),
    ("decontamination", without_benchmark_leaks),
    ("packing", as_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``, checkpointing each stage's output to Parquet."""
    docs = read_documents(spark, sf_dir)
    for _, stage in STAGES:
        previous_docs = docs
        docs = checkpoint(stage(spark, docs, sf_dir))
        release_materialized(previous_docs)
    return docs
