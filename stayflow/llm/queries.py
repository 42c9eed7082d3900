"""Queries that run each operator on a directory of Parquet tables with production settings.

The tables are ``documents`` (doc_id, text, ...), ``benchmark`` (item_id, text), ``labels`` (doc_id, toxic) and
``pages`` (page_id, url, html). Each query takes the Spark session and the directory path.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    aggregate,
    coalesce,
    col,
    crc32,
    length,
    lit,
    octet_length,
    sha1,
    when,
)

from stayflow.llm.decontamination import find_leaks
from stayflow.llm.frames import TEXT_BATCH_BYTES, checkpoint, deduplicate_by_key
from stayflow.llm.jaccard import jaccard_join
from stayflow.llm.language_model import fit_language_model, score_texts
from stayflow.llm.ngrams import unigram_scores
from stayflow.llm.packing import bucket_sequences, decompose_documents
from stayflow.llm.search import build_index, search
from stayflow.llm.substring_dedup import remove_duplicate_spans
from stayflow.llm.token_counts import max_prefix_length, token_count, with_prefix_counts
from stayflow.llm.tokenization import resolve_tokenizer_path
from stayflow.llm.toxicity import fit_toxicity_model, with_toxicity_score
from stayflow.llm.url_filter import UrlRule, classify_urls
from stayflow.llm.warc import read_warc, write_warc
from stayflow.operators.combine import lookup_join
from stayflow.scratch import create_scratch_dir
from stayflow.sources.landing import get_max_partition_bytes
from stayflow.sources.tables import parquet_file_name
from stayflow.storage import Storage, join

CONTEXT_TOKENS = 2048
COUNTING_TOKENIZER = "word_bpe_49k.json"
PACKING_TOKENIZER = "byte_bpe_50k.json"
EOD_TOKEN_ID = 1

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, sf_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(join(sf_dir, parquet_file_name(name)))


def read_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Read ``documents``, repartitioning a single small file so that costly text processing is not left to one task."""
    docs = read_table(spark, sf_dir, "documents")
    entry = Storage(spark).entry(join(sf_dir, parquet_file_name("documents")))
    is_single_split = not entry.is_folder and entry.size <= get_max_partition_bytes(
        spark
    )
    n_partitions = min(
        entry.size // TEXT_BATCH_BYTES, spark.sparkContext.defaultParallelism
    )
    return (
        docs.repartition(n_partitions, "doc_id")
        if is_single_split and n_partitions > 1
        else docs
    )


def in_fold(fold: int) -> Column:
    """Return a predicate that is true when ``doc_id`` hashes to the given fold, out of five."""
    return crc32(col("doc_id").cast("string").cast("binary")) % 5 == fold


def benchmark_leaks(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Find documents containing an exact or near match of a benchmark item, with one row per document and item."""
    return find_leaks(
        read_documents(spark, sf_dir), read_table(spark, sf_dir, "benchmark")
    )


def document_token_counts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's byte and token counts, whether it exceeds the context, and how many characters fit."""
    with_counts = with_prefix_counts(
        read_documents(spark, sf_dir), resolve_tokenizer_path(COUNTING_TOKENIZER)
    )
    return with_counts.select(
        "doc_id",
        coalesce(octet_length("text"), lit(0)).cast("long").alias("n_bytes"),
        token_count().alias("n_tokens"),
        (token_count() > CONTEXT_TOKENS).alias("over_limit"),
        max_prefix_length(CONTEXT_TOKENS).cast("long").alias("chars_within_limit"),
    )


def documents_without_repeats(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Remove spans that appear in an earlier document. Return the remaining text, removed spans and their size."""
    deduplicated = remove_duplicate_spans(
        read_documents(spark, sf_dir).select("doc_id", "text")
    )
    removed_bytes = aggregate(
        "removed_spans",
        lit(0).cast("long"),
        lambda acc, span: acc + span.stop - span.start,
    )
    return deduplicated.withColumn("removed_bytes", removed_bytes)


def archived_pages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Round-trip all pages through WARC files and return the payload metadata read back for each page."""
    warc_dir = create_scratch_dir(spark, "stayflow-warc")
    write_warc(read_table(spark, sf_dir, "pages"), warc_dir)
    headers = col("headers")
    records = read_warc(spark, warc_dir).select(
        headers["page-id"].cast("long").alias("page_id"),
        headers["warc-type"].alias("record_type"),
        coalesce(headers["warc-refers-to"], headers["warc-record-id"]).alias(
            "payload_record"
        ),
        length("payload").cast("long").alias("payload_bytes"),
        sha1("payload").alias("payload_digest"),
    )
    records = checkpoint(records)
    responses = (
        records.filter("record_type = 'response'")
        .drop("record_type")
        .withColumnRenamed("page_id", "holder")
    )
    resolved = lookup_join(
        records.select("page_id", "record_type", "payload_record"),
        responses,
        "payload_record",
    )
    refers_to = when(col("record_type") == "revisit", col("holder")).alias("refers_to")
    return resolved.select(
        "page_id", "payload_bytes", "payload_digest", "record_type", refers_to
    )


def toxicity_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Score each document's toxicity with a model trained without the labels of the ``held_out`` fold."""
    docs = read_documents(spark, sf_dir)
    model = fit_toxicity_model(
        docs, read_table(spark, sf_dir, "labels").filter(~in_fold(0))
    )
    predicted = (col("score") >= 0.5).cast("int").alias("predicted")
    return with_toxicity_score(docs, model).select(
        "doc_id", in_fold(0).alias("held_out"), "score", predicted
    )


def packed_pieces(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return the document piece in each training sequence, with a checksum in place of its token ids."""
    docs = read_documents(spark, sf_dir)
    pieces = decompose_documents(
        docs, resolve_tokenizer_path(PACKING_TOKENIZER), EOD_TOKEN_ID, CONTEXT_TOKENS
    )
    return bucket_sequences(
        pieces.select(
            "doc_id", "start", "length", crc32("ids").alias("ids_crc32"), "doc_tokens"
        )
    )


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's log10 probability under trigram and unigram models fit without the ``held_out`` fold."""
    docs = deduplicate_by_key(read_documents(spark, sf_dir).select("doc_id", "text"))
    train_docs = docs.filter(~in_fold(1))
    trigram_scores = checkpoint(score_texts(docs, fit_language_model(train_docs)))
    joined = trigram_scores.join(unigram_scores(docs, train_docs), "doc_id").withColumn(
        "held_out", in_fold(1)
    )
    return joined.select(
        "doc_id",
        "held_out",
        "n_tokens",
        "n_known",
        "train_tokens",
        "base_score",
        "score",
    )


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Use every 100th document's full text as a query and return its top 10 matches, including the document itself."""
    docs = read_documents(spark, sf_dir)
    queries = docs.filter(col("doc_id") % 100 == 0).select(
        col("doc_id").alias("query_id"), "text"
    )
    return search(build_index(docs), queries, k=10)


def near_duplicate_links(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and link count (5-word shingles, Jaccard threshold 0.75)."""
    return jaccard_join(read_documents(spark, sf_dir))


def url_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Classify each page's URL as allowed or blocked using ``URL_RULES``, falling back to a model trained on them."""
    classified = classify_urls(
        read_table(spark, sf_dir, "pages").select("page_id", "url"), URL_RULES
    )
    return classified.select(
        "page_id", "host", "path", "rule", "verdict", "log_ratio", "block_probability"
    )
