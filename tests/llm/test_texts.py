import numpy as np
import pyarrow as pa
from pyspark.sql.functions import col, length, lit, spark_partition_id

from stayflow.llm.frames import deduplicate_by_key, split_by_hash, map_groups
from stayflow.llm.texts import Texts
from tests.compare import assert_rows_equal
from tests.llm.corpus import EDGE_CASE_TEXTS, make_df, generate_text, split_words


def test_word_hashes_are_consistent_and_collision_free():
    similar_words = "a a\0 a\0\0 abcdefgh abcdefghi 12345678abcdefghABCDEFGH1 12345678 abcdefgh12345678 12345678abcdefgh"
    texts = [*EDGE_CASE_TEXTS, similar_words, "ends", "starts", generate_text(1, 3000)]
    words = Texts.of(texts).words()
    expected = [word for text in texts for word in split_words(text)]
    assert words.counts.tolist() == [len(split_words(text)) for text in texts]
    assert (
        len(set(zip(expected, words.hashes)))
        == len(set(expected))
        == len(np.unique(words.hashes))
    )


def test_chunks_contain_each_text_intact_exactly_once():
    strings = pa.array(["skipped", *EDGE_CASE_TEXTS, None, ""]).slice(1)
    chunks = list(Texts.of(strings).portions(1000))
    assert len(chunks) > 1
    assert [text for _, texts in chunks for text in texts] == [
        text or "" for text in strings.to_pylist()
    ]
    assert [row_slice.stop - row_slice.start for row_slice, _ in chunks] == [
        len(texts) for _, texts in chunks
    ]


def test_deduplicate_by_key_keeps_max_text_per_id(spark):
    docs_df = make_df(
        spark, [(1, "a"), (1, "b"), (1, None), (2, None), (2, None), (None, "c")]
    ).withColumn("row", lit(7))
    assert_rows_equal(deduplicate_by_key(docs_df), [(1, "b", 7), (2, None, 7)])


def test_split_by_hash_covers_all_rows(spark):
    docs_df = make_df(spark, [(i, "ten bytes.") for i in range(30)])
    blocks = split_by_hash(docs_df, length("text"), 100)
    assert len(blocks) == 3
    assert sorted(row.doc_id for block in blocks for row in block.collect()) == list(
        range(30)
    )


def test_map_groups_distributes_buckets_evenly_in_one_shuffle(spark, capsys):
    df = spark.range(90).select((col("id") % 9).cast("int").alias("address"))
    sizes_df = map_groups(
        df, lambda bucket: pa.record_batch({"size": [len(bucket)]}), "size long"
    )
    sizes_df.explain()
    assert capsys.readouterr().out.count("Exchange") == 1
    assert_rows_equal(
        sizes_df.groupBy(spark_partition_id()).sum("size"), [(0, 30), (1, 30), (2, 30)]
    )
