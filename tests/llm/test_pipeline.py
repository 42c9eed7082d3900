import numpy as np
from pyspark.sql.functions import length, lit
from tokenizers import Tokenizer

from corpus_pipeline import STAGES, run
from stayflow.llm.frames import checkpoint
from stayflow.llm.queries import PACKING_TOKENIZER
from stayflow.llm.tokenization import resolve_tokenizer_path
from tests.llm.corpus import (
    apply_random_edits,
    make_df,
    generate_text,
    read_stored_rows,
    write_corpus,
)
from tests.llm.test_toxicity import TOXIC_WORDS, make_labelled_docs


def test_each_stage_removes_only_targeted_content(spark, tmp_path):
    background_rows, labels = make_labelled_docs(160)
    original = generate_text(7001, 200)
    passage = generate_text(7002, 60)
    benchmark_item = generate_text(7003, 30)
    injected_rows = [
        (1001, f"{generate_text(7004, 50)} {TOXIC_WORDS[0]}"),
        *[
            (1002, original),
            (1002, original),
            (1003, original),
            (1004, apply_random_edits(original, 2, 0)),
        ],
        *[
            (1005, f"{generate_text(7005, 80)} {passage}"),
            (1006, f"{passage} {generate_text(7006, 80)}"),
        ],
        (
            1007,
            f"{generate_text(7007, 40)} {apply_random_edits(benchmark_item, 1, 0)} {generate_text(7008, 40)}",
        ),
        *[(1008, None), (1009, ""), (1010, ""), (None, generate_text(7009, 20))],
    ]
    data_dir = write_corpus(tmp_path, labels=labels, benchmark=[(1, benchmark_item)])
    extra_columns = {
        "n_chars": length("text"),
        "score": lit(None).cast("int"),
        "removed_spans": lit("mine"),
    }
    docs_df = make_df(spark, background_rows + injected_rows).withColumns(extra_columns)
    input_dtypes = docs_df.dtypes
    dropped_ids_by_stage = {}
    for stage_name, stage in STAGES[:-1]:
        input_ids, docs_df = {row.doc_id for row in docs_df.collect()}, checkpoint(
            stage(spark, docs_df, data_dir)
        )
        dropped_ids_by_stage[stage_name] = input_ids - {
            row.doc_id for row in docs_df.collect()
        }
        assert docs_df.dtypes == input_dtypes
    assert dropped_ids_by_stage == {
        "toxicity": {1001, *(doc_id for doc_id, toxic in labels if toxic)},
        "near_duplicates": {1003, 1004},
        "substring_dedup": set(),
        "decontamination": {1007},
    }
    output_by_id = {row.doc_id: row for row in docs_df.collect()}
    assert [
        doc_id
        for doc_id, text in background_rows + injected_rows
        if doc_id in output_by_id and output_by_id[doc_id].text != text
    ] == [1006]
    assert (output_by_id[1006].n_chars, output_by_id[1006].removed_spans) == (
        len(output_by_id[1006].text),
        "mine",
    )

    sequences = STAGES[-1][1](spark, docs_df, data_dir).orderBy("start").collect()
    assert {row.doc_id for row in sequences} == output_by_id.keys() - {None}
    token_ids = np.frombuffer(
        b"".join(row.ids for row in sequences if row.doc_id == 1006), "<u4"
    ).tolist()
    assert (
        Tokenizer.from_file(resolve_tokenizer_path(PACKING_TOKENIZER)).decode(
            token_ids[:-1]
        )
        == output_by_id[1006].text
    )


def test_end_to_end_run_keeps_most_documents(spark, any_corpus):
    all_ids = {doc["doc_id"] for doc in read_stored_rows(any_corpus, "documents")}
    packed_ids = {
        row.doc_id for row in run(spark, any_corpus).select("doc_id").collect()
    }
    assert packed_ids <= all_ids and len(packed_ids) >= 0.6 * len(all_ids)
