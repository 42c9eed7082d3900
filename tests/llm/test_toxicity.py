import math

import pytest
from pyspark.sql.functions import lit

from stayflow.llm.queries import toxicity_scores
from stayflow.llm.toxicity import (
    drop_toxic,
    fit_toxicity_model,
    fit_naive_bayes,
    hash_ngrams,
    with_toxicity_score,
)
from tests.compare import assert_rows_equal
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_df,
    generate_text,
    read_stored_rows,
    write_corpus,
)

# Synthetic words used in place of real insults.
TOXIC_WORDS = ["wyxquoth", "jhuqwyx", "chyxhwuq"]


def make_labelled_docs(count: int):
    texts = [
        f"{generate_text(n, 40)} {TOXIC_WORDS[n % 3] if n % 4 == 0 else ''} {generate_text(20_000 + n, n % 50)}"
        for n in range(count)
    ]
    return list(enumerate(texts)), [(n, int(n % 4 == 0)) for n in range(count)]


@pytest.fixture(scope="module")
def model(spark):
    docs, labels = make_labelled_docs(400)
    edge_case_labels = [(None, 1), (1, None), (0, 0), (2, 0), (9999, 1)]
    return fit_toxicity_model(
        make_df(spark, [*docs, docs[0], (None, "x")]),
        make_df(spark, labels + edge_case_labels, "labels"),
    )


def test_features_are_scaled_by_log_ratio_of_class_document_frequencies(spark):
    rows = [(1, "xyz xyz"), (1, "XYZ"), (1, None), (0, "xyz"), *[(0, "abc")] * 6]
    nb_model = fit_naive_bayes(
        make_df(spark, rows).withColumnRenamed("doc_id", "label"), 0.0, 0.0
    )
    assert len(nb_model.ngrams) == len({*hash_ngrams("xyz xyz"), *hash_ngrams("abc")})
    log_ratio = math.log((3 / 5) / (2 / 9))
    assert nb_model.weights[nb_model.features("xyz")] == pytest.approx(
        [log_ratio] * len(hash_ngrams("xyz"))
    )


def test_detects_toxic_words_case_insensitively_and_at_end_of_long_text(spark, model):
    long_text = generate_text(9000, 200_000)
    clean_texts = [*EDGE_CASE_TEXTS[:9], long_text, generate_text(9001, 50)]
    toxic_texts = [
        f"{long_text} {TOXIC_WORDS[0]}",
        TOXIC_WORDS[1].upper(),
        f"you{TOXIC_WORDS[2]}s!",
    ]
    docs_df = make_df(
        spark, [(None, text) for text in clean_texts + toxic_texts]
    ).withColumn("score", lit("mine"))
    assert_rows_equal(
        drop_toxic(docs_df, model), [(None, text, "mine") for text in clean_texts]
    )
    scores = {
        row.text: row.score for row in with_toxicity_score(docs_df, model).collect()
    }
    assert scores[None] == scores[""] == pytest.approx(1 / (1 + math.exp(-model.bias)))


@pytest.mark.parametrize(
    "labels, score", [([], 1 / 3), ([(1, 0), (2, 0)], 1 / 5), ([(1, 1), (2, 1)], 3 / 5)]
)
def test_falls_back_to_smoothed_prior_with_fewer_than_two_classes(spark, labels, score):
    docs_df = make_df(spark, [(1, "one"), (2, None)])
    fitted_model = fit_toxicity_model(docs_df, make_df(spark, labels, "labels"))
    assert_rows_equal(
        with_toxicity_score(docs_df, fitted_model).select("score"), [(score,), (score,)]
    )


def test_training_respects_max_examples(spark):
    docs_df = make_df(spark, [(n, str(n)) for n in range(50)])
    labels_df = make_df(spark, [(n, 1) for n in range(50)], "labels")
    assert fit_toxicity_model(docs_df, labels_df, max_examples=7).bias == pytest.approx(
        math.log(8 / 2)
    )


def test_held_out_labels_do_not_affect_scores(spark, tmp_path_factory):
    docs, labels = make_labelled_docs(120)
    scores = toxicity_scores(
        spark, write_corpus(tmp_path_factory.mktemp("a"), documents=docs, labels=labels)
    ).collect()
    held_out_ids = {row.doc_id for row in scores if row.held_out}
    flipped_labels = [
        (doc_id, 1 - toxic if doc_id in held_out_ids else toxic)
        for doc_id, toxic in labels
    ]
    rescored_df = toxicity_scores(
        spark,
        write_corpus(
            tmp_path_factory.mktemp("b"), documents=docs, labels=flipped_labels
        ),
    )
    assert held_out_ids
    assert dict(rescored_df.select("doc_id", "score").collect()) == pytest.approx(
        {row.doc_id: row.score for row in scores}
    )


def test_high_recall_and_low_false_positive_rate_on_held_out_documents(
    spark, data_root
):
    data_dir = str(data_root / "sf0.1")
    labels_by_id = {
        label["doc_id"]: label["toxic"]
        for label in read_stored_rows(data_dir, "labels")
    }
    eval_rows = [
        row
        for row in toxicity_scores(spark, data_dir).collect()
        if row.held_out and row.doc_id in labels_by_id
    ]
    toxic_doc_preds, clean_doc_preds = (
        [row.predicted for row in eval_rows if labels_by_id[row.doc_id] == label]
        for label in (1, 0)
    )
    assert sum(toxic_doc_preds) > 0.8 * len(toxic_doc_preds) and sum(
        clean_doc_preds
    ) < 0.01 * len(clean_doc_preds)


def test_duplicate_texts_count_as_one_training_example(spark):
    docs_df = make_df(
        spark, [(n, generate_text(1 if n < 200 else n, 30)) for n in range(230)]
    )
    assert not len(
        fit_toxicity_model(
            docs_df, make_df(spark, [(n, int(n < 200)) for n in range(230)], "labels")
        ).ngrams
    )


def test_query_scores_every_document(spark, any_corpus):
    rows = toxicity_scores(spark, any_corpus).collect()
    assert sorted(row.doc_id for row in rows) == sorted(
        doc["doc_id"] for doc in read_stored_rows(any_corpus, "documents")
    )
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.5) for row in rows
    )
