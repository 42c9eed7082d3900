"""A toxicity classifier over character n-grams, scaled by naive Bayes log-count ratios.

The method is from Wang and Manning, "Baselines and Bigrams" (ACL 2012). An n-gram's feature value is 0 when absent
and otherwise the log ratio of its frequency in toxic and clean texts; logistic regression is fit on these features.
Character n-grams need no word list, work in any script, and still match misspelled or concatenated insults.
"""

from dataclasses import dataclass
from functools import cached_property, partial

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.linalg import VectorUDT
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    col,
    count_if,
    lit,
    shiftrightunsigned,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import IntegerType, StructType

from stayflow.llm.arrays import (
    GOLDEN_RATIO,
    to_binary_array,
    find_sorted_matches,
    find_run_offsets,
    sigmoid,
)
from stayflow.llm.frames import (
    Batches,
    checkpoint,
    map_batches,
    map_groups,
    make_text_udf,
    iter_text_batches,
)
from stayflow.llm.texts import Texts, compute_shingle_sets
from stayflow.operators.latest import max_row_per_key
from stayflow.scratch import release_materialized

NGRAM_SIZES = (3, 5, 7, 9)
SLOT_BITS = 22
SLOTS_PER_SLICE = 1 << 15
MINHASH_SHINGLE_WORDS = 5
COUNT_BATCH_BYTES = 8 << 20
INFORMATIVE_FEATURES_SCHEMA = "key long, ratio double, evidence double"
EXAMPLES_SCHEMA = StructType().add("label", IntegerType()).add("features", VectorUDT())


def hash_ngrams(text: str) -> np.ndarray:
    """Return the 64-bit hash of every n-gram of the lowercased text, padded with a space on each side."""
    code_points = np.frombuffer(
        f" {text.lower()} ".encode("utf-32-le"), np.uint32
    ).astype(np.uint64)
    rolling_hashes = code_points * GOLDEN_RATIO
    hashes = []
    for size in range(2, max(NGRAM_SIZES) + 1):
        rolling_hashes = (rolling_hashes[:-1] + code_points[size - 1 :]) * GOLDEN_RATIO
        if size in NGRAM_SIZES:
            hashes.append(rolling_hashes)
    return np.concatenate(hashes).view(np.int64)


def _hashes_to_slots(hashes: np.ndarray) -> np.ndarray:
    return (hashes.view(np.uint64) >> (64 - SLOT_BITS)).view(np.int64)


def _build_slot_mask(slots: np.ndarray) -> np.ndarray:
    mask = np.zeros(1 << SLOT_BITS, bool)
    mask[slots] = True
    return mask


def _extract_ngrams_in_slots(slot_mask: np.ndarray, text: str) -> np.ndarray:
    """Return the text's sorted, distinct n-gram hashes whose slots are set in ``slot_mask``."""
    hashes = hash_ngrams(text)
    matches = np.sort(hashes[slot_mask.take(_hashes_to_slots(hashes))])
    return matches[find_run_offsets(matches)[:-1]]


@dataclass(frozen=True)
class ToxicityModel:
    """Linear model whose logit is ``bias`` plus the ``weights`` of the ``ngrams`` (sorted hashes) in a text."""

    ngrams: np.ndarray
    weights: np.ndarray
    bias: float

    @cached_property
    def _used_slots(self) -> np.ndarray:
        return _build_slot_mask(_hashes_to_slots(self.ngrams))

    def features(self, text: str) -> np.ndarray:
        """Return the sorted indices into ``ngrams`` of the n-grams present in the text."""
        return find_sorted_matches(
            self.ngrams, _extract_ngrams_in_slots(self._used_slots, text)
        )[1]

    def scores(self, texts: Texts) -> np.ndarray:
        return sigmoid(
            np.array([self.weights[self.features(text)].sum() for text in texts])
            + self.bias
        )


def fit_toxicity_model(
    docs: DataFrame,
    labels: DataFrame,
    max_examples: int = 50_000,
    min_evidence: float = 15.0,
    min_log_ratio: float = 0.5,
    regularization: float = 1e-3,
    max_iterations: int = 50,
) -> ToxicityModel:
    """Train on the full text of the documents listed in ``labels`` (``doc_id``, ``toxic`` 0 or 1).

    At most ``max_examples`` labeled ids are sampled by hash. Within each label, exact duplicates are reduced to one
    example and near-duplicates to a few; otherwise every n-gram of a heavily duplicated text would look informative.
    An n-gram is selected as a feature if its absolute log-count ratio is at least ``min_log_ratio`` and the G
    statistic of its association with the label is at least ``min_evidence`` (15 corresponds to p = 0.0001). Without
    this feature selection, noise from thousands of weights would accumulate in long texts.

    Null ids and labels are ignored, and an id with both labels is treated as toxic. If no features are selected, as
    with one class or no examples, every text scores the smoothed fraction of toxic examples (1/3 with no examples).
    """
    valid_labels = labels.select("doc_id", col("toxic").cast("int")).where(
        "doc_id IS NOT NULL AND toxic IN (0, 1)"
    )
    valid_labels = valid_labels.groupBy("doc_id").agg(F.max("toxic").alias("label"))
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.select("doc_id", "text").join(broadcast(sampled_labels), "doc_id")
    signature = make_text_udf(docs.sparkSession, _compute_minhashes, "long")("text")
    duplicate_groups = examples.withColumn("signature", signature).groupBy(
        "signature", "label"
    )
    examples = checkpoint(
        duplicate_groups.agg(F.max("text").alias("text")).drop("signature")
    )
    model = fit_naive_bayes(examples, min_evidence, min_log_ratio)
    if len(model.ngrams):
        vectors = _build_feature_vectors(examples, model)
        estimator = LogisticRegression(
            regParam=regularization,
            standardization=False,
            maxIter=max_iterations,
            tol=1e-4,
        )
        lr_model = estimator.fit(vectors)
        model = ToxicityModel(
            model.ngrams,
            model.weights * lr_model.coefficients.toArray(),
            lr_model.intercept,
        )
        release_materialized(vectors)
    release_materialized(examples)
    return model


def with_toxicity_score(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Add ``score``, the probability that the text as a whole is toxic.

    Rows are scored independently. A null or empty text has no n-grams, so its score depends only on the bias.
    """
    return docs.withColumn("score", _build_score_column(docs, model))


def drop_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = 0.5
) -> DataFrame:
    """Return the rows of ``docs`` that score below ``threshold``, preserving all columns."""
    return docs.where(_build_score_column(docs, model) < threshold)


def _build_score_column(docs: DataFrame, model: ToxicityModel) -> Column:
    """Build the score expression. The broadcast model has at most one weight per slot, regardless of corpus size."""
    broadcast_model = docs.sparkSession.sparkContext.broadcast(model)
    return make_text_udf(
        docs.sparkSession,
        lambda texts: pa.array(broadcast_model.value.scores(texts)),
        "double",
    )("text")


def _compute_minhashes(texts: Texts) -> pa.Array:
    """Return one MinHash value per text. Two texts match with probability equal to their Jaccard similarity."""
    shingles, offsets = compute_shingle_sets(texts, MINHASH_SHINGLE_WORDS)
    return pa.array(
        np.append(shingles.view(np.int64), 0)[offsets[:-1]], mask=np.diff(offsets) == 0
    )


def fit_naive_bayes(
    examples: DataFrame, min_evidence: float, min_log_ratio: float
) -> ToxicityModel:
    """Fit a naive Bayes model on the n-grams of ``text`` that are informative about ``label``.

    The first pass counts n-grams in a fixed-size hash table, allowing collisions. The second computes exact counts
    within the informative slots; otherwise a very long text would match features through collisions.
    """
    num_clean, num_toxic = examples.agg(
        count_if(col("label") == 0), count_if(col("label") == 1)
    ).first()
    select_features = partial(
        _select_informative_features, num_clean, num_toxic, min_evidence, min_log_ratio
    )
    examples = examples.where(lit(num_clean > 0 and num_toxic > 0))

    def select_slots(slices: pa.Table) -> pa.RecordBatch:
        doc_counts = sum(
            np.frombuffer(value.as_buffer(), np.int32) for value in slices["holders"]
        ).reshape(-1, 2)
        return select_features(
            slices["address"][0].as_py() * SLOTS_PER_SLICE + np.arange(SLOTS_PER_SLICE),
            *doc_counts.T,
        )

    def select_ngrams(batches: Batches) -> Batches:
        return (
            select_features(*(column.to_numpy() for column in batch.columns))
            for batch in batches
        )

    selected_slots = map_groups(
        map_batches(examples, _count_slots, "address int, holders binary"),
        select_slots,
        INFORMATIVE_FEATURES_SCHEMA,
    )
    broadcast_slots = examples.sparkSession.sparkContext.broadcast(
        selected_slots.toArrow()["key"].to_numpy()
    )
    counts = map_batches(
        examples,
        partial(_count_ngrams, broadcast_slots),
        "key long, label int, holders long",
    ).groupBy("key")
    counts = counts.agg(
        *(
            F.sum(when(col("label") == label, col("holders")).otherwise(0))
            for label in (0, 1)
        )
    )
    selected_ngrams = map_batches(
        counts, select_ngrams, INFORMATIVE_FEATURES_SCHEMA
    ).withColumn("slot", shiftrightunsigned("key", 64 - SLOT_BITS))
    features = (
        max_row_per_key(selected_ngrams, ["slot"], ["evidence", "key", "ratio"])
        .toArrow()
        .sort_by("key")
    )
    return ToxicityModel(
        features["key"].to_numpy(),
        features["ratio"].to_numpy(),
        np.log((num_toxic + 1) / (num_clean + 2)),
    )


def _count_slots(batches: Batches) -> Batches:
    """Yield a task's clean and toxic document counts per slot, in slices of consecutive slots."""
    doc_counts = np.zeros((1 << SLOT_BITS, 2), np.int32)
    for batch in batches:
        for label, text in zip(batch["label"].to_pylist(), Texts.of(batch["text"])):
            doc_counts[:, label][_hashes_to_slots(hash_ngrams(text))] += 1
    slice_ids = np.arange(len(doc_counts) // SLOTS_PER_SLICE + 1, dtype=np.int32)
    slices = to_binary_array(doc_counts.ravel(), 2 * SLOTS_PER_SLICE * slice_ids)
    yield from pa.table({"address": slice_ids[:-1], "holders": slices}).to_batches(16)


def _count_ngrams(slots: Broadcast, batches: Batches) -> Batches:
    slot_mask = _build_slot_mask(slots.value)
    for batch, _ in iter_text_batches(batches, COUNT_BATCH_BYTES):
        labels = batch["label"].to_numpy()
        for label in np.unique(labels):
            ngrams_per_doc = [
                _extract_ngrams_in_slots(slot_mask, text)
                for text in Texts.of(batch["text"].filter(labels == label))
            ]
            ngrams, doc_counts = np.unique(
                np.concatenate(ngrams_per_doc), return_counts=True
            )
            yield pa.record_batch(
                {
                    "key": ngrams,
                    "label": np.full(len(ngrams), label, np.int32),
                    "holders": doc_counts,
                }
            )


def _select_informative_features(
    clean: int,
    toxic: int,
    min_evidence: float,
    min_log_ratio: float,
    keys,
    in_clean,
    in_toxic,
):
    log_ratios = np.log((in_toxic + 1) / (toxic + 2)) - np.log(
        (in_clean + 1) / (clean + 2)
    )
    split_log_likelihood = _log_likelihood(in_clean, in_toxic) + _log_likelihood(
        clean - in_clean, toxic - in_toxic
    )
    g_statistic = 2 * (split_log_likelihood - _log_likelihood(clean, toxic))
    is_selected = (
        (g_statistic >= min_evidence)
        & (np.abs(log_ratios) >= min_log_ratio)
        & (in_clean + in_toxic > 0)
    )
    return pa.record_batch(
        {
            "key": keys[is_selected],
            "ratio": log_ratios[is_selected],
            "evidence": g_statistic[is_selected],
        }
    )


def _log_likelihood(count_a: np.ndarray | int, count_b: np.ndarray | int) -> np.ndarray:
    """Return the log-likelihood of two counts under their empirical proportions."""
    return sum(
        count * np.log(np.maximum(count, 1) / np.maximum(count_a + count_b, 1))
        for count in (count_a, count_b)
    )


def _build_feature_vectors(examples: DataFrame, nb_model: ToxicityModel) -> DataFrame:
    broadcast_model = examples.sparkSession.sparkContext.broadcast(nb_model)

    def vectorize(batches: Batches) -> Batches:
        model = broadcast_model.value
        for batch in batches:
            labels = batch["label"]
            for row_slice, texts in Texts.of(batch["text"]).portions(1 << 20):
                sparse_vectors = [
                    (0, len(model.ngrams), indices, model.weights[indices])
                    for indices in map(model.features, texts)
                ]
                yield pa.record_batch(
                    {
                        "label": labels[row_slice],
                        "features": pa.array(
                            sparse_vectors, to_arrow_type(VectorUDT())
                        ),
                    }
                )

    return checkpoint(map_batches(examples, vectorize, EXAMPLES_SCHEMA))
