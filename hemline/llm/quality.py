"""Grade document quality using ordinal regression on hashed text features.

Implements the cumulative-link (proportional odds) model of McCullagh, "Regression models for
ordinal data" (1980). A single weight vector scores each text, and ordered thresholds map scores to
grades: P(grade > k) = sigmoid(score - threshold[k]). The weights are fitted with an L1 penalty
(FTRL-Proximal, McMahan et al. 2013), so the thousands of uninformative terms in a long document do
not affect its score. The penalty also shrinks the few informative terms, so the model is refitted
with a lower penalty on large weights (Candès, Wakin and Boyd, "Enhancing sparsity
by reweighted l1 minimization", 2008).
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, lit, size, xxhash64

from hemline.llm.ragged import Ragged, mix
from hemline.llm.tasks import annotate
from hemline.llm.training import sigmoid, limit_by_total_size
from hemline.llm.words import Tokens, term_hashes

NUM_FEATURES = 2**20

# Added to the text length when computing frequencies, since very short texts give little evidence.
_LENGTH_SMOOTHING = 10

# Term features saturate at this relative frequency so that function words do not dominate.
_TERM_FREQUENCY_CAP = 0.01

# Word-shape frequencies are scaled to sum to about this value, the weight of a few terms.
_SHAPE_FEATURE_SCALE = 8.0

_MODEL_SCHEMA = "grades array<int>, thresholds array<double>, slots array<long>, weights array<float>"

_NUM_FIT_ROUNDS = 3
_NUM_SGD_STEPS = 1000
_BATCH_SIZE = 64
_LEARNING_RATE = 2.0
_L1_PENALTY = 0.005

# High-variance features overfit more easily, so the penalty grows with the standard deviation.
_PENALTY_PER_STDDEV = 0.075

# Reweighted L1 epsilon: a refit divides each penalty by abs(previous weight) plus this value.
_SMALL_WEIGHT = 0.1


def _byte_class(byte: int) -> int:
    """Map lowercase and non-ASCII bytes to "a", uppercase to "A" and digits to "0"; keep others."""
    char = chr(byte)
    if byte > 127 or char.islower():
        return ord("a")
    return ord("A" if char.isupper() else "0" if char.isdigit() else char)


_BYTE_CLASSES = np.array([_byte_class(byte) for byte in range(256)], np.uint64)


@dataclass(frozen=True)
class OrdinalModel:
    """Ordinal regression model. ``thresholds[k]`` separates ``grades[k]`` from the next grade."""

    grades: np.ndarray
    thresholds: np.ndarray
    weights: np.ndarray

    def probabilities(self, texts: pa.Array) -> np.ndarray:
        """Return a probability matrix with one row per text and one column per grade."""
        indices, values = extract_hashed_features(texts)
        scores = (
            indices.holding(self.weights[indices.values] * values).sums().astype(float)
        )
        cumulative_probs = sigmoid(self.thresholds - scores[:, None])
        return np.diff(cumulative_probs, axis=1, prepend=0.0, append=1.0)


def extract_hashed_features(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return sparse feature indices and values for each text's term and word-shape frequencies.

    A word's shape is the class of its first and last byte and whether it repeats the previous word.
    """
    words = Tokens.split(texts)
    text_bytes = words.text.values
    starts = words.starts
    hashes = words.hashes().values
    is_repeat = (hashes == np.roll(hashes, 1)) & (starts.places() > 0)
    first_bytes = text_bytes[starts.values]
    last_bytes = text_bytes[starts.values + words.lengths - 1]
    shape_hashes = mix(
        (_BYTE_CLASSES[first_bytes] * 256 + _BYTE_CLASSES[last_bytes]) * 2 + is_repeat
    )

    def compute_frequencies(features: Ragged) -> tuple[np.ndarray, np.ndarray]:
        indices = (features.values & np.uint64(NUM_FEATURES - 1)).view(np.int64)
        keys, counts = np.unique(
            features.rows() * NUM_FEATURES + indices, return_counts=True
        )
        return keys, counts / (features.sizes[keys // NUM_FEATURES] + _LENGTH_SMOOTHING)

    term_keys, term_freqs = compute_frequencies(term_hashes(texts))
    shape_keys, shape_freqs = compute_frequencies(starts.holding(shape_hashes))
    rows, indices = np.divmod(np.concatenate([term_keys, shape_keys]), NUM_FEATURES)
    term_values = np.minimum(term_freqs / _TERM_FREQUENCY_CAP, 1)
    values = np.concatenate([term_values, _SHAPE_FEATURE_SCALE * shape_freqs]).astype(
        np.float32
    )
    order = np.argsort(rows, kind="stable")
    sizes = np.bincount(rows, minlength=len(texts))
    return Ragged.of_sizes(indices[order].astype(np.int32), sizes), values[order]


def fit_quality_model(
    docs: DataFrame,
    ratings: DataFrame,
    max_rows: int = 20_000,
    max_features: int = 6_000_000,
) -> OrdinalModel:
    """Train on ``docs(doc_id, text)`` and ``ratings(doc_id, grade)``; higher grades are better.

    The model is fitted on a hash-based sample of at most ``max_rows`` rated documents, truncated
    once the total feature count reaches ``max_features``. Ratings with a null ID, a null grade or
    no matching document are ignored. Rows are deduplicated, and null text is treated as empty.
    """
    valid_ratings_df = (
        ratings.select("doc_id", col("grade").cast("int")).dropna().distinct()
    )
    sampled_ratings_df = (
        valid_ratings_df.withColumn("lot", xxhash64("doc_id", "grade"))
        .orderBy("lot")
        .limit(max_rows)
    )
    texts_df = docs.select("doc_id", "text").join(
        broadcast(sampled_ratings_df), "doc_id"
    )
    features_df = annotate(
        texts_df, "text", _feature_columns, "slots array<int>, values array<float>"
    )
    examples_df = features_df.select("lot", "grade", "slots", "values").dropDuplicates(
        ["lot"]
    )
    sample_df = limit_by_total_size(examples_df, size("slots"), max_features, "lot")
    model_df = (
        sample_df.coalesce(1)
        .sortWithinPartitions("lot")
        .mapInArrow(_fit_sample, _MODEL_SCHEMA)
    )
    [(grades, thresholds, indices, values)] = model_df.collect() or [([], [], [], [])]
    weights = np.zeros(NUM_FEATURES, np.float32)
    weights[indices] = values
    return OrdinalModel(np.array(grades), np.array(thresholds), weights)


def grade_documents(
    docs: DataFrame, model: OrdinalModel, min_grade: int, min_probability: float = 0.5
) -> DataFrame:
    """Add ``expected_grade``, ``tail_probability`` (of ``min_grade`` or better) and ``kept``.

    Each row is scored on its full ``text``, with null treated as empty. ``kept`` is true when
    ``tail_probability >= min_probability``. Existing columns with these names are replaced.
    A model trained on fewer than two distinct grades cannot rank documents, so both predictions
    are null and ``kept`` is true for every row.
    """
    if len(model.grades) < 2:
        null_double = lit(None).cast("double")
        graded_df = docs.withColumns(
            {"expected_grade": null_double, "tail_probability": null_double}
        )
    else:
        output_schema = "expected_grade double, tail_probability double"
        graded_df = annotate(
            docs, "text", partial(_predict_grades, model, min_grade), output_schema
        )
    meets_threshold = col("tail_probability") >= min_probability
    return graded_df.withColumn("kept", coalesce(meets_threshold, lit(True)))


def _feature_columns(texts: pa.Array) -> dict:
    indices, values = extract_hashed_features(texts)
    return {"slots": indices.to_arrow(), "values": indices.holding(values).to_arrow()}


def _fit_sample(batches):
    """Fit on the executor holding the bounded sample, so only non-zero weights are collected."""
    if sample_batches := list(batches):
        sample = pa.Table.from_batches(sample_batches)
        indices = Ragged.from_arrow(sample["slots"])
        values = Ragged.from_arrow(sample["values"])
        model = fit_ordinal(indices, values, sample["grade"].to_numpy())
        active_indices = np.flatnonzero(model.weights)
        arrays = [
            model.grades,
            model.thresholds,
            active_indices,
            model.weights[active_indices],
        ]
        columns = [Ragged.of_sizes(array, [len(array)]).to_arrow() for array in arrays]
        yield pa.record_batch(columns, ["grades", "thresholds", "slots", "weights"])


def _predict_grades(model: OrdinalModel, min_grade: int, texts: pa.Array) -> dict:
    probs = model.probabilities(texts)
    tail_probs = probs[:, model.grades >= min_grade].sum(axis=1)
    return {
        "expected_grade": probs @ model.grades,
        "tail_probability": tail_probs.clip(0.0, 1.0),
    }


def fit_ordinal(indices: Ragged, values: Ragged, ratings: np.ndarray) -> OrdinalModel:
    """Fit an ordinal model to sparse features. Each refit drops features with zero weight."""
    grades, labels = np.unique(ratings, return_inverse=True)
    if len(grades) < 2:
        return OrdinalModel(grades, np.zeros(0), np.zeros(NUM_FEATURES, np.float32))
    penalties = base_penalties = _L1_PENALTY + _PENALTY_PER_STDDEV * _feature_stddevs(
        indices, values
    )
    for _ in range(_NUM_FIT_ROUNDS):
        thresholds, weights = _run_sgd(indices, values, labels, penalties)
        is_active = weights[indices.values] != 0
        indices = indices.where(is_active)
        values = values.where(is_active)
        penalties = base_penalties / (np.abs(weights) + _SMALL_WEIGHT)
    return OrdinalModel(grades, thresholds, weights)


def _feature_stddevs(indices: Ragged, values: Ragged) -> np.ndarray:
    """Return each feature's standard deviation across rows."""
    mean = np.bincount(indices.values, values.values, NUM_FEATURES) / len(indices)
    mean_square = np.bincount(indices.values, values.values**2, NUM_FEATURES) / len(
        indices
    )
    return np.sqrt(np.maximum(mean_square - mean**2, 0))


def _run_sgd(
    indices: Ragged, values: Ragged, labels: np.ndarray, penalties: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit thresholds and weights by minimizing penalized negative log-likelihood in mini-batches."""
    cumulative_probs = np.cumsum(np.bincount(labels))[:-1] / len(labels)
    thresholds = np.log(cumulative_probs / (1 - cumulative_probs))
    threshold_grad_sq_sum = np.zeros(len(cumulative_probs))
    ftrl_z = np.zeros(NUM_FEATURES)
    grad_sq_sum = np.zeros(NUM_FEATURES)
    penalty_per_step = penalties * _BATCH_SIZE / np.sqrt(len(labels))

    def compute_weights(active: np.ndarray, step: int) -> np.ndarray:
        soft_thresholded = np.maximum(
            np.abs(ftrl_z[active]) - penalty_per_step[active] * step, 0
        )
        return (
            -np.sign(ftrl_z[active])
            * soft_thresholded
            * _LEARNING_RATE
            / (1 + np.sqrt(grad_sq_sum[active]))
        )

    batches = np.random.default_rng(0).integers(
        len(labels), size=(_NUM_SGD_STEPS, _BATCH_SIZE)
    )
    for step, batch in enumerate(batches):
        active, columns = np.unique(indices.take(batch).values, return_inverse=True)
        rows = values.take(batch)
        active_weights = compute_weights(active, step)
        scores = rows.holding(active_weights[columns] * rows.values).sums()
        score_grad, threshold_grad = likelihood_gradients(
            scores, labels[batch], thresholds
        )

        weight_grad = np.bincount(
            columns, score_grad[rows.rows()] * rows.values, len(active)
        )
        prev_grad_norm = np.sqrt(grad_sq_sum[active])
        grad_sq_sum[active] += weight_grad**2
        ftrl_z[active] += (
            weight_grad
            - (np.sqrt(grad_sq_sum[active]) - prev_grad_norm)
            / _LEARNING_RATE
            * active_weights
        )

        threshold_grad_sq_sum += threshold_grad**2
        thresholds = _enforce_increasing(
            thresholds
            - _LEARNING_RATE * threshold_grad / (1 + np.sqrt(threshold_grad_sq_sum))
        )
    active, weights = np.flatnonzero(ftrl_z), np.zeros(NUM_FEATURES, np.float32)
    weights[active] = compute_weights(active, _NUM_SGD_STEPS)
    return thresholds, weights


def likelihood_gradients(
    scores: np.ndarray, labels: np.ndarray, thresholds: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the negative log-likelihood gradients with respect to the scores and thresholds."""
    bounds = np.concatenate([[-np.inf], thresholds, [np.inf]])
    lower, upper = bounds[labels], bounds[labels + 1]
    prob_below = sigmoid(lower - scores)
    prob_above = sigmoid(scores - upper)
    gap_term = np.exp(lower - upper) / -np.expm1(lower - upper)
    bound_grad = np.bincount(labels, prob_below + gap_term, len(bounds))
    bound_grad -= np.bincount(labels + 1, prob_above + gap_term, len(bounds))
    return prob_above - prob_below, bound_grad[1:-1]


def _enforce_increasing(thresholds: np.ndarray) -> np.ndarray:
    """Raise thresholds as needed to keep them strictly increasing by a minimum gap."""
    min_offsets = 0.01 * np.arange(len(thresholds))
    return np.maximum.accumulate(thresholds - min_offsets) + min_offsets
