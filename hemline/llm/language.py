"""Identify languages with a byte-level convolutional network.

The network follows Kim, "Convolutional neural networks for sentence classification" (2014), with
bytes instead of words: an embedding, filters of several widths, max pooling over each window, and
a softmax. A text is split into fixed-length windows, whose predictions are averaged.
"""

from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from numpy.lib.stride_tricks import sliding_window_view
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col, shiftrightunsigned, xxhash64

from hemline.llm.ragged import Ragged
from hemline.llm.tasks import annotate
from hemline.llm.training import softmax
from hemline.llm.words import utf8
from hemline.operators.joins import lookup_join
from hemline.runtime import materialize

UNDETERMINED = "und"
WINDOW_BYTES = 64
FILTER_WIDTHS = (2, 3, 5)

_MAX_FILTER_WIDTH = max(FILTER_WIDTHS)
_EMBEDDING_SIZE = 8
_SPACE_BYTE = ord(" ")

# Windows per batch, sized so that the activations fit in a CPU core's cache.
_BATCH_SIZE = 48
_LEARNING_RATE = 0.02


@dataclass(frozen=True)
class ByteCNN:
    """Byte-level CNN. Filters are columns of one matrix, with narrower filters zero-padded."""

    languages: tuple[str, ...]
    embedding: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    output: np.ndarray
    output_bias: np.ndarray

    @property
    def parameters(self) -> list[np.ndarray]:
        return [
            self.embedding,
            self.filters,
            self.filter_bias,
            self.output,
            self.output_bias,
        ]

    def probabilities(self, windows: np.ndarray) -> np.ndarray:
        """Return probabilities with one row per window and one column per language."""
        pooled = np.empty((len(windows), len(self.filter_bias)), self.filters.dtype)
        for start in range(0, len(windows), _BATCH_SIZE):
            batch = slice(start, start + _BATCH_SIZE)
            pooled[batch] = self._convolve(_extract_ngrams(windows[batch])).max(axis=0)
        return softmax(
            np.maximum(pooled + self.filter_bias, 0) @ self.output + self.output_bias
        )

    def gradients(self, windows: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy with respect to each of ``parameters``."""
        ngrams = _extract_ngrams(windows)
        feature_maps = self._convolve(ngrams)
        hidden = np.maximum(feature_maps.max(axis=0) + self.filter_bias, 0)
        grad_logits = softmax(hidden @ self.output + self.output_bias)
        grad_logits[np.arange(len(labels)), labels] -= 1
        grad_logits /= len(labels)
        grad_pooled = (grad_logits @ self.output.T) * (hidden > 0)

        # Max pooling passes the gradient only to the n-gram at each filter's maximum.
        max_ngrams = ngrams[
            feature_maps.argmax(axis=0), np.arange(len(windows))[:, None]
        ]
        embedded = self.embedding.take(max_ngrams, axis=0).reshape(
            *grad_pooled.shape, -1
        )
        grad_bytes = (grad_pooled[:, :, None] * self.filters.T).reshape(
            -1, _EMBEDDING_SIZE
        )
        grad_embedding = np.stack(
            [np.bincount(max_ngrams.ravel(), grad, 256) for grad in grad_bytes.T], 1
        )
        grad_filters = np.einsum("wf,wfi->if", grad_pooled, embedded)
        return [
            grad_embedding,
            grad_filters,
            grad_pooled.sum(axis=0),
            hidden.T @ grad_logits,
            grad_logits.sum(axis=0),
        ]

    def _convolve(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the feature maps, indexed by position, window and filter."""
        embedded = self.embedding.take(ngrams, axis=0).reshape(-1, len(self.filters))
        return (embedded @ self.filters).reshape(*ngrams.shape[:2], -1)


def _extract_ngrams(windows: np.ndarray) -> np.ndarray:
    """Return byte n-grams of the maximum filter width, indexed by position and window."""
    return sliding_window_view(windows, _MAX_FILTER_WIDTH, axis=1).swapaxes(0, 1)


def split_byte_windows(texts: pa.Array) -> Ragged:
    """Lowercase each text and split it into byte windows, padding the end with spaces.

    Windows overlap by the maximum filter width minus one, so filters apply at every position.
    """
    text_bytes = utf8(pc.utf8_lower(texts))
    window_counts = -(-text_bytes.sizes // WINDOW_BYTES)
    windows = Ragged.of_sizes(
        np.repeat(text_bytes.offsets[:-1], window_counts), window_counts
    )
    starts = windows.values + windows.places() * WINDOW_BYTES
    width = WINDOW_BYTES + _MAX_FILTER_WIDTH - 1
    rows = sliding_window_view(np.pad(text_bytes.values, (0, width)), width)[starts]
    remaining = np.repeat(text_bytes.offsets[1:], window_counts) - starts
    pad_idx = np.flatnonzero(remaining < width)
    rows[pad_idx] = np.where(
        np.arange(width) < remaining[pad_idx, None], rows[pad_idx], _SPACE_BYTE
    )
    return windows.holding(rows)


def fit_language_model(
    docs_df: DataFrame,
    max_rows: int = 8000,
    windows_per_row: int = 8,
    filters_per_width: int = 16,
    steps: int = 1200,
) -> ByteCNN:
    """Train on ``docs_df(text, lang)``, ignoring rows with no language label or no letters.

    The network is fitted on ``windows_per_row`` evenly spaced windows from each of at most
    ``max_rows`` texts, sampled by hash. The sample is balanced across languages as far as the data
    allows, and duplicate rows count once. For dozens of languages, increase ``max_rows``,
    ``filters_per_width`` and ``steps``.
    """
    labelled_df = docs_df.select("lang", "text").where(col("lang").isNotNull())
    lang_counts_df = materialize(labelled_df.groupBy("lang").count())
    hashed_df = labelled_df.withColumn(
        "lot", shiftrightunsigned(xxhash64("lang", "text"), 1)
    )
    keys_df = (
        hashed_df.where(col("text").rlike(r"\p{L}")).select("lang", "lot").distinct()
    )
    approx_rank_in_lang = col("lot").cast("double") * col("count")
    sampled_keys_df = (
        lookup_join(keys_df, lang_counts_df, ["lang"])
        .orderBy(approx_rank_in_lang, "lot")
        .limit(max_rows)
    )
    texts_df = hashed_df.join(
        broadcast(materialize(sampled_keys_df.select("lot"))), "lot"
    )
    windows_df = annotate(
        texts_df, "text", partial(_sample_windows, windows_per_row), "windows binary"
    )
    sample = windows_df.drop("text").distinct().toArrow().sort_by("lot")

    windows = np.frombuffer(b"".join(sample["windows"].to_pylist()), np.uint8)
    labels = np.repeat(sample["lang"].to_numpy(), windows_per_row)
    return fit_network(
        windows.reshape(len(labels), WINDOW_BYTES + _MAX_FILTER_WIDTH - 1),
        labels,
        filters_per_width,
        steps,
    )


def identify_languages(docs_df: DataFrame, network: ByteCNN) -> DataFrame:
    """Add ``lang_pred`` and ``score``, its mean probability over all windows of ``text``.

    Windows are weighted by their number of non-space bytes, and ties are broken by language name.
    A null text or one without letters gets ``und`` with score 0, as does every text if the network
    was trained on no languages. Existing columns with these names are replaced.
    """
    return annotate(
        docs_df,
        "text",
        partial(_predict_languages, network),
        "lang_pred string, score double",
    )


def _sample_windows(count: int, texts: pa.Array) -> dict:
    windows = split_byte_windows(texts)
    positions = windows.sizes[:, None] * np.arange(count) // count
    sampled = windows.values[windows.offsets[:-1, None] + positions]
    return {"windows": pa.array([rows.tobytes() for rows in sampled], pa.binary())}


def _predict_languages(network: ByteCNN, texts: pa.Array) -> dict:
    scores = np.zeros((len(texts), 1 + len(network.languages)))
    if network.languages:
        has_letters = pc.match_substring_regex(texts, r"\pL").to_numpy(
            zero_copy_only=False
        )
        windows = split_byte_windows(texts.filter(has_letters))
        weights = np.count_nonzero(windows.values != _SPACE_BYTE, axis=1)
        totals = windows.holding(
            network.probabilities(windows.values) * weights[:, None]
        ).sums()
        scores[has_letters, 1:] = totals / totals.sum(axis=1, keepdims=True)
    languages = pa.array([UNDETERMINED, *network.languages])
    return {
        "lang_pred": languages.take(scores.argmax(axis=1)),
        "score": scores.max(axis=1),
    }


def fit_network(
    windows: np.ndarray, labels: np.ndarray, filters_per_width: int, steps: int
) -> ByteCNN:
    """Train the network from a fixed seed, using Adam with linear learning rate decay."""
    languages, class_ids = np.unique(labels, return_inverse=True)
    rng = np.random.default_rng(0)
    widths = np.repeat(FILTER_WIDTHS, filters_per_width)
    filter_mask = (
        np.arange(_MAX_FILTER_WIDTH * _EMBEDDING_SIZE)[:, None]
        < widths * _EMBEDDING_SIZE
    )

    def init_weights(scale: float, *shape: int) -> np.ndarray:
        return scale * rng.standard_normal(shape, np.float32)

    network = ByteCNN(
        tuple(languages),
        embedding=init_weights(0.3, 256, _EMBEDDING_SIZE),
        filters=init_weights(0.2, *filter_mask.shape) * filter_mask,
        filter_bias=np.zeros(len(widths), np.float32),
        output=init_weights(0.1, len(widths), len(languages)),
        output_bias=np.zeros(len(languages), np.float32),
    )
    if len(languages) < 2:
        return network
    moments = [
        (np.zeros_like(param), np.zeros_like(param)) for param in network.parameters
    ]
    for step, batch in enumerate(
        rng.integers(len(windows), size=(steps, _BATCH_SIZE)), 1
    ):
        step_size = (
            _LEARNING_RATE
            * (1 - (step - 1) / steps)
            * np.sqrt(1 - 0.99**step)
            / (1 - 0.9**step)
        )
        gradients = network.gradients(windows[batch], class_ids[batch])
        for param, grad, (first_moment, second_moment) in zip(
            network.parameters, gradients, moments
        ):
            first_moment += 0.1 * (grad - first_moment)
            second_moment += 0.01 * (grad**2 - second_moment)
            param -= step_size * first_moment / (np.sqrt(second_moment) + 1e-8)
        network.filters[~filter_mask] = 0
    return network
