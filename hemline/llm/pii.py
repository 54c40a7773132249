"""Detect and redact PII using rules for unambiguous formats and boosted trees for the rest.

Permissive patterns generate overlapping candidate spans. The trees score each candidate on its
format and context, and it is redacted if its calibrated probability meets its kind's threshold.
"""

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial
from itertools import islice

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, xxhash64

from hemline.llm.boosting import BoostedTrees, fit_boosted_trees
from hemline.llm.pii_spans import PII_KINDS, Span, extract_span_features, find_spans
from hemline.llm.ragged import Ragged
from hemline.llm.tasks import (
    annotate,
    sanitize_text,
    release_memory,
    add_library_to_worker_path,
    unused_column_name,
)

_SPAN_FIELDS = "kind string, start long, end long, certain boolean, probability double"
_SPAN_TYPE = pa.struct(
    {
        "kind": pa.string(),
        "start": pa.int64(),
        "end": pa.int64(),
        "certain": pa.bool_(),
        "probability": pa.float64(),
    }
)

# Candidate decision thresholds. Ties in cost go to the earliest entry.
_THRESHOLDS = np.array([0.5, 0.4, 0.6, 0.3, 0.7, 0.2, 0.8, 0.9])

# Texts are hashed into this many folds; one fold is held out of training for calibration.
_NUM_FOLDS = 4

_CANDIDATE_BATCH_SIZE = 4096


@dataclass(frozen=True)
class PiiModel:
    """PII classifier and per-kind thresholds. Without trees, only rule-based matches are found."""

    trees: BoostedTrees | None
    thresholds: dict[str, float]

    def probabilities(self, features: Iterator[list[float]]) -> Iterator[float]:
        """Yield the PII probability for each feature vector, or nothing if there are no trees."""
        while self.trees and (batch := list(islice(features, _CANDIDATE_BATCH_SIZE))):
            yield from self.trees.probabilities(np.array(batch, float))


def fit_pii_model(
    examples: DataFrame, max_candidates: int = 50_000, false_negative_cost: float = 1.0
) -> PiiModel:
    """Fit a PII model on ``examples(text, spans)``, where each span has a kind, start and end.

    The trees are fitted on a hash-based sample of at most ``max_candidates`` candidates. Each
    kind's threshold minimizes the cost on held-out texts, where a false positive costs 1. Null
    texts and null spans are treated as empty. If there are too few candidates for a holdout
    split, the model has no trees.
    """
    add_library_to_worker_path(examples.sparkSession)
    texts = examples.select(sanitize_text("text"), "spans", xxhash64("text"))
    schema = "lot long, start long, end long, kind string, personal boolean, features array<double>"
    candidates = texts.mapInArrow(_label_candidates, schema)
    sample = candidates.orderBy("lot", "start", "end", "kind").limit(max_candidates)
    model = _fit_sample(sample.toArrow(), false_negative_cost)
    release_memory()
    return model


def _fit_sample(sample: pa.Table, false_negative_cost: float) -> PiiModel:
    held_out = sample["lot"].to_numpy() % _NUM_FOLDS == 0
    if held_out.all() or not held_out.any():
        return PiiModel(None, {})
    features = Ragged.from_arrow(sample["features"]).values.reshape(len(sample), -1)
    is_pii = sample["personal"].to_numpy()
    kinds = sample["kind"].to_numpy()
    trees = fit_boosted_trees(features[~held_out], is_pii[~held_out])
    trees = trees.calibrated(features[held_out], is_pii[held_out])

    predictions = trees.probabilities(features) >= _THRESHOLDS[:, None]
    costs = np.where(is_pii, false_negative_cost * ~predictions, predictions)
    best = {
        kind: costs[:, held_out & (kinds == kind)].sum(axis=1).argmin()
        for kind in PII_KINDS
    }
    return PiiModel(trees, {kind: _THRESHOLDS[index] for kind, index in best.items()})


def detect_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Add or replace ``spans`` with the PII in each full ``text``, ordered by start, then kind.

    Each span has a kind, start and exclusive end offsets in code points, a ``certain`` flag for
    rule-based matches, and a probability. All rule-based matches are reported and may overlap.
    When candidates overlap, the longest is kept. A null or empty text has no spans.
    """
    field = f"spans array<struct<{_SPAN_FIELDS}>>"
    return annotate(docs, "text", partial(_detect_batch, model), field)


def redact_pii(docs: DataFrame, model: PiiModel) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder for its kind, such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's placeholder. All other content is
    unchanged, and a null text stays null.
    """
    temp_col = unused_column_name(docs, "redacted")
    annotated = annotate(
        docs, "text", partial(_redact_batch, model, temp_col), f"{temp_col} string"
    )
    return annotated.withColumn("text", coalesce(temp_col, "text")).drop(temp_col)


def _label_candidates(batches):
    for batch in batches:
        rows = []
        for text, spans, text_hash in zip(
            *(column.to_pylist() for column in batch.columns)
        ):
            true_spans = {
                (span["kind"], span["start"], span["end"])
                for span in spans or ()
                if span
            }
            rows += [
                {
                    "lot": text_hash,
                    "start": span.start,
                    "end": span.end,
                    "kind": span.kind,
                    "personal": span in true_spans,
                    "features": np.array(extract_span_features(text, span), float),
                }
                for span in find_spans(text)[1]
            ]
        if rows:
            yield pa.RecordBatch.from_pylist(rows)


def _predict_spans(model: PiiModel, texts: list[str]) -> list[list[tuple]]:
    """Return the PII spans for each text, batching candidate scoring across all texts."""
    matches = [find_spans(text) for text in texts]
    features = (
        extract_span_features(text, span)
        for text, (_, spans) in zip(texts, matches)
        for span in spans
    )
    probs, results = model.probabilities(features), []
    for text, (certain, candidates) in zip(texts, matches):
        scored = zip(candidates, probs)
        accepted = [
            (span, prob) for span, prob in scored if prob >= model.thresholds[span.kind]
        ]
        spans = [(*span, True, 1.0) for span in certain]
        spans += [
            (*span, False, prob)
            for span, prob in _select_additional_spans(len(text), certain, accepted)
        ]
        results.append(
            sorted(spans, key=lambda span: (span[1], PII_KINDS.index(span[0]), span[2]))
        )
    return results


def _select_additional_spans(
    text_length: int, certain: list[Span], candidates: list[tuple[Span, float]]
):
    """Yield non-overlapping candidates, longest first, unless fully covered by ``certain``."""
    covered = bytearray(text_length)
    selected = bytearray(text_length)
    for _, start, end in certain:
        covered[start:end] = b"\1" * (end - start)
    for span, prob in sorted(
        candidates, key=lambda pair: (pair[0].start - pair[0].end, -pair[1])
    ):
        span_slice = slice(span.start, span.end)
        if 0 in covered[span_slice] and 1 not in selected[span_slice]:
            selected[span_slice] = b"\1" * (span.end - span.start)
            yield span, prob


def _detect_batch(model: PiiModel, texts: pa.Array) -> dict:
    return {
        "spans": pa.array(
            _predict_spans(model, texts.to_pylist()), pa.list_(_SPAN_TYPE)
        )
    }


def _redact_batch(model: PiiModel, name: str, texts: pa.Array) -> dict:
    """Redact a batch, returning null for texts without spans to avoid sending them to the JVM."""
    texts = texts.to_pylist()
    text_spans = zip(texts, _predict_spans(model, texts))
    return {
        name: pa.array(
            [_redact(*pair) if pair[1] else None for pair in text_spans], pa.string()
        )
    }


def _redact(text: str, spans: list[tuple]) -> str:
    parts, offset = [], 0
    for kind, start, end, *_ in spans:
        if start >= offset:
            parts += [text[offset:start], f"<{kind.upper()}>"]
        offset = max(offset, end)
    return "".join([*parts, text[offset:]])
