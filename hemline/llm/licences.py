"""Find licence statements by their Dice similarity to templates, over word bigrams.

Matching ignores case, punctuation and line breaks. A statement is usually a small part of a
document, so the search is limited to runs: spans in which a template's bigrams occur close
together. A run can overlap a neighbouring licence, so every passage within it is a candidate.
Dice = 2 * shared / (passage + template) can reach a threshold t only if the passage has t / (2 - t)
of the template's bigrams, which prunes nearly all runs before any set is built.
"""

import heapq
from collections.abc import Iterator, Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import get

from hemline.llm.licence_templates import build_standard_templates
from hemline.llm.ragged import Ragged
from hemline.llm.tasks import annotate
from hemline.llm.words import Tokens, shingles, split_terms

_MATCH_TYPE = pa.struct(
    {
        "licence": pa.string(),
        "similarity": pa.float64(),
        "start": pa.int64(),
        "end": pa.int64(),
    }
)

# A run tolerates a gap of one changed word, or of this fraction of a longer template.
_MIN_SEARCH_RADIUS = 3
_SEARCH_RADIUS_RATIO = 0.1


class _PassageScorer:
    """Scores passages in a run of ``bigrams`` against one template. Positions are zero-based."""

    def __init__(
        self,
        bigrams: np.ndarray,
        template_bigrams: np.ndarray,
        matched_mask: np.ndarray,
    ) -> None:
        """``matched_mask`` is a view of the mask of already matched bigrams, shared by all runs."""
        template_set, positions, counts = np.unique(
            template_bigrams, return_index=True, return_counts=True
        )
        self.bigrams = bigrams
        self.size = len(template_set)
        self.taken = matched_mask
        lookup_idx = np.searchsorted(template_set, bigrams) % len(template_set)
        self.hits = template_set[lookup_idx] == bigrams

        # A backward jump of more than half the template marks the start of a new statement.
        anchors = np.flatnonzero(self.hits & (counts[lookup_idx] == 1))
        boundaries = anchors[1:][
            np.diff(positions[lookup_idx[anchors]]) < -len(template_bigrams) / 2
        ]
        self.borders = np.append(boundaries, len(bigrams))

        order = np.argsort(bigrams, kind="stable")
        duplicate_idx = np.flatnonzero(bigrams[order[1:]] == bigrams[order[:-1]])
        self.previous = np.full(len(order), -1)
        self.next = np.full(len(order), len(order))
        self.previous[order[duplicate_idx + 1]] = order[duplicate_idx]
        self.next[order[duplicate_idx]] = order[duplicate_idx + 1]

    def starts(self, threshold: float) -> list[int]:
        """Return the start positions followed by enough template bigrams to reach ``threshold``."""
        cum_hits = np.concatenate([[0], np.cumsum(self.hits)])
        max_shared = np.minimum(
            cum_hits[self.next] - cum_hits[:-1], (self.hits & (self.previous < 0)).sum()
        )
        return np.flatnonzero(
            self.hits & (2 * max_shared / (max_shared + self.size) >= threshold)
        ).tolist()

    def best_from(self, start: int, cross_boundaries: bool) -> tuple[float, int, int]:
        """Return the Dice similarity, shared bigram count and end of the best unmatched passage.

        The passage begins at ``start`` and ends before its first bigram recurs, since a later start
        scores as well from there on. It also stops at the next statement boundary unless
        ``cross_boundaries`` is set.
        """
        boundary = self.borders[
            -1 if cross_boundaries else self.borders.searchsorted(start, side="right")
        ]
        matched_mask = self.taken[start : min(self.next[start], boundary)]
        end = start + (
            matched_mask.argmax() if matched_mask.any() else len(matched_mask)
        )
        is_first_occurrence = self.previous[start:end] < start
        shared_counts = np.cumsum(is_first_occurrence & self.hits[start:end])
        dice = 2 * shared_counts / (np.cumsum(is_first_occurrence) + self.size)
        best_idx = int(dice.argmax())
        return float(dice[best_idx]), int(shared_counts[best_idx]), start + best_idx + 1

    def widen(self, start: int, end: int) -> tuple[int, int]:
        """Extend a match over adjacent unmatched words that only repeat its shared bigrams."""
        shared_bigrams = set(self.bigrams[start:end][self.hits[start:end]].tolist())

        def can_extend(position: int, neighbour: int) -> bool:
            valid_range = range(len(self.bigrams))
            is_unmatched = not any(
                self.taken[idx] for idx in (position, neighbour) if idx in valid_range
            )
            return (
                position in valid_range
                and is_unmatched
                and int(self.bigrams[position]) in shared_bigrams
            )

        while can_extend(start - 1, start - 2):
            start -= 1
        while can_extend(end, end + 1):
            end += 1
        self.taken[start:end] = True
        return start, end


@dataclass(frozen=True)
class TemplateIndex:
    """Template bigrams as sequences and sets, with an inverted index from bigram to templates."""

    licences: tuple[str, ...]
    wordings: Ragged
    sets: Ragged
    bigrams: np.ndarray
    holders: Ragged
    threshold: float

    @classmethod
    def of(
        cls, templates: Sequence[tuple[str, str]], threshold: float
    ) -> "TemplateIndex":
        licences, template_texts = zip(*templates)
        bigram_sequences = shingles(
            _normalise_and_tokenize(pa.array(template_texts)).hashes(), 2
        )
        bigram_sets = bigram_sequences.distinct()
        bigrams, counts = np.unique(bigram_sets.values, return_counts=True)
        postings = Ragged.of_sizes(
            bigram_sets.rows()[np.argsort(bigram_sets.values, kind="stable")], counts
        )
        return cls(
            licences, bigram_sequences, bigram_sets, bigrams, postings, threshold
        )

    def scan(self, texts: pa.Array) -> dict:
        """Return the non-overlapping licence matches in each text."""
        terms = _normalise_and_tokenize(texts)
        bigrams = shingles(terms.hashes(), 2)
        matches = [[] for _ in range(len(texts))]
        for licence, dice, start, end in self._matches(bigrams):
            row = np.searchsorted(bigrams.offsets, start, side="right") - 1
            offset = bigrams.offsets[row]
            matches[row].append((licence, dice, start - offset, end - offset))
        char_matches = [
            row_matches and _to_char_offsets(terms, row, row_matches)
            for row, row_matches in enumerate(matches)
        ]
        return {"matches": pa.array(char_matches, pa.list_(_MATCH_TYPE))}

    def _matches(self, bigrams: Ragged) -> Iterator[tuple[str, float, int, int]]:
        """Greedily select passages by score, truncating and rescoring any that overlap a match.

        The end of one statement and the start of the next can resemble a complete statement, so
        passages that cross a boundary have the lowest priority.
        """
        matched_mask = np.zeros(len(bigrams.values), bool)
        runs, candidate_heap, selected = [], [], []

        def push_candidate(run_id: int, start: int, cross_boundaries: bool) -> None:
            licence, _, scorer = runs[run_id]
            dice, num_shared, end = scorer.best_from(start, cross_boundaries)
            if dice >= self.threshold:
                entry = (
                    cross_boundaries,
                    -num_shared * dice,
                    licence,
                    end - start,
                    run_id,
                    start,
                    dice,
                )
                heapq.heappush(candidate_heap, entry)

        for template_id, run_start, run_end in self._runs(bigrams):
            span, run_id = slice(run_start, run_end + 1), len(runs)
            scorer = _PassageScorer(
                bigrams.values[span], self.wordings[template_id], matched_mask[span]
            )
            if starts := scorer.starts(self.threshold):
                runs.append((self.licences[template_id], run_start, scorer))
                for start in starts:
                    push_candidate(run_id, start, cross_boundaries=False)
                    if len(scorer.borders) > 1:
                        push_candidate(run_id, start, cross_boundaries=True)

        while candidate_heap:
            cross_boundaries, priority, licence, length, run_id, start, dice = (
                heapq.heappop(candidate_heap)
            )
            _, run_start, scorer = runs[run_id]
            if not scorer.taken[start : start + length].any():
                scorer.taken[start : start + length] = True
                selected.append(
                    (priority, licence, run_start + start, length, run_id, dice)
                )
            elif not scorer.taken[start]:
                push_candidate(run_id, start, cross_boundaries)

        for _, licence, position, length, run_id, dice in sorted(selected):
            _, run_start, scorer = runs[run_id]
            start, end = scorer.widen(
                int(position - run_start), int(position - run_start) + length
            )
            yield licence, dice, run_start + start, run_start + end

    def _runs(self, bigrams: Ragged) -> Iterator[tuple[int, int, int]]:
        """Find the runs that share enough bigrams with a template to reach the threshold.

        Return each run's template index and the positions of its first and last bigram.
        """
        lookup_idx = np.searchsorted(self.bigrams, bigrams.values) % len(self.bigrams)
        hit_idx = np.flatnonzero(self.bigrams[lookup_idx] == bigrams.values)
        postings = self.holders.take(lookup_idx[hit_idx])
        template_order = np.argsort(postings.values, kind="stable")
        template_ids = postings.values[template_order]
        positions = hit_idx[postings.rows()[template_order]]
        rows = np.searchsorted(bigrams.offsets, positions, side="right")

        template_sizes = self.sets.sizes[template_ids]
        is_run_start = np.diff(positions, prepend=0) > np.maximum(
            _MIN_SEARCH_RADIUS, _SEARCH_RADIUS_RATIO * template_sizes
        )
        is_run_start |= (np.diff(template_ids, prepend=-1) != 0) | (
            np.diff(rows, prepend=-1) != 0
        )
        starts = np.flatnonzero(is_run_start)
        hit_counts = np.diff(starts, append=len(positions))
        runs = Ragged.of_sizes(bigrams.values[positions], hit_counts)
        candidate_idx = np.flatnonzero(
            2 * hit_counts / (hit_counts + template_sizes[starts]) >= self.threshold
        )
        shared_counts = runs.take(candidate_idx).distinct().sizes
        selected_idx = candidate_idx[
            2 * shared_counts / (shared_counts + template_sizes[starts[candidate_idx]])
            >= self.threshold
        ]
        starts, ends = starts[selected_idx], (starts + hit_counts - 1)[selected_idx]
        return zip(template_ids[starts], positions[starts], positions[ends])


def scan_licences(
    docs_df: DataFrame,
    templates: Sequence[tuple[str, str]] = (),
    min_similarity: float = 0.85,
) -> DataFrame:
    """Add all ``matches`` in ``text``, plus the ``licence`` and ``similarity`` of the top match.

    ``templates`` are ``(licence, text)`` pairs; if empty, the standard templates are used. A match
    has a licence, its Dice similarity, and start and exclusive end offsets in code points. Matches
    are ranked by shared bigram count times similarity, then by licence. A text with no matches,
    such as a null or empty one, gets a null licence and similarity. Existing columns with these
    names are replaced.
    """
    index = TemplateIndex.of(templates or build_standard_templates(), min_similarity)
    output_schema = (
        "matches array<struct<licence string, similarity double, start long, end long>>"
    )
    best_match = get("matches", 0)
    scanned_df = annotate(docs_df, "text", index.scan, output_schema)
    return scanned_df.withColumns(
        {"licence": best_match["licence"], "similarity": best_match["similarity"]}
    )


def _normalise_and_tokenize(texts: pa.Array) -> Tokens:
    return split_terms(pc.replace_substring_regex(texts, "(?i)licence", "license"))


def _to_char_offsets(terms: Tokens, row: int, matches: list[tuple]) -> list[tuple]:
    """Convert each match's first and last token indices to code point offsets."""
    char_starts = (
        np.flatnonzero(terms.text[row] & 0xC0 != 0x80) + terms.text.offsets[row]
    )
    starts = terms.starts[row]
    ends = starts + terms.starts.holding(terms.lengths)[row]
    return [
        (
            licence,
            dice,
            *np.searchsorted(char_starts, [starts[first], ends[: last + 1][-1]]),
        )
        for licence, dice, first, last in matches
    ]
