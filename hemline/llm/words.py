"""Split batches of text into 64-bit word hashes, without running Python code per word.

A *word* is a sequence of characters other than ASCII whitespace, with A-Z lower-cased.
A *term* is a lower-cased sequence of letters, marks and digits, so punctuation is ignored.
"""

import string
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from hemline.llm.ragged import Ragged, mix

WORD_PATTERN = r"[^\x20\x09-\x0D]+"

_SPACE = ord(" ")
_WHITE_SPACE = string.whitespace.encode()
_ASCII_SEPARATORS = bytes(code for code in range(128) if not chr(code).isalnum())
_NON_ASCII_SEPARATOR_PATTERN = r"[^\x00-\x7F\pL\pM\pN]"

_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)
_LOW_BYTE_MASKS = np.array([256**count - 1 for count in range(9)], np.uint64)


def utf8(texts: pa.Array) -> Ragged:
    """Return the UTF-8 bytes of each text with one trailing space. Texts must be non-null."""
    padded = pc.binary_join_element_wise(texts.cast(pa.string()), "", " ")
    _, offsets, data = padded.buffers()
    offsets = np.frombuffer(offsets, np.int32, len(padded) + 1).astype(np.int64)
    return Ragged(np.frombuffer(data, np.uint8, offsets[-1]), offsets)


@dataclass(frozen=True)
class Tokens:
    """Token spans over the texts' bytes: start offsets grouped by text, and byte lengths."""

    text: Ragged
    starts: Ragged
    lengths: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array, separators: bytes = _WHITE_SPACE) -> "Tokens":
        text = utf8(texts)
        normalized = text.values.tobytes().translate(
            bytes.maketrans(separators, b" " * len(separators))
        )
        data = np.frombuffer(normalized + b" " * 8, np.uint8)
        boundaries = np.flatnonzero(np.diff(data != _SPACE, prepend=False))
        starts = boundaries[::2].copy()
        ends = boundaries[1::2]
        starts_by_text = Ragged(starts, np.searchsorted(starts, text.offsets))
        return cls(text.holding(data), starts_by_text, ends - starts)

    def hashes(self) -> Ragged:
        """Hash each token in eight-byte chunks, mixing each chunk with its offset in the token."""
        data = self.text.values
        starts = self.starts.values
        lengths = self.lengths
        uint64_view = np.ndarray(len(data) - 7, "<u8", data, strides=(1,))
        totals = mix(uint64_view[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)])

        long_tokens = np.flatnonzero(lengths > 8)
        extra_chunk_counts = (lengths[long_tokens] - 1) // 8
        chunks = Ragged.of_sizes(
            np.repeat(long_tokens, extra_chunk_counts), extra_chunk_counts
        )
        offsets = 8 * (chunks.places() + 1)
        chunk_data = uint64_view[starts[chunks.values] + offsets]
        chunk_data &= _LOW_BYTE_MASKS[np.minimum(lengths[chunks.values] - offsets, 8)]
        totals[long_tokens] += chunks.holding(
            mix(mix(chunk_data) + offsets.view(np.uint64))
        ).sums()
        return self.starts.holding(totals + lengths.view(np.uint64) * _GOLDEN_RATIO)


def word_hashes(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's words, in order."""
    return Tokens.split(pc.ascii_lower(texts)).hashes()


def split_terms(texts: pa.Array) -> Tokens:
    """Split each text into terms. Characters are replaced one for one, preserving positions."""
    normalized = pc.replace_substring_regex(texts, _NON_ASCII_SEPARATOR_PATTERN, " ")
    return Tokens.split(pc.utf8_lower(normalized), _ASCII_SEPARATORS)


def term_hashes(texts: pa.Array) -> Ragged:
    """Return the hashes of each text's terms, in order."""
    return split_terms(texts).hashes()


def shingles(words: Ragged, width: int) -> Ragged:
    """Hash every window of ``width`` words. A shorter, non-empty text yields a single shingle."""
    positions = words.places()
    remaining = np.repeat(words.sizes, words.sizes) - positions
    hashes = words.values
    for offset in range(1, width):
        hashes = hashes * _GOLDEN_RATIO + np.roll(words.values, -offset) * (
            remaining > offset
        )
    return words.holding(mix(hashes)).where((remaining >= width) | (positions == 0))
