"""Encode text batches as token ids with a saved tokenizer, tokenizing each distinct word once."""

import os
import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from hemline.llm.ragged import Ragged
from hemline.llm.tasks import release_memory, slices

TOKENIZER_DIR_ENV_VAR = "TOKENIZER_DIR"

# Plain words are Latin-1 letters, which no normaliser splits, plus optional trailing punctuation.
_LETTERS = "".join(re.findall("[A-Za-zÀ-ÖØ-öø-ÿ]", bytes(range(256)).decode("latin-1")))
_PUNCTUATION = ".,;:!?"

# Per-word encoding of this text gives wrong ids if the tokenizer is case- or whitespace-sensitive.
_PROBE_TEXT = "The  quick, quick\tÉlan's 12 Words.\nwords: naïve é Straße?! (x)"

# Bytes of text that share one dictionary of distinct words. More is faster but uses more memory.
BYTES_PER_VOCABULARY = 36 * 1024 * 1024

# The tokenizer holds on the order of a hundred bytes for every token it returns.
_BYTES_PER_CALL = 64 * 1024
_WORDS_PER_LINE = 256


def resolve_tokenizer_path(name: str, directory: str | None = None) -> str:
    """Return the tokenizer's path in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    return os.path.join(directory or os.environ[TOKENIZER_DIR_ENV_VAR], name)


class BatchTokenizer:
    """Batch equivalent of ``Tokenizer.encode(text, add_special_tokens=False)``, never truncated.

    A tokenizer that ignores case and whitespace and uses an end-of-word suffix encodes a word the
    same way in any context. In that case only a batch's distinct words are tokenized, which is
    several times faster. Other tokenizers fall back to encoding the full texts.
    """

    def __init__(self, tokenizer_json: str) -> None:
        # A task has one core, and each tokenizer thread would retain its own memory.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        word_end_ids = [
            i for token, i in vocabulary.items() if suffix and token.endswith(suffix)
        ]
        self._ends_word = np.isin(np.arange(max(vocabulary.values()) + 1), word_end_ids)
        added_tokens = [
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        ]
        probe = pa.array([_PROBE_TEXT])
        self.word_wise = (
            bool(suffix)
            and all(re.fullmatch(r"<\S+>", token) for token in added_tokens)
            and np.array_equal(
                next(self._by_word(probe)).values, next(self._whole(probe)).values
            )
        )

    def encode(self, texts: pa.Array) -> Iterator[np.ndarray]:
        """Yield the token ids of each text in order. Texts must be non-null."""
        by_word = self.word_wise and len(texts)
        for batch in slices(texts, BYTES_PER_VOCABULARY):
            for ids in self._by_word(batch) if by_word else self._whole(batch):
                yield from (ids[row] for row in range(len(ids)))
            release_memory()

    def _whole(self, texts: pa.Array) -> Iterator[Ragged]:
        for batch in slices(texts, _BYTES_PER_CALL):
            encoded = self._tokenizer.encode_batch_fast(
                batch.to_pylist(), add_special_tokens=False
            )
            yield Ragged.from_arrow(
                pa.array([enc.ids for enc in encoded], pa.list_(pa.uint32()))
            )

    def _by_word(self, texts: pa.Array) -> Iterator[Ragged]:
        word_id_slices, words = _dictionary_encode_words(texts)
        stems, suffixes = _split_stems_and_suffixes(words)
        token_lookup = Ragged.stacked(
            [self._stems(stems.dictionary), *self._whole(suffixes.dictionary)]
        )
        lookup_indices = np.stack(
            [stems.indices, suffixes.indices.to_numpy() + len(stems.dictionary)], axis=1
        )
        for word_ids in word_id_slices:
            ids = token_lookup.take(lookup_indices[word_ids.values].ravel())
            yield Ragged(ids.values, ids.offsets[2 * word_ids.offsets])

    def _stems(self, stems: pa.Array) -> Ragged:
        """Tokenize stems joined into lines, then split the ids at end-of-word tokens."""
        non_empty = pc.binary_length(stems).to_numpy() > 0
        bounds = np.append(
            np.arange(0, len(stems), _WORDS_PER_LINE), len(stems)
        ).astype(np.int32)
        lines = pc.binary_join(pa.ListArray.from_arrays(bounds, stems), " ")
        ids = Ragged.stacked(self._whole(lines)).values
        sizes = np.zeros(len(stems), np.int64)
        sizes[non_empty] = np.diff(np.flatnonzero(self._ends_word[ids]), prepend=-1)
        return Ragged.of_sizes(ids, sizes)


def _dictionary_encode_words(texts: pa.Array) -> tuple[list[Ragged], pa.Array]:
    """Return the word ids for each slice of texts, and the word dictionary they index into."""
    word_lists = [pc.ascii_split_whitespace(part) for part in slices(texts)]
    chunks = (
        pa.chunked_array([words.flatten() for words in word_lists])
        .dictionary_encode()
        .chunks
    )
    word_id_slices = [
        Ragged(chunk.indices.to_numpy(), words.offsets.to_numpy())
        for chunk, words in zip(chunks, word_lists)
    ]
    return word_id_slices, chunks[-1].dictionary


def _split_stems_and_suffixes(
    words: pa.Array,
) -> tuple[pa.DictionaryArray, pa.DictionaryArray]:
    """Split plain words into a lower-cased stem and a punctuation suffix.

    For any other word, the stem is empty and the suffix is the whole word.
    """
    is_plain = pc.match_substring_regex(words, f"^[{_LETTERS}]+[{_PUNCTUATION}]*$")
    stems = pc.if_else(
        is_plain, pc.ascii_lower(pc.ascii_rtrim(words, _PUNCTUATION)), ""
    )
    suffixes = pc.if_else(is_plain, pc.utf8_ltrim(words, _LETTERS), words)
    return stems.dictionary_encode(), suffixes.dictionary_encode()
