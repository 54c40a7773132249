"""Test that packed pieces reassemble into the reference tokenizer's token IDs."""

import zlib
from collections import Counter, defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import lit
from tokenizers import Tokenizer

from hemline.llm import queries
from hemline.llm.packing import (
    OpenWindows,
    PackingConfig,
    Piece,
    pack_documents,
    build_padded_sequences,
)
from hemline.llm.tokenizing import BatchTokenizer, resolve_tokenizer_path
from tests.compare import read_table, records
from tests.llm.corpus import EDGE_CASE_TEXTS, documents, make_frame, random_text


@pytest.fixture(scope="module")
def plain():
    return Tokenizer.from_file(resolve_tokenizer_path(queries.TOKENIZER))


@pytest.fixture(scope="module")
def batched():
    return BatchTokenizer(
        Path(resolve_tokenizer_path(queries.TOKENIZER)).read_text(encoding="utf-8")
    )


def token_ids(tokenizer, text):
    return tokenizer.encode(text or "", add_special_tokens=False).ids


TEXT_FRAGMENTS = [*"aZéÉßİΣ.,!'s1 \n\xa0\x1ćक़汉", "The", "'ll", "<|endoftext|>"]


@given(
    st.lists(
        st.lists(st.sampled_from(TEXT_FRAGMENTS), max_size=12).map("".join), max_size=5
    )
)
@settings(deadline=None, derandomize=True, max_examples=400)
def test_per_word_tokenization_matches_reference(plain, batched, texts):
    assert batched.word_wise
    encoded = batched.encode(pa.array(texts, pa.string()))
    assert [ids.tolist() for ids in encoded] == [
        token_ids(plain, text) for text in texts
    ]


def test_whitespace_preserving_tokenizer_encodes_full_texts():
    tokenizer_json = Path(resolve_tokenizer_path("byte_bpe_50k.json")).read_text(
        encoding="utf-8"
    )
    texts = EDGE_CASE_TEXTS[2:13]
    tokenizer = Tokenizer.from_str(tokenizer_json)
    encoded = BatchTokenizer(tokenizer_json).encode(pa.array(texts))
    assert [ids.tolist() for ids in encoded] == [
        token_ids(tokenizer, text) for text in texts
    ]


def lengths(sequences):
    return [[len(piece.ids) for piece in sequence] for sequence in sequences]


def make_pieces(*sizes):
    return [Piece(doc_id, 0, size, np.zeros(size)) for doc_id, size in enumerate(sizes)]


def test_best_fit_emits_fullest_window_when_none_has_capacity():
    windows = OpenWindows(PackingConfig(length=10, open_windows=2, max_padding=10))
    assert lengths(windows.place(make_pieces(5, 7, 2, 6, 24))) == [
        [7, 2],
        [10],
        [10],
        [6, 4],
    ]
    assert lengths(windows.leftovers()) == [[5]]


def test_splits_document_to_fill_window_exceeding_max_padding():
    windows = OpenWindows(PackingConfig(length=10, open_windows=2, max_padding=1))
    assert lengths(windows.place(make_pieces(6, 7, 9))) == [[7, 3]]
    assert lengths(windows.drain()) == [[6, 4], [2]]


def test_packed_pieces(spark, data_dir, plain):
    docs = read_table(data_dir, "documents")
    tokens = {
        row["doc_id"]: np.array([*token_ids(plain, row["text"]), 1], "<u4")
        for row in docs
    }
    pieces = records(queries.packed_pieces(spark, data_dir))
    doc_offsets = Counter()
    sequence_lengths = Counter()
    for piece in sorted(pieces, key=lambda piece: piece["start"]):
        ids, start = tokens[piece["doc_id"]], doc_offsets[piece["doc_id"]]
        assert (piece["start"], piece["doc_tokens"]) == (start, len(ids)) and piece[
            "length"
        ] > 0
        assert piece["ids_crc32"] == zlib.crc32(ids[start : start + piece["length"]])
        doc_offsets[piece["doc_id"]] += piece["length"]
    assert doc_offsets == {doc_id: len(ids) for doc_id, ids in tokens.items()}
    for piece in sorted(pieces, key=lambda piece: piece["offset"]):
        assert piece["offset"] == sequence_lengths[piece["sequence_id"]]
        sequence_lengths[piece["sequence_id"]] += piece["length"]
    assert all(
        2048 - 16 <= size <= 2048 for size in sorted(sequence_lengths.values())[1:]
    )


def test_merges_partial_sequences_across_tasks_and_keeps_duplicate_rows(spark, plain):
    texts = [random_text(seed, seed % 25) for seed in range(150)] * 2
    docs = make_frame(spark, documents(texts, ids=[None, *range(149)] * 2)).withColumn(
        "ids", lit(0)
    )
    config = PackingConfig(length=64, open_windows=4, max_padding=2, tasks_per_merge=3)
    pieces = pack_documents(
        docs.repartition(6), resolve_tokenizer_path(queries.TOKENIZER), config
    )
    ids_by_sequence = defaultdict(bytes)
    for piece in pieces.orderBy("offset").collect():
        ids_by_sequence[piece.sequence_id] += piece.ids
    token_counts = Counter(
        np.frombuffer(b"".join(ids_by_sequence.values()), "<u4").tolist()
    )
    assert token_counts == Counter(
        token for text in texts for token in [*token_ids(plain, text), 1]
    )
    assert sum(len(ids) < 4 * 62 for ids in ids_by_sequence.values()) <= 2
    for row in build_padded_sequences(pieces, 64, pad_id=7).collect():
        assert row.ids == ids_by_sequence.pop(row.sequence_id) + b"\7\0\0\0" * (
            64 - row.n_tokens
        )
    assert not ids_by_sequence
