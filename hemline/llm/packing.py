"""Pack a stream of tokenized documents into fixed-length sequences.

Implements bounded-space best-fit bin packing (Csirik and Johnson, "Bounded space on-line bin
packing: best is better than first", 2001). Each task keeps a fixed number of windows (bins) open
and assigns each document to the fullest one it fits in. If none fits, the task emits the fullest
window and opens a new one. Only the windows still open at the end are shuffled, to be merged with
those of a few other tasks.
"""

from bisect import bisect_left, insort
from collections.abc import Iterable, Iterator
from dataclasses import dataclass, field
from itertools import chain, islice
from operator import attrgetter
from pathlib import Path
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    col,
    collect_list,
    concat,
    expr,
    lit,
    rpad,
    sort_array,
    struct,
)
from pyspark.sql.pandas.types import from_arrow_schema

from hemline.llm.tasks import (
    sanitize_text,
    release_memory,
    add_library_to_worker_path,
    stage_in_small_batches,
)
from hemline.llm.tokenizing import BYTES_PER_VOCABULARY, BatchTokenizer

TOKEN_ID_DTYPE = np.dtype("<u4")

_INT_COLUMNS = ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")
_PIECE_SCHEMA = pa.schema(
    [*((name, pa.int64()) for name in _INT_COLUMNS), ("ids", pa.binary())]
)
_PIECES_PER_BATCH = 1024

# sequence_id = partition ID * _IDS_PER_TASK + index within the task. Leftover windows, and the
# windows merged from them, use the upper half of the task's ID range.
_IDS_PER_TASK = 2**32
_LEFTOVER_ID_OFFSET = _IDS_PER_TASK // 2

_remaining_capacity = attrgetter("room")


@dataclass(frozen=True)
class PackingConfig:
    """Settings for sequence packing.

    Sequences hold at most ``length`` tokens, and ``end_id`` is appended to every document.
    A document that fits in one sequence is split only to fill a window that would otherwise need
    more than ``max_padding`` padding tokens. Set ``max_padding`` to ``length`` to disable this.
    """

    length: int = 2048
    end_id: int = 1
    open_windows: int = 64
    max_padding: int = 16
    tasks_per_merge: int = 4


class Piece(NamedTuple):
    doc_id: int | None
    start: int
    doc_tokens: int
    ids: np.ndarray

    def cut(self, length: int) -> tuple["Piece", "Piece"]:
        remainder = self._replace(start=self.start + length, ids=self.ids[length:])
        return self._replace(ids=self.ids[:length]), remainder


@dataclass
class _Window:
    room: int
    pieces: list[Piece] = field(default_factory=list)

    def fill(self, piece: Piece) -> Piece:
        """Append as much of the piece as fits and return the remainder."""
        head, remainder = piece.cut(self.room)
        self.pieces.append(head._replace(ids=head.ids.copy()))
        self.room -= len(head.ids)
        return remainder


class OpenWindows:
    """A task's open windows, sorted by ascending remaining capacity."""

    def __init__(self, packing: PackingConfig) -> None:
        self._packing = packing
        self._limit = packing.open_windows
        self._windows: list[_Window] = []

    def place(self, pieces: Iterable[Piece]) -> Iterator[list[Piece]]:
        """Assign each piece to its best-fit window, yielding windows as they are closed."""
        max_length = self._packing.length
        for piece in pieces:
            while num_tokens := len(piece.ids):
                best_fit_index = bisect_left(
                    self._windows, num_tokens, key=_remaining_capacity
                )
                if best_fit_index < len(self._windows):
                    window = self._windows.pop(best_fit_index)
                elif num_tokens >= max_length or len(self._windows) < self._limit:
                    window = _Window(max_length)
                else:
                    fullest = self._windows.pop(0)
                    if fullest.room > self._packing.max_padding:
                        piece = fullest.fill(piece)
                    yield fullest.pieces
                    continue
                piece = window.fill(piece)
                if window.room:
                    insort(self._windows, window, key=_remaining_capacity)
                else:
                    yield window.pieces

    def drain(self) -> Iterator[list[Piece]]:
        """Flush all windows, repacking the emptiest into the others until only one remains."""
        while len(self._windows) > 1:
            emptiest = self._windows.pop()
            self._limit = len(self._windows)
            yield from self.place(emptiest.pieces)
        yield from self.leftovers()

    def leftovers(self) -> list[list[Piece]]:
        return [window.pieces for window in self._windows]


def pack_documents(
    docs: DataFrame, tokenizer_path: str, packing: PackingConfig = PackingConfig()
) -> DataFrame:
    """Tokenize ``docs(doc_id, text)`` and pack the tokens into sequences.

    Returns one row per piece: doc_id, start, length, doc_tokens, sequence_id, offset and ids.
    ``start`` is the piece's position in its document and ``offset`` its position in its sequence.
    ``ids`` holds the token IDs as little-endian uint32 values.

    Every token of every input row appears in exactly one piece, so rows are not deduplicated.
    Null or blank text produces only the end token, and a null ``doc_id`` stays null. Other input
    columns are ignored.

    The tokenizer file is read on the driver and sent to the tasks. Their output is staged in the
    shared directory, so the sequences stay the same if a task is retried.
    """
    add_library_to_worker_path(docs.sparkSession)
    tokenizer_json = Path(tokenizer_path).read_text(encoding="utf-8")

    def pack_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        first_id = TaskContext.get().partitionId() * _IDS_PER_TASK
        windows = OpenWindows(packing)
        documents = _tokenize_documents(
            batches, BatchTokenizer(tokenizer_json), packing.end_id
        )
        yield from _to_record_batches(windows.place(documents), first_id)
        yield from _to_record_batches(
            windows.leftovers(), first_id + _LEFTOVER_ID_OFFSET
        )
        release_memory()

    def merge_leftovers(leftovers: pa.Table) -> pa.Table:
        sort_keys = [
            ("length", "descending"),
            ("sequence_id", "ascending"),
            ("offset", "ascending"),
        ]
        columns = leftovers.sort_by(sort_keys).to_pydict()
        token_ids = (np.frombuffer(buffer, TOKEN_ID_DTYPE) for buffer in columns["ids"])
        pieces = map(
            Piece, columns["doc_id"], columns["start"], columns["doc_tokens"], token_ids
        )
        windows = OpenWindows(packing)
        first_id = int(leftovers["sequence_id"].to_numpy().min())
        merged = _to_record_batches(
            chain(windows.place(pieces), windows.drain()), first_id
        )
        return pa.Table.from_batches(merged, _PIECE_SCHEMA)

    schema = from_arrow_schema(_PIECE_SCHEMA)
    texts_df = docs.select(col("doc_id").cast("long"), sanitize_text("text"))
    packed_df = stage_in_small_batches(
        texts_df.mapInArrow(pack_partition, schema), "packed"
    )
    is_leftover = col("sequence_id") % _IDS_PER_TASK >= _LEFTOVER_ID_OFFSET
    merge_group = expr(f"sequence_id div {_IDS_PER_TASK * packing.tasks_per_merge}")
    grouped_leftovers = (
        packed_df.where(is_leftover).withColumn("group", merge_group).groupBy("group")
    )
    return packed_df.where(~is_leftover).union(
        grouped_leftovers.applyInArrow(merge_leftovers, schema)
    )


def build_padded_sequences(
    pieces: DataFrame, length: int = 2048, pad_id: int = 0
) -> DataFrame:
    """Return one row per sequence: sequence_id, n_tokens and ids, right-padded to ``length``."""
    sorted_chunks = sort_array(collect_list(struct("offset", "ids")))["ids"]
    concatenated_ids = aggregate(
        sorted_chunks, lit(b""), lambda acc, chunk: concat(acc, chunk)
    )
    padding = lit(np.array(pad_id, TOKEN_ID_DTYPE).tobytes())
    return pieces.groupBy("sequence_id").agg(
        F.sum("length").alias("n_tokens"),
        rpad(concatenated_ids, length * TOKEN_ID_DTYPE.itemsize, padding).alias("ids"),
    )


def _tokenize_documents(
    batches: Iterator[pa.RecordBatch], tokenizer: BatchTokenizer, end_id: int
) -> Iterator[Piece]:
    end_token = np.array([end_id], TOKEN_ID_DTYPE)
    while batch := _coalesce_next_batches(batches):
        for doc_id, ids in zip(
            batch.column(0).to_pylist(), tokenizer.encode(batch.column(1))
        ):
            yield Piece(
                doc_id,
                0,
                len(ids) + 1,
                np.concatenate([ids, end_token], dtype=TOKEN_ID_DTYPE),
            )


def _coalesce_next_batches(batches: Iterator[pa.RecordBatch]) -> pa.RecordBatch | None:
    """Concatenate the next batches up to roughly the size the tokenizer processes at once."""
    buffered = []
    for batch in batches:
        buffered.append(batch)
        if sum(b.nbytes for b in buffered) > 0.75 * BYTES_PER_VOCABULARY:
            break
    return pa.concat_batches(buffered) if buffered else None


def _to_record_batches(
    sequences: Iterable[list[Piece]], first_id: int
) -> Iterator[pa.RecordBatch]:
    def iter_rows() -> Iterator[tuple]:
        for sequence_id, pieces in enumerate(sequences, first_id):
            offset = 0
            for doc_id, start, doc_tokens, ids in pieces:
                yield doc_id, start, len(
                    ids
                ), doc_tokens, sequence_id, offset, ids.tobytes()
                offset += len(ids)

    rows = iter_rows()
    while batch := list(islice(rows, _PIECES_PER_BATCH)):
        yield pa.record_batch(list(zip(*batch)), schema=_PIECE_SCHEMA)
