"""Ragged arrays backed by two flat numpy arrays, and a 64-bit hash mixing function."""

from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


def mix(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser to uint64 values. It is bijective and maps 0 to 0."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + size)`` for each start and size."""
    ends = np.cumsum(sizes)
    return np.arange(sizes.sum()) + np.repeat(starts - (ends - sizes), sizes)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)]))

    @classmethod
    def stacked(cls, parts: Iterable["Ragged"]) -> "Ragged":
        """Concatenate the rows of one or more ragged arrays."""
        values, sizes = zip(*((part.values, part.sizes) for part in parts))
        return cls.of_sizes(np.concatenate(values), np.concatenate(sizes))

    @classmethod
    def from_arrow(cls, list_array: pa.Array | pa.ChunkedArray) -> "Ragged":
        """Convert an Arrow list array. Null lists become empty rows."""
        if isinstance(list_array, pa.ChunkedArray):
            list_array = list_array.combine_chunks()
        values = list_array.flatten().to_numpy(zero_copy_only=False)
        return cls.of_sizes(values, list_array.value_lengths().fill_null(0).to_numpy())

    def to_arrow(self) -> pa.Array:
        """Convert to an Arrow list array, viewing uint64 as int64 as Spark has no unsigned type."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(self.offsets.astype(np.int32), values)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def places(self) -> np.ndarray:
        """Return the zero-based position of each value within its row."""
        return np.arange(len(self.values)) - np.repeat(self.offsets[:-1], self.sizes)

    def holding(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> "Ragged":
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, row_indices: np.ndarray) -> "Ragged":
        starts = self.offsets[row_indices]
        sizes = self.offsets[row_indices + 1] - starts
        return Ragged.of_sizes(self.values[concat_ranges(starts, sizes)], sizes)

    def sums(self) -> np.ndarray:
        """Return the sum of each row, or 0 for an empty row. Hash sums wrap on overflow."""
        non_empty = self.sizes > 0
        totals = np.add.reduceat(self.values, self.offsets[:-1][non_empty])
        sums = np.zeros((len(self), *totals.shape[1:]), totals.dtype)
        sums[non_empty] = totals
        return sums

    def distinct(self) -> "Ragged":
        """Return each row's distinct values in ascending order."""
        values = self.values.copy()
        bounds = self.offsets.tolist()
        for start, end in zip(bounds, bounds[1:]):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.holding(values).where(is_first[:-1])
