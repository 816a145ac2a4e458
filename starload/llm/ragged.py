"""Variable-length rows stored in a flat NumPy array for vectorized batch processing."""

from __future__ import annotations

from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row ``i`` is ``values[offsets[i]:offsets[i + 1]]``, as in Arrow."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> Ragged:
        return cls(values, np.concatenate(([0], np.cumsum(sizes, dtype=np.int64))))

    @classmethod
    def ranges(cls, starts: np.ndarray | int, sizes: np.ndarray) -> Ragged:
        """Build an array whose row ``i`` is ``range(starts[i], starts[i] + sizes[i])``."""
        offsets = cls.of_sizes(sizes, sizes).offsets
        return cls(
            np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes), offsets
        )

    @classmethod
    def from_lists(cls, lists: pa.ListArray) -> Ragged:
        return cls.of_sizes(
            lists.flatten().to_numpy(), lists.value_lengths().to_numpy()
        )

    @classmethod
    def from_bytes(cls, texts: pa.Array) -> Ragged:
        """Return a zero-copy byte view of a string or binary array, which must have no nulls."""
        texts = texts.cast(pa.large_binary())
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[texts.offset :][: len(texts) + 1]
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]]
        return cls(values, offsets - offsets[0])

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.offsets)

    @property
    def rows(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    @property
    def places(self) -> np.ndarray:
        """The position of each value within its row."""
        return Ragged.ranges(0, self.sizes).values

    def holding(self, values: np.ndarray) -> Ragged:
        """Return an array with the same row offsets and the given values."""
        return Ragged(values, self.offsets)

    def where(self, mask: np.ndarray) -> Ragged:
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def take(self, rows: np.ndarray) -> Ragged:
        starts = self.offsets[rows]
        indices = Ragged.ranges(starts, self.offsets[rows + 1] - starts)
        return indices.holding(self.values[indices.values])

    def sums(self, dtype: type | None = None) -> np.ndarray:
        """Sum each row, returning 0 for empty rows. Values may be vectors."""
        nonempty = self.sizes > 0
        sums = np.zeros((len(self), *self.values.shape[1:]), dtype or self.values.dtype)
        sums[nonempty] = np.add.reduceat(
            self.values, self.offsets[:-1][nonempty], dtype=sums.dtype
        )
        return sums

    def distinct(self) -> Ragged:
        """Return the distinct values of each row in ascending order."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.holding(values).where(is_first[:-1])

    def to_lists(self) -> pa.ListArray:
        """Convert to Arrow lists, reinterpreting uint64 as int64 as Spark has no unsigned types."""
        values = (
            self.values.view(np.int64)
            if self.values.dtype == np.uint64
            else self.values
        )
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), values)

    def to_bytes(self) -> pa.BinaryArray:
        """Serialize each row as the raw bytes of its values."""
        offsets = pa.py_buffer(self.offsets.astype(np.int64) * self.values.itemsize)
        buffers = [
            None,
            offsets,
            pa.py_buffer(np.ascontiguousarray(self.values).view(np.uint8)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )
