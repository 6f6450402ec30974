"""Ragged arrays backed by flat NumPy arrays, for vectorized processing within a task."""

import io
from typing import NamedTuple

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert list lengths to start offsets, followed by the end offset of the last list."""
    offsets = np.zeros(len(counts) + 1, np.int64)
    np.cumsum(counts, out=offsets[1:])
    return offsets


def concat_ranges(starts: np.ndarray | int, counts: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + count)`` for each start and count."""
    offsets = counts_to_offsets(counts)
    return np.repeat(starts - offsets[:-1], counts) + np.arange(offsets[-1])


def run_offsets(*columns: np.ndarray) -> np.ndarray:
    """Return the boundary offsets of runs of consecutive rows that are equal in all ``columns``."""
    is_boundary = np.ones(len(columns[0]) + 1, bool)
    is_boundary[1:-1] = np.logical_or.reduce(
        [column[1:] != column[:-1] for column in columns]
    )
    return np.flatnonzero(is_boundary)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the SplitMix64 finalizer, which is bijective."""
    values = values.astype(np.uint64)
    values ^= values >> 30
    values *= 0xBF58476D1CE4E5B9
    values ^= values >> 27
    values *= 0x94D049BB133111EB
    values ^= values >> 31
    return values


def serialize_array(array: np.ndarray) -> list[bytes]:
    """Serialize an array, including its dtype and shape, into a single-row binary column."""
    buffer = io.BytesIO()
    np.save(buffer, array)
    return [buffer.getvalue()]


def deserialize_array(column: pa.Array) -> np.ndarray:
    """Deserialize the array in the first row of a :func:`serialize_array` column."""
    return np.load(io.BytesIO(column[0].as_py()))


class Ragged(NamedTuple):
    """A ragged array in which list ``i`` is ``values[bounds[i]:bounds[i + 1]]``."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def from_binary(cls, column: pa.Array, dtype) -> "Ragged":
        """View each binary or string value as a list of ``dtype``; nulls become empty lists."""
        column = column.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = column.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(column) + 1, 8 * column.offset)
        values = np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]].view(
            dtype
        )
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    @classmethod
    def from_lists(cls, column: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list column; nulls become empty lists."""
        counts = column.value_lengths().fill_null(0).to_numpy()
        return cls(
            column.flatten().to_numpy(zero_copy_only=False), counts_to_offsets(counts)
        )

    def to_binary(self) -> pa.Array:
        """Encode each list as one binary value, which Spark transfers without per-element work."""
        offsets = pa.py_buffer(self.bounds.astype(np.int64) * self.values.itemsize)
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(
            pa.large_binary(), self.rows, [None, offsets, data]
        )

    @property
    def rows(self) -> int:
        """The number of lists."""
        return len(self.bounds) - 1

    @property
    def counts(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each element of ``values``."""
        return np.repeat(np.arange(self.rows), self.counts)

    def row(self, index: int) -> np.ndarray:
        """Return the list at ``index``."""
        return self.values[self.bounds[index] : self.bounds[index + 1]]

    def locate(self, flat_indices: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Map indices into ``values`` to row indices and offsets within those rows."""
        rows = np.searchsorted(self.bounds, flat_indices, "right") - 1
        return rows, flat_indices - self.bounds[rows]

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select lists by row index, in the given order."""
        starts = self.bounds[rows]
        counts = self.bounds[rows + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, counts)], counts_to_offsets(counts)
        )

    def sums(self, dtype=None) -> np.ndarray:
        """Return the sum of each list, or 0 for an empty list."""
        totals = np.zeros(
            (self.rows, *self.values.shape[1:]), dtype or self.values.dtype
        )
        nonempty = np.flatnonzero(self.counts)
        totals[nonempty] = np.add.reduceat(
            self.values, self.bounds[nonempty], dtype=totals.dtype
        )
        return totals
