"""Ragged arrays backed by a flat NumPy array, with conversion to and from Arrow."""

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Texts are processed in slices of about this size so that intermediate arrays fit in CPU cache.
RUN_BYTES = 1 << 19


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[bounds[i]:bounds[i + 1]]` and `bounds[0]` is 0."""

    values: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of_sizes(cls, values: np.ndarray, sizes: np.ndarray) -> "Ragged":
        return cls(values, sizes_to_offsets(sizes))

    @classmethod
    def from_binary(
        cls, array: pa.Array | pa.ChunkedArray, dtype: type = np.uint8
    ) -> "Ragged":
        """View a string or binary array as rows of `dtype` values. Nulls become empty rows."""
        array = whole(array).cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        bounds = np.frombuffer(offsets, np.int64, len(array) + 1, array.offset * 8)
        raw_bytes = np.frombuffer(data or b"", np.uint8)[bounds[0] : bounds[-1]]
        return cls(
            raw_bytes.view(dtype), (bounds - bounds[0]) // np.dtype(dtype).itemsize
        )

    @classmethod
    def from_lists(cls, array: pa.Array | pa.ChunkedArray) -> "Ragged":
        array = whole(array)
        sizes = pc.list_value_length(array).fill_null(0).to_numpy()
        return cls.of_sizes(array.flatten().to_numpy(), sizes)

    def to_binary(self) -> pa.Array:
        offsets = pa.array(self.bounds * self.values.itemsize, pa.int32()).buffers()[1]
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        return pa.Array.from_buffers(pa.binary(), len(self), [None, offsets, data])

    def to_lists(self) -> pa.Array:
        return pa.ListArray.from_arrays(pa.array(self.bounds, pa.int32()), self.values)

    def __len__(self) -> int:
        return len(self.bounds) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.bounds[row] : self.bounds[row + 1]]

    def __iter__(self) -> Iterator[np.ndarray]:
        return (self.values[start:end] for start, end in pairwise(self.bounds.tolist()))

    @property
    def sizes(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.sizes)

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values by `mask`, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.bounds))


def whole(array: pa.Array | pa.ChunkedArray) -> pa.Array:
    return array.combine_chunks() if isinstance(array, pa.ChunkedArray) else array


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Return the cumulative sums of `sizes` with a leading 0."""
    offsets = np.zeros(len(sizes) + 1, np.int64)
    np.cumsum(sizes, out=offsets[1:])
    return offsets


def ranges(starts: np.ndarray | int, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges defined by `starts` and `sizes`."""
    offsets = sizes_to_offsets(sizes)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], sizes)


def runs(texts: pa.Array, target_bytes: int = RUN_BYTES) -> Iterator[slice]:
    """Split a batch into row slices. Only a slice's last text can push it over `target_bytes`."""
    byte_offsets = sizes_to_offsets(pc.binary_length(texts).fill_null(0).to_numpy())[
        :-1
    ]
    slice_starts = np.flatnonzero(
        np.diff(byte_offsets // target_bytes, prepend=-1)
    ).tolist()
    return (slice(start, end) for start, end in pairwise([*slice_starts, len(texts)]))
