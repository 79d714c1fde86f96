"""Vectorized text batches, stored as one contiguous UTF-8 buffer with an array of offsets."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa


def counts_to_offsets(counts: np.ndarray) -> np.ndarray:
    """Convert segment lengths to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(counts, dtype=np.int64)])


def expand_ranges(
    starts: np.ndarray, counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Expand ranges into (range index, position) arrays with one entry per position."""
    range_ids = np.repeat(np.arange(len(counts)), counts)
    return (
        range_ids,
        np.arange(len(range_ids))
        + (starts - counts_to_offsets(counts)[:-1])[range_ids],
    )


def group_values_by_row(
    values: pa.Array, row_indices: np.ndarray, row_count: int
) -> pa.Array:
    """Group ``values`` into one list per row. ``row_indices`` must be sorted in ascending order."""
    offsets = np.searchsorted(row_indices, np.arange(row_count + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def matrix_to_list_array(matrix: np.ndarray) -> pa.Array:
    """Convert a matrix to an Arrow list array with one list per row."""
    offsets = np.arange(len(matrix) + 1, dtype=np.int32) * matrix.shape[1]
    return pa.ListArray.from_arrays(offsets, matrix.ravel())


def make_struct_array(**fields) -> pa.StructArray:
    """Build an Arrow struct array from named arrays of equal length."""
    return pa.StructArray.from_arrays(
        [pa.array(field) for field in fields.values()], list(fields)
    )


class BoundedCache(dict):
    """Memoizes a function of byte strings. Skips long keys and clears all entries when full."""

    def __init__(
        self, func: Callable, capacity: int = 650_000, max_key_bytes: int = 48
    ):
        self._function = func
        self._capacity = capacity
        self._longest = max_key_bytes

    def __missing__(self, key: bytes):
        if len(self) >= self._capacity:
            self.clear()
        value = self._function(key)
        return self.setdefault(key, value) if len(key) <= self._longest else value


@dataclass(frozen=True)
class Runs:
    """Spans, such as words, in a batch of texts. ``offsets`` indexes each text's first span."""

    starts: np.ndarray
    ends: np.ndarray
    offsets: np.ndarray

    @classmethod
    def where(cls, mask: np.ndarray, offsets: np.ndarray) -> "Runs":
        """Find the maximal runs of true values in ``mask``, splitting them at ``offsets``."""
        continues_run = np.zeros(len(mask) + 1, bool)
        continues_run[1:-1] = mask[1:] & mask[:-1]
        continues_run[offsets] = False
        starts = np.flatnonzero(mask & ~continues_run[:-1])
        ends = np.flatnonzero(mask & ~continues_run[1:]) + 1
        return cls(starts, ends, np.searchsorted(starts, offsets))

    @property
    def counts(self) -> np.ndarray:
        """The number of runs in each text."""
        return np.diff(self.offsets)

    def rows(self) -> np.ndarray:
        """Return the index of the text that contains each run."""
        return np.repeat(np.arange(len(self.counts)), self.counts)


@dataclass(frozen=True)
class Texts:
    """A batch of concatenated texts; text ``i`` is ``data[offsets[i]:offsets[i + 1]]``."""

    data: bytes
    offsets: np.ndarray

    @classmethod
    def batches(cls, array: pa.Array, batch_bytes: int) -> Iterator["Texts"]:
        """Split an Arrow array into batches of about ``batch_bytes``, keeping each text whole."""
        array = array.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = array.buffers()
        offsets = np.frombuffer(offsets, np.int64)[array.offset :][: len(array) + 1]
        boundaries = np.flatnonzero(np.diff(offsets[:-1] // batch_bytes)) + 1
        for start, end in pairwise([0, *boundaries, len(array)]):
            bounds = offsets[start : end + 1]
            yield cls(
                data[bounds[0] : bounds[-1]].to_pybytes() if data else b"",
                bounds - bounds[0],
            )

    @classmethod
    def of(cls, array: pa.Array) -> "Texts":
        """Build a single batch from an entire Arrow array."""
        return next(cls.batches(array, np.iinfo(np.int64).max))

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __iter__(self) -> Iterator[bytes]:
        return (self.data[start:end] for start, end in pairwise(self.offsets.tolist()))

    @property
    def codes(self) -> np.ndarray:
        """A ``uint8`` view of the buffer."""
        return np.frombuffer(self.data, np.uint8)

    def lowered(self) -> "Texts":
        """Return the texts with ASCII letters lowercased."""
        return Texts(self.data.lower(), self.offsets)

    def is_among(self, charset: bytes) -> np.ndarray:
        """Return a mask of the bytes that are in ``charset``."""
        table = bytes(code in charset for code in range(256))
        return np.frombuffer(self.data.translate(table), bool)

    def starts_character(self) -> np.ndarray:
        """Return a mask of the bytes that start a UTF-8 code point."""
        return (self.codes & 0xC0) != 0x80

    def count(self, mask: np.ndarray) -> np.ndarray:
        """Count the bytes selected by ``mask`` in each text."""
        return np.diff(np.searchsorted(np.flatnonzero(mask), self.offsets))

    def words(self, charset: bytes) -> Runs:
        """Find the maximal runs of ``charset`` bytes within each text."""
        return Runs.where(self.is_among(charset), self.offsets)

    def slices(self, starts: np.ndarray, ends: np.ndarray) -> pa.Array:
        """Extract byte ranges as an Arrow array. The ranges must be sorted and non-overlapping."""
        bounds = np.append(np.column_stack([starts, ends]), len(self.data)).astype(
            np.int64
        )
        buffers = [None, pa.py_buffer(bounds), pa.py_buffer(self.data)]
        with_gaps = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers)
        return with_gaps.take(np.arange(0, len(with_gaps), 2))
