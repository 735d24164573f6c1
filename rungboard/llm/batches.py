"""Utilities for processing Arrow batches as NumPy arrays in size-bounded chunks."""

from collections.abc import Callable, Iterator
from dataclasses import dataclass
from itertools import pairwise

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

# Small enough for a chunk's working arrays to fit in the CPU cache.
MAX_CHUNK_BYTES = 1 << 19


def lengths_to_offsets(lengths: np.ndarray) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray | int, lengths: np.ndarray) -> np.ndarray:
    """Concatenate `arange(start, start + length)` for each (start, length) pair."""
    offsets = lengths_to_offsets(lengths)
    return np.arange(offsets[-1]) + np.repeat(starts - offsets[:-1], lengths)


@dataclass(frozen=True)
class Ragged:
    """An array of variable-length rows, where row `i` is `values[offsets[i]:offsets[i + 1]]`."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build a ragged array from an Arrow list array."""
        lengths = pc.list_value_length(lists).fill_null(0).to_numpy()
        return cls(lists.flatten().to_numpy(), lengths_to_offsets(lengths))

    @classmethod
    def of_bytes(cls, strings: pa.Array, dtype: type = np.uint8) -> "Ragged":
        """Build a ragged array from an Arrow string or binary array. Nulls become empty rows."""
        strings = strings.cast(pa.large_binary()).fill_null(b"")
        _, offsets, data = strings.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(strings) + 1, 8 * strings.offset)
        values = np.frombuffer(data, np.uint8)[offsets[0] : offsets[-1]].view(dtype)
        return cls(values, (offsets - offsets[0]) // values.itemsize)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, indices: np.ndarray) -> "Ragged":
        """Select the rows at `indices`, in the given order."""
        starts = self.offsets[indices]
        lengths = self.offsets[indices + 1] - starts
        return Ragged(
            self.values[concat_ranges(starts, lengths)], lengths_to_offsets(lengths)
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter values by a boolean mask, preserving the number of rows."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def with_values(self, values: np.ndarray) -> "Ragged":
        """Return a ragged array with the given values and the same offsets."""
        return Ragged(values, self.offsets)

    def followed_by(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to each row."""
        values = np.insert(self.values, self.offsets[1:], value)
        return Ragged(values, self.offsets + np.arange(len(self.offsets)))

    def beside(self, *others: "Ragged") -> "Ragged":
        """Concatenate each row with the corresponding rows of `others`."""
        parts = (self, *others)
        offsets = sum(part.offsets for part in parts)
        values = np.empty(offsets[-1], self.values.dtype)
        write_offsets = offsets[:-1]
        for part in parts:
            values[concat_ranges(write_offsets, part.lengths)] = part.values
            write_offsets = write_offsets + part.lengths
        return Ragged(values, offsets)

    def distinct(self) -> "Ragged":
        """Sort and deduplicate the values within each row."""
        values = self.values.copy()
        for start, end in pairwise(self.offsets.tolist()):
            values[start:end].sort()
        is_first = np.ones(len(values) + 1, bool)
        is_first[1:-1] = values[1:] != values[:-1]
        is_first[self.offsets] = True
        return self.with_values(values).where(is_first[:-1])

    def sums(self, dtype: type = np.float64) -> np.ndarray:
        """Return the sum of each row."""
        sums = np.zeros(len(self), dtype)
        non_empty = self.lengths > 0
        sums[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=dtype
        )
        return sums

    def to_lists(self) -> pa.Array:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(
            pa.array(self.offsets, pa.int32()), pa.array(self.values)
        )

    def to_bytes(self) -> pa.Array:
        """Convert to an Arrow binary array containing the raw bytes of each row."""
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        buffers = [None, offsets, pa.py_buffer(self.values)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers).cast(
            pa.binary()
        )


def bounded_slices(sizes: np.ndarray, limit: int) -> Iterator[slice]:
    """Yield consecutive row slices of total size at most `limit`; an oversized row gets its own."""
    offsets, start = lengths_to_offsets(sizes), 0
    while start < len(sizes):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + limit, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def text_slices(texts: pa.Array, limit: int = MAX_CHUNK_BYTES) -> Iterator[slice]:
    """Return `bounded_slices` over the byte lengths of `texts`. A text is never split."""
    return bounded_slices(pc.binary_length(texts).fill_null(0).to_numpy(), limit)


def apply_in_chunks(
    func: Callable[[pa.Array], pa.Array], texts: pa.Array, limit: int = MAX_CHUNK_BYTES
) -> pa.Array:
    """Apply `func`, which must be element-wise, to `texts` in chunks to bound working memory."""
    chunks = [texts[row_slice] for row_slice in text_slices(texts, limit)] or [texts]
    return pa.concat_arrays(list(map(func, chunks)))


def dictionary_encode_lists(lists: pa.Array) -> tuple[pa.Array, Ragged]:
    """Dictionary-encode a list array, returning the dictionary and each list's indices into it."""
    encoded = lists.flatten().dictionary_encode()
    lengths = pc.list_value_length(lists).to_numpy()
    return encoded.dictionary, Ragged(
        encoded.indices.to_numpy(), lengths_to_offsets(lengths)
    )


def split_text_batches(
    batches: Iterator[pa.RecordBatch],
    limit: int = MAX_CHUNK_BYTES,
    column: str = "text",
) -> Iterator[pa.RecordBatch]:
    """Split a task's record batches into chunks based on the byte size of a text column."""
    for batch in batches:
        for row_slice in text_slices(batch[column], limit):
            yield batch[row_slice]
