"""Ragged arrays: variable-length rows in one flat array, used by tasks to hold texts, ids and vectors."""

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa


def lengths_to_offsets(lengths: np.ndarray | Sequence[int]) -> np.ndarray:
    """Convert row lengths to start offsets, followed by the end offset of the last row."""
    offsets = np.zeros(len(lengths) + 1, np.int64)
    np.cumsum(np.asarray(lengths, np.int64), out=offsets[1:])
    return offsets


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the offsets that delimit runs of equal values."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    np.not_equal(sorted_values[1:], sorted_values[:-1], out=is_boundary[1:-1])
    return np.flatnonzero(is_boundary)


def portions(offsets: np.ndarray, max_values: int) -> Iterator[tuple[int, int]]:
    """Yield (start, end) row ranges of at most `max_values` values. An oversized row gets its own range."""
    start = 0
    while start < len(offsets) - 1:
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_values, "right")) - 1,
        )
        yield start, end
        start = end


@dataclass(frozen=True)
class Ragged:
    """A ragged array where row `i` is `values[offsets[i]:offsets[i + 1]]`. The rows cover all values."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of_texts(cls, texts: pa.Array) -> "Ragged":
        """Build rows of bytes from an Arrow string or binary array. Nulls become empty rows."""
        texts = texts.cast(pa.large_binary()).fill_null(b"")
        if len(texts) == 0:
            return cls(np.zeros(0, np.uint8), lengths_to_offsets([]))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64, len(texts) + 1, 8 * texts.offset)
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    @classmethod
    def of_lists(cls, lists: pa.Array) -> "Ragged":
        """Build rows from an Arrow array of numeric lists. Nulls become empty rows."""
        lengths = lists.value_lengths().fill_null(0).to_numpy()
        return cls(
            lists.flatten().to_numpy(zero_copy_only=False), lengths_to_offsets(lengths)
        )

    @classmethod
    def of_spans(
        cls, values: np.ndarray, starts: np.ndarray, lengths: np.ndarray
    ) -> "Ragged":
        """Copy each span of `values` into its own row."""
        offsets = lengths_to_offsets(lengths)
        source_indices = np.repeat(starts - offsets[:-1], lengths)
        source_indices += np.arange(offsets[-1])
        return cls(values.take(source_indices), offsets)

    @classmethod
    def concat(cls, arrays: Sequence["Ragged"]) -> "Ragged":
        """Concatenate the rows of `arrays` in order."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]),
            lengths_to_offsets(lengths),
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @cached_property
    def lengths(self) -> np.ndarray:
        """The number of values in each row."""
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def sums(self) -> np.ndarray:
        """Return the sum of each row in double precision. Empty rows sum to 0."""
        totals = np.zeros(len(self))
        non_empty = self.lengths > 0
        totals[non_empty] = np.add.reduceat(
            self.values, self.offsets[:-1][non_empty], dtype=np.float64
        )
        return totals

    def take(self, indices: np.ndarray) -> "Ragged":
        """Return the rows at `indices`, which may contain duplicates."""
        return Ragged.of_spans(
            self.values, self.offsets.take(indices), self.lengths.take(indices)
        )

    def slice(self, start: int, end: int) -> "Ragged":
        """Return a view of the rows in the range [start, end)."""
        offsets = self.offsets[start : end + 1]
        return Ragged(self.values[offsets[0] : offsets[-1]], offsets - offsets[0])

    def joined(self, group_offsets: np.ndarray) -> "Ragged":
        """Merge consecutive rows into one row per group. `group_offsets` are row indices."""
        return Ragged(self.values, self.offsets[group_offsets])

    def prepend(self, value: int) -> "Ragged":
        """Return a copy with `value` prepended to every row."""
        return self._insert(self.offsets[:-1], value)

    def append(self, value: int) -> "Ragged":
        """Return a copy with `value` appended to every row."""
        return self._insert(self.offsets[1:], value)

    def _insert(self, positions: np.ndarray, value: int) -> "Ragged":
        return Ragged(
            np.insert(self.values, positions, value),
            self.offsets + np.arange(len(self) + 1),
        )

    def portions(self, max_values: int) -> Iterator[tuple[int, int]]:
        """Split the rows into (start, end) ranges using the module-level `portions`."""
        return portions(self.offsets, max_values)

    def to_binary(self) -> pa.LargeBinaryArray:
        """Convert to an Arrow binary array holding the raw bytes of each row."""
        data = pa.py_buffer(np.ascontiguousarray(self.values))
        offsets = pa.py_buffer(self.offsets * self.values.itemsize)
        return pa.Array.from_buffers(
            pa.large_binary(), len(self), [None, offsets, data]
        )

    def to_lists(self) -> pa.ListArray:
        """Convert to an Arrow list array."""
        return pa.ListArray.from_arrays(pa.array(self.offsets, pa.int32()), self.values)
