"""Ragged arrays and NumPy helpers that store one list per row in a flat array, for vectorised batch processing."""

from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa

# 2 ** 64 divided by the golden ratio. It is odd, so multiplying by it is invertible modulo 2 ** 64.
MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash 64-bit integers with the bijective SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def prefix_sums(lengths: np.ndarray) -> np.ndarray:
    """Return the exclusive prefix sums, followed by the total."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate the integer ranges with the given starts and lengths."""
    offsets = prefix_sums(lengths)
    return np.repeat(starts - offsets[:-1], lengths) + np.arange(offsets[-1])


def run_offsets(sorted_values: np.ndarray) -> np.ndarray:
    """Return the start offset of each run of equal values, followed by the array length."""
    is_boundary = np.ones(len(sorted_values) + 1, bool)
    is_boundary[1:-1] = sorted_values[1:] != sorted_values[:-1]
    return np.flatnonzero(is_boundary)


def indices_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return the zero-based index of each value within its run of equal values."""
    return concat_ranges(0, np.diff(run_offsets(sorted_values)))


def unique_counts(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct values in ascending order, and their counts."""
    sorted_values = np.sort(values)
    offsets = run_offsets(sorted_values)
    return sorted_values[offsets[:-1]], np.diff(offsets)


def sigmoid(log_odds: np.ndarray) -> np.ndarray:
    """Convert log odds to probabilities. Numerically stable for inputs of any magnitude."""
    return np.exp(-np.logaddexp(0.0, -log_odds))


@dataclass(frozen=True)
class Ragged:
    """Variable-length lists: list ``i`` is ``values[offsets[i]:offsets[i + 1]]``, and the first offset is 0."""

    values: np.ndarray
    offsets: np.ndarray

    @classmethod
    def from_binary(
        cls, column: pa.Array | pa.ChunkedArray, dtype: np.dtype | type | str
    ) -> "Ragged":
        """Decode a binary column whose values are packed arrays of ``dtype``. The column must not contain nulls."""
        column = column.cast(pa.large_binary())
        if isinstance(column, pa.ChunkedArray):
            column = column.combine_chunks()
        _, byte_offsets, data = column.buffers()
        byte_offsets = np.frombuffer(byte_offsets, np.int64)[
            column.offset : column.offset + len(column) + 1
        ]
        values = np.frombuffer(data[byte_offsets[0] : byte_offsets[-1]], dtype)
        return cls(values, (byte_offsets - byte_offsets[0]) // values.itemsize)

    @classmethod
    def joined(cls, arrays: list["Ragged"]) -> "Ragged":
        """Concatenate one or more ragged arrays."""
        lengths = np.concatenate([array.lengths for array in arrays])
        return cls(
            np.concatenate([array.values for array in arrays]), prefix_sums(lengths)
        )

    def to_binary(self) -> pa.Array:
        """Encode each list as a binary value, so Spark can transfer it without per-element serialisation."""
        byte_offsets = (self.offsets * self.values.itemsize).astype(np.int64)
        buffers = [
            None,
            pa.py_buffer(byte_offsets),
            pa.py_buffer(np.ascontiguousarray(self.values)),
        ]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def __getitem__(self, row: int) -> np.ndarray:
        return self.values[self.offsets[row] : self.offsets[row + 1]]

    @cached_property
    def lengths(self) -> np.ndarray:
        """The length of each list."""
        return np.diff(self.offsets)

    @cached_property
    def owners(self) -> np.ndarray:
        """The row index of each value."""
        return np.repeat(np.arange(len(self)), self.lengths)

    def take(self, rows: np.ndarray) -> "Ragged":
        """Select the lists at the given row indices, in the given order."""
        lengths = self.lengths[rows]
        return Ragged(
            self.values[concat_ranges(self.offsets[rows], lengths)],
            prefix_sums(lengths),
        )

    def where(self, mask: np.ndarray) -> "Ragged":
        """Filter the values of each list by a boolean mask, preserving the number of lists."""
        indices = np.flatnonzero(mask)
        return Ragged(self.values[indices], np.searchsorted(indices, self.offsets))

    def reduce(self, terms: np.ndarray, ufunc: np.ufunc = np.add) -> np.ndarray:
        """Reduce ``terms`` (one entry per value) within each list, summing by default. Empty lists yield 0."""
        is_nonempty = self.lengths > 0
        reduced = ufunc.reduceat(terms, self.offsets[:-1][is_nonempty])
        result = np.zeros(len(self), reduced.dtype)
        result[is_nonempty] = reduced
        return result

    def tallied(self) -> tuple["Ragged", np.ndarray]:
        """Return the distinct values of each list in ascending order, and their counts within that list."""
        sorted_lists = Ragged(self.values.copy(), self.offsets)
        for row in range(len(self)):
            sorted_lists[row].sort()
        is_boundary = np.ones(len(self.values) + 1, bool)
        is_boundary[1:-1] = sorted_lists.values[1:] != sorted_lists.values[:-1]
        is_boundary[self.offsets] = True
        boundaries = np.flatnonzero(is_boundary)
        return Ragged(
            sorted_lists.values[boundaries[:-1]],
            np.searchsorted(boundaries, self.offsets),
        ), np.diff(boundaries)


@dataclass(frozen=True)
class ShardLayout:
    """A range partitioning of numbered groups with known sizes into equal-sized shards.

    Small adjacent groups share a shard, and a large group is split across as many shards as it needs.
    """

    bases: np.ndarray
    shard_size: int

    @classmethod
    def of(cls, group_sizes: np.ndarray, max_shard_size: int) -> "ShardLayout":
        """Build a layout with the fewest equal-sized shards that fit within ``max_shard_size``."""
        group_offsets = prefix_sums(group_sizes)
        total_size = max(int(group_offsets[-1]), 1)
        n_shards = -(-total_size // max_shard_size)
        return cls(group_offsets, -(-total_size // n_shards))

    def place(self, group_ids: np.ndarray, hashes: np.ndarray) -> np.ndarray:
        """Return the shard ID of each member, given its group ID and a signed hash of the member."""
        group_sizes = np.maximum(self.bases[group_ids + 1] - self.bases[group_ids], 1)
        return (self.bases[group_ids] + hashes % group_sizes) // self.shard_size

    def shards(self, group_ids: np.ndarray) -> Ragged:
        """Return the IDs of all shards that may contain members of each group."""
        starts = self.bases[group_ids]
        ends = self.bases[group_ids + 1]
        first_shards = starts // self.shard_size
        shard_counts = np.where(
            ends > starts, (ends - 1) // self.shard_size - first_shards + 1, 0
        )
        return Ragged(
            concat_ranges(first_shards, shard_counts), prefix_sums(shard_counts)
        )
