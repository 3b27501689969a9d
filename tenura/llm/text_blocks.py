"""Flat NumPy byte buffers for Arrow text arrays, and indexing helpers for ragged arrays."""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa


@dataclass(frozen=True)
class TextBlock:
    """Texts concatenated into one buffer: text `i` is `data[offsets[i]:offsets[i + 1]]`."""

    data: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "TextBlock":
        """Build a block from an Arrow string or binary array, which must not contain nulls."""
        texts = texts.cast(pa.large_binary())
        texts = texts.combine_chunks() if isinstance(texts, pa.ChunkedArray) else texts
        if not len(texts):
            return cls(np.empty(0, np.uint8), np.zeros(1, np.int64))
        _, offsets, data = texts.buffers()
        offsets = np.frombuffer(offsets, np.int64)[
            texts.offset : texts.offset + len(texts) + 1
        ]
        return cls(
            np.frombuffer(data or b"", np.uint8)[offsets[0] : offsets[-1]],
            offsets - offsets[0],
        )

    def __len__(self) -> int:
        return len(self.offsets) - 1

    @property
    def lengths(self) -> np.ndarray:
        return np.diff(self.offsets)

    def to_arrow(self) -> pa.Array:
        buffers = [None, pa.py_buffer(self.offsets), pa.py_buffer(self.data)]
        return pa.Array.from_buffers(pa.large_binary(), len(self), buffers)


def batch_slices(texts: pa.Array, max_bytes: int) -> Iterator[slice]:
    """Yield consecutive slices of whole texts, each at most `max_bytes`. An oversized text gets its own slice."""
    offsets, start = TextBlock.of(texts).offsets, 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + max_bytes, "right")) - 1,
        )
        yield slice(start, end)
        start = end


def offsets_from_lengths(lengths: np.ndarray) -> np.ndarray:
    """Convert lengths to start offsets, followed by the final end offset."""
    return np.concatenate([[0], np.cumsum(lengths, dtype=np.int64)])


def enumerate_ragged(row_lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the row index and the position within that row for every element of a ragged array."""
    row_indices = np.repeat(np.arange(len(row_lengths)), row_lengths)
    return (
        row_indices,
        np.arange(len(row_indices)) - offsets_from_lengths(row_lengths)[row_indices],
    )


def run_starts(*keys: np.ndarray) -> np.ndarray:
    """Return a mask marking the start of each run of elements that are equal in all `keys`."""
    is_run_start = np.zeros(len(keys[0]), bool)
    is_run_start[:1] = True
    for key in keys:
        is_run_start[1:] |= key[1:] != key[:-1]
    return is_run_start


def sliding_uint64_view(data: np.ndarray, byte_order: str = "<") -> np.ndarray:
    """Return a view whose element `i` is `data[i:i + 8]` read as one unsigned integer."""
    return np.ndarray(max(len(data) - 7, 0), f"{byte_order}u8", data, strides=(1,))


@dataclass(frozen=True)
class Windows:
    """Sliding windows over a flat token array. Windows never cross text boundaries."""

    owners: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    width: int

    @classmethod
    def covering(cls, offsets: np.ndarray, width: int, stride: int) -> "Windows":
        """Create a window every `stride` tokens until each text is covered. Empty texts produce no windows."""
        lengths = np.diff(offsets)
        text_indices, window_indices = enumerate_ragged(
            (lengths > 0) + -(-np.maximum(lengths - width, 0) // stride)
        )
        starts = offsets[text_indices] + window_indices * stride
        return cls(
            text_indices,
            starts,
            np.minimum(starts + width, offsets[text_indices + 1]),
            width,
        )

    def __len__(self) -> int:
        return len(self.owners)

    def __getitem__(self, index: slice | np.ndarray) -> "Windows":
        return Windows(
            self.owners[index], self.starts[index], self.ends[index], self.width
        )

    def gather(
        self, token_ids: np.ndarray, pad_id: int
    ) -> tuple[np.ndarray, np.ndarray]:
        """Return a padded token matrix of shape (steps, windows) and a mask of its non-padding entries."""
        positions = self.starts + np.arange(self.width)[:, None]
        is_valid = positions < self.ends
        return (
            np.where(is_valid, token_ids.take(positions, mode="clip"), np.intp(pad_id)),
            is_valid,
        )
