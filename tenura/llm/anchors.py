"""Content-defined segmentation of texts, so that identical substrings get the same anchor at any position.

A substring's anchor is its minimizer, the smallest hash of its n-grams (Roberts et al., 2004). Adjacent substrings
usually share an anchor, and a run of substrings with the same anchor forms a segment.
"""

from dataclasses import dataclass

import numpy as np

from tenura.llm.text_blocks import (
    TextBlock,
    sliding_uint64_view,
    enumerate_ragged,
    run_starts,
)

# Maximum number of substrings per segment, one for each bit of a bitmask.
SEGMENT_STRINGS = 32
_STRINGS_PER_BATCH = 1 << 15
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Segments:
    """Segment `i` covers `counts[i]` consecutive substrings of text `owners[i]`, from block offset `starts[i]`."""

    owners: np.ndarray
    starts: np.ndarray
    counts: np.ndarray
    anchors: np.ndarray

    @classmethod
    def of(cls, block: TextBlock, length: int) -> "Segments":
        """Build segments that cover every `length`-byte substring of each text exactly once."""
        # Exclusive bound on each text's substring starts; any later substring would cross into the next text.
        start_limits = np.maximum(block.offsets[1:] - length + 1, block.offsets[:-1])
        boundaries = np.sort(np.concatenate([block.offsets, start_limits]))
        n_substrings = max(len(block.data) - length + 1, 0)
        starts = [np.empty(0, np.int64)]
        anchors = [np.empty(0, np.uint64)]
        for offset in range(0, n_substrings, _STRINGS_PER_BATCH):
            minimizers = _minimizers(
                block.data[offset : offset + _STRINGS_PER_BATCH + length - 1], length
            )
            is_start = run_starts(minimizers)
            is_start[
                boundaries[
                    slice(
                        *np.searchsorted(boundaries, [offset, offset + len(minimizers)])
                    )
                ]
                - offset
            ] = True
            batch_starts = np.flatnonzero(is_start)
            starts.append(batch_starts + offset)
            anchors.append(mix_hashes(minimizers[batch_starts]))
        starts = np.concatenate(starts)
        anchors = np.concatenate(anchors)
        text_indices = np.repeat(
            np.arange(len(block)), np.diff(np.searchsorted(starts, block.offsets))
        )
        counts = np.diff(starts, append=n_substrings) * (
            starts < start_limits[text_indices]
        )
        return cls(text_indices, starts, counts, anchors).cut(SEGMENT_STRINGS)

    def __getitem__(self, index: slice | np.ndarray) -> "Segments":
        return Segments(
            self.owners[index],
            self.starts[index],
            self.counts[index],
            self.anchors[index],
        )

    def __len__(self) -> int:
        return len(self.starts)

    def cut(self, max_size: int | np.ndarray) -> "Segments":
        """Split the segments so that each has at most `max_size` substrings."""
        parent_idx, chunk_idx = enumerate_ragged(-(-self.counts // max_size))
        max_size = np.broadcast_to(max_size, len(self))[parent_idx]
        counts = np.minimum(self.counts[parent_idx] - chunk_idx * max_size, max_size)
        return Segments(
            self.owners[parent_idx],
            self.starts[parent_idx] + chunk_idx * max_size,
            counts,
            self.anchors[parent_idx],
        )


def mix_hashes(hashes: np.ndarray) -> np.ndarray:
    """Mix hashes into a uniform 64-bit distribution, since minimizers are skewed toward small values."""
    for _ in range(2):
        hashes = (hashes ^ hashes >> np.uint64(32)) * _MULTIPLIER
    return hashes ^ hashes >> np.uint64(32)


def row_hashes(rows: np.ndarray) -> np.ndarray:
    """Hash each row of a byte matrix. The width must be a multiple of 8."""
    hashes = np.zeros(len(rows), np.uint64)
    for column in rows.view(np.uint64).T:
        hashes = (hashes ^ hashes >> np.uint64(32) ^ column) * _MULTIPLIER
    return mix_hashes(hashes)


def _minimizers(data: np.ndarray, length: int) -> np.ndarray:
    """Return the minimum n-gram hash of each `length`-byte substring."""
    gram_size = max(8, length * 2 // 5)
    words = sliding_uint64_view(data).copy()
    gram_count = len(data) - gram_size + 1
    hashes = words[gram_size - 8 :] * _MULTIPLIER
    for offset in range(0, gram_size - 8, 8):
        hashes ^= hashes >> np.uint64(32)
        hashes += words[offset : offset + gram_count]
        hashes *= _MULTIPLIER
    window, covered = length - gram_size + 1, 1
    while step := min(covered, window - covered):
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered = covered + step
    return hashes
