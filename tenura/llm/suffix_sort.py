"""Suffix sorting with a mergesort that compares suffixes using polynomial prefix hashes.

The longest common extension of two suffixes is found by binary search on the hashes, and the next byte determines
their order, so a comparison takes logarithmic time. Hashes can collide, so the result is verified against the bytes.
"""

from dataclasses import dataclass
from itertools import count

import numpy as np

from tenura.llm.text_blocks import sliding_uint64_view, run_starts

# Beyond this depth, some texts (Thue-Morse strings) collide under every base.
MAX_DEPTH = 255
_LEADING_BYTES = 8


class PrefixHashes:
    """Compares the first `depth` bytes of suffixes of `data`. Arithmetic is modulo 2^64."""

    def __init__(self, data: np.ndarray, depth: int, base: int) -> None:
        self._data, self._depth = data, depth
        self._powers = np.cumprod(np.full(len(data), base, np.uint64))
        self._prefixes = np.zeros(len(data) + 1, np.uint64)
        np.cumsum(self._powers * data, out=self._prefixes[1:])

    def common_extension(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """Return the longest common prefix (LCP) length of each pair of suffixes, capped at `depth`."""
        prefixes = self._prefixes
        left_scale = self._powers[right]
        right_scale = self._powers[left]
        # To compare two substring hashes, multiply each by the power of the base at the other's start offset.
        start_diff = prefixes[left] * left_scale - prefixes[right] * right_scale
        lcp = np.zeros(len(left), np.int64)
        for bit in reversed(range(self._depth.bit_length())):
            candidate = np.minimum(lcp + (1 << bit), self._depth)
            is_equal = (
                prefixes[left + candidate] * left_scale
                - prefixes[right + candidate] * right_scale
                == start_diff
            )
            lcp = np.where(is_equal, candidate, lcp)
        return lcp

    def precedes(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        compare_offset = np.minimum(self.common_extension(left, right), self._depth - 1)
        return self._data[left + compare_offset] < self._data[right + compare_offset]


@dataclass(frozen=True)
class SuffixArray:
    order: np.ndarray  # Indices of the input suffixes, in lexicographic order.
    repeats: (
        np.ndarray
    )  # Whether each sorted suffix equals its predecessor over the full depth.


def sort_suffixes(
    data: np.ndarray, starts: np.ndarray, depth: int, base: int = 0x9E3779B97F4A7C15
) -> SuffixArray:
    """Sort the suffixes at `starts` by their first `depth` bytes, which must all lie within `data`.

    Suffixes are bucketed by their leading bytes, and the mergesort is vectorized across buckets. If verification finds
    a suffix misplaced by a hash collision, the sort is retried with a different base.
    """
    words = sliding_uint64_view(np.pad(data, (0, 8)), ">")
    bucket_keys = _read_sort_keys(words, starts, min(depth, _LEADING_BYTES))
    bucket_order = np.argsort(bucket_keys)
    is_bucket_start = run_starts(bucket_keys[bucket_order])
    for attempt in count():
        order = _mergesort(
            bucket_order.copy(),
            is_bucket_start,
            starts,
            PrefixHashes(data, depth, base),
        )
        if (
            is_duplicate := _verify_sort_order(
                words, starts[order], is_bucket_start, depth
            )
        ) is not None:
            return SuffixArray(order, is_duplicate)
        base = int(np.random.default_rng(attempt).integers(1 << 63)) | 1


def _read_sort_keys(
    words: np.ndarray, positions: np.ndarray, length: int
) -> np.ndarray:
    """Read up to eight bytes at each position as an integer key that preserves lexicographic order."""
    return words[positions].astype(np.uint64) >> np.uint64(8 * max(8 - length, 0))


def _mergesort(
    order: np.ndarray,
    is_bucket_start: np.ndarray,
    starts: np.ndarray,
    hashes: PrefixHashes,
) -> np.ndarray:
    """Sort each bucket in place with a bottom-up mergesort.

    Each merge binary-searches the left run for the insertion point of every suffix in the right run.
    """
    bucket_starts = np.flatnonzero(is_bucket_start)
    sizes = np.diff(bucket_starts, append=len(order))
    positions = np.arange(len(order))
    bucket_size = np.repeat(sizes, sizes)
    rank, width = positions - np.repeat(bucket_starts, sizes), 1
    while (is_unsorted := bucket_size > width).any():
        positions = positions[is_unsorted]
        bucket_size = bucket_size[is_unsorted]
        rank = rank[is_unsorted]
        current = order[positions]
        in_right = rank & width != 0
        right_indices = np.flatnonzero(in_right)
        suffixes = starts[current]
        run_offsets = rank[right_indices] & (width - 1)
        right_suffixes = suffixes[right_indices]
        insert_pos = right_indices - run_offsets - width
        for step in [*(width >> shift for shift in range(1, width.bit_length())), 1]:
            insert_pos += step * ~hashes.precedes(
                right_suffixes, suffixes[insert_pos + step - 1]
            )
        # Hash collisions can make comparisons inconsistent, but every suffix must still get a unique position.
        insert_pos = np.maximum.accumulate(insert_pos)
        is_free = np.ones(len(positions), bool)
        is_free[insert_pos + run_offsets] = False
        order[positions[insert_pos + run_offsets]], order[positions[is_free]] = (
            current[right_indices],
            current[~in_right],
        )
        width *= 2
    return order


def _verify_sort_order(
    words: np.ndarray, suffixes: np.ndarray, is_bucket_start: np.ndarray, depth: int
) -> np.ndarray | None:
    """Return a mask of the suffixes that equal their predecessor byte for byte, or None if any is out of order."""
    ties = np.flatnonzero(~is_bucket_start)
    for offset in range(_LEADING_BYTES, depth, 8):
        prev_keys, keys = (
            _read_sort_keys(words, suffixes[indices] + offset, depth - offset)
            for indices in (ties - 1, ties)
        )
        if (prev_keys > keys).any():
            return None
        ties = ties[prev_keys == keys]
    is_duplicate = np.zeros(len(suffixes), bool)
    is_duplicate[ties] = True
    return is_duplicate
