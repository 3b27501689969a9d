"""Reproduce MLlib's random sampling so that a given seed yields the same forest with either trainer."""

import math
from collections.abc import Iterator, Sequence
from functools import cache
from itertools import count, islice

import numpy as np

# History length of the bootstrap RNG (WELL19937c), and how many words it can generate per batch from history alone.
_MEMORY, _RUN = 623, 64
_STATE_BITS = 19_937
# The RNG sequence is split into substreams of 2^17 words so that NumPy can vectorize across them.
_SUBSTREAM_BITS = 17
# Any uniform below 1/e ends a Poisson draw, so after this many a substream is independent of its initial product.
_OVERLAP = 128


def generate_seeds(seed: int) -> Iterator[int]:
    """Yield 64-bit seeds derived from `seed` with Java's linear congruential generator."""
    state = seed ^ 0x5DEECE66D
    while True:
        high = (state * 0x5DEECE66D + 11) % 2**48
        state = (high * 0x5DEECE66D + 11) % 2**48
        yield ((_to_int32(high >> 16) << 32) + _to_int32(state >> 16)) % 2**64


def sample_row_positions(
    seed: int, partition_sizes: Sequence[int], fraction: float
) -> Iterator[tuple[int, int]]:
    """Yield the partition ID and row index of each sampled row. `fraction` must be at most 0.4."""
    partition_seeds = generate_seeds(_to_int32(int(next(_xorshift([seed % 2**64]))[0])))
    for partition_id, size in enumerate(partition_sizes):
        index = -1
        uniforms = _uniforms([next(partition_seeds)])
        while (
            index := index
            + 1
            + int(math.log(max(next(uniforms)[0], 5e-11)) / math.log1p(-fraction))
        ) < size:
            yield partition_id, index


def feature_subsets(node_seeds: Sequence[int], num_features: int) -> np.ndarray:
    """Select ceil(sqrt(num_features)) feature indices for each node by reservoir sampling."""
    subset_size = math.ceil(math.sqrt(num_features))
    subsets = np.tile(np.arange(subset_size, dtype=np.int32), (len(node_seeds), 1))
    for feature, uniform in zip(
        range(subset_size, num_features), _uniforms(node_seeds), strict=False
    ):
        slots = (uniform * (feature + 1)).astype(int)
        subsets[slots < subset_size, slots[slots < subset_size]] = feature
    return subsets


def sort_in_hash_trie_order(trees: Sequence[int]) -> list[int]:
    """Sort tree IDs in hash trie iteration order, which determines the order in which new nodes receive seeds."""

    def get_branch_index(tree: int, shift: int) -> int:
        hash_code = (tree + ~(tree << 9)) % 2**32
        hash_code = (hash_code ^ hash_code >> 14) * 17 % 2**32
        return (hash_code ^ hash_code >> 10) >> shift & 31

    def traverse(tree_ids: Sequence[int], shift: int) -> list[int]:
        if len(tree_ids) < 2:
            return list(tree_ids)
        branches = [[] for _ in range(32)]
        for tree in tree_ids:
            branches[get_branch_index(tree, shift)].append(tree)
        branches.sort(key=lambda branch: len(branch) > 1)
        return [tree for branch in branches for tree in traverse(branch, shift + 5)]

    return (
        traverse(trees, 0)
        if len(trees) > 4
        else sorted(trees, key=lambda tree: (tree % 16, tree))
    )


def bootstrap_counts(
    seed: int, partition_id: int, num_rows: int, trees: int
) -> np.ndarray:
    """Return a partition's bootstrap counts per row and tree, drawn from Poisson(1) by multiplying uniforms."""
    num_draws = num_rows * trees
    substream_length = 2**_SUBSTREAM_BITS // 2
    num_substreams = math.ceil(
        (2 * num_draws + 12 * math.sqrt(num_draws)) / substream_length
    )
    batches = _well_generator(
        *_substream_start_states(seed + partition_id + 1, num_substreams)
    )
    product = np.ones(num_substreams)
    batch_ends = np.empty((_RUN // 2, num_substreams), bool)
    draw_ends = np.empty((num_substreams, substream_length + _OVERLAP), bool)
    for offset, (words, _) in zip(
        range(0, draw_ends.shape[1], len(batch_ends)), batches, strict=False
    ):
        words = words ^ (words << 7 & 0xE46E1700)
        words = ((words ^ (words << 15 & 0x9B868000)) >> 6).view(np.int32)
        for uniform, is_end in zip(
            words[::2] * 2.0**-26 + words[1::2] * 2.0**-52, batch_ends, strict=True
        ):
            product *= uniform
            np.maximum(product, np.less(product, math.exp(-1), out=is_end), out=product)
        draw_ends[:, offset : offset + len(batch_ends)] = batch_ends.T
    counts, previous_end = [], -1
    for chunk in (draw_ends[0, :_OVERLAP], *draw_ends[:, _OVERLAP:]):
        end_indices = np.flatnonzero(chunk)
        counts.append(np.diff(end_indices, prepend=previous_end).astype(np.uint8) - 1)
        previous_end = end_indices[-1] - len(chunk)
    return np.concatenate(counts)[:num_draws].reshape(num_rows, trees)


def _to_int32(word: int) -> int:
    return (word + 2**31) % 2**32 - 2**31


def _uniforms(seeds: Sequence[int]) -> Iterator[np.ndarray]:
    states = _xorshift(seeds)
    for high in states:
        yield ((high % 2**26 << 27) + next(states) % 2**27) / 2**53


def _xorshift(seeds: Sequence[int]) -> Iterator[np.ndarray]:
    words = np.array(seeds, ">u8").view("<u4").reshape(-1, 2).T
    low = _murmur3(words, np.uint32(0x3C074A61))
    state = _murmur3(words, low).astype(np.uint64) << 32 | low
    while True:
        state = state ^ state << 21
        state ^= state >> 35
        state ^= state << 4
        yield state


def _murmur3(words: np.ndarray, hash_code: np.ndarray) -> np.ndarray:
    for word in words * 0xCC9E2D51:
        hash_code = hash_code ^ (word << 15 | word >> 17) * 0x1B873593
        hash_code = (hash_code << 13 | hash_code >> 19) * 5 + 0xE6546B64
    hash_code ^= 4 * len(words)
    hash_code = (hash_code ^ hash_code >> 16) * 0x85EBCA6B
    hash_code = (hash_code ^ hash_code >> 13) * 0xC2B2AE35
    return hash_code ^ hash_code >> 16


def _well_generator(
    head: np.ndarray, history: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield batches of untempered output and new state words, with one WELL generator per column."""
    ring = np.concatenate([np.empty((_RUN, len(head)), np.uint32), history])
    for offset in count(0, _RUN):
        steps = np.arange(offset, offset + _RUN)
        tap1, tap2, tap3, second_last, last = (
            ring[(steps - lag) % len(ring)] for lag in (70, 179, 449, 622, 623)
        )
        tap1 ^= tap1 >> 27
        tap3 ^= tap3 >> 1 ^ tap2 >> 9
        words = tap1 ^ tap3
        heads = (
            (last & 0x80000000 | second_last & 0x7FFFFFFF)
            ^ tap1 << 9
            ^ tap3 << 21
            ^ words >> 21
        )
        for word, next_head in zip(words, heads, strict=True):
            mixed = head ^ head << 25
            word ^= mixed
            next_head ^= mixed << 9 ^ mixed >> 21
            head = next_head
        ring[steps % len(ring)] = words
        yield heads, words


def _substream_start_states(
    seed: int, num_substreams: int
) -> tuple[np.ndarray, np.ndarray]:
    """Compute each substream's initial RNG state using polynomial jump-ahead.

    The generator is linear, so a distant state is the XOR of a subset of the upcoming states. Each jump doubles
    the number of initial states.
    """
    state = [_to_int32(seed >> 32), _to_int32(seed)]
    for i in range(2, _MEMORY + 1):
        state.append(_to_int32(1812433253 * (state[-2] ^ state[-2] >> 30) + i))
    state = np.array(state, np.int32).view(np.uint32)[:, None]
    head, history = state[0], state[:0:-1]
    for jump in range((num_substreams - 1).bit_length()):
        needed = slice(num_substreams - len(head))
        batches = islice(
            _well_generator(head[needed], history[:, needed]),
            math.ceil(_STATE_BITS / _RUN),
        )
        heads, words = (
            np.vstack(parts)
            for parts in zip((head[needed], history[:, needed]), *batches, strict=True)
        )
        terms = [
            power
            for power, bit in enumerate(
                f"{_jump_polynomial(_SUBSTREAM_BITS + jump):b}"[::-1]
            )
            if bit == "1"
        ]
        jumped_history = np.zeros_like(words[:_MEMORY])
        for power in terms:
            jumped_history ^= words[power : power + _MEMORY]
        head, history = np.hstack(
            [head, np.bitwise_xor.reduce(heads[terms])]
        ), np.hstack([history, jumped_history])
    return head, history


@cache
def _jump_polynomial(bits: int) -> int:
    """Return x^(2^bits) modulo the generator's characteristic polynomial, encoded as one bit per coefficient."""
    if not bits:
        return 2
    square = int(f"{_jump_polynomial(bits - 1):b}", 4)
    modulus = _characteristic_polynomial()
    while (shift := square.bit_length() - modulus.bit_length()) >= 0:
        square ^= modulus << shift
    return square


@cache
def _characteristic_polynomial() -> int:
    """Compute the generator's characteristic polynomial with the Berlekamp-Massey algorithm."""
    batches = islice(
        _well_generator(*_substream_start_states(1, 1)),
        math.ceil(2 * _STATE_BITS / _RUN),
    )
    current = 1
    previous = 1
    degree = 0
    last_change = -1
    sequence = 0
    for step, word in enumerate(
        np.vstack([heads for heads, _ in batches]).ravel().tolist()
    ):
        sequence = sequence << 1 | word & 1
        if (sequence & current).bit_count() % 2:
            corrected = current ^ previous << (step - last_change)
            if 2 * degree <= step:
                previous = current
                degree = step + 1 - degree
                last_change = step
            current = corrected
    return int(f"{current:0{degree + 1}b}"[::-1], 2)
