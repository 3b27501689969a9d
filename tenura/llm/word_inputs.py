"""Tokenize texts into the words and character n-grams used as input to the toxicity model."""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from tenura.llm.text_blocks import TextBlock, run_starts

GRAM_BITS = 21

_IS_WORD_BYTE = np.array([byte >= 128 or chr(byte).isalnum() for byte in range(256)])
# Latin-1 (no-break space to inverted question mark), general and CJK punctuation, and their UTF-8 lead bytes.
_WIDE_PUNCTUATION = r"[\x{A0}-\x{BF}\x{2000}-\x{206F}\x{3000}-\x{3002}]"
_WIDE_PUNCTUATION_LEADS = (0xC2, 0xE2, 0xE3)
_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class Words:
    """Dictionary-encoded lowercase words of a batch: text `i` is `distinct[symbols[offsets[i]:offsets[i + 1]]]`."""

    distinct: pa.Array
    symbols: np.ndarray
    offsets: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array | pa.ChunkedArray) -> "Words":
        lowercased = pc.utf8_lower(texts)
        block = TextBlock.of(lowercased)
        if any(
            (block.data == lead_byte).any() for lead_byte in _WIDE_PUNCTUATION_LEADS
        ):
            block = TextBlock.of(
                pc.replace_substring_regex(lowercased, _WIDE_PUNCTUATION, " ")
            )
        is_word_byte = _IS_WORD_BYTE[block.data]
        is_start = np.concatenate([[True], ~is_word_byte])
        is_start[block.offsets] = True
        is_start = is_start[:-1] & is_word_byte
        word_bytes = block.data[is_word_byte]
        offsets = np.append(np.flatnonzero(is_start[is_word_byte]), len(word_bytes))
        words = TextBlock(word_bytes, offsets).to_arrow().dictionary_encode()
        return cls(
            words.dictionary,
            words.indices.to_numpy(),
            np.searchsorted(np.flatnonzero(is_start), block.offsets),
        )

    def text_counts(self, mask: np.ndarray) -> np.ndarray:
        """Return the document frequency of each distinct word over the texts selected by `mask`."""
        counts = np.zeros(len(self.distinct), np.int32)
        for i in np.flatnonzero(mask):
            # NumPy fancy indexing increments a repeated index only once.
            counts[self.symbols[self.offsets[i] : self.offsets[i + 1]]] += 1
        return counts

    def originals(self) -> np.ndarray:
        """Return a mask of the texts that are not duplicates or near-duplicates of earlier texts.

        A text is a duplicate if most of its bottom-k sketch of shingle hashes has already been seen.
        """
        is_original = np.ones(len(self.offsets) - 1, bool)
        seen = set()
        for i, (start, end) in enumerate(zip(self.offsets, self.offsets[1:])):
            word_ids = self.symbols[start:end].astype(np.uint64) + 1
            trigrams = (
                (word_ids[:-2] * _MULTIPLIER + word_ids[1:-1]) * _MULTIPLIER
                + word_ids[2:]
            ) * _MULTIPLIER
            shingles = np.sort(
                (trigrams[:-2] * _MULTIPLIER + trigrams[2:]) * _MULTIPLIER
            )
            sketch = set(shingles[run_starts(shingles)][:8].tolist())
            is_original[i] = 2 * len(sketch & seen) <= len(sketch)
            seen |= sketch
        return is_original


def character_grams(words: pa.Array) -> np.ndarray:
    """Return the hash buckets of each word's 3-10 byte prefixes and 3-6 byte suffixes, by n-gram type and word."""
    block, ngrams = TextBlock.of(words), []
    for start, step, max_length in (
        (block.offsets[:-1], 1, 10),
        (block.offsets[1:] - 1, -1, 6),
    ):
        hashes = np.full(len(block), max_length, np.uint64)
        for offset in range(max_length):
            # Short words are zero-padded, so their longer n-grams represent the whole word.
            next_bytes = block.data.take(start + step * offset, mode="clip") * (
                offset < block.lengths
            )
            hashes = (hashes + next_bytes) * _MULTIPLIER
            if offset >= 2:
                ngrams.append((hashes >> np.uint64(64 - GRAM_BITS)).astype(np.int32))
    return np.array(ngrams)
