"""Count byte-pair encoding (BPE) tokens without materializing the token sequence."""

import json
import re
from base64 import b64decode
from collections.abc import Callable, Mapping
from functools import cached_property, lru_cache
from heapq import heapify, heappop, heappush

import pyarrow as pa
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenura.errors import InvalidInputError
from tenura.llm.documents import text_or_empty
from tenura.sources.filesystem import read_bytes, require_path
from tenura.sources.package import ship_package

# Maximum number of entries and key length (in characters) for each of a worker's two token count caches.
_CACHE_ENTRIES = 650_000
_CACHED_LENGTH = 32
# GPT-2's pre-tokenization pattern. Rank files do not record the pattern they were trained with.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)


def count_after_merging(
    symbols: list[str | None], ranks: Mapping[tuple[str, str], int]
) -> int:
    """Return the number of symbols left after applying BPE merges, lowest rank first and leftmost on ties.

    `symbols` is treated as a linked list and modified in place. Candidate pairs are kept in a heap, and entries
    invalidated by an earlier merge are skipped when popped, so n symbols take O(n log n) time.
    """
    remaining, get_rank = len(symbols), ranks.get
    heap = [
        (rank, left)
        for left, rank in enumerate(map(get_rank, zip(symbols, symbols[1:])))
        if rank is not None
    ]
    heapify(heap)
    # One sentinel node terminates both ends of the list, since index -1 also refers to it.
    symbols.append(None)
    next_index = [*range(1, remaining + 1), remaining]
    prev_index = list(range(-1, remaining))
    while heap:
        rank, left = heappop(heap)
        right = next_index[left]
        if get_rank((symbols[left], symbols[right])) != rank:
            continue
        merged = symbols[left] = symbols[left] + symbols[right]
        symbols[right] = None
        remaining -= 1
        before = prev_index[left]
        after = next_index[right]
        next_index[left], prev_index[after] = after, left
        if (rank := get_rank((symbols[before], merged))) is not None:
            heappush(heap, (rank, before))
        if (rank := get_rank((merged, symbols[after]))) is not None:
            heappush(heap, (rank, left))
    return remaining


class _CountCache(dict):
    """Memoizes token counts by string. When full, evicts the newer half, as frequent strings tend to appear early."""

    def __init__(self, count: Callable[[str], int]) -> None:
        super().__init__()
        self._count = count

    def __missing__(self, key: str) -> int:
        count = self._count(key)
        if len(key) <= _CACHED_LENGTH:
            if len(self) >= _CACHE_ENTRIES:
                for _ in range(_CACHE_ENTRIES // 2):
                    self.popitem()
            self[key] = count
        return count


class TokenCounter:
    """Token counter for BPE tokenizers in the JSON format of the `tokenizers` library.

    The library is used only for normalization and pre-tokenization, so that its Unicode tables apply.
    """

    def __init__(self, config: dict) -> None:
        model = config["model"]
        added_tokens = config.get("added_tokens") or []
        options = (
            "dropout",
            "unk_token",
            "continuing_subword_prefix",
            "byte_fallback",
            "ignore_merges",
        )
        unsupported = [option for option in options if model.get(option)]
        flags = ("single_word", "lstrip", "rstrip", "normalized")
        unsupported += [
            flag for flag in flags if any(token.get(flag) for token in added_tokens)
        ]
        if model.get("type") != "BPE" or unsupported:
            raise InvalidInputError(
                f"Only plain BPE can be counted, not {unsupported or model.get('type')}"
            )
        self._frontend = json.dumps(
            config | {"model": model | {"vocab": {}, "merges": []}, "added_tokens": []}
        )
        pairs = (
            tuple(merge.split(" ") if isinstance(merge, str) else merge)
            for merge in model["merges"]
        )
        self._ranks = {pair: rank for rank, pair in enumerate(pairs)}
        self._word_end = model.get("end_of_word_suffix") or ""
        self._alphabet = {
            symbol
            for symbol in model["vocab"]
            if len(symbol.removesuffix(self._word_end)) == 1
        }
        self._special = sorted(
            (token["content"] for token in added_tokens), key=len, reverse=True
        )
        self._special_pattern = re.compile(
            "|".join(map(re.escape, self._special)) or "(?!)"
        )

    def count(self, text: str) -> int:
        """Count tokens without adding special tokens. A special token that appears in `text` counts as one token."""
        if self._drops_spaces:
            return sum(
                map(self._stretches.__getitem__, text.replace("\n", " ").split(" "))
            )
        return self._count_stretch(text)

    @cached_property
    def _drops_spaces(self) -> bool:
        """Whether spaces and newlines are only delimiters, so the segments between them can be counted separately."""
        expected_words = (
            self._words("a") + self._words(".") + self._words("!") + self._words("b")
        )
        return self._words(" a  .\n! b\n") == expected_words and not re.search(
            r"\s", "".join(self._special)
        )

    @cached_property
    def _steps(self) -> tuple:
        tokenizer = Tokenizer.from_str(self._frontend)
        return tokenizer.normalizer, tokenizer.pre_tokenizer

    @cached_property
    def _stretches(self) -> _CountCache:
        return _CountCache(self._count_stretch)

    @cached_property
    def _merged(self) -> _CountCache:
        return _CountCache(self._count_word)

    def _words(self, text: str) -> list[str]:
        normalizer, pre_tokenizer = self._steps
        text = normalizer.normalize_str(text) if normalizer is not None else text
        if pre_tokenizer is None:
            return [text] if text else []
        return [word for word, _ in pre_tokenizer.pre_tokenize_str(text)]

    def _count_stretch(self, text: str) -> int:
        parts = self._special_pattern.split(text)
        word_cache = self._merged
        return (
            len(parts)
            - 1
            + sum([word_cache[word] for part in parts for word in self._words(part)])
        )

    def _count_word(self, word: str) -> int:
        symbols = list(word)
        symbols[-1] += self._word_end
        return count_after_merging(
            list(filter(self._alphabet.__contains__, symbols)), self._ranks
        )


class RankFileCounter:
    """Token counter for `tiktoken` rank files. Special tokens are treated as ordinary text."""

    def __init__(self, content: bytes, split_pattern: str = SPLIT_PATTERN) -> None:
        # Latin-1 maps each byte to exactly one character.
        entries = map(bytes.split, filter(None, content.splitlines()))
        self._tokens = {
            b64decode(token).decode("latin-1"): int(rank) for token, rank in entries
        }
        self._ranks = _pair_ranks(self._tokens)
        self._words = regex.compile(split_pattern)
        self._merged = _CountCache(self._count_word)

    def count(self, text: str) -> int:
        return sum(self._merged[match[0]] for match in self._words.finditer(text))

    def _count_word(self, word: str) -> int:
        byte_chars = word.encode().decode("latin-1")
        return (
            1
            if byte_chars in self._tokens
            else count_after_merging(list(byte_chars), self._ranks)
        )


class PieceCounter:
    """Token counter for SentencePiece BPE models with byte fallback, excluding BOS and EOS tokens.

    The library is used only for normalization.
    """

    _WORD = re.compile("▁*[^▁]+|▁+")

    def __init__(self, content: bytes) -> None:
        model = self._model = SentencePieceProcessor(model_proto=content)
        ids = range(len(model))
        skip_checks = (
            model.is_control,
            model.is_unknown,
            model.is_unused,
            model.is_byte,
        )
        scores = {
            model.id_to_piece(i): model.get_score(i)
            for i in ids
            if not any(check(i) for check in skip_checks)
        }
        # BPE scores are 0, -1, -2 and so on. Unigram scores are fractional, and user-defined symbols all score 0.
        is_plain_bpe = (
            all(score.is_integer() for score in scores.values())
            and list(scores.values()).count(0) <= 1
        )
        if not (
            is_plain_bpe
            and any(map(model.is_byte, ids))
            and all(map(self._WORD.fullmatch, scores))
        ):
            raise InvalidInputError(
                "Only plain BPE models with byte fallback and no piece of two words can be counted"
            )
        self._ranks = _pair_ranks(
            {piece: -int(score) for piece, score in scores.items()}
        )
        self._alphabet = {piece for piece in scores if len(piece) == 1}
        self._merged = _CountCache(self._count_word)

    def count(self, text: str) -> int:
        return sum(
            map(
                self._merged.__getitem__,
                self._WORD.findall(self._model.normalize(text)),
            )
        )

    def _count_word(self, word: str) -> int:
        extra_byte_tokens = sum(
            len(char.encode()) - 1 for char in word if char not in self._alphabet
        )
        return count_after_merging(list(word), self._ranks) + extra_byte_tokens


def _pair_ranks(token_ranks: Mapping[str, int]) -> dict[tuple[str, str], int]:
    """Derive merge ranks from token ranks: any two symbols that concatenate to a token merge at that token's rank."""
    splits = (
        (token[:i], token[i:], rank)
        for token, rank in token_ranks.items()
        for i in range(1, len(token))
    )
    return {
        (left, right): rank
        for left, right, rank in splits
        if left in token_ranks and right in token_ranks
    }


def count_tokens(
    docs: DataFrame, tokenizer_path: str, split_pattern: str = SPLIT_PATTERN
) -> DataFrame:
    """Add or replace the `n_tokens` column with the token count of each row's full `text`, without a shuffle.

    `tokenizer_path` is any Spark-readable path to a `tokenizers` `.json` file, a SentencePiece `.model` or a
    `.tiktoken` rank file. `split_pattern` applies only to rank files. Null and empty texts have 0 tokens.
    Only `text` is read, so nulls in other columns and duplicate rows do not affect the counts.
    """
    spark = docs.sparkSession
    require_path(spark, tokenizer_path)
    counter_args = tokenizer_path, read_bytes(spark, tokenizer_path), split_pattern
    counter_for(*counter_args)
    ship_package(spark)
    broadcast_args = spark.sparkContext.broadcast(counter_args)

    @arrow_udf("long")
    def token_count(texts: pa.Array) -> pa.Array:
        counter = counter_for(*broadcast_args.value)
        return pa.array([counter.count(text.as_py()) for text in texts], pa.int64())

    return docs.withColumn("n_tokens", token_count(text_or_empty()))


@lru_cache(maxsize=1)
def counter_for(
    file_name: str, content: bytes, split_pattern: str = SPLIT_PATTERN
) -> TokenCounter | RankFileCounter | PieceCounter:
    """Return the counter for a tokenizer file. Each process keeps the latest one to reuse its caches across tasks."""
    if file_name.endswith(".tiktoken"):
        return RankFileCounter(content, split_pattern)
    if file_name.endswith(".model"):
        return PieceCounter(content)
    return TokenCounter(json.loads(content))
