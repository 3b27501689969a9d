import json
import os
import random
from base64 import b64decode
from functools import cache
from pathlib import Path

import pytest
import tiktoken
from hypothesis import given, settings
from hypothesis import strategies as st
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from tenura.errors import InvalidInputError, MissingInputError
from tenura.llm import tokens
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    random_text,
)

TEXT_FRAGMENTS = [
    *("<|endoftext|>", "<|ENDOFTEXT|>", "<|startoftext|"),
    *("'s", "'LL", " ", "  ", "\n", "\x1c", "\x85", "Σ", "İ", "the", "7"),
]


def tokenizer_path(name):
    return str(Path(os.environ["TOKENIZER_DIR"], name))


@cache
def counter_and_tokenizer(name):
    return tokens.TokenCounter(
        json.loads(Path(tokenizer_path(name)).read_bytes())
    ), Tokenizer.from_file(tokenizer_path(name))


@cache
def counter_and_encoder(name):
    content = Path(tokenizer_path(name)).read_bytes()
    if name.endswith(".model"):
        return (
            tokens.counter_for(name, content),
            SentencePieceProcessor(model_proto=content).encode,
        )
    ranks = {
        b64decode(token): int(rank)
        for token, rank in map(bytes.split, content.splitlines())
    }
    encoding = tiktoken.Encoding(
        name, pat_str=tokens.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    return tokens.counter_for(name, content), encoding.encode_ordinary


def test_bpe_merges_lowest_rank_first_and_leftmost_on_ties():
    assert (
        tokens.count_after_merging(
            list("abcd"), {("b", "c"): 0, ("a", "b"): 1, ("c", "d"): 2}
        )
        == 3
    )
    assert tokens.count_after_merging(list("aaa"), {("a", "a"): 0, ("aa", "a"): 1}) == 1
    assert tokens.count_after_merging(list("aaa"), {("a", "a"): 0, ("a", "aa"): 1}) == 2
    assert tokens.count_after_merging([], {}) == 0


@pytest.mark.parametrize("name", ["word_bpe_49k.json", "byte_bpe_50k.json"])
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(st.sampled_from(TEXT_FRAGMENTS) | st.text(max_size=6), max_size=12).map(
        "".join
    )
)
def test_counts_match_huggingface_tokenizer(name, text):
    counter, tokenizer = counter_and_tokenizer(name)
    assert counter.count(text) == len(tokenizer.encode(text, add_special_tokens=False))


@pytest.mark.parametrize(
    "name",
    ["piece_bpe_32k.model", "byte_bpe_50k.tiktoken", "byte_bpe_multi_50k.tiktoken"],
)
@settings(max_examples=300, deadline=None, derandomize=True, database=None)
@given(
    st.lists(
        st.sampled_from([*TEXT_FRAGMENTS, "<s>", "<0x41>", "▁", " " * 20])
        | st.text(max_size=6)
    ).map("".join)
)
def test_counts_match_sentencepiece_and_tiktoken(name, text):
    counter, encode = counter_and_encoder(name)
    assert counter.count(text) == len(encode(text))


@pytest.mark.parametrize("name", ["piece_bpe_32k.model", "byte_bpe_multi_50k.tiktoken"])
def test_infers_tokenizer_format_from_file_name(spark, name):
    texts = [*EDGE_CASE_TEXTS, "ab" * 3000, random_text(random.Random(1), 30_000)]
    rows = (
        tokens.count_tokens(documents(spark, enumerate(texts)), tokenizer_path(name))
        .orderBy("doc_id")
        .collect()
    )
    assert [row.n_tokens for row in rows] == [
        len(counter_and_encoder(name)[1](text or "")) for text in texts
    ]


def test_full_cache_does_not_affect_counts(monkeypatch):
    monkeypatch.setattr(tokens, "_CACHE_ENTRIES", 10)
    counter, tokenizer = counter_and_tokenizer("word_bpe_49k.json")
    text = random_text(random.Random(0), 2000)
    assert counter.count(text) == len(tokenizer.encode(text))


def test_counts_every_row_without_truncation(spark):
    texts = [
        *EDGE_CASE_TEXTS,
        "a",
        "ab" * 30_000,
        random_text(random.Random(1), 30_000),
    ]
    path, (_, tokenizer) = tokenizer_path("word_bpe_49k.json"), counter_and_tokenizer(
        "word_bpe_49k.json"
    )
    rows = tokens.count_tokens(
        documents(spark, [(None, text) for text in texts]), path
    ).collect()
    assert len(rows) == len(texts) and preserves_clashing_columns(rows)
    assert [row.n_tokens for row in rows] == [
        len(tokenizer.encode(row.text or "")) for row in rows
    ]
    assert tokens.count_tokens(documents(spark, []), path).collect() == []


def test_rejects_missing_or_unsupported_tokenizer(spark, tmp_path):
    with pytest.raises(MissingInputError):
        tokens.count_tokens(documents(spark, []), str(tmp_path / "absent.json"))
    with pytest.raises(InvalidInputError, match="byte_fallback"):
        tokens.TokenCounter({"model": {"type": "BPE", "byte_fallback": True}})
