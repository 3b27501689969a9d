import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql.functions import collect_list

from tenura.llm.anchors import Segments
from tenura.llm.parcels import ShuffleRouter
from tenura.llm.substrings import ShardingSettings, remove_repeated_substrings
from tenura.llm.suffix_sort import PrefixHashes, sort_suffixes
from tenura.llm.text_blocks import TextBlock
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    random_text,
    find_consecutive_spans,
    same_rows,
)


def brute_force_substring_dedup(rows, length):
    """Yield (doc_id, n_bytes, removed spans, kept bytes) by indexing every substring of `length` bytes."""
    rows, first_seen = [(doc_id, (text or "").encode()) for doc_id, text in rows], {}
    for doc_id, data in sorted(row for row in rows if row[0] is not None):
        for start in range(len(data) - length + 1):
            first_seen.setdefault(data[start : start + length], doc_id)
    for doc_id, data in rows:
        starts = range(len(data) - length + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_seen[data[start : start + length]] < doc_id
        ]
        removed = {
            offset
            for start, end in find_consecutive_spans(duplicate_starts)
            for offset in range(start, end + length - 1)
        }
        kept_bytes = bytes(
            byte for offset, byte in enumerate(data) if offset not in removed
        )
        yield doc_id, len(data), find_consecutive_spans(removed), kept_bytes


@pytest.mark.parametrize("depth", [8, 13, 50])
@pytest.mark.parametrize(
    "base", [0x9E3779B97F4A7C15, 1], ids=["sound base", "colliding base"]
)
def test_sorts_suffixes_lexicographically(depth, base):
    data = np.random.default_rng(depth).choice(
        np.array([0, 255], np.uint8), 3000, p=[0.93, 0.07]
    )
    starts = np.arange(len(data) - depth + 1)
    suffixes = sort_suffixes(data, starts, depth, base)
    substrings = [
        data[start : start + depth].tobytes() for start in starts[suffixes.order]
    ]
    assert sorted(suffixes.order) == starts.tolist()
    assert substrings == sorted(substrings)
    assert suffixes.repeats.tolist() == [
        False,
        *(prev == curr for prev, curr in zip(substrings, substrings[1:])),
    ]


def test_longest_common_extension_is_capped_at_depth():
    hashes = PrefixHashes(np.frombuffer(b"abcabcabdxxxxx", np.uint8), depth=6, base=257)
    assert hashes.common_extension(
        np.array([0, 0, 0, 0]), np.array([0, 1, 3, 6])
    ).tolist() == [6, 0, 5, 2]


def test_segments_cover_each_substring_once_and_duplicates_share_an_anchor():
    shared_text = random_text(random.Random(0), 40)
    texts = [
        shared_text,
        "",
        "short",
        "x" * 33_000 + shared_text,
        shared_text[7:] + "tail",
    ]
    block = TextBlock.of(pa.array(texts))
    segments = Segments.of(block, 50)
    anchors = {}
    positions = []
    for doc_idx, first, count, anchor in zip(
        segments.owners, segments.starts, segments.counts, segments.anchors
    ):
        for start in range(first, first + count):
            positions.append((doc_idx, start - block.offsets[doc_idx]))
            assert (
                anchors.setdefault(block.data[start : start + 50].tobytes(), anchor)
                == anchor
            )
    assert positions == [
        (doc_idx, start)
        for doc_idx, text in enumerate(texts)
        for start in range(len(text) - 49)
    ]


@pytest.mark.parametrize(
    "options",
    [
        {"min_bytes": 50},
        {"min_bytes": 50, "sharding": ShardingSettings(6000, 2, fan_out=3)},
        {"min_bytes": 9},
    ],
    ids=["plain", "small shards, frequent anchors and relays", "short strings"],
)
def test_substring_dedup_matches_brute_force(spark, options):
    rng = random.Random(1)
    passages = [random_text(rng, 25, "é ka \0 lo mi 日") for _ in range(6)]
    footer = random_text(rng, 12)
    fragments = [
        passage[rng.randrange(60) :][: rng.randrange(40, 90)]
        for passage in passages
        for _ in range(9)
    ]
    texts = [
        random_text(rng, 2).join([*rng.sample(fragments, 2), footer, ""])
        for _ in range(150)
    ]
    # Matches must not span document boundaries, so the concatenation of these two is not a duplicate.
    halves = [random_text(rng, 20)[:40], random_text(rng, 20)[:40]]
    texts += [
        *halves,
        "".join(halves),
        *EDGE_CASE_TEXTS,
        *["a" * 49, "a" * 50] * 2,
        "a" * 40_000,
        "\0" * 70,
        "\0" * 55,
    ]
    rows = [(i - 20, text) for i, text in enumerate([*texts, *texts[:30]])]
    duplicate_text = random_text(rng, 30)
    rows += [
        (None, texts[0]),
        (2**63 - 1, texts[1]),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, duplicate_text + "!"),
    ]
    result = remove_repeated_substrings(documents(spark, rows), **options).collect()
    actual = [
        (doc_id, size, list(map(tuple, spans)), bytes(kept_bytes))
        for doc_id, size, spans, kept_bytes in result
    ]
    assert same_rows(actual, brute_force_substring_dedup(rows, options["min_bytes"]))


def test_multi_hop_shuffle_routes_every_record_to_its_destination(spark):
    router = ShuffleRouter((("number", "i8"),), addresses=23, fan_out=3)
    numbers = np.arange(500)
    packed_tables = [
        router.pack(sender, numbers % 23, number=numbers) for sender in (0, 5, 1000)
    ]
    assert all(len(table) <= 3 for table in packed_tables)
    shuffled = (
        router.deliver(spark.createDataFrame(pa.concat_tables(packed_tables)))
        .agg(collect_list("parcel"))
        .collect()
    )
    unpacked = {
        dest: sorted(router.unpack(pa.table({"parcel": payloads}))[0])
        for dest, payloads in shuffled
    }
    assert unpacked == {dest: sorted([*range(dest, 500, 23)] * 3) for dest in range(23)}


@pytest.mark.parametrize("rows", [[], [(1, None)]])
def test_handles_empty_corpus_and_null_text(spark, rows):
    assert remove_repeated_substrings(documents(spark, rows)).collect() == [
        (1, 0, [], b"")
    ] * len(rows)
