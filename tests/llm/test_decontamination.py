import random
import re
from functools import partial

import pytest

from tenura.llm import decontamination
from tenura.llm.sieve import SLOTS, sieve
from tenura.sources.small_tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    random_text,
    find_consecutive_spans,
    same_rows,
)


def split_words(text):
    return re.findall(
        rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (text or "").encode().lower()
    )


def brute_force_contamination(rows, items, window=10):
    """Yield (doc_id, n_words, hit spans, item IDs) using an index of every benchmark item's n-grams."""
    ngram_index = {}
    for item_id, text in items:
        words = split_words(text)
        for ngram in zip(*(words[shift:] for shift in range(min(window, len(words))))):
            ngram_index.setdefault(ngram, set()).add(item_id)
    lengths = {len(ngram) for ngram in ngram_index}
    for doc_id, text in rows:
        words, hit_positions, matched_ids = split_words(text), set(), set()
        for length in lengths:
            for start, ngram in enumerate(
                zip(*(words[shift:] for shift in range(length)))
            ):
                if ngram in ngram_index:
                    hit_positions.update(range(start, start + length))
                    matched_ids |= ngram_index[ngram]
        yield doc_id, len(words), find_consecutive_spans(hit_positions), sorted(
            matched_ids - {None}
        )


def benchmark(spark, items):
    return create_small_df(spark, items, "item_id long, text string")


@pytest.mark.parametrize(("window", "gram", "slots"), [(10, 5, SLOTS), (6, 2, 1)])
def test_contamination_matches_brute_force(spark, monkeypatch, window, gram, slots):
    # A single-slot filter is saturated, so every fingerprint reaches the join.
    monkeypatch.setattr(decontamination, "sieve", partial(sieve, slots=slots))
    rng = random.Random(window)
    passages = [
        random_text(rng, length, "ka lo é É mi 7")
        for length in (*range(1, 14), 40, 300)
    ] + ["na " * 30]
    items = [
        *enumerate([*passages, *EDGE_CASE_TEXTS]),
        (13, passages[13]),
        (77, passages[13]),
        (None, "no id here"),
    ]
    texts = [
        " ".join(
            rng.choice(passages).split()[rng.randrange(3) :][: rng.randrange(1, 16)]
        )
        for _ in range(120)
    ]
    texts = [
        random_text(rng, rng.randrange(3))
        + f" {text}".replace(" ", rng.choice(" ,_\0"))
        for text in texts
    ]
    # Slide passages of exactly one window across the boundary between two text chunks.
    excerpts = [
        " ".join(passages[13].split()[start : start + window])
        for start in range(0, 20, 4)
    ]
    texts += [
        f"{random_text(rng, offset)} {passage}"
        for offset in range(246, 262)
        for passage in excerpts
    ]
    texts += [
        *EDGE_CASE_TEXTS,
        passages[14].replace("k", "K"),
        "na " * 700,
        "No id, here.",
    ]
    texts.append(f"{random_text(rng, 30_000)} {passages[12]}")
    rows = [*enumerate(texts), (None, passages[11]), (0, texts[0]), (0, passages[10])]

    marked = decontamination.mark_contamination(
        documents(spark, rows), benchmark(spark, items), window, gram
    ).collect()
    actual = [
        (row.doc_id, row.n_words, list(map(tuple, row.hit_spans)), row.item_ids)
        for row in marked
    ]
    assert same_rows(actual, brute_force_contamination(rows, items, window))
    assert all(
        row.n_hit == sum(end - start for start, end in row.hit_spans) for row in marked
    )
    assert all(
        row.contaminated == (row.n_hit > 0) for row in marked
    ) and preserves_clashing_columns(marked)


def test_winnowing_covers_every_window_at_expected_density(spark):
    texts_df = create_small_df(
        spark, [(random_text(random.Random(0), 3000),)], "text string"
    )
    positions = sorted(
        row.position
        for row in decontamination.fingerprints(
            texts_df, [10], gram=5, reach=10
        ).collect()
    )
    assert all(
        0 < current - previous <= 6
        for previous, current in zip(positions, positions[1:])
    )
    assert len(positions) / 3000 == pytest.approx(2 / 7, abs=0.03)


def test_drops_only_contaminated_documents_and_handles_empty_inputs(spark, monkeypatch):
    monkeypatch.setattr("tenura.llm.sieve.BROADCAST_KEYS", 0)
    docs_df = documents(spark, [(1, "a b c"), (1, "a c"), (2, None)])
    benchmark_df = benchmark(spark, [(1, "B, C")])
    clean_df = decontamination.drop_contaminated(docs_df, benchmark_df)
    assert same_rows(
        clean_df.select("doc_id", "text").collect(), [(1, "a c"), (2, None)]
    )
    assert same_rows(
        decontamination.drop_contaminated(docs_df, benchmark(spark, [])).collect(),
        docs_df.collect(),
    )
    assert (
        decontamination.mark_contamination(documents(spark, []), benchmark_df).collect()
        == []
    )
