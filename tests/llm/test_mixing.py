import random
from collections import Counter

import pytest

from tenura.llm.mixing import cyclic_weights, plan_mix
from tenura.sources.small_tables import create_small_df
from tests.llm.corpora import documents, preserves_clashing_columns, same_rows

# Document counts per source, in code point order with null last. The fourth is capped only after the first is.
SOURCES = {
    "B": 2,
    "a": 300,
    "b": 40,
    "\N{FULLWIDTH CENT SIGN}": 60,
    "\N{CREDIT CARD}": 80,
    None: 50,
}


def water_fill(sizes, weights, budget, epochs=3):
    capped = {}
    while True:
        uncapped = {
            source: weight for source, weight in weights.items() if source not in capped
        }
        level = (budget - sum(capped.values())) / sum(uncapped.values())
        newly_capped = {
            name: epochs * sizes[name]
            for name, weight in uncapped.items()
            if weight * level > epochs * sizes[name]
        }
        if not newly_capped:
            return capped | {
                source: weight * level for source, weight in uncapped.items()
            }
        capped |= newly_capped


@pytest.fixture(scope="module")
def docs(spark):
    rng = random.Random(0)
    rows = [
        ("w\t" * rng.randint(1, 20), source)
        for source, count in SOURCES.items()
        for _ in range(count)
    ]
    rows = [
        (doc_id, *row)
        for doc_id, row in enumerate(
            [*rows, (None, "a"), (" ", "a"), ("a\x85b\vc", "a")]
        )
    ]
    return documents(spark, [*rows, rows[5], (None, "no id", "b")], ", source string")


@pytest.fixture(scope="module")
def mix(docs):
    return plan_mix(docs, cyclic_weights(docs, (5, 2, 1)))


def test_source_usage_is_within_one_document_of_water_filling_target(mix):
    usage = mix.usage().collect()
    sizes = Counter()
    sampled_sizes = Counter()
    for row in usage:
        sizes[row.source] += row.size
        sampled_sizes[row.source] += row.taken
    targets = water_fill(sizes, dict(zip(SOURCES, (5, 2, 1) * 2)), sizes.total())
    assert len(usage) == sum(SOURCES.values()) + 4
    assert sorted(
        row.size for row in usage if (row.doc_id or 0) >= sum(SOURCES.values())
    ) == [0, 0, 2]
    assert {row.source: row.target for row in usage} == pytest.approx(targets)
    assert sum(target == 3 * sizes[source] for source, target in targets.items()) == 2
    assert (
        sampled_sizes == pytest.approx(targets, abs=20)
        and sizes.total() - 20 < sampled_sizes.total() <= sizes.total()
    )
    assert all(row.taken == row.copies * row.size and row.copies <= 3 for row in usage)


def test_stream_preserves_source_proportions_and_epoch_order(docs, mix):
    stream = mix.stream(docs).collect()
    targets = {row.source: row.target for row in mix.targets.collect()}
    assert [row.position for row in stream] == list(
        range(1, len(stream) + 1)
    ) and preserves_clashing_columns(stream)
    word_counts, finish_times = Counter(), []
    for row in stream:
        word_counts[row.source] += len(row.text.encode().split())
        finish_times.append(word_counts[row.source] / targets[row.source])
    assert finish_times == sorted(finish_times)
    for source in SOURCES:
        epochs = [row.epoch for row in stream if row.source == source]
        assert epochs == sorted(epochs)


def test_plan_depends_only_on_rows_and_seed(docs, mix):
    weights_df = cyclic_weights(docs, (5, 2, 1))
    schedule = mix.schedule.collect()
    assert same_rows(
        plan_mix(docs.repartition(5), weights_df).schedule.collect(), schedule
    )
    assert set(plan_mix(docs, weights_df, seed=7).schedule.collect()) != set(schedule)


def test_skips_unweighted_sources_and_caps_budget_at_max_epochs(spark):
    rows = [(1, "w " * 50_000, "x"), (2, "a", "y"), (3, "a", "z"), (4, "", "empty")]
    docs = documents(spark, rows, ", source string")
    weights_df = create_small_df(
        spark,
        [("x", 1.0), ("x", 2.0), ("y", None), ("empty", 9.0)],
        "source string, weight double",
    )
    usage_df = (
        plan_mix(docs, weights_df, budget=10**9, max_epochs=2)
        .usage()
        .select("doc_id", "target", "taken")
    )
    assert sorted(usage_df.collect()) == [
        (1, 100_000, 100_000),
        (2, 0, 0),
        (3, 0, 0),
        (4, 0, 0),
    ]


def test_handles_empty_input(spark):
    docs = documents(spark, [], ", source string")
    assert plan_mix(docs, cyclic_weights(docs, (1,))).usage().collect() == []
