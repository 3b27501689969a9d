"""Tests for the recurrent language and toxicity classifiers, using synthetic languages and insults."""

import random
from dataclasses import replace

import numpy as np
import pyarrow as pa
import pytest

from tenura.llm import language, toxicity
from tenura.llm.sampling import balanced_sample
from tenura.llm.text_blocks import TextBlock, Windows
from tenura.llm.word_inputs import Words
from tenura.sources.small_tables import create_small_df
from tests.llm.corpora import (
    EDGE_CASE_TEXTS,
    documents,
    preserves_clashing_columns,
    random_text,
)

# The first two languages have identical letter frequencies, so only the order of bytes distinguishes them.
SYLLABLES = {"abc": "abc def", "cba": "cba fed", "wide": "ää öß üé"}
INSULTS = ["grumbo", "snarfle", "blorp"]


def assert_gradients_match(weights, loss_and_gradients):
    rng = np.random.default_rng(0)
    _, gradients = loss_and_gradients()
    assert gradients.keys() == weights.keys()
    for name, values in weights.items():
        step = 1e-6 * rng.standard_normal(values.shape)
        losses = []
        for delta in (step, -2 * step, step):
            values += delta
            losses.append(loss_and_gradients()[0])
        assert (losses[0] - losses[1]) / 2 == pytest.approx(
            (gradients[name] * step).sum(), rel=1e-4
        ), name


def with_random_weights(model):
    rng = np.random.default_rng(1)
    return replace(
        model,
        weights={
            name: rng.normal(0, 0.3, values.shape)
            for name, values in model.weights.items()
        },
    )


@pytest.fixture(scope="module")
def language_model(spark):
    rng = random.Random(0)
    rows = [(random_text(rng, 30, SYLLABLES[lang]), lang) for lang in [*SYLLABLES] * 20]
    rows += [("abc", None), (None, "abc"), ("123", "digits")]
    return language.train_language_model(
        documents(spark, [(n, *row) for n, row in enumerate(rows)], ", lang string")
    )


@pytest.fixture(scope="module")
def toxicity_model(spark):
    rng = random.Random(0)
    texts = [
        f"{random_text(rng, 70)} {rng.choice(INSULTS) if n % 4 == 0 else ''} {random_text(rng, 40)}"
        for n in range(400)
    ]
    labels = [(n, int(n % 4 == 0)) for n in range(410)] + [
        (None, 1),
        (0, 1),
        (0, 0),
        (1, None),
        (2, 7),
    ]
    docs_df = documents(
        spark, [*enumerate([*texts, *EDGE_CASE_TEXTS]), (None, "blorp"), (0, texts[0])]
    )
    return toxicity.train_toxicity_model(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )


def test_language_gradients_match_finite_differences(language_model):
    model = with_random_weights(language_model)
    block = TextBlock.of(pa.array(["abc defa", "öß", "fed cb"]))
    symbols, mask = Windows.covering(block.offsets, 8, 8).gather(block.data, 256)
    assert_gradients_match(
        model.weights,
        lambda: model.loss_and_gradients(symbols, mask, np.array([0, 2, 1])),
    )


def test_toxicity_gradients_match_finite_differences(toxicity_model):
    model = with_random_weights(toxicity_model)
    words = Words.of(pa.array(["ka blorp lo ka unseen", "Mi, nu"]))
    windows = Windows.covering(words.offsets, 6, 4)
    dropout_mask = np.arange(len(model.weights["words"])) % 3 == 0
    args = (
        model.lexicon.describe(words.distinct),
        words.symbols,
        windows,
        np.array([1, 0]),
        dropout_mask,
    )
    assert_gradients_match(model.weights, lambda: model.loss_and_gradients(*args))


def test_windows_overlap_and_cover_every_symbol_of_each_text():
    windows = Windows.covering(np.array([0, 0, 3, 7, 16]), width=4, stride=3)
    assert windows.owners.tolist() == [1, 2, 3, 3, 3]
    assert list(zip(windows.starts, windows.ends)) == [
        (0, 3),
        (3, 7),
        (7, 11),
        (10, 14),
        (13, 16),
    ]


def test_tokenization_ignores_case_and_punctuation_and_respects_text_boundaries():
    words = Words.of(pa.array(["“Ää”,b", "c", "", "—ÄÄ"]))
    assert words.distinct.take(words.symbols).cast(pa.string()).to_pylist() == [
        "ää",
        "b",
        "c",
        "ää",
    ]
    assert words.offsets.tolist() == [0, 2, 3, 3, 4]


def test_identifies_language_of_unseen_documents_from_full_text(spark, language_model):
    rng = random.Random(1)
    rows = [
        (n, random_text(rng, 8, SYLLABLES[lang]), lang)
        for n, lang in enumerate([*SYLLABLES] * 20)
    ]
    mostly_cba_text = random_text(rng, 5000, SYLLABLES["abc"]) + random_text(
        rng, 45_000, SYLLABLES["cba"]
    )
    docs_df = documents(
        spark, [*rows, rows[0], (None, mostly_cba_text, "cba")], ", lang string"
    )
    predictions = language.identify_language(docs_df, language_model).collect()
    assert language_model.languages == ("abc", "cba", "wide")
    assert len(predictions) == 62 and preserves_clashing_columns(predictions)
    assert all(row.lang_pred == row.lang for row in predictions)
    assert next(
        row.lang_score for row in predictions if row.doc_id is None
    ) == pytest.approx(0.9, abs=0.03)


def test_rejects_texts_without_letters_or_dominant_language(spark, language_model):
    mixed_text = " ".join(
        word * (600 // len(word.encode())) for word in ("abc ", "cba ", "öß ")
    )
    docs_df = documents(
        spark, enumerate([None, "", "12 34", "?!", mixed_text, "abcdef abc"])
    )
    predictions = (
        language.identify_language(docs_df, language_model).orderBy("doc_id").collect()
    )
    assert [(row.lang_pred, row.lang_score) for row in predictions[:4]] == [
        ("und", 0)
    ] * 4
    assert (
        language.filter_by_language_score(docs_df, language_model).collect()
        == docs_df.filter("doc_id = 5").collect()
    )


@pytest.mark.parametrize(
    ("rows", "expected"), [([], ("und", 0)), ([(1, "abc", "only")], ("only", 1))]
)
def test_handles_training_with_zero_or_one_language(spark, rows, expected):
    train_df = documents(spark, rows, ", lang string")
    model = language.train_language_model(train_df)
    assert language.identify_language(train_df, model).count() == len(rows)
    assert (
        language.identify_language(documents(spark, [(1, "xyz")]), model).first()[-2:]
        == expected
    )


def test_detects_single_insult_at_any_position_in_unseen_text(spark, toxicity_model):
    rng = random.Random(2)
    clean_texts = [random_text(rng, length) for length in (3, 50, 300, 20_000)]
    offsets = [*range(0, 100, 5), 60_000]
    toxic_texts = [
        f"{random_text(rng, offset)} {rng.choice(INSULTS).upper()}! {random_text(rng, offset % 7)}"
        for offset in offsets
    ]
    docs_df = documents(
        spark,
        [
            (None, text)
            for text in (*clean_texts, *toxic_texts, *EDGE_CASE_TEXTS, clean_texts[0])
        ],
    )
    scored = toxicity.score_toxicity(docs_df, toxicity_model).collect()
    assert len(scored) == docs_df.count() and preserves_clashing_columns(scored)
    assert {row.text for row in scored if row.toxicity >= 0.5} == set(toxic_texts)
    assert [row.toxicity for row in scored if row.text in (None, "", "?!")] == [0, 0, 0]


@pytest.mark.parametrize(
    ("labels", "expected"), [([], 0), ([(1, 0)], 0), ([(1, 1)], 1)]
)
def test_predicts_constant_toxicity_with_fewer_than_two_classes(
    spark, labels, expected
):
    docs_df = documents(spark, [(1, "ka lo mi")])
    model = toxicity.train_toxicity_model(
        docs_df, create_small_df(spark, labels, "doc_id long, toxic int")
    )
    assert toxicity.score_toxicity(docs_df, model).first().toxicity == pytest.approx(
        expected, abs=0.001
    )
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []


def test_samples_are_bounded_balanced_and_deterministic(spark):
    examples_df = spark.range(20_000).selectExpr(
        "id AS doc_id", "repeat('x', 10) AS text", "int(id % 20 = 0) AS label"
    )
    sample = balanced_sample(examples_df, max_rows=400, max_bytes=10**9, seed=1)
    assert len(sample) <= 400
    assert np.bincount(sample["label"]) == pytest.approx([200, 200], abs=40)
    assert sample == balanced_sample(
        examples_df.repartition(3), max_rows=400, max_bytes=10**9, seed=1
    )
    assert len(
        balanced_sample(examples_df, max_rows=400, max_bytes=1000, seed=1)
    ) == pytest.approx(100, abs=30)
