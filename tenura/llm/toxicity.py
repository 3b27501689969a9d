"""Toxicity scores from a bidirectional GRU with attention pooling, over character and word inputs.

A word enters the network as the pooled embeddings of its character n-grams, its own embedding, and the log ratios of
how often it and its most telling n-gram occur in toxic and in other training texts. Attention pools the states of a
window of words into one score. All overlapping windows of a text are scored and the highest counts, so one bad passage
marks even a very long document.
"""

from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, broadcast, col

from tenura.errors import InvalidInputError
from tenura.llm.documents import text_or_empty
from tenura.llm.recurrent import (
    Adam,
    Encoder,
    Weights,
    init_layer,
    random_weights,
    softmax,
    sum_rows_by_group,
)
from tenura.llm.sampling import balanced_sample, sample_labels
from tenura.llm.text_blocks import Windows, run_starts, batch_slices
from tenura.llm.word_inputs import GRAM_BITS, Words, character_grams
from tenura.sources.package import ship_package

_WINDOWS_PER_BATCH = 1024
_BYTES_PER_BATCH = 1 << 22
_WINDOW_PADDING = 4
_FOLDS = 5
_PRIOR_TEXTS = 1.0
# The part of a training batch that is toxic.
_TOXIC_SHARE = 0.25


@dataclass(frozen=True)
class ToxicitySettings:
    """Training sees at most `sample_rows` whole documents and about `sample_bytes` of text, half for each label."""

    sample_rows: int = 8000
    sample_bytes: int = 24_000_000
    vocabulary: int = 50_000
    min_texts: int = 3
    gram_embeddings: int = 16_384
    embedding: int = 4
    units: int = 8
    window: int = 128
    stride: int = 96
    word_dropout: float = 0.5
    rounds: int = 3
    steps_per_round: int = 50
    batch: int = 64
    learning_rate: float = 0.03
    # Embeddings could memorize a small sample, so they learn more slowly than the rest.
    embedding_rate: float = 0.001
    seed: int = 42


class Inputs(NamedTuple):
    """What the network knows of some distinct words, each along the last axis."""

    entries: (
        np.ndarray
    )  # Rows of the vocabulary; the last one stands for all other words.
    grams: np.ndarray
    ratios: np.ndarray

    def of(self, chosen: np.ndarray) -> "Inputs":
        return Inputs(*(values[..., chosen] for values in self))


@dataclass(frozen=True)
class Lexicon:
    """The words that have embeddings of their own, and the log ratios of those and of all n-gram buckets."""

    vocabulary: pa.Array
    word_ratios: np.ndarray
    gram_ratios: np.ndarray

    def describe(self, words: pa.Array) -> Inputs:
        entries = (
            pc.index_in(words, self.vocabulary)
            .fill_null(len(self.vocabulary))
            .to_numpy()
        )
        grams = character_grams(words)
        return Inputs(
            entries,
            grams,
            np.array([self.word_ratios[entries], self.gram_ratios[grams].max(axis=0)]),
        )


@dataclass(frozen=True)
class ToxicityModel:
    lexicon: Lexicon
    weights: Weights
    window: int
    stride: int

    def scores(self, texts: pa.Array) -> np.ndarray:
        """The probability of each text's worst window. A text without words scores 0."""
        words = Words.of(texts)
        windows = Windows.covering(words.offsets, self.window, self.stride)
        worst = np.full(len(texts), -np.inf)
        np.maximum.at(
            worst,
            windows.owners,
            self.logits(self.lexicon.describe(words.distinct), words.symbols, windows),
        )
        return _logistic(worst)

    def logits(
        self, inputs: Inputs, symbols: np.ndarray, windows: Windows
    ) -> np.ndarray:
        vectors = self._vectors(inputs)
        logits = np.empty(len(windows))
        for first in range(0, len(windows), _WINDOWS_PER_BATCH):
            chosen = slice(first, first + _WINDOWS_PER_BATCH)
            used, steps = _pad_windows(windows[chosen], symbols, len(inputs.entries))
            logits[chosen] = self._pool(
                Encoder(self.weights, vectors[used]).forward(steps)
            )[0]
        return logits

    def loss_and_gradients(
        self,
        inputs: Inputs,
        symbols: np.ndarray,
        windows: Windows,
        labels: np.ndarray,
        dropped: np.ndarray,
    ) -> tuple[float, Weights]:
        """The mean cross-entropy of some windows, with the embeddings of the `dropped` entries hidden."""
        used, steps = _pad_windows(windows, symbols, len(inputs.entries))
        inputs = inputs.of(used[:-1])
        size = self.weights["words"].shape[1]
        vectors = self._vectors(inputs)
        shown = ~dropped[inputs.entries, None]
        vectors[:-1, : 2 * size] *= shown

        encoder, tape = Encoder(self.weights, vectors), []
        states = encoder.forward(steps, tape)
        logits, attention, values = self._pool(states)
        d_logits = ((_logistic(logits) - labels) / len(labels)).astype(states.dtype)
        d_values = attention * d_logits
        d_heads = np.stack(
            [d_values * (values - (attention * values).sum(axis=0)), d_values]
        ).reshape(2, -1)
        gradients, d_vectors = encoder.backward(
            steps, tape, (d_heads.T @ self.weights["heads"]).reshape(states.shape)
        )

        d_spelling, d_words = np.hsplit(d_vectors[:-1, : 2 * size] * shown, 2)
        kinds = len(inputs.grams)
        rows = len(self.weights["grams"])
        gradients |= {
            "grams": sum_rows_by_group(
                np.tile(d_spelling / kinds, (kinds, 1)),
                inputs.grams.ravel() % rows,
                rows,
            ),
            "words": sum_rows_by_group(
                d_words, inputs.entries, len(self.weights["words"])
            ),
            "heads": d_heads @ states.reshape(2, steps.size, -1),
            "output_bias": d_logits.sum(keepdims=True),
        }
        return float(np.mean(np.logaddexp(0, logits) - labels * logits)), gradients

    def _vectors(self, inputs: Inputs) -> np.ndarray:
        """One row per word, and a last row of zeros for padding."""
        table = self.weights["grams"]
        spelling = sum(
            table.take(kind % len(table), axis=0) for kind in inputs.grams
        ) / len(inputs.grams)
        return np.pad(
            np.hstack(
                [spelling, self.weights["words"][inputs.entries], inputs.ratios.T]
            ),
            ((0, 1), (0, 0)),
        )

    def _pool(self, states: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Each window's logit, and by step and window the attention and the values that it averages."""
        _, steps, windows, units = states.shape
        forward, backward = self.weights["heads"] @ states.reshape(2, -1, units).mT
        relevance, values = (forward + backward).reshape(2, steps, windows)
        attention = softmax(relevance)
        return (
            (attention * values).sum(axis=0) + self.weights["output_bias"],
            attention,
            values,
        )


def train_toxicity_model(
    docs: DataFrame, labels: DataFrame, settings: ToxicitySettings = ToxicitySettings()
) -> ToxicityModel:
    """Learn `labels.toxic` from `docs.text`, matched on `doc_id`, on a bounded sample of the labelled documents.

    Labels other than 0 and 1, null ids and texts without words teach nothing. An id labelled both ways is toxic.
    Without examples of both labels, the model gives all texts with words the only label it saw, or else 0.
    """
    known = (
        labels.filter(col("toxic").isin(0, 1))
        .groupBy("doc_id")
        .agg(F.max("toxic").cast("int").alias("label"))
    )
    # At most `sample_rows` ids, so the texts need no shuffle.
    drawn = broadcast(sample_labels(known, settings.sample_rows, settings.seed))
    examples = docs.select("doc_id", "text").join(drawn, "doc_id")
    sample = balanced_sample(
        examples, settings.sample_rows, settings.sample_bytes, settings.seed + 1
    )
    return fit_toxicity_model(
        Words.of(sample["text"]), sample["label"].to_numpy(), settings
    )


def fit_toxicity_model(
    words: Words, labels: np.ndarray, settings: ToxicitySettings
) -> ToxicityModel:
    """Train on each text's worst window, found anew in every round, since a label doesn't say where the offence is.

    Each text is described by log ratios that were counted without its fold. The network thus learns how far they can be
    trusted on a text that they have not seen. Near copies would defeat that, and count once.
    """
    if not 0 < settings.stride < settings.window:
        raise InvalidInputError(
            "Windows must overlap: the stride has to be positive and less than the window"
        )
    random = np.random.default_rng(settings.seed)
    usable = words.originals() & (np.diff(words.offsets) > 0)
    lexicon, inputs, symbols = _cross_fit_lexicon(words, labels, usable, settings)
    embeddings = {
        "grams": random_weights(
            random, settings.gram_embeddings, settings.embedding, scale=0.01
        ),
        "words": random_weights(
            random, len(lexicon.word_ratios), settings.embedding, scale=0.01
        ),
    }
    network = init_layer(
        random, 2 * settings.embedding + len(inputs.ratios), settings.units
    ) | {
        "heads": random_weights(random, 2, 2, settings.units, scale=0.5),
        "output_bias": np.zeros(1, np.float32),
    }
    model = ToxicityModel(
        lexicon, network | embeddings, settings.window, settings.stride
    )
    if len(set(labels[usable])) < 2:
        network["heads"][:], network["output_bias"][:] = 0, (
            10 if labels[usable].any() else -10
        )
        return model

    windows = Windows.covering(words.offsets, settings.window, settings.stride)
    windows = windows[usable[windows.owners]]
    steps = settings.rounds * settings.steps_per_round
    optimizers = Adam(network, settings.learning_rate, steps), Adam(
        embeddings, settings.embedding_rate, steps
    )
    for number in range(settings.rounds):
        suspicion = (
            model.logits(inputs, symbols, windows)
            if number
            else _initial_window_scores(inputs, symbols, windows)
        )
        order = np.lexsort((-suspicion, windows.owners))
        worst = windows[order[run_starts(windows.owners[order])]]
        wanted = labels[worst.owners]
        chances = (np.array([1 - _TOXIC_SHARE, _TOXIC_SHARE]) / np.bincount(wanted))[
            wanted
        ]
        for _ in range(settings.steps_per_round):
            chosen = random.choice(len(worst), settings.batch, p=chances)
            dropped = random.random(len(lexicon.word_ratios)) < settings.word_dropout
            _, gradients = model.loss_and_gradients(
                inputs, symbols, worst[chosen], wanted[chosen], dropped
            )
            for optimizer in optimizers:
                optimizer.step({name: gradients[name] for name in optimizer.weights})
    return model


def _initial_window_scores(
    inputs: Inputs, symbols: np.ndarray, windows: Windows
) -> np.ndarray:
    """A guess at the worst windows for the untrained network: those whose words have the highest ratios."""
    running = np.append(
        0, np.cumsum(np.exp(2 * inputs.ratios.max(axis=0))[symbols], dtype=float)
    )
    return running[windows.ends] - running[windows.starts]


def _cross_fit_lexicon(
    words: Words, labels: np.ndarray, usable: np.ndarray, settings: ToxicitySettings
) -> tuple[Lexicon, Inputs, np.ndarray]:
    """The lexicon of all usable texts; and for training, inputs and symbols in which each fold has words of its own."""
    folds = np.where(usable, np.argsort(np.lexsort((labels, usable))) % _FOLDS, -1)
    texts = [
        [(folds == fold) & (labels == label) for label in (1, 0)]
        for fold in range(_FOLDS)
    ]
    counts = np.array(
        [[words.text_counts(chosen) for chosen in by_label] for by_label in texts]
    )
    totals = counts.sum(axis=(0, 1))
    grams = character_grams(words.distinct)
    frequent = np.argsort(-totals, kind="stable")[
        : min(settings.vocabulary, (totals >= settings.min_texts).sum())
    ]

    def lexicon_of(by_label: np.ndarray) -> Lexicon:
        by_gram = np.zeros((2, 1 << GRAM_BITS), np.float32)
        for own, summed in zip(by_label.astype(np.float32), by_gram):
            for kind in grams:
                np.add.at(summed, kind, own)
        share = float((by_label[0].sum() + 1) / (by_label.sum() + 2))
        by_word = np.pad(by_label[:, frequent], ((0, 0), (0, 1))).astype(np.float32)
        return Lexicon(
            words.distinct.take(frequent),
            _log_ratios(*by_word, share),
            _log_ratios(*by_gram, share),
        )

    described = []
    symbols = np.zeros_like(words.symbols)
    for fold in range(_FOLDS):
        present = counts[fold].any(axis=0)
        places = np.repeat(folds == fold, np.diff(words.offsets))
        symbols[places] = (np.cumsum(present) - 1)[words.symbols[places]] + sum(
            len(part.entries) for part in described
        )
        described.append(
            lexicon_of(counts.sum(axis=0) - counts[fold]).describe(
                words.distinct.filter(present)
            )
        )
    inputs = Inputs(*(np.concatenate(parts, axis=-1) for parts in zip(*described)))
    return lexicon_of(counts.sum(axis=0)), inputs, symbols


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Every row of `docs` with `toxicity`, from 0 to 1, in place of any such column.

    Only `text` is read, and nothing is shuffled. A text that is null or has no words scores 0.
    """
    ship_package(docs.sparkSession)
    shipped = docs.sparkSession.sparkContext.broadcast(model)

    @arrow_udf("double")
    def toxicity(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for chosen in batch_slices(texts, _BYTES_PER_BATCH):
            scores[chosen] = shipped.value.scores(texts[chosen])
        return pa.array(scores)

    # Otherwise the optimizer would run the network once for a filter on the score and again for the score.
    return docs.withColumn("toxicity", toxicity.asNondeterministic()(text_or_empty()))


def _pad_windows(
    windows: Windows, symbols: np.ndarray, padding: int
) -> tuple[np.ndarray, np.ndarray]:
    """The symbols that the windows use, and the windows as indices of those, by step.

    They are padded at both ends, so that a first or last word acts on its neighbours like any other.
    """
    steps = np.pad(
        windows.gather(symbols, padding)[0],
        ((_WINDOW_PADDING, _WINDOW_PADDING), (0, 0)),
        constant_values=padding,
    )
    is_used = np.zeros(padding + 1, bool)
    is_used[steps] = True
    used = np.flatnonzero(is_used)
    indices = np.empty(padding + 1, np.intp)
    indices[used] = np.arange(len(used))
    return used, indices[steps]


def _log_ratios(toxic: np.ndarray, other: np.ndarray, share: float) -> np.ndarray:
    """How much likelier something is in toxic texts, which have `share` of all words. Small counts give nearly 0."""
    prior = _PRIOR_TEXTS / min(share, 1 - share)
    return np.log((toxic / share + prior) / (other / (1 - share) + prior))


def _logistic(logits: np.ndarray) -> np.ndarray:
    return (1 + np.tanh(logits / 2)) / 2
