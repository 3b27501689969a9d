"""Language identification with a byte-level bidirectional GRU.

Texts are split into consecutive fixed-size segments so that texts of any length can be batched together. A document's
language probabilities are the mean of its per-byte probabilities.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    col,
    greatest,
    length,
    lit,
    pmod,
    substring,
    when,
    xxhash64,
)

from tenura.llm.documents import unique_column_name, text_or_empty
from tenura.llm.recurrent import (
    Adam,
    Encoder,
    Weights,
    init_layer,
    random_weights,
    softmax,
    sum_rows_by_group,
)
from tenura.llm.sampling import balanced_sample
from tenura.llm.text_blocks import TextBlock, Windows, batch_slices
from tenura.sources.package import ship_package

UNDETERMINED = "und"
_LETTER = r"\p{L}"
_PADDING = 256
# Target for segments * max(units, languages) per step, sized to fit in the CPU cache.
_NUMBERS_PER_STEP = 8192
_BYTES_PER_BATCH = 1 << 22


@dataclass(frozen=True)
class LanguageSettings:
    """Training uses at most `sample_rows` excerpts of `excerpt_chars` characters, balanced across languages."""

    sample_rows: int = 20_000
    excerpt_chars: int = 512
    segment_bytes: int = 64
    embedding: int = 16
    units: int = 8
    steps: int = 200
    batch: int = 96
    learning_rate: float = 0.03
    seed: int = 42


@dataclass(frozen=True)
class LanguageModel:
    languages: tuple[str, ...]
    weights: Weights
    segment_bytes: int

    def probabilities(self, block: TextBlock) -> np.ndarray:
        """Return probabilities with shape (texts, languages). Rows for empty texts are all zeros."""
        encoder = Encoder(self.weights, self.weights["bytes"])
        segments = Windows.covering(
            block.offsets, self.segment_bytes, self.segment_bytes
        )
        totals = np.zeros((len(segments), len(self.languages)))
        batch_size = max(_NUMBERS_PER_STEP // max(self.weights["output"].shape), 16)
        for start in range(0, len(segments), batch_size):
            batch_slice = slice(start, start + batch_size)
            symbols, mask = segments[batch_slice].gather(block.data, _PADDING)
            totals[batch_slice] = (
                (self._label_positions(encoder.forward(symbols)) * mask).sum(axis=1).T
            )
        return (
            sum_rows_by_group(totals, segments.owners, len(block))
            / np.maximum(block.lengths, 1)[:, None]
        )

    def loss_and_gradients(
        self, symbols: np.ndarray, mask: np.ndarray, labels: np.ndarray
    ) -> tuple[float, Weights]:
        """Return the mean cross-entropy of non-padding positions against their segment's label, and its gradients."""
        encoder = Encoder(self.weights, self.weights["bytes"])
        tape = []
        states = encoder.forward(symbols, tape)
        probs = self._label_positions(states)
        one_hot = (np.arange(len(self.languages))[:, None] == labels)[:, None]
        loss_weights = (mask / mask.sum()).astype(states.dtype)
        d_logits = ((probs - one_hot) * loss_weights).reshape(len(self.languages), -1)
        d_states = (d_logits.T @ self.weights["output"]).reshape(states.shape)
        gradients, d_bytes = encoder.backward(symbols, tape, d_states)
        gradients |= {
            "bytes": d_bytes,
            "output": d_logits @ states.reshape(2, symbols.size, -1),
            "output_bias": d_logits.sum(axis=1, keepdims=True),
        }
        return (
            float(
                -(np.log((probs * one_hot).sum(axis=0) + 1e-30) * loss_weights).sum()
            ),
            gradients,
        )

    def _label_positions(self, states: np.ndarray) -> np.ndarray:
        """Return per-position probabilities with shape (languages, steps, segments)."""
        _, steps, segments, units = states.shape
        forward, backward = self.weights["output"] @ states.reshape(2, -1, units).mT
        return softmax(forward + backward + self.weights["output_bias"]).reshape(
            -1, steps, segments
        )


def train_language_model(
    docs: DataFrame, settings: LanguageSettings = LanguageSettings()
) -> LanguageModel:
    """Train a model to predict `lang` from `text`, using a bounded sample of excerpts at pseudorandom offsets.

    Rows with no language label or no letters are ignored. If no rows remain, the model has no languages.
    """
    n_offsets = greatest(length("text") - settings.excerpt_chars + 1, lit(1))
    start = pmod(xxhash64("doc_id"), n_offsets).cast("int") + 1
    excerpts = docs.filter(col("text").rlike(_LETTER)).select(
        "doc_id",
        substring("text", start, settings.excerpt_chars).alias("text"),
        col("lang").alias("label"),
    )
    max_bytes = 4 * settings.sample_rows * settings.excerpt_chars
    sample = balanced_sample(excerpts, settings.sample_rows, max_bytes, settings.seed)
    return fit_language_model(
        TextBlock.of(sample["text"]), sample["label"].to_pylist(), settings
    )


def fit_language_model(
    texts: TextBlock, labels: list[str], settings: LanguageSettings
) -> LanguageModel:
    """Train on random segments of non-empty texts, sampling each language with equal probability."""
    rng = np.random.default_rng(settings.seed)
    languages, label_ids, counts = np.unique(
        np.array(labels, object), return_inverse=True, return_counts=True
    )
    weights = init_layer(rng, settings.embedding, settings.units) | {
        "bytes": random_weights(rng, _PADDING + 1, settings.embedding, scale=0.3),
        "output": random_weights(rng, 2, len(languages), settings.units, scale=0.3),
        "output_bias": np.zeros((len(languages), 1), np.float32),
    }
    model = LanguageModel(tuple(languages), weights, settings.segment_bytes)
    optimizer = Adam(weights, settings.learning_rate, settings.steps)
    for _ in range(settings.steps if len(languages) > 1 else 0):
        batch_indices = rng.choice(
            len(texts), settings.batch, p=1 / counts[label_ids] / len(languages)
        )
        n_offsets = np.maximum(
            texts.lengths[batch_indices] - settings.segment_bytes // 4, 1
        )
        starts = texts.offsets[batch_indices] + rng.integers(n_offsets)
        segments = Windows(
            batch_indices,
            starts,
            texts.offsets[batch_indices + 1],
            settings.segment_bytes,
        )
        optimizer.step(
            model.loss_and_gradients(
                *segments.gather(texts.data, _PADDING), label_ids[batch_indices]
            )[1]
        )
    return model


def identify_language(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Add or replace the predicted language `lang_pred` and its probability `lang_score` on every row of `docs`.

    Reads only `text` and requires no shuffle. Texts that are null or contain no letters are labelled `und` with a score
    of 0, as are all texts if the model has no languages.
    """
    prediction_col = unique_column_name(docs, "prediction")
    columns = {
        field: col(prediction_col)[field] for field in ("lang_pred", "lang_score")
    }
    return (
        _with_prediction(docs, model, prediction_col)
        .withColumns(columns)
        .drop(prediction_col)
    )


def filter_by_language_score(
    docs: DataFrame, model: LanguageModel, min_score: float = 0.5
) -> DataFrame:
    """Keep the rows of `docs`, unchanged, where `identify_language` detects a language scoring at least `min_score`."""
    prediction_col = unique_column_name(docs, "prediction")
    accepted = (col(prediction_col)["lang_pred"] != UNDETERMINED) & (
        col(prediction_col)["lang_score"] >= min_score
    )
    return (
        _with_prediction(docs, model, prediction_col)
        .filter(accepted)
        .drop(prediction_col)
    )


def _with_prediction(
    docs: DataFrame, model: LanguageModel, prediction_col: str
) -> DataFrame:
    ship_package(docs.sparkSession)

    @arrow_udf("lang_pred string, lang_score double")
    def predict(texts: pa.Array) -> pa.Array:
        probs = np.zeros((len(texts), 1 + len(model.languages)))
        for batch_slice in (
            batch_slices(texts, _BYTES_PER_BATCH) if model.languages else ()
        ):
            probs[batch_slice, 1:] = model.probabilities(
                TextBlock.of(texts[batch_slice])
            )
        predictions = pa.array([UNDETERMINED, *model.languages]).take(
            probs.argmax(axis=1)
        )
        return pa.StructArray.from_arrays(
            [predictions, probs.max(axis=1).clip(0, 1)], ["lang_pred", "lang_score"]
        )

    input_text = when(text_or_empty().rlike(_LETTER), col("text")).otherwise("")
    # Mark the UDF nondeterministic so the optimizer does not evaluate it twice when the result is filtered.
    return docs.withColumn(prediction_col, predict.asNondeterministic()(input_text))
