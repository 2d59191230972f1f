"""Language identification with a byte-level convolutional network.

The network is trained on a sample of bounded size. Inference is a single pass with no shuffle: each text is split into
non-overlapping fixed-length windows covering all its bytes, and windows from many texts are batched together.
"""

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    greatest,
    lit,
    map_from_arrays,
    octet_length,
    pmod,
    substring,
    when,
    xxhash64,
)

from tablestats.functions import as_column
from tablestats.llm.batches import flatten_bytes, map_column, concat_ranges

UNDETERMINED = "und"
MAX_LANGUAGES = 10_000

_PADDING = 256
_BATCH_WINDOWS = 96


@dataclass(frozen=True)
class TrainingConfig:
    """Network hyperparameters and sampling settings for training."""

    sample_rows: int = 8_000
    """The maximum number of labelled training rows, split evenly across languages."""
    excerpt_bytes: int = 512
    """The length of the training excerpt taken from each sampled text, starting at a pseudo-random offset."""
    window: int = 64
    widths: tuple[int, ...] = (2, 3, 4)
    filters_per_width: int = 16
    steps: int = 400
    learning_rate: float = 0.02
    seed: int = 0


class _ByteWindows:
    """Non-overlapping windows of `length` bytes over a batch of texts. The last window of each text is padded."""

    def __init__(self, texts: pa.Array, length: int):
        self.data, offsets = flatten_bytes(texts)
        counts = -(-np.diff(offsets) // length)
        self.text = np.repeat(np.arange(len(texts)), counts)
        self.start = offsets[self.text] + length * concat_ranges(
            np.zeros_like(counts), counts
        )
        self.filled = np.minimum(length, offsets[self.text + 1] - self.start)
        self.positions = np.arange(length)[:, None]

    def codes(self, indices: np.ndarray | slice) -> np.ndarray:
        """Return the bytes of the selected windows, shaped (position, window) so that pooling runs over whole rows."""
        byte_values = self.data.take(
            self.start[indices] + self.positions, mode="clip"
        ).astype(np.intp)
        return np.where(self.positions < self.filled[indices], byte_values, _PADDING)


@dataclass(frozen=True)
class LanguageModel:
    """Convolutions of several widths over one-hot bytes, followed by ReLU, max pooling and a softmax layer."""

    languages: list[str]
    window: int
    kernels: list[np.ndarray]
    """One weight array per kernel width, shaped (tap, byte, filter)."""
    dense: np.ndarray
    bias: np.ndarray

    def _feature_maps(self, codes: np.ndarray) -> list[np.ndarray]:
        """Compute each kernel's feature map. On one-hot input, convolution reduces to summing one lookup per tap."""
        feature_maps = []
        for kernel in self.kernels:
            output_length = len(codes) - len(kernel) + 1
            activations = kernel[0].take(codes[:output_length], axis=0)
            for tap in range(1, len(kernel)):
                activations += kernel[tap].take(
                    codes[tap : tap + output_length], axis=0
                )
            feature_maps.append(activations)
        return feature_maps

    def _classify(
        self, feature_maps: list[np.ndarray]
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.maximum(
            np.hstack([activations.max(axis=0) for activations in feature_maps]), 0
        ).astype(np.float64)
        logits = pooled @ self.dense + self.bias
        exp_logits = np.exp(logits - logits.max(axis=1, keepdims=True))
        return pooled, exp_logits / exp_logits.sum(axis=1, keepdims=True)

    def probabilities(self, codes: np.ndarray) -> np.ndarray:
        """Return the class probabilities, shaped (window, language)."""
        return self._classify(self._feature_maps(codes))[1]

    @property
    def parameters(self) -> list[np.ndarray]:
        return [*self.kernels, self.dense, self.bias]

    def gradients(self, codes: np.ndarray, labels: np.ndarray) -> list[np.ndarray]:
        """Return the gradient of the mean cross-entropy loss with respect to each of `parameters`.

        Max pooling backpropagates only through each filter's argmax position.
        """
        feature_maps = self._feature_maps(codes)
        pooled, error = self._classify(feature_maps)
        windows = np.arange(len(labels))
        error[windows, labels] -= 1
        error /= len(labels)
        pooled_errors = np.hsplit(
            (error @ self.dense.T) * (pooled > 0), len(feature_maps)
        )
        gradients = [np.zeros(kernel.shape) for kernel in self.kernels]
        for gradient, activations, pooled_error in zip(
            gradients, feature_maps, pooled_errors
        ):
            max_positions = activations.argmax(axis=0)
            filters = np.arange(activations.shape[2])
            for tap, tap_gradient in enumerate(gradient):
                np.add.at(
                    tap_gradient,
                    (codes[max_positions + tap, windows[:, None]], filters),
                    pooled_error,
                )
        return [*gradients, pooled.T @ error, error.sum(axis=0)]

    def predict(self, texts: pa.Array) -> tuple[list[str], np.ndarray]:
        """Return each text's most likely language and its probability, a byte-weighted mean over the text's windows."""
        if not self.languages:
            return [UNDETERMINED] * len(texts), np.zeros(len(texts))
        windows = _ByteWindows(texts, self.window)
        totals = np.zeros((len(texts), len(self.languages)))
        for start in range(0, len(windows.text), _BATCH_WINDOWS):
            batch = slice(start, start + _BATCH_WINDOWS)
            weighted_probs = (
                self.probabilities(windows.codes(batch)) * windows.filled[batch, None]
            )
            np.add.at(totals, windows.text[batch], weighted_probs)
        scores = totals.max(axis=1) / np.maximum(totals.sum(axis=1), 1)
        labels = [
            self.languages[idx] if score else UNDETERMINED
            for idx, score in zip(totals.argmax(axis=1), scores)
        ]
        return labels, scores


def train(
    texts: list[bytes], labels: list[str], config: TrainingConfig
) -> LanguageModel:
    """Train the network on windows from non-empty texts, using Adam with linear learning rate decay.

    Half of the windows are randomly truncated, so that the model also handles texts of only one or two words.
    """
    rng = np.random.default_rng(config.seed)
    languages = sorted(set(labels))
    num_filters = config.filters_per_width
    kernels = [
        rng.normal(0, 0.1, (width, _PADDING + 1, num_filters)).astype(np.float32)
        for width in config.widths
    ]
    dense = rng.normal(0, 0.1, (num_filters * len(kernels), len(languages)))
    model = LanguageModel(
        languages, config.window, kernels, dense, np.zeros(len(languages))
    )
    if len(languages) < 2:
        return model
    windows = _ByteWindows(pa.array(texts, pa.binary()), config.window)
    targets = np.array([languages.index(label) for label in labels])[windows.text]
    batches = rng.choice(
        len(targets),
        (config.steps, _BATCH_WINDOWS),
        p=windows.filled / windows.filled.sum(),
    )
    moments = [np.zeros((2, *parameter.shape)) for parameter in model.parameters]
    for step, batch in enumerate(batches, 1):
        lr = (
            config.learning_rate
            * (1 - (step - 1) / config.steps)
            * np.sqrt(1 - 0.999**step)
            / (1 - 0.9**step)
        )
        lengths = rng.integers(1, 2 * config.window, len(batch))
        codes = np.where(windows.positions < lengths, windows.codes(batch), _PADDING)
        gradients = model.gradients(codes, targets[batch])
        for parameter, gradient, (first_moment, second_moment) in zip(
            model.parameters, gradients, moments
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            parameter -= lr * first_moment / (np.sqrt(second_moment) + 1e-8)
    return model


def _has_letter(text: str) -> Column:
    return as_column(text).rlike(r"\p{L}")


def fit_language_model(
    docs: DataFrame,
    config: TrainingConfig = TrainingConfig(),
    text: str = "text",
    label: str = "lang",
) -> LanguageModel:
    """Train a model on at most `config.sample_rows` labelled rows whose text contains a letter.

    Rows are sampled by a hash of their text, so the model does not depend on row order or partitioning, and duplicates
    are sampled only once. If no rows qualify, the model predicts `UNDETERMINED` for every text.
    """
    labelled = docs.select(
        as_column(label).cast("string").alias("label"), as_column(text).alias("text")
    )
    labelled = labelled.where(col("label").isNotNull() & _has_letter("text"))
    label_counts = labelled.groupBy("label").count().limit(MAX_LANGUAGES + 1).collect()
    if len(label_counts) > MAX_LANGUAGES:
        raise ValueError(
            f"{label} has more than {MAX_LANGUAGES} values, so it cannot be a column of languages"
        )
    if not label_counts:
        return train([], [], config)
    labels, counts = map(list, zip(*label_counts))
    # Estimate each row's rank in a random ordering of its language. Oversample 2x, so the limit below sets the cutoff.
    rank = (
        pmod(xxhash64("text"), 2**52)
        / 2**52
        * map_from_arrays(lit(labels), lit(counts))[col("label")]
    )
    start = pmod(
        F.hash("text"),
        greatest(octet_length("text") - config.excerpt_bytes + 1, lit(1)),
    )
    excerpt = substring(col("text").cast("binary"), start + 1, config.excerpt_bytes)
    candidates = labelled.select(rank.alias("rank"), "label", excerpt.alias("excerpt"))
    candidates = candidates.where(
        col("rank") < 2 * config.sample_rows / len(label_counts)
    ).distinct()
    sample = candidates.orderBy(*candidates.columns).limit(config.sample_rows).collect()
    return train(
        [bytes(row.excerpt) for row in sample], [row.label for row in sample], config
    )


def identify_languages(
    docs: DataFrame,
    model: LanguageModel,
    text: str = "text",
    keep: Sequence[str] | None = None,
) -> DataFrame:
    """Return the `keep` columns plus `lang_pred` and its probability `score`, predicted from the text alone.

    Texts that are null or contain no letters get `und` with score 0. Ties go to the language that sorts first.
    """
    text_bytes = when(_has_letter(text), as_column(text)).otherwise("").cast("binary")
    return map_column(
        docs, text_bytes, model.predict, "lang_pred string, score double", keep
    )
