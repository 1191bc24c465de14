"""A convolutional text classifier in NumPy, based on Kim, "CNNs for Sentence Classification" (2014).

A word vector is the sum of the hashed embeddings of the word and its prefixes, so inflected forms
share parameters. Filters of several widths are convolved over the whole text, and their max-pooled
activations feed a logistic output layer. That layer also receives the log of each filter's summed
activations, which distinguishes an isolated match from many; for long texts the sum is normalized
to a per-word rate.
"""

from dataclasses import dataclass
from itertools import pairwise
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from secondbite.llm import buffers

# Words are runs of ASCII alphanumerics and non-ASCII characters, excluding punctuation.
_WORD_BYTE_MASK = np.array(
    [bytes([byte]).isalnum() or byte >= 0x80 for byte in range(256)]
)
_UNICODE_PUNCTUATION_PATTERN = r"[\x{00A0}-\x{00BF}\x{2000}-\x{206F}\x{3000}-\x{3003}]"
_PREFIX_BYTES = (4, 5, 6, 7)
# The log-likelihood ratio at which a bucket's target encoding is shrunk by half.
_SHRINKAGE_STRENGTH = 8.0
# Above roughly this length, sums become per-word rates so spurious matches do not accumulate.
_LONG_TEXT_WORDS = 2000


@dataclass(frozen=True)
class TextCnnConfig:
    """Model and training hyperparameters. Only buckets seen at least twice in training are stored."""

    buckets: int = 1 << 30
    dimensions: int = 8
    widths: tuple[int, ...] = (1, 2, 3)
    filters_per_width: int = 6
    steps: int = 800
    batch_texts: int = 32
    rate: float = 0.01
    embedding_rate: float = 0.02
    seed: int = 0


class TokenizedTexts(NamedTuple):
    """A tokenized batch: hash buckets per distinct word, the word id sequence, and text offsets."""

    buckets: np.ndarray
    numbers: np.ndarray
    offsets: np.ndarray


@dataclass
class TextCnn:
    """A trained text CNN.

    ``embeddings`` has one row for each of the sorted ``buckets``, plus a final zero row for unknown
    buckets. Each row of ``filters`` is zero-padded to the maximum filter width.
    """

    settings: TextCnnConfig
    buckets: np.ndarray
    embeddings: np.ndarray
    filters: np.ndarray
    filter_bias: np.ndarray
    weights: np.ndarray
    bias: np.ndarray

    def scores(self, texts: pa.Array) -> np.ndarray:
        """Return the probability of class 1 for each full text, treating nulls as empty."""
        tokens = hash_words(texts, self.settings.buckets)
        vectors = np.vstack(
            [self.vectors(self.rows_of(tokens.buckets)), self.embeddings[-1:]]
        )
        word_ids, offsets = self._padded(tokens.numbers, tokens.offsets)

        # Process very long texts in chunks and merge the pooled results.
        maxima, sums = np.zeros((2, len(self.filters), len(texts)))
        chunk_size = buffers.SLICE_BYTES // 64
        overlap = max(self.settings.widths) - 1
        for start in range(0, offsets[-1], chunk_size):
            _, activations = self._respond(
                vectors, word_ids[start : start + chunk_size + overlap]
            )
            first, last = buffers.find_segment_ids(
                offsets, start + np.array([0, activations.shape[1] - 1])
            )
            text_slice = slice(first, last + 1)
            starts = np.maximum(offsets[text_slice] - start, 0)
            maxima[:, text_slice] = np.maximum(
                maxima[:, text_slice], np.maximum.reduceat(activations, starts, 1)
            )
            sums[:, text_slice] += np.add.reduceat(activations, starts, 1, np.float64)
        return self._output(maxima, sums / _compute_length_factors(offsets))[1]

    def rows_of(self, buckets: np.ndarray) -> np.ndarray:
        """Return the embedding row index of each bucket, or -1 for unknown buckets."""
        distinct, inverse = np.unique(buckets, return_inverse=True)
        rows = np.searchsorted(self.buckets, distinct).astype(np.int32)
        return np.where(np.append(self.buckets, -1)[rows] == distinct, rows, -1)[
            inverse
        ]

    def vectors(self, rows: np.ndarray) -> np.ndarray:
        """Compute each word's vector by summing its embedding rows."""
        return sum(self.embeddings.take(column, axis=0) for column in rows.T)

    def gradients(
        self, vectors: np.ndarray, offsets: np.ndarray, labels: np.ndarray
    ) -> tuple:
        """Compute the mean log loss and its gradients for texts given as word vectors.

        Return the loss, a list of gradients for the filters, filter bias, weights and bias, and the
        gradient for ``vectors``.
        """
        word_ids, offsets = self._padded(np.arange(len(vectors)), offsets)
        windows, activations = self._respond(
            np.vstack([vectors, self.embeddings[-1:]]), word_ids
        )
        filter_ids = np.arange(len(activations))[:, None]
        max_indices = np.column_stack(
            [
                start + activations[:, start:end].argmax(axis=1)
                for start, end in pairwise(offsets)
            ]
        )
        sums = np.add.reduceat(activations, offsets[:-1], 1)
        length_factors = _compute_length_factors(offsets)
        pooled, scores = self._output(
            activations[filter_ids, max_indices], sums / length_factors
        )
        loss = -np.log(np.maximum(np.where(labels, scores, 1 - scores), 1e-300)).mean()

        grad_logits = (scores - labels) / len(labels)
        grad_maxima, grad_log_sums = np.split(
            np.outer(self.weights, grad_logits).astype(vectors.dtype), 2
        )
        grad_activations = np.repeat(
            grad_log_sums / (length_factors + sums), np.diff(offsets), axis=1
        )
        grad_activations[filter_ids, max_indices] += grad_maxima
        grad_activations *= activations > 0
        grad_filters = grad_activations @ windows * _build_filter_mask(self.settings)
        dense_grads = [
            grad_filters,
            grad_activations.sum(axis=1),
            pooled @ grad_logits,
            grad_logits.sum(keepdims=True),
        ]

        grad_vectors = np.zeros((len(word_ids), vectors.shape[1]), vectors.dtype)
        for shift, filter_slice in enumerate(
            np.hsplit(self.filters, max(self.settings.widths))
        ):
            grad_vectors[shift : shift + len(windows)] += (
                grad_activations.T @ filter_slice
            )
        return loss, dense_grads, grad_vectors[word_ids >= 0]

    def _padded(
        self, word_ids: np.ndarray, offsets: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Pad texts with -1 so that each has at least one window and no window spans two texts."""
        pad_width = max(max(self.settings.widths) - 1, 1)
        padded = np.insert(word_ids, np.repeat(offsets, pad_width), -1)
        offsets = offsets + pad_width * np.arange(len(offsets))
        return padded[: offsets[-1] + max(self.settings.widths) - 1], offsets

    def _respond(
        self, vectors: np.ndarray, word_ids: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convolve the words and return the windows and ReLU activations (one row per filter)."""
        flat = vectors.take(word_ids, axis=0).ravel()
        windows = np.lib.stride_tricks.sliding_window_view(flat, self.filters.shape[1])
        windows = windows[:: self.settings.dimensions].copy()
        activations = self.filters @ windows.T
        activations += self.filter_bias[:, None]
        return windows, np.maximum(activations, 0, out=activations)

    def _output(
        self, maxima: np.ndarray, sums: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        pooled = np.vstack([maxima, np.log1p(sums)])
        return pooled, _sigmoid(self.weights @ pooled + self.bias)


def hash_words(texts: pa.Array, num_buckets: int) -> TokenizedTexts:
    """Lowercase and tokenize texts, then hash each word and its prefixes into buckets."""
    normalized = pc.utf8_lower(
        pc.replace_substring_regex(texts, _UNICODE_PUNCTUATION_PATTERN, " ")
    )
    data, offsets = buffers.flatten_texts(normalized)
    units = buffers.to_word_units(data, offsets, _WORD_BYTE_MASK)
    encoded = pa.array(units.hashes).dictionary_encode()
    word_ids = encoded.indices.to_numpy()
    word_positions = np.empty(len(encoded.dictionary), np.int64)
    word_positions[word_ids] = np.arange(len(word_ids))

    leading_bytes = buffers.pack_bytes(
        data, units.starts[word_positions], (units.ends - units.starts)[word_positions]
    )
    prefix_hashes = [
        buffers.mix64(leading_bytes << np.uint64(64 - 8 * size), size)
        for size in _PREFIX_BYTES
    ]
    hashes = np.column_stack([units.hashes[word_positions], *prefix_hashes])
    return TokenizedTexts(
        (hashes % np.uint64(num_buckets)).astype(np.int32), word_ids, units.offsets
    )


def train(
    texts: pa.Array, labels: np.ndarray, class_prior: float, settings: TextCnnConfig
) -> TextCnn:
    """Train on class-balanced batches, using Adam for dense layers and sparse SGD for embeddings.

    The first dimension of each embedding is initialized to its bucket's target encoding. Random
    initialization would need far more examples to find the few informative words in a long text.

    ``class_prior`` is the fraction of class 1 in the population the texts were sampled from, and is
    used to calibrate the scores. If either class is missing, every text is scored with this prior.
    """
    rng = np.random.default_rng(settings.seed)
    buckets, counts, positive_counts = _count_buckets(texts, labels, settings.buckets)
    model = _initialize_model(buckets, settings, rng)
    if 0 < labels.sum() < len(labels):
        model.embeddings[:-1, 0] = _compute_target_encoding(
            counts, positive_counts, _estimate_base_rate(counts, positive_counts)
        )
        _run_gradient_descent(
            model,
            *_prepare_training_inputs(model, texts, labels, counts, positive_counts),
            labels,
            rng
        )
    else:
        model.weights[:] = model.bias[:] = 0
    class_prior = np.clip(class_prior, 1e-9, 1 - 1e-9)
    model.bias += np.log(class_prior / (1 - class_prior))
    return model


def _sigmoid(values: np.ndarray) -> np.ndarray:
    return np.exp(-np.logaddexp(0, -values))


def _compute_length_factors(offsets: np.ndarray) -> np.ndarray:
    return (1 + np.diff(offsets) / _LONG_TEXT_WORDS).astype(np.float32)


def _build_filter_mask(settings: TextCnnConfig) -> np.ndarray:
    filter_sizes = (
        np.repeat(settings.widths, settings.filters_per_width) * settings.dimensions
    )
    return np.arange(filter_sizes.max()) < filter_sizes[:, None]


def _deduplicate_words_per_text(
    tokens: TokenizedTexts,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text id and buckets of each distinct (text, word) pair, plus inverse indices."""
    pairs = pa.array(
        buffers.offsets_to_segment_ids(tokens.offsets) << 32 | tokens.numbers
    ).dictionary_encode()
    distinct = pairs.dictionary.to_numpy()
    return (
        distinct[:, None] >> 32,
        tokens.buckets[distinct & 0xFFFFFFFF],
        pairs.indices.to_numpy(),
    )


def _count_buckets(texts: pa.Array, labels: np.ndarray, num_buckets: int) -> tuple:
    """Return the buckets that occur more than once, with their total and class 1 counts.

    Each word is counted at most once per text.
    """
    # Each entry packs a bucket, a label and their count within one slice of the texts.
    packed = [np.empty(0, np.int64)]
    for text_slice in buffers.iter_text_slices(texts):
        text_ids, word_buckets, _ = _deduplicate_words_per_text(
            hash_words(texts[text_slice], num_buckets)
        )
        keys, key_counts = np.unique(
            word_buckets.astype(np.int64) << 1 | labels[text_slice][text_ids],
            return_counts=True,
        )
        packed.append(keys << 32 | key_counts)
    packed = np.concatenate(packed)
    packed.sort()
    key_counts, keys = packed.astype("<i8", copy=False).view("<u4").reshape(-1, 2).T
    run_starts = buffers.find_run_offsets(keys >> 1)[:-1]
    counts = np.add.reduceat(key_counts, run_starts, dtype=np.int32)
    positive_counts = np.add.reduceat(
        key_counts * (keys & 1), run_starts, dtype=np.int32
    )
    is_repeated = counts > 1
    return (
        (keys[run_starts] >> 1)[is_repeated].astype(np.int32),
        counts[is_repeated],
        positive_counts[is_repeated],
    )


def _estimate_base_rate(counts: np.ndarray, positive_counts: np.ndarray) -> float:
    return (positive_counts.sum() + 1) / (counts.sum() + 2)


def _compute_target_encoding(
    counts: np.ndarray, positive_counts: np.ndarray, base_rate: float
) -> np.ndarray:
    """Encode each bucket's deviation from the base rate, shrunk toward zero if evidence is weak."""
    positive_rate = np.clip(positive_counts / np.maximum(counts, 1), 1e-9, 1 - 1e-9)
    kl_divergence = positive_rate * np.log(positive_rate / base_rate) + (
        1 - positive_rate
    ) * np.log((1 - positive_rate) / (1 - base_rate))
    return (
        _sigmoid(counts * kl_divergence - _SHRINKAGE_STRENGTH)
        * (positive_rate - base_rate)
        / (1 - base_rate)
    )


def _initialize_model(
    buckets: np.ndarray, settings: TextCnnConfig, rng: np.random.Generator
) -> TextCnn:
    """Initialize randomly, with each filter detecting target encodings above its own threshold."""
    embeddings = 0.01 * rng.standard_normal(
        (len(buckets) + 1, settings.dimensions), np.float32
    )
    embeddings[-1] = 0
    mask = _build_filter_mask(settings)
    filters = 0.1 * rng.standard_normal(mask.shape, np.float32) * mask
    filters[:, 0] += 1
    thresholds = np.linspace(0, 1, settings.filters_per_width, dtype=np.float32)
    filter_bias = -np.tile(thresholds, len(settings.widths))
    weights = np.full(2 * len(mask), 0.5 / len(mask))
    return TextCnn(
        settings, buckets, embeddings, filters, filter_bias, weights, -np.ones(1)
    )


def _prepare_training_inputs(
    model: TextCnn,
    texts: pa.Array,
    labels: np.ndarray,
    counts: np.ndarray,
    positive_counts: np.ndarray,
) -> tuple[TokenizedTexts, np.ndarray]:
    """Return tokens with buckets mapped to embedding rows, and per-word leave-one-out corrections.

    A correction is a text's own contribution to a word's target encoding. It is subtracted during
    training to prevent target leakage, since unseen texts do not contribute to the encoding.
    """
    rows = []
    word_ids = []
    lengths = []
    loo_corrections = []
    for text_slice in buffers.iter_text_slices(texts):
        tokens = hash_words(texts[text_slice], model.settings.buckets)
        tokens = tokens._replace(buckets=model.rows_of(tokens.buckets))
        text_ids, word_rows, word_inverse = _deduplicate_words_per_text(tokens)
        is_known = word_rows >= 0
        pairs, pair_inverse, pair_counts = np.unique(
            (text_ids << 32 | word_rows)[is_known],
            return_inverse=True,
            return_counts=True,
        )
        pair_rows = pairs & 0xFFFFFFFF
        pair_labels = labels[text_slice][pairs >> 32]
        loo_encoding = _compute_target_encoding(
            counts[pair_rows] - pair_counts,
            positive_counts[pair_rows] - pair_counts * pair_labels,
            _estimate_base_rate(counts, positive_counts),
        )
        bucket_corrections = np.zeros(word_rows.shape, np.float32)
        bucket_corrections[is_known] = (model.embeddings[pair_rows, 0] - loo_encoding)[
            pair_inverse
        ]

        loo_corrections.append(bucket_corrections.sum(axis=1)[word_inverse])
        word_ids.append(tokens.numbers + sum(map(len, rows)))
        rows.append(tokens.buckets)
        lengths.append(np.diff(tokens.offsets))
    # Concatenate one at a time so that only one array is duplicated in memory at once.
    rows = np.vstack(rows)
    word_ids = np.hstack(word_ids)
    return TokenizedTexts(
        rows, word_ids, buffers.lengths_to_offsets(np.hstack(lengths))
    ), np.hstack(loo_corrections)


def _run_gradient_descent(
    model: TextCnn,
    tokens: TokenizedTexts,
    loo_corrections: np.ndarray,
    labels: np.ndarray,
    rng: np.random.Generator,
) -> None:
    settings = model.settings
    class_indices = [np.flatnonzero(labels == label) for label in (0, 1)]
    parameters = [model.filters, model.filter_bias, model.weights, model.bias]
    moments = [np.zeros((2, *parameter.shape)) for parameter in parameters]
    for step in range(1, settings.steps + 1):
        batch = np.hstack(
            [
                rng.choice(indices, settings.batch_texts // 2)
                for indices in class_indices
            ]
        )
        lengths = tokens.offsets[batch + 1] - tokens.offsets[batch]
        positions = buffers.concat_ranges(tokens.offsets[batch], lengths)
        rows = tokens.buckets.take(tokens.numbers[positions], axis=0)
        vectors = model.vectors(rows)
        vectors[:, 0] -= loo_corrections[positions]
        _, dense_grads, grad_vectors = model.gradients(
            vectors, buffers.lengths_to_offsets(lengths), labels[batch]
        )

        lr_decay = 1 - (step - 1) / settings.steps
        for column, update in zip(
            model.embeddings.T, lr_decay * settings.embedding_rate * grad_vectors.T
        ):
            np.subtract.at(column, rows.ravel(), np.repeat(update, rows.shape[1]))
        model.embeddings[-1] = 0
        for parameter, gradient, (first_moment, second_moment) in zip(
            parameters, dense_grads, moments, strict=True
        ):
            first_moment += 0.1 * (gradient - first_moment)
            second_moment += 0.001 * (gradient**2 - second_moment)
            denominator = np.sqrt(second_moment / (1 - 0.999**step)) + 1e-8
            parameter -= (
                lr_decay * settings.rate * first_moment / (1 - 0.9**step) / denominator
            )
