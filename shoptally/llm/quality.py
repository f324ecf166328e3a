"""Text quality classifier using a support vector machine with naive Bayes features (NBSVM).

Each text is represented by binary word and word-shape n-gram features, scaled by their log-count
ratio between the two classes (Wang and Manning, "Baselines and bigrams", 2012). A linear model
with hinge loss is fitted by dual coordinate descent (Hsieh et al., 2008). Spark partitions the
examples into shards, fits each shard in a task, and averages the weights.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm.arrays import (
    distinct_pairs,
    mix64,
    parent_indices,
    sigmoid,
    top_bits,
    utf8_bytes,
)
from shoptally.llm.batches import map_texts, fit_and_average_shards, slice_batches
from shoptally.llm.columns import sanitize_text
from shoptally.llm.labelled import (
    count_features_by_class,
    log_count_ratios,
    select_training_examples,
)
from shoptally.llm.words import TokenizedTexts, hash_ngrams, hash_strings

_FEATURE_BITS = 20
_WORD_NGRAMS, _SHAPE_NGRAMS = (1, 2), (1, 2, 3)
_SMOOTHING = 8.0
_SHARD_BYTES = 8 * 2**20
_BYTES_PER_EXAMPLE = 100
# Converts a margin to log odds, so that a text exactly on the margin scores 0.95.
_MARGIN_SCALE = 3.0


@dataclass(frozen=True)
class QualityModel:
    """Log-count ratios and weights indexed by hashed n-gram. The last weight is the bias."""

    ratios: np.ndarray
    weights: np.ndarray

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return a score between 0 and 1 for each text."""
        rows, features = ngram_indicators(texts)
        values = _clip_to_unit_norm(rows, self.ratios[features])
        margins = (
            np.bincount(rows, values * self.weights[features], len(texts))
            + self.weights[-1]
        )
        return pa.array(sigmoid(_MARGIN_SCALE * margins), pa.float64())


def score(model: QualityModel, column: str = "text") -> Column:
    """Return each full text's positive-class score, from 0 to 1. Null text is treated as empty."""
    return map_texts(sanitize_text(column), model.predict, "double")


def fit(
    docs: DataFrame, labels: DataFrame, cost: float = 1.0, max_documents: int = 100_000
) -> QualityModel:
    """Train on the texts of at most ``max_documents`` ids from ``labels`` (``doc_id, label``).

    See ``select_training_examples`` for label edge cases. With no examples, every text scores 0.5.
    """
    examples = select_training_examples(docs, labels, max_documents)
    counts = count_features_by_class(examples, ngram_indicators, _FEATURE_BITS)
    total_bytes = (
        examples.agg(F.sum(F.octet_length("text") + _BYTES_PER_EXAMPLE)).first()[0] or 0
    )
    num_shards = 1 + total_bytes // _SHARD_BYTES

    def fit_weights(shard: pa.Table) -> np.ndarray:
        return _fit_shard(shard, counts, cost)

    weights = fit_and_average_shards(
        examples, "digest", num_shards, fit_weights, 2**_FEATURE_BITS + 1
    )
    return QualityModel(log_count_ratios(counts, _SMOOTHING), weights)


def ngram_indicators(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return the distinct (row index, hashed n-gram) pairs as two parallel arrays."""
    words = TokenizedTexts.split(texts)
    hashes = hash_strings(pc.utf8_lower(words.strings))
    row_feature_pairs = []
    for token_hashes, sizes in (
        (hashes, _WORD_NGRAMS),
        (_hash_word_shapes(words, hashes), _SHAPE_NGRAMS),
    ):
        for size in sizes:
            rows, starts = words.ngram_starts(size)
            row_feature_pairs.append(
                (rows, top_bits(hash_ngrams(token_hashes, starts, size), _FEATURE_BITS))
            )
    return distinct_pairs(*map(np.concatenate, zip(*row_feature_pairs)))


def dual_coordinate_descent(
    vectors: list[tuple[np.ndarray, np.ndarray]],
    size: int,
    cost: float,
    tolerance: float = 0.05,
    max_epochs: int = 50,
) -> np.ndarray:
    """Return the weights ``w`` that minimise ``|w|² / 2 + cost * Σ max(0, 1 - w·x)``.

    Each ``x`` is a sparse vector of distinct indices and their values, multiplied by its class sign.
    """
    weights = np.zeros(size)
    duals = [0.0] * len(vectors)
    squared_norms = [float(values @ values) for _, values in vectors]
    permute = np.random.default_rng(0).permutation
    for _ in range(max_epochs):
        max_violation = 0.0
        for i in permute(len(vectors)).tolist():
            indices, values = vectors[i]
            gradient = weights[indices] @ values - 1
            new_dual = min(max(duals[i] - gradient / squared_norms[i], 0.0), cost)
            if new_dual != duals[i]:
                weights[indices] += (new_dual - duals[i]) * values
                duals[i], max_violation = new_dual, max(max_violation, abs(gradient))
        if max_violation < tolerance:
            break
    return weights


def _hash_word_shapes(words: TokenizedTexts, hashes: np.ndarray) -> np.ndarray:
    """Hash each word's prefix and suffix character classes and whether it repeats the previous word."""
    char_classes = np.arange(256)
    char_classes[ord("a") : ord("z") + 1] = char_classes[128:] = ord("a")
    char_classes[ord("A") : ord("Z") + 1], char_classes[ord("0") : ord("9") + 1] = ord(
        "A"
    ), ord("0")
    data, offsets = utf8_bytes(words.strings)
    first = offsets[:-1]
    last = offsets[1:] - 1
    rows = parent_indices(words.sizes)
    shapes = np.zeros(len(hashes), np.int64)
    shapes[1:] = (hashes[1:] == hashes[:-1]) & (rows[1:] == rows[:-1])
    for positions in (
        first,
        np.minimum(first + 1, last),
        np.maximum(last - 1, first),
        last,
    ):
        shapes = shapes << 8 | char_classes[data[positions]]
    return mix64(shapes)


def _clip_to_unit_norm(rows: np.ndarray, values: np.ndarray) -> np.ndarray:
    """Scale each text's feature vector down to unit L2 norm if its norm exceeds 1."""
    return values / np.sqrt(np.maximum(np.bincount(rows, values**2), 1))[rows]


def _fit_shard(examples: pa.Table, counts: np.ndarray, cost: float) -> np.ndarray:
    ratios = np.stack(
        [log_count_ratios(counts, _SMOOTHING, without=label) for label in (0, 1)]
    )
    bias_index, vectors = counts.shape[1], []
    for batch in slice_batches(examples.to_batches()):
        labels = batch["label"].to_numpy()
        rows, features = ngram_indicators(batch["text"])
        values = _clip_to_unit_norm(rows, ratios[labels[rows], features])
        split_points = np.searchsorted(rows, np.arange(1, len(batch)))
        for label, indices, vector in zip(
            labels, np.split(features, split_points), np.split(values, split_points)
        ):
            vectors.append(
                (np.append(indices, bias_index), (2 * label - 1) * np.append(vector, 1))
            )
    return dual_coordinate_descent(vectors, bias_index + 1, cost)
