"""A toxicity classifier: a bidirectional GRU with attention over overlapping windows of words.

Each word is represented by its embedding, the mean embedding of its character n-grams, and the
toxic-to-clean log-count ratios of the word and those n-grams. The ratios come from counts
aggregated in Spark, so the network does not have to learn rare words by gradient descent alone.

A text's odds are the sum of its window odds divided by the square root of the window count. One
toxic passage is therefore enough to flag a long text, while length alone has little effect.
"""

import math
from dataclasses import dataclass
from itertools import accumulate
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.llm import gru
from shoptally.llm.arrays import (
    LOW_BYTE_MASKS,
    sizes_to_offsets,
    distinct_pairs,
    sliding_uint64,
    mix64,
    parent_indices,
    concat_ranges,
    sigmoid,
    top_bits,
    utf8_bytes,
)
from shoptally.llm.batches import map_texts
from shoptally.llm.columns import sanitize_text
from shoptally.llm.labelled import (
    count_features_by_class,
    log_count_ratios,
    select_training_examples,
)
from shoptally.llm.words import TokenizedTexts, hash_strings
from shoptally.sources.storage import materialize_as_parquet

WINDOW, STRIDE = 64, 48

_CHARACTER_NGRAMS = (3, 6, 8)
_FEATURE_BITS = 31
_LEANING_BITS = 21
_VECTOR_BITS = 16
_VECTOR_SIZE, _HIDDEN = 4, 12
_SMOOTHING = 6.0
# Smaller log ratios are zeroed: leave-one-out shifts them in a way that leaks the example's label.
_LEAST_LEANING = 0.7
_INPUT_NOISE = 0.05
# Assumed fraction of incorrect labels, which keeps the network from overfitting to them.
_LABEL_NOISE = 0.03
# Clean and toxic texts per step. Hard negatives are rare, so more clean texts are sampled.
_TEXTS_PER_STEP = (24, 8)
_NETWORK_RATE = 0.02
_VECTOR_RATE = 0.2
_WEIGHT_DECAY = 0.1
_WINDOWS_PER_CALL = 512
_PASSAGE_CHARS = 1000


class _WordFeatures(NamedTuple):
    """Hashed features of distinct words: a word hash and a range of character n-grams for each."""

    words: np.ndarray
    ngrams: np.ndarray
    bounds: np.ndarray


class _Windows(NamedTuple):
    """``tokens`` indexed by (step, window) and padded with -1; ``bounds`` are per-text offsets."""

    spelling: _WordFeatures
    tokens: np.ndarray
    bounds: np.ndarray


@dataclass(frozen=True)
class ToxicityModel:
    """Feature log-count ratios (``leanings``), embeddings (``vectors``) and GRU parameters."""

    leanings: np.ndarray
    vectors: np.ndarray
    network: gru.Parameters

    def predict(self, texts: pa.Array) -> pa.Array:
        """Return the probability that each text is toxic."""
        windows = _build_windows(texts)
        inputs = _word_inputs(windows.spelling, self.leanings, self.vectors)
        batches = np.array_split(
            windows.tokens, 1 + windows.bounds[-1] // _WINDOWS_PER_CALL, axis=1
        )
        logits = [
            gru.forward(self.network, inputs.take(batch, 0), batch >= 0)[0]
            for batch in batches
        ]
        return pa.array(
            sigmoid(
                _pool_windows(np.concatenate(logits).astype(float), windows.bounds)[0]
            )
        )


def score(model: ToxicityModel, column: str = "text") -> Column:
    """Return a text's toxicity probability over all its windows. Null text is treated as empty."""
    return map_texts(sanitize_text(column), model.predict, "double")


def drop_toxic(docs: DataFrame, model: ToxicityModel, threshold: float) -> DataFrame:
    """Keep the rows that score below the threshold, preserving all columns."""
    return docs.where(score(model) < threshold)


def fit(
    docs: DataFrame,
    labels: DataFrame,
    max_documents: int = 50_000,
    network_bytes: int = 32 * 2**20,
    steps: int = 300,
    example_chars: int = 16_000,
) -> ToxicityModel:
    """Train on the texts of at most ``max_documents`` ids from ``labels`` (``doc_id, label``).

    All of these contribute to the log-count ratios. The network is trained on the driver for
    ``steps`` gradient steps, using at most ``network_bytes`` of text, half per class. A text longer
    than ``example_chars`` characters is reduced to its passages with the highest log ratios, up to
    that length, and only those passages count towards ``network_bytes``.

    See ``select_training_examples`` for how irregular labels are handled. If either class has no
    examples, every text gets the same score: near 1 if all examples are toxic, otherwise near 0.
    """
    examples = select_training_examples(docs, labels, max_documents)
    feature_counts = count_features_by_class(
        examples, _extract_text_features, _LEANING_BITS
    )
    class_counts = {0: 0, 1: 0} | dict(examples.groupBy("label").count().collect())
    class_log_ratios = [
        log_count_ratios(feature_counts, _SMOOTHING, without=label) for label in (0, 1)
    ]
    texts = []
    for label, batch_size in enumerate(_TEXTS_PER_STEP):
        shortened = _shorten_examples(
            examples.where(F.col("label") == label),
            class_log_ratios[label],
            example_chars,
        )
        texts.append(_sample_texts(shortened, steps * batch_size, network_bytes // 2))

    rng = np.random.default_rng(0)
    embeddings = np.zeros((2**_VECTOR_BITS, _VECTOR_SIZE), np.float32)
    network = gru.init_parameters(2 * _VECTOR_SIZE + 3, _HIDDEN, rng)
    model = ToxicityModel(
        log_count_ratios(feature_counts, _SMOOTHING), embeddings, network
    )
    if all(map(len, texts)):
        _train(model, texts, class_log_ratios, steps, rng)
        network["bias"] += math.log(
            class_counts[1] / class_counts[0] * _TEXTS_PER_STEP[0] / _TEXTS_PER_STEP[1]
        )
    else:
        network["heads"][:] = 0
        network["bias"][:] = 10 if class_counts[1] and not class_counts[0] else -10
    return model


def _shorten_examples(
    examples: DataFrame, log_ratios: np.ndarray, max_chars: int
) -> DataFrame:
    """Return each example's ``digest`` and the part of its ``text`` used to train the network."""

    def shorten_batch(texts):
        shortened = [
            _select_top_passages(text, log_ratios, max_chars)
            for text in texts.to_pylist()
        ]
        return pa.array(shortened, pa.string())

    texts = examples.select("digest", "text")
    is_long = F.length("text") > max_chars
    long_texts = texts.where(is_long).withColumn(
        "text", map_texts(F.col("text"), shorten_batch, "string")
    )
    return texts.where(~is_long).union(materialize_as_parquet(long_texts))


def _sample_texts(examples: DataFrame, max_texts: int, max_bytes: int) -> pa.Array:
    """Collect the first texts in digest order, up to both the row and byte limits."""
    text_sizes = examples.select("digest", F.octet_length("text").alias("size"))
    candidates = (
        text_sizes.where(F.col("size") <= max_bytes).orderBy("digest").take(max_texts)
    )
    cumulative_bytes = accumulate(row.size for row in candidates)
    max_digest = max(
        (
            row.digest
            for row, total in zip(candidates, cumulative_bytes)
            if total <= max_bytes
        ),
        default="",
    )
    sampled = examples.where(
        (F.col("digest") <= max_digest) & (F.octet_length("text") <= max_bytes)
    )
    return sampled.toArrow().sort_by("digest")["text"].combine_chunks()


def _extract_word_features(words: pa.Array) -> _WordFeatures:
    """Hash each word and its n-grams, which are taken over the bytes of the space-padded word."""
    empty, space = (pa.scalar(text, words.type) for text in ("", " "))
    data, offsets = utf8_bytes(pc.binary_join_element_wise(empty, words, empty, space))
    counts = np.maximum(np.diff(offsets)[:, None] - _CHARACTER_NGRAMS + 1, 0)
    starts = concat_ranges(np.repeat(offsets[:-1], counts.shape[1]), counts.ravel())
    masks = np.repeat(
        np.tile(LOW_BYTE_MASKS[list(_CHARACTER_NGRAMS)], len(words)), counts.ravel()
    )
    ngram_hashes = top_bits(mix64(sliding_uint64(data)[starts] & masks), _FEATURE_BITS)
    word_hashes = top_bits(hash_strings(words), _FEATURE_BITS)
    return _WordFeatures(
        word_hashes, ngram_hashes, sizes_to_offsets(counts.sum(axis=1))
    )


def _extract_text_features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return row indices and hash buckets for each text's distinct words and character n-grams."""
    words = TokenizedTexts.normalised(texts)
    vocabulary, tokens = words.distinct()
    word_features = _extract_word_features(vocabulary)
    rows, tokens = distinct_pairs(parent_indices(words.sizes), tokens)
    counts = np.diff(word_features.bounds)[tokens]
    ngrams = word_features.ngrams[concat_ranges(word_features.bounds[tokens], counts)]
    features = np.concatenate([word_features.words[tokens], ngrams])
    rows, features = distinct_pairs(
        np.concatenate([rows, np.repeat(rows, counts)]), features
    )
    return np.tile(rows, 2), np.concatenate(_log_ratio_slots(features))


def _log_ratio_slots(features: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return two hash buckets per feature, so one collision with a toxic feature is harmless."""
    return features >> _FEATURE_BITS - _LEANING_BITS, features & 2**_LEANING_BITS - 1


def _lookup_log_ratios(features: np.ndarray, log_ratios: np.ndarray) -> np.ndarray:
    first_buckets, second_buckets = _log_ratio_slots(features)
    return (
        np.minimum(log_ratios[first_buckets], log_ratios[second_buckets])
        - _LEAST_LEANING
    ).clip(0)


def _build_windows(texts: pa.Array) -> _Windows:
    """Split each text into sliding windows, the last aligned to its end. A short text gets one."""
    words = TokenizedTexts.normalised(texts)
    vocabulary, tokens = words.distinct()
    last_starts = np.maximum(words.sizes - WINDOW, 0)
    counts = 1 - (-last_starts // STRIDE)
    rows = parent_indices(counts)
    starts = words.bounds[rows] + np.minimum(
        STRIDE * concat_ranges(0, counts), last_starts[rows]
    )
    positions = starts + np.arange(WINDOW)[:, None]
    positions[positions >= words.bounds[rows + 1]] = -1
    return _Windows(
        _extract_word_features(vocabulary),
        np.append(tokens, -1)[positions],
        sizes_to_offsets(counts),
    )


def _embedding_indices(features: np.ndarray) -> np.ndarray:
    return features >> _FEATURE_BITS - _VECTOR_BITS


def _word_inputs(
    word_features: _WordFeatures, log_ratios: np.ndarray, embeddings: np.ndarray
) -> np.ndarray:
    """Build one row of network inputs per word, plus a final row of zeros for padding."""
    starts = word_features.bounds[:-1]
    counts = np.diff(word_features.bounds)[:, None]
    ngram_log_ratios = _lookup_log_ratios(word_features.ngrams, log_ratios)
    columns = [
        embeddings.take(_embedding_indices(word_features.words), axis=0),
        np.add.reduceat(
            embeddings.take(_embedding_indices(word_features.ngrams), axis=0), starts
        )
        / counts,
        _lookup_log_ratios(word_features.words, log_ratios),
        np.maximum.reduceat(ngram_log_ratios, starts),
        np.log1p(np.add.reduceat(ngram_log_ratios, starts)),
    ]
    return np.pad(np.column_stack(columns).astype(np.float32), ((0, 1), (0, 0)))


def _pool_windows(
    logits: np.ndarray, offsets: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return each text's pooled logit and each window's softmax weight within its text."""
    counts = np.diff(offsets)
    log_sums = np.logaddexp.reduceat(logits, offsets[:-1])
    return log_sums - 0.5 * np.log(counts), np.exp(logits - np.repeat(log_sums, counts))


def _train(
    model: ToxicityModel,
    texts: list[pa.Array],
    class_log_ratios: list[np.ndarray],
    steps: int,
    rng: np.random.Generator,
) -> None:
    """Minimise log loss on mini-batches sampled with the class counts in ``_TEXTS_PER_STEP``."""
    optimiser = gru.Adam(model.network, _WEIGHT_DECAY)
    for step in range(steps):
        lr_scale = min(1.0, 2 * (1 - step / steps))
        gradients = []
        for label in (0, 1):
            batch_indices = rng.integers(len(texts[label]), size=_TEXTS_PER_STEP[label])
            windows = _build_windows(texts[label].take(batch_indices))
            gradients.append(
                _train_step(
                    model, windows, label, class_log_ratios[label], lr_scale, rng
                )
            )
        clean_grads, toxic_grads = gradients
        optimiser.step(
            {name: clean_grads[name] + toxic_grads[name] for name in clean_grads},
            lr_scale * _NETWORK_RATE,
        )


def _select_top_passages(text: str, log_ratios: np.ndarray, max_chars: int) -> str:
    """Keep a long example's passages with the highest log ratios, to bound the work per step."""
    passage_chars = min(_PASSAGE_CHARS, max_chars)
    passages = [
        text[start : start + passage_chars]
        for start in range(0, len(text), passage_chars)
    ]
    words = TokenizedTexts.normalised(pa.array(passages))
    word_log_ratios = _lookup_log_ratios(
        top_bits(words.hashes(), _FEATURE_BITS), log_ratios
    )
    order = np.argsort(
        -np.bincount(parent_indices(words.sizes), word_log_ratios**2, len(passages)),
        kind="stable",
    )
    return " ".join(passages[index] for index in order[: max_chars // passage_chars])


def _train_step(
    model: ToxicityModel,
    windows: _Windows,
    label: int,
    log_ratios: np.ndarray,
    lr_scale: float,
    rng: np.random.Generator,
) -> gru.Parameters:
    """Apply one SGD update to the embeddings in place and return the network's gradients."""
    word_features = windows.spelling
    tokens = windows.tokens
    inputs = _word_inputs(word_features, log_ratios, model.vectors)
    inputs += _INPUT_NOISE * rng.standard_normal(inputs.shape, np.float32)
    window_logits, backward = gru.forward(
        model.network, inputs[tokens], tokens >= 0, remember=True
    )
    text_logits, window_weights = _pool_windows(window_logits, windows.bounds)
    posterior = sigmoid(text_logits + (2 * label - 1) * math.log(1 / _LABEL_NOISE - 1))
    errors = np.repeat(
        (sigmoid(text_logits) - posterior) / _TEXTS_PER_STEP[1], np.diff(windows.bounds)
    )
    gradients, timestep_grads = backward((errors * window_weights).astype(np.float32))

    input_updates = np.zeros_like(inputs)
    np.add.at(input_updates, tokens, lr_scale * _VECTOR_RATE * timestep_grads)
    word_updates, mean_updates, _ = np.split(
        input_updates[:-1], [_VECTOR_SIZE, 2 * _VECTOR_SIZE], axis=1
    )
    counts = np.diff(word_features.bounds)
    np.subtract.at(model.vectors, _embedding_indices(word_features.words), word_updates)
    ngram_updates = np.repeat(
        mean_updates / counts[:, None].astype(np.float32), counts, axis=0
    )
    np.subtract.at(
        model.vectors, _embedding_indices(word_features.ngrams), ngram_updates
    )
    return gradients
