"""A word unigram model over a vocabulary of any size, used as a baseline for the other scores.

Texts are split on ASCII whitespace and ASCII-lowercased, and each gets one end-of-text token. The
most frequent words, up to a fixed byte budget, are looked up during the scan. These are also the
keys that would skew a join, so the join for the remaining words is small and balanced.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.arrays import to_list_array, parent_indices
from shoptally.llm.batches import (
    count_values,
    map_texts,
    slice_batches,
    to_struct_array,
)
from shoptally.llm.columns import sanitize_text
from shoptally.llm.words import TokenizedTexts
from shoptally.sources.storage import materialize_as_parquet

_BYTES_PER_ENTRY = 12


class UnigramModel:
    """Token counts over all rows of ``training``, with additive ``smoothing``.

    Null text is treated as empty, and duplicate rows are counted each time. With no training rows,
    every token has probability 1.
    """

    def __init__(
        self, training: DataFrame, smoothing: float = 0.1, lookup_bytes: int = 8 * 2**20
    ) -> None:
        texts = training.select(sanitize_text().alias("text"))
        self._smoothing = smoothing
        self._counts = materialize_as_parquet(
            count_values(texts, _lowercase_words, "string")
        )
        self._ends = texts.count()
        frequency_buckets = self._counts.groupBy(
            F.length(F.bin("count")).alias("level")
        ).agg(
            F.count("*").alias("words"),
            F.sum("count").alias("tokens"),
            F.sum(F.octet_length("value") + _BYTES_PER_ENTRY).alias("size"),
        )
        frequency_buckets = sorted(frequency_buckets.collect(), reverse=True)
        self.tokens = self._ends + sum(bucket.tokens for bucket in frequency_buckets)
        self.distinct_tokens = (self._ends > 0) + sum(
            bucket.words for bucket in frequency_buckets
        )

        cumulative_bytes = np.cumsum([bucket.size for bucket in frequency_buckets])
        excluded = [
            bucket.level
            for bucket, size in zip(frequency_buckets, cumulative_bytes)
            if size > lookup_bytes
        ]
        self._frequent = self._counts.where(
            F.col("count") >= 2 ** max(excluded, default=0)
        )

    def score(self, df: DataFrame) -> DataFrame:
        """Replace each row's ``text`` with ``n_tokens``, ``n_known`` and ``log10_probability``."""
        smoothing = self._smoothing
        frequent_words = self._frequent.toArrow().combine_chunks()
        frequent_scores = map_texts(
            sanitize_text(),
            lambda texts: _score_frequent_words(texts, frequent_words, smoothing),
            "words long, known long, gain double, rare array<string>",
        )
        output_names = "n_tokens", "n_known", "log10_probability"
        passthrough = F.struct("*").withField("text", F.lit(""))
        scanned = df.drop(*output_names).select(
            passthrough.alias("row"), frequent_scores.alias("found")
        )
        row_id = F.monotonically_increasing_id().alias("key")
        scanned = materialize_as_parquet(scanned.select(row_id, "row", "found.*"))

        rare_words = scanned.selectExpr("key", "explode(rare) AS value").join(
            self._counts, "value"
        )
        rare_scores = rare_words.groupBy("key").agg(
            F.count("*").alias("rare_known"),
            F.sum(F.log10(F.col("count") / smoothing + 1)).alias("rare_gain"),
        )
        unseen_log_prob = math.log10(
            smoothing / (self.tokens + smoothing * (self.distinct_tokens + 1))
        )
        gain = F.expr("gain + coalesce(rare_gain, 0)") + math.log10(
            self._ends / smoothing + 1
        )
        known_count = F.expr("known + coalesce(rare_known, 0)") + int(self._ends > 0)
        token_count = F.col("words") + 1
        values = (token_count, known_count, token_count * unseen_log_prob + gain)
        output_columns = (
            value.alias(name) for value, name in zip(values, output_names)
        )
        return (
            scanned.join(rare_scores, "key", "left")
            .select("row.*", *output_columns)
            .drop("text")
        )


def _lowercase_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Array]:
    return (
        TokenizedTexts.split(pc.ascii_lower(batch["text"])).strings
        for batch in slice_batches(batches)
    )


def _score_frequent_words(
    texts: pa.Array, frequent_words: pa.Table, smoothing: float
) -> pa.StructArray:
    """Sum each text's frequent-word log ``gain`` over unseen words, and list its ``rare`` words."""
    words = TokenizedTexts.split(pc.ascii_lower(texts))
    indices = (
        pc.index_in(words.strings, frequent_words["value"]).fill_null(-1).to_numpy()
    )
    gains = np.append(np.log10(frequent_words["count"].to_numpy() / smoothing + 1), 0)
    rare_words = words.where(indices < 0)
    return to_struct_array(
        words=words.sizes,
        known=words.sizes - rare_words.sizes,
        gain=np.bincount(
            parent_indices(words.sizes), gains[indices], len(texts)
        ).astype(float),
        rare=to_list_array(rare_words.bounds, rare_words.strings),
    )
