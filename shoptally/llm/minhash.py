"""Word shingles and banded MinHash signatures."""

from dataclasses import dataclass
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column

from shoptally.llm.arrays import sizes_to_offsets, to_list_array, mix64, concat_ranges
from shoptally.llm.batches import map_texts
from shoptally.llm.words import TokenizedTexts, hash_ngrams


def hash_shingles(texts: pa.Array, ngram: int) -> pa.ListArray:
    """Hash the word n-grams of each text. Short texts are padded to one n-gram."""
    words = TokenizedTexts.split(pc.utf8_lower(texts))
    offsets = sizes_to_offsets(np.maximum(words.sizes, ngram))
    padded = np.zeros(offsets[-1], np.uint64)
    padded[concat_ranges(offsets[:-1], words.sizes)] = words.hashes()
    shingle_counts = np.diff(offsets) - ngram + 1
    hashes = hash_ngrams(padded, concat_ranges(offsets[:-1], shingle_counts), ngram)
    return to_list_array(sizes_to_offsets(shingle_counts), hashes.view(np.int64))


@dataclass(frozen=True)
class Banding:
    """An LSH scheme that splits a MinHash signature into ``bands`` bands of ``rows`` values."""

    bands: int
    rows: int

    @classmethod
    def for_recall(cls, threshold: float, recall: float, max_hashes: int) -> Self:
        """Return the most selective banding that achieves ``recall`` for pairs at the threshold."""
        if not (0 < threshold <= 1 and 0 < recall < 1):
            raise ValueError(
                "the threshold must lie in (0, 1] and the recall in (0, 1)"
            )
        for rows in range(max_hashes, 0, -1):
            for bands in range(1, max_hashes // rows + 1):
                if cls(bands, rows).chance(threshold) >= recall:
                    return cls(bands, rows)
        raise ValueError(f"{max_hashes} hashes cannot reach a recall of {recall}")

    def chance(self, similarity: float) -> float:
        """Return the probability that two sets with this Jaccard similarity share a bucket."""
        return 1 - (1 - similarity**self.rows) ** self.bands

    def buckets(self, shingles: pa.ListArray) -> pa.ListArray:
        """Return one bucket per band for each list of shingle hashes. Lists must be non-empty."""
        values = shingles.values.to_numpy().astype(np.uint32)
        offsets = shingles.offsets.to_numpy()
        multipliers = mix64(1 + np.arange(self.bands * self.rows)).astype(np.uint32) | 1
        buckets = np.repeat(
            mix64(1 + np.arange(self.bands))[:, None], len(shingles), axis=1
        )
        permuted = np.empty_like(values)
        for i, multiplier in enumerate(multipliers):
            min_hashes = np.minimum.reduceat(
                np.multiply(values, multiplier, out=permuted), offsets[:-1]
            )
            buckets[i // self.rows] = mix64(buckets[i // self.rows] + min_hashes)
        return to_list_array(
            self.bands * np.arange(len(shingles) + 1), buckets.T.ravel().view(np.int64)
        )


def lsh_buckets(text: Column, banding: Banding, ngram: int) -> Column:
    """Return an array column with the text's LSH bucket for each band."""
    return map_texts(
        text, lambda texts: banding.buckets(hash_shingles(texts, ngram)), "array<long>"
    )
