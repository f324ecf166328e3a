"""Word tokenization for batches of texts, and hashing of words and word n-grams."""

from dataclasses import dataclass
from string import punctuation
from typing import Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from shoptally.llm.arrays import (
    LOW_BYTE_MASKS,
    sizes_to_offsets,
    sliding_uint64,
    mix64,
    parent_indices,
    concat_ranges,
    utf8_bytes,
)

_PUNCTUATION = punctuation + "¡¿«»‹›‘’‚“”„–—…。、，！？"


@dataclass(frozen=True)
class TokenizedTexts:
    """The words of a batch of texts in one flat array; text ``i`` starts at ``bounds[i]``."""

    strings: pa.Array
    bounds: np.ndarray

    @classmethod
    def split(cls, texts: pa.Array) -> Self:
        """Split texts on ASCII whitespace, leaving the words unchanged."""
        trimmed = pc.ascii_trim_whitespace(texts)
        parts = pc.ascii_split_whitespace(
            pc.if_else(pc.equal(trimmed, ""), None, trimmed)
        )
        return cls(
            parts.flatten(),
            sizes_to_offsets(parts.value_lengths().fill_null(0).to_numpy()),
        )

    @classmethod
    def normalised(cls, texts: pa.Array) -> Self:
        """Split texts into lowercase words, strip surrounding punctuation and drop empty words."""
        words = cls.split(pc.utf8_lower(texts))
        stripped = cls(pc.utf8_trim(words.strings, _PUNCTUATION), words.bounds)
        return stripped.where(pc.binary_length(stripped.strings).to_numpy() > 0)

    @property
    def sizes(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    def where(self, mask: np.ndarray) -> Self:
        """Return the same texts with only the words selected by ``mask``."""
        return type(self)(
            self.strings.filter(mask), sizes_to_offsets(mask)[self.bounds]
        )

    def distinct(self) -> tuple[pa.Array, np.ndarray]:
        """Dictionary-encode the words, returning the distinct values and each word's index."""
        encoded = self.strings.dictionary_encode()
        return encoded.dictionary, encoded.indices.to_numpy()

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word."""
        return hash_strings(self.strings)

    def ngram_starts(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start offset of every ``size``-word n-gram within a text."""
        counts = np.maximum(self.sizes - size + 1, 0)
        return parent_indices(counts), concat_ranges(self.bounds[:-1], counts)


def hash_strings(strings: pa.Array) -> np.ndarray:
    """Return a 64-bit hash over all bytes of each string, deterministic across machines."""
    data, offsets = utf8_bytes(strings)
    blocks = sliding_uint64(data)
    starts = offsets[:-1]
    sizes = np.diff(offsets)
    hashes = mix64(blocks[starts] & LOW_BYTE_MASKS[np.minimum(sizes, 8)]) + sizes.view(
        np.uint64
    )

    long_rows = np.flatnonzero(sizes > 8)
    tail_block_counts = (sizes[long_rows] - 1) // 8
    rows = np.repeat(long_rows, tail_block_counts)
    block_offsets = 8 * concat_ranges(1, tail_block_counts)
    tail_blocks = (
        blocks[starts[rows] + block_offsets]
        & LOW_BYTE_MASKS[np.minimum(sizes[rows] - block_offsets, 8)]
    )
    np.add.at(hashes, rows, mix64(tail_blocks + mix64(block_offsets)))
    return mix64(hashes)


def hash_ngrams(
    hashes: np.ndarray, starts: np.ndarray, size: int, seed: int = 0
) -> np.ndarray:
    """Hash the ``size``-word n-gram at each start. Different seeds give independent hashes."""
    multiplier = mix64(np.array([seed + 1])) | 1
    count = max(len(hashes) - size + 1, 0)
    rolling_hashes = hashes[:count].copy()
    for offset in range(1, size):
        rolling_hashes *= multiplier
        rolling_hashes += hashes[offset : offset + count]
    return mix64(rolling_hashes[starts])
