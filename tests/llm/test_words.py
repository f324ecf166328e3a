"""Tests for word tokenization, hashing and batch slicing."""

import re

import numpy as np
import pyarrow as pa
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm.batches import SLICE_BYTES, text_slices
from shoptally.llm.words import TokenizedTexts, hash_ngrams, hash_strings

TEXTS = st.lists(
    st.text("ab \t\n\x0b\x0c\r\x1c\x00é\u00a0\u2003", max_size=30), max_size=6
)


def as_lists(tokenized: TokenizedTexts) -> list[list[str]]:
    words = tokenized.strings.to_pylist()
    return [
        words[start:end] for start, end in zip(tokenized.bounds, tokenized.bounds[1:])
    ]


@settings(deadline=None, database=None)
@given(TEXTS)
def test_splits_on_ascii_whitespace(texts):
    sliced_texts = pa.array(["skipped", *texts], pa.string())[1:]
    assert as_lists(TokenizedTexts.split(sliced_texts)) == [
        re.findall(r"[^ \t-\r]+", text) for text in texts
    ]


def test_normalisation_lowercases_and_strips_surrounding_punctuation():
    texts = pa.array(["«Élan», don't -- STOP!", "...", ""])
    assert as_lists(TokenizedTexts.normalised(texts)) == [
        ["élan", "don't", "stop"],
        [],
        [],
    ]


def test_word_hash_depends_on_every_byte_but_not_on_adjacent_words():
    words = ["a" * size for size in range(40)] + [
        "a" + "\x00" * size for size in range(1, 20)
    ]
    words += ["a" * position + "b" + "a" * (39 - position) for position in range(40)]
    hashes = hash_strings(pa.array(words))
    assert len(set(hashes)) == len(words)
    assert np.array_equal(hash_strings(pa.array(words[::-1])), hashes[::-1])


def test_ngrams_respect_text_boundaries_and_word_order():
    tokenized = TokenizedTexts.split(pa.array(["a b c", "d", "b c b a"]))
    rows, starts = tokenized.ngram_starts(2)
    ab, bc, bc_duplicate, cb, ba = hash_ngrams(tokenized.hashes(), starts, 2)
    assert rows.tolist() == [0, 0, 2, 2, 2]
    assert bc == bc_duplicate and len({ab, bc, cb, ba}) == 4


def test_slices_cover_all_rows_and_split_after_oversized_text():
    texts = pa.array(["a", "b" * 3 * SLICE_BYTES, "", "c"])
    assert list(text_slices(texts)) == [slice(0, 2), slice(2, 4)]
    assert not list(text_slices(texts[:0]))
