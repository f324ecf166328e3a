"""Encode full texts as token ids, stored as little-endian unsigned 32-bit integers."""

from itertools import batched
from string import ascii_letters

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from tokenizers import Tokenizer

from shoptally.llm.arrays import (
    to_binary_array,
    sizes_to_offsets,
    to_list_array,
    utf8_bytes,
)
from shoptally.llm.words import TokenizedTexts

ID_TYPE = np.dtype("<u4")

_MEMORY_BYTES = 64 * 2**20
_WORDS_PER_CALL = 200
_PUNCTUATION_MARKS = ".,;:!?"
_PROBE_TEXT = (
    "One word,  then\tanother: so!\n\nIt's 1 2 déjà vu; no?! Well... it's.\r\n"
)


class TextEncoder:
    """Encodes texts with a ``tokenizers`` definition, without special tokens, padding or truncation.

    If the tokenizer drops whitespace and splits letters from punctuation, a text's token ids are
    the concatenated ids of its words and punctuation marks. Each distinct word is then encoded once
    and cached up to a memory limit, which is several times faster.
    """

    def __init__(self, tokenizer_json: str) -> None:
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_padding()
        self._tokenizer.no_truncation()
        self._words = pa.array([], pa.string())
        self._ids = pa.array([], pa.large_binary())
        suffix = getattr(self._tokenizer.model, "end_of_word_suffix", None)
        vocabulary = self._tokenizer.get_vocab()
        self._ends_word = np.zeros(max(vocabulary.values()) + 1, bool)
        if suffix:
            self._ends_word[
                [i for token, i in vocabulary.items() if token.endswith(suffix)]
            ] = True
        added_tokens = (
            token.content
            for token in self._tokenizer.get_added_tokens_decoder().values()
        )
        probe_texts = pa.array([_PROBE_TEXT, *added_tokens])
        self.is_wordwise = self._by_word(probe_texts).equals(self._by_text(probe_texts))

    def encode(self, texts: pa.Array) -> pa.LargeBinaryArray:
        """Return the token ids for each text."""
        return self._by_word(texts) if self.is_wordwise else self._by_text(texts)

    def _by_text(self, texts: pa.Array) -> pa.LargeBinaryArray:
        encodings = (
            self._tokenizer.encode(text.as_py(), add_special_tokens=False)
            for text in texts
        )
        ids = [np.array(encoding.ids, ID_TYPE).tobytes() for encoding in encodings]
        return pa.array(ids, pa.large_binary())

    def _by_word(self, texts: pa.Array) -> pa.LargeBinaryArray:
        words = TokenizedTexts.split(_separate_punctuation(texts))
        num_cached = len(self._words)
        # Dictionary encoding orders values by first occurrence, so cached words keep their indices.
        dict_encoded = pa.concat_arrays(
            [self._words, words.strings]
        ).dictionary_encode()
        ids = pa.concat_arrays(
            [self._ids, self._encode_words(dict_encoded.dictionary[num_cached:])]
        )
        if dict_encoded.dictionary.nbytes + ids.nbytes <= _MEMORY_BYTES:
            self._words, self._ids = dict_encoded.dictionary, ids
        ids_by_text = to_list_array(
            words.bounds, ids.take(dict_encoded.indices[num_cached:])
        )
        return pc.binary_join(ids_by_text, pa.scalar(b"", pa.large_binary()))

    def _encode_words(self, words: pa.Array) -> pa.LargeBinaryArray:
        is_alpha = pc.utf8_is_alpha(words).to_numpy(zero_copy_only=False)
        word_strings = words.to_numpy(zero_copy_only=False)
        chunks = [
            *map(self._encode_apart, batched(word_strings[~is_alpha], _WORDS_PER_CALL)),
            *map(
                self._encode_as_one_text,
                batched(word_strings[is_alpha], _WORDS_PER_CALL),
            ),
        ]
        inverse_order = np.argsort(np.argsort(is_alpha, kind="stable"))
        return (
            pa.chunked_array(chunks, pa.large_binary())
            .combine_chunks()
            .take(inverse_order)
        )

    def _encode_as_one_text(self, words: tuple[str, ...]) -> pa.LargeBinaryArray:
        """Encode alphabetic words as one string. This fast path requires end-of-word markers."""
        [encoding] = self._tokenizer.encode_batch_fast(
            [" ".join(words)], add_special_tokens=False
        )
        ids = np.array(encoding.ids, ID_TYPE)
        word_ends = np.flatnonzero(self._ends_word[ids]) + 1
        if len(word_ends) != len(words):
            return self._encode_apart(words)
        return to_binary_array(np.append(0, word_ends) * ID_TYPE.itemsize, ids)

    def _encode_apart(self, words: tuple[str, ...]) -> pa.LargeBinaryArray:
        encoding = self._tokenizer.encode(
            words, is_pretokenized=True, add_special_tokens=False
        )
        token_counts = np.bincount(
            np.array(encoding.word_ids, np.int64), minlength=len(words)
        )
        return to_binary_array(
            sizes_to_offsets(token_counts * ID_TYPE.itemsize),
            np.array(encoding.ids, ID_TYPE),
        )


def _separate_punctuation(texts: pa.Array) -> pa.Array:
    """Insert a space before each punctuation mark that directly follows an ASCII letter."""
    is_letter, is_punct = (
        np.isin(range(256), list(s.encode()))
        for s in (ascii_letters, _PUNCTUATION_MARKS)
    )
    data, offsets = utf8_bytes(texts)
    punct_positions = np.flatnonzero(is_punct[data])
    insert_positions = punct_positions[is_letter[data[punct_positions - 1]]]
    spaced_data = np.insert(data, insert_positions, ord(" "))
    return to_binary_array(
        offsets + np.searchsorted(insert_positions, offsets), spaced_data
    ).cast(pa.string())
