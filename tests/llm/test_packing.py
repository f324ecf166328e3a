"""Tests for sequence packing: best-fit placement against linear search, and token id round trips."""

import os
from collections import defaultdict
from pathlib import Path

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from shoptally.llm.packing import BestFitPacker, assemble_sequences, pack_documents
from shoptally.llm.queries import tokenizer_path
from shoptally.llm.tokenization import ID_TYPE, TextEncoder
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_rows_equal, collect_tuples

# Fragments that could make a word's token ids depend on adjacent words.
FRAGMENTS = [
    *" \t\n\x0b\x1c\x85\u00a0\u0301ΣİeE1.'",
    "'s",
    "'ll",
    "<|endoftext|>",
    "漢",
    "🙂",
]


def decoded(ids: bytes) -> list[int]:
    return np.frombuffer(ids, ID_TYPE).tolist()


@pytest.fixture(
    scope="module", params=[("word_bpe_49k.json", True), ("byte_bpe_50k.json", False)]
)
def encoders(request):
    filename, is_wordwise = request.param
    tokenizer_json = Path(os.environ["TOKENIZER_DIR"], filename).read_text(
        encoding="utf-8"
    )
    encoder = TextEncoder(tokenizer_json)
    assert encoder.is_wordwise == is_wordwise
    return encoder, Tokenizer.from_str(tokenizer_json)


@settings(deadline=None, database=None, max_examples=300)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=12).map("".join), max_size=4)
)
def test_encoder_matches_full_text_tokenization(encoders, texts):
    encoder, tokenizer = encoders
    ids = encoder.encode(pa.array(texts, pa.string())).to_pylist()
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert list(map(decoded, ids)) == expected


@settings(deadline=None, database=None)
@given(st.integers(1, 33), st.lists(st.integers(1, 33), max_size=80))
def test_each_chunk_is_placed_in_the_best_fit_sequence(capacity, lengths):
    packer = BestFitPacker(capacity)
    sequence_lengths = defaultdict(int)
    for length in sorted((min(length, capacity) for length in lengths), reverse=True):
        best_fit_length = max(
            (size for size in sequence_lengths.values() if size + length <= capacity),
            default=0,
        )
        sequence_id, offset = packer.place(length)
        assert offset == sequence_lengths[sequence_id] == best_fit_length
        sequence_lengths[sequence_id] += length


def test_every_token_is_packed_once_without_gaps(spark):
    rows = [*enumerate([prose(n, n % 70) for n in range(400)] + EDGE_CASE_TEXTS)]
    rows += [(None, "no id"), rows[60], rows[60]]
    docs_df = make_documents_df(spark, rows)
    tokenizer = Tokenizer.from_file(tokenizer_path())
    chunks = collect_tuples(
        pack_documents(docs_df, tokenizer_path(), capacity=100, shard_bytes=100_000)
    )

    expected = []
    for doc_id, text in rows:
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [2]
        doc_chunks = [
            (start, ids[start : start + 100]) for start in range(0, len(ids), 100)
        ]
        expected += [
            (doc_id, start, len(tokens), len(ids), tokens)
            for start, tokens in doc_chunks
        ]
    assert_rows_equal([(*chunk[:4], decoded(chunk[4])) for chunk in chunks], expected)

    sequence_lengths = defaultdict(int)
    for _, _, length, _, _, sequence_id, offset in sorted(
        chunks, key=lambda chunk: chunk[-1]
    ):
        assert offset == sequence_lengths[sequence_id] <= 100 - length
        sequence_lengths[sequence_id] += length
    assert sum(sequence_lengths.values()) > 0.98 * 100 * len(sequence_lengths)
    repacked_df = pack_documents(
        docs_df.repartition(5), tokenizer_path(), capacity=100, shard_bytes=100_000
    )
    assert_rows_equal(repacked_df, chunks)


def test_sequences_are_padded_unless_their_length_is_a_power_of_two(spark):
    docs_df = make_documents_df(
        spark, [(1, "a " * 8), (2, "a " * 7), (3, "a " * 5), (4, "a a")]
    )
    chunks_df = pack_documents(docs_df, tokenizer_path(), capacity=10)
    sequences = collect_tuples(
        assemble_sequences(chunks_df, capacity=10, pad_id=7).drop("sequence_id")
    )
    a_id = Tokenizer.from_file(tokenizer_path()).token_to_id("a</w>")
    assert_rows_equal(
        [(size, offsets, decoded(ids)) for size, offsets, ids in sequences],
        [(9, [0], [a_id] * 8 + [2, 7]), (8, [0], [a_id] * 7 + [2])]
        + [(9, [0, 6], [a_id] * 5 + [2, a_id, a_id, 2, 7])],
    )
