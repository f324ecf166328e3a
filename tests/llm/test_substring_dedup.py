"""Tests for substring deduplication against a brute-force sliding-window reference."""

import random

import pytest

from shoptally.llm.substring_dedup import difference_cover, remove_repeated_passages
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_rows_equal


def brute_force_dedup(rows, window):
    tokenized_rows = [
        (doc_id, tuple((text or "").encode().split())) for doc_id, text in rows
    ]
    first_doc_by_ngram = {}
    for doc_id, words in sorted(row for row in tokenized_rows if row[0] is not None):
        for start in range(len(words) - window + 1):
            first_doc_by_ngram.setdefault(words[start : start + window], doc_id)
    for doc_id, words in tokenized_rows:
        starts = range(len(words) - window + 1) if doc_id is not None else ()
        duplicate_starts = [
            start
            for start in starts
            if first_doc_by_ngram[words[start : start + window]] < doc_id
        ]
        removed_positions = {
            start + offset for start in duplicate_starts for offset in range(window)
        }
        remaining_words = (
            word.decode() for i, word in enumerate(words) if i not in removed_positions
        )
        yield doc_id, len(words), len(removed_positions), " ".join(remaining_words)


@pytest.mark.parametrize("period", range(1, 60))
def test_difference_cover_is_complete_and_within_size_bound(period):
    cover = difference_cover(period)
    assert {(a - b) % period for a in cover for b in cover} == set(range(period))
    assert len(cover) <= 1.6 * period**0.5 + 1


def test_detects_single_window_match_at_every_offset_pair(spark):
    rows = []
    for case in range(2 * 7 * 7):
        shared_text = " ".join(f"w{case}x{i}" for i in range(12 + case % 2))
        for copy_index, offset in enumerate(divmod(case // 2, 7)):
            prefix = f"lead{case}x{copy_index} " * offset
            suffix = f" end{copy_index}" if case % 3 else ""
            rows.append((2 * case + copy_index, prefix + shared_text + suffix))
    expected = list(brute_force_dedup(rows, 13))
    assert sum(n_removed for _, _, n_removed, _ in expected) == 13 * 7 * 7
    assert_rows_equal(
        remove_repeated_passages(make_documents_df(spark, rows)), expected
    )


@pytest.mark.parametrize("window", [1, 4, 13, 50])
def test_overlapping_duplicates_and_edge_cases_match_brute_force(spark, window):
    rng, passage = random.Random(window), prose(0, 60)
    texts = ["\t".join(rng.choices("ab", k=rng.randrange(120))) for _ in range(60)]
    texts += [
        f"{prose(n, n % 9)}\n{passage} {passage if n % 5 else ''}" for n in range(40)
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, passage.upper()]
    rows = list(zip(rng.sample(range(-500, 500), len(texts)), texts))
    duplicate_text = prose(99, 70)
    rows += [
        (None, passage),
        (None, duplicate_text),
        (900, duplicate_text),
        (900, duplicate_text),
        (900, f"so {passage} {duplicate_text}"),
    ]
    rows += [
        (2**63 - 1, duplicate_text),
        (-(2**63), prose(98, 70)),
        (2**63 - 2, prose(98, 70)),
    ]
    result_df = remove_repeated_passages(make_documents_df(spark, rows), window)
    assert_rows_equal(result_df, brute_force_dedup(rows, window))
