"""Tests for decontamination, using a reference Smith-Waterman and injected benchmark items."""

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from shoptally.llm import decontamination
from shoptally.llm.columns import text_digest
from shoptally.llm.decontamination import (
    GAP,
    MATCH,
    MISMATCH,
    Decontaminator,
    smith_waterman,
)
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    make_documents_df,
    replace_every_nth_word,
    prose,
    table,
)
from tests.support import assert_rows_equal, collect_tuples

SEQUENCES = st.lists(st.integers(0, 3), max_size=14)
BENCHMARK_ITEMS = [(item_id, prose(100 + item_id, 40)) for item_id in range(8)]


def make_benchmark_df(spark, rows):
    return table(spark, rows, "item_id long, text string")


def reference_alignment_score(item, passage):
    scores = np.zeros((len(item) + 1, len(passage) + 1), int)
    for i, item_token in enumerate(item):
        for j, passage_token in enumerate(passage):
            diagonal = scores[i, j] + (
                MATCH if item_token == passage_token else MISMATCH
            )
            scores[i + 1, j + 1] = max(
                0, diagonal, scores[i, j + 1] + GAP, scores[i + 1, j] + GAP
            )
    return scores.max()


def hidden(text, before=30):
    return f"{'filler ' * before}{text} {'padding ' * 20}"


@settings(deadline=None, database=None)
@given(SEQUENCES, SEQUENCES)
def test_alignment_score_and_span_match_reference(item, passage):
    score, start, end = smith_waterman(np.array(item), np.array(passage))
    assert (
        score
        == reference_alignment_score(item, passage)
        == reference_alignment_score(item, passage[start:end])
    )


def test_detects_edited_copies_at_any_offset(spark, layout):
    words = [text.split() for _, text in BENCHMARK_ITEMS]
    contaminated = [
        hidden(BENCHMARK_ITEMS[0][1]),
        hidden(BENCHMARK_ITEMS[1][1].upper().replace(" ", ",\n")),
        hidden(replace_every_nth_word(BENCHMARK_ITEMS[2][1], 5, start=2)),
        hidden(" ".join(word for i, word in enumerate(words[3]) if i % 6 != 2)),
        hidden(" ".join(w + " indeed" * (i % 5 == 0) for i, w in enumerate(words[4]))),
        hidden(" ".join(words[5][10:23])),
        hidden(BENCHMARK_ITEMS[6][1], before=11_990),
    ]
    clean = [
        hidden(" ".join(words[7][:12])),
        " ".join(sorted(words[7])),
        *EDGE_CASE_TEXTS,
    ]
    docs_df = make_documents_df(
        spark, enumerate([*contaminated, *clean, *(prose(n, 300) for n in range(60))])
    )
    matches_df = Decontaminator(max_chance=1e-6).matches(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    spans = [
        (30, 70),
        (30, 70),
        (30, 70),
        (30, 63),
        (30, 78),
        (30, 43),
        (11_990, 12_030),
    ]
    scores = [80, 80, 56, 59, 72, 26, 80]
    expected = [(n, True, n, scores[n], scores[n] / 80, *spans[n]) for n in range(7)]
    expected += [
        (n, False, None, 0, 0.0, None, None) for n in range(7, 67 + len(clean))
    ]
    assert_rows_equal(matches_df, expected)


def test_unrelated_seed_match_does_not_mask_a_copy(spark):
    unrelated_seed = " ".join(BENCHMARK_ITEMS[1][1].split()[:8])
    offsets = range(0, 420, 20)
    docs_df = make_documents_df(
        spark,
        (
            (n, f"{unrelated_seed} {hidden(BENCHMARK_ITEMS[0][1], n)} {unrelated_seed}")
            for n in offsets
        ),
    )
    matches_df = Decontaminator(max_chance=1).matches(
        docs_df, make_benchmark_df(spark, BENCHMARK_ITEMS)
    )
    assert_rows_equal(
        matches_df.select("doc_id", "score", "start"), [(n, 80, n + 8) for n in offsets]
    )


def test_detects_frequent_items_and_items_with_only_common_words(spark):
    items = [BENCHMARK_ITEMS[0], (1, "ka lo mi ka lo nu ka")]
    texts = [f"{prose(n, 10)} {BENCHMARK_ITEMS[0][1]}" for n in range(200)] + [
        f"x {items[1][1]} y"
    ]
    matches_df = Decontaminator().matches(
        make_documents_df(spark, enumerate(texts)), make_benchmark_df(spark, items)
    )
    assert_rows_equal(matches_df.groupBy("item_id").count(), [(0, 200), (1, 1)])


def test_detects_all_minimum_length_excerpts_of_frequent_items(spark):
    items = [BENCHMARK_ITEMS[0], (1, prose(300, 60)), (2, prose(301, 12))]
    copies = [f"{prose(n, 10)} {items[n % 3][1]}" for n in range(150)]
    excerpts = [
        (item_id, " ".join(text.split()[start : start + size]))
        for (item_id, text), size in zip(items, (13, 13, 6))
        for start in range(len(text.split()) - size + 1)
    ]
    docs_df = make_documents_df(spark, [*excerpts, *((None, text) for text in copies)])
    matches_df = (
        Decontaminator()
        .matches(docs_df, make_benchmark_df(spark, items))
        .where("doc_id IS NOT NULL")
    )
    assert_rows_equal(matches_df.groupBy("item_id").count(), [(0, 28), (1, 48), (2, 7)])


def test_word_frequencies_ignore_duplicate_texts(spark, layout):
    def compute_frequencies(rows):
        texts_df = make_documents_df(spark, rows).select(
            text_digest().alias("digest"), "text"
        )
        return decontamination._word_frequencies(texts_df)

    assert np.array_equal(
        compute_frequencies(BENCHMARK_ITEMS + BENCHMARK_ITEMS[:2] * 48),
        compute_frequencies(BENCHMARK_ITEMS),
    )


def test_half_of_a_short_item_is_not_contamination(spark):
    benchmark_df = make_benchmark_df(spark, [(1, "what is the tallest tower called")])
    docs_df = make_documents_df(
        spark, [(1, "what is the time"), (2, "What is the tallest tower called?")]
    )
    clean_df = Decontaminator(max_chance=1).drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(clean_df.select("doc_id"), [(1,)])


def test_template_shared_by_many_items_is_not_contamination(spark):
    template = prose(7, 15)
    items = [(n, f"{template} {prose(200 + n, 40)}") for n in range(30)]
    docs_df = make_documents_df(
        spark, [(1, hidden(template)), (2, hidden(items[20][1]))]
    )
    matches_df = Decontaminator(max_chance=1).matches(
        docs_df, make_benchmark_df(spark, items)
    )
    assert_rows_equal(matches_df.select("doc_id", "item_id"), [(1, None), (2, 20)])


def test_passage_shared_by_many_items_is_contamination(spark):
    passages = {17: prose(8, 50), 60: prose(9, 50)}
    items = [
        (
            100 * count + n,
            f"{passage} " + " ".join(f"q{count}n{n}w{i}" for i in range(5)),
        )
        for count, passage in passages.items()
        for n in range(count)
    ]
    texts = [*passages.values(), replace_every_nth_word(passages[17], 5, start=2)]
    texts += [" ".join(passages[60].split()[20:33]), items[9][1]]
    docs_df = make_documents_df(spark, enumerate(map(hidden, texts)))
    matches_df = Decontaminator(max_chance=1).matches(
        docs_df, make_benchmark_df(spark, items)
    )
    expected = [
        (0, 1700, 100),
        (1, 6000, 100),
        (2, 1700, 70),
        (3, 6000, 26),
        (4, 1709, 110),
    ]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "score"), expected)


def test_template_does_not_mask_excerpts_or_cause_false_positives(spark):
    template = prose(7, 15)
    items = [(n, f"{template} {prose(200 + n, 40)}") for n in range(30)]
    words = items[20][1].split()
    rows = [
        (size, f"{' '.join(words[30 : 30 + size])} {hidden(template)}")
        for size in (3, 13)
    ]
    matches_df = Decontaminator(max_chance=1).matches(
        make_documents_df(spark, rows), make_benchmark_df(spark, items)
    )
    expected = [(3, None, None, None), (13, 20, 0, 13)]
    assert_rows_equal(matches_df.select("doc_id", "item_id", "start", "end"), expected)


def test_matching_and_dropping_handle_nulls_duplicates_and_empty_benchmark(spark):
    edge_case_items = [
        (9, BENCHMARK_ITEMS[0][1]),
        BENCHMARK_ITEMS[0],
        (None, BENCHMARK_ITEMS[1][1]),
        (2, None),
        (3, "one"),
    ]
    benchmark_df = make_benchmark_df(spark, edge_case_items)
    rows = [
        (1, BENCHMARK_ITEMS[0][1]),
        (1, BENCHMARK_ITEMS[0][1]),
        (1, "one"),
        (None, BENCHMARK_ITEMS[1][1]),
        (None, None),
    ]
    docs_df = make_documents_df(spark, rows)
    matches_df = (
        Decontaminator()
        .matches(docs_df, benchmark_df)
        .select("doc_id", "contaminated", "item_id")
    )
    expected = [
        *[(1, True, 0)] * 2,
        (1, False, None),
        (None, True, None),
        (None, False, None),
    ]
    assert_rows_equal(matches_df, expected)
    clean_df = Decontaminator().drop_contaminated(docs_df, benchmark_df)
    assert_rows_equal(clean_df, make_documents_df(spark, [rows[2], rows[4]]))
    assert len(
        collect_tuples(
            Decontaminator().drop_contaminated(docs_df, benchmark_df.limit(0))
        )
    ) == len(rows)
