"""Tests for the unigram model against reference counts, and for context-mixing invariants."""

import math
from collections import Counter

import numpy as np
import pyarrow as pa
import pytest

from shoptally.llm import context_mixing
from shoptally.llm.context_mixing import (
    ContextIndex,
    CostCache,
    Mixer,
    ContextMixingModel,
)
from shoptally.llm.unigram import UnigramModel
from tests.llm.corpus import EDGE_CASE_TEXTS, make_documents_df, prose
from tests.support import assert_rows_equal, collect_tuples

TRAINING_DOCS = [(doc_id, prose(doc_id, 150)) for doc_id in range(200)]
HELD_OUT_TEXTS = pa.array([prose(-n - 500, 150) for n in range(20)])
SMALL_TABLE = ContextIndex(table_bits=14)


def reference_tokenize(text):
    return [*(text or "").encode().lower().split(), None]


def mean_bits_per_byte(model, texts):
    return np.mean(model.measure(texts).field("bits_per_byte").to_numpy())


@pytest.fixture(scope="module")
def model(spark):
    return context_mixing.fit(make_documents_df(spark, TRAINING_DOCS), SMALL_TABLE)


@pytest.mark.parametrize("lookup_bytes", [0, 2_000, 10**7])
def test_unigram_scores_match_reference_for_any_lookup_size(spark, lookup_bytes):
    training_rows = [
        *TRAINING_DOCS[:30],
        *enumerate(EDGE_CASE_TEXTS),
        (None, "Ka KA É é"),
        *TRAINING_DOCS[:2],
    ]
    scoring_rows = [
        *training_rows,
        (7, "new WORDS ka É"),
        (7, "new WORDS ka É"),
        (None, prose(999, 80)),
    ]
    counts = Counter(
        token for _, text in training_rows for token in reference_tokenize(text)
    )
    smoothed_total = counts.total() + 0.1 * (len(counts) + 1)
    expected = []
    for doc_id, text in scoring_rows:
        token_counts = [counts[token] for token in reference_tokenize(text)]
        log10_probability = sum(
            math.log10((count + 0.1) / smoothed_total) for count in token_counts
        )
        expected.append(
            (
                doc_id,
                "key",
                len(token_counts),
                sum(map(bool, token_counts)),
                log10_probability,
            )
        )

    unigram_model = UnigramModel(
        make_documents_df(spark, training_rows), lookup_bytes=lookup_bytes
    )
    scored_df = unigram_model.score(make_documents_df(spark, scoring_rows))
    assert (unigram_model.tokens, unigram_model.distinct_tokens) == (
        counts.total(),
        len(counts),
    )
    columns = "doc_id", "key", "n_tokens", "n_known", "log10_probability"
    assert_rows_equal(scored_df.select(*columns), expected)


@pytest.mark.parametrize("context", [b"kalo", b"zzzz", b"\xff\xff\xff\xff"])
def test_next_byte_probabilities_sum_to_one(model, context):
    events = int.from_bytes(context, "little") + (np.arange(256) << 32)
    assert np.exp(-model.costs(events)).sum() == pytest.approx(1, abs=1e-4)


def test_text_cost_is_sum_of_byte_and_end_marker_costs(model):
    texts = ["Kalo mi", "", "vé", "a\x00b"]
    for text, metrics in zip(texts, model.measure(pa.array(texts)).to_pylist()):
        data = b"\xff" * 4 + text.encode().lower() + b"\xff"
        events = [
            int.from_bytes(data[i : i + 5], "little") for i in range(len(data) - 4)
        ]
        cost = model.costs(np.array(events)).sum()
        assert metrics["log10_probability"] == pytest.approx(-cost / math.log(10))
        assert metrics["bits_per_byte"] == pytest.approx(
            cost / math.log(2) / len(events)
        )


def test_multi_megabyte_text_is_scored_without_truncation(model):
    texts = pa.array(["kalo ", "kalo " * 10**6, "", "kalo " * 2])
    single_score, million_score, _, double_score = (
        model.measure(texts).field("log10_probability").to_pylist()
    )
    assert million_score == pytest.approx(
        single_score + (10**6 - 1) * (double_score - single_score), rel=1e-9
    )


@pytest.mark.parametrize("bits", [1, 6, 20])
def test_cached_costs_match_model_for_any_cache_size(model, bits):
    cache = CostCache(bits)
    for text in [*HELD_OUT_TEXTS.to_pylist()[:4], "", "\x00" * 9] * 2:
        [(events, _)] = model.contexts.events(pa.array([text]))
        events = events.to_numpy()
        assert np.array_equal(cache.costs(events, model.costs), model.costs(events))


def test_cached_costs_are_not_recomputed():
    cache, cache_misses = CostCache(), []

    def predict(events):
        cache_misses.extend(events.tolist())
        return events / 2

    for events in ([0, 7, 7, -1], [7, 9, 0], [-1, 9]):
        assert cache.costs(np.array(events), predict).tolist() == [
            event / 2 for event in events
        ]
    assert cache_misses == [0, 7, -1, 9]


def test_trained_mixer_beats_uniform_and_single_context_baselines_on_held_out_text(
    spark, model
):
    uniform_model = ContextMixingModel(
        model.contexts, model.odds, Mixer(len(SMALL_TABLE.orders))
    )
    single_context_model = context_mixing.fit(
        make_documents_df(spark, TRAINING_DOCS), ContextIndex((1,), table_bits=14)
    )
    assert mean_bits_per_byte(model, HELD_OUT_TEXTS) < min(
        mean_bits_per_byte(uniform_model, HELD_OUT_TEXTS),
        mean_bits_per_byte(single_context_model, HELD_OUT_TEXTS),
    )
    reversed_texts = pa.array(text[::-1] for text in HELD_OUT_TEXTS.to_pylist())
    assert (
        mean_bits_per_byte(model, HELD_OUT_TEXTS) < 1.8
        and mean_bits_per_byte(model, reversed_texts) > 5
    )


def test_seen_contexts_get_distinct_rows_and_unseen_contexts_get_zero_log_odds(spark):
    rng = np.random.default_rng(0)
    text, unseen_text = (
        "".join(rng.choice(list(alphabet), 20_000))
        for alphabet in ("abcdefghijkl", "0123")
    )
    data = b"\xff" * 4 + text.encode() + b"\xff"
    distinct_contexts = {
        (data[i - order : i], high_nibble)
        for i in range(4, len(data))
        for order in range(5)
        for high_nibble in (None, data[i] >> 4)
    }
    fitted_model = context_mixing.fit(make_documents_df(spark, [(1, text)]))

    def get_row_indices(text):
        [(events, _)] = fitted_model.contexts.events(pa.array([text]))
        return fitted_model.contexts.locate(events.to_numpy())[0]

    assert (
        len(np.unique(get_row_indices(text)))
        == len(distinct_contexts)
        == len(fitted_model.odds) - 1
    )
    assert not fitted_model.odds[get_row_indices(unseen_text)[1:, 1:]].any()


def test_undersized_table_warns_and_shares_rows(spark):
    with pytest.warns(UserWarning, match="share 1024 rows"):
        undersized_model = context_mixing.fit(
            make_documents_df(spark, TRAINING_DOCS), ContextIndex(table_bits=10)
        )
    assert (
        len(undersized_model.odds) == 1024
        and mean_bits_per_byte(undersized_model, HELD_OUT_TEXTS) < 3
    )


def test_scores_do_not_depend_on_partitioning(spark, model):
    repartitioned_model = context_mixing.fit(
        make_documents_df(spark, TRAINING_DOCS[::-1]).repartition(7), SMALL_TABLE
    )
    assert repartitioned_model.measure(HELD_OUT_TEXTS) == model.measure(HELD_OUT_TEXTS)


def test_edge_case_scores_are_finite_and_null_is_treated_as_empty(spark, model):
    docs_df = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS))
    scores = dict(
        collect_tuples(
            docs_df.select("doc_id", context_mixing.score(model)["log10_probability"])
        )
    )
    assert (
        all(-math.inf < score < 0 for score in scores.values())
        and scores[0] == scores[1]
    )


def test_empty_training_set_gives_uniform_models(spark):
    empty_df = make_documents_df(spark, [])
    docs_df = make_documents_df(spark, [(1, "ka lo")])
    bits_per_byte = context_mixing.score(context_mixing.fit(empty_df, SMALL_TABLE))[
        "bits_per_byte"
    ]
    assert docs_df.select(bits_per_byte).first()[0] == pytest.approx(8)
    scored_df = UnigramModel(empty_df).score(docs_df.select("text"))
    assert_rows_equal(scored_df, [(3, 0, 0.0)])
