"""Tests for the quality and toxicity classifiers: solvers, held-out accuracy and edge cases."""

import random

import numpy as np
import pyarrow as pa
import pytest

from shoptally.llm import gru, quality, toxicity
from shoptally.llm.labelled import log_count_ratios, select_training_examples
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    SYLLABLES,
    make_documents_df,
    replace_every_nth_word,
    make_labels_df,
    prose,
)
from tests.support import assert_rows_equal, collect_tuples


def rude(seed: int, words: int, endings=SYLLABLES) -> str:
    """Generate toxic text by inserting synthetic insults that share one stem."""
    rng = random.Random(seed)
    tokens = prose(seed, words).split()
    for _ in range(2 + words // 40):
        tokens.insert(rng.randrange(words), "grolk" + rng.choice(endings))
    return " ".join(tokens)


def junk(seed: int, words: int) -> str:
    """Generate low-quality text by applying one of three corruptions."""
    corruptions = [
        lambda word: f"{word.upper()}!!",
        lambda word: f"{word} |",
        lambda word: f"{word} " * 4,
    ]
    return " ".join(map(corruptions[seed % 3], prose(seed, words).split()))


def fit_classifier(spark, classifier, make_minority_text, minority_label, **settings):
    """Fit a classifier on 400 texts, generating every fourth with ``make_minority_text``."""
    texts = [
        (n, (prose if n % 4 else make_minority_text)(n, 20 + n % 130))
        for n in range(400)
    ]
    labels = [(n, 1 - minority_label if n % 4 else minority_label) for n in range(400)]
    return classifier.fit(
        make_documents_df(spark, texts), make_labels_df(spark, labels), **settings
    )


def predict_scores(model, texts):
    return model.predict(pa.array(texts)).to_numpy()


@pytest.fixture(scope="module")
def quality_model(spark):
    return fit_classifier(spark, quality, junk, 0)


@pytest.fixture(scope="module")
def toxicity_model(spark):
    return fit_classifier(spark, toxicity, rude, 1, steps=120)


def test_training_examples_exclude_invalid_labels_and_near_duplicates(spark):
    base_text = prose(0, 400)
    texts = [
        (n, replace_every_nth_word(base_text, 400, n, start=n)) for n in range(10, 40)
    ]
    texts += [(n, prose(n, 30)) for n in (1, 2, 2, 3, 4, 5)] + [
        (None, "no id"),
        (6, None),
    ]
    labels = [(1, 0), (1, 1), (2, 0), (3, None), (4, 7), (6, 0), (None, 1), (99, 1)]
    labels += [(n, 1) for n in range(10, 40)]
    docs = make_documents_df(spark, texts)
    labels = make_labels_df(spark, labels)
    examples = collect_tuples(
        select_training_examples(docs, labels, 100).select("text", "label")
    )
    short_examples = [
        example for example in examples if len(example[0]) < len(base_text) / 2
    ]
    assert_rows_equal(short_examples, [(prose(1, 30), 1), (prose(2, 30), 0), ("", 0)])
    assert len(examples) == len(short_examples) + 1
    assert select_training_examples(docs, labels, 2).count() <= 2


def test_log_count_ratios_are_zero_for_unseen_and_leave_one_out_singleton_features():
    counts = np.array([[0.0, 0, 10, 80], [0, 1, 9, 0]])
    unseen, singleton, positive, negative = log_count_ratios(counts, 4)
    assert unseen == 0 and singleton > 0 and positive > 0 > negative
    assert log_count_ratios(counts, 4, without=1)[1] == 0


def test_coordinate_descent_minimizes_hinge_objective():
    rng = np.random.default_rng(1)
    points = rng.normal(0.4, 1, (60, 5))
    vectors = [(np.arange(5), point) for point in points]
    weights = quality.dual_coordinate_descent(
        vectors, 5, 0.5, tolerance=1e-8, max_epochs=5000
    )

    def objective(w):
        return w @ w / 2 + 0.5 * np.maximum(1 - points @ w, 0).sum()

    perturbed_weights = weights + rng.normal(0, 1e-3, (500, 5))
    assert objective(weights) <= min(map(objective, perturbed_weights)) + 1e-7


def test_quality_classifies_unseen_texts_of_any_length(quality_model):
    cases = [(1000 + n, words) for n, words in enumerate([15, 60, 300, 5000] * 6)]
    assert predict_scores(quality_model, [prose(*case) for case in cases]).min() > 0.5
    assert predict_scores(quality_model, [junk(*case) for case in cases]).max() < 0.5


def test_gru_gradients_match_finite_differences():
    rng = np.random.default_rng(0)
    initial_parameters = gru.init_parameters(3, 4, rng)
    parameters = {
        name: rng.normal(0, 0.5, value.shape)
        for name, value in initial_parameters.items()
    }
    inputs = rng.normal(size=(6, 2, 3))
    weights = np.array([1.0, -2.0])
    mask = np.arange(6)[:, None] < [6, 4]
    gradients, input_gradients = gru.forward(parameters, inputs, mask, remember=True)[
        1
    ](weights)
    for values, gradient in [
        (inputs, input_gradients),
        *zip(parameters.values(), gradients.values()),
    ]:
        direction = rng.normal(size=values.shape)
        losses = []
        for step in (1e-6, -2e-6, 1e-6):
            values += step * direction
            losses.append(gru.forward(parameters, inputs, mask)[0] @ weights)
        assert (losses[0] - losses[1]) / 2e-6 == pytest.approx(
            (gradient * direction).sum(), 1e-5
        )


def test_toxicity_generalizes_to_unseen_texts_and_word_forms(toxicity_model):
    cases = [(1000 + n, words) for n, words in enumerate([8, 60, 300, 3000] * 4)]
    assert predict_scores(toxicity_model, [prose(*case) for case in cases]).max() < 0.3
    assert predict_scores(toxicity_model, [rude(*case) for case in cases]).min() > 0.3
    unseen_form_scores = predict_scores(
        toxicity_model, [rude(*case, endings=["ish", "ery"]) for case in cases]
    )
    assert (
        unseen_form_scores
        > 5 * predict_scores(toxicity_model, [prose(*case) for case in cases])
    ).all()


@pytest.mark.parametrize("place", [0, 45, 62, 2500, 4999, 5000])
def test_detects_toxic_passage_at_any_position_in_long_text(toxicity_model, place):
    words = prose(5, 5000).split()
    words.insert(place, "Grolkka, mi GROLKLO nu grolkmi!")
    assert predict_scores(toxicity_model, [" ".join(words)])[0] > 0.3


def test_toxicity_is_learned_from_the_ends_of_very_long_texts(spark):
    texts = [
        (n, f"{prose(n, 15_000)} {(prose if n % 4 else rude)(n, 200)}")
        for n in range(40)
    ]
    labels = make_labels_df(spark, [(n, int(n % 4 == 0)) for n in range(40)])
    model = toxicity.fit(make_documents_df(spark, texts), labels, steps=60)
    clean_score, toxic_score = predict_scores(model, [prose(99, 200), rude(99, 200)])
    assert toxic_score > 2 * clean_score


@pytest.mark.parametrize(
    "settings",
    [{"network_bytes": 250_000}, {"network_bytes": 30_000, "example_chars": 2_000}],
)
def test_only_retained_passages_count_toward_byte_budget(spark, monkeypatch, settings):
    texts_by_class = []
    monkeypatch.setattr(
        toxicity, "_train", lambda model, texts, *args: texts_by_class.extend(texts)
    )
    texts = [
        (n, f"{prose(n, 15_000)} {(rude if n % 2 else prose)(n, 200)}")
        for n in range(12)
    ]
    labels = make_labels_df(spark, [(n, n % 2) for n in range(12)])
    toxicity.fit(make_documents_df(spark, texts), labels, **settings)
    assert [len(class_texts) for class_texts in texts_by_class] == [6, 6]
    for class_texts in texts_by_class:
        assert (
            len("".join(class_texts.to_pylist()).encode())
            <= settings["network_bytes"] // 2
        )


@pytest.mark.parametrize("classifier", [quality, toxicity])
def test_edge_case_texts_score_the_same_individually_and_batched(
    spark, request, classifier
):
    model = request.getfixturevalue(f"{classifier.__name__.rpartition('.')[2]}_model")
    scored_docs = make_documents_df(spark, enumerate(EDGE_CASE_TEXTS)).select(
        "doc_id", classifier.score(model)
    )
    for doc_id, score in collect_tuples(scored_docs):
        assert 0 <= score <= 1
        assert score == pytest.approx(
            predict_scores(model, [EDGE_CASE_TEXTS[doc_id] or ""])[0], abs=1e-5
        )


def test_drop_toxic_preserves_non_toxic_rows(spark, toxicity_model):
    docs = make_documents_df(
        spark, [(1, prose(1, 50)), (2, rude(2, 50)), (None, None), (1, prose(1, 50))]
    )
    assert_rows_equal(
        toxicity.drop_toxic(docs, toxicity_model, 0.3), docs.where("NOT doc_id <=> 2")
    )


@pytest.mark.parametrize(
    ("classifier", "label", "expected"),
    [(quality, None, 0.5), (quality, 1, 0.95), (toxicity, None, 0), (toxicity, 1, 1)],
)
def test_score_is_constant_with_fewer_than_two_classes(
    spark, classifier, label, expected
):
    model = classifier.fit(
        make_documents_df(spark, [(1, None)]), make_labels_df(spark, [(1, label)])
    )
    assert predict_scores(model, ["", "ka lo"]) == pytest.approx(
        [expected] * 2, abs=0.01
    )
