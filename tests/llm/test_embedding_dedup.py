"""Tests for embedding deduplication against a double-precision, all-pairs comparison."""

import math

import numpy as np
import pytest

from shoptally.llm.embedding_dedup import QuantisedVectors, cluster_embeddings
from tests.llm.corpus import brute_force_clusters, table
from tests.support import assert_rows_equal


def are_close(one, other):
    if one is None or other is None or len(one) != len(other):
        return False
    if not all(x is not None and math.isfinite(x) for x in one + other):
        return False
    one, other = ([x / math.hypot(*v) for x in v if any(v)] for v in (one, other))
    return bool(one and other) and math.sumprod(one, other) >= 0.95


def vector_at_angle(angle, length=1.0):
    return [length * math.cos(angle), length * math.sin(angle)]


@pytest.mark.parametrize("block_bytes", [400, 10**7])
def test_edges_and_clusters_match_brute_force(spark, block_bytes):
    rng = np.random.default_rng(0)
    centres = rng.normal(size=(6, 24))
    vectors = (
        centres[rng.integers(6, size=150)] + rng.normal(0, 0.23, (150, 24))
    ).tolist()
    threshold_angle = math.acos(0.95)
    vectors += [
        vector_at_angle(0),
        vector_at_angle(threshold_angle - 1e-9, 1e200),
        vector_at_angle(-threshold_angle - 1e-9, 1e-200),
    ]
    vectors += [vector_at_angle(1 + 0.3 * step) for step in range(10)]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0],
        [1.0, None],
        [1.0, math.nan],
        [-math.inf, 1.0],
    ]
    rows = [
        *enumerate(vectors + vectors[:5] + invalid_vectors * 2),
        (None, vectors[0]),
        (2, vectors[2]),
    ]
    embeddings_df = table(spark, rows, "vec_id long, embedding array<double>")
    clusters_df = cluster_embeddings(embeddings_df, block_bytes=block_bytes)
    assert_rows_equal(clusters_df, brute_force_clusters(rows, are_close))


@pytest.mark.parametrize("dimension", [3, 64, 1500])
def test_quantised_prefilter_has_full_recall_and_bounded_error(dimension):
    rng = np.random.default_rng(dimension)
    unit_vectors = (
        rng.normal(size=dimension) + rng.standard_t(3, (600, dimension)) * 0.3
    )
    unit_vectors /= np.linalg.norm(unit_vectors, axis=1, keepdims=True)
    cosines = unit_vectors @ unit_vectors.T
    quantised = QuantisedVectors.of(unit_vectors)
    threshold = np.quantile(cosines, 0.9)
    is_candidate = np.zeros(cosines.shape, bool)
    for rows, columns in quantised.pairs_possibly_above(quantised, threshold):
        is_candidate[rows, columns] = True
    assert quantised.codes.dtype == np.int8 and is_candidate[cosines >= threshold].all()
    margin = 2.5 * np.add.outer(quantised.error, quantised.error) + 1e-4
    assert (cosines + margin)[is_candidate].min() > threshold
