"""Tests for the n-gram Jaccard join against a pure-Python, all-pairs comparison."""

from functools import cache

import numpy as np
import pyarrow as pa
import pytest

from shoptally.llm.jaccard_join import JaccardJoin
from shoptally.llm.minhash import Banding, hash_shingles
from shoptally.sources.storage import store
from tests.llm.corpus import (
    EDGE_CASE_TEXTS,
    brute_force_clusters,
    make_documents_df,
    replace_every_nth_word,
    prose,
)
from tests.support import assert_rows_equal, get_physical_plan


@cache
def shingle_set(text):
    words = tuple((text or "").lower().encode().split())
    return {words[i : i + 5] for i in range(max(len(words) - 4, 1))}


def are_similar(one, other):
    one, other = shingle_set(one), shingle_set(other)
    return 5 * len(one & other) >= 4 * len(one | other)


def make_number_text(start, stop):
    return " ".join(map(str, range(start, stop)))


@pytest.fixture(scope="module")
def rows():
    variants = [
        replace_every_nth_word(prose(1, 150), 150 // (1 + n % 3), n, start=n)
        for n in range(45)
    ]
    chain = [make_number_text(1000 + 9 * step, 1104 + 9 * step) for step in range(12)]
    threshold_cases = [
        make_number_text(0, 54),
        make_number_text(0, 44),
        make_number_text(11, 54),
    ]
    texts = [
        *variants,
        *chain[::-1],
        *threshold_cases,
        *variants[:4],
        variants[0].upper(),
    ]
    texts += [*EDGE_CASE_TEXTS, *EDGE_CASE_TEXTS, "again " * 9, "a b", "A  b", "b a"]
    texts += [prose(n, 40) for n in range(2, 30)]
    id_edge_cases = [
        (None, variants[0]),
        (None, None),
        (3, variants[3]),
        (-1, "lone"),
        (-1, "apart"),
    ]
    return [
        *enumerate(texts),
        *id_edge_cases,
        (-2, "twice"),
        (-2, "twice"),
        (-2, "b"),
        (500, "B"),
    ]


@pytest.mark.parametrize("block_rows", [4, 512])
def test_edges_and_clusters_match_brute_force(spark, rows, block_rows):
    clusters_df = JaccardJoin(block_rows=block_rows).classes(
        make_documents_df(spark, rows)
    )
    assert_rows_equal(clusters_df, brute_force_clusters(rows, are_similar))


def test_keeps_one_full_row_per_cluster(spark, rows, layout):
    expected = [
        row
        for row, cluster_row in zip(rows, brute_force_clusters(rows, are_similar))
        if cluster_row[3]
    ]
    expected.remove((-2, "twice"))
    assert_rows_equal(
        JaccardJoin().keep_one_per_class(make_documents_df(spark, rows)),
        make_documents_df(spark, expected),
    )


def test_dedup_plan_has_one_file_scan_when_ids_are_unique(spark, tmp_path):
    rows = [(3, "a b"), (1, "A b"), (2, None), (None, "a b"), (4, "")]
    deduplicated_df = JaccardJoin().keep_one_per_class(
        store(make_documents_df(spark, rows), str(tmp_path))
    )
    assert get_physical_plan(deduplicated_df).count("FileScan") == 1
    assert_rows_equal(deduplicated_df, make_documents_df(spark, rows[1:4]))


def test_banding_meets_target_recall_with_max_rows_per_band():
    banding = Banding.for_recall(0.8, 0.999, 160)
    assert banding == Banding(bands=23, rows=6)
    assert banding.chance(0.8) >= 0.999 > Banding(22, 6).chance(0.8)
    with pytest.raises(ValueError):
        Banding.for_recall(0.1, 0.999, 16)


def test_band_collision_rate_matches_theoretical_probability():
    pairs = [
        make_number_text(100 * n, 100 * n + size)
        for n in range(2000)
        for size in (54, 44)
    ]
    banding = Banding(23, 6)
    buckets = np.array(banding.buckets(hash_shingles(pa.array(pairs), 5)).to_pylist())
    collisions = buckets[0::2] == buckets[1::2]
    assert collisions.mean() == pytest.approx(0.8**6, abs=0.01)
    assert collisions.any(axis=1).mean() >= 0.996
