"""Tests that approximate results stay within their stated error bounds."""

from bisect import bisect_left, bisect_right

import pytest

from shoptally.operators.estimates import find_heavy_hitters
from shoptally.plans import estimates
from shoptally.plans.shared_sql import USER_EVENTS, dimension_rollups_sql
from tests.support import assert_rows_equal, connect_duckdb, collect_tuples


@pytest.fixture(params=["awkward_dir", "large_dir"])
def data_dir(request):
    return request.getfixturevalue(request.param)


def by_key(rows, key_length: int) -> dict[tuple, tuple]:
    return {tuple(row[:key_length]): tuple(row[key_length:]) for row in rows}


def query_exact_results(data_dir: str, sql: str, key_length: int) -> dict[tuple, tuple]:
    return by_key(connect_duckdb(data_dir).sql(sql).fetchall(), key_length)


def approx_revenue(revenue: float | None):
    return None if revenue is None else pytest.approx(revenue, rel=1e-9)


def test_approx_rollup_user_counts_are_within_tolerance(spark, data_dir):
    actual = by_key(collect_tuples(estimates.approx_rollup_users(spark, data_dir)), 2)
    expected = query_exact_results(
        data_dir, f"FROM {dimension_rollups_sql('event_log')}", 2
    )
    assert actual == {
        key: (events, pytest.approx(users, rel=0.05, abs=3), approx_revenue(revenue))
        for key, (events, users, revenue, _) in expected.items()
    }


def test_user_counts_from_merged_daily_sketches_are_within_tolerance(spark, data_dir):
    actual = by_key(collect_tuples(estimates.approx_users_merged(spark, data_dir)), 3)
    expected_sql = f"""
        SELECT ['month_country', 'month', 'country'][1 + grouping(m, country)], m, country,
               count(*), count(DISTINCT user_id)
        FROM (SELECT *, date_trunc('month', t)::DATE AS m FROM {USER_EVENTS})
        GROUP BY GROUPING SETS ((m, country), (m), (country))"""
    assert actual == {
        key: (events, pytest.approx(users, rel=0.05, abs=3))
        for key, (events, users) in query_exact_results(
            data_dir, expected_sql, 3
        ).items()
    }


def test_approx_quantiles_are_observed_prices_within_rank_tolerance(spark, data_dir):
    actual = by_key(
        collect_tuples(estimates.approx_price_quantiles(spark, data_dir)), 1
    )
    groups = query_exact_results(
        data_dir, "SELECT country, list(price) FROM event_log GROUP BY ALL", 1
    )
    assert actual.keys() == groups.keys()
    for key, (raw_prices,) in groups.items():
        prices = sorted(price for price in raw_prices if price is not None)
        count, *quantiles = actual[key]
        assert count == len(prices)
        for probability, price in zip((0.5, 0.9, 0.99), quantiles, strict=True):
            if prices:
                min_rank = bisect_left(prices, price) + 1
                max_rank = bisect_right(prices, price)
                tolerance = 0.002 * count + 1
                assert (
                    min_rank <= max_rank
                    and min_rank - tolerance
                    <= probability * count
                    <= max_rank + tolerance
                )
            else:
                assert price is None


def test_heavy_hitters_include_all_frequent_keys_and_exclude_rare_keys(spark, data_dir):
    actual = by_key(collect_tuples(estimates.approx_heavy_keys(spark, data_dir)), 2)
    exact_counts = query_exact_results(
        data_dir,
        "SELECT name, value, count(*) FROM (UNPIVOT event_log ON user_id, product_id) GROUP BY ALL",
        2,
    )
    [(row_count,)] = (
        connect_duckdb(data_dir).sql("SELECT count(*) FROM event_log").fetchall()
    )
    assert {
        key for key, (count,) in exact_counts.items() if count >= 0.002 * row_count
    } <= actual.keys()
    for key, (estimate,) in actual.items():
        assert (
            exact_counts[key][0]
            >= 0.001 * row_count
            >= abs(estimate - exact_counts[key][0])
        )


def test_finds_heavy_hitters_at_threshold_among_rare_and_null_keys(spark):
    user_id_expr = "CASE WHEN id % 500 < 300 THEN id % 500 WHEN id % 500 < 450 THEN -id END AS user_id"
    actual_df = find_heavy_hitters(
        spark.range(500_000, numPartitions=9).selectExpr(user_id_expr), ["user_id"]
    )
    assert_rows_equal(
        actual_df.select("key_value"), [(user_id,) for user_id in range(300)]
    )


def test_sampled_rollup_is_deterministic_and_within_tolerance(spark, data_dir):
    sampled_df = estimates.sampled_rollup(spark, data_dir)
    assert_rows_equal(sampled_df, estimates.sampled_rollup(spark, data_dir))
    actual = by_key(collect_tuples(sampled_df), 1)
    totals_sql = """SELECT country, count(*), sum(p), sum(p * p), max(abs(p))
                FROM (SELECT country, coalesce(price, 0) AS p FROM event_log) GROUP BY ALL"""
    for key, (row_count, revenue, sum_squares, max_abs_price) in query_exact_results(
        data_dir, totals_sql, 1
    ).items():
        sample_size, estimated_events, estimated_revenue = actual.get(key, (0, 0, 0.0))
        assert sample_size or row_count < 200
        assert (
            estimated_events == 10 * sample_size
            and abs(estimated_events - row_count) <= 18 * row_count**0.5 + 50
        )
        assert (
            abs(estimated_revenue - revenue)
            <= 18 * sum_squares**0.5 + 50 * max_abs_price
        )
