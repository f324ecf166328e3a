"""Tests for heavily skewed user and event ids, where a naive join would never finish."""

from itertools import combinations

from shoptally.operators.baskets import find_co_carted_pairs
from shoptally.operators.row_diff import classify_deliveries
from tests.support import (
    assert_rows_equal,
    event_time_at,
    make_event,
    make_df,
    count_rows_shuffled,
)


def make_cart_events(spark, num_rows: int, **overrides: str):
    """Generate add-to-cart events, overriding columns with SQL expressions of row number ``n``."""
    template_df = make_df(spark, [make_event(event_type="add_to_cart")])
    exploded_df = template_df.selectExpr(
        "*", f"explode(sequence(0L, {num_rows - 1}L)) AS n"
    ).repartition(4)
    column_exprs = {name: name for name in template_df.columns} | overrides
    return exploded_df.selectExpr(
        *(f"{expr} AS {name}" for name, expr in column_exprs.items())
    )


def test_co_carted_pairs_handles_two_bots_carting_entire_catalogues(spark):
    first_bot_df = make_cart_events(spark, 100_000, user_id="1L", product_id="n")
    second_bot_df = make_cart_events(
        spark, 100_000, user_id="2L", product_id="n + 99700"
    )
    single_item_df = make_cart_events(spark, 50_000, user_id="n + 10", product_id="n")
    shopper_events = [
        make_event(
            user_id=3,
            event_type="add_to_cart",
            product_id=product,
            event_time=event_time_at(seconds),
        )
        for product, seconds in [(5, 0), (6, 600), (7, 1201)]
    ]
    events_df = (
        first_bot_df.union(second_bot_df)
        .union(single_item_df)
        .union(make_df(spark, shopper_events))
    )
    shared_pairs = [(a, b, 2, 2, 2) for a, b in combinations(range(99_700, 100_000), 2)]
    assert_rows_equal(find_co_carted_pairs(events_df), [(5, 6, 2, 3, 3), *shared_pairs])


def test_shuffle_scales_linearly_for_skewed_users_with_disjoint_products(spark):
    def measure_shuffle_rows(num_products):
        bots_df = make_cart_events(spark, num_products, user_id="n % 3", product_id="n")
        events_df = bots_df.union(
            make_cart_events(spark, num_products, user_id="n + 10", product_id="n")
        )
        return count_rows_shuffled(
            spark, lambda: assert_rows_equal(find_co_carted_pairs(events_df), [])
        )

    assert measure_shuffle_rows(12_000) < 4.5 * measure_shuffle_rows(3_000) < 500_000


def test_classify_deliveries_handles_hot_key_on_both_sides(spark):
    log_df = make_cart_events(spark, 60_000, user_id="n", product_id="n")
    product_expr = "CASE n % 3 WHEN 0 THEN n WHEN 1 THEN n - 1 ELSE -n END"
    deliveries_df = make_cart_events(
        spark, 60_000, arrival_id="n", user_id="n", product_id=product_expr
    )
    grouped = classify_deliveries(log_df, deliveries_df).groupBy(
        "log_rows", "status", "changed_columns"
    )
    assert_rows_equal(
        grouped.count(),
        [
            (60_000, "resent", None, 20_000),
            (60_000, "corrected", "", 20_000),
            (60_000, "corrected", "product_id", 20_000),
        ],
    )
