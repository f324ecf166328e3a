"""Tests that mismatch explanations find injected differences and reconcile with the shop tables."""

from datetime import date
from itertools import product

import pytest

from shoptally.functions.times import SECONDS_PER_DAY
from shoptally.operators.explain import REMAINDER, SLICE_COLUMNS, explain_mismatch
from shoptally.plans.deliveries import mismatch_explanation, restatement_explanation
from shoptally.plans.shared_sql import CORRECTED_LOG, with_event_time_sql
from tests.support import (
    assert_rows_equal,
    event_time_at,
    make_delivery,
    connect_duckdb,
    make_event,
    make_df,
)

PRICES = {"books": 5.0, "toys": 20.0, "electronics": 900.0}
LOG = [
    make_event(
        id=event_id,
        event_time=event_time_at(day * SECONDS_PER_DAY),
        country=country,
        category=category,
    )
    | {"product_id": product_id, "price": PRICES[category]}
    for event_id, (day, country, category, product_id) in enumerate(
        product(range(8), ["DE", "US", None], PRICES, range(10))
    )
]


def get_explanation_slices(spark, delivered_events: list[dict], **options):
    deliveries = [
        make_delivery(arrival_id, **row)
        for arrival_id, row in enumerate(delivered_events)
    ]
    slices_df = explain_mismatch(
        make_df(spark, LOG), make_df(spark, deliveries, "event_deliveries"), **options
    )
    return slices_df.where(slices_df.sliced_by != REMAINDER).select(
        "sliced_by", *SLICE_COLUMNS
    )


def test_identifies_two_injected_root_causes_among_resent_rows(spark):
    def is_repriced(row):
        in_bad_load = (
            row["event_time"] == event_time_at(2 * SECONDS_PER_DAY)
            and row["country"] is None
        )
        return in_bad_load or (row["category"], row["product_id"]) == ("electronics", 4)

    delivered_events = [
        row | {"price": row["price"] * (3 if is_repriced(row) else 1)} for row in LOG
    ]
    assert_rows_equal(
        get_explanation_slices(spark, delivered_events, goal=0.99),
        [
            ("category,product_id", None, None, "electronics", 4),
            ("event_day,country", date(2024, 6, 3), None, None, None),
        ],
    )


def test_duplicated_days_are_not_attributed_to_highest_priced_category(spark):
    duplicates = [
        row | {"id": -1 - row["id"]}
        for row in LOG
        if row["event_time"] < event_time_at(6 * SECONDS_PER_DAY)
    ]
    assert {
        row.sliced_by for row in get_explanation_slices(spark, duplicates).collect()
    } == {"event_day"}


def test_events_with_sentinel_timestamp_form_one_slice(spark):
    sentinel_events = [
        row | {"id": -1 - row["id"], "event_time": "0001-01-01T00:00:00"} for row in LOG
    ]
    assert_rows_equal(
        get_explanation_slices(spark, sentinel_events),
        [("event_day", date.min, None, None, None)],
    )


def test_resent_rows_produce_no_slices(spark):
    assert get_explanation_slices(spark, LOG).isEmpty()


def test_each_slice_excludes_changes_covered_by_earlier_slices(spark, small_dir):
    signed_logs_sql = f"(SELECT *, -1 AS sign FROM event_log UNION ALL SELECT *, 1 FROM {CORRECTED_LOG})"
    changes_sql = f"""SELECT t::DATE, country, category, product_id, sum(sign), sum(sign * price)
                  FROM {with_event_time_sql(signed_logs_sql)} GROUP BY ALL"""
    column_names = [*SLICE_COLUMNS, "events", "revenue"]
    cells = [
        dict(zip(column_names, cell))
        for cell in connect_duckdb(small_dir).sql(changes_sql).fetchall()
    ]

    report = mismatch_explanation(spark, small_dir).orderBy("place").collect()
    assert len(report) <= 11 and report[-2].cumulative_share > 0.75
    assert report[-1].log_share > 0.9 and report[-1].cumulative_share == pytest.approx(
        1
    )
    for row in report:
        matched_cells, remaining_cells = [], []
        slice_keys = [name for name in SLICE_COLUMNS if name in row.sliced_by]
        for cell in cells:
            in_slice = all(cell[name] == row[name] for name in slice_keys)
            (matched_cells if in_slice else remaining_cells).append(cell)
        assert row.events_change == sum(cell["events"] for cell in matched_cells)
        assert row.revenue_change == pytest.approx(
            sum(cell["revenue"] or 0 for cell in matched_cells)
        )
        cells = remaining_cells
    assert not cells


def test_restatement_changes_are_concentrated_in_small_share_of_log(spark, small_dir):
    [remainder] = (
        restatement_explanation(spark, small_dir)
        .where(f"sliced_by = '{REMAINDER}'")
        .collect()
    )
    assert remainder.explained_share < 0.5 and remainder.log_share > 0.8
