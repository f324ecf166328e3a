"""Tests for price periods and null filling on an event log too large for one task per core."""

import pytest

from shoptally.operators.history import fill_missing, price_periods
from shoptally.session import using_settings
from tests.support import (
    assert_rows_equal,
    event_time_at,
    make_event,
    make_df,
    max_task_shuffle_rows,
    collect_tuples,
)


@pytest.mark.parametrize("operator", [price_periods, fill_missing])
def test_history_operators_limit_shuffle_rows_per_task(spark, operator):
    events = make_df(
        spark,
        (
            make_event(
                id=n,
                user_id=n % 999,
                product_id=n % 1000,
                price=n % 7 or None,
                event_time=event_time_at(n),
            )
            for n in range(6_000)
        ),
    )
    expected = collect_tuples(operator(events))
    with using_settings(spark, {"spark.shoptally.taskRows": 300}):
        assert (
            max_task_shuffle_rows(
                spark, lambda: assert_rows_equal(operator(events), expected)
            )
            < 600
        )
