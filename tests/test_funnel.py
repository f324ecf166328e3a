"""Tests that compare the funnel with a Python reference on all six-event sequences."""

from itertools import product

import pytest

from shoptally.operators.funnel import STAGES, compute_funnel
from shoptally.schemas import EVENT_TYPES
from tests.support import assert_rows_equal, event_time_at, make_event, make_df


def count_stages_reached(steps: list[tuple[str, int]]) -> list[int]:
    reached, stage_time = [0] * len(STAGES), 0
    for stage, stage_type in enumerate(EVENT_TYPES):
        stage_time = min(
            (
                time
                for event_type, time in steps
                if event_type == stage_type and time >= stage_time
            ),
            default=None,
        )
        if stage_time is None:
            break
        reached[stage] = 1
    return reached


@pytest.mark.parametrize("times", [(0, 1, 2, 3, 4, 5), (0, 1, 1, 2, 2, 3)])
def test_funnel_matches_reference_for_all_six_event_sequences(spark, times):
    journeys = {
        " ".join(event_types): list(zip(event_types, times))
        for event_types in product(EVENT_TYPES, repeat=6)
    }
    events = [
        make_event(category=name, event_type=event_type, event_time=event_time_at(time))
        for name, steps in journeys.items()
        for event_type, time in steps
    ]
    expected = [
        (name, *count_stages_reached(steps))
        for name, steps in journeys.items()
        if "view" in name
    ]
    assert_rows_equal(
        compute_funnel(make_df(spark, events)).drop("conversion_rate"), expected
    )
