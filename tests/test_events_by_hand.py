"""Edge-case tests for the event queries, with hand-computed expected results."""

from datetime import date, timedelta
from decimal import Decimal

import pytest

from shoptally.functions.times import SECONDS_PER_DAY
from shoptally.sources.event_csv import HEADER
from tests.support import NOON, assert_rows_equal, event_time_at, make_event

JUNE_1 = NOON.date()


def seconds_after_noon(seconds):
    return NOON + timedelta(seconds=seconds)


def make_csv_line_rows(*files):
    return [
        {"file_id": file_id, "line_no": line_no, "line_text": text}
        for file_id, lines in enumerate(files, 1)
        for line_no, text in enumerate(lines, 1)
    ]


def test_profile_counts_code_points_and_treats_empty_string_as_non_null(query):
    log = [
        make_event(category=name, country=None)
        for name in ("", "", "🎁🎁", None, None, None)
    ]
    profile_df = query("event_column_profile", event_log=log)
    assert_rows_equal(
        profile_df.where("column_name IN ('id', 'category', 'country')"),
        [
            ("id", 6, 0, 1, 6, None),
            ("category", 6, 3, 2, 2, 2),
            ("country", 6, 6, 0, 0, None),
        ],
    )


def test_lateness_buckets_have_inclusive_upper_bounds(query):
    delays = [0, 60, 61, 3600, 86_400, 86_401, 604_801]
    log = [
        make_event(id=n, event_time=event_time_at(-delay))
        for n, delay in enumerate(delays)
    ]
    log += [
        make_event(id=0, event_time=event_time_at(-9)),
        make_event(id=None, event_time=event_time_at(9)),
    ]
    assert_rows_equal(
        query("event_lateness_profile", event_log=log),
        [
            ("in_order", 2, 1, 0),
            ("minute", 1, 1, 60),
            ("hour", 2, 1, 3600),
            ("day", 1, 1, 86_400),
        ]
        + [("week", 1, 1, 86_401), ("longer", 1, 1, 604_801)],
    )


def test_gap_of_exactly_30_minutes_continues_session(query, layout):
    log = [make_event()] * 20 + [
        make_event(event_type="purchase", product_id=6, event_time=event_time_at(1800))
    ]
    assert_rows_equal(
        query(
            "user_sessions",
            event_log=[
                *log,
                make_event(product_id=None, event_time=event_time_at(3601)),
            ],
        ),
        [
            (7, NOON, seconds_after_noon(1800), 21, 2, 1, 1.5),
            (7, seconds_after_noon(3601), seconds_after_noon(3601), 1, 0, 0, None),
        ],
    )


def test_null_id_rows_are_counted_before_and_after_deduplication(query):
    log = [
        make_event(),
        make_event(),
        make_event(country="US"),
        make_event(id=None, user_id=8),
        make_event(id=None),
    ]
    assert_rows_equal(
        query("duplicate_impact", event_log=log),
        [
            ("DE", "books", 4, 2, 2, 2, Decimal(6), Decimal(3), "differs"),
            ("US", "books", 1, 1, 1, 1, Decimal("1.5"), Decimal("1.5"), "match"),
        ],
    )


def test_uniformity_check_counts_missing_and_out_of_range_values(query):
    log = [make_event(country="XX", user_id=0)] * 90 + [
        make_event(country=None, event_time="x")
    ] * 5
    buckets_df = query("event_uniformity_check", event_log=log + [make_event()] * 5)
    assert {
        total for _, total in buckets_df.groupBy("column_name").sum("events").collect()
    } == {100}
    assert_rows_equal(
        buckets_df.where("events > 0 AND column_name IN ('country', 'user_id')"),
        [
            ("country", "outside", 90, 0.0, None),
            ("country", "missing", 5, 0.0, None),
            ("country", "DE", 5, 20.0, -3.75),
            ("user_id", "outside", 90, 0.0, None),
            ("user_id", "1/10", 10, 10.0, 0.0),
        ],
    )


def test_forward_fill_uses_latest_value_and_breaks_ties_by_max(query, layout):
    complete_events = [
        make_event(price=9.0, event_time=event_time_at(-400 * SECONDS_PER_DAY)),
        make_event(price=-1.0, category=""),
    ]
    complete_events += [
        make_event(price=0.0, category="Z", country="US"),
        *[make_event(event_time=event_time_at(1))] * 20,
    ]
    null_fields = {"category": None, "price": None, "country": None}
    incomplete_events = [
        make_event(id=2, **null_fields),
        make_event(id=3, price=None, event_time=event_time_at(-1)),
        make_event(
            id=4, **null_fields, event_time=event_time_at(-401 * SECONDS_PER_DAY)
        ),
        make_event(id=5, **null_fields, event_time="soon"),
        make_event(id=6, **null_fields, product_id=None, event_time=event_time_at(9)),
    ]
    filled_df = query(
        "event_fill_missing", event_log=complete_events + incomplete_events * 2
    ).where("id > 1")
    assert_rows_equal(
        filled_df.select("id", *null_fields, "filled_columns"),
        2
        * [
            (2, "Z", 0.0, "US", "category,price,country"),
            (3, "books", 9.0, "DE", "price"),
        ]
        + 2 * [(4, None, None, None, ""), (5, None, None, None, "")]
        + 2 * [(6, None, None, "DE", "country")],
    )


def test_reverting_to_earlier_price_starts_new_period(query, layout):
    observations = [(0, 2.0), (0, 1.0), *[(SECONDS_PER_DAY, 2.0)] * 20]
    observations += [
        (SECONDS_PER_DAY + 1, 0.0),
        (SECONDS_PER_DAY + 2, None),
        (SECONDS_PER_DAY + 3, 2.0),
    ]
    log = [
        make_event(event_time=event_time_at(seconds), price=price)
        for seconds, price in observations
    ]
    assert_rows_equal(
        query("product_price_history", event_log=log),
        [
            (5, NOON, seconds_after_noon(SECONDS_PER_DAY + 1), 2.0, None, 22),
            (
                5,
                seconds_after_noon(SECONDS_PER_DAY + 1),
                seconds_after_noon(SECONDS_PER_DAY + 3),
                0.0,
                2.0,
                1,
            ),
            (5, seconds_after_noon(SECONDS_PER_DAY + 3), None, 2.0, 0.0, 1),
        ],
    )


def test_header_statuses(query):
    column_names = HEADER.split(",")
    headers = [
        "\ufeff" + HEADER.upper(),
        ",".join(column_names[::-1]),
        HEADER + ",",
        "1,2",
        " ",
    ]
    assert_rows_equal(
        query(
            "csv_header_check",
            event_csv_lines=make_csv_line_rows(*([header] for header in headers)),
        ),
        [
            (1, "ok", None, 0),
            (2, "reordered", 1, 0),
            (3, "mismatch", 9, 0),
            (4, "missing", 1, 0),
        ]
        + [(5, "empty", None, 0)],
    )


class TestBlankLines:
    """Test four single-event files with a tab or EOF marker (Ctrl-Z) before or after the header."""

    ROW = "1,7,view,5,books,1.5,DE,2024-06-01T12:00:00"
    LINES = make_csv_line_rows(
        [HEADER, ROW, "\t", " "],
        ["\t", HEADER, ROW],
        [HEADER, ROW, "\x1a"],
        ["\x1a", HEADER, ROW],
    )

    @pytest.mark.parametrize(
        ("name", "columns", "expected"),
        [
            (
                "csv_rollup_job",
                "group_key events",
                [("DE", 4), ("books", 4), (None, 4)],
            ),
            ("csv_typed_scan", "country", [("DE",)] * 4 + [(None,), ("country",)]),
            (
                "csv_header_check",
                "file_id status data_lines",
                [(1, "ok", 1), (2, "ok", 1), (3, "ok", 2), (4, "missing", 2)],
            ),
            (
                "csv_strict_load",
                "file_id outcome line_count",
                [
                    (file_id, outcome, 1)
                    for file_id in (1, 3)
                    for outcome in ("accepted", "field_count")
                ]
                + [(2, "bad_header", 2), (4, "bad_header", 2)],
            ),
            ("csv_to_monthly_table", "first_time events", [(NOON, 4), (None, 4)]),
            (
                "stream_csv_rollups",
                "group_key events",
                [
                    ("DE", 4),
                    ("country", 2),
                    (None, 2),
                    ("books", 4),
                    ("category", 2),
                    (None, 2),
                ],
            ),
        ],
    )
    def test_each_loader_applies_its_own_blank_line_rule(
        self, query, name, columns, expected
    ):
        assert_rows_equal(
            query(name, event_csv_lines=self.LINES).select(*columns.split()), expected
        )
