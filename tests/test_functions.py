"""Tests that compare column expressions with their plain Python equivalents."""

import random
from datetime import datetime
from decimal import Decimal
from fractions import Fraction
from itertools import pairwise

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

from shoptally.functions import money, text
from shoptally.functions.runs import mode_column, mode_of
from shoptally.functions.times import (
    from_epoch_seconds,
    to_epoch_seconds,
    parse_timestamp,
)
from shoptally.operators.rollup import compute_rollup
from shoptally.operators.sequence import find_id_gaps
from tests.support import assert_rows_equal, make_event, make_df, collect_tuples


def evaluate(spark, column_fn, values: list) -> list:
    df = spark.createDataFrame(pa.table({"value": values}))
    return [
        result for (result,) in collect_tuples(df.select(column_fn(F.col("value"))))
    ]


def test_number_formatting_matches_python_rounding(spark):
    rng = random.Random(0)
    values = [
        0.0,
        -0.0,
        -0.004,
        0.125,
        0.375,
        2.675,
        0.995,
        999.999,
        3.0,
        9.0,
        1e15 + 0.125,
        9e18,
    ]
    values += [rng.uniform(-1, 1) * 10 ** rng.randrange(17) for _ in range(2000)]
    values += [rng.randrange(10**9) / 1000 for _ in range(2000)]
    assert evaluate(spark, text.money_text, values) == [
        format(value, ",.2f") for value in values
    ]
    one_decimal = evaluate(
        spark, lambda column: text.format_fixed_point(column, 1), values
    )
    assert one_decimal == [format(value, ".1f") for value in values]
    assert evaluate(spark, text.duration_text, [4521.5, None]) == [
        "4521.50 sec (≈ 75.4 min)",
        None,
    ]


def test_count_formatting_preserves_64_bit_precision(spark):
    values = [0, 999, -1000, 2**53 + 1, 2**63 - 1, -(2**63)]
    assert evaluate(spark, text.count_text, values) == [
        format(value, ",") for value in values
    ]


def test_parse_timestamp_accepts_only_canonical_iso_format(spark):
    def parse_in_python(value):
        try:
            parsed = datetime.strptime(value, "%Y-%m-%dT%H:%M:%S")
        except ValueError:
            return None
        return parsed if parsed.isoformat() == value else None

    valid = "2024-02-29T23:50:50"
    values = [
        valid[:i] + char + valid[i + 1 :]
        for i in range(20)
        for char in [*"0346 +.Z٣\n", ""]
    ]
    values += ["2024-03-10T02:30:00", "0001-01-01T00:00:00", "9999-12-31T23:59:59"]
    round_trip = from_epoch_seconds(to_epoch_seconds(parse_timestamp("value")))
    assert evaluate(spark, lambda _: round_trip, values) == list(
        map(parse_in_python, values)
    )


def test_master_url_maps_to_same_mode_in_python_and_spark(spark):
    modes = {
        "local": "local",
        "local[*]": "local",
        "local\n": "local",
        "spark://host:7077": "cluster",
        "yarn": "yarn",
        "yarn\n": "other",
        "k8s://host": "other",
        "LOCAL": "other",
        "": "other",
    }
    assert list(map(mode_of, modes)) == list(modes.values())
    assert evaluate(spark, mode_column, list(modes)) == list(modes.values())


@pytest.mark.parametrize(
    ("listed", "expected"),
    [(["uk", "UK", "É"], ["UK", "UK", None, None, None]), ([], [None] * 5)],
)
def test_match_allowed_value_ignores_only_spaces_and_ascii_case(
    spark, listed, expected
):
    values = ["uk", " Uk ", "U\N{KELVIN SIGN}", "UK\t", "é"]
    assert (
        evaluate(spark, lambda column: text.match_allowed_value(column, listed), values)
        == expected
    )


def test_money_sums_are_exact_regardless_of_partitioning(spark):
    rng = random.Random(0)
    cents = [rng.randrange(-(10**6), 10 ** rng.choice([5, 15])) for _ in range(20_000)]
    prices = spark.createDataFrame(
        pa.table({"price": [amount / 100 for amount in cents]})
    )
    totals = {
        prices.repartition(num_partitions)
        .agg(*money.sum_price_components())
        .select(money.total(), money.exact_decimal_total())
        .first()
        for num_partitions in (1, 3, 8)
    }
    unrounded_total = float(sum(Fraction(amount / 100) for amount in cents))
    assert totals == {(unrounded_total, Decimal(sum(cents)) / 100)}


def test_distinct_count_and_id_gaps_at_bitmap_word_and_int64_boundaries(spark):
    ids = [
        -(2**63),
        -(2**63) + 63,
        -(2**62),
        -65,
        -64,
        -1,
        0,
        63,
        127,
        2**63 - 3,
        2**63 - 1,
    ]
    events = make_df(
        spark,
        [make_event(id=id_value, user_id=id_value) for id_value in [*ids, *ids, None]],
    )
    assert compute_rollup(events, ["country"]).first().unique_users == len(ids)
    gaps = [
        (low + 1, high - 1, high - low - 1)
        for low, high in pairwise(ids)
        if high - low > 1
    ]
    assert_rows_equal(find_id_gaps(events), gaps)
