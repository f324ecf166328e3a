"""Product and user history from the event log: price periods and forward-filling of nulls.

Both first aggregate the log to one narrow row per key and second. Non-skewed keys then need no
further shuffle, and the timelines of hot keys are range-partitioned.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.times import (
    from_epoch_seconds,
    to_epoch_seconds,
    parse_timestamp,
    with_epoch_seconds,
)
from shoptally.operators.sizing import compute_task_count, scoped_parallelism
from shoptally.operators.skew import (
    HotKeys,
    LookbackWindow,
    LookupTable,
    CumulativeWindow,
    Transform,
)
from shoptally.schemas import EVENT_COLUMNS

# Maps each key column to the columns that are forward-filled from that key's history.
FILL_COLUMNS_BY_KEY = {"product_id": ("category", "price"), "user_id": ("country",)}


def price_periods(events: DataFrame) -> DataFrame:
    """Return one row per product and period of unchanged price (SCD Type 2).

    If a second has several prices, the highest is used. A period runs from ``valid_from`` to the
    start of the next one (null for the last), and ``events`` counts its rows with a price.
    """
    keys = ["product_id"]
    priced_events = events.dropna(subset=[*keys, "price"])
    lag_window = LookbackWindow(
        keys, ["second"], 1, lambda w: {"previous_price": F.lag("price").over(w)}
    )
    price_change_time = F.expr("if(price <=> previous_price, NULL, second)")
    start_window = CumulativeWindow(
        keys, ["second"], maxima={"start": price_change_time}
    )
    end_window = LookbackWindow(
        keys, [F.desc("start")], 1, lambda w: {"end": F.lag("start").over(w)}
    )

    def aggregate_by_second(df: DataFrame) -> DataFrame:
        grouped = df.groupBy(*keys, "second")
        return grouped.agg(F.expr("max(price) AS price"), F.expr("count(*) AS events"))

    def aggregate_periods(df: DataFrame) -> DataFrame:
        return df.groupBy(*keys, "start").agg(
            F.expr("max(price) AS price"),
            F.expr("max(if(second = start, previous_price, NULL)) AS previous_price"),
            F.expr("sum(events) AS events"),
        )

    def process_regular_keys(df: DataFrame) -> DataFrame:
        return end_window.by_key(
            aggregate_periods(
                start_window.by_key(lag_window.by_key(aggregate_by_second(df)))
            )
        )

    def process_hot_keys(df: DataFrame) -> DataFrame:
        return end_window.by_range(
            aggregate_periods(
                start_window.by_range(lag_window.by_range(aggregate_by_second(df)))
            )
        )

    return _apply_with_skew_handling(
        priced_events, "product_id", ["price"], process_regular_keys, process_hot_keys
    ).select(
        *keys,
        from_epoch_seconds(F.col("start")).alias("valid_from"),
        from_epoch_seconds(F.col("end")).alias("valid_to"),
        "price",
        "previous_price",
        "events",
    )


def fill_missing(events: DataFrame) -> DataFrame:
    """Forward-fill nulls in ``FILL_COLUMNS_BY_KEY`` with the latest value as of each row's time.

    Ties go to the greatest value. A null remains if the row has no valid timestamp or no value is
    available. ``filled_columns`` lists the filled columns. Complete rows are never shuffled.
    """
    fill_columns = [
        name
        for name in EVENT_COLUMNS
        if any(name in cols for cols in FILL_COLUMNS_BY_KEY.values())
    ]
    incomplete = events.where(_has_any_null(fill_columns)).withColumn(
        "second", to_epoch_seconds(parse_timestamp())
    )
    for key, columns in FILL_COLUMNS_BY_KEY.items():
        incomplete = LookupTable(
            _get_latest_values(events, key, columns), [key, "second"]
        ).join(incomplete, "left")

    filled_names = (
        F.expr(f"if({n} IS NULL AND latest_{n} IS NOT NULL, '{n}', NULL)")
        for n in fill_columns
    )
    filled_values = {name: F.coalesce(name, f"latest_{name}") for name in fill_columns}
    filled = incomplete.withColumns(
        filled_values | {"filled_columns": F.concat_ws(",", *filled_names)}
    )
    complete = events.where(~_has_any_null(fill_columns)).selectExpr(
        *EVENT_COLUMNS, "'' AS filled_columns"
    )
    return complete.union(filled.select(*complete.columns))


def _get_latest_values(
    events: DataFrame, key: str, columns: Sequence[str]
) -> DataFrame:
    """Return the latest non-null values as ``latest_<column>`` for each key and second with a null."""
    observations = {
        name: F.nvl2(name, F.struct("second", name), F.lit(None)) for name in columns
    }
    latest_window = CumulativeWindow(
        [key],
        ["second"],
        maxima={f"latest_{name}": col for name, col in observations.items()},
    )

    def aggregate_by_second(df: DataFrame) -> DataFrame:
        max_values = (F.max(name).alias(name) for name in columns)
        needs_fill = F.bool_or(_has_any_null(columns)).alias("wanted")
        return df.groupBy(key, "second").agg(*max_values, needs_fill)

    history = _apply_with_skew_handling(
        events.dropna(subset=key),
        key,
        columns,
        ordinary=lambda df: latest_window.by_key(aggregate_by_second(df)),
        busy=lambda df: latest_window.by_range(aggregate_by_second(df)),
    )
    latest_values = (f"latest_{name}.{name} AS latest_{name}" for name in columns)
    return history.where("wanted").selectExpr(key, "second", *latest_values)


def _apply_with_skew_handling(
    events: DataFrame,
    key: str,
    columns: Sequence[str],
    ordinary: Transform,
    busy: Transform,
) -> DataFrame:
    """Transform the key, ``second`` and ``columns`` of timestamped events in bounded-size tasks.

    ``busy`` handles hot keys. ``ordinary`` handles the rest, with each key in a single partition.
    """
    num_partitions = compute_task_count(events.sparkSession, events.count())

    def process_hot_keys(df: DataFrame) -> DataFrame:
        with scoped_parallelism(df):
            return busy(df)

    return HotKeys(events, [key]).route(
        with_epoch_seconds(events).select(key, "second", *columns),
        ordinary=lambda df: ordinary(df.repartition(num_partitions, key)),
        busy=process_hot_keys,
    )


def _has_any_null(columns: Sequence[str]) -> Column:
    return F.expr(" OR ".join(f"{name} IS NULL" for name in columns))
