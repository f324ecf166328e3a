"""User journey analysis: sessionization, product transitions and cart conversion."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F

from shoptally.functions.times import (
    SECONDS_PER_DAY,
    from_epoch_seconds,
    time_bucket,
    with_epoch_seconds,
)
from shoptally.operators.skew import HotKeys, LookbackWindow, LookupTable

# A session ends after more than this many seconds of inactivity.
SESSION_GAP_SECONDS = 1_800

_HAS_USER_AND_PRODUCT = "user_id IS NOT NULL AND product_id IS NOT NULL"


def get_product_events(events: DataFrame) -> DataFrame:
    """Return events with a user, a product and a valid timestamp, adding the epoch ``second``."""
    return with_epoch_seconds(events.where(_HAS_USER_AND_PRODUCT))


def sessionize(events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS) -> DataFrame:
    """Return one row per session: a user's consecutive events at most ``gap_seconds`` apart.

    Non-skewed users need a single shuffle. Hot keys are pre-aggregated into time buckets of
    ``gap_seconds``. A bucket cannot span two sessions, so only the buckets need to be sorted.
    """

    def sessionize_by_event(spans: DataFrame) -> DataFrame:
        return _aggregate_sessions(
            spans.withColumn("start", _session_start(gap_seconds))
        )

    def sessionize_by_bucket(spans: DataFrame) -> DataFrame:
        bucketed = spans.withColumn("cell", time_bucket("first", gap_seconds))
        product_totals = bucketed.groupBy("user_id", "cell", "product_id").agg(
            *_span_aggregates()
        )
        bucket_totals = bucketed.groupBy("user_id", "cell").agg(*_span_aggregates())
        session_starts = bucket_totals.select(
            "user_id", "cell", _session_start(gap_seconds).alias("start")
        )
        return _aggregate_sessions(
            LookupTable(session_starts, ["user_id", "cell"]).join(product_totals)
        )

    user_events = events.where("user_id IS NOT NULL")
    return HotKeys(user_events, ["user_id"]).route(
        _events_to_spans(user_events), sessionize_by_event, sessionize_by_bucket
    )


def _events_to_spans(events: DataFrame) -> DataFrame:
    """Convert each event to a span: a partial aggregate from a ``first`` to a ``last`` second."""
    return with_epoch_seconds(events).selectExpr(
        "user_id",
        "product_id",
        "second AS first",
        "second AS last",
        "1L AS events",
        "if(event_type = 'purchase', 1L, 0L) AS purchases",
        "if(event_type = 'purchase', price, NULL) AS purchase_revenue",
    )


def _span_aggregates() -> list[Column]:
    bounds = ["min(first) AS first", "max(last) AS last"]
    sums = [
        f"sum({name}) AS {name}" for name in ("events", "purchases", "purchase_revenue")
    ]
    return [F.expr(expr) for expr in bounds + sums]


def _session_start(gap_seconds: int) -> Column:
    """Return the start of each span's session. Assumes that a user's spans do not overlap."""
    user_window = Window.partitionBy("user_id").orderBy("first")
    is_same_session = F.col("first") - F.lag("last").over(user_window) <= gap_seconds
    new_session_start = F.when(is_same_session, None).otherwise(F.col("first"))
    return F.max(new_session_start).over(user_window)


def _aggregate_sessions(spans: DataFrame) -> DataFrame:
    sessions = spans.groupBy("user_id", "start").agg(
        F.count_distinct("product_id").alias("unique_products"), *_span_aggregates()
    )
    return sessions.select(
        "user_id",
        from_epoch_seconds(F.col("start")).alias("session_start"),
        from_epoch_seconds(F.col("last")).alias("session_end"),
        "events",
        "unique_products",
        "purchases",
        "purchase_revenue",
    )


def get_product_transitions(
    events: DataFrame, gap_seconds: int = SESSION_GAP_SECONDS
) -> DataFrame:
    """Return one row per direct user transition from product ``source`` to a different ``target``.

    Events are ordered by time, then product. The two events must be at most ``gap_seconds`` apart.
    """

    def build_lag_columns(window: WindowSpec) -> dict[str, Column]:
        return {
            "source": F.lag("product_id").over(window),
            "left_at": F.lag("second").over(window),
        }

    interactions = get_product_events(events).select("user_id", "second", "product_id")
    lag_window = LookbackWindow(
        ["user_id"], ["second", "product_id"], 1, build_lag_columns
    )
    hot_keys = HotKeys(events.where(_HAS_USER_AND_PRODUCT), ["user_id"])
    # Duplicates never form a transition, so deduplicate only hot keys, which could overload a task.
    lagged = hot_keys.route(
        interactions, lag_window.by_key, lambda df: lag_window.by_range(df.distinct())
    )
    return lagged.where(
        f"source != product_id AND second - left_at <= {gap_seconds}"
    ).selectExpr("user_id", "second", "source", "product_id AS target")


def get_cart_additions(
    events: DataFrame, columns: Sequence[str] = ("price",)
) -> DataFrame:
    """Deduplicate cart additions by user, product and second, taking the max of each column."""
    cart_events = get_product_events(events.where("event_type = 'add_to_cart'"))
    max_values = [F.max(name).alias(name) for name in columns]
    return cart_events.groupBy("user_id", "product_id", "second").agg(*max_values)


def get_purchases(events: DataFrame) -> DataFrame:
    """Return the user, product and epoch second of each purchase."""
    purchases = get_product_events(events.where("event_type = 'purchase'"))
    return purchases.select("user_id", "product_id", "second")


def mark_purchased(cart_additions: DataFrame, purchases: DataFrame) -> DataFrame:
    """Add ``purchased``: whether the user bought the product within the next 24 hours, inclusive.

    Only two purchases matter: the last on the calendar day of the cart addition and the first on
    the next day. This turns a range join into an equi-join with at most one match per addition.
    """
    join_keys = ["user_id", "product_id", "day"]
    exploded = purchases.withColumn("back", F.explode(F.lit([0, 1])))
    purchase_bounds = (
        exploded.withColumn(
            "day", time_bucket("second", SECONDS_PER_DAY) - F.col("back")
        )
        .groupBy(*join_keys)
        .agg(
            F.expr("max(if(back = 0, second, NULL)) AS last_today"),
            F.expr("min(if(back = 1, second, NULL)) AS first_tomorrow"),
        )
    )
    joined = cart_additions.withColumn(
        "day", time_bucket("second", SECONDS_PER_DAY)
    ).join(purchase_bounds, join_keys, "left")
    within_day = f"last_today >= second OR first_tomorrow <= second + {SECONDS_PER_DAY}"
    return joined.selectExpr(
        *cart_additions.columns, f"coalesce({within_day}, false) AS purchased"
    )
