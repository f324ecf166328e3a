"""Time-ordered conversion funnel from view to click, cart and purchase.

A journey is one user's events for one product in one category. Three timestamps determine the stage
it reaches: ``click`` (the first click at or after the first view), ``cart`` (the last add-to-cart)
and ``paid_cart`` (the last add-to-cart at or before the last purchase). All are min/max aggregates,
so no sort is needed.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.functions.text import exact_text
from shoptally.functions.times import with_epoch_seconds
from shoptally.operators.skew import LookupTable
from shoptally.operators.summary import sums
from shoptally.schemas import EVENT_TYPES
from shoptally.sources.storage import materialize

STAGES = ("viewed", "clicked", "carted", "purchased")

_JOURNEY_KEYS = ("category", "user_id", "product_id")
_JOURNEY_BOUND_COLUMNS = ("first_view", "last_purchase")


def compute_funnel(events: DataFrame) -> DataFrame:
    """Compute the number of journeys reaching each stage and the conversion rate, per category.

    One aggregation resolves nearly all journeys. Only ambiguous ones need a second pass.
    """
    valid_events = events.dropna(subset=["user_id", "product_id"])
    funnel_events = valid_events.where(F.col("event_type").isin(*EVENT_TYPES))
    first_pass = materialize(_count_stages_from_time_bounds(funnel_events))
    resolved = first_pass.where("user_id IS NULL").select("category", *STAGES)
    ambiguous = first_pass.where("user_id IS NOT NULL")
    counts = resolved.unionByName(_count_stages_from_events(funnel_events, ambiguous))
    totals = counts.groupBy("category").agg(*sums(STAGES))
    return totals.withColumn("conversion_rate", F.expr("purchased / viewed"))


def _count_stages_from_time_bounds(events: DataFrame) -> DataFrame:
    """Compute stage counts per category from each journey's first and last time per event type.

    A journey is ambiguous if it has clicks on both sides of the first view, or add-to-carts on both
    sides of the last purchase. It then gets its own row, with its user, product and time bounds.
    """
    journeys = (
        with_epoch_seconds(events)
        .groupBy(*_JOURNEY_KEYS)
        .agg(
            F.min(_event_time_if("view")).alias("first_view"),
            F.min(_event_time_if("click")).alias("first_click"),
            F.max(_event_time_if("click")).alias("last_click"),
            F.min(_event_time_if("add_to_cart")).alias("first_cart"),
            F.max(_event_time_if("add_to_cart")).alias("cart"),
            F.max(_event_time_if("purchase")).alias("last_purchase"),
        )
    )
    is_ambiguous = """first_click < first_view AND first_view <= last_click
        OR first_cart <= last_purchase AND last_purchase < cart"""
    journey_columns = ["user_id", "product_id", *_JOURNEY_BOUND_COLUMNS]
    stage_times = journeys.where("first_view IS NOT NULL").selectExpr(
        "category",
        *(f"if({is_ambiguous}, {name}, NULL) AS {name}" for name in journey_columns),
        "if(first_click >= first_view, first_click, NULL) AS click",
        "cart",
        "if(cart <= last_purchase, cart, NULL) AS paid_cart",
    )
    return stage_times.groupBy("category", *journey_columns).agg(*_stage_counts())


def _count_stages_from_events(events: DataFrame, journeys: DataFrame) -> DataFrame:
    """Compute stage counts per category for the given journeys, using their known time bounds."""
    category = exact_text("category").alias("category_text")
    join_keys = ["user_id", "product_id", "category_text"]
    bounds = LookupTable(
        journeys.select("user_id", "product_id", category, *_JOURNEY_BOUND_COLUMNS),
        join_keys,
    )
    stage_times = (
        with_epoch_seconds(bounds.join(events.select("*", category)))
        .groupBy(*_JOURNEY_KEYS)
        .agg(
            F.min(_event_time_if("click", "second >= first_view")).alias("click"),
            F.max(_event_time_if("add_to_cart")).alias("cart"),
            F.max(_event_time_if("add_to_cart", "second <= last_purchase")).alias(
                "paid_cart"
            ),
        )
    )
    return stage_times.groupBy("category").agg(*_stage_counts())


def _event_time_if(event_type: str, condition: str = "true") -> Column:
    return F.expr(f"if(event_type = '{event_type}' AND {condition}, second, NULL)")


def _stage_counts() -> list[Column]:
    count_exprs = (
        "count(*)",
        "count(click)",
        "count_if(click <= cart)",
        "count_if(click <= paid_cart)",
    )
    return [F.expr(sql).alias(stage) for sql, stage in zip(count_exprs, STAGES)]
