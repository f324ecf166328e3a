"""Rollups of event count, exact distinct users, revenue and average price per key."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions import money
from shoptally.functions.text import match_allowed_value
from shoptally.functions.times import parse_timestamp
from shoptally.operators.skew import LookupTable
from shoptally.operators.summary import (
    finalize_summary,
    summary_merge_aggregates,
    summarize,
)
from shoptally.schemas import DIMENSIONS, EVENT_COLUMNS
from shoptally.sources.tables import AllowedValues

PREVIEW_ROWS = 20
DIMENSION_KEYS = ("dimension", "group_key")


def compute_rollup(
    events: DataFrame,
    keys: Sequence[str],
    counters: Sequence[str] = (),
    in_cents: bool = False,
) -> DataFrame:
    """Aggregate the four measures per key across all event types, including null keys."""
    return finalize_summary(summarize(events, keys, counters), keys, counters, in_cents)


def explode_dimensions(events: DataFrame) -> DataFrame:
    """Unpivot each event into a country row and a category row so one scan feeds both rollups."""
    return events.unpivot(["user_id", "price"], list(DIMENSIONS), *DIMENSION_KEYS)


def finalize_dimension_rollups(summary: DataFrame) -> DataFrame:
    """Finalize a summary of ``explode_dimensions`` rows. ``avg_price`` is set only for countries."""
    avg_price = F.expr("if(dimension = 'country', avg_price, NULL)")
    return finalize_summary(summary, DIMENSION_KEYS).withColumn("avg_price", avg_price)


def compute_dimension_rollups(events: DataFrame) -> DataFrame:
    """Compute the country and category rollups as one table keyed by dimension and group_key."""
    return finalize_dimension_rollups(
        summarize(explode_dimensions(events), DIMENSION_KEYS)
    )


def select_dimension(rollups: DataFrame, dimension: str) -> DataFrame:
    """Select one dimension from ``compute_dimension_rollups`` and name the key column after it."""
    df = rollups.where(F.col("dimension") == dimension).drop("dimension")
    df = df.withColumnRenamed("group_key", dimension)
    return df if dimension == "country" else df.drop("avg_price")


def top_n_per_group(
    df: DataFrame, group_column: str, order_by: Sequence[Column | str], limit: int
) -> DataFrame:
    """Return the first ``limit`` rows of each group, with the row number in ``place``.

    Spark applies the limit in every task before the shuffle, so no task receives a whole group.
    """
    row_number = F.row_number().over(
        Window.partitionBy(group_column).orderBy(*order_by)
    )
    other_columns = [name for name in df.columns if name != group_column]
    return df.select(group_column, row_number.alias("place"), *other_columns).where(
        f"place <= {limit}"
    )


def preview_rollups(rollups: DataFrame, limit: int = PREVIEW_ROWS) -> DataFrame:
    """Return the first ``limit`` rows of each dimension rollup, ordered by key with nulls first."""
    return top_n_per_group(rollups, "dimension", ["group_key"], limit)


def compute_cube(events: DataFrame) -> DataFrame:
    """Compute the country-by-category cube with subtotals and a grand total, labelled by ``grain``.

    The log is aggregated once at the finest grain; only that summary is expanded to grouping sets.
    """
    base_summary = summarize(events, DIMENSIONS)
    grouping_sets = [[*DIMENSIONS], ["country"], ["category"], []]
    grain = """CASE WHEN grouping(country) = 1 AND grouping(category) = 1 THEN 'total'
                    WHEN grouping(country) = 1 THEN 'category'
                    WHEN grouping(category) = 1 THEN 'country' ELSE 'both' END"""
    summary = base_summary.groupingSets(
        [[*grouping_set, "user_word"] for grouping_set in grouping_sets],
        *DIMENSIONS,
        "user_word",
    ).agg(F.expr(f"{grain} AS grain"), *summary_merge_aggregates())
    zero_total = events.sparkSession.sql("SELECT 'total' AS grain, 0L AS events")
    return finalize_summary(
        summary.unionByName(zero_total, allowMissingColumns=True),
        ["grain", *DIMENSIONS],
    )


def compute_normalized_rollups(
    events: DataFrame, allowed_values: AllowedValues
) -> DataFrame:
    """Compute both rollups with keys normalized to their allowed value, or to null if unmatched.

    Matching ignores surrounding spaces and ASCII case; ``repaired_rows`` counts the corrected rows.
    """
    country, category = (
        match_allowed_value(F.col("group_key"), allowed_values[name])
        for name in DIMENSIONS
    )
    normalized_key = F.when(F.col("dimension") == "country", country).otherwise(
        category
    )
    normalized = (
        explode_dimensions(events)
        .withColumn("clean_key", normalized_key)
        .withColumns(
            {
                "group_key": F.col("clean_key"),
                "repaired_rows": F.expr("if(clean_key != group_key, 1L, 0L)"),
            }
        )
    )
    return compute_rollup(normalized, DIMENSION_KEYS, ["repaired_rows"]).drop(
        "avg_price"
    )


def compute_user_rollup(events: DataFrame) -> DataFrame:
    """Aggregate activity and spending per user. The first shuffle spreads hot keys by product."""
    return (
        events.withColumn("time", parse_timestamp())
        .groupBy("user_id")
        .agg(
            F.expr("count(*) AS events"),
            F.expr("count(DISTINCT product_id) AS unique_products"),
            F.expr("count_if(event_type = 'purchase') AS purchases"),
            F.expr("sum(price) AS revenue"),
            F.expr("sum(price) / nullif(count(price), 0) AS avg_price"),
            F.expr("min(time) AS first_time"),
            F.expr("max(time) AS last_time"),
        )
    )


def compute_purchase_revenue(events: DataFrame) -> DataFrame:
    """Compute revenue per country and category from distinct purchase rows, exact to the cent."""
    purchases = (
        events.where("event_type = 'purchase'").select(*EVENT_COLUMNS).distinct()
    )
    flagged = purchases.withColumn("unpriced", F.expr("if(price IS NULL, 1L, 0L)"))
    return compute_rollup(flagged, DIMENSIONS, ["unpriced"], in_cents=True).selectExpr(
        *DIMENSIONS,
        "events AS purchases",
        "unique_users AS buyers",
        "unpriced",
        "revenue",
    )


def get_top_products(events: DataFrame, limit: int = 10) -> DataFrame:
    """Return the top products by revenue in each category, breaking ties by lowest product id.

    Counting distinct users for every product would shuffle about as many rows as the log has, so
    products are ranked by revenue first and the full rollup is computed only for the top ones.
    """
    keys = ["category", "product_id"]

    def select_top_by_revenue(products: DataFrame) -> DataFrame:
        priced_products = products.where("revenue IS NOT NULL")
        return top_n_per_group(
            priced_products, "category", [F.desc("revenue"), "product_id"], limit
        )

    product_events = events.where("product_id IS NOT NULL")
    price_sums = product_events.groupBy(*keys).agg(*money.sum_price_components())
    revenues = price_sums.select(*keys, money.exact_decimal_total().alias("revenue"))
    top_product_ids = LookupTable(
        select_top_by_revenue(revenues).select("product_id"), ["product_id"]
    )
    return select_top_by_revenue(
        compute_rollup(
            top_product_ids.join(product_events, "left_semi"), keys, in_cents=True
        ).drop("avg_price")
    )
