"""Exact distinct user counts across periods and categories, where rollups are not additive."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.times import with_event_day


def rolling_active_users(
    events: DataFrame, window_days: Sequence[int] = (7, 30)
) -> DataFrame:
    """Count daily and trailing-window distinct users for each country and active day.

    An active day counts a user until the window expires or their next active day, whichever comes
    first. Each user-day therefore emits one increment, plus one decrement per window length, and a
    running sum by date gives the counts. This avoids exploding each row into every window that
    contains it.
    """
    user_events = with_event_day(events.where("user_id IS NOT NULL"))
    user_days = user_events.select("country", "user_id", "event_day").distinct()
    user_window = Window.partitionBy("country", "user_id").orderBy("event_day")
    delta_exprs = ["struct(event_day AS day, 0 AS leaves)"] + [
        f"struct(least(next_day, date_add(event_day, {length})) AS day, {length} AS leaves)"
        for length in window_days
    ]
    deltas = user_days.withColumn(
        "next_day", F.lead("event_day").over(user_window)
    ).selectExpr("country", f"inline(array({', '.join(delta_exprs)}))")
    daily_deltas = deltas.groupBy("country", F.col("day").alias("event_day")).agg(
        F.expr("count_if(leaves = 0) AS users_1d"),
        *(
            F.expr(f"count_if(leaves = 0) - count_if(leaves = {n}) AS users_{n}d")
            for n in window_days
        ),
    )
    cumulative_window = Window.partitionBy("country").orderBy("event_day")
    running_totals = {
        f"users_{n}d": F.sum(f"users_{n}d").over(cumulative_window) for n in window_days
    }
    return daily_deltas.withColumns(running_totals).where("users_1d > 0")


def cohort_retention(events: DataFrame) -> DataFrame:
    """Compute monthly retention for cohorts defined by each user's first active month.

    Activity is deduplicated to one row per user and month before the shuffle, so the number of
    months bounds every window partition. Months in which a cohort has no activity are omitted.
    """
    user_events = with_event_day(events.where("user_id IS NOT NULL"))
    user_months = user_events.select(
        "user_id", F.trunc("event_day", "month").alias("month")
    ).distinct()
    with_cohort = user_months.withColumn(
        "cohort_month", F.min("month").over(Window.partitionBy("user_id"))
    )
    months_later = F.expr("int(months_between(month, cohort_month)) AS months_later")
    counts = with_cohort.groupBy("cohort_month", months_later).agg(
        F.expr("count(*) AS active_users")
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_month"))
    with_cohort_size = counts.withColumn("cohort_users", cohort_users)
    return with_cohort_size.withColumn(
        "retained_share", F.expr("active_users / cohort_users")
    )


def category_overlap(events: DataFrame) -> DataFrame:
    """Count shared and exclusive users for each pair of categories with a user in common.

    Users are first grouped by their category set, whose size is bounded by the number of categories
    even for hot users. Pairs are then generated per distinct set rather than per user, so their
    number does not grow with the log. Repartitioning spreads large sets across tasks.
    """
    valid_events = events.where("user_id IS NOT NULL AND category IS NOT NULL")
    users = valid_events.groupBy("user_id").agg(
        F.expr("sort_array(collect_set(category)) AS categories")
    )
    category_sets = users.groupBy("categories").count()
    pairs = (
        category_sets.selectExpr("*", "posexplode(categories) AS (index, category_a)")
        .repartition("category_a", "categories")
        .selectExpr(
            "*", "explode(slice(categories, index + 1, size(categories))) AS category_b"
        )
        .groupBy("category_a", "category_b")
        .agg(F.sum("count").alias("both_users"))
    )
    # A category's self-pair counts all its users, so the partition maximum is the category total.
    exclusive_counts = {
        f"only_{side}": F.max("both_users").over(Window.partitionBy(f"category_{side}"))
        - F.col("both_users")
        for side in "ab"
    }
    return (
        pairs.withColumns(exclusive_counts)
        .where("category_a != category_b")
        .selectExpr("*", "both_users / (both_users + only_a + only_b) AS overlap_share")
    )
