"""Daily rollups. Window partitions hold one row per day, so the date range bounds their size."""

from collections.abc import Sequence
from datetime import date, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.times import parse_date, with_event_day
from shoptally.operators.rollup import compute_rollup

BASELINE_WEEKS = 4


def compute_daily_rollup(events: DataFrame) -> DataFrame:
    """Compute the daily country rollup with a week-over-week revenue ratio.

    Events without a valid timestamp are grouped under a null day. The ratio is null if either
    day's revenue is missing, and 0 if the earlier revenue is less than half a cent from zero.
    """
    daily = compute_rollup(
        events.withColumn("event_day", parse_date()), ["event_day", "country"]
    )
    window = Window.partitionBy("country").orderBy(F.unix_date("event_day"))
    prior_week = window.rangeBetween(-7, -7)
    return daily.withColumn("earlier", F.max("revenue").over(prior_week)).selectExpr(
        *daily.columns,
        """CASE WHEN event_day IS NULL OR revenue IS NULL THEN NULL
                WHEN abs(earlier) < 0.005D THEN 0D
                ELSE revenue / earlier END AS week_ratio""",
    )


def count_daily_events(
    events: DataFrame, countries: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Count events per given country and day over an inclusive date range, zero-filling gaps."""
    with_day = with_event_day(events.where(F.col("country").isin(list(countries))))
    observed = with_day.where(
        F.col("event_day").between(start_date, end_date)
    ).selectExpr("country", "event_day", "1L AS events")
    date_spine = events.sparkSession.range(
        0, (end_date - start_date).days + 1, 1, 1
    ).select(
        F.explode(F.lit(list(countries)).cast("array<string>")).alias("country"),
        F.expr(f"date_add(DATE '{start_date}', int(id)) AS event_day"),
        F.expr("0L AS events"),
    )
    grouped = observed.unionByName(date_spine).groupBy("country", "event_day")
    return grouped.agg(F.sum("events").alias("events"))


def detect_volume_anomalies(
    events: DataFrame, countries: Sequence[str], start_date: date, end_date: date
) -> DataFrame:
    """Compare each country's daily count with the same-weekday median of the prior four weeks.

    ``alert`` is ``high`` above twice that baseline, ``low`` below half of it, else ``normal``.
    """
    counts = count_daily_events(
        events, countries, start_date - timedelta(weeks=BASELINE_WEEKS), end_date
    )
    weekday_window = Window.partitionBy("country", F.weekday("event_day")).orderBy(
        "event_day"
    )
    baseline = F.percentile("events", 0.5).over(
        weekday_window.rowsBetween(-BASELINE_WEEKS, -1)
    )
    alert = """CASE WHEN events > 2 * baseline THEN 'high'
                    WHEN events < baseline / 2 THEN 'low' ELSE 'normal' END"""
    classified = counts.withColumn("baseline", baseline).withColumn(
        "alert", F.expr(alert)
    )
    return classified.where(F.col("event_day") >= start_date)
