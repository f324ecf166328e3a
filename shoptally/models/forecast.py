"""Forecast each country's daily events from its trend and shop-wide weekly seasonality.

All windows run over one row per country and day, so the date range bounds their size.
"""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Half-life of the exponential decay that weights past weeks in the trend fit.
_HALF_LIFE_WEEKS = 13

# Growth is extrapolated at this fraction of its past rate, since it rarely persists in full.
_TREND_DAMPING = 0.5


def forecast_days(daily_counts: DataFrame, start_date: date) -> DataFrame:
    """Return the days from ``start_date`` onwards with a ``forecast`` fitted only on earlier days.

    ``daily_counts`` must have ``events`` for every country and day, including zeros. All countries
    share one seasonal factor per weekday. A country's trend is a linear fit to all its weekly
    levels, weighted towards recent weeks. Factors and levels are medians, so they are robust to
    promotion days and missing data loads.
    """
    week = F.floor(F.datediff("event_day", F.lit(start_date)) / 7)
    days = daily_counts.withColumn("week", week).withColumn(
        "known", F.expr("if(week < 0, events, NULL)")
    )
    future_days = _with_trend(_with_weekday_factor(days)).where("week >= 0")
    return future_days.selectExpr(
        *daily_counts.columns, "greatest(trend * factor, 0D) AS forecast"
    )


def _with_weekday_factor(days: DataFrame) -> DataFrame:
    """Add ``factor``: the median ratio of the weekday's events to the mean of its week."""
    week_window = Window.partitionBy("week")
    day_window = week_window.orderBy("event_day").rangeBetween(0, 0)
    lift = F.try_divide(
        F.avg("known").over(day_window), F.avg("known").over(week_window)
    )
    median_lift = F.median("lift").over(Window.partitionBy(F.weekday("event_day")))
    return days.withColumn("lift", lift).withColumn(
        "factor", F.coalesce(median_lift, F.lit(1.0))
    )


def _with_trend(days: DataFrame) -> DataFrame:
    """Add ``trend``: the country's expected level that week, before applying the weekday factor."""
    country_window = Window.partitionBy("country")
    week_window = country_window.orderBy("week").rangeBetween(0, 0)
    level = F.percentile(F.try_divide("known", "factor"), 0.5).over(week_window)
    weight = F.expr(f"nvl2(level, pow(2, week / {_HALF_LIFE_WEEKS}), NULL)")
    terms = {"x": "week", "y": "level", "xx": "week * week", "xy": "week * level"}
    weighted_means = {
        name: F.sum(weight * F.expr(term)).over(country_window)
        / F.sum(weight).over(country_window)
        for name, term in terms.items()
    }
    slope = F.expr("if(xx - x * x > 1e-9, (xy - x * y) / (xx - x * x), 0)")
    trend = F.col("y") + slope * (_TREND_DAMPING * F.col("week") - F.col("x"))
    return (
        days.withColumn("level", level)
        .withColumns(weighted_means)
        .withColumn("trend", trend)
    )
