"""Per-user anomaly scores for detecting bots and shared accounts."""

from pyspark.sql import Column, DataFrame, WindowSpec
from pyspark.sql import functions as F

from shoptally.functions.times import (
    SECONDS_PER_HOUR,
    to_epoch_seconds,
    parse_timestamp,
    with_epoch_seconds,
)
from shoptally.operators.skew import HotKeys, LookbackWindow, LookupTable
from shoptally.sources.storage import materialize

# Maps each signal to its SQL expression and the minimum scale for its z-score. Ratios are smoothed
# by adding 10 to the denominator, so that users with very few events do not look like outliers.
SIGNALS = {
    "volume": ("ln(events)", 0.5),
    "burst": ("ln(1 + peak_hour_events)", 0.5),
    "always_on": ("ln(1 + active_hours)", 0.5),
    "many_countries": ("events_abroad / (events + 10)", 0.1),
    "one_action": ("main_action_events / (events + 10)", 0.1),
    "fixed_pace": ("steady_steps / (events + 10)", 0.05),
    "bulk_buying": ("purchases / (events + 10)", 0.07),
}

# Users scoring above this threshold are flagged as anomalous.
ANOMALY_THRESHOLD = 5.0

_QUARTILES = [0.25, 0.5, 0.75]
# The interquartile range of a normal distribution, in standard deviations.
_NORMAL_IQR = 1.349


def user_behaviour(events: DataFrame) -> DataFrame:
    """Compute per-user counts for the signals, pre-aggregating hot users before each shuffle."""
    user_events = events.where("user_id IS NOT NULL").withColumn(
        "hour", F.floor(to_epoch_seconds(parse_timestamp()) / SECONDS_PER_HOUR)
    )
    dimensions = ("hour", "country", "event_type")
    counts = user_events.groupingSets(
        [["user_id", dim] for dim in dimensions], "user_id", *dimensions
    ).agg(F.expr("count(*) AS size"), F.expr("grouping(hour) = 0 AS by_hour"))

    def max_count_sql(dim: str) -> str:
        return f"max(if({dim} IS NULL, 0, size))"

    user_stats = counts.groupBy("user_id").agg(
        F.expr("sum(if(by_hour, size, 0)) AS events"),
        F.expr("count(hour) AS active_hours"),
        F.expr(f"{max_count_sql('hour')} AS peak_hour_events"),
        F.expr(
            f"sum(if(country IS NULL, 0, size)) - {max_count_sql('country')} AS events_abroad"
        ),
        F.expr(f"{max_count_sql('event_type')} AS main_action_events"),
        F.expr("sum(if(event_type = 'purchase', size, 0)) AS purchases"),
    )
    return user_stats.join(
        _count_regular_intervals(user_events), "user_id", "left"
    ).fillna(0, "steady_steps")


def _count_regular_intervals(events: DataFrame) -> DataFrame:
    """Count each user's event intervals that match the previous one within 1 second plus 2%."""

    def interval_columns(window_spec: WindowSpec) -> dict[str, Column]:
        lag_1, lag_2 = (F.lag("second", offset).over(window_spec) for offset in (1, 2))
        return {"pause": F.col("second") - lag_1, "last_pause": lag_1 - lag_2}

    window = LookbackWindow(["user_id"], ["second"], 2, interval_columns)
    intervals = HotKeys(events, ["user_id"]).route(
        with_epoch_seconds(events).select("user_id", "second"),
        ordinary=lambda df: window.by_key(df.repartition("user_id").distinct()),
        busy=lambda df: window.by_range(df.distinct()),
    )
    regular_intervals = intervals.where("abs(pause - last_pause) <= 1 + 0.02 * pause")
    return regular_intervals.groupBy("user_id").agg(F.count("*").alias("steady_steps"))


def score_users(events: DataFrame, threshold: float = ANOMALY_THRESHOLD) -> DataFrame:
    """Return user stats with a ``score``, the top signal as ``reason`` and an ``unusual`` flag.

    Each signal becomes a robust z-score, clipped at 0. The median and scale come from the
    quartiles, so outliers do not distort them. The score is the L2 norm of the z-scores. A user at
    or below the median on every signal gets a score of 0 and a null reason.
    """
    user_stats = materialize(user_behaviour(events))
    z_scores = _robust_z_scores(user_stats)
    score = F.sqrt(sum(z_score**2 for z_score in z_scores.values()))
    signal_structs = (
        F.struct(z_score.alias("excess"), F.lit(name).alias("name"))
        for name, z_score in z_scores.items()
    )
    reason = F.when(F.col("score") > 0, F.greatest(*signal_structs)["name"])
    scored = user_stats.withColumn("score", score)
    return scored.withColumns({"reason": reason, "unusual": F.col("score") > threshold})


def _robust_z_scores(user_stats: DataFrame) -> dict[str, Column]:
    """Build a z-score column for each signal from its median and IQR, clipped at 0."""
    signal_cols = {name: F.expr(sql) for name, (sql, _) in SIGNALS.items()}
    quartiles = user_stats.agg(
        *(
            F.percentile_approx(col, _QUARTILES).alias(name)
            for name, col in signal_cols.items()
        )
    ).first()
    z_scores = {}
    for name, (_, min_scale) in SIGNALS.items():
        q1, median, q3 = quartiles[name] or (0.0, 0.0, 0.0)
        scale = max((q3 - q1) / _NORMAL_IQR, min_scale)
        z_scores[name] = F.greatest((signal_cols[name] - median) / scale, F.lit(0.0))
    return z_scores


def drop_anomalous_users(
    events: DataFrame, threshold: float = ANOMALY_THRESHOLD
) -> DataFrame:
    """Drop events from anomalous users, keeping events with a null ``user_id``."""
    anomalous_users = score_users(events, threshold).where("unusual").select("user_id")
    return (
        LookupTable(anomalous_users, ["user_id"])
        .join(events, "left_anti")
        .select(*events.columns)
    )
