"""Event time helpers. Timestamps are timezone-naive, so the session time zone has no effect."""

from collections.abc import Collection
from datetime import date, datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SECONDS_PER_HOUR = 3_600
SECONDS_PER_DAY = 86_400

_TIMESTAMP_PATTERN = r"^(?!0000)\d{4}-\d\d-\d\dT\d\d:\d\d:\d\d\z"
_EPOCH = datetime(1970, 1, 1)


def time_literal(moment: datetime) -> Column:
    """Build a ``TIMESTAMP_NTZ`` literal; ``lit`` would apply the system time zone."""
    return F.expr(f"TIMESTAMP_NTZ '{moment}'")


def day_literal(day: date) -> Column:
    """Build a date literal; ``lit`` fails on or shifts some dates before the Gregorian cutover."""
    return F.expr(f"DATE '{day}'")


def parse_timestamp(time_col: str = "event_time") -> Column:
    """Parse a timestamp formatted exactly as yyyy-MM-ddTHH:mm:ss; return null for anything else.

    A regex check plus a cast costs less than half as much as parsing with a format string.
    """
    text = F.col(time_col)
    return F.when(text.rlike(_TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz"))


def parse_date(time_col: str = "event_time") -> Column:
    """Return the date of a timestamp string, or null if it is invalid."""
    return parse_timestamp(time_col).cast("date")


def to_epoch_seconds(timestamp: Column) -> Column:
    """Convert a timezone-naive timestamp to whole seconds since the epoch."""
    return (timestamp - time_literal(_EPOCH)).cast("long")


def from_epoch_seconds(seconds: Column) -> Column:
    """Convert seconds since the epoch to a timezone-naive timestamp."""
    return time_literal(_EPOCH) + seconds * F.expr("INTERVAL 1 SECOND")


def datetime_to_epoch_seconds(moment: datetime) -> int:
    """Convert a naive Python datetime to epoch seconds, like ``to_epoch_seconds``."""
    return int((moment - _EPOCH).total_seconds())


def time_bucket(seconds_col: str, bucket_seconds: int) -> Column:
    """Return the bucket index for a column of seconds, using buckets of ``bucket_seconds``."""
    return F.floor(F.col(seconds_col) / bucket_seconds)


def with_non_null_column(df: DataFrame, name: str, expr: Column) -> DataFrame:
    """Add a column that is expensive to compute and keep the rows where it is not null.

    A plain filter would be pushed below the projection and evaluate the expression a second time.
    Wrapping it in a single-element ``explode`` ensures it is evaluated only once.
    """
    return df.withColumn(name, F.explode(F.array(expr))).where(f"{name} IS NOT NULL")


def with_event_day(events_df: DataFrame) -> DataFrame:
    """Add the event date as ``event_day``, dropping events without a valid timestamp."""
    return with_non_null_column(events_df, "event_day", parse_date())


def filter_by_days(events_df: DataFrame, days: Collection[date]) -> DataFrame:
    """Apply ``with_event_day`` and keep only the given days, of which there must be at least one.

    A range predicate on the raw string lets the scan skip row groups.
    """
    in_range = F.col("event_time").between(
        f"{min(days)}T00:00:00", f"{max(days)}T23:59:59"
    )
    return with_event_day(events_df.where(in_range)).where(
        F.col("event_day").isin(*map(day_literal, days))
    )


def collect_distinct_days(df: DataFrame) -> set[date]:
    """Collect the distinct ``event_day`` values. The result is bounded at one per calendar day."""
    return {row.event_day for row in df.select("event_day").distinct().collect()}


def with_epoch_seconds(events_df: DataFrame) -> DataFrame:
    """Add epoch seconds as ``second``, dropping events without a valid timestamp."""
    return with_non_null_column(
        events_df, "second", to_epoch_seconds(parse_timestamp())
    )
