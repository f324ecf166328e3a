"""Data quality checks and cleaning for the typed event log."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.jobs import loads
from shoptally.operators import history, quality, sequence
from shoptally.operators.repeats import compare_with_deduplicated
from shoptally.operators.uniformity import check_uniformity
from shoptally.plans.shared_sql import (
    COLUMNS,
    USER_EVENTS,
    compare_rollups_sql,
    with_event_time_sql,
)
from shoptally.schemas import DIMENSIONS, EVENT_COLUMNS
from shoptally.sources.storage import scratch_dir, store
from shoptally.sources.tables import LISTED_FIELDS, read_allowed_values, read_table


def event_domain_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split the log into clean and quarantine tables, and count rows per set of violations."""
    events = read_table(spark, data_dir, "event_log")
    allowed_values = read_allowed_values(spark, data_dir)
    validated = loads.validate_events(
        events, allowed_values, scratch_dir(spark, "validated")
    )
    counts = validated.groupBy("faults").agg(F.expr("count(*) AS events"))
    return counts.withColumn("share", F.col("events") / validated.count())


_VALID_SQL = {
    **{name: f"{name} >= 1" for name in ("id", "user_id", "product_id")},
    **{
        name: f"{name} IN (SELECT allowed_value FROM allowed_values WHERE field_name = '{name}')"
        for name in LISTED_FIELDS
    },
    "price": "price BETWEEN 0.01 AND 1000",
    "event_time": "t BETWEEN '2024-01-01' AND '2024-12-31'",
}
_FINDINGS_SQL = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN '{name}:missing'
             WHEN {_VALID_SQL[name]} THEN NULL ELSE '{name}:invalid' END"""
    for name in EVENT_COLUMNS
)
EVENT_DOMAIN_VALIDATION_SQL = f"""
    SELECT faults, count(*) AS events, count(*) / (SELECT count(*) FROM event_log) AS share
    FROM (SELECT coalesce(nullif(concat_ws(',', {_FINDINGS_SQL}), ''), 'none') AS faults
          FROM {with_event_time_sql("event_log")})
    GROUP BY faults"""


def event_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each event log column for nulls, cardinality, skew and string length."""
    return quality.profile_columns(read_table(spark, data_dir, "event_log"))


EVENT_COLUMN_PROFILE_SQL = " UNION ALL ".join(
    f"""SELECT '{name}' AS column_name, count(*) AS total_rows,
               count(*) - count({name}) AS null_rows, count(DISTINCT {name}) AS distinct_values,
               (SELECT coalesce(max(n), 0)
                FROM (SELECT count({name}) AS n FROM event_log GROUP BY {name})) AS top_value_rows,
               max(if(typeof({name}) = 'VARCHAR', length({name}::VARCHAR), NULL))::INT AS max_length
        FROM event_log""" for name in EVENT_COLUMNS
)


def event_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event log deduplicated by id; rows with a null id are quarantined."""
    events = read_table(spark, data_dir, "event_log")
    return loads.deduplicate_events(events, scratch_dir(spark, "deduplicated"))


EVENT_DEDUPLICATE_SQL = f"""
    SELECT {COLUMNS}, (sum(n) OVER same_id)::BIGINT AS copies, count(*) OVER same_id AS versions
    FROM (SELECT *, count(*) AS n FROM event_log WHERE id IS NOT NULL GROUP BY ALL)
    WINDOW same_id AS (PARTITION BY id)
    QUALIFY row_number() OVER (
        PARTITION BY id ORDER BY event_time DESC, price DESC, user_id DESC, product_id DESC,
                                 event_type DESC, category DESC, country DESC) = 1"""


def duplicate_impact(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the rollup by country and category before (left) and after (right) deduplication.

    Shows which totals are inflated by resent and amended rows, and by how much. Rows with a null id
    cannot be identified as duplicates, so they count on both sides.
    """
    return compare_with_deduplicated(
        read_table(spark, data_dir, "event_log"), DIMENSIONS
    )


DUPLICATE_IMPACT_SQL = compare_rollups_sql(
    "event_log",
    f"(SELECT {COLUMNS} FROM ({EVENT_DEDUPLICATE_SQL}) UNION ALL FROM event_log WHERE id IS NULL)",
    DIMENSIONS,
)


def event_fill_missing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return the event log with null categories, prices and countries forward-filled."""
    filled = history.fill_missing(read_table(spark, data_dir, "event_log"))
    return store(filled, scratch_dir(spark, "filled"))


_FILLED_SQL = {
    name: f"""(SELECT max((d.t, d.{name}))[2] FROM events d
               WHERE e.{name} IS NULL AND d.{key} = e.{key} AND d.t <= e.t
                 AND d.{name} IS NOT NULL) AS new_{name}"""
    for name, key in [
        ("category", "product_id"),
        ("price", "product_id"),
        ("country", "user_id"),
    ]
}
EVENT_FILL_MISSING_SQL = f"""
    WITH events AS MATERIALIZED {with_event_time_sql("event_log")}
    SELECT id, user_id, event_type, product_id,
           {", ".join(f"coalesce({name}, new_{name}) AS {name}" for name in _FILLED_SQL)},
           event_time,
           concat_ws(',', {", ".join(f"if(new_{n} IS NULL, NULL, '{n}')" for n in _FILLED_SQL)})
               AS filled_columns
    FROM (SELECT *, {", ".join(_FILLED_SQL.values())} FROM events e)"""


def product_price_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return each product's price history as validity intervals (SCD Type 2)."""
    periods = history.price_periods(read_table(spark, data_dir, "event_log"))
    return store(periods, scratch_dir(spark, "prices"))


PRODUCT_PRICE_HISTORY_SQL = f"""
    WITH moments AS (
        SELECT product_id, t, max(price) AS price, count(*) AS n FROM {with_event_time_sql("event_log")}
        WHERE product_id IS NOT NULL AND price IS NOT NULL AND t IS NOT NULL GROUP BY ALL),
    changes AS (
        SELECT *, lag(price) OVER (PARTITION BY product_id ORDER BY t) AS previous_price,
               sum(n) OVER (PARTITION BY product_id ORDER BY t DESC) AS from_here
        FROM moments QUALIFY price IS DISTINCT FROM previous_price)
    SELECT product_id, t AS valid_from, lead(t) OVER own AS valid_to, price, previous_price,
           (from_here - lead(from_here, 1, 0) OVER own)::BIGINT AS events
    FROM changes WINDOW own AS (PARTITION BY product_id ORDER BY t)"""


def event_id_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the ranges of ids missing from the event log."""
    return sequence.find_id_gaps(read_table(spark, data_dir, "event_log"))


EVENT_ID_GAPS_SQL = """
    SELECT id + 1 AS first_missing, next_id - 1 AS last_missing, next_id - 1 - id AS missing_ids
    FROM (SELECT id, lead(id) OVER (ORDER BY id) AS next_id FROM event_log WHERE id IS NOT NULL)
    WHERE next_id::HUGEINT - id > 1"""


def event_lateness_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bucket events by how late they arrive relative to the same user's preceding events."""
    return sequence.profile_lateness(read_table(spark, data_dir, "event_log"))


EVENT_LATENESS_PROFILE_SQL = f"""
    SELECT CASE WHEN late = 0 THEN 'in_order' WHEN late <= 60 THEN 'minute'
                WHEN late <= 3600 THEN 'hour' WHEN late <= 86400 THEN 'day'
                WHEN late <= 604800 THEN 'week' ELSE 'longer' END AS band,
           count(*) AS events, count(DISTINCT user_id) AS unique_users, max(late) AS max_late_sec
    FROM (SELECT user_id, greatest(0, date_diff('second', t, max(t) OVER smaller_ids)) AS late
          FROM {USER_EVENTS} WHERE id IS NOT NULL
          WINDOW smaller_ids AS (PARTITION BY user_id ORDER BY id
                                 RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING))
    GROUP BY band"""


def event_uniformity_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each log column with the uniform distribution of the synthetic benchmark input."""
    events = read_table(spark, data_dir, "event_log")
    return check_uniformity(events, read_allowed_values(spark, data_dir))


def _range_bucket_sql(
    column: str, range_predicate: str, offset_expr: str, size: int
) -> str:
    return f"""CASE WHEN {column} IS NULL THEN 'missing'
                    WHEN {range_predicate} THEN ({offset_expr}) * 10 // {size} + 1 || '/10'
                    ELSE 'outside' END AS {column}"""


_LISTED_BUCKETS_SQL = ", ".join(
    f"""CASE WHEN {name} IS NULL THEN 'missing' WHEN {_VALID_SQL[name]} THEN {name}
             ELSE 'outside' END AS {name}""" for name in LISTED_FIELDS
)
EVENT_UNIFORMITY_CHECK_SQL = f"""
    WITH labelled AS (
        SELECT {_LISTED_BUCKETS_SQL},
            {_range_bucket_sql("user_id", "user_id BETWEEN 1 AND 1000000", "user_id - 1", 10**6)},
            {_range_bucket_sql("product_id", "product_id BETWEEN 1 AND 100000", "product_id - 1", 10**5)},
            {_range_bucket_sql("price", _VALID_SQL["price"], "round(price * 100)::BIGINT - 1", 10**5)},
            {_range_bucket_sql("event_time", _VALID_SQL["event_time"], "seconds", 31_536_001)}
        FROM (SELECT *, epoch(t)::BIGINT - 1704067200 AS seconds FROM {with_event_time_sql("event_log")})),
    drawn AS (
        SELECT field_name AS column_name, allowed_value AS bucket FROM allowed_values
        WHERE field_name IN {LISTED_FIELDS}
        UNION SELECT unnest(['user_id', 'product_id', 'price', 'event_time']), range || '/10'
        FROM range(1, 11)),
    buckets AS (
        SELECT *, 1 / count(*) OVER (PARTITION BY column_name) AS chance FROM drawn
        UNION SELECT unnest({list(EVENT_COLUMNS[1:])}), stray, 0
        FROM (VALUES ('missing'), ('outside')) strays(stray)),
    counts AS (
        SELECT column_name, bucket, chance, count(seen) AS events
        FROM buckets LEFT JOIN (
            SELECT *, true AS seen
            FROM (UNPIVOT labelled ON COLUMNS(*) INTO NAME column_name VALUE bucket))
        USING (column_name, bucket) GROUP BY ALL)
    SELECT column_name, bucket, events,
           chance * total AS expected_events,
           (events - expected_events) / nullif(sqrt(expected_events * (1 - chance)), 0)
               AS deviations
    FROM counts, (SELECT count(*) AS total FROM event_log)"""
