"""DuckDB SQL fragments shared by the queries of several plans."""

from collections.abc import Sequence

from shoptally.schemas import EVENT_COLUMNS

COLUMNS = ", ".join(EVENT_COLUMNS)
MEASURES = (
    "count(*) AS events, count(DISTINCT user_id) AS unique_users, sum(price) AS revenue"
)
AVG_PRICE = "avg(price) AS avg_price"
DECIMAL_REVENUE = "sum(price::DECIMAL(38, 2))"


def with_event_time_sql(table: str) -> str:
    """Build a subquery that adds the parsed event time as ``t``, or null if it is invalid."""
    return f"""(
        SELECT *, CASE WHEN strftime(try_strptime(event_time, '%Y-%m-%dT%H:%M:%S'),
                                     '%Y-%m-%dT%H:%M:%S') = event_time AND event_time >= '0001'
                       THEN try_strptime(event_time, '%Y-%m-%dT%H:%M:%S') END AS t
        FROM {table})"""


USER_EVENTS = f"(SELECT * FROM {with_event_time_sql('event_log')} WHERE t IS NOT NULL AND user_id IS NOT NULL)"
PRODUCT_EVENTS = f"(SELECT * FROM {USER_EVENTS} WHERE product_id IS NOT NULL)"


def dimension_rollups_sql(table: str) -> str:
    """Build a subquery that unions a table's country and category rollups."""
    return f"""(
        SELECT 'country' AS dimension, country AS group_key, {MEASURES}, {AVG_PRICE}
        FROM {table} GROUP BY country
        UNION ALL
        SELECT 'category', category, {MEASURES}, NULL FROM {table} GROUP BY category)"""


def comparison_status_sql(left: str, right: str) -> str:
    """Build the status expression for outer-joined rollups. Both need a non-null ``present``."""
    return f"""CASE
        WHEN {right}.present IS NULL THEN 'left_only'
        WHEN {left}.present IS NULL THEN 'right_only'
        WHEN {left}.events IS NOT DISTINCT FROM {right}.events
         AND {left}.unique_users IS NOT DISTINCT FROM {right}.unique_users
         AND coalesce(abs({left}.revenue - {right}.revenue) < 0.01,
                      {left}.revenue IS NULL AND {right}.revenue IS NULL) THEN 'match'
        ELSE 'differs' END"""


COMPARISON_COLUMNS = f"""
    l.events AS left_events, r.events AS right_events,
    l.unique_users AS left_unique_users, r.unique_users AS right_unique_users,
    l.revenue AS left_revenue, r.revenue AS right_revenue, {comparison_status_sql("l", "r")} AS status"""


def compare_rollups_sql(left: str, right: str, keys: Sequence[str]) -> str:
    """Build a query comparing the rollups of two event tables, with revenue exact to the cent."""
    select_totals = f"""SELECT {", ".join(keys)}, true AS present, count(*) AS events,
                        count(DISTINCT user_id) AS unique_users, {DECIMAL_REVENUE} AS revenue"""
    return f"""
        SELECT {", ".join(f"coalesce(l.{key}, r.{key}) AS {key}" for key in keys)}, {COMPARISON_COLUMNS}
        FROM ({select_totals} FROM {left} GROUP BY ALL) l FULL JOIN ({select_totals} FROM {right} GROUP BY ALL) r
          ON {" AND ".join(f"l.{key} IS NOT DISTINCT FROM r.{key}" for key in keys)}"""


LATEST_DELIVERIES = f"""(
    SELECT {COLUMNS} FROM event_deliveries WHERE id IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY batch_no DESC, arrival_id DESC) = 1)"""

CORRECTED_LOG = f"""(
    SELECT {COLUMNS} FROM event_log ANTI JOIN event_deliveries USING (id)
    UNION ALL SELECT * FROM {LATEST_DELIVERIES})"""


def csv_fields_sql(line_expr: str) -> str:
    """Build an expression that splits a CSV line into fields and strips enclosing quotes."""
    return rf"""[regexp_replace(field, '^"(.*)"$', '\1')
        FOR field IN regexp_extract_all(',' || {line_expr}, ',((?:"[^"]*"|[^,"])*)', 1)]"""


def csv_content_sql(blank_chars: str) -> str:
    """Build a subquery of non-blank archived lines, flagging the first per file as the header."""
    escaped_chars = "".join(f"\\x{ord(char):02x}" for char in blank_chars)
    return f"""(
        SELECT *, line_no = min(line_no) OVER (PARTITION BY file_id) AS is_header
        FROM event_csv_lines WHERE regexp_matches(line_text, '[^{escaped_chars}]'))"""


def _parse_integer_sql(index: int, sql_type: str) -> str:
    return f"if(regexp_full_match(f[{index}], '[+-]?[0-9]+'), try_cast(f[{index}] AS {sql_type}), NULL)"


def csv_events_sql(blank_chars: str) -> str:
    """Build a subquery parsing archived data lines into typed events, with raw fields in ``f``."""
    return rf"""(
        SELECT file_id, line_no, f,
               {_parse_integer_sql(1, "BIGINT")} AS id, {_parse_integer_sql(2, "INTEGER")} AS user_id,
               nullif(f[3], '') AS event_type, {_parse_integer_sql(4, "INTEGER")} AS product_id,
               nullif(f[5], '') AS category,
               if(regexp_full_match(f[6], '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
                  AND isfinite(try_cast(f[6] AS DOUBLE)), try_cast(f[6] AS DOUBLE), NULL) AS price,
               nullif(f[7], '') AS country, nullif(f[8], '') AS event_time
        FROM (SELECT *, {csv_fields_sql("line_text")} AS f
              FROM {csv_content_sql(blank_chars)} WHERE NOT is_header))"""


def run_entries_sql(runs_table: str) -> str:
    """Build a subquery that unnests both rollup arrays of each ``run_id``, one row per entry."""
    return f"""(
        SELECT run_id, 'country' AS dimension, place::INTEGER AS place, e.country AS group_key,
               e.events, e.unique_users, e.revenue, e.avg_price
        FROM (SELECT run_id, unnest(by_country) AS e, generate_subscripts(by_country, 1) AS place
              FROM {runs_table})
        UNION ALL
        SELECT run_id, 'category', place::INTEGER, e.category, e.events, e.unique_users,
               e.revenue, NULL
        FROM (SELECT run_id, unnest(by_category) AS e, generate_subscripts(by_category, 1) AS place
              FROM {runs_table}))"""


def compare_runs_sql(runs_table: str, pairs_table: str) -> str:
    """Build a subquery comparing each (``left_id``, ``right_id``) pair of runs by rollup key."""
    return f"""(
        WITH last_entries AS (
            SELECT *, true AS present FROM {run_entries_sql(runs_table)}
            QUALIFY place = max(place) OVER (PARTITION BY run_id, dimension, group_key)),
        l AS (SELECT left_id, right_id, e.* FROM {pairs_table} JOIN last_entries e ON e.run_id = left_id),
        r AS (SELECT left_id, right_id, e.* FROM {pairs_table} JOIN last_entries e ON e.run_id = right_id)
        SELECT coalesce(l.left_id, r.left_id) AS left_id,
               coalesce(l.right_id, r.right_id) AS right_id,
               coalesce(l.dimension, r.dimension) AS dimension,
               coalesce(l.group_key, r.group_key) AS group_key, {COMPARISON_COLUMNS}
        FROM l FULL JOIN r
          ON l.left_id = r.left_id AND l.right_id = r.right_id AND l.dimension = r.dimension
         AND l.group_key IS NOT DISTINCT FROM r.group_key)"""


def latest_run_pairs_sql(runs_table: str, latest_first_order: str) -> str:
    """Build a subquery pairing the ids of each directory's latest local and cluster runs.

    Falls back to the latest yarn run if the directory has no cluster run.
    """
    return f"""(
        SELECT results_dir, l.run_id AS left_id, r.run_id AS right_id
        FROM (SELECT * FROM {runs_table} WHERE run_mode = 'local'
              QUALIFY row_number() OVER (PARTITION BY results_dir ORDER BY {latest_first_order}) = 1) l
        JOIN (SELECT * FROM {runs_table} WHERE run_mode IN ('cluster', 'yarn')
              QUALIFY row_number() OVER (PARTITION BY results_dir
                                         ORDER BY run_mode, {latest_first_order}) = 1) r
        USING (results_dir))"""


LEDGER_PAIRS = latest_run_pairs_sql("run_ledger", "finished_at DESC, run_id DESC")
