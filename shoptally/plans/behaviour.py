"""User behaviour analytics: funnels, sessions, basket analysis and product graphs."""

from pyspark.sql import DataFrame, SparkSession

from shoptally.operators import graph, journeys
from shoptally.operators.baskets import find_co_carted_pairs
from shoptally.operators.funnel import compute_funnel
from shoptally.plans.shared_sql import PRODUCT_EVENTS, USER_EVENTS
from shoptally.sources.tables import read_table


def conversion_funnel(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the user-product journeys that reach view, click, cart and purchase per category."""
    return compute_funnel(read_table(spark, data_dir, "event_log"))


CONVERSION_FUNNEL_SQL = f"""
    WITH journeys AS (
        SELECT category, list({{kind: event_type, t: t}}) AS steps
        FROM {PRODUCT_EVENTS} GROUP BY category, user_id, product_id),
    a AS (SELECT *, list_min([s.t FOR s IN steps IF s.kind = 'view']) AS t1 FROM journeys),
    b AS (SELECT *, list_min([s.t FOR s IN steps IF s.kind = 'click' AND s.t >= t1]) AS t2 FROM a),
    c AS (SELECT *, list_min([s.t FOR s IN steps IF s.kind = 'add_to_cart' AND s.t >= t2]) AS t3
          FROM b),
    d AS (SELECT *, list_min([s.t FOR s IN steps IF s.kind = 'purchase' AND s.t >= t3]) AS t4
          FROM c)
    SELECT category, count(t1) AS viewed, count(t2) AS clicked, count(t3) AS carted,
           count(t4) AS purchased, purchased / viewed AS conversion_rate
    FROM d WHERE t1 IS NOT NULL GROUP BY category"""


def user_sessions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sessionize each user's events, splitting on inactivity gaps longer than 30 minutes."""
    return journeys.sessionize(read_table(spark, data_dir, "event_log"))


USER_SESSIONS_SQL = f"""
    WITH marked AS (
        SELECT *, t - lag(t) OVER (PARTITION BY user_id ORDER BY t) > INTERVAL 1800 SECONDS AS opens
        FROM {USER_EVENTS}),
    numbered AS (
        SELECT *, count(*) FILTER (opens) OVER (PARTITION BY user_id ORDER BY t) AS visit
        FROM marked)
    SELECT user_id, min(t) AS session_start, max(t) AS session_end, count(*) AS events,
           count(DISTINCT product_id) AS unique_products,
           count(*) FILTER (event_type = 'purchase') AS purchases,
           sum(price) FILTER (event_type = 'purchase') AS purchase_revenue
    FROM numbered GROUP BY user_id, visit"""


def products_carted_together(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that at least two users added to their carts within ten minutes."""
    return find_co_carted_pairs(read_table(spark, data_dir, "event_log"))


PRODUCTS_CARTED_TOGETHER_SQL = f"""
    WITH added AS (
        SELECT user_id, product_id, t,
               count(DISTINCT user_id) OVER (PARTITION BY product_id) AS users
        FROM {PRODUCT_EVENTS} WHERE event_type = 'add_to_cart')
    SELECT a.product_id AS product_a, b.product_id AS product_b,
           count(DISTINCT a.user_id) AS pair_users, a.users AS users_a, b.users AS users_b
    FROM added a JOIN added b
      ON a.user_id = b.user_id AND a.product_id < b.product_id
     AND abs(date_diff('second', a.t, b.t)) <= 600
    GROUP BY ALL HAVING pair_users >= 2"""


def product_journey_rank(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank products by PageRank over the product transition graph."""
    return graph.compute_pagerank(
        journeys.get_product_transitions(read_table(spark, data_dir, "event_log"))
    )


PRODUCT_MOVES_SQL = f"""
    SELECT user_id, lag(product_id) OVER timeline AS source, product_id AS target
    FROM (SELECT DISTINCT user_id, t, product_id FROM {PRODUCT_EVENTS})
    WINDOW timeline AS (PARTITION BY user_id ORDER BY t, product_id)
    QUALIFY source <> target AND t - lag(t) OVER timeline <= INTERVAL 1800 SECONDS"""


def product_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of products linked by transitions from at least three users."""
    return graph.find_product_components(
        journeys.get_product_transitions(read_table(spark, data_dir, "event_log"))
    )


PRODUCT_GROUPS_SQL = f"""
    WITH RECURSIVE moves AS ({PRODUCT_MOVES_SQL}),
    links AS MATERIALIZED (
        SELECT source, target
        FROM (SELECT * FROM moves UNION ALL SELECT user_id, target, source FROM moves)
        GROUP BY ALL HAVING count(DISTINCT user_id) >= 3),
    reached(product_id, origin) AS (
        SELECT source, source FROM links GROUP BY source HAVING source < min(target)
        UNION
        SELECT target, origin FROM reached JOIN links ON source = product_id WHERE origin < target)
    SELECT product_id, min(origin) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
    FROM reached GROUP BY product_id"""
