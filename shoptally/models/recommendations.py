"""Product recommendations for each user, based on item-to-item affinity."""

import math
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.operators.journeys import get_product_events, get_product_transitions
from shoptally.operators.rollup import top_n_per_group
from shoptally.operators.sizing import compute_task_count, scoped_parallelism
from shoptally.operators.skew import (
    HotKeys,
    LookupTable,
    CumulativeWindow,
    get_hot_key_threshold,
)
from shoptally.sources.storage import materialize_as_parquet

# Pseudo-count added to a product's total transitions, which discounts rare products.
SHRINKAGE = 5
# Score bonus for a product that every user has seen; mostly backfills results and breaks ties.
POPULARITY_WEIGHT = 0.001

_RANKS_PER_PAGE = 64


def recommend(events: DataFrame, cutoff: datetime, top_n: int = 10) -> DataFrame:
    """Recommend ``top_n`` unseen products per user, based on events before ``cutoff``.

    Two products have an affinity if users navigate between them. A product's score is its highest
    affinity with any product the user has seen, plus a small popularity bonus. The result is
    equivalent to scoring the full catalogue for every user, but only the top of each seen product's
    neighbour list and of the popularity list is read: ``top_n`` entries plus one per seen product.
    """
    history = events.where(F.col("event_time") < cutoff.isoformat(timespec="seconds"))
    with scoped_parallelism(events):
        seen = materialize_as_parquet(
            get_product_events(history).select("user_id", "product_id").distinct()
        )
        depth = (top_n + F.count("*")).alias("depth")
        depths = LookupTable(seen.groupBy("user_id").agg(depth), ["user_id"])
        pages = _paginate_candidates(
            _build_candidate_lists(
                get_product_transitions(history), seen, depths.table.count()
            )
        )

    seen_with_depth = depths.join(seen)
    user_lists = seen_with_depth.selectExpr(
        "user_id", "depth", "true AS own", "product_id AS owner"
    )
    user_lists = user_lists.union(
        depths.table.selectExpr("user_id", "depth", "false", "0L")
    )
    lookups = _with_last_rank(user_lists, pages)
    # A null score marks a product that the user has already seen.
    seen_markers = seen_with_depth.selectExpr(
        "user_id", "depth", "array(product_id)", "array(double(NULL))"
    )
    return _top_unseen_products(
        _fetch_top_candidates(lookups, pages).union(seen_markers), lookups, top_n
    )


def _build_candidate_lists(
    transitions: DataFrame, seen: DataFrame, user_count: int
) -> DataFrame:
    """Build each ``owner`` product's neighbour list (``own``) and the global popularity list."""
    bonus = (POPULARITY_WEIGHT * F.count("*") / max(user_count, 1)).alias("bonus")
    popularity = LookupTable(seen.groupBy("product_id").agg(bonus), ["product_id"])
    bidirectional = transitions.selectExpr(
        "user_id",
        """inline(array(struct(source AS owner, target AS product_id),
                        struct(target AS owner, source AS product_id)))""",
    )
    pair_counts = materialize_as_parquet(
        bidirectional.distinct().groupBy("owner", "product_id").count()
    )
    totals = LookupTable(
        pair_counts.groupBy("owner").agg(F.sum("count").alias("total")), ["owner"]
    )
    neighbours = popularity.join(totals.join(pair_counts)).selectExpr(
        "true AS own",
        "owner",
        "product_id",
        f"count / (total + {SHRINKAGE}) + bonus AS score",
    )
    global_candidates = popularity.table.selectExpr(
        "false", "0L", "product_id", "bonus"
    )
    return materialize_as_parquet(neighbours.union(global_candidates))


def _paginate_candidates(candidates: DataFrame) -> DataFrame:
    """Rank each list by descending score and split it into ``entries`` pages by ``first_rank``."""
    keys = ["own", "owner"]
    rank_window = CumulativeWindow(
        keys, [F.desc("score"), "product_id"], sums={"rank": F.lit(1)}
    )
    ranked = HotKeys(candidates, keys).route(
        candidates, rank_window.by_key, rank_window.by_range
    )
    first_rank = F.expr(f"rank - (rank - 1) % {_RANKS_PER_PAGE} AS first_rank")
    page = F.sort_array(F.collect_list(F.struct("rank", "product_id", "score")))
    return materialize_as_parquet(
        ranked.groupBy(*keys, first_rank).agg(page.alias("entries"))
    )


def _with_last_rank(user_lists: DataFrame, pages: DataFrame) -> DataFrame:
    """Add the ``last_rank`` to read from each list: the user's ``depth``, capped at its length."""
    keys = ["own", "owner"]
    lengths = pages.groupBy(*keys).agg(F.expr("sum(size(entries.rank)) AS length"))
    return (
        LookupTable(lengths, keys)
        .join(user_lists)
        .withColumn("last_rank", F.least("depth", "length"))
    )


def _fetch_top_candidates(lookups: DataFrame, pages: DataFrame) -> DataFrame:
    """Return product and score arrays per user and requested page, truncated at ``last_rank``."""
    keys = ["own", "owner", "first_rank"]
    first_ranks = F.expr(f"explode(sequence(1, last_rank, {_RANKS_PER_PAGE}))")
    flat_pages = pages.select(*keys, "entries.product_id", "entries.score")
    joined = LookupTable(flat_pages, keys).join(
        lookups.withColumn("first_rank", first_ranks)
    )
    slice_length = f"least(last_rank - first_rank + 1, {_RANKS_PER_PAGE})"
    slices = (
        f"slice({name}, 1, {slice_length}) AS {name}"
        for name in ("product_id", "score")
    )
    return joined.selectExpr("user_id", "depth", *slices)


def _top_unseen_products(
    candidates: DataFrame, lookups: DataFrame, top_n: int
) -> DataFrame:
    """Return each user's ``top_n`` unseen products, scaling parallelism with the entries read.

    A user reads at most ``depth`` entries from each of fewer than ``depth`` lists. When that is
    small, the candidate arrays are partitioned by user before exploding and need no further
    shuffle. The remaining users are hot keys, so their entries are also partitioned by product.
    """

    def explode_candidates(df: DataFrame) -> DataFrame:
        return df.selectExpr("user_id", "inline(arrays_zip(product_id, score))")

    def select_top_unseen(df: DataFrame) -> DataFrame:
        scored = df.groupBy("user_id", "product_id").agg(
            F.expr("max(score) AS score"), F.expr("every(score IS NOT NULL) AS unmet")
        )
        unseen = scored.where("unmet").drop("unmet")
        return top_n_per_group(
            unseen, "user_id", [F.desc("score"), "product_id"], top_n
        )

    spark = candidates.sparkSession
    is_hot = F.col("depth") > math.isqrt(get_hot_key_threshold(spark))
    sizes = (
        F.sum(F.when(condition, F.col("last_rank") + 1))
        for condition in (~is_hot, is_hot)
    )
    regular_tasks, hot_tasks = (
        compute_task_count(spark, size or 0) for size in lookups.agg(*sizes).first()
    )
    regular_entries = explode_candidates(
        candidates.where(~is_hot).repartition(regular_tasks, "user_id")
    )
    hot_entries = explode_candidates(candidates.where(is_hot)).repartition(
        hot_tasks, "user_id", "product_id"
    )
    return select_top_unseen(regular_entries).union(select_top_unseen(hot_entries))
