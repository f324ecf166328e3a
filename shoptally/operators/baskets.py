"""Co-occurrence of products that users add to the cart at about the same time.

Add-to-cart events are aggregated to one row per user, time slot and product, with the first and
last timestamp. A slot spans the maximum gap between co-occurring events, so each row only needs to
be joined to its own and adjacent slots, never to the user's full history.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.bitsets import collect_bits, decode_ids, word_index
from shoptally.functions.times import time_bucket
from shoptally.operators.journeys import get_product_events
from shoptally.operators.skew import LookupTable, get_hot_key_threshold
from shoptally.sources.storage import materialize, materialize_as_parquet

_PAIR_KEYS = ("product_a", "product_b")
_SLOT_KEYS = ("user_id", "slot")


def find_co_carted_pairs(
    events: DataFrame, max_gap: int = 600, min_users: int = 2
) -> DataFrame:
    """Find product pairs that at least ``min_users`` users added at most ``max_gap`` seconds apart.

    Products with fewer than ``min_users`` users cannot qualify and are pruned first. A bot or
    shared account can still generate more pairs in ten minutes than all other users combined. For
    these dense users, only pairs that could qualify without any regular user are enumerated. Their
    activity is then checked against those candidates and the regular users' pairs, so the counts
    remain exact.
    """
    cart_events = get_product_events(events.where("event_type = 'add_to_cart'"))
    all_adds = materialize(
        cart_events.groupBy(
            "user_id", time_bucket("second", max_gap + 1).alias("slot"), "product_id"
        ).agg(F.expr("min(second) AS first"), F.expr("max(second) AS last"))
    )
    frequent_products = _frequent_products(all_adds, min_users)
    cart_adds = frequent_products.join(all_adds, "left_semi")

    dense_counts = _count_pairs_per_user(cart_adds).where(
        F.col("pairs") >= get_hot_key_threshold(events.sparkSession)
    )
    dense_users = LookupTable(dense_counts.select("user_id"), ["user_id"])
    regular_adds = dense_users.join(cart_adds, "left_anti")
    pairs = _count_users_per_pair(
        _enumerate_cooccurrences(regular_adds, max_gap, crowded=False)
    )
    if not dense_users.is_empty:
        pairs = materialize_as_parquet(pairs)
        dense_adds = materialize_as_parquet(dense_users.join(cart_adds, "left_semi"))
        candidates = pairs.select(*_PAIR_KEYS).union(
            _dense_user_candidate_pairs(dense_adds, max_gap, min_users)
        )
        dense_pairs = _count_users_per_pair(
            _verify_candidate_pairs(candidates.distinct(), dense_adds, max_gap)
        )
        pairs = (
            pairs.unionByName(dense_pairs)
            .groupBy(*_PAIR_KEYS)
            .agg(F.sum("pair_users").alias("pair_users"))
        )
    return _join_pair_products(
        pairs.where(F.col("pair_users") >= min_users), frequent_products, "users"
    )


def _frequent_products(cart_adds: DataFrame, min_users: int) -> LookupTable:
    """Return products added by at least ``min_users`` users, with the count as ``users``."""
    products = cart_adds.groupBy("product_id").agg(
        F.count_distinct("user_id").alias("users")
    )
    return LookupTable(products.where(F.col("users") >= min_users), ["product_id"])


def _count_pairs_per_user(cart_adds: DataFrame) -> DataFrame:
    """Count each user's ordered same-slot product pairs as ``pairs``."""
    slot_counts = cart_adds.groupBy(*_SLOT_KEYS).count()
    return slot_counts.groupBy("user_id").agg(
        F.expr("sum(count * (count - 1)) AS pairs")
    )


def _dense_user_candidate_pairs(
    cart_adds: DataFrame, max_gap: int, min_users: int
) -> DataFrame:
    """Return a superset of the pairs that co-occur for at least ``min_users`` dense users.

    Both products of such a pair must have that many dense users. At least one of the pair's users
    is outside the ``min_users - 1`` densest, so the densest can be skipped during enumeration.
    """
    frequent_adds = materialize_as_parquet(
        _frequent_products(cart_adds, min_users).join(cart_adds, "left_semi")
    )
    densest_users = (
        _count_pairs_per_user(frequent_adds)
        .orderBy(F.desc("pairs"), "user_id")
        .take(min_users - 1)
    )
    remaining_adds = frequent_adds.where(
        ~F.col("user_id").isin([row.user_id for row in densest_users])
    )
    return _enumerate_cooccurrences(remaining_adds, max_gap, crowded=True).select(
        *_PAIR_KEYS
    )


def _enumerate_cooccurrences(
    cart_adds: DataFrame, max_gap: int, crowded: bool
) -> DataFrame:
    """Find all co-occurrences, emitting same-slot pairs once. Salt the join if ``crowded``."""
    neighbours = _expand_to_neighbour_slots(cart_adds, [0, 1])
    if crowded:
        joined = _salted_join(cart_adds, neighbours, _SLOT_KEYS, "product_id")
    else:
        joined = cart_adds.join(neighbours, [*_SLOT_KEYS])
    return _filter_cooccurrences(
        joined.where("product_id < other OR other_first > last"), max_gap
    )


def _salted_join(
    left: DataFrame, right: DataFrame, keys: Sequence[str], salt_column: str
) -> DataFrame:
    """Join many-to-many, salting hot keys on the left and replicating them on the right."""
    num_salts = F.ceil(
        F.count("*") / get_hot_key_threshold(left.sparkSession) ** 0.5
    ).alias("lanes")
    hot_keys = LookupTable(left.groupBy(*keys).agg(num_salts).where("lanes > 1"), keys)
    salted, replicated = (
        hot_keys.join(df, "left").fillna(1, "lanes") for df in (left, right)
    )
    salted = salted.withColumn("lane", F.pmod(F.xxhash64(salt_column), "lanes"))
    replicated = replicated.withColumn(
        "lane", F.expr("explode(sequence(0, lanes - 1))")
    )
    return salted.join(replicated, [*keys, "lanes", "lane"])


def _verify_candidate_pairs(
    pairs: DataFrame, cart_adds: DataFrame, max_gap: int
) -> DataFrame:
    """Find co-occurrences of the candidate pairs, probing from each pair's rarer product.

    Each product's slots are stored as a bitset. A bitwise AND finds the slots where the other
    product is in the same or an adjacent slot, and timestamps are compared only for those.
    """
    product_bitsets = materialize_as_parquet(
        _slot_bitsets(cart_adds, "product_id", "own_bits")
    )
    neighbours = _expand_to_neighbour_slots(cart_adds, [-1, 0, 1])
    bitset_sizes = LookupTable(
        product_bitsets.groupBy("product_id").count(), ["product_id"]
    )
    probes = _join_pair_products(pairs, bitset_sizes, "count").selectExpr(
        "if(count_a <= count_b, product_a, product_b) AS product_id",
        "if(count_a <= count_b, product_b, product_a) AS other",
    )
    probe_bitsets = _salted_join(
        materialize_as_parquet(probes), product_bitsets, ["product_id"], "other"
    )
    pair_bitsets = probe_bitsets.join(
        _slot_bitsets(neighbours, "other", "near_bits"), ["user_id", "word", "other"]
    )
    overlaps = pair_bitsets.withColumn("bits", F.expr("own_bits & near_bits")).where(
        "bits != 0"
    )
    slots = overlaps.withColumn("slot", F.explode(decode_ids("word", "bits")))
    joined = slots.join(cart_adds, [*_SLOT_KEYS, "product_id"]).join(
        neighbours, [*_SLOT_KEYS, "other"]
    )
    return _filter_cooccurrences(joined, max_gap)


def _slot_bitsets(
    cart_adds: DataFrame, product_column: str, output_column: str
) -> DataFrame:
    grouped = cart_adds.groupBy(
        "user_id", product_column, word_index("slot").alias("word")
    )
    return grouped.agg(collect_bits("slot").alias(output_column))


def _expand_to_neighbour_slots(cart_adds: DataFrame, offsets: list[int]) -> DataFrame:
    """Replicate each row per slot offset so that adjacent slots can be equi-joined."""
    return cart_adds.withColumn("offset", F.explode(F.lit(offsets))).selectExpr(
        "user_id",
        "slot - offset AS slot",
        "product_id AS other",
        "first AS other_first",
        "last AS other_last",
    )


def _filter_cooccurrences(joined: DataFrame, max_gap: int) -> DataFrame:
    """Return the user and sorted pair for different products added within ``max_gap`` seconds."""
    within_gap = f"other_first - last <= {max_gap} AND first - other_last <= {max_gap}"
    return joined.where(f"product_id != other AND {within_gap}").selectExpr(
        "user_id",
        "least(product_id, other) AS product_a",
        "greatest(product_id, other) AS product_b",
    )


def _count_users_per_pair(cooccurrences: DataFrame) -> DataFrame:
    return cooccurrences.groupBy(*_PAIR_KEYS).agg(
        F.count_distinct("user_id").alias("pair_users")
    )


def _join_pair_products(
    pairs: DataFrame, products: LookupTable, column: str
) -> DataFrame:
    """Inner-join both sides of each pair to ``products``, adding ``<column>_a`` and ``_b``."""
    for side in "ab":
        joined = products.join(pairs.withColumn("product_id", F.col(f"product_{side}")))
        pairs = joined.selectExpr(*pairs.columns, f"{column} AS {column}_{side}")
    return pairs
