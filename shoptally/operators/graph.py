"""PageRank and connected components on the graph of user transitions between products."""

from itertools import count

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from shoptally.operators.skew import LookupTable, get_hot_key_threshold
from shoptally.sources.storage import materialize, materialize_as_parquet

_STEPS_PER_CHECKPOINT = 7
# Floating-point error would prevent convergence at a tighter tolerance.
_MIN_TOLERANCE = 1e-9


def compute_pagerank(
    transitions: DataFrame, damping: float = 0.85, tolerance: float = 0.001
) -> DataFrame:
    """Compute each product's weighted in-degree, weighted out-degree and PageRank ``score``.

    Each iteration sets ``rank = teleport + damping * inflow``. Rank lost at dangling nodes would be
    redistributed uniformly, like the teleport term, so it only scales the result and is omitted.
    For the same reason, once ``rank - damping * inflow`` varies across products by less than the
    relative ``tolerance``, every rank is within that tolerance of its limit. This is the
    convergence criterion. The teleport term does not affect the normalized scores, so each batch of
    iterations uses the value that best fits the current ranks.
    """
    if not (tolerance >= _MIN_TOLERANCE and 0 <= damping < 1):
        raise ValueError(
            f"damping lies in [0, 1), and tolerance is at least {_MIN_TOLERANCE}"
        )
    edges = materialize(transitions.groupBy("source", "target").count())
    products = LookupTable(_compute_degrees(edges), ["product_id"])
    degrees = products.table.drop("lanes")
    mean_in_degree = degrees.agg(F.avg("moves_in")).first()[0]
    if mean_in_degree is None:
        return degrees.withColumn("score", F.lit(0.0))

    weighted_edges = _build_weighted_edges(edges, products, damping)
    teleport = 1 - damping
    ranks = products.table.withColumn(
        "rank", F.col("moves_in") * (damping / mean_in_degree) + teleport
    )
    for num_steps in count(_STEPS_PER_CHECKPOINT, _STEPS_PER_CHECKPOINT):
        for _ in range(_STEPS_PER_CHECKPOINT):
            ranks = _pagerank_step(
                weighted_edges, ranks, teleport, products.fits_broadcast(num_steps)
            )
        ranks = materialize_as_parquet(
            ranks.withColumn("implied_jump", F.expr("previous - rank") + teleport)
        )
        min_teleport, max_teleport, teleport, total_rank = ranks.selectExpr(
            "min(implied_jump)",
            "max(implied_jump)",
            "avg(implied_jump)",
            "sum(previous)",
        ).first()
        if max_teleport <= min_teleport * (1 + tolerance):
            scores = ranks.select(
                "product_id", (F.col("previous") / total_rank).alias("score")
            )
            return degrees.join(scores, "product_id")


def _compute_degrees(edges: DataFrame) -> DataFrame:
    """Compute each product's weighted degrees and its out-edge salt bucket count (``lanes``)."""
    endpoints = edges.selectExpr(
        """inline(array(struct(source AS product_id, 0L AS moves_in, count AS moves_out),
                        struct(target AS product_id, count AS moves_in, 0L AS moves_out)))"""
    )
    return endpoints.groupBy("product_id").agg(
        F.expr("sum(moves_in) AS moves_in"),
        F.expr("sum(moves_out) AS moves_out"),
        F.expr(
            f"1 + count_if(moves_out > 0) DIV {get_hot_key_threshold(edges.sparkSession)} AS lanes"
        ),
    )


def _build_weighted_edges(
    edges: DataFrame, products: LookupTable, damping: float
) -> DataFrame:
    """Weight each edge by the ``share`` of its source's rank that it passes to its ``target``.

    Every product also gets a zero-weight self-loop, which preserves its own values across an
    iteration. Edges are stored sorted by target, so inflows are pre-aggregated before the shuffle.
    """
    weighted_edges = products.join(
        edges.withColumnRenamed("source", "product_id")
    ).selectExpr(
        "product_id",
        "pmod(xxhash64(target), lanes) AS lane",
        "target",
        f"{damping}D * count / moves_out AS share",
    )
    self_loops = products.table.selectExpr(
        "product_id", "0L AS lane", "product_id AS target", "0D AS share"
    )
    return materialize_as_parquet(
        weighted_edges.unionByName(self_loops).orderBy("target", "product_id")
    )


def _pagerank_step(
    edges: DataFrame, ranks: DataFrame, teleport: float, broadcast: bool
) -> DataFrame:
    """Run one PageRank iteration, returning the new ranks alongside the ``previous`` ones.

    Each ``broadcast`` collects one row per product on the driver, so all iterations share one
    broadcast limit. Above that limit, each rank is replicated to the salt buckets of its edges,
    and the edges are shuffled once for all iterations in a query.
    """
    if broadcast:
        contributions = edges.join(F.broadcast(ranks), "product_id")
    else:
        replicated_ranks = ranks.selectExpr(
            "*", "explode(sequence(0, lanes - 1)) AS lane"
        )
        contributions = edges.join(
            replicated_ranks.hint("shuffle_hash"), ["product_id", "lane"]
        )
    new_ranks = contributions.groupBy("target").agg(
        F.expr(f"{teleport}D + sum(share * rank) AS rank"),
        F.expr("max(if(target = product_id, rank, NULL)) AS previous"),
        F.expr("max(if(target = product_id, lanes, NULL)) AS lanes"),
    )
    return new_ranks.withColumnRenamed("target", "product_id")


def find_product_components(transitions: DataFrame, min_users: int = 3) -> DataFrame:
    """Find the connected components of the product graph.

    Two products share an edge if at least ``min_users`` users moved between them. Each component
    is identified by its smallest product id.
    """
    pairs = transitions.select("user_id", *_order_endpoints("source", "target"))
    edges = (
        pairs.distinct().groupBy("a", "b").count().where(F.col("count") >= min_users)
    )
    members = materialize(connected_components(edges.select("a", "b")))
    components = members.groupBy("component").agg(
        F.expr("min(node) AS group_id"), F.expr("count(*) AS group_size")
    )
    labelled = LookupTable(components, ["component"]).join(members)
    return labelled.selectExpr("node AS product_id", "group_id", "group_size")


def connected_components(edges: DataFrame) -> DataFrame:
    """Assign a ``component`` label to each ``node`` of the undirected edges ``(a, b)``.

    Uses randomised contraction (Bögeholz, Brand and Todor, "In-database connected component
    analysis", 2020). In each round, every node is merged into the lowest-hash node among itself and
    its neighbours, which shrinks the graph by a constant factor regardless of its diameter.
    """
    edges = materialize(edges)
    rounds = []
    for seed in count():
        rounds.append(_find_representatives(edges, seed))
        edges = materialize_as_parquet(_contract_edges(edges, rounds[-1]))
        if edges.isEmpty():
            break

    labels = rounds[0].table.selectExpr("node AS member", "leader AS node")
    for representatives in rounds[1:]:
        labels = representatives.join(labels, "left").selectExpr(
            "member", "coalesce(leader, node) AS node"
        )
        if not representatives.is_broadcast:
            labels = materialize(labels)
    return labels.selectExpr("member AS node", "node AS component")


def _find_representatives(edges: DataFrame, seed: int) -> LookupTable:
    """Map each node to its ``leader``, the lowest-hash node among itself and its neighbours."""
    hash_a, hash_b = (F.xxhash64(F.lit(seed), endpoint) for endpoint in "ab")
    min_hash_node = F.when(hash_a < hash_b, F.col("a")).otherwise(F.col("b"))
    representative = F.min_by(min_hash_node, F.least(hash_a, hash_b)).alias("leader")
    incident_edges = edges.withColumn("node", F.explode(F.array("a", "b")))
    return LookupTable(incident_edges.groupBy("node").agg(representative), ["node"])


def _contract_edges(edges: DataFrame, representatives: LookupTable) -> DataFrame:
    """Replace endpoints with their representatives, dropping self-loops and duplicate edges."""
    a_mapped = representatives.join(edges.selectExpr("a AS node", "b"))
    both_mapped = representatives.join(a_mapped.selectExpr("leader AS a", "b AS node"))
    return (
        both_mapped.where("a != leader")
        .select(*_order_endpoints("a", "leader"))
        .distinct()
    )


def _order_endpoints(left: str, right: str) -> tuple[Column, Column]:
    return F.least(left, right).alias("a"), F.greatest(left, right).alias("b")
