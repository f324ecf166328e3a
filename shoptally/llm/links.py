"""Build duplicate clusters and per-row link counts from the similar pairs found in each tile.

Rows with identical content share one ``node``. A tile compares two bounded-size blocks of nodes and
emits only each node's link count and the ``root`` of its connected component within the tile. The
pairs themselves are never shuffled, so a large group of near duplicates does not produce a row for
every pair.
"""

from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from shoptally.operators.graph import connected_components
from shoptally.operators.skew import LookupTable
from shoptally.sources.storage import materialize_as_parquet

SUMMARY_SCHEMA = "node long, links long, root long"


def distinct_nodes(df: DataFrame, content_col: str) -> DataFrame:
    """Deduplicate by ``digest``, returning ``node``, ``first_id``, ``copies`` and the content.

    Rows with a null ``id`` or ``digest`` are dropped.
    """
    groups = df.dropna(subset=["id", "digest"]).groupBy("digest")
    nodes = groups.agg(
        F.min("id").alias("first_id"),
        F.count("*").alias("copies"),
        F.first(content_col).alias(content_col),
    )
    return materialize_as_parquet(
        nodes.withColumn("node", F.monotonically_increasing_id())
    )


def block_count(spark: SparkSession, min_blocks: Column, min_block_rows: int) -> Column:
    """Return an aggregate expression for the number of blocks to split a group of nodes into.

    Each extra block replicates the whole group once more. The count therefore exceeds
    ``min_blocks``, the number needed for tiles to fit in a task, only as far as needed to give
    every task a tile.
    """
    n_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    blocks_for_parallelism = F.least(
        F.count("*") / min_block_rows, F.lit((2 * n_partitions) ** 0.5)
    )
    return F.ceil(F.greatest(min_blocks, blocks_for_parallelism))


def summarise_tile(
    members: pa.Table, pairs: Iterable[tuple[np.ndarray, np.ndarray]]
) -> pa.Table:
    """Aggregate batches of distinct ``members`` index pairs into ``SUMMARY_SCHEMA`` rows."""
    nodes = members["node"].to_numpy()
    copies = members["copies"].to_numpy()
    order = np.argsort(nodes)
    rank = np.argsort(order)
    link_counts = np.zeros(len(nodes), np.int64)
    roots = np.arange(len(nodes))
    for left, right in pairs:
        src = np.concatenate([left, right])
        dst = np.concatenate([right, left])
        np.add.at(link_counts, src, copies[dst])
        roots = _merge_components(roots, rank[src], rank[dst])
    summary = pa.table(
        {"node": nodes, "links": link_counts, "root": nodes[order[roots[rank]]]}
    )
    return summary.filter(link_counts > 0)


def _merge_components(
    roots: np.ndarray, src: np.ndarray, dst: np.ndarray
) -> np.ndarray:
    """Merge components along new edges and return the smallest member of each node's component.

    Edges must be given in both directions.
    """
    while (roots[src] != roots[dst]).any():
        np.minimum.at(roots, roots[src], roots[dst])
        while (roots != roots[roots]).any():
            roots = roots[roots]
    return roots


def build_duplicate_clusters(nodes: DataFrame, summaries: DataFrame) -> LookupTable:
    """Build a lookup from ``digest`` to ``n_links`` (per row) and ``class_id``.

    Only nodes with a duplicate or a link are included. ``class_id`` is the smallest id in the
    cluster. If different rows share an id, separate clusters can have the same ``class_id``;
    ``component`` distinguishes them.
    """
    linked_nodes = summaries.groupBy("node").agg(
        F.sum("links").alias("links"), F.collect_set("root").alias("roots")
    )
    linked_nodes = materialize_as_parquet(
        linked_nodes.withColumn("leader", F.array_min("roots"))
    )
    # Tiles emit star graphs, so only a node's roots from different tiles still need merging.
    root_edges = (
        linked_nodes.selectExpr("leader AS a", "explode(roots) AS b")
        .where("a != b")
        .distinct()
    )
    components = connected_components(root_edges).withColumnRenamed("node", "leader")
    node_components = LookupTable(components, ["leader"]).join(linked_nodes, "left")
    members = materialize_as_parquet(
        nodes.join(node_components, "node", "left")
        .selectExpr(
            "digest",
            "first_id",
            "copies - 1 + coalesce(links, 0) AS n_links",
            "coalesce(component, leader, node) AS component",
        )
        .where("n_links > 0")
    )
    cluster_ids = members.groupBy("component").agg(F.min("first_id").alias("class_id"))
    clustered = LookupTable(cluster_ids, ["component"]).join(members)
    return LookupTable(clustered.drop("first_id"), ["digest"])


def assign_clusters(df: DataFrame, clusters: LookupTable) -> DataFrame:
    """Map each ``(id, digest)`` row to ``id``, ``n_links``, ``class_id`` and ``kept``."""
    keyed_rows = df.selectExpr("id", "if(id IS NULL, NULL, digest) AS digest")
    clustered = clusters.join(keyed_rows, "left").selectExpr(
        "id", "coalesce(n_links, 0L) AS n_links", "coalesce(class_id, id) AS class_id"
    )
    return clustered.withColumn("kept", F.expr("id <=> class_id"))
