"""Near-duplicate detection by Jaccard similarity of word n-grams, using MinHash LSH.

Each distinct text gets a signature split into bands, and texts that match in a band share a bucket.
Buckets are not exploded into pairs. Instead, their members are grouped into bounded-size blocks,
each pair of blocks that share a bucket forms a tile, and each tile compares the full n-gram sets of
its two sides by matrix multiplication. A pair is therefore verified only once, however many bands
it collides in, and a skewed bucket is spread across many tasks.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.arrays import run_start_mask, parent_indices
from shoptally.llm.batches import map_texts
from shoptally.llm.columns import select_id_and_text, text_digest
from shoptally.llm.links import (
    SUMMARY_SCHEMA,
    block_count,
    distinct_nodes,
    build_duplicate_clusters,
    summarise_tile,
    assign_clusters,
)
from shoptally.llm.minhash import Banding, hash_shingles, lsh_buckets
from shoptally.operators.skew import LookupTable
from shoptally.sources.storage import materialize_as_parquet

_BLOCK_BYTES = 2 * 2**20
_MIN_BLOCK_ROWS = 128
_SHINGLES_PER_MATMUL = 4096


@dataclass(frozen=True)
class JaccardJoin:
    """Links texts whose ``ngram``-word shingles have a Jaccard similarity >= ``threshold``.

    Pairs below the threshold are never linked. A pair exactly at the threshold is found with
    probability at least ``recall``, and more similar pairs almost always. Texts are lowercased and
    split on whitespace. A text shorter than an n-gram is treated as a single shingle, so null,
    empty and blank texts are duplicates of each other. Duplicate rows are linked; rows with a null
    id never are.
    """

    ngram: int = 5
    threshold: float = 0.8
    recall: float = 0.9999
    max_hashes: int = 192
    block_rows: int = 1024

    def classes(self, docs: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``n_links`` (matching rows), ``class_id`` and ``kept`` for each row.

        ``class_id`` is the smallest id in the cluster, and ``kept`` marks the row with that id.
        """
        sketches = self._sketches(docs)
        return assign_clusters(sketches, self._link(docs, sketches)).withColumnRenamed(
            "id", "doc_id"
        )

    def keep_one_per_class(self, docs: DataFrame) -> DataFrame:
        """Deduplicate ``docs``, keeping the full row with the smallest id in each cluster.

        If several rows share that id, the one whose JSON representation sorts first is kept.
        """
        sketches = self._sketches(docs)
        clusters = self._link(docs, sketches)
        keyed_docs = docs.select(
            F.struct("*").alias("doc"), text_digest().alias("digest")
        )
        clustered = clusters.join(keyed_docs, "left").withColumn(
            "leads", F.expr("doc.doc_id = class_id")
        )
        canonical_counts = (
            clusters.join(sketches).where("id = class_id").groupBy("component").count()
        )
        if canonical_counts.where("count > 1").isEmpty():
            return clustered.where("leads IS NOT false").select("doc.*")
        # Breaking ties between rows with the same id requires a second pass over the texts.
        tied = clustered.where("leads").groupBy("component")
        canonical_docs = tied.agg(F.min_by("doc", F.to_json("doc")).alias("doc"))
        return (
            clustered.where("leads IS NULL")
            .select("doc.*")
            .union(canonical_docs.select("doc.*"))
        )

    def _sketches(self, docs: DataFrame) -> DataFrame:
        """Return ``id``, ``digest`` and a ``sketch`` (byte size and LSH buckets) for each row."""
        banding = Banding.for_recall(self.threshold, self.recall, self.max_hashes)
        buckets = lsh_buckets(F.col("text"), banding, self.ngram)
        sketch = F.struct(
            F.octet_length("text").alias("size"), buckets.alias("buckets")
        )
        columns = (
            F.col("doc_id").alias("id"),
            text_digest().alias("digest"),
            sketch.alias("sketch"),
        )
        return materialize_as_parquet(select_id_and_text(docs).select(*columns))

    def _link(self, docs: DataFrame, sketches: DataFrame) -> LookupTable:
        nodes = distinct_nodes(sketches, "sketch")
        candidates = _assign_blocks(_find_candidates(nodes), self.block_rows)
        ngram, threshold = self.ngram, self.threshold

        def verify(tile_key: tuple[pa.Scalar, ...], members: pa.Table) -> pa.Table:
            return _verify_tile(members, tile_key[0] == tile_key[1], threshold)

        candidate_keys = LookupTable(
            candidates.selectExpr("first_id AS doc_id", "digest"), ["doc_id", "digest"]
        )
        texts = candidate_keys.join(
            select_id_and_text(docs).withColumn("digest", text_digest()), "left_semi"
        )
        shingles = map_texts(
            F.col("text"), lambda texts: hash_shingles(texts, ngram), "array<long>"
        )
        members = candidates.join(
            texts.drop("doc_id").dropDuplicates(["digest"]), "digest"
        )
        members = members.select("block", "node", "copies", shingles.alias("shingles"))
        tiles = members.join(_assign_tiles(candidates), "node").groupBy("left", "right")
        return build_duplicate_clusters(
            nodes, tiles.applyInArrow(verify, SUMMARY_SCHEMA)
        )


def _find_candidates(nodes: DataFrame) -> DataFrame:
    """Return nodes that share a bucket, with ``home`` as the smallest node in their buckets."""
    node_buckets = nodes.select("node", F.explode("sketch.buckets").alias("bucket"))
    buckets = node_buckets.groupBy("bucket").agg(
        F.min("node").alias("home"), F.count("*").alias("n")
    )
    shared_buckets = LookupTable(buckets.where("n > 1").drop("n"), ["bucket"])
    blocking_keys = (
        shared_buckets.join(node_buckets)
        .groupBy("node")
        .agg(F.min("home").alias("home"))
    )
    return materialize_as_parquet(
        nodes.join(blocking_keys, "node").select("*", "sketch.*").drop("sketch")
    )


def _assign_blocks(candidates: DataFrame, block_rows: int) -> DataFrame:
    """Add a ``block`` id based on ``home``, salting oversized groups to split them evenly."""
    min_blocks = F.greatest(F.count("*") / block_rows, F.sum("size") / _BLOCK_BYTES)
    n_blocks = block_count(candidates.sparkSession, min_blocks, _MIN_BLOCK_ROWS)
    block_counts = LookupTable(
        candidates.groupBy("home").agg(n_blocks.alias("parts")), ["home"]
    )
    block = F.xxhash64("home", F.pmod(F.xxhash64("node"), "parts"))
    return block_counts.join(candidates).withColumn("block", block)


def _assign_tiles(candidates: DataFrame) -> DataFrame:
    """Map each ``node`` to the ``(left, right)`` tiles that cover its candidate pairs."""
    node_buckets = candidates.select(
        "node", "block", F.explode("buckets").alias("bucket")
    )
    buckets = node_buckets.groupBy("bucket").agg(
        F.collect_set("block").alias("blocks"), F.count("*").alias("n")
    )
    shared_buckets = LookupTable(buckets.where("n > 1").drop("n"), ["bucket"])
    candidate_blocks = F.array_distinct(F.flatten(F.collect_list("blocks"))).alias(
        "others"
    )
    node_blocks = (
        shared_buckets.join(node_buckets).groupBy("node", "block").agg(candidate_blocks)
    )
    return node_blocks.selectExpr(
        "node", "block", "explode(others) AS other"
    ).selectExpr(
        "node", "least(block, other) AS left", "greatest(block, other) AS right"
    )


def _verify_tile(members: pa.Table, is_diagonal: bool, threshold: float) -> pa.Table:
    """Summarise the pairs in a tile whose exact Jaccard similarity meets the threshold."""
    left, right = (
        np.flatnonzero(pc.equal(members["block"], members[side]))
        for side in ("left", "right")
    )
    sizes, intersections = _count_intersections(
        members["shingles"].combine_chunks(), left, right
    )
    is_match = (
        intersections / (sizes[left, None] + sizes[right] - intersections) >= threshold
    )
    rows, columns = np.nonzero(np.triu(is_match, 1) if is_diagonal else is_match)
    return summarise_tile(members, [(left[rows], right[columns])])


def _count_intersections(
    sets: pa.ListArray, left: np.ndarray, right: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the size of each set and the intersection size of every left/right pair."""
    values = sets.flatten().to_numpy()
    rows = parent_indices(sets.value_lengths().to_numpy())
    order = np.argsort(values, kind="stable")
    order = order[run_start_mask(values[order], rows[order])]
    values, rows = values[order], rows[order]
    sizes = np.bincount(rows, minlength=len(sets))

    is_run_start = run_start_mask(values)
    is_shared = ~(is_run_start & np.roll(is_run_start, -1))
    rows = rows[is_shared]
    columns = np.cumsum(is_run_start[is_shared]) - 1
    intersections = np.zeros((len(left), len(right)))
    chunk_starts = np.flatnonzero(run_start_mask(columns // _SHINGLES_PER_MATMUL))
    for start, end in zip(chunk_starts, [*chunk_starts[1:], len(columns)]):
        incidence = np.zeros(
            (len(sets), columns[end - 1] - columns[start] + 1), np.float32
        )
        incidence[rows[start:end], columns[start:end] - columns[start]] = 1
        intersections += incidence[left] @ incidence[right].T
    return sizes, intersections
