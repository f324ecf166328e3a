"""Embedding deduplication by cosine similarity, with a lossless int8 prefilter.

Each distinct vector is normalised and quantised to int8, and the norm of its quantisation error is
stored. Codes are multiplied one tile (pair of blocks) at a time, and the errors turn each dot
product into an upper bound on the cosine similarity. Only candidates whose bound reaches the
threshold are joined to their full embeddings and verified in double precision, so there are no
false negatives. The work is quadratic in the number of distinct vectors, but each task holds only
two blocks and pairs are never shuffled.
"""

from collections.abc import Iterator
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.links import (
    SUMMARY_SCHEMA,
    block_count,
    distinct_nodes,
    build_duplicate_clusters,
    summarise_tile,
    assign_clusters,
)
from shoptally.operators.skew import LookupTable

_QUANTISATION_LEVELS = 127
# Allows for rounding error in the bound itself, which is computed in single precision.
_BOUND_TOLERANCE = 1e-5
_VALUES_PER_STEP = 2**20
_MIN_BLOCK_ROWS = 256

_CODE_SCHEMA = (
    "node long, dimension int, codes array<tinyint>, scale double, error double"
)


def cluster_embeddings(
    vectors: DataFrame, threshold: float = 0.95, block_bytes: int = 4 * 2**20
) -> DataFrame:
    """Cluster rows by linking those with an ``embedding`` cosine similarity >= ``threshold``.

    Returns one row per input row with ``vec_id``, ``n_links`` (number of matching rows),
    ``component_id`` (smallest id in the connected component) and ``kept`` (whether the row has that
    id). Rows with a null id are never linked, nor are vectors that are null, empty, all zero or
    contain a null or non-finite value. Vectors of different dimensions are not linked to each
    other; duplicate rows are.
    """
    if not -1 <= threshold <= 1:
        raise ValueError("a cosine lies between -1 and 1")
    is_valid = F.expr(
        """forall(embedding, x -> x IS NOT NULL AND abs(x) < double('inf'))
           AND exists(embedding, x -> x != 0)"""
    )
    digest = F.concat_ws(
        ":", *(F.hex(F.xxhash64(F.lit(seed), "embedding")) for seed in (1, 2))
    )
    embeddings = vectors.selectExpr("bigint(vec_id) AS id", "embedding")
    embeddings = embeddings.withColumn("digest", F.when(is_valid, digest))
    nodes = distinct_nodes(embeddings, "embedding")

    def prefilter(blocks: pa.Table) -> pa.Table:
        return _screen_tile(blocks, threshold)

    def verify(members: pa.Table) -> pa.Table:
        return _verify_tile(members, threshold)

    tile_keys = "dimension", "left", "right"
    candidates = (
        _build_tiles(nodes, block_bytes)
        .groupBy(*tile_keys)
        .applyInArrow(
            prefilter, "dimension int, left long, right long, block long, node long"
        )
    )
    members = candidates.join(nodes.select("node", "copies", "embedding"), "node")
    clusters = build_duplicate_clusters(
        nodes, members.groupBy(*tile_keys).applyInArrow(verify, SUMMARY_SCHEMA)
    )
    return assign_clusters(embeddings, clusters).toDF(
        "vec_id", "n_links", "component_id", "kept"
    )


class QuantisedVectors(NamedTuple):
    """Unit vectors approximated as ``scale * codes``, each with an L2 error of at most ``error``."""

    codes: np.ndarray
    scale: np.ndarray
    error: np.ndarray

    @classmethod
    def of(cls, unit_vectors: np.ndarray) -> Self:
        """Quantise a matrix to int8 with a separate scale for each row."""
        scale = np.abs(unit_vectors).max(axis=1) / _QUANTISATION_LEVELS
        codes = np.rint(unit_vectors / scale[:, None]).astype(np.int8)
        return cls(
            codes, scale, np.linalg.norm(unit_vectors - scale[:, None] * codes, axis=1)
        )

    def pairs_possibly_above(
        self, other: Self, threshold: float
    ) -> Iterator[np.ndarray]:
        """Yield batches of candidate index pairs, including every pair that meets the threshold.

        With errors e and f, the dot product of two quantised unit vectors is within e + f + ef of
        their cosine similarity. Dot products of codes are integers, which the chosen float type
        represents exactly.
        """
        dtype = (
            np.float32
            if self.codes.shape[1] * _QUANTISATION_LEVELS**2 < 2**24
            else np.float64
        )
        codes, scale, error = (field.astype(dtype) for field in other)
        batch_size = 1 + _VALUES_PER_STEP // len(codes)
        for start in range(0, len(self.codes), batch_size):
            rows = slice(start, start + batch_size)
            bound = self.codes[rows].astype(dtype) @ codes.T
            bound *= self.scale[rows, None].astype(dtype)
            bound *= scale
            bound += (1 + self.error[rows, None].astype(dtype)) * (1 + error)
            flat_indices = np.flatnonzero(bound >= 1 + threshold - _BOUND_TOLERANCE)
            yield np.stack(np.divmod(flat_indices + start * len(codes), len(codes)))


def _to_matrix(vectors: pa.Array) -> np.ndarray:
    """Convert equal-length lists to a matrix with one row per list."""
    return pc.list_flatten(vectors).to_numpy().reshape(len(vectors), -1)


def _normalise_rows(vectors: pa.Array) -> np.ndarray:
    matrix = _to_matrix(vectors).astype(np.float64)
    matrix = np.ldexp(matrix, -np.frexp(np.abs(matrix).max(axis=1, keepdims=True))[1])
    return matrix / np.linalg.norm(matrix, axis=1, keepdims=True)


def _quantise(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        dimensions = batch["embedding"].value_lengths()
        for dimension in dimensions.unique():
            group = batch.filter(pc.equal(dimensions, dimension))
            quantised = QuantisedVectors.of(_normalise_rows(group["embedding"]))
            codes = pa.FixedSizeListArray.from_arrays(
                quantised.codes.ravel(), dimension.as_py()
            )
            yield pa.record_batch(
                {
                    "node": group["node"],
                    "dimension": pa.repeat(dimension, len(group)),
                    "codes": codes.cast(pa.list_(pa.int8())),
                    "scale": quantised.scale,
                    "error": quantised.error,
                }
            )


def _build_tiles(nodes: DataFrame, block_bytes: int) -> DataFrame:
    """Pack each ``block`` of codes into one row and replicate it to its ``(left, right)`` tiles."""
    min_blocks = F.sum(F.size("embedding")) / block_bytes
    block_counts = nodes.groupBy(F.size("embedding").alias("dimension")).agg(
        block_count(nodes.sparkSession, min_blocks, _MIN_BLOCK_ROWS).alias("blocks")
    )
    codes = nodes.select("node", "embedding").mapInArrow(_quantise, _CODE_SCHEMA)
    with_counts = LookupTable(block_counts, ["dimension"]).join(codes)
    blocks = with_counts.groupBy(
        "dimension", "blocks", F.expr("pmod(xxhash64(node), blocks) AS block")
    )
    packed = blocks.agg(
        F.collect_list(F.struct("node", *QuantisedVectors._fields)).alias("vectors")
    )
    block_pairs = packed.selectExpr("*", "explode(sequence(0, blocks - 1)) AS other")
    tile_exprs = "least(block, other) AS left", "greatest(block, other) AS right"
    return block_pairs.selectExpr("dimension", *tile_exprs, "block", "vectors")


def _screen_tile(blocks: pa.Table, threshold: float) -> pa.Table:
    """Return the nodes in a tile's one or two blocks that may have a match within the tile."""
    sides = [blocks["vectors"][row].values for row in (0, -1)]
    left, right = (
        QuantisedVectors(_to_matrix(codes), scale.to_numpy(), error.to_numpy())
        for _, codes, scale, error in map(pa.StructArray.flatten, sides)
    )
    nodes = pc.struct_field(pc.list_flatten(blocks["vectors"]), "node")
    is_candidate = np.zeros(len(nodes), bool)
    for rows, columns in left.pairs_possibly_above(right, threshold):
        columns += len(nodes) - len(sides[1])
        is_candidate[rows[rows != columns]] = is_candidate[columns[rows != columns]] = (
            True
        )
    block_keys = blocks.drop_columns("vectors").take(
        pc.list_parent_indices(blocks["vectors"])
    )
    return block_keys.append_column("node", nodes).filter(is_candidate)


def _verify_tile(members: pa.Table, threshold: float) -> pa.Table:
    """Verify a tile's candidate pairs in double precision and summarise the matches."""
    members = members.sort_by("block")
    unit_vectors = _normalise_rows(members["embedding"])
    left, right = (
        np.flatnonzero(pc.equal(members["block"], members[side]))
        for side in ("left", "right")
    )
    candidates = QuantisedVectors.of(unit_vectors[left]).pairs_possibly_above(
        QuantisedVectors.of(unit_vectors[right]), threshold
    )

    def iter_matches():
        for rows, columns in candidates:
            pairs = np.stack([left[rows], right[columns]])
            pairs = pairs[:, pairs[0] < pairs[1]]
            n_chunks = 1 + pairs.shape[1] * unit_vectors.shape[1] // _VALUES_PER_STEP
            for chunk in np.array_split(pairs, n_chunks, axis=1):
                yield chunk[:, np.vecdot(*unit_vectors[chunk]) >= threshold]

    return summarise_tile(members, iter_matches())
