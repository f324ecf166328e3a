"""Training data for the classifiers: a bounded sample of examples and per-class feature counts."""

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.batches import slice_batches, build_count_table
from shoptally.llm.columns import select_id_and_text, text_digest
from shoptally.llm.minhash import Banding, lsh_buckets
from shoptally.operators.skew import LookupTable
from shoptally.sources.storage import materialize_as_parquet

# Maps texts to parallel arrays of row indices and hashed features, one entry per distinct pair.
Features = Callable[[pa.Array], tuple[np.ndarray, np.ndarray]]

_DEDUP_BANDING = Banding(bands=6, rows=3)
_DEDUP_NGRAM = 5
# A text has several features per byte, so they are counted in small slices.
_SLICE_BYTES = 2**19


def select_training_examples(
    docs: DataFrame, labels: DataFrame, max_documents: int
) -> DataFrame:
    """Return ``label``, ``text`` and ``digest`` for at most ``max_documents`` labelled ids.

    ``labels`` has ``doc_id`` and ``label`` columns. Labels other than 0 and 1 are ignored, and
    conflicting labels resolve to 1. Ids are sampled by hash. Exact and near duplicates are reduced
    to one example; otherwise every word of a heavily duplicated text would appear predictive of its
    class.
    """
    valid_labels = labels.where("doc_id IS NOT NULL AND label IN (0, 1)")
    doc_labels = valid_labels.groupBy(F.col("doc_id").cast("long").alias("doc_id")).agg(
        F.max(F.col("label").cast("int")).alias("label")
    )
    # Downsample first, or the limit would collect max_documents ids from every partition.
    downsample_factor = max(doc_labels.count() // (2 * max_documents), 1)
    downsampled = doc_labels.where(F.pmod(F.xxhash64("doc_id"), downsample_factor) == 0)
    sampled_labels = downsampled.orderBy(F.xxhash64("doc_id")).limit(max_documents)
    labelled = select_id_and_text(docs).join(F.broadcast(sampled_labels), "doc_id")
    buckets = lsh_buckets(F.col("text"), _DEDUP_BANDING, _DEDUP_NGRAM)
    examples = materialize_as_parquet(
        labelled.select(
            "label", "text", text_digest().alias("digest"), buckets.alias("buckets")
        ).withColumn("key", F.monotonically_increasing_id())
    )
    example_buckets = examples.selectExpr(
        "key", "digest", "label", "explode(buckets) AS bucket"
    )
    first_per_bucket = example_buckets.groupBy("bucket").agg(
        F.expr("min_by(key, (digest, -label, key)) AS key")
    )
    deduped_keys = (
        first_per_bucket.groupBy("key")
        .count()
        .where(F.col("count") == _DEDUP_BANDING.bands)
    )
    return (
        LookupTable(deduped_keys, ["key"])
        .join(examples, "left_semi")
        .select("label", "text", "digest")
    )


def count_features_by_class(
    examples: DataFrame, extract_features: Features, hash_bits: int
) -> np.ndarray:
    """Count the examples containing each feature, in an array indexed by label and feature id.

    Feature ids must be less than ``2 ** hash_bits``.
    """

    def iter_increments(batches):
        for batch in slice_batches(batches, _SLICE_BYTES):
            rows, feature_ids = extract_features(batch["text"])
            yield batch["label"].to_numpy().astype(np.int64)[
                rows
            ] << hash_bits | feature_ids, 1.0

    return build_count_table(
        examples.select("label", "text"), iter_increments, 2 << hash_bits
    ).reshape(2, -1)


def log_count_ratios(
    counts: np.ndarray, smoothing: float, without: int | None = None
) -> np.ndarray:
    """Return the log ratio of each feature's frequency in class 1 to its frequency in class 0.

    The ``smoothing`` pseudocounts are split in proportion to the class totals, so an unseen feature
    scores 0. ``without`` applies a leave-one-out correction by subtracting one from every count of
    that class. A training example is then scored as if it were unseen, so its rare features do not
    leak its label.
    """
    totals = counts.sum(axis=1, keepdims=True) + 1
    if without is not None:
        counts = np.maximum(counts - (np.arange(2) == without)[:, None], 0)
    log_counts = np.log(counts * (totals.sum() / totals) + smoothing)
    return log_counts[1] - log_counts[0]
