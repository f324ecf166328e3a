"""Deduplicate passages across documents using difference-cover anchors.

A difference cover is a set of residues modulo a period such that any two positions can be shifted
into it by the same offset, smaller than the period. Short n-grams (anchors) are hashed only at
those positions, yet two identical windows always contain an anchor at the same offset. Anchors
shared between documents are extended to their enclosing windows, and only those candidate windows
are compared across the corpus.

Both comparisons shuffle hashes rather than document pairs, and the texts are shuffled only once.
"""

from collections.abc import Callable
from dataclasses import dataclass
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.llm.arrays import sizes_to_offsets, to_list_array, mix64, run_start_mask
from shoptally.llm.batches import slice_batches
from shoptally.llm.columns import select_id_and_text
from shoptally.llm.words import TokenizedTexts, hash_ngrams

_TEXT_BYTES_PER_SHARD = 32 * 2**20


def remove_repeated_passages(docs: DataFrame, window: int = 13) -> DataFrame:
    """Remove every sequence of ``window`` words that also occurs under a smaller ``doc_id``.

    Words are split on ASCII whitespace and compared exactly; matching uses the original input.
    Returns ``doc_id``, ``n_words``, ``n_removed`` and ``text`` (the remaining words joined by
    spaces) for each row. Null text is treated as empty. Rows with the same id are not deduplicated
    against each other, and rows with a null id are excluded from matching. Windows are considered
    equal if they share a 64-bit hash and a shard assigned by a second hash, so the per-window
    collision risk does not grow with corpus size.
    """
    if window < 1:
        raise ValueError("a window has at least one word")
    texts = select_id_and_text(docs)
    total_bytes = texts.agg(F.sum(F.octet_length("text"))).first()[0] or 0
    num_partitions = int(docs.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    num_shards = max(num_partitions, total_bytes // _TEXT_BYTES_PER_SHARD)
    period = (window + 1) // 2
    matcher = _PassageMatcher(window, period, difference_cover(period))

    # Both joins are left joins with the same left side, so Spark can reuse its shuffle.
    shared_anchors = _find_duplicate_keys(
        texts, matcher.anchors, "int", num_shards, spare_first=False
    )
    with_anchors = texts.join(shared_anchors, "doc_id", "left")
    duplicate_windows = _find_duplicate_keys(
        with_anchors, matcher.extensions, "long", num_shards, spare_first=True
    )
    return texts.join(duplicate_windows, "doc_id", "left").mapInArrow(
        lambda batches: map(matcher.remove, slice_batches(batches)),
        "doc_id long, n_words long, n_removed long, text string",
    )


def difference_cover(period: int) -> tuple[int, ...]:
    """Greedily pick a small residue set whose differences cover all residues modulo ``period``."""
    cover, uncovered = [0], set(range(1, period))

    def get_new_differences(residue):
        return uncovered & {
            sign * (residue - other) % period for other in cover for sign in (1, -1)
        }

    while uncovered:
        best = max(range(period), key=lambda residue: len(get_new_differences(residue)))
        uncovered -= get_new_differences(best)
        cover.append(best)
    return tuple(sorted(cover))


class _NgramOccurrences(NamedTuple):
    """The ``row`` index, ``key`` and 64-bit sharding hash (``route``) of each n-gram in a batch."""

    row: np.ndarray
    key: np.ndarray
    route: np.ndarray


@dataclass(frozen=True)
class _PassageMatcher:
    """The three deduplication passes. The last two read the previous pass's matches from ``keys``."""

    window: int
    period: int
    cover: tuple[int, ...]

    @property
    def anchor_size(self) -> int:
        return self.window - self.period + 1

    def anchors(self, batch: pa.RecordBatch) -> _NgramOccurrences:
        """Extract the anchor n-grams from every text in the batch."""
        words = TokenizedTexts.split(batch["text"])
        hashes = words.hashes()
        rows, starts, keys = self._anchors(words, hashes)
        return _NgramOccurrences(
            rows, keys, hash_ngrams(hashes, starts, self.anchor_size, seed=1)
        )

    def extensions(self, batch: pa.RecordBatch) -> _NgramOccurrences:
        """Extract the candidate windows that contain a shared anchor."""
        words = TokenizedTexts.split(
            pc.if_else(batch["keys"].is_valid(), batch["text"], "")
        )
        hashes = words.hashes()
        rows, starts, keys = self._anchors(words, hashes)
        anchor_prefix_counts = _prefix_counts(
            starts[_isin_by_row(batch["keys"], rows, keys)], len(hashes)
        )
        rows, starts = words.ngram_starts(self.window)
        is_candidate = (
            anchor_prefix_counts[starts + self.period] > anchor_prefix_counts[starts]
        )
        keys, shard_hashes = (
            hash_ngrams(hashes, starts[is_candidate], self.window, seed)
            for seed in (0, 1)
        )
        return _NgramOccurrences(rows[is_candidate], keys.view(np.int64), shard_hashes)

    def remove(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Remove the words covered by duplicate windows from each text."""
        words = TokenizedTexts.split(batch["text"])
        rows, starts = words.ngram_starts(self.window)
        keys = hash_ngrams(words.hashes(), starts, self.window)
        duplicate_starts = starts[_isin_by_row(batch["keys"], rows, keys)]
        num_words = len(words.strings)
        coverage = _prefix_counts(duplicate_starts, num_words) - _prefix_counts(
            duplicate_starts + self.window, num_words
        )
        remaining = words.where(coverage[1:] == 0)
        text = pc.binary_join(
            to_list_array(remaining.bounds, remaining.strings),
            pa.scalar(" ", remaining.strings.type),
        )
        word_counts = {
            "n_words": words.sizes,
            "n_removed": words.sizes - remaining.sizes,
        }
        return pa.record_batch({"doc_id": batch["doc_id"], **word_counts, "text": text})

    def _anchors(
        self, words: TokenizedTexts, hashes: np.ndarray
    ) -> tuple[np.ndarray, ...]:
        """Return the row index, start position and key of each anchor.

        32-bit keys are sufficient because a hash collision only adds candidate windows.
        """
        rows, starts = words.ngram_starts(self.anchor_size)
        in_cover = np.isin(np.arange(self.period), self.cover)
        is_anchor = in_cover[(starts - words.bounds[rows]) % self.period]
        keys = hash_ngrams(hashes, starts[is_anchor], self.anchor_size).astype(np.int32)
        return rows[is_anchor], starts[is_anchor], keys


def _prefix_counts(positions: np.ndarray, size: int) -> np.ndarray:
    """For each index from 0 to ``size``, count the ``positions`` strictly before it."""
    return sizes_to_offsets(np.bincount(positions, minlength=size)[:size])


def _isin_by_row(
    key_lists: pa.ListArray, rows: np.ndarray, keys: np.ndarray
) -> np.ndarray:
    """Return a mask of the keys that appear in their row's key list."""

    def build_composite_keys(rows, keys):
        return pa.array(mix64(rows) + keys.astype(np.uint64))

    lookup_keys = build_composite_keys(
        key_lists.value_parent_indices().to_numpy(), key_lists.flatten().to_numpy()
    )
    mask = key_lists.is_valid().to_numpy(zero_copy_only=False)[rows]
    mask[mask] = pc.is_in(
        build_composite_keys(rows[mask], keys[mask]), lookup_keys
    ).to_numpy(zero_copy_only=False)
    return mask


def _find_duplicate_keys(
    texts: DataFrame,
    extract_ngrams: Callable[[pa.RecordBatch], _NgramOccurrences],
    key_type: str,
    num_shards: int,
    spare_first: bool,
) -> DataFrame:
    """Return the ``keys`` each ``doc_id`` shares with another id (a smaller id if ``spare_first``).

    Each batch slice resolves its own duplicates map-side and sends only a key's first document to
    that key's shard. This limits skew: even a passage found in a third of all documents adds just
    one entry per slice to that shard.
    """

    def find_local_duplicates(batches):
        for batch in slice_batches(batches):
            batch = batch.filter(batch["doc_id"].is_valid())
            rows, keys, shard_hashes = extract_ngrams(batch)
            ids = batch["doc_id"].to_numpy()[rows]
            first_idx, dup_idx = _find_first_and_duplicate_indices(
                shard_hashes, ids, spare_first
            )
            yield _pack_entries_by_shard(
                shard_hashes[first_idx] % num_shards,
                keys[first_idx],
                ids[first_idx],
                settled=False,
            )
            yield _pack_entries_by_shard(
                mix64(ids[dup_idx]) % num_shards,
                keys[dup_idx],
                ids[dup_idx],
                settled=True,
            )

    def find_shard_duplicates(packed_entries: pa.Table) -> pa.Table:
        def unpack_entries(settled):
            filtered = packed_entries.filter(
                pc.equal(packed_entries["settled"], settled)
            )
            return pa.table(
                {name: pc.list_flatten(filtered[name]) for name in ("doc_id", "key")}
            )

        candidates = unpack_entries(settled=False)
        _, dup_idx = _find_first_and_duplicate_indices(
            candidates["key"].to_numpy(), candidates["doc_id"].to_numpy(), spare_first
        )
        return pa.concat_tables(
            [unpack_entries(settled=True), candidates.take(dup_idx)]
        )

    schema = f"shard int, settled boolean, doc_id array<long>, key array<{key_type}>"
    entries_by_shard = texts.mapInArrow(find_local_duplicates, schema).groupBy("shard")
    duplicates = entries_by_shard.applyInArrow(
        find_shard_duplicates, f"doc_id long, key {key_type}"
    )
    return duplicates.groupBy("doc_id").agg(F.collect_set("key").alias("keys"))


def _find_first_and_duplicate_indices(
    keys: np.ndarray, ids: np.ndarray, spare_first: bool
) -> tuple[np.ndarray, np.ndarray]:
    """Return sorted indices of each key's first document and of those where it is a duplicate."""
    order = np.lexsort((ids, keys))
    order = order[run_start_mask(keys[order], ids[order])]
    is_first = run_start_mask(keys[order])
    is_duplicate = ~is_first if spare_first else ~(is_first & np.roll(is_first, -1))
    return np.sort(order[is_first]), np.sort(order[is_duplicate])


def _pack_entries_by_shard(
    shard_ids: np.ndarray, keys: np.ndarray, ids: np.ndarray, settled: bool
) -> pa.RecordBatch:
    """Pack entries into one row per shard, which takes half the space of one row per entry."""
    order = np.argsort(shard_ids, kind="stable")
    starts = np.flatnonzero(run_start_mask(shard_ids[order]))
    offsets = np.append(starts, len(order))
    return pa.record_batch(
        {
            "shard": shard_ids[order[starts]].astype(np.int32),
            "settled": np.full(len(starts), settled),
            "doc_id": to_list_array(offsets, ids[order]),
            "key": to_list_array(offsets, keys[order]),
        }
    )
