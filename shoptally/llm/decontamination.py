"""Detect exact and edited copies of benchmark items in training text by seed-and-extend alignment.

Seeds are word n-grams of the items that are unlikely to occur by chance. The corpus is scanned for
seeds, the passages around the hits are joined to the items on the seed, and each candidate pair is
scored with word-level Smith-Waterman alignment. An n-gram's rarity is estimated from its word
frequencies in the deduplicated corpus. The rarest n-gram in each short sliding window is always a
seed, so an item that has leaked into a million documents is still covered by seeds end to end.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from shoptally.llm.arrays import (
    sizes_to_offsets,
    to_list_array,
    run_start_mask,
    concat_ranges,
    top_bits,
)
from shoptally.llm.batches import (
    map_texts,
    slice_batches,
    to_struct_array,
    sum_entries,
    build_count_table,
)
from shoptally.llm.columns import text_digest, sanitize_text
from shoptally.llm.words import TokenizedTexts, hash_ngrams
from shoptally.operators.skew import LookupTable
from shoptally.sources.storage import materialize_as_parquet

MATCH, MISMATCH, GAP = 2, -1, -1

_FREQUENCY_BITS = 16
_FILTER_BITS = 26
# Every item keeps this many of its rarest n-grams as seeds, however common they are.
_MIN_SEEDS = 3
# Matches of fewer words are treated as coincidental unless they cover the whole item.
_MIN_WORDS = 6

_PASSAGE_SCHEMA = "digest string, first_word long, words array<long>, hits array<struct<seed: long, place: long>>"
_ALIGNMENT_SCHEMA = (
    "digest string, item_id long, item_words int, score long, start long, end long"
)


@dataclass(frozen=True)
class Decontaminator:
    """Checks documents for contamination by benchmark items ``(item_id, text)``.

    Words are lowercased and stripped of surrounding punctuation. An n-gram is rare if the product
    of its words' corpus frequencies is at most ``max_chance``, regardless of how many items contain
    it. A document is contaminated if an alignment reaches ``min_similarity`` of the item's maximum
    score, or reaches the score of ``min_words`` matching words and is not just a template match.
    A template is a span whose n-grams occur in more than ``max_sharing`` items and that covers less
    than ``min_similarity`` of the item. A longer shared span, such as a reading passage used by
    many questions, is treated as regular text.

    Documents and items that are null, empty or shorter than one n-gram never match. Each row is
    evaluated on its own text, regardless of its id. Ties between items go to the smallest id.
    """

    ngram: int = 3
    max_chance: float = 1e-8
    max_sharing: int = 16
    min_similarity: float = 0.5
    min_words: int = 13

    def matches(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return ``doc_id``, ``contaminated`` and the best contaminating alignment for each row.

        The alignment columns are ``item_id``, ``score``, ``similarity`` and the document word
        offsets ``start`` and ``end``. For clean rows, both metrics are 0 and the rest are null.
        """
        keyed_docs = docs.select(
            F.col("doc_id").cast("long"), text_digest().alias("digest")
        )
        return (
            self._leaks(docs, items)
            .join(keyed_docs, "left")
            .selectExpr(
                "doc_id",
                "score IS NOT NULL AS contaminated",
                "item_id",
                "coalesce(score, 0) AS score",
                "coalesce(similarity, 0) AS similarity",
                "start",
                "end",
            )
        )

    def drop_contaminated(self, docs: DataFrame, items: DataFrame) -> DataFrame:
        """Return the uncontaminated rows of ``docs``, preserving all columns."""
        keyed_docs = docs.select(
            F.struct("*").alias("doc"), text_digest().alias("digest")
        )
        return self._leaks(docs, items).join(keyed_docs, "left_anti").select("doc.*")

    def _leaks(self, docs: DataFrame, items: DataFrame) -> LookupTable:
        """Build a lookup table of each contaminated text's best alignment, keyed by ``digest``."""
        texts = docs.select(
            text_digest().alias("digest"), sanitize_text().alias("text")
        )
        items = _hash_benchmark_items(items, _word_frequencies(texts), self.ngram)
        ngrams = _ngrams_with_item_counts(items)
        seeds = self._rare_seeds(ngrams).union(self._covering_seeds(items))
        seeds = LookupTable(seeds.distinct(), ["seed"])
        max_item_length = items.agg(F.max(F.size("item_words"))).first()[0] or 1
        passages = _find_candidate_passages(
            texts, seeds.table, self.ngram, _max_alignment_span(max_item_length)
        )

        hits = seeds.join(passages.selectExpr("digest", "first_word", "inline(hits)"))
        pairs = hits.groupBy("digest", "first_word", "item").agg(
            F.min("place").alias("first_hit"), F.max("place").alias("last_hit")
        )
        pairs = pairs.join(passages.drop("hits"), ["digest", "first_word"])
        shared_ngrams = F.collect_list(
            F.when(F.col("sharing") > self.max_sharing, F.col("seed"))
        )
        enriched_items = items.join(
            ngrams.groupBy("item").agg(shared_ngrams.alias("shared")), "item"
        )
        pairs = LookupTable(enriched_items.drop("ngrams"), ["item"]).join(pairs)
        leaks = pairs.mapInArrow(self._align_pairs, _ALIGNMENT_SCHEMA).withColumn(
            "similarity", F.col("score") / (MATCH * F.col("item_words"))
        )
        alignment = F.struct("item_id", "score", "similarity", "start", "end")
        sort_key = F.struct(
            -F.col("similarity"), -F.col("score"), "item_id", "start", "end"
        )
        best_alignments = leaks.groupBy("digest").agg(
            F.min_by(alignment, sort_key).alias("best")
        )
        return LookupTable(best_alignments.select("digest", "best.*"), ["digest"])

    def _rare_seeds(self, ngrams: DataFrame) -> DataFrame:
        rank = F.row_number().over(
            Window.partitionBy("item").orderBy("sharing", "chance", "seed")
        )
        is_rare = F.col("chance") <= self.max_chance
        flagged_ngrams = ngrams.withColumn("is_seed", is_rare | (rank <= _MIN_SEEDS))
        return flagged_ngrams.where("is_seed").select("seed", "item")

    def _covering_seeds(self, items: DataFrame) -> DataFrame:
        """Select each item's rarest n-gram in every sliding window long enough to be a leak."""
        window_size = max(min(_MIN_WORDS, self.min_words) - self.ngram + 1, 1)
        exploded_ngrams = items.selectExpr(
            "item", "posexplode(ngrams) AS (place, ngram)"
        )
        window = (
            Window.partitionBy("item").orderBy("place").rowsBetween(1 - window_size, 0)
        )
        rarest = F.min(F.struct("ngram.chance", "ngram.seed")).over(window)
        full_windows = exploded_ngrams.withColumn("rarest", rarest).where(
            F.col("place") >= window_size - 1
        )
        return full_windows.select("rarest.seed", "item")

    def _align_pairs(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Align each pair within the maximum alignment span of its seed hits and yield leaks."""
        for batch in batches:
            alignments = np.empty((3, len(batch)), np.int64)
            positions = (
                batch[name].tolist() for name in ("first_word", "first_hit", "last_hit")
            )
            for row, (first_word, first_hit, last_hit) in enumerate(zip(*positions)):
                item, shared_ngrams, passage = (
                    batch[name][row].values.to_numpy()
                    for name in ("item_words", "shared", "words")
                )
                window_start = max(first_hit - _max_alignment_span(len(item)), 0)
                window = passage[
                    window_start : last_hit + _max_alignment_span(len(item))
                ]
                alignments[:, row] = self._best_leak(item, shared_ngrams, window)
                alignments[1:, row] += first_word + window_start
            key_cols = {"digest": batch["digest"], "item_id": batch["item_id"]}
            length_cols = {"item_words": batch["item_words"].value_lengths()}
            alignment_cols = dict(zip(("score", "start", "end"), alignments))
            yield pa.record_batch(key_cols | length_cols | alignment_cols).filter(
                alignments[0] > 0
            )

    def _best_leak(
        self, item: np.ndarray, shared_ngrams: np.ndarray, passage: np.ndarray
    ) -> tuple[int, int, int]:
        """Return the score, start and end of the best contaminating alignment, or zeros if none.

        A template match can outscore an adjacent leak, so the words on either side are realigned.
        """
        word_threshold = min(
            max(self.min_similarity * len(item), _MIN_WORDS), len(item)
        )
        leaks = [(0, 0, 0)]
        pending_ranges = [(0, len(passage))]
        while pending_ranges:
            low, high = pending_ranges.pop()
            score, start, end = smith_waterman(item, passage[low:high])
            if not score or score < MATCH * min(word_threshold, self.min_words):
                continue
            start, end = low + start, low + end
            if score < MATCH * word_threshold and self._is_template(
                item, shared_ngrams, passage[start:end]
            ):
                pending_ranges += [(low, start), (end, high)]
            else:
                leaks.append((score, start, end))
        return max(leaks, key=lambda leak: (leak[0], -leak[1]))

    def _is_template(
        self, item: np.ndarray, shared_ngrams: np.ndarray, span: np.ndarray
    ) -> bool:
        """Return whether ``span`` contains template n-grams of the item and none of its others."""
        ngrams = _ngram_hashes(item, self.ngram)
        is_shared = np.isin(ngrams, shared_ngrams)
        run_ids = np.cumsum(run_start_mask(is_shared))
        is_short_run = np.bincount(run_ids)[
            run_ids
        ] + self.ngram - 1 < self.min_similarity * len(item)
        is_in_span = np.isin(ngrams, _ngram_hashes(span, self.ngram))
        return is_in_span.any() and (is_shared & is_short_run)[is_in_span].all()


def smith_waterman(item: np.ndarray, passage: np.ndarray) -> tuple[int, int, int]:
    """Return the best local alignment's score and its start and end offsets in the passage.

    Each cell encodes ``score * width + start``, so taking a maximum also propagates the start
    offset. Gaps within a row are resolved with a single cumulative maximum.
    """
    width = len(passage) + 1
    zero_score_row = np.arange(width)
    gap_penalties = -GAP * width * zero_score_row
    row, best = zero_score_row, (0, 0, 0)
    for word in item:
        diagonal = row[:-1] + np.where(passage == word, MATCH * width, MISMATCH * width)
        row = np.maximum(row + GAP * width, zero_score_row)
        np.maximum(row[1:], diagonal, out=row[1:])
        row = np.maximum.accumulate(row + gap_penalties) - gap_penalties
        end = int(row.argmax())
        if row[end] // width > best[0]:
            best = (*divmod(int(row[end]), width), end)
    return best


def _max_alignment_span(item_length: int) -> int:
    """Return the maximum number of passage words that a positive-scoring alignment can span."""
    return item_length * (1 + MATCH // -GAP)


def _ngram_hashes(word_hashes: np.ndarray, ngram_size: int) -> np.ndarray:
    starts = np.arange(len(word_hashes) - ngram_size + 1)
    return hash_ngrams(word_hashes.view(np.uint64), starts, ngram_size).view(np.int64)


def _word_frequencies(texts: DataFrame) -> np.ndarray:
    """Return relative word frequencies over the distinct texts, summed per hash bucket.

    Duplicate texts are weighted by ``1 / copies``, so deduplication only has to shuffle digests.
    """

    def emit_increments(batches):
        for batch in slice_batches(batches):
            words = TokenizedTexts.normalised(batch["text"])
            weights = np.repeat(1 / batch["copies"].to_numpy(), words.sizes)
            yield top_bits(words.hashes(), _FREQUENCY_BITS), weights

    duplicate_counts = LookupTable(
        texts.groupBy("digest").count().where("count > 1"), ["digest"]
    )
    texts_with_copies = duplicate_counts.join(texts, "left").selectExpr(
        "text", "coalesce(count, 1) AS copies"
    )
    counts = (
        build_count_table(texts_with_copies, emit_increments, 2**_FREQUENCY_BITS)
        .astype(float)
        .round()
        + 1
    )
    return counts / counts.sum()


def _hash_benchmark_items(
    items: DataFrame, frequencies: np.ndarray, ngram_size: int
) -> DataFrame:
    """Return each distinct text's ``item`` key, minimum ``item_id``, word hashes and n-grams."""

    def hash_texts(texts):
        words = TokenizedTexts.normalised(texts)
        hashes = words.hashes()
        rows, starts = words.ngram_starts(ngram_size)
        word_frequencies = frequencies[top_bits(hashes, _FREQUENCY_BITS)]
        ngrams = to_struct_array(
            seed=hash_ngrams(hashes, starts, ngram_size).view(np.int64),
            chance=word_frequencies[starts[:, None] + np.arange(ngram_size)].prod(
                axis=1
            ),
        )
        return to_struct_array(
            item_words=to_list_array(words.bounds, hashes.view(np.int64)),
            ngrams=to_list_array(
                sizes_to_offsets(np.bincount(rows, minlength=len(texts))), ngrams
            ),
        )

    schema = "item_words array<long>, ngrams array<struct<seed: long, chance: double>>"
    distinct_items = items.groupBy(sanitize_text().alias("text")).agg(
        F.min(F.col("item_id").cast("long")).alias("item_id")
    )
    features = map_texts(F.col("text"), hash_texts, schema).alias("parts")
    keyed_items = distinct_items.select(
        text_digest().alias("item"), "item_id", features
    )
    return materialize_as_parquet(keyed_items.select("item", "item_id", "parts.*"))


def _ngrams_with_item_counts(items: DataFrame) -> DataFrame:
    """Return each item's distinct n-grams, with ``sharing`` counting the items containing each."""
    ngrams = items.selectExpr("item", "inline(array_distinct(ngrams))")
    return LookupTable(
        ngrams.groupBy("seed").agg(F.count("*").alias("sharing")), ["seed"]
    ).join(ngrams)


def _find_candidate_passages(
    texts: DataFrame, seeds: DataFrame, ngram_size: int, max_span: int
) -> DataFrame:
    """Find blocks of ``max_span`` words that may contain a seed, plus one block on either side.

    The scan prefilters with a fixed-size bitmap of seeds. The seed join removes false positives.
    """
    seed_bits = seeds.select(
        F.shiftrightunsigned("seed", 64 - _FILTER_BITS).cast("int").alias("bit")
    )
    entries = seed_bits.distinct().selectExpr(
        "bit >> 3 AS slot", "1 << (bit & 7) AS amount"
    )
    bitmap = sum_entries(entries, 2**_FILTER_BITS // 8, np.uint8)

    def extract_passages(batch):
        words = TokenizedTexts.normalised(batch["text"])
        hashes = words.hashes()
        rows, starts = words.ngram_starts(ngram_size)
        ngrams = hash_ngrams(hashes, starts, ngram_size)
        bit_indices = top_bits(ngrams, _FILTER_BITS)
        hit_indices = np.flatnonzero(bitmap[bit_indices >> 3] >> (bit_indices & 7) & 1)
        rows, positions = (
            rows[hit_indices],
            starts[hit_indices] - words.bounds[rows[hit_indices]],
        )

        window_starts = np.maximum(positions // max_span - 1, 0) * max_span
        is_new_passage = run_start_mask(rows, window_starts)
        passage_rows = rows[is_new_passage]
        passage_starts = window_starts[is_new_passage]
        sizes = np.minimum(3 * max_span, words.sizes[passage_rows] - passage_starts)
        passage_words = hashes[
            concat_ranges(words.bounds[passage_rows] + passage_starts, sizes)
        ]
        hits = to_struct_array(
            seed=ngrams[hit_indices].view(np.int64), place=positions - window_starts
        )
        return pa.record_batch(
            {
                "digest": batch["digest"].take(passage_rows),
                "first_word": passage_starts,
                "words": to_list_array(
                    sizes_to_offsets(sizes), passage_words.view(np.int64)
                ),
                "hits": to_list_array(
                    np.append(np.flatnonzero(is_new_passage), len(hit_indices)), hits
                ),
            }
        )

    passages = texts.mapInArrow(
        lambda batches: map(extract_passages, slice_batches(batches)), _PASSAGE_SCHEMA
    )
    return materialize_as_parquet(passages.dropDuplicates(["digest", "first_word"]))
