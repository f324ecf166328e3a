"""Efficient duplicate detection and deduplication by event id."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shoptally.functions.bitsets import contains_id, collect_duplicate_bits, word_index
from shoptally.operators.reconcile import compare_rollups
from shoptally.operators.skew import HotKeys, LookupTable
from shoptally.operators.summary import finalize_summary, merge, summarize
from shoptally.schemas import EVENT_COLUMNS
from shoptally.sources.storage import materialize_as_parquet

# Deduplication keeps the row that sorts highest by these columns for each id.
VERSION_ORDER = (
    "event_time",
    "price",
    "user_id",
    "product_id",
    "event_type",
    "category",
    "country",
)


def flag_duplicate_candidates(events: DataFrame) -> DataFrame:
    """Add a ``repeated`` flag for duplicate ids, with no false negatives and few false positives.

    Ids are sequential and nearly all unique, so one pass over them builds a bitset of duplicates
    that is far smaller than the log and identifies which bitset words are hot keys. A second pass
    joins the bitset to the events.
    """
    indexed_events = events.withColumn("id_word", word_index("id"))
    duplicate_bits = collect_duplicate_bits("id").alias("bits")
    bitset_words = indexed_events.groupBy("id_word").agg(
        duplicate_bits, F.count("*").alias("size")
    )
    duplicate_lookup = LookupTable(
        bitset_words.where("bits != 0 OR id_word IS NULL"), ["id_word"]
    )
    joined = duplicate_lookup.join(
        indexed_events,
        "left",
        HotKeys(duplicate_lookup.table, ["id_word"], counted_in="size"),
    )
    return joined.select(*events.columns, contains_id("bits", "id").alias("repeated"))


def deduplicate_by_id(events: DataFrame) -> DataFrame:
    """Keep each id's highest row by ``VERSION_ORDER``, counting ``copies`` and distinct ``versions``."""
    deduplicated = (
        events.groupBy(*EVENT_COLUMNS)
        .count()
        .groupBy("id")
        .agg(
            F.max(F.struct(*VERSION_ORDER)).alias("kept"),
            F.expr("sum(count) AS copies"),
            F.expr("count(*) AS versions"),
        )
    )
    return deduplicated.select("*", "kept.*").select(
        *EVENT_COLUMNS, "copies", "versions"
    )


def compare_with_deduplicated(events: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Compare rollups before and after deduplication by id. Rows with a null id count in both.

    Both sides share one summary, in which only duplicate candidates are grouped by the full row.
    """
    version = F.when(F.col("repeated"), F.struct(*EVENT_COLUMNS))
    versioned = flag_duplicate_candidates(events).withColumn("version", version)
    summary = materialize_as_parquet(summarize(versioned, [*keys, "version"]))
    deduplicated = deduplicate_by_id(
        summary.where("version IS NOT NULL").select("version.*")
    )
    deduplicated_summary = (
        summary.where("version IS NULL")
        .drop("version")
        .unionByName(summarize(deduplicated, keys))
    )
    left, right = (
        finalize_summary(merge(side, keys), keys, in_cents=True)
        for side in (summary, deduplicated_summary)
    )
    return compare_rollups(left, right, keys)
