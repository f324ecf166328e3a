"""Detection of missing and late-arriving events from sequential event ids."""

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from shoptally.functions.bitsets import (
    WORD_BITS,
    collect_bits,
    highest_bit,
    lowest_bit,
    word_index,
)
from shoptally.functions.times import (
    SECONDS_PER_DAY,
    SECONDS_PER_HOUR,
    with_epoch_seconds,
)
from shoptally.operators.skew import HotKeys, range_partition

# Inclusive upper bound of each lateness bucket, in seconds.
LATENESS_BUCKETS = {
    "in_order": 0,
    "minute": 60,
    "hour": SECONDS_PER_HOUR,
    "day": SECONDS_PER_DAY,
    "week": 7 * SECONDS_PER_DAY,
}

# Number of low id bits dropped at each level to form the prefix that partitions the intervals.
_LEVEL_BITS = (24, 44, 63)


def find_id_gaps(events: DataFrame) -> DataFrame:
    """Return the maximal ranges of missing ids between the minimum and maximum id.

    Ids are packed into 64-bit bitset words before the shuffle. A gap lies either within one word
    or between two, and neither case requires a global sort.
    """
    with_ids = events.where("id IS NOT NULL")
    words = with_ids.groupBy((word_index("id") * WORD_BITS).alias("base")).agg(
        collect_bits("id").alias("bits")
    )
    neighbours = _neighbours_within_words(words).unionByName(
        _neighbours_between_words(words)
    )
    return neighbours.where("try_add(before, 1) < after").selectExpr(
        "before + 1 AS first_missing",
        "after - 1 AS last_missing",
        "after - 1 - before AS missing_ids",
    )


def _neighbours_within_words(words: DataFrame) -> DataFrame:
    """Pair each id that precedes a gap (``before``) with the next id in its word (``after``)."""
    bit_positions = words.where("bits != -1").selectExpr(
        "*", f"explode(sequence(0, {WORD_BITS - 3})) AS place"
    )
    gap_starts = bit_positions.where(
        "getbit(bits, place) = 1 AND getbit(bits, place + 1) = 0"
    ).selectExpr(
        "base + place AS before", "shiftrightunsigned(bits, place + 1) AS above"
    )
    next_id = F.col("before") + 1 + lowest_bit("above")
    return gap_starts.where("above != 0").select("before", next_id.alias("after"))


def _neighbours_between_words(words: DataFrame) -> DataFrame:
    """Pair each word's maximum id (``before``) with the next word's minimum id (``after``).

    Each word covers an id interval. Intervals that share a bit prefix are sorted, then merged into
    one interval at the next level. This caps each window partition at 2^20 intervals, regardless
    of the id distribution.
    """
    intervals = words.select(
        (F.col("base") + lowest_bit("bits")).alias("low"),
        (F.col("base") + highest_bit("bits")).alias("high"),
    )
    level_pairs = []
    for low_bits in _LEVEL_BITS:
        prefixed = intervals.withColumn("prefix", F.shiftright("low", low_bits))
        previous_id = F.lag("high").over(Window.partitionBy("prefix").orderBy("low"))
        level_pairs.append(
            prefixed.select(previous_id.alias("before"), F.col("low").alias("after"))
        )
        intervals = prefixed.groupBy("prefix").agg(
            F.min("low").alias("low"), F.max("high").alias("high")
        )
    zero_crossing = intervals.selectExpr(
        "max(if(high < 0, high, NULL)) AS before",
        "min(if(low >= 0, low, NULL)) AS after",
    )
    return reduce(DataFrame.unionByName, level_pairs, zero_crossing)


def profile_lateness(events: DataFrame) -> DataFrame:
    """Count events and distinct users per lateness bucket.

    Lateness is how far an event's timestamp lags the latest timestamp among the same user's events
    with lower ids.
    """
    valid_events = events.where("id IS NOT NULL AND user_id IS NOT NULL")
    lateness = HotKeys(valid_events, ["user_id"]).route(
        with_epoch_seconds(valid_events),
        _compute_lateness_by_user,
        _compute_lateness_by_range,
    )
    when_clauses = " ".join(
        f"WHEN late <= {upper_bound} THEN '{bucket}'"
        for bucket, upper_bound in LATENESS_BUCKETS.items()
    )
    return lateness.groupBy(
        F.expr(f"CASE {when_clauses} ELSE 'longer' END AS band")
    ).agg(
        F.expr("sum(count) AS events"),
        F.expr("count(DISTINCT user_id) AS unique_users"),
        F.expr("max(late) AS max_late_sec"),
    )


def _compute_lateness_by_user(events: DataFrame) -> DataFrame:
    return events.select(
        "user_id", F.expr("1L AS count"), _lateness_seconds("user_id").alias("late")
    )


def _compute_lateness_by_range(events: DataFrame) -> DataFrame:
    """Compute hot-key lateness per range partition, carrying the maximum timestamp forward."""
    order_by = ["user_id", "id", "second"]
    keys = ["user_id", "range_no"]
    partitioned = range_partition(events.groupBy(*order_by).count(), order_by)
    window = Window.partitionBy("user_id").orderBy("range_no")
    prior_max = F.max("newest").over(window.rowsBetween(Window.unboundedPreceding, -1))
    carryover = partitioned.groupBy(*keys).agg(F.max("second").alias("newest"))
    # Small enough to broadcast: at most one row per hot key plus one per range partition.
    carryover = F.broadcast(carryover.select(*keys, prior_max.alias("carried")))
    lateness = F.greatest(_lateness_seconds(*keys), F.expr("carried - second"))
    return partitioned.join(carryover, keys).select(
        "user_id", "count", lateness.alias("late")
    )


def _lateness_seconds(*keys: str) -> Column:
    """Return lateness in seconds. Duplicate ids sort oldest first, so none makes another late."""
    window = Window.partitionBy(*keys).orderBy("id", "second")
    running_max = F.max("second").over(
        window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    return running_max - F.col("second")
