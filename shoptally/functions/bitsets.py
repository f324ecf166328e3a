"""Exact bitsets of integer ids, stored as rows of 64-bit words.

An id maps to bit ``id & 63`` of word ``id >> 6``. Grouping by word index and combining with
``bit_or`` keeps a distinct count inside a fixed-width hash aggregate, reduces shuffle size by up
to 64x when ids are dense, and produces partial sets that merge losslessly.
"""

from pyspark.sql import Column
from pyspark.sql import functions as F

WORD_SHIFT = 6
WORD_BITS = 1 << WORD_SHIFT


def word_index(id_col: str) -> Column:
    """Return the index of the word that contains an id, or null for a null id."""
    return F.expr(f"shiftright(cast({id_col} AS bigint), {WORD_SHIFT})")


def _bit_position_sql(id_col: str) -> str:
    return f"cast({id_col} & {WORD_BITS - 1} AS int)"


def collect_bits(id_col: str) -> Column:
    """Aggregate a group's ids into a word with each id's bit set."""
    return F.expr(f"bit_or(shiftleft(1L, {_bit_position_sql(id_col)}))")


def collect_duplicate_bits(id_col: str) -> Column:
    """Aggregate a group's ids into a bitmask of duplicates, which may include false positives.

    Parity distinguishes ids that occur twice from those that occur once. If these do not account
    for all rows, some id occurs more than twice, so every id in the word is flagged.
    """
    present_bits = collect_bits(id_col)
    even_count_bits = present_bits.bitwiseXOR(
        F.expr(f"bit_xor(shiftleft(1L, {_bit_position_sql(id_col)}))")
    )
    at_most_twice = F.count(id_col) == F.bit_count(present_bits) + F.bit_count(
        even_count_bits
    )
    return F.when(at_most_twice, even_count_bits).otherwise(present_bits)


def contains_id(word_col: str, id_col: str) -> Column:
    """Check whether an id's bit is set in its word. A null word is treated as empty."""
    return F.expr(f"getbit({word_col}, {_bit_position_sql(id_col)}) <=> 1")


def decode_ids(index_col: str, word_col: str) -> Column:
    """Decode a word and its index into an array of ids."""
    positions_sql = (
        f"filter(sequence(0, {WORD_BITS - 1}), place -> getbit({word_col}, place) = 1)"
    )
    return F.expr(
        f"transform({positions_sql}, place -> shiftleft({index_col}, {WORD_SHIFT}) + place)"
    )


def count_set_bits(word_col: str) -> Column:
    """Count the ids across a group's words. Each word index must appear only once per group."""
    return F.expr(f"coalesce(sum(bit_count({word_col})), 0L)")


def lowest_bit(word_col: str) -> Column:
    """Return the position of the lowest set bit in a non-zero word.

    Subtracting one flips that bit and all below it; it overflows if only the top bit is set.
    """
    return F.expr(
        f"coalesce(bit_count({word_col} ^ try_subtract({word_col}, 1)) - 1, {WORD_BITS - 1})"
    )


def highest_bit(word_col: str) -> Column:
    """Return the position of the highest set bit in a non-zero word."""
    return F.length(F.bin(word_col)) - 1
