"""Bitmaps of day or week indices per key, packed into integer words.

``bit_or`` unions the bitmaps in a plain hash aggregation with a fixed-size buffer. The data
shuffled and collected per key is bounded by the calendar length, regardless of its row count.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    array_max,
    array_min,
    bit_count,
    bit_or,
    call_function,
    coalesce,
    collect_list,
    floor,
    greatest,
    lit,
    lpad,
    map_from_arrays,
    reverse,
    sequence,
    sort_array,
    struct,
    transform,
    try_element_at,
    when,
)

# Leave the sign bit unused so that arithmetic on a word cannot overflow.
WORD_BITS = 63


def word_index(position: Column) -> Column:
    """Return the index of the word containing a non-negative position, as column ``word``."""
    return floor(position / WORD_BITS).cast("int").alias("word")


def bit_mask(position: Column) -> Column:
    """Return a word with only the bit for ``position`` set."""
    return call_function("shiftleft", lit(1).cast("long"), position % WORD_BITS)


def build_calendar_bitmaps(
    df: DataFrame, key: Sequence[str], *bitmap_cols: str
) -> DataFrame:
    """Aggregate each key's bits into ``calendar``, a sorted word array with a field per bitmap.

    ``df`` must contain a position's :func:`word_index` and, in each of ``bitmap_cols``, a bit mask
    for that word or null.
    """
    return (
        df.groupBy(*key, "word")
        .agg(*(bit_or(name).alias(name) for name in bitmap_cols))
        .groupBy(*key)
        .agg(sort_array(collect_list(struct("word", *bitmap_cols))).alias("calendar"))
    )


def find_first_set_bit(calendar: Column, field: str, since: Column) -> Column:
    """Return the first set position at or after ``since`` in bitmap ``field``, or null if none."""

    def find_first_in_word(entry: Column) -> Column:
        start = greatest(since, entry.word * WORD_BITS)
        bits = call_function("shiftright", entry[field], start % WORD_BITS)
        trailing_zeros = bit_count(bits.bitwiseXOR(bits - 1)) - 1
        return when(
            (since < (entry.word + 1) * WORD_BITS) & (bits > 0), start + trailing_zeros
        )

    return array_min(transform(calendar, find_first_in_word))


def to_bit_string(calendar: Column, field: str) -> tuple[Column, Column]:
    """Return bitmap ``field`` as a string of ``0`` and ``1``, along with its start position."""
    words = map_from_arrays(calendar.word, calendar[field])
    first = array_min(calendar.word)
    last = array_max(calendar.word)

    def format_word(index: Column) -> Column:
        bits = coalesce(try_element_at(words, index), lit(0))
        return reverse(lpad(F.bin(bits), WORD_BITS, "0"))

    return (
        array_join(transform(sequence(first, last), format_word), ""),
        first * WORD_BITS,
    )
