"""Size-limited Bloom filters that let most rows skip an expensive exact check.

All bits for an item are in one 64-bit word (Putze, Sanders and Singler, 2007), so a membership test
is a single lookup. There are no false negatives. As a filter fills up, more false positives reach
the exact check, which costs time but does not affect the result.
"""

import math
from functools import reduce

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    bit_or,
    broadcast,
    call_function,
    col,
    lit,
    shiftright,
    shiftrightunsigned,
    xxhash64,
)

from slotcast.llm.batches import unique_column_name
from slotcast.llm.scratch import store
from slotcast.runtime import NARROW_ROW_BYTES, fits_broadcast, join_lookup

# Maximum filter size in words: 64 MB as an array, and about 40 MB as a broadcast table.
MAX_ARRAY_WORDS = 1 << 23
MAX_TABLE_WORDS = 1 << 20

# Target and maximum items per word, giving false positive rates of 1 in 1,900 and 1 in 3.
_MEMBERS_PER_WORD, _MOST_MEMBERS_PER_WORD = 2, 20
# A hash's upper 32 bits select the word; the six bits at each of these offsets select a bit in it.
_BIT_PLACES = (0, 6, 12, 18, 24)


def create_bloom_filter(expected_items: int) -> np.ndarray:
    """Return an empty Bloom filter sized for about ``expected_items`` hashes."""
    return np.zeros(_bloom_filter_size(expected_items, MAX_ARRAY_WORDS), np.uint64)


def add_to_bloom_filter(bloom_filter: np.ndarray, hashes: np.ndarray) -> None:
    """Add well-mixed unsigned 64-bit hashes to the filter in place."""
    np.bitwise_or.at(bloom_filter, *_word_indices_and_masks(hashes, len(bloom_filter)))


def might_contain(bloom_filter: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    """Return a boolean mask of the hashes that may be in the filter."""
    word_indices, masks = _word_indices_and_masks(hashes, len(bloom_filter))
    return bloom_filter[word_indices] & masks == masks


def look_up_sparse(
    df: DataFrame, table: DataFrame, key: str, row_bytes: int = NARROW_ROW_BYTES
) -> DataFrame:
    """Run a left ``join_lookup`` for wide rows, most of which have no match in the stored ``table``.

    If the table is too large to broadcast, only the rows that pass a Bloom filter of its keys are
    shuffled. Above roughly 20 million keys the filter is not worth the extra scan, so all rows are
    joined. The join key must have the same type on both sides.
    """
    is_small = fits_broadcast(table, row_bytes)
    if is_small or table.count() > MAX_TABLE_WORDS * _MOST_MEMBERS_PER_WORD:
        return join_lookup(df, table, key, "left", is_small=is_small)
    candidates_df, unmatched_df = split_by_bloom_filter(df, table, key)
    joined_df = join_lookup(candidates_df, table, key, "left", is_small=False)
    return joined_df.union(unmatched_df.join(table.limit(0), key, "left"))


def split_by_bloom_filter(
    df: DataFrame, table: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into rows whose key may be in ``table`` and the rest."""
    key_hash = xxhash64(key)
    one = lit(1).cast("long")
    word_index = shiftrightunsigned(key_hash, 32) % _bloom_filter_size(
        table.count(), MAX_TABLE_WORDS
    )
    bit_indices = (
        shiftright(key_hash, shift).bitwiseAND(63).cast("int") for shift in _BIT_PLACES
    )
    mask = reduce(
        _bitwise_or, (call_function("shiftleft", one, bit) for bit in bit_indices)
    )
    index_col = unique_column_name(df, "word")
    bits_col = unique_column_name(df, "bits")
    bloom_df = store(
        table.groupBy(word_index.alias(index_col)).agg(bit_or(mask).alias(bits_col))
    )
    joined_df = df.join(broadcast(bloom_df), word_index == col(index_col), "left")
    is_hit = col(bits_col).bitwiseAND(mask).eqNullSafe(mask)
    return joined_df.filter(is_hit).drop(index_col, bits_col), joined_df.filter(
        ~is_hit
    ).drop(index_col, bits_col)


def _bitwise_or(left: Column, right: Column) -> Column:
    return left.bitwiseOR(right)


def _bloom_filter_size(expected_items: int, max_words: int) -> int:
    return max(1, min(max_words, math.ceil(expected_items / _MEMBERS_PER_WORD)))


def _word_indices_and_masks(
    hashes: np.ndarray, size: int
) -> tuple[np.ndarray, np.ndarray]:
    masks = reduce(
        np.bitwise_or, (np.uint64(1) << (hashes >> shift & 63) for shift in _BIT_PLACES)
    )
    return ((hashes >> 32) % size).view(np.int64), masks
