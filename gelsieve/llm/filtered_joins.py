"""Join a large table to a lookup table of unknown size, using a bitmap prefilter to avoid shuffling most rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from gelsieve.operators.frames import lookup_join, unique_column_name

# Maximum size of the broadcast filter, in 64-bit words.
_FILTER_WORDS = 2**19


def prefiltered_inner_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Inner join on ``key``, shuffling only matching rows and the filter's false positives."""
    return lookup_join(split_by_filter(df, lookup_df, key)[0], lookup_df, key, "inner")


def prefiltered_anti_join(df: DataFrame, lookup_df: DataFrame, key: str) -> DataFrame:
    """Anti join on ``key``, shuffling only the rows to remove and the filter's false positives."""
    candidates_df, unmatched_df = split_by_filter(df, lookup_df, key)
    return unmatched_df.unionByName(
        lookup_join(candidates_df, lookup_df, key, "left_anti")
    )


def split_by_filter(
    df: DataFrame, lookup_df: DataFrame, key: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``df``, without shuffling it, into possible matches in ``lookup_df`` and definite non-matches.

    The bitmap is a fixed-size, single-hash Bloom filter. Too many keys saturate it, making every row a candidate.
    """
    slot_col = unique_column_name(df, "filter_slot")
    bits_col = unique_column_name(df, "filter_bits")
    key_hash = F.xxhash64(key)
    slot = F.pmod(F.shiftright(key_hash, 6), F.lit(_FILTER_WORDS))
    bit = F.pmod(key_hash, F.lit(64)).cast("int")
    mask = F.call_function("shiftleft", F.lit(1).cast("long"), bit)
    bitmap = lookup_df.groupBy(slot.alias(slot_col)).agg(F.bit_or(mask).alias(bits_col))
    joined = df.join(F.broadcast(bitmap), slot == F.col(slot_col), "left")
    is_candidate = F.coalesce(F.col(bits_col).bitwiseAND(mask) != 0, F.lit(False))
    return joined.filter(is_candidate).drop(slot_col, bits_col), joined.filter(
        ~is_candidate
    ).drop(slot_col, bits_col)
