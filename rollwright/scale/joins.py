"""Join helpers for skewed keys and wide rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

# Maximum number of rows in the Bloom filter (two longs each), regardless of input size.
BLOOM_FILTER_WORDS = 2**20


def skew_safe_join(
    df: DataFrame,
    lookup_df: DataFrame,
    *keys: str,
    how: str = "left",
    spread_by: str | None = None,
) -> DataFrame:
    """Join ``df``, whose join keys may be skewed, with ``lookup_df``, which has few rows per key.

    Spark broadcasts the lookup table if it is small enough. Otherwise, AQE splits the skewed partitions of
    ``df`` across several tasks. That only works if the join has its own shuffles and does not share its
    partitioning with an upstream or downstream aggregation. Adding a hash of the keys to the join keys
    prevents that sharing.

    Rows with a null key never match. If they are common, set ``spread_by`` to the columns to salt them with,
    so that they are distributed evenly instead of landing in a single task.
    """
    key_hash = salted_hash = f"xxhash64({', '.join(keys)})"
    if spread_by:
        salted_hash = f"if({' OR '.join(f'{key} IS NULL' for key in keys)}, xxhash64({spread_by}), {key_hash})"
    df = df.selectExpr("*", f"{salted_hash} AS _key_hash")
    lookup_df = lookup_df.selectExpr("*", f"{key_hash} AS _key_hash")
    return df.join(lookup_df, ["_key_hash", *keys], how).drop("_key_hash")


def prefilter_by_keys(df: DataFrame, keys_df: DataFrame, *keys: str) -> DataFrame:
    """Filter ``df`` to the rows whose key may be in ``keys_df``, without shuffling ``df``.

    Use this before an exact join to avoid needless shuffling or expensive processing of wide rows. It broadcasts a
    blocked Bloom filter of bounded size: false positives increase as ``keys_df`` grows, but there are no false
    negatives.
    """
    key_hash = f"xxhash64({', '.join(keys)})"
    bitmask = " | ".join(
        f"shiftleft(1L, int(shiftright({key_hash}, {offset}) & 63))"
        for offset in (40, 46, 52)
    )
    probe_exprs = [
        f"pmod({key_hash}, {BLOOM_FILTER_WORDS}) AS _word",
        f"{bitmask} AS _bits",
    ]
    bloom_filter = (
        keys_df.selectExpr(*probe_exprs)
        .groupBy("_word")
        .agg(expr("bit_or(_bits) AS _set"))
    )
    candidates = (
        df.selectExpr("*", *probe_exprs)
        .join(broadcast(bloom_filter), "_word")
        .where("_set & _bits = _bits")
    )
    return candidates.drop("_word", "_bits", "_set")
