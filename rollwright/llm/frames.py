"""Shared Spark utilities for corpus operators: document keys, checkpointing, size-aware joins and sampling."""

from __future__ import annotations

import numpy as np
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import broadcast, lit, make_valid_utf8, xxhash64

from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize

# IDs may be null or duplicated, so documents are keyed by ID and text hash. Both key columns are non-null.
KEY_COLUMNS = ("_id", "_version")
BROADCAST_BYTES = 32 * 2**20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"
_ARROW_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def with_doc_key(docs: DataFrame) -> DataFrame:
    """Return ``doc_id``, ``text``, the ``KEY_COLUMNS`` and a ``_row`` struct containing all original columns."""
    return docs.selectExpr(
        "bigint(doc_id) AS doc_id",
        "string(text) AS text",
        "coalesce(bigint(doc_id), 0) AS _id",
        "xxhash64(doc_id IS NULL, string(text)) AS _version",
        "struct(*) AS _row",
    )


def to_valid_utf8(text: Column) -> Column:
    """Cast to a string that Python can decode, substituting replacement characters for invalid UTF-8 bytes."""
    return make_valid_utf8(text.cast("string"))


def select_texts(docs: DataFrame) -> DataFrame:
    """Select ``doc_id`` and ``text`` for Python workers, sanitising the text with :func:`to_valid_utf8`."""
    set_default_arrow_batch_size(docs.sparkSession)
    return docs.select(
        docs["doc_id"].cast("bigint").alias("doc_id"),
        to_valid_utf8(docs["text"]).alias("text"),
    )


def set_default_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches to a few megabytes unless the session already sets a size. Does not affect results.

    Each task holds several copies of a batch off-heap, which takes hundreds of megabytes at Spark's default size.
    """
    if spark.conf.get(_ARROW_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_ARROW_BATCH_BYTES_CONF, "4m")


def checkpoint(df: DataFrame) -> DataFrame:
    """Write ``df`` to the shared checkpoint directory, clean up its upstream shuffle files, and read it back."""
    conf = df.sparkSession.conf
    previous_value = conf.get(_SHUFFLE_CLEANUP_CONF)
    conf.set(_SHUFFLE_CLEANUP_CONF, "true")
    try:
        return materialize(df)
    finally:
        conf.set(_SHUFFLE_CLEANUP_CONF, previous_value)


def broadcast_or_shuffle_join(
    left: DataFrame,
    right: DataFrame,
    *keys: str,
    how: str = "left",
    row_bytes: str = "64",
) -> DataFrame:
    """Use a broadcast join if ``right`` is at most ``BROADCAST_BYTES``, and a shuffle join otherwise.

    ``row_bytes`` is a SQL expression for the row size of ``right``. The estimate scans it, so checkpoint it first.
    """
    n_bytes = right.selectExpr(f"coalesce(sum(bigint({row_bytes})), 0)").first()[0]
    if n_bytes <= BROADCAST_BYTES:
        return left.join(broadcast(right), list(keys), how)
    return skew_safe_join(left, right, *keys, how=how)


def bounded_sample(docs: DataFrame, max_texts: int, max_bytes: int) -> DataFrame:
    """Return the rows for a sample of at most ``max_texts`` distinct texts totalling at most ``max_bytes``.

    Texts are sampled by hash, so the sample is independent of partitioning and duplicate counts.
    """
    size_expr = "coalesce(octet_length(text), 0)"
    eligible = docs.where(f"{size_expr} <= {max_bytes}")
    hashes = eligible.selectExpr(
        "xxhash64(text) AS draw", f"{size_expr} AS n_bytes"
    ).distinct()
    sampled = hashes.orderBy("draw").limit(max_texts).collect()
    n_selected = np.searchsorted(
        np.cumsum([row.n_bytes for row in sampled]), max_bytes, side="right"
    )
    return eligible.where(
        xxhash64("text") <= sampled[n_selected - 1].draw if n_selected else lit(False)
    )


def num_partitions_for(
    total: int | None, partition_size: int, min_partitions: int = 1
) -> int:
    """Return the number of partitions needed for ``total``, which is None when summed over an empty DataFrame."""
    return max(min_partitions, -(-(total or 0) // partition_size))
