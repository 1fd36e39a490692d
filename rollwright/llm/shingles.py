"""Word shingle sets as sorted 64-bit hashes, and counts of the shingles unique to each document."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollwright.llm.arrays import (
    WordSpans,
    sizes_to_offsets,
    is_space,
    mix64,
    sizes_to_segment_ids,
    concat_ranges,
    is_run_start,
    text_bytes,
    iter_text_slices,
    to_list_array,
)
from rollwright.llm.frames import set_default_arrow_batch_size


def with_shingles(docs: DataFrame, width: int) -> DataFrame:
    """Replace the ``text`` column with a ``shingles`` column of shingle hashes."""
    set_default_arrow_batch_size(docs.sparkSession)
    passthrough_schema = docs.drop("text").schema

    def shingle_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                rows = batch.drop_columns("text").slice(offset, len(texts))
                shingles, sizes = hash_shingles(texts, width)
                yield rows.append_column(
                    "shingles", to_list_array(shingles.view(np.int64), sizes)
                )

    return docs.mapInArrow(
        shingle_batches, f"{passthrough_schema.toDDL()}, shingles array<bigint>"
    )


def count_unshared_shingles(docs: DataFrame, width: int, n_buckets: int) -> DataFrame:
    """Return ``n_unshared`` per non-null ``doc_id``: a lower bound on the number of its shingles found in no other row.

    This is the only step that shuffles data for every shingle, so it minimises shuffle size: the bucket replaces the
    high 32 bits of the hash, the low 32 bits are packed into binary blocks, and shingles are deduplicated within each
    slice before the shuffle. Hash collisions make shingles appear shared, which can only lower the bound.
    """

    def bucket_shingles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                shingles, sizes = hash_shingles(texts, width)
                owner_ids = batch["doc_id"].to_numpy()[
                    offset + sizes_to_segment_ids(sizes)
                ]
                distinct_indices, is_unique = _first_occurrences(shingles)
                buckets = (shingles[distinct_indices] >> 32) * n_buckets >> 32
                order = np.argsort(
                    buckets.astype(np.min_scalar_type(n_buckets)), kind="stable"
                )
                bucket_starts = np.flatnonzero(is_run_start(buckets[order]))
                blocks = np.split(distinct_indices[order], bucket_starts)[1:]
                unique_blocks = [block[is_unique[block]] for block in blocks]
                low_bits = shingles.astype(np.uint32)
                yield pa.record_batch(
                    {
                        "bucket": buckets[order[bucket_starts]].astype(np.int64),
                        "single": _serialize_blocks(
                            low_bits[block] for block in unique_blocks
                        ),
                        "owners": _serialize_blocks(
                            owner_ids[block] for block in unique_blocks
                        ),
                        "shared": _serialize_blocks(
                            low_bits[block[~is_unique[block]]] for block in blocks
                        ),
                    }
                )

    def count_unshared_in_bucket(blocks: pa.Table) -> pa.Table:
        candidates = _deserialize_blocks(blocks["single"], np.uint32)
        owner_ids = _deserialize_blocks(blocks["owners"], np.int64)
        _, is_unique = _first_occurrences(
            np.concatenate(
                [candidates, _deserialize_blocks(blocks["shared"], np.uint32)]
            )
        )
        doc_ids, counts = np.unique(
            owner_ids[is_unique[: len(candidates)]], return_counts=True
        )
        return pa.table({"doc_id": doc_ids, "n": counts})

    valid_docs = docs.where("doc_id IS NOT NULL").select("doc_id", "text")
    blocks = valid_docs.mapInArrow(
        bucket_shingles, "bucket bigint, single binary, owners binary, shared binary"
    )
    counts = blocks.groupBy("bucket").applyInArrow(
        count_unshared_in_bucket, "doc_id bigint, n bigint"
    )
    return counts.groupBy("doc_id").agg(F.sum("n").alias("n_unshared"))


def hash_shingles(
    texts: pa.LargeStringArray, width: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a flat array of each text's sorted, distinct shingle hashes, and the shingle count per text.

    Words are split on ASCII whitespace and A-Z is lowercased. A text with fewer than ``width`` words yields a single
    shingle, or none if it has no words.
    """
    data, text_offsets = text_bytes(texts)
    is_upper = (data >= ord("A")) & (data <= ord("Z"))
    words = WordSpans(
        data | (is_upper.view(np.uint8) << 5), text_offsets, ~is_space(data)
    )
    # Zero-pad each text so that shingles do not cross document boundaries.
    padded_offsets = sizes_to_offsets(words.counts + width)
    padded = np.zeros(padded_offsets[-1] + width, np.uint64)
    padded[concat_ranges(padded_offsets[:-1], words.counts)] = words.hashes()
    window_sums = sum(
        padded[shift : shift + padded_offsets[-1]] * (factor | 1)
        for shift, factor in enumerate(mix64(np.arange(width)))
    )
    sizes = np.where(words.counts > 0, np.maximum(words.counts - width + 1, 1), 0)
    shingles = mix64(window_sums[concat_ranges(padded_offsets[:-1], sizes)])
    offsets = sizes_to_offsets(sizes)
    for start, end in zip(offsets.tolist(), offsets[1:].tolist()):
        shingles[start:end].sort()
    is_first = is_run_start(shingles)
    is_first[offsets[:-1][sizes > 0]] = True
    return shingles[is_first], np.diff(sizes_to_offsets(is_first)[offsets])


def _first_occurrences(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return one index per distinct value, in index order, and a mask of the elements that occur exactly once."""
    order = np.argsort(values)
    is_first = is_run_start(values[order])
    is_selected, is_unique = np.empty((2, len(values)), bool)
    is_selected[order], is_unique[order] = is_first, is_first & np.roll(is_first, -1)
    return np.flatnonzero(is_selected), is_unique


def _serialize_blocks(blocks: Iterator[np.ndarray]) -> pa.Array:
    return pa.array([block.tobytes() for block in blocks], pa.binary())


def _deserialize_blocks(blocks: pa.ChunkedArray, dtype: type) -> np.ndarray:
    return np.concatenate([np.frombuffer(block.as_buffer(), dtype) for block in blocks])
