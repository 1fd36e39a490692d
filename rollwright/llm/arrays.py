"""Vectorized NumPy helpers for Arrow string and ragged list arrays that avoid per-word Python loops in tasks."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa

# Intermediate arrays are tens of times larger than the input text, so batches are processed in slices.
SLICE_BYTES = 2 * 2**20

_LOW_BYTE_MASKS = np.array([2 ** (8 * n) - 1 for n in range(9)], np.uint64)


def iter_text_slices(texts: pa.Array) -> Iterator[tuple[int, pa.Array]]:
    """Yield (start index, slice) pairs of about ``SLICE_BYTES``, never splitting a text. Nulls become empty strings."""
    texts = texts.cast(pa.large_string()).fill_null("")
    offsets = text_bytes(texts)[1]
    start = 0
    while start < len(texts):
        end = max(
            start + 1,
            int(np.searchsorted(offsets, offsets[start] + SLICE_BYTES, side="right"))
            - 1,
        )
        yield start, texts[start:end]
        start = end


def text_bytes(texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
    """Return the concatenated UTF-8 bytes of all texts and the offsets that delimit each text."""
    _, offsets_buffer, data_buffer = texts.buffers()
    offsets = np.frombuffer(offsets_buffer, np.int64)[
        texts.offset : texts.offset + len(texts) + 1
    ]
    return (
        np.frombuffer(data_buffer or b"", np.uint8)[offsets[0] : offsets[-1]],
        offsets - offsets[0],
    )


def is_space(data: np.ndarray) -> np.ndarray:
    """Return a boolean mask of ASCII whitespace bytes."""
    return (data == 0x20) | ((data >= 0x09) & (data <= 0x0D))


def sizes_to_offsets(sizes: np.ndarray) -> np.ndarray:
    """Convert segment sizes to start offsets, followed by the end offset of the last segment."""
    return np.concatenate([[0], np.cumsum(sizes, dtype=np.int64)])


def sizes_to_segment_ids(sizes: np.ndarray) -> np.ndarray:
    """Return the segment ID of each element, given the sizes of consecutive segments."""
    return np.repeat(np.arange(len(sizes)), sizes)


def concat_ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """Concatenate the ranges ``[start, start + size)`` into one array."""
    offsets = sizes_to_offsets(sizes)
    return np.repeat(starts - offsets[:-1], sizes) + np.arange(offsets[-1])


def is_run_start(values: np.ndarray) -> np.ndarray:
    """Return a boolean mask marking the first element of each run of equal values."""
    mask = np.ones(len(values), bool)
    mask[1:] = values[1:] != values[:-1]
    return mask


def to_list_array(values: np.ndarray | pa.Array, sizes: np.ndarray) -> pa.ListArray:
    """Build an Arrow list array from flat values and list sizes."""
    return pa.ListArray.from_arrays(
        pa.array(sizes_to_offsets(sizes), pa.int32()), values
    )


def flatten_list_array(
    lists: pa.Array | pa.ChunkedArray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the flattened values of a list array and the size of each list."""
    if isinstance(lists, pa.ChunkedArray):
        lists = lists.combine_chunks()
    return (
        lists.flatten().to_numpy(zero_copy_only=False),
        lists.value_lengths().fill_null(0).to_numpy(),
    )


def mix64(values: np.ndarray) -> np.ndarray:
    """Hash integers with a bijective 64-bit mixing function, using the SplitMix64 constants."""
    mixed = values.astype(np.uint64)
    mixed += 0x9E3779B97F4A7C15
    for shift, multiplier in ((30, 0xBF58476D1CE4E5B9), (27, 0x94D049BB133111EB)):
        mixed ^= mixed >> shift
        mixed *= multiplier
    mixed ^= mixed >> 31
    return mixed


class WordSpans:
    """Word offsets, lengths and per-text counts. A word is a maximal run of ``word_mask`` bytes within one text."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, word_mask: np.ndarray):
        is_continuation = np.zeros(len(data) + 1, bool)
        is_continuation[1:-1] = word_mask[1:] & word_mask[:-1]
        is_continuation[offsets] = False
        self.starts = np.flatnonzero(word_mask & ~is_continuation[:-1])
        self.lengths = (
            np.flatnonzero(word_mask & ~is_continuation[1:]) + 1 - self.starts
        )
        self.counts = np.diff(np.searchsorted(self.starts, offsets))
        padded = np.concatenate([data, np.zeros(8, np.uint8)])
        self._eight_bytes_at = np.ndarray(len(data) + 1, "<u8", padded, strides=(1,))
        self._heads = self._read(self.starts, self.lengths)

    def beginnings(self, n_bytes: int) -> np.ndarray:
        """Return the first ``n_bytes`` bytes (at most eight) of each word, packed into an integer."""
        return self._heads & _LOW_BYTE_MASKS[n_bytes]

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each full word."""
        sums = self._heads ^ mix64(self.lengths)
        long_words = np.flatnonzero(self.lengths > 8)
        n_tail_blocks = (self.lengths[long_words] - 1) // 8
        word_idx = np.repeat(long_words, n_tail_blocks)
        block_offsets = 8 * concat_ranges(np.ones_like(long_words), n_tail_blocks)
        block_hashes = mix64(
            self._read(
                self.starts[word_idx] + block_offsets,
                self.lengths[word_idx] - block_offsets,
            )
            ^ mix64(block_offsets)
        )
        sums[long_words] += np.add.reduceat(
            block_hashes, sizes_to_offsets(n_tail_blocks)[:-1]
        )
        return mix64(sums)

    def _read(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        return self._eight_bytes_at[starts] & _LOW_BYTE_MASKS[np.minimum(lengths, 8)]
