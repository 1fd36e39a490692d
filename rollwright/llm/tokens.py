"""Tokenize documents and split them into pieces that fit in a training sequence."""

from __future__ import annotations

import codecs
import re
from array import array
from collections.abc import Iterator
from itertools import repeat
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from tokenizers import Tokenizer, pre_tokenizers

from rollwright.llm.arrays import (
    sizes_to_offsets,
    is_space,
    sizes_to_segment_ids,
    concat_ranges,
    text_bytes,
    iter_text_slices,
)
from rollwright.llm.frames import select_texts

PIECE_SCHEMA = "doc_id bigint, piece int, start bigint, length bigint, ids binary"

_REMEMBERED_WORDS = 600_000
_PLAIN_WORD = "^ ?[A-Za-zÀ-ÖØ-öø-ſ]+$"
# In UTF-8, all non-ASCII whitespace starts with one of these four lead bytes.
_NEVER_SPACE = np.array(
    [code > 0x20 and code not in (0xC2, 0xE1, 0xE2, 0xE3) for code in range(256)]
)
# A byte-level vocabulary maps printable bytes to themselves and the rest to consecutive code points from U+0100.
_UNPRINTABLE = [
    code for code in range(256) if not chr(code).isprintable() or code == 0x20
]
_BYTE_ALPHABET = "".join(
    chr(256 + _UNPRINTABLE.index(code) if code in _UNPRINTABLE else code)
    for code in range(256)
)


def tokenize_and_split(
    docs: DataFrame, tokenizer_path: str, capacity: int = 2048, eos_token_id: int = 0
) -> DataFrame:
    """Tokenize each text, append ``eos_token_id``, and split the result into pieces of at most ``capacity`` tokens.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length`` and ``ids`` packed
    as little-endian uint32. Only a document's first piece can be shorter than ``capacity``. The tokenizer file is read
    on the driver and broadcast to the executors. It is used as is, so special tokens in a text are encoded as such.

    Null or empty text yields only the EOS token. Texts are never truncated. Every row is a separate document,
    including duplicate rows and rows with a null id. Empty input returns an empty DataFrame.
    """
    if capacity < 1:
        raise ValueError("a sequence holds at least one token")
    tokenizer_broadcast = docs.sparkSession.sparkContext.broadcast(
        Path(tokenizer_path).read_text(encoding="utf-8")
    )

    def tokenize_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encoder = CachingEncoder(Tokenizer.from_str(tokenizer_broadcast.value))
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                ids, sizes = encoder.encode(texts)
                ids_with_eos = np.insert(ids, sizes_to_offsets(sizes)[1:], eos_token_id)
                yield _split_into_pieces(
                    batch["doc_id"][offset : offset + len(texts)],
                    ids_with_eos,
                    sizes + 1,
                    capacity,
                )

    return select_texts(docs).mapInArrow(tokenize_batches, PIECE_SCHEMA)


class CachingEncoder:
    """A tokenizer wrapper that caches token ids per distinct word, with the same output as encoding whole texts.

    A byte-level tokenizer never merges across the start of a word, so texts can safely be split there. Other
    tokenizers fall back to encoding whole texts.
    """

    def __init__(self, tokenizer: Tokenizer):
        self._tokenizer = tokenizer
        tokenizer.no_truncation()
        tokenizer.no_padding()
        pre_tokenizer = tokenizer.pre_tokenizer
        added_tokens = tokenizer.get_added_tokens_decoder().values()
        self._by_word = (
            isinstance(pre_tokenizer, pre_tokenizers.ByteLevel)
            and pre_tokenizer.use_regex
            and not pre_tokenizer.add_prefix_space
            and tokenizer.normalizer is None
            and not any(
                token.lstrip or token.rstrip or re.search(r"[\s,.]", token.content)
                for token in added_tokens
            )
        )
        self._forget()

    def encode(self, texts: pa.LargeStringArray) -> tuple[np.ndarray, np.ndarray]:
        """Return the concatenated token ids of all texts and the token count per text."""
        if len(self._numbers) > _REMEMBERED_WORDS or not self._by_word:
            self._forget()
        data, text_offsets = text_bytes(texts)
        word_offsets = self._cuts(data, text_offsets)
        words = pa.LargeStringArray.from_buffers(
            len(word_offsets) - 1, pa.py_buffer(word_offsets), pa.py_buffer(data)
        )
        words = words.dictionary_encode()
        cache_indices = self._look_up(words.dictionary)[words.indices.to_numpy()]
        sizes = self._sizes[cache_indices]
        ids = self._ids[
            concat_ranges(sizes_to_offsets(self._sizes)[cache_indices], sizes)
        ]
        return ids, np.diff(
            sizes_to_offsets(sizes)[np.searchsorted(word_offsets, text_offsets)]
        )

    def _cuts(self, data: np.ndarray, text_offsets: np.ndarray) -> np.ndarray:
        """Return the byte offsets of text boundaries and of positions where the tokenizer splits regardless of context.

        It always splits where whitespace follows visible ASCII, before a word's leading space, after an isolated
        newline, and between an ASCII letter and a comma or full stop.
        """
        is_boundary = np.zeros(len(data) + 1, bool)
        if self._by_word:
            is_visible = (data > 0x20) & (data < 0x7F)
            is_letter = (data | 0x20) - ord("a") < 26
            is_trailing_punct = is_letter[:-1] & (
                (data[1:] == ord(",")) | (data[1:] == ord("."))
            )
            is_leading_space = (data[:-1] == ord(" ")) & _NEVER_SPACE[data[1:]]
            is_boundary[1:-1] = is_visible[:-1] & is_space(data[1:]) | is_trailing_punct
            is_boundary[:-2] |= is_leading_space
            is_boundary[2:-1] |= (
                is_visible[:-2] & (data[1:-1] == ord("\n")) & is_visible[2:]
            )
        is_boundary[text_offsets] = True
        return np.flatnonzero(is_boundary)

    def _look_up(self, words: pa.LargeStringArray) -> np.ndarray:
        """Return the cache index of each of the distinct ``words``, encoding and caching any misses."""
        strings = words.to_numpy(zero_copy_only=False)
        cache_indices = np.fromiter(
            map(self._numbers.get, strings, repeat(-1)), np.int64, len(words)
        )
        misses = np.flatnonzero(cache_indices < 0)
        is_plain = (
            pc.match_substring_regex(words.take(misses), _PLAIN_WORD).to_numpy(
                zero_copy_only=False
            )
            & self._by_word
        )
        for positions, encode in (
            (misses[is_plain], self._encode_plain),
            (misses[~is_plain], self._encode_any),
        ):
            ids = encode(strings[positions].tolist()) if len(positions) else []
            cache_indices[positions] = len(self._sizes) + np.arange(len(positions))
            self._numbers.update(
                zip(strings[positions], cache_indices[positions].tolist())
            )
            self._sizes = np.append(self._sizes, np.fromiter(map(len, ids), np.int64))
            self._ids = np.append(self._ids, np.frombuffer(b"".join(ids), np.uint32))
        return cache_indices

    def _encode_plain(self, words: list[str]) -> list[array]:
        """Encode words that need no pre-tokenization directly with the BPE model, which is twice as fast."""
        byte_level_words = codecs.charmap_decode(
            "0".join(words).encode(), "strict", _BYTE_ALPHABET
        )[0].split("0")
        tokenized_words = map(self._tokenizer.model.tokenize, byte_level_words)
        return [
            array("I", [token.id for token in tokens]) for tokens in tokenized_words
        ]

    def _encode_any(self, words: list[str]) -> list[array]:
        return [
            array("I", self._tokenizer.encode(word, add_special_tokens=False).ids)
            for word in words
        ]

    def _forget(self) -> None:
        self._numbers: dict[str, int] = {}
        self._ids, self._sizes = np.empty(0, "<u4"), np.empty(0, np.int64)


def _split_into_pieces(
    doc_ids: pa.Array, token_ids: np.ndarray, sizes: np.ndarray, capacity: int
) -> pa.RecordBatch:
    n_pieces = -(-sizes // capacity)
    doc_indices = sizes_to_segment_ids(n_pieces)
    piece_indices = concat_ranges(np.zeros_like(n_pieces), n_pieces)
    ends = sizes[doc_indices] - (n_pieces[doc_indices] - 1 - piece_indices) * capacity
    lengths = np.minimum(ends, capacity)
    buffers = [
        None,
        pa.py_buffer(token_ids.itemsize * sizes_to_offsets(lengths)),
        pa.py_buffer(token_ids),
    ]
    return pa.record_batch(
        {
            "doc_id": doc_ids.take(doc_indices),
            "piece": piece_indices.astype(np.int32),
            "start": ends - lengths,
            "length": lengths,
            "ids": pa.Array.from_buffers(
                pa.large_binary(), len(doc_indices), buffers
            ).cast(pa.binary()),
        }
    )
