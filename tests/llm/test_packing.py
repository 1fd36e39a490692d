"""Test that tokenization, splitting and packing are lossless, and that the genetic search beats best-fit decreasing."""

from __future__ import annotations

import os
import random
from collections import defaultdict

import numpy as np
import pyarrow as pa
import pytest
from tokenizers import Tokenizer

from rollwright.llm.genetic import Island
from rollwright.llm.packing import EvolutionConfig, assemble_sequences, pack_sequences
from rollwright.llm.tokens import CachingEncoder, tokenize_and_split
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_test_df,
)
from tests.support.tables import assert_same_rows, collect_rows


def get_tokenizer_path(name="byte_bpe_50k.json"):
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def generate_triplet_lengths(rng, n_bins):
    """Generate three lengths per bin that sum to exactly 1,000, a hard case for best-fit decreasing."""
    pairs = [(rng.randint(380, 490), rng.randint(250, 255)) for _ in range(n_bins)]
    return [
        length
        for first, second in pairs
        for length in (first, second, 1000 - first - second)
    ]


def best_fit_decreasing(lengths, capacity):
    remaining_capacities = []
    for length in sorted(lengths, reverse=True):
        remaining = min(
            (remaining for remaining in remaining_capacities if remaining >= length),
            default=capacity,
        )
        if remaining < capacity:
            remaining_capacities.remove(remaining)
        remaining_capacities.append(remaining - length)
    return len(remaining_capacities)


def count_sequences(packed_df, capacity):
    end_offsets = defaultdict(int)
    for sequence_id, offset, length in sorted(
        collect_rows(packed_df.select("sequence_id", "offset", "length").dropna())
    ):
        assert offset == end_offsets[sequence_id] and offset + length <= capacity
        end_offsets[sequence_id] += length
    return len(end_offsets)


@pytest.mark.parametrize("name", ["byte_bpe_50k.json", "word_bpe_49k.json"])
def test_caching_encoder_matches_full_text_tokenization(name, monkeypatch):
    monkeypatch.setattr("rollwright.llm.tokens._REMEMBERED_WORDS", 3000)
    rng = random.Random(1)
    alphabet = [*"  \n\n\t\r.,'sdla1é×ß \u0085 　­中😀!\x00\x1c", "<|endoftext|>"]
    tokenizer = Tokenizer.from_file(get_tokenizer_path(name))
    encoder = CachingEncoder(Tokenizer.from_file(get_tokenizer_path(name)))
    for _ in range(4):
        texts = [
            "".join(rng.choices(alphabet, k=rng.randrange(12))) for _ in range(2000)
        ]
        expected = [
            tokenizer.encode(text, add_special_tokens=False).ids for text in texts
        ]
        token_ids, lengths = encoder.encode(pa.array(texts, pa.large_string()))
        assert [
            chunk.tolist() for chunk in np.split(token_ids, np.cumsum(lengths)[:-1])
        ] == expected


def test_documents_round_trip_through_packed_sequences(spark):
    rng = random.Random(1)
    tokenizer = Tokenizer.from_file(get_tokenizer_path())
    rows = (
        [(n, generate_text(rng, rng.randrange(400))) for n in range(150)]
        + make_edge_case_rows("twice")
        + [(-7, " a" * 511)]
    )
    chunks_df = tokenize_and_split(
        create_documents_df(spark, rows), get_tokenizer_path(), capacity=512
    )
    packed_df = pack_sequences(chunks_df, 512, EvolutionConfig(shard_pieces=60)).cache()
    count_sequences(packed_df, 512)
    sequences = {
        row.sequence_id: np.frombuffer(row.ids, "<u4").tolist()
        for row in assemble_sequences(packed_df).collect()
    }
    actual = [
        (
            row.doc_id,
            row.piece,
            row.start,
            sequences[row.sequence_id][row.offset : row.offset + row.length],
        )
        for row in packed_df.drop("ids").collect()
    ]
    packed_df.unpersist()
    expected = []
    for doc_id, text in rows:
        token_ids = [*tokenizer.encode(text or "", add_special_tokens=False).ids, 0]
        end_offsets = sorted(range(len(token_ids), 0, -512))
        expected += [
            (doc_id, n, start, token_ids[start:end])
            for n, (start, end) in enumerate(zip([0, *end_offsets], end_offsets))
        ]
    assert_same_rows(actual, expected)


def test_genetic_packing_beats_best_fit_decreasing_and_skips_invalid_lengths(spark):
    lengths = generate_triplet_lengths(random.Random(1), 60)
    chunks_df = create_test_df(
        spark, [(length,) for length in (*lengths, None, 0, 1001)], length=pa.int64()
    )
    packed_df = pack_sequences(
        chunks_df, 1000, EvolutionConfig(generations=300)
    ).cache()
    assert 60 <= count_sequences(packed_df, 1000) < best_fit_decreasing(lengths, 1000)
    unassigned_df = packed_df.where("sequence_id IS NULL").select("length", "item")
    assert_same_rows(unassigned_df, [(None, "extra"), (0, "extra"), (1001, "extra")])
    packed_df.unpersist()


@pytest.mark.parametrize("seed", range(20))
def test_crossover_produces_valid_packings_that_respect_lower_bound(seed):
    rng = np.random.default_rng(seed)
    lengths = rng.integers(1 + 2 * seed, 100, 1 + 5 * seed)
    island = Island(lengths, 100, 4, rng)
    island.populate()
    parent_a = island.population[0][1]
    parent_b = island.population[-1][1]
    for _ in range(30):
        parent_a, parent_b = island.cross(parent_a, parent_b), parent_a
        bin_loads = np.bincount(parent_a, lengths)
        assert (
            0 < bin_loads.min()
            and bin_loads.max() <= 100
            and len(bin_loads) >= island.fewest_bins() >= lengths.sum() / 100
        )
