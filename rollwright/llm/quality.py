"""A weakly supervised document quality classifier that needs no labelled data.

Overlapping heuristic labelling functions vote on every document. Spark counts the vote patterns across the corpus, and
expectation-maximisation on those counts estimates each function's accuracy. The resulting probabilistic labels train a
linear scorer on hashed words and word shapes, which generalises to texts where the labelling functions abstain.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollwright.llm.arrays import (
    WordSpans,
    flatten_list_array,
    is_space,
    mix64,
    sizes_to_segment_ids,
    is_run_start,
    text_bytes,
    iter_text_slices,
    to_list_array,
)
from rollwright.llm.frames import bounded_sample, select_texts
from rollwright.llm.learning import LabelModel, LinearScorer, SparseRows, votes_expr

# (Positive, negative) vote predicates on the SIGNALS per labelling function. It abstains if neither holds.
LABELLERS = {
    "length": ("n_words >= 50", "n_words < 10"),
    "symbols": ("symbols <= 0.02", "symbols > 0.1"),
    "shouting": ("capitals <= 0.1", "capitals > 0.3"),
    "plain_words": ("plain >= 0.9", "plain < 0.7"),
    "stutter": ("stutter <= 0.05", "stutter > 0.2"),
    "repetition": ("repeated_pairs <= 0.2", "repeated_pairs > 0.6"),
    "running_prose": ("flowing >= 0.75", "flowing < 0.5"),
    "sentences": (
        "stops BETWEEN 0.03 AND 0.3 AND plain >= 0.7",
        "n_words >= 20 AND stops NOT BETWEEN 0.01 AND 0.5",
    ),
}
# Every signal except n_words is a fraction of the text's word count.
SIGNALS = (
    "n_words",
    "symbols",
    "capitals",
    "plain",
    "stops",
    "stutter",
    "repeated_pairs",
    "flowing",
)

_NUM_FEATURES = 2**18
_LOWER, _UPPER, _DIGIT, _STOP, _PAUSE, _SYMBOL, _BEYOND_ASCII = (
    1 << bit for bit in range(7)
)
_BYTE_CLASSES = np.full(256, _SYMBOL, np.uint8)
_BYTE_CLASSES[0x80:], _BYTE_CLASSES[is_space(np.arange(256))] = _BEYOND_ASCII, 0
_BYTE_CLASSES[ord("a") : ord("z") + 1], _BYTE_CLASSES[ord("A") : ord("Z") + 1] = (
    _LOWER,
    _UPPER,
)
(
    _BYTE_CLASSES[list(b"0123456789")],
    _BYTE_CLASSES[list(b".!?")],
    _BYTE_CLASSES[list(b",;:'\"()-")],
) = (_DIGIT, _STOP, _PAUSE)


@dataclass(frozen=True)
class QualityModel:
    """The trained ``scorer`` and the estimated accuracy of each labelling function."""

    scorer: LinearScorer
    accuracies: Mapping[str, float]


def train_quality(
    docs: DataFrame,
    labellers: Mapping[str, tuple[str, str]] = LABELLERS,
    max_docs: int = 10_000,
    max_bytes: int = 16 * 2**20,
) -> QualityModel:
    """Fit the label model on all ``docs`` and the scorer on a sample capped at ``max_docs`` and ``max_bytes`` in total.

    Texts are deduplicated, and those without words are excluded. With no training text, the scorer always returns 0.5.
    """
    texts = select_texts(docs).select("text")
    votes_sql = votes_expr(labellers)
    distinct_votes = (
        _extract_signals(texts, with_features=False)
        .selectExpr("draw", f"{votes_sql} AS votes")
        .distinct()
    )
    label_model = LabelModel.from_votes(distinct_votes, len(labellers), by_class=True)

    sample = _extract_signals(
        bounded_sample(texts, max_docs, max_bytes).distinct(), with_features=True
    )
    sample = (
        sample.selectExpr("draw", f"{votes_sql} AS votes", "slots", "values")
        .toArrow()
        .sort_by("draw")
    )
    targets = label_model.posterior(
        flatten_list_array(sample["votes"])[0].reshape(-1, len(labellers))
    )
    features = SparseRows(
        flatten_list_array(sample["slots"])[0], *flatten_list_array(sample["values"])
    )
    scorer = LinearScorer.fit(features, targets, _NUM_FEATURES, ridge=0.05, steps=80)
    return QualityModel(scorer, dict(zip(labellers, label_model.accuracies().tolist())))


def score_quality(
    docs: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Return ``doc_id``, a quality ``score`` from 0 to 1 and a ``keep`` flag for each row of ``docs``.

    The threshold is inclusive. The score depends only on the full, untruncated text, so duplicate rows and rows with a
    null id are scored like any other row. Null texts and texts without words score 0. Empty input returns an empty
    DataFrame.
    """
    scorer = model.scorer

    def score_batch(texts: pa.Array) -> pa.Array:
        scores = np.zeros(len(texts))
        for offset, chunk in iter_text_slices(texts):
            features = _WordProfile(chunk).features()
            scores[offset : offset + len(chunk)] = np.where(
                features.sizes > 0, scorer.score(features), 0
            )
        return pa.array(scores)

    scored = select_texts(docs).select(
        "doc_id", arrow_udf(score_batch, "double")("text").alias("score")
    )
    return scored.withColumn("keep", scored["score"] >= threshold)


def _extract_signals(texts: DataFrame, with_features: bool) -> DataFrame:
    """Return the hash (``draw``), signals and optional sparse features (``slots``, ``values``) of each text with words."""

    def profile_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, chunk in iter_text_slices(batch["text"]):
                profile = _WordProfile(chunk)
                columns = {
                    "draw": batch["draw"].slice(offset, len(chunk)),
                    **profile.signals(),
                }
                if with_features:
                    features = profile.features()
                    columns |= {
                        "slots": to_list_array(features.slots, features.sizes),
                        "values": to_list_array(features.values, features.sizes),
                    }
                yield pa.record_batch(columns)

    fields = ["draw bigint", *(f"{name} double" for name in SIGNALS)]
    fields += ["slots array<int>", "values array<float>"] if with_features else []
    signals = texts.selectExpr("xxhash64(text) AS draw", "text").mapInArrow(
        profile_batches, ", ".join(fields)
    )
    return signals.where("n_words > 0")


class _WordProfile:
    """Word hashes and shapes for a batch of texts. A shape is a bitmask of the character classes in the word."""

    def __init__(self, texts: pa.LargeStringArray):
        data, text_offsets = text_bytes(texts)
        words = WordSpans(data, text_offsets, ~is_space(data))
        self._counts = words.counts
        self._docs = sizes_to_segment_ids(words.counts)
        self._hashes = words.hashes()
        self._shapes = np.bitwise_or.reduceat(_BYTE_CLASSES[data], words.starts)
        self._follows = ~is_run_start(self._docs)
        self._stutters = self._follows & ~is_run_start(self._hashes)

    def signals(self) -> dict[str, np.ndarray]:
        """Compute the ``SIGNALS`` for each text.

        ``flowing`` counts plain words that neither repeat the previous word nor follow a non-plain word.
        """
        shapes, doc_indices = self._shapes, self._docs
        is_all_caps = shapes & (_LOWER | _UPPER) == _UPPER
        is_plain = (
            (shapes & (_LOWER | _BEYOND_ASCII) > 0)
            & (shapes & (_DIGIT | _SYMBOL) == 0)
            & ~is_all_caps
        )
        # Put the document index in the high bits so that sorting keeps each document's bigrams in its own segment.
        bigrams = np.sort(
            doc_indices.astype(np.uint64) << 40
            | mix64(self._hashes + 3 * self._previous(self._hashes)) >> 24
        )
        masks = {
            "symbols": shapes & _SYMBOL > 0,
            "capitals": is_all_caps,
            "plain": is_plain,
            "stops": shapes & _STOP > 0,
            "stutter": self._stutters,
            "repeated_pairs": ~is_run_start(bigrams),
            "flowing": is_plain & ~self._previous(~is_plain) & ~self._stutters,
        }
        n_words = self._counts.astype(float)
        ratios = {
            name: np.bincount(doc_indices, mask, len(n_words)) / n_words.clip(1)
            for name, mask in masks.items()
        }
        return {"n_words": n_words, **ratios}

    def features(self) -> SparseRows:
        """Return hashed word and shape-bigram features, weighted by sqrt(term frequency), plus a log-length bucket."""
        shapes = self._shapes.astype(np.int64)
        shape_bigrams = (
            shapes | self._previous(shapes) << 8 | self._stutters.astype(np.int64) << 16
        )
        feature_indices = np.stack([self._hashes, mix64(shape_bigrams)]).view(
            np.int64
        ) & (_NUM_FEATURES - 1)
        keys, counts = np.unique(
            self._docs * _NUM_FEATURES + feature_indices, return_counts=True
        )
        doc_indices = keys // _NUM_FEATURES
        nonempty_docs = np.flatnonzero(self._counts)
        length_hashes = mix64(
            -1 - np.log2(self._counts[nonempty_docs]).astype(np.int64).clip(max=6)
        ).view(np.int64)
        row_starts = np.searchsorted(doc_indices, nonempty_docs)
        return SparseRows(
            (np.insert(keys, row_starts, length_hashes) & (_NUM_FEATURES - 1)).astype(
                np.int32
            ),
            np.insert(
                np.sqrt(counts / self._counts[doc_indices]), row_starts, 1
            ).astype(np.float32),
            np.bincount(doc_indices, minlength=len(self._counts)) + (self._counts > 0),
        )

    def _previous(self, values: np.ndarray) -> np.ndarray:
        return np.roll(values, 1) * self._follows
