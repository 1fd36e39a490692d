"""A toxicity scorer that learns sentence-level toxicity from document-level labels.

A document is a bag of sentences and is toxic if any of them is (multiple-instance learning). Sentence probability is
logistic in the sentence's *cues* (hashed word and prefix features), and document probability is the noisy-OR over its
sentences. Spark counts all cues in the training texts and selects the most predictive; the weights are fitted on the
few sentences that contain them. Scoring is a single pass over the texts, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    desc,
    get,
    lit,
    regexp_extract_all,
    xxhash64,
)

from rollwright.functions.sql import exprs
from rollwright.llm.arrays import (
    WordSpans,
    flatten_list_array,
    mix64,
    sizes_to_segment_ids,
    is_run_start,
    text_bytes,
    iter_text_slices,
    to_list_array,
)
from rollwright.llm.frames import (
    bounded_sample,
    to_valid_utf8,
    checkpoint,
    select_texts,
)
from rollwright.llm.learning import minimize_adam, sigmoid
from rollwright.llm.shingles import with_shingles

THRESHOLD = 0.3

_SENTENCE_TERMINATORS = ".!?\n"
_PREFIX_BYTE_LENGTHS = (4, 5, 6, 7, 8)
_IS_WORD_BYTE = np.array([code >= 0x80 or chr(code).isalnum() for code in range(256)])
_IS_SENTENCE_TERMINATOR = np.array(
    [chr(code) in _SENTENCE_TERMINATORS for code in range(256)]
)
_FILTER_SLOTS = 2**20
# The baseline log-odds of a sentence, and the maximum weight of a single cue.
_BIAS, _HEAVIEST = -4.0, 10.0
# In log-likelihood: the sparsity penalty, and a significance threshold that a million cues rarely reach by chance.
_SPARSITY, _BEYOND_CHANCE = 4.0, 16.0


@dataclass(frozen=True)
class ToxicityModel:
    """Hashed ``cues`` in ascending order, their ``weights``, and the noisy-OR ``leak`` (the baseline hazard)."""

    cues: np.ndarray
    weights: np.ndarray
    leak: float

    def score(self, texts: pa.Array) -> np.ndarray:
        """Return the probability that each text is toxic."""
        hazards = np.full(len(texts), self.leak)
        for offset, chunk in iter_text_slices(texts):
            doc_indices, sentence_ids, cue_indices = _find_cues(chunk, self.cues)
            is_sentence_start = is_run_start(sentence_ids)
            weight_sums = np.bincount(
                np.cumsum(is_sentence_start) - 1, self.weights[cue_indices]
            )
            hazards[offset : offset + len(chunk)] += np.bincount(
                doc_indices[is_sentence_start], _hazard(weight_sums), len(chunk)
            )
        return -np.expm1(-hazards)


def train_toxicity(
    docs: DataFrame,
    labels: DataFrame,
    max_docs: int = 20_000,
    max_bytes: int = 64 * 2**20,
    max_cues: int = 4096,
) -> ToxicityModel:
    """Train on at most ``max_docs`` of the ``labels`` (``doc_id``, ``toxic``) and ``max_bytes`` of text in total.

    Labels with a null in either column or no matching document are ignored, and an id is toxic if any of its labels
    is. Texts are deduplicated. Without toxic examples the model has no cues and gives every text the same low score.
    """
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "int(toxic) > 0 AS toxic"
    ).dropna()
    sampled_labels = (
        valid_labels.groupBy("doc_id")
        .agg(*exprs("max(toxic) AS toxic"))
        .orderBy(xxhash64("doc_id"))
        .limit(max_docs)
    )
    labelled = checkpoint(
        select_texts(docs)
        .join(broadcast(sampled_labels), "doc_id")
        .select("text", "toxic")
    )
    sample = checkpoint(
        _dedup_by_min_hash(bounded_sample(labelled, max_docs, max_bytes))
    )
    cues, llr_scores = _select_predictive_cues(sample, max_cues)

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for offset, texts in iter_text_slices(batch["text"]):
                doc_indices, sentence_ids, cue_indices = _find_cues(texts, cues)
                sizes = np.bincount(doc_indices, minlength=len(texts))
                rows = batch.slice(offset, len(texts))
                columns = [
                    rows["draw"],
                    rows["toxic"],
                    to_list_array(is_run_start(sentence_ids), sizes),
                    to_list_array(cue_indices, sizes),
                ]
                yield pa.record_batch(columns, ["draw", "toxic", "opens", "cues"])

    bags = sample.selectExpr("*", "xxhash64(text) AS draw")
    bags = bags.mapInArrow(
        encode, "draw bigint, toxic boolean, opens array<boolean>, cues array<bigint>"
    ).toArrow()
    return _fit(cues, llr_scores, bags.sort_by("draw"))


def score_toxicity(docs: DataFrame, model: ToxicityModel) -> DataFrame:
    """Return ``doc_id`` and a toxicity ``score`` from 0 to 1 for each row of ``docs``.

    The score depends only on the text, which is never truncated, so duplicate rows and rows with a null id are scored
    like any other. Null or empty text gets the minimum score, set by the leak. Empty input gives empty output.
    """
    return select_texts(docs).select(
        "doc_id", _score(model, col("text")).alias("score")
    )


def remove_toxic(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Filter ``docs`` to the rows that score strictly below the threshold, preserving all columns."""
    return docs.where(_score(model, to_valid_utf8(docs["text"])) < threshold)


def find_toxic_sentences(
    docs: DataFrame, model: ToxicityModel, threshold: float = THRESHOLD
) -> DataFrame:
    """Return ``doc_id``, ``start``, ``end``, ``sentence`` and ``score`` for each sentence at or above the threshold.

    A sentence ends after full stops, question and exclamation marks or line feeds. Offsets are 0-based, in code points.
    """

    def score_sentences(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            sentences = batch["sentences"].flatten()
            doc_indices = pc.list_parent_indices(batch["sentences"]).to_numpy()
            lengths = pc.utf8_length(sentences).to_numpy().astype(np.int64)
            starts = np.cumsum(lengths) - lengths
            starts -= starts[np.searchsorted(doc_indices, doc_indices)]
            scores = model.score(sentences)
            columns = [
                batch["doc_id"].take(doc_indices),
                starts,
                starts + lengths,
                sentences,
                scores,
            ]
            yield pa.record_batch(
                columns, ["doc_id", "start", "end", "sentence", "score"]
            ).filter(scores >= threshold)

    pattern = f"[^{_SENTENCE_TERMINATORS}]+[{_SENTENCE_TERMINATORS}]*|[{_SENTENCE_TERMINATORS}]+"
    doc_sentences = select_texts(docs).select(
        "doc_id", regexp_extract_all("text", lit(pattern), 0).alias("sentences")
    )
    return doc_sentences.mapInArrow(
        score_sentences,
        "doc_id bigint, start bigint, end bigint, sentence string, score double",
    )


def _score(model: ToxicityModel, text: Column) -> Column:
    def score(texts: pa.Array) -> pa.Array:
        return pa.array(model.score(texts))

    return arrow_udf(score, "double")(text)


def _dedup_by_min_hash(labelled: DataFrame) -> DataFrame:
    """Keep one text per label and minimum shingle hash. Near-duplicates would make all their words look predictive."""
    shingled = with_shingles(
        labelled.selectExpr("text", "text AS example", "toxic"), width=5
    )
    return (
        shingled.groupBy("toxic", get("shingles", 0))
        .agg(*exprs("min(example) AS text"))
        .select("text", "toxic")
    )


def _select_predictive_cues(
    sample: DataFrame, max_cues: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the top cues by log-likelihood ratio (LLR), and their LLRs. Each must at least triple the toxic odds."""

    def count_cues(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            toxic = batch["toxic"].to_numpy(zero_copy_only=False).astype(np.int64)
            for offset, texts in iter_text_slices(batch["text"]):
                doc_indices, _, features = _extract_features(texts)
                for word_indices, hashes in features:
                    doc_cues = pa.table(
                        {
                            "cue": hashes.view(np.int64),
                            "doc": offset + doc_indices[word_indices],
                        }
                    )
                    doc_cues = doc_cues.group_by(
                        ["cue", "doc"], use_threads=False
                    ).aggregate([])
                    doc_cues = doc_cues.append_column(
                        "toxic", [toxic[doc_cues["doc"].to_numpy()]]
                    )
                    counts = doc_cues.group_by("cue", use_threads=False).aggregate(
                        [("toxic", "count"), ("toxic", "sum")]
                    )
                    yield from counts.rename_columns(
                        ["cue", "n", "n_toxic"]
                    ).to_batches()

    base_rate = sample.selectExpr("(count_if(toxic) + 1) / (count(*) + 2)").first()[0]
    counts = sample.mapInArrow(
        count_cues, "cue bigint, n bigint, n_toxic bigint"
    ).groupBy("cue")
    counts = counts.agg(
        *exprs("sum(n_toxic) AS toxic", "sum(n - n_toxic) AS clean", "sum(n) AS n")
    )
    candidates = counts.where(
        f"toxic >= 2 AND toxic * {1 - base_rate}D >= 3 * clean * {base_rate}D"
    )
    llr_expr = f"toxic * ln(toxic / n / {base_rate}D) + clean * ln(greatest(clean, 1) / n / {1 - base_rate}D)"
    ranked = candidates.selectExpr("cue", f"{llr_expr} AS surprise").orderBy(
        desc("surprise"), "cue"
    )
    top_cues = ranked.limit(max_cues).toArrow()
    cues, order = np.unique(
        top_cues["cue"].to_numpy().view(np.uint64), return_index=True
    )
    return cues, top_cues["surprise"].to_numpy()[order]


def _fit(cues: np.ndarray, llr_scores: np.ndarray, bags: pa.Table) -> ToxicityModel:
    """Maximise the likelihood of the document labels.

    Cues below the significance threshold get a sparsity penalty, so that a few strong cues explain the labels. Each
    significant cue gets a pseudo-count of 0.1 toxic documents instead; otherwise an insult would lose its weight to
    the insults it usually co-occurs with.
    """
    toxic = bags["toxic"].to_numpy()
    (is_sentence_start, sizes), (cue_indices, _) = flatten_list_array(
        bags["opens"]
    ), flatten_list_array(bags["cues"])
    sentence_ids = np.cumsum(is_sentence_start) - 1
    doc_indices = sizes_to_segment_ids(sizes)[is_sentence_start]

    def gradient(params: np.ndarray, penalty: float) -> np.ndarray:
        weights, leak = params[:-1], np.exp(-params[-1])
        weight_sums = np.bincount(sentence_ids, weights[cue_indices], len(doc_indices))
        hazards = leak + np.bincount(doc_indices, _hazard(weight_sums), len(toxic))
        hazard_grads = np.where(toxic, np.exp(-hazards) / np.expm1(-hazards), 1.0)
        weight_grads = np.bincount(
            cue_indices,
            (hazard_grads[doc_indices] * sigmoid(_BIAS + weight_sums))[sentence_ids],
            len(cues),
        )
        prior_grads = np.where(
            llr_scores >= _BEYOND_CHANCE,
            -0.1 * sigmoid(-_BIAS - weights),
            penalty / (1 + weights),
        )
        # A prior of one unexplained toxic document per hundred keeps the leak defined when there are few labels.
        return np.append(
            weight_grads + prior_grads, 1 - leak * (hazard_grads.sum() + 100)
        )

    params = np.append(np.ones(len(cues)), 4.0)
    for penalty in np.linspace(0.1, 1, 4) * _SPARSITY:
        params = minimize_adam(
            partial(gradient, penalty=penalty),
            params,
            steps=150,
            rate=0.2,
            limits=(0, _HEAVIEST),
        )
    is_active = params[:-1] > 0
    return ToxicityModel(
        cues[is_active], params[:-1][is_active], float(np.exp(-params[-1]))
    )


def _hazard(weight_sums: np.ndarray) -> np.ndarray:
    """Return -log P(sentence is non-toxic). It is 0 without cues, so text length alone never raises the score."""
    return np.logaddexp(0, _BIAS + weight_sums) - np.logaddexp(0, _BIAS)


def _find_cues(
    texts: pa.LargeStringArray, cues: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the text index, sentence id and cue index of each match, deduplicated per sentence, in sentence order."""
    doc_indices, sentence_ids, features = _extract_features(texts)
    may_be_cue = np.zeros(_FILTER_SLOTS, bool)
    may_be_cue[cues.view(np.int64) & (_FILTER_SLOTS - 1)] = True
    positions, cue_indices = [], []
    for word_indices, hashes in features:
        candidates = np.flatnonzero(
            may_be_cue[hashes.view(np.int64) & (_FILTER_SLOTS - 1)]
        )
        lookup_indices = np.minimum(
            np.searchsorted(cues, hashes[candidates]), len(cues) - 1
        )
        is_cue = cues[lookup_indices] == hashes[candidates]
        positions.append(word_indices[candidates[is_cue]])
        cue_indices.append(lookup_indices[is_cue])
    positions = np.concatenate(positions)
    cue_indices = np.concatenate(cue_indices)
    _, unique_indices = np.unique(
        sentence_ids[positions] * len(cues) + cue_indices, return_index=True
    )
    return (
        doc_indices[positions[unique_indices]],
        sentence_ids[positions[unique_indices]],
        cue_indices[unique_indices],
    )


def _extract_features(
    texts: pa.LargeStringArray,
) -> tuple[np.ndarray, np.ndarray, list[tuple[np.ndarray, np.ndarray]]]:
    """Return each word's text index and sentence id, plus a (word indices, hashes) pair per feature type."""
    data, bounds = text_bytes(pc.utf8_lower(texts))
    is_word_byte = _IS_WORD_BYTE[data]
    # In UTF-8, Latin-1 punctuation is C2 and one more byte, and general punctuation and symbols are E2 and two more.
    for lead_byte, n_bytes in ((0xC2, 2), (0xE2, 3)):
        is_word_byte.put(
            np.flatnonzero(data == lead_byte)[:, None] + np.arange(n_bytes),
            False,
            mode="clip",
        )
    words = WordSpans(data, bounds, is_word_byte)
    doc_indices = sizes_to_segment_ids(words.counts)
    sentence_ids = doc_indices + np.searchsorted(
        np.flatnonzero(_IS_SENTENCE_TERMINATOR[data]), words.starts
    )
    features = [(np.arange(len(doc_indices)), words.hashes())]
    for n_bytes in _PREFIX_BYTE_LENGTHS:
        long_word_indices = np.flatnonzero(words.lengths > n_bytes)
        features.append(
            (long_word_indices, mix64(words.beginnings(n_bytes)[long_word_indices]))
        )
    return doc_indices, sentence_ids, features
