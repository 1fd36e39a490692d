"""Detect benchmark contamination in training documents using phrase search on a positional index."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.llm.frames import (
    KEY_COLUMNS,
    broadcast_or_shuffle_join,
    with_doc_key,
    checkpoint,
)
from rollwright.llm.intervals import merge_intervals
from rollwright.llm.phrase_index import (
    build_index,
    indexed_documents,
    search_phrases,
    tokenize_words,
)
from rollwright.scale.joins import skew_safe_join


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return ``doc_id``, ``n_words``, ``hits`` (merged word intervals) and ``item_ids`` for each row of ``docs``.

    Each benchmark item (``item_id``, ``text``) is split into overlapping phrases of ``window`` words; a shorter item
    forms a single phrase. Every word within a phrase match counts as a hit. ``slop`` also allows proximity matches, as
    in :func:`search_phrases`.

    In both inputs, null and empty texts have no words and long texts are never truncated. Duplicate rows and rows with
    a null or non-unique ``doc_id`` are each evaluated on their own text. ``item_ids`` is deduplicated; items with a
    null ID produce hits but are not listed. An empty benchmark produces no hits, and empty ``docs`` produces no rows.
    """
    index, windows, matches = _search_benchmark_windows(docs, benchmark, window, slop)
    hits = merge_intervals(matches, KEY_COLUMNS).groupBy(*KEY_COLUMNS)
    hits = hits.agg(*exprs("sort_array(collect_list(struct(start, end))) AS hits"))
    matched_items = skew_safe_join(
        matches, windows.select("phrase_id", "item_id"), "phrase_id", how="inner"
    ).groupBy(*KEY_COLUMNS)
    matched_items = matched_items.agg(
        *exprs("sort_array(collect_set(item_id)) AS item_ids")
    )
    return skew_safe_join(
        indexed_documents(index),
        hits.join(matched_items, list(KEY_COLUMNS)),
        *KEY_COLUMNS,
    ).selectExpr(
        "doc_id",
        "n_words",
        "coalesce(hits, array()) AS hits",
        "coalesce(item_ids, array()) AS item_ids",
    )


def without_contaminated(
    docs: DataFrame, benchmark: DataFrame, window: int = 10, slop: int = 0
) -> DataFrame:
    """Return the rows of ``docs`` for which :func:`find_contamination` finds no hits, preserving all columns."""
    _, _, matches = _search_benchmark_windows(docs, benchmark, window, slop)
    return broadcast_or_shuffle_join(
        with_doc_key(docs),
        matches.select(*KEY_COLUMNS).distinct(),
        *KEY_COLUMNS,
        how="left_anti",
    ).select("_row.*")


def _search_benchmark_windows(
    docs: DataFrame, benchmark: DataFrame, window: int, slop: int
) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Return the document index, the sliding windows over benchmark items, and the matches for those windows."""
    if window < 1 or slop < 0:
        raise ValueError("a window has at least one word, and the slop is not negative")
    tokenized_items = benchmark.select(
        "item_id", tokenize_words(benchmark["text"].cast("string")).alias("item_words")
    )
    window_starts = tokenized_items.where("size(item_words) > 0").selectExpr(
        "*",
        f"explode(sequence(1, greatest(size(item_words) - {window - 1}, 1))) AS first",
    )
    windows = window_starts.selectExpr(
        "item_id", f"slice(item_words, first, {window}) AS words"
    ).distinct()
    windows = checkpoint(
        windows.selectExpr("*", "unhex(md5(array_join(words, ' '))) AS phrase_id")
    )
    index = build_index(docs, windows.selectExpr("explode(words) AS word"))
    return (
        index,
        windows,
        checkpoint(
            search_phrases(index, windows.select("phrase_id", "words").distinct(), slop)
        ),
    )
