"""Positional inverted index and phrase search, using only built-in SQL functions.

A phrase starts at position p if, for every i, the posting list of its i-th term contains p + i. Posting lists are
intersected rarest first: the two rarest across the whole index, once for all phrases that share them, and the rest
only within the remaining candidate documents. This avoids shuffling the long posting lists of common terms.
"""

from __future__ import annotations

import string

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array_append,
    coalesce,
    expr,
    isnull,
    length,
    lit,
    lower,
    octet_length,
    posexplode_outer,
    regexp_extract_all,
    transform,
    translate,
    when,
    xxhash64,
)

from rollwright.functions.sql import exprs
from rollwright.llm.frames import (
    KEY_COLUMNS,
    broadcast_or_shuffle_join,
    with_doc_key,
    checkpoint,
)
from rollwright.scale.joins import skew_safe_join

WORD_PATTERN = r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+"
# End-of-document sentinels, whose position gives the word count. The space prevents collisions with real words.
_END, _END_WITHOUT_ID = " end", " end without id"


def tokenize_words(text: Column | str) -> Column:
    """Split text into runs of alphanumeric and non-ASCII characters, lowercasing A-Z. Null gives an empty array."""
    return transform(_extract_raw_words(text), _ascii_lower)


def build_index(docs: DataFrame, vocabulary: DataFrame | None = None) -> DataFrame:
    """Build an index with one posting per word occurrence: ``term`` (the word's hash), document key and ``position``.

    Each file holds the postings of its own documents sorted by term, so no shuffle is needed. If ``vocabulary``
    (column ``word``) is given, only those words are indexed, which is enough to search for phrases made of them.
    """
    sentinel = when(isnull("doc_id"), _END_WITHOUT_ID).otherwise(_END)
    postings = with_doc_key(docs).select(
        *KEY_COLUMNS,
        posexplode_outer(array_append(_extract_raw_words("text"), sentinel)),
    )
    postings = postings.select(
        xxhash64(_ascii_lower(postings["col"])).alias("term"),
        *KEY_COLUMNS,
        expr("pos AS position"),
    )
    if vocabulary is not None:
        sentinels = docs.sparkSession.sql(f"VALUES ('{_END}'), ('{_END_WITHOUT_ID}')")
        terms = (
            vocabulary.select("word")
            .union(sentinels)
            .selectExpr("xxhash64(word) AS term")
            .distinct()
        )
        postings = broadcast_or_shuffle_join(
            postings, checkpoint(terms), "term", how="left_semi", row_bytes="32"
        )
    return checkpoint(postings.sortWithinPartitions("term"))


def indexed_documents(index: DataFrame) -> DataFrame:
    """Return the document key, ``doc_id`` and ``n_words`` for each indexed row."""
    sentinels = index.where(
        f"term IN (xxhash64('{_END}'), xxhash64('{_END_WITHOUT_ID}'))"
    )
    return sentinels.selectExpr(
        *KEY_COLUMNS,
        f"if(term = xxhash64('{_END}'), _id, NULL) AS doc_id",
        "bigint(position) AS n_words",
    )


def search_phrases(index: DataFrame, phrases: DataFrame, slop: int = 0) -> DataFrame:
    """Find all occurrences of ``phrases``, each with a unique ``phrase_id`` and an array of ``words``.

    Returns ``phrase_id``, the document key, the ``start`` and ``end`` (exclusive) positions of the match, and its
    ``distance``: how far its words are shifted relative to each other. The distance is 0 for an exact match and at most
    ``slop``; n inserted words cost n, and transposing two adjacent words costs 2. In a proximity match, one word in the
    text may match two identical words in the phrase. Empty phrases never match.
    """
    plans = checkpoint(_select_rarest_terms(index, phrases))
    shift_expr = f"explode(sequence(0, {slop})) AS shift"
    pair_key = ["rarest", "second", "gap"]
    pair_matches = _find_pairs(index, plans.select(*pair_key).distinct(), slop)
    candidates = broadcast_or_shuffle_join(
        pair_matches, plans, *pair_key, how="inner", row_bytes="96 + 8 * size(terms)"
    )
    candidates = candidates.selectExpr("*", shift_expr).withColumn(
        "origin", expr("position - rarest_offset - shift")
    )
    candidates = checkpoint(
        candidates.select("phrase_id", *KEY_COLUMNS, "origin", "terms").distinct()
    )

    expected = candidates.selectExpr(
        "*", "size(terms) AS length", "posexplode(terms) AS (offset, term)"
    )
    expected = (
        expected.drop("terms")
        .selectExpr("*", shift_expr)
        .selectExpr("*", "origin + offset + shift AS position")
    )
    postings = broadcast_or_shuffle_join(
        index, candidates.select(*KEY_COLUMNS).distinct(), *KEY_COLUMNS, how="left_semi"
    )
    match_key = ["phrase_id", *KEY_COLUMNS, "origin", "length"]
    term_matches = expected.join(
        postings.distinct(), [*KEY_COLUMNS, "position", "term"], "left_semi"
    ).repartition(*match_key)
    min_shifts = term_matches.groupBy(*match_key, "offset").agg(
        *exprs("min(shift) AS shift", "min(position) AS position")
    )
    matches = min_shifts.groupBy(*match_key).agg(
        *exprs(
            "count(*) = length AND min(shift) = 0 AS complete",
            "min(position) AS start",
            "max(position) + 1 AS end",
            "max(shift) AS distance",
        )
    )
    return matches.where("complete").select(
        "phrase_id", *KEY_COLUMNS, "start", "end", "distance"
    )


def _extract_raw_words(text: Column | str) -> Column:
    return regexp_extract_all(coalesce(text, lit("")), lit(WORD_PATTERN), 0)


def _ascii_lower(word: Column) -> Column:
    """Lowercase A-Z only. ``lower`` is much faster than ``translate``, but would also change non-ASCII letters."""
    translated = translate(word, string.ascii_uppercase, string.ascii_lowercase)
    return when(octet_length(word) == length(word), lower(word)).otherwise(translated)


def _select_rarest_terms(index: DataFrame, phrases: DataFrame) -> DataFrame:
    """Return ``terms``, the two rarest terms and their signed ``gap`` for each phrase whose words are all indexed."""
    terms = phrases.selectExpr(
        "phrase_id",
        "posexplode(transform(words, word -> xxhash64(word))) AS (offset, term)",
    )
    term_counts = skew_safe_join(terms, index.groupBy("term").count(), "term")
    plans = term_counts.groupBy("phrase_id").agg(
        *exprs(
            "sort_array(collect_list(struct(coalesce(count, 0) AS count, term, offset))) AS by_count",
            "sort_array(collect_list(struct(offset, term))).term AS terms",
        )
    )
    second_rarest = "coalesce(get(by_count, 1), by_count[0])"
    return plans.where("by_count[0].count > 0").selectExpr(
        "phrase_id",
        "terms",
        "by_count[0].term AS rarest",
        "by_count[0].offset AS rarest_offset",
        f"{second_rarest}.term AS second",
        f"{second_rarest}.offset - by_count[0].offset AS gap",
    )


def _find_pairs(index: DataFrame, pairs: DataFrame, slop: int) -> DataFrame:
    """Find postings of each pair's ``rarest`` term with its ``second`` term at offset ``gap``, within ``slop``."""
    pair_terms = pairs.selectExpr("explode(array(rarest, second)) AS term").distinct()
    rare_postings = checkpoint(
        broadcast_or_shuffle_join(
            index, pair_terms, "term", how="left_semi", row_bytes="32"
        )
    )
    anchors = broadcast_or_shuffle_join(
        rare_postings.withColumnRenamed("term", "rarest"), pairs, "rarest", how="inner"
    )
    anchors = anchors.selectExpr(
        "*",
        f"explode(sequence(position + gap - {slop}, position + gap + {slop})) AS place",
    )
    second_postings = rare_postings.selectExpr(
        *KEY_COLUMNS, "position AS place", "term AS second"
    )
    return skew_safe_join(
        anchors, second_postings, *KEY_COLUMNS, "place", "second", how="left_semi"
    ).drop("place")
