"""Removing stretches of lines that the corpus already holds, with SQL functions only.

Every run of three lines is hashed. Of each run that occurs more than once the first stays, and the positions that the
later ones cover are merged and cut out. Hashes are counted by partial aggregation, so a passage in a third of all
documents costs one row per task. Texts are shuffled only if the list of cuts is too large to broadcast.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.sql import compute_once, exprs
from rollwright.llm.frames import (
    KEY_COLUMNS,
    broadcast_or_shuffle_join,
    with_doc_key,
    checkpoint,
)
from rollwright.llm.intervals import merge_intervals
from rollwright.scale.joins import skew_safe_join

_LINES_EXPR = r"split(text, '\n')"


def dedup_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """Per row of ``docs``: ``doc_id``, the remaining ``text``, its former ``n_lines`` and ``n_removed`` of them.

    Lines end at line feeds and are compared without surrounding blanks, tabs and carriage returns. A window is
    ``window`` consecutive lines that are not blank; blank lines inside a removed window go with it. The first
    occurrence is that with the smallest ``doc_id`` and then line number, so repeats within a document go too.

    A null or empty text has no lines, and like any text with fewer lines than a window it stays as it is. Texts of any
    length are read whole. Null ids come last, and different texts under one id are ordered by their hash. Repeated
    rows are one document and each gets its result. No rows give no rows.
    """
    return _dedup(docs, window).select("doc_id", "text", "n_lines", "n_removed")


def remove_repeated_lines(docs: DataFrame, window: int = 3) -> DataFrame:
    """The rows of ``docs``, with all columns, after :func:`dedup_lines`. Those that it leaves blank are dropped."""
    kept = _dedup(docs, window).where(r"n_removed = 0 OR text RLIKE '[^ \t\r\n]'")
    return kept.select(
        kept["_row"].withField("text", kept["text"]).alias("_row")
    ).select("_row.*")


def _dedup(docs: DataFrame, window: int) -> DataFrame:
    if window < 1:
        raise ValueError("a window has at least one line")
    rows = with_doc_key(docs)
    cuts = merge_intervals(
        _find_duplicate_windows(checkpoint(_hash_line_windows(rows, window))),
        KEY_COLUMNS,
    )
    cuts = checkpoint(
        cuts.groupBy(*KEY_COLUMNS).agg(
            *exprs("sort_array(collect_list(struct(start, end))) AS cuts")
        )
    )
    rows = broadcast_or_shuffle_join(
        rows, cuts, *KEY_COLUMNS, row_bytes="64 + 32 * size(cuts)"
    )
    rows = compute_once(rows, lines=f"if(text != '', {_LINES_EXPR}, array())")
    kept_lines = """flatten(zip_with(array_prepend(cuts.end, 0), array_append(cuts.start, size(lines)),
        (first, limit) -> slice(lines, first + 1, limit - first)))"""
    rows = compute_once(
        rows,
        remaining=f"if(cuts IS NULL, text, array_join({kept_lines}, '\\n'))",
        n_removed="coalesce(aggregate(cuts, 0L, (n, cut) -> n + cut.end - cut.start), 0L)",
    )
    return rows.selectExpr(
        "doc_id",
        "remaining AS text",
        "bigint(size(lines)) AS n_lines",
        "n_removed",
        "_row",
    )


def _hash_line_windows(rows: DataFrame, window: int) -> DataFrame:
    """One row per window: its lines from ``start`` to before ``end``, and a 128-bit hash in two halves."""
    numbered = rf"transform({_LINES_EXPR}, (line, i) -> named_struct('no', i, 'content', btrim(line, ' \t\r')))"
    rows = compute_once(rows, lines=f"filter({numbered}, line -> line.content != '')")
    contents = ", ".join(f"lines[i + {step}].content" for step in range(window))
    windows = f"""transform(slice(lines.no, 1, greatest(size(lines) - {window - 1}, 0)), (no, i) -> named_struct(
        'high', xxhash64(0, {contents}), 'low', xxhash64(1, {contents}),
        'start', no, 'end', lines[i + {window - 1}].no + 1))"""
    return rows.selectExpr(
        *KEY_COLUMNS, "doc_id IS NULL AS nameless", f"inline({windows})"
    )


def _find_duplicate_windows(windows: DataFrame) -> DataFrame:
    place = "struct(nameless, _id, _version, start)"
    counted = windows.groupBy("high", "low").agg(
        *exprs(f"min({place}) AS first", "count(*) AS n")
    )
    repeats = skew_safe_join(
        windows, counted.where("n > 1").drop("n"), "high", "low", how="inner"
    )
    return repeats.where(f"{place} != first").select(*KEY_COLUMNS, "start", "end")
