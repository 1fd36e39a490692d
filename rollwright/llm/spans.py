"""Helpers to extract, redact and summarise text spans. Offsets are in code points, zero-based and end-exclusive."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, expr
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from rollwright.functions.sql import literals


def scan_spans(
    find_spans: Callable[[str], Iterable[tuple]], span_schema: str, text_col: Column
) -> Column:
    """Apply ``find_spans`` to each text, returning an array of ``span_schema`` structs. Null text is treated as empty."""
    return_type = DataType.fromDDL(f"array<struct<{span_schema}>>")
    arrow_type = to_arrow_type(return_type)

    def scan_batch(texts: pa.Array) -> pa.Array:
        return pa.array(
            [list(find_spans(text.as_py() or "")) for text in texts], arrow_type
        )

    # Mark the UDF as nondeterministic so the optimizer does not duplicate it in inferred filters or reorder it.
    return arrow_udf(scan_batch, return_type).asNondeterministic()(text_col)


def redact_spans(detections: DataFrame) -> DataFrame:
    """Replace each of the ``spans`` in ``text`` with ``[kind]``. Overlapping spans are merged into one placeholder."""
    redact_sql = """aggregate(
        sort_array(transform(spans, span -> struct(span.start, span.end, span.kind))),
        struct('' AS done, 0 AS reached),
        (so_far, span) -> struct(
            if(span.start < so_far.reached, so_far.done, concat(so_far.done,
                substr(text, so_far.reached + 1, span.start - so_far.reached), '[', span.kind, ']')) AS done,
            greatest(so_far.reached, span.end) AS reached),
        so_far -> concat(so_far.done, substr(text, so_far.reached + 1)))"""
    return detections.withColumn("text", expr(redact_sql)).drop("spans")


def summarise_spans(
    detections: DataFrame, kinds: Sequence[str], by_kind: bool
) -> DataFrame:
    """Return each row's ``certain`` span counts by kind, a SHA-256 of those spans, and all spans as ``kind:start:end``.

    Spans are sorted by (kind, start) if ``by_kind`` is set, otherwise by (start, kind). Kinds follow the order of
    ``kinds``, with unlisted kinds last.
    """
    kind_rank = f"coalesce(nullif(array_position(array({literals(kinds)}), span.kind), 0), {len(kinds) + 1}), span.kind"
    sort_keys = f"{kind_rank}, span.start" if by_kind else f"span.start, {kind_rank}"

    def format_spans(column: str) -> str:
        entry = f"struct({sort_keys}, span.end, concat_ws(':', span.kind, span.start, span.end) AS entry)"
        return (
            f"array_join(sort_array(transform({column}, span -> {entry})).entry, ',')"
        )

    return detections.selectExpr(
        "doc_id", "spans", "filter(spans, span -> span.certain) AS base"
    ).selectExpr(
        "doc_id",
        *(
            f"bigint(size(filter(base, span -> span.kind = '{kind}'))) AS n_{kind}"
            for kind in kinds
        ),
        f"sha2({format_spans('base')}, 256) AS base_sha256",
        f"{format_spans('spans')} AS spans",
    )
