"""Helpers for converting Python values to SQL literals and SQL strings to columns."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import expr


def exprs(*expressions: str) -> list[Column]:
    """Convert SQL expressions to columns for methods that do not accept SQL strings, such as ``agg``."""
    return [expr(expression) for expression in expressions]


def literal(value: str | int | None) -> str:
    """Format a Python value as a SQL literal."""
    if value is None:
        return "NULL"
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return str(value)


def literals(values: Iterable[str | int | None]) -> str:
    """Format values as comma-separated SQL literals for ``IN (...)`` and ``array(...)``."""
    return ", ".join(literal(value) for value in values)


def map_lookup(key: str, mapping: Mapping) -> str:
    """Look up ``key`` in a static mapping inlined in the query plan; return null if it is not found."""
    branches = " ".join(
        f"WHEN {literal(map_key)} THEN {literal(value)}"
        for map_key, value in mapping.items()
    )
    return f"CASE {key} {branches} END"


def named_struct(**fields: str) -> str:
    """Build a struct from named expressions."""
    return f"named_struct({', '.join(f'{literal(name)}, {value}' for name, value in fields.items())})"


def explode_records(records: Iterable[str]) -> str:
    """Explode each input row into one row per record, with the record's fields as columns."""
    return f"inline(array({', '.join(records)}))"


def compute_once(df: DataFrame, **columns: str) -> DataFrame:
    """Add expensive columns so that downstream filters reuse their values instead of recomputing them.

    Catalyst inlines a projected expression into every predicate it pushes down. A generator blocks
    this predicate pushdown, and a single-row generator has negligible overhead.
    """
    return df.selectExpr("*", explode_records([named_struct(**columns)]))
