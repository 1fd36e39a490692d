"""Data quality checks applied to collected host facts before they are stored."""

from __future__ import annotations

from collections.abc import Iterable
from functools import reduce

from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs, literal, explode_records, named_struct
from rollwright.functions.text import is_set
from rollwright.scale.joins import skew_safe_join

# The required value column of each snapshot table.
VALUE_COLUMNS = {
    "fact_lines": "line",
    "host_commands": "command",
    "unit_lines": "line",
    "observed_files": "path",
}
ROW_VERDICTS = ("repeat", "unknown_host", "no_value", "loaded")


def find_unknown_hosts(hosts: DataFrame, tables: Iterable[DataFrame]) -> DataFrame:
    """Return the host IDs that appear in the tables but not in the inventory.

    There are usually few, so joining against them instead of the inventory avoids shuffling wide rows.
    """
    referenced_ids = reduce(
        DataFrame.union, (table.selectExpr("host_id") for table in tables)
    )
    return (
        referenced_ids.distinct()
        .join(hosts, "host_id", "left")
        .where("project IS NULL")
        .selectExpr("host_id")
    )


def classify_rows(
    df: DataFrame, unknown_hosts: DataFrame, value_column: str
) -> DataFrame:
    """Deduplicate rows, adding a ``verdict`` and the number of removed duplicates as ``n_repeats``."""
    deduplicated = df.groupBy(*df.columns).agg(*exprs("count(*) - 1 AS n_repeats"))
    return skew_safe_join(
        deduplicated,
        unknown_hosts.selectExpr("host_id", "true AS is_unknown"),
        "host_id",
    ).selectExpr(
        "* EXCEPT (is_unknown)",
        f"""CASE
            WHEN is_unknown THEN 'unknown_host'
            WHEN NOT {is_set(value_column)} THEN 'no_value'
            ELSE 'loaded'
        END AS verdict""",
    )


def summarize_verdicts(classified_rows: DataFrame, table_name: str) -> DataFrame:
    """Count rows and hosts per verdict, including zero counts. The row counts sum to the raw table's row count."""
    count_exprs = {
        verdict: f"count_if(verdict = '{verdict}')" for verdict in ROW_VERDICTS
    } | {"repeat": "sum(n_repeats)"}
    per_host = classified_rows.groupBy("host_id").agg(
        *exprs(
            *(
                f"{count_expr} AS {verdict}"
                for verdict, count_expr in count_exprs.items()
            )
        )
    )
    totals = explode_records(
        named_struct(
            table_name=literal(table_name),
            verdict=literal(verdict),
            n_rows=f"coalesce(sum({verdict}), 0)",
            n_hosts=f"count_if({verdict} > 0)",
        )
        for verdict in ROW_VERDICTS
    )
    return per_host.selectExpr(totals)
