"""Helpers for reading and writing fleet tables without Spark, and for comparing results."""

from __future__ import annotations

import hashlib
import io
import uuid
import zipfile
from collections import Counter
from datetime import datetime, timedelta
from pathlib import Path
from types import SimpleNamespace

import pyarrow as pa
import pyarrow.parquet as pq

from rollwright.sources.schemas import SCHEMAS, get_column_types

BASE_TIME = datetime(2025, 3, 1)

_ARROW_TYPES = {
    "bigint": pa.int64(),
    "int": pa.int32(),
    "string": pa.string(),
    "boolean": pa.bool_(),
    "binary": pa.binary(),
    "timestamp_ntz": pa.timestamp("us"),
    "array<string>": pa.list_(pa.string()),
}


def timestamp_at(**offset) -> datetime:
    return BASE_TIME + timedelta(**offset)


def sha256(content: bytes) -> str:
    return hashlib.sha256(content).hexdigest()


def build_zip(members, compression=zipfile.ZIP_DEFLATED) -> bytes:
    """Build a ZIP archive from ``(name, content)`` pairs. Duplicate names are allowed."""
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, content in members:
            archive.writestr(zipfile.ZipInfo(name), content, compression)
    return buffer.getvalue()


def to_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Convert rows to an Arrow table with the declared schema, filling missing columns with null."""
    column_types = get_column_types(table_name)
    assert all(row.keys() <= column_types.keys() for row in rows)
    return pa.Table.from_pylist(
        rows,
        pa.schema(
            [(name, _ARROW_TYPES[dtype]) for name, dtype in column_types.items()]
        ),
    )


def append_table_file(data_dir: Path, table_name: str, rows: list[dict]) -> Path:
    """Atomically add a Parquet part file to a table and return its path."""
    table_dir = data_dir / f"{table_name}.parquet"
    table_dir.mkdir(parents=True, exist_ok=True)
    staging_path = table_dir / ".arriving"
    pq.write_table(to_arrow_table(table_name, rows), staging_path)
    return staging_path.rename(table_dir / f"part-{uuid.uuid4().hex}.parquet")


def write_fleet(data_dir: Path, n_files: int = 1, **tables: list[dict]) -> str:
    """Write all fleet tables and return the data directory. Omitted tables are written empty."""
    for table_name in SCHEMAS:
        for file_index in range(n_files):
            append_table_file(
                data_dir, table_name, tables.get(table_name, [])[file_index::n_files]
            )
    return str(data_dir)


def read_rows(data_dir: str, table_name: str) -> list[SimpleNamespace]:
    return [
        SimpleNamespace(**row)
        for row in pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()
    ]


def collect_rows(df) -> list[tuple]:
    return [tuple(row.values()) for row in df.toArrow().to_pylist()]


def collect_columns_and_rows(df) -> tuple[list[str], list[tuple]]:
    return df.columns, collect_rows(df)


def assert_same_rows(actual, expected) -> None:
    """Assert that a DataFrame or row list matches the expected rows, ignoring order but counting duplicates."""
    actual_counts = Counter(
        map(
            _round_if_float,
            actual if isinstance(actual, list) else collect_rows(actual),
        )
    )
    expected_counts = Counter(map(_round_if_float, expected))
    unexpected = list((actual_counts - expected_counts).elements())
    missing = list((expected_counts - actual_counts).elements())
    if unexpected or missing:
        raise AssertionError(
            f"{len(unexpected)} unexpected rows, such as {sorted(unexpected, key=repr)[:3]}; "
            f"{len(missing)} missing rows, such as {sorted(missing, key=repr)[:3]}"
        )


def _round_if_float(value):
    if isinstance(value, (list, tuple)):
        return tuple(map(_round_if_float, value))
    return float(f"{value:.11g}") if isinstance(value, float) else value
