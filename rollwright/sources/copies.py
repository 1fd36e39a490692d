"""Sync selected archives to a stored table without shuffling their content or writing them twice."""

from __future__ import annotations

from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, col

from rollwright.scale.joins import skew_safe_join
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Transaction

IDS_PER_PASS = 500_000

_IDENTITY_HASH_SQL = "xxhash64(url, fetched_at, sha256) AS identity"
_SOURCE_FILE_COLUMN = "_metadata.file_path"


def sync_artifact_table(
    txn: Transaction, table_name: str, artifacts_df: DataFrame, selected_df: DataFrame
) -> None:
    """Sync the table to exactly the selected rows of ``artifacts_df``, a file scan, along with their ``sha256``.

    ``selected_df`` has ``artifact_id``, ``url``, ``fetched_at`` and ``sha256``. An existing data file is retained if
    all of its rows are still selected and unchanged, so a rerun on the same input writes no archives.
    """
    to_copy_df = selected_df.selectExpr("artifact_id", "sha256", _IDENTITY_HASH_SQL)
    schema_df = artifacts_df.selectExpr("*", "string(NULL) AS sha256")
    retained_files = []
    if table_name in txn.tables:
        existing_df = materialize(
            txn.read(table_name).selectExpr(
                "artifact_id", _IDENTITY_HASH_SQL, "input_file_name() AS file"
            )
        )
        stale_files_df = (
            existing_df.join(to_copy_df, ["artifact_id", "identity"], "anti")
            .select("file")
            .distinct()
        )
        retained_df = skew_safe_join(existing_df, stale_files_df, "file", how="anti")
        retained_files = [
            row.file for row in retained_df.select("file").distinct().collect()
        ]
        to_copy_df = to_copy_df.join(retained_df, "artifact_id", "anti")
    txn.compose(
        table_name,
        schema_df,
        retained_files,
        iter_artifact_batches(artifacts_df, to_copy_df.drop("identity")),
    )


def iter_artifact_batches(
    artifacts_df: DataFrame, selected_df: DataFrame, ids_per_pass: int = IDS_PER_PASS
) -> Iterator[DataFrame]:
    """Yield the archives in ``selected_df`` (``artifact_id``, ``sha256``), scanning a subset of source files per batch.

    Each batch's IDs are broadcast to its scan. Archives are re-read, so a batch fails if a checksum no longer matches.
    """
    locations_df = materialize(
        artifacts_df.selectExpr("artifact_id", f"{_SOURCE_FILE_COLUMN} AS source").join(
            selected_df, "artifact_id"
        )
    )
    error_message_sql = "'archive ' || artifact_id || ' changed after its verification'"
    for source_files, n_ids in _batch_source_files(
        sorted(locations_df.groupBy("source").count().collect()), ids_per_pass
    ):
        n_buckets = -(-n_ids // ids_per_pass)
        for bucket in range(n_buckets):
            ids_df = locations_df.where(col("source").isin(source_files)).where(
                f"pmod(xxhash64(artifact_id), {n_buckets}) = {bucket}"
            )
            batch_df = artifacts_df.where(
                col(_SOURCE_FILE_COLUMN).isin(source_files)
            ).join(broadcast(ids_df.drop("source")), "artifact_id")
            yield batch_df.where(
                f"assert_true(sha2(content, 256) <=> sha256, {error_message_sql}) IS NULL"
            )


def _batch_source_files(
    id_counts: list[tuple[str, int]], max_ids: int
) -> Iterator[tuple[list[str], int]]:
    """Yield batches of consecutive files with their ID count. Only a single-file batch can exceed ``max_ids``."""
    source_files, n_ids = [], 0
    for source_file, count in id_counts:
        if source_files and n_ids + count > max_ids:
            yield source_files, n_ids
            source_files, n_ids = [], 0
        source_files.append(source_file)
        n_ids += count
    yield source_files, n_ids
