"""Readers for raw downloads that an HTTP client saved to a directory tree."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.functions.sql import literal
from rollwright.functions.urls import ARCHIVE_SUFFIX, DEFAULT_BASE_URL, DIGEST_SUFFIX

RESPONSE_SUFFIX = ".http"

_CONTENT_TEXT_SQL = "make_valid_utf8(CAST(content AS STRING))"


def read_response_folder(spark: SparkSession, folder: str) -> DataFrame:
    """Read ``.../<project>/<name>.http`` files as ``responses``. Each holds one HTTP response's headers and body."""
    return _files(spark, folder, RESPONSE_SUFFIX).selectExpr(
        "xxhash64(path) AS response_id",
        "split_part(path, '/', -2) AS project",
        "fetched_at",
        f"{_CONTENT_TEXT_SQL} AS raw",
        "fetched_at AS received_at",
    )


def read_archive_folder(
    spark: SparkSession, folder: str, base_url: str = DEFAULT_BASE_URL
) -> tuple[DataFrame, DataFrame]:
    """Read ``.../<project>/<version>/<name>.zip`` files and their ``.dgst`` sidecars as (artifacts, digest_texts).

    The URL is built from the last three path segments, so multiple fetches can be stored under dated parent
    directories. The ID is a hash of the archive's path and the fetch time is the file's modification time.
    """
    artifacts_df = _files(spark, folder, ARCHIVE_SUFFIX).selectExpr(
        "xxhash64(path) AS artifact_id",
        f"concat({literal(base_url)}, '/', substring_index(path, '/', -3)) AS url",
        "fetched_at",
        "content",
    )
    digest_texts_df = _files(spark, folder, ARCHIVE_SUFFIX + DIGEST_SUFFIX).selectExpr(
        f"xxhash64(left(path, length(path) - {len(DIGEST_SUFFIX)})) AS artifact_id",
        "fetched_at",
        f"{_CONTENT_TEXT_SQL} AS digest_text",
    )
    return artifacts_df, digest_texts_df


def _files(spark: SparkSession, folder: str, suffix: str) -> DataFrame:
    files_df = spark.read.load(
        str(folder), "binaryFile", recursiveFileLookup=True, pathGlobFilter=f"*{suffix}"
    )
    mtime_utc_sql = "TIMESTAMP_NTZ '1970-01-01 00:00:00' + unix_micros(modificationTime) * INTERVAL '1 microsecond'"
    return files_df.selectExpr("path", f"{mtime_utc_sql} AS fetched_at", "content")
