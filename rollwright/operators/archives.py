"""Inspect the contents of stored archives. Archives are opened in the scan stage; their bytes are never shuffled."""

from __future__ import annotations

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from rollwright.functions.sql import literal, named_struct
from rollwright.functions.urls import DEFAULT_BASE_URL, project_from_url
from rollwright.operators import zipfiles
from rollwright.operators.downloads import with_verification
from rollwright.operators.zipfiles import list_members
from rollwright.scale.joins import skew_safe_join, prefilter_by_keys
from rollwright.sources.scratch import materialize

# Serialize the ZIP reader by value so this package need not be installed on the executors.
cloudpickle.register_pickle_by_value(zipfiles)

_MEMBER_SCHEMA = "member_no int, name string, size_bytes bigint, sha256 string"

# Archive members that the installer copies, keyed by role. Values are SQL expressions over the "project" column.
SHIPPED_FILES = {
    "program": "project",
    "geoip": literal("geoip.dat"),
    "geosite": literal("geosite.dat"),
    "unit": "'systemd/system/' || project || '.service'",
    "template": "'systemd/system/' || project || '@.service'",
    "helper": "project || 'ctl'",
}
REQUIRED_ROLES = tuple(role for role in SHIPPED_FILES if role != "helper")


def unpack(artifacts: DataFrame) -> DataFrame:
    """Return one row per archive member with its content, or one ``problem`` row for an unreadable archive."""
    output_schema = (
        f"artifact_id bigint, {_MEMBER_SCHEMA}, content binary, problem string"
    )
    return artifacts.selectExpr("artifact_id", "content").mapInArrow(
        zipfiles.unpack, output_schema
    )


def with_members(artifacts: DataFrame, hashed: bool = False) -> DataFrame:
    """Add ``members``, the archive's files with their sizes and, if ``hashed``, their checksums.

    The column is null if any part of the archive is invalid.
    """

    def list_batch_members(contents: pa.Array) -> pa.Array:
        return list_members(contents, hashed)

    # Marked nondeterministic only to stop Catalyst from duplicating the UDF call in filters.
    members_udf = arrow_udf(
        list_batch_members, f"array<struct<{_MEMBER_SCHEMA}>>"
    ).asNondeterministic()
    return artifacts.withColumn("members", members_udf("content"))


def with_shipped_files(
    hosts: DataFrame,
    artifacts: DataFrame,
    digest_texts: DataFrame | None = None,
    hashed: bool = False,
) -> DataFrame:
    """Look up each row's project files in the archive referenced by its ``artifact_id``.

    Adds ``shipped``, a struct with one field per ``SHIPPED_FILES`` role: null if the member is missing, otherwise its
    checksum (empty unless ``hashed``). The struct itself is null if there is no readable archive. With
    ``digest_texts``, also adds the verification ``result`` and a ``download`` struct with the URL and size.
    Only referenced archives are opened, once each. ``hosts`` is materialized first, so keep its schema narrow.
    """
    hosts = materialize(hosts)
    artifact_keys = hosts.where("artifact_id IS NOT NULL").selectExpr(
        "artifact_id", "project"
    )
    archives = with_members(
        prefilter_by_keys(artifacts, artifact_keys, "artifact_id"), hashed
    )
    verification_columns = []
    if digest_texts is not None:
        archives = with_verification(
            archives, prefilter_by_keys(digest_texts, artifact_keys, "artifact_id")
        )
        verification_columns = ["result", "struct(url, size_bytes) AS download"]
    shipped_files = skew_safe_join(
        artifact_keys.distinct(), archives, "artifact_id", how="inner"
    ).selectExpr(
        "artifact_id",
        "project",
        f"{_shipped_files_expr()} AS shipped",
        *verification_columns,
    )
    return skew_safe_join(
        hosts, shipped_files, "artifact_id", "project", spread_by="host_id"
    )


def with_layout(df: DataFrame) -> DataFrame:
    """Derive ``missing_members`` and ``has_helper`` from ``shipped``. Both are null when ``shipped`` is null."""
    missing_sql = ", ".join(
        f"if(shipped.{role} IS NULL, {SHIPPED_FILES[role]}, NULL)"
        for role in REQUIRED_ROLES
    )
    return df.selectExpr(
        "*",
        f"if(shipped IS NULL, NULL, array_compact(array({missing_sql}))) AS missing_members",
        "if(shipped IS NULL, NULL, shipped.helper IS NOT NULL) AS has_helper",
    )


def check_layouts(artifacts: DataFrame, base_url: str = DEFAULT_BASE_URL) -> DataFrame:
    """Check that each download contains the files the installer requires for the project in its URL."""
    downloads = artifacts.selectExpr(
        "*", f"{project_from_url(base_url, 'url')} AS project"
    ).where("project != ''")
    return with_layout(
        with_members(downloads).selectExpr("*", f"{_shipped_files_expr()} AS shipped")
    ).selectExpr(
        "artifact_id",
        "project",
        """CASE
            WHEN shipped IS NULL THEN 'unreadable'
            WHEN size(missing_members) > 0 THEN 'incomplete'
            ELSE 'complete'
        END AS layout""",
        "missing_members",
        "has_helper",
    )


def _shipped_files_expr() -> str:
    """Build the SQL for ``shipped``. For duplicate names, use the last member, as extraction overwrites the others."""
    checksum_exprs = {
        role: f"try_element_at(filter(members, member -> member.name = {name_expr}), -1).sha256"
        for role, name_expr in SHIPPED_FILES.items()
    }
    return f"if(members IS NULL, NULL, {named_struct(**checksum_exprs)})"
