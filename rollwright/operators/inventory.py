"""Compute the changes that installs and removals make to the fleet's file inventory."""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollwright.functions.paths import is_within
from rollwright.functions.sql import exprs
from rollwright.operators import layout, removal
from rollwright.operators.archives import SHIPPED_FILES
from rollwright.scale.joins import skew_safe_join

KEY_COLUMNS = ("host_id", "path")


def build_install_changes(install_hosts: DataFrame) -> DataFrame:
    """Build one change record per file that the installs write or remove, for upserting into the inventory.

    ``install_hosts`` must have the columns required by :func:`layout.plan_install_actions`. Files missing from the
    archive are not written. If two managed paths are identical, the lower ``path_id`` takes precedence.
    """
    checksum_cases_sql = " ".join(
        f"WHEN '{role}' THEN shipped.{role}" for role in SHIPPED_FILES
    )
    # Repartition while there is still one row per host, so the later groupBy over paths needs no shuffle.
    changes = (
        layout.plan_install_actions(install_hosts.repartition("host_id"))
        .where("action IN ('write', 'remove')")
        .selectExpr(
            *KEY_COLUMNS,
            "path_id",
            "member",
            "wanted_mode AS mode",
            f"CASE member {checksum_cases_sql} END AS sha256",
            "if(present, 'updated', 'inserted') AS change",
            "action = 'remove' AS _deleted",
        )
        .where("_deleted OR member IS NULL OR sha256 IS NOT NULL")
    )
    deduplicated_changes = changes.groupBy(*KEY_COLUMNS).agg(
        *exprs("min_by(struct(mode, sha256, change, _deleted), path_id) AS first")
    )
    return deduplicated_changes.selectExpr(*KEY_COLUMNS, "first.*")


def with_deleted_flag(files: DataFrame, removals: DataFrame) -> DataFrame:
    """Add ``deleted``: whether the removal on the file's host deletes it, directly or through a parent folder."""
    root_exprs = {
        f"_root_{path_id}": layout.build_path_sql(path_id)
        for path_id in removal.REQUIRED_PATH_IDS
    }
    paths_to_delete = removals.where("deletes").selectExpr(
        "host_id",
        f"if(succeeds, {layout.build_path_sql(layout.HELPER)}, NULL) AS _helper",
        *(f"{path_expr} AS {alias}" for alias, path_expr in root_exprs.items()),
    )
    return skew_safe_join(files, paths_to_delete, "host_id").selectExpr(
        *files.columns,
        f"{is_within('path', *root_exprs)} OR path <=> _helper AS deleted",
    )
