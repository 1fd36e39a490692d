"""Dry-run analysis of an uninstall on each host."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame

from rollwright.operators import layout
from rollwright.operators.layout import is_present, build_path_sql
from rollwright.operators.platform import build_manager_attribute_sql
from rollwright.operators.services import IS_RUNNING

# Deleted recursively in a single step. If any is missing, the removal fails but the others are still deleted.
REQUIRED_PATH_IDS = (
    layout.PROGRAM,
    layout.DATA_DIR,
    layout.UNIT,
    layout.TEMPLATE,
    layout.UNIT_DROPINS,
    layout.TEMPLATE_DROPINS,
)
# Deleted only after the required paths are removed successfully.
OPTIONAL_PATH_IDS = (layout.HELPER,)
# Configs and logs, which are left for the owner to delete.
RETAINED_PATH_IDS = range(layout.CONFIG_DIR, layout.ERROR_LOG + 1)

# SQL expression on a host row: the config folder that its service reads.
ACTIVE_CONFIG_FOLDER = f"coalesce({build_path_sql(layout.FRAGMENT_DIR)}, {build_path_sql(layout.CONFIG_DIR)})"


def audit_removal(hosts: DataFrame) -> DataFrame:
    """Count the paths a removal would delete and retain. Requires the hosts' unit columns and presence bitmask."""
    return hosts.selectExpr(
        "host_id",
        "if(known, NULL, 'not_installed') AS gate",
        f"{_build_present_count_sql(REQUIRED_PATH_IDS)} AS n_required_present",
        f"n_required_present = {len(REQUIRED_PATH_IDS)} AS complete",
        f"{_build_present_count_sql(OPTIONAL_PATH_IDS)} AS n_optional",
        f"{_build_present_count_sql(RETAINED_PATH_IDS)} AS n_leftover",
    )


def with_removal_outcome(hosts: DataFrame) -> DataFrame:
    """Add the removal ``outcome`` and its effects. Requires ``gate_reason``, unit columns and the presence bitmask."""
    return hosts.selectExpr(
        "*",
        "gate_reason IS NULL AND known AS deletes",
        f"deletes AND {_build_present_count_sql(REQUIRED_PATH_IDS)} = {len(REQUIRED_PATH_IDS)} AS succeeds",
        """CASE
            WHEN succeeds THEN 'removed'
            WHEN deletes THEN 'error:incomplete'
            ELSE 'error:' || coalesce(gate_reason, 'not_installed')
        END AS outcome""",
        f"if(deletes AND {IS_RUNNING}, units, array()) AS stop_units",
        f"if(succeeds, {is_present(layout.HELPER)}, NULL) AS helper_removed",
        f"if(succeeds, {ACTIVE_CONFIG_FOLDER}, NULL) AS config_folder",
        f"if(succeeds, {build_manager_attribute_sql('remove_command')} || ' curl unzip', NULL) AS cleanup_command",
    )


def _build_present_count_sql(path_ids: Iterable[int]) -> str:
    return f"({' + '.join(f'int({is_present(path_id)})' for path_id in path_ids)})"
