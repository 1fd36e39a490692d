"""Input table schemas. Timestamps are timezone-naive and represent UTC."""

from __future__ import annotations

SCHEMAS = {
    "hosts": """
        host_id bigint, project string, site string, kernel string, machine string,
        has_os_release boolean, dockerenv boolean, run_systemd_dir boolean,
        current_version string, pinned_version string,
        local_install boolean, local_artifact_id bigint, force boolean,
        dat_path string, json_path string, jsons_path string, pids string, proxy_host_id bigint""",
    "fact_lines": "host_id bigint, source string, line_no int, line string",
    "host_commands": "host_id bigint, command string, path string",
    "unit_lines": "host_id bigint, listing string, line string",
    "observed_files": """
        host_id bigint, path string, kind string, link_target string,
        mode string, owner_name string, group_name string, size_bytes bigint, modified_at timestamp_ntz,
        sha256 string, content string""",
    "responses": """
        response_id bigint, project string, fetched_at timestamp_ntz, raw string, received_at timestamp_ntz""",
    "artifacts": "artifact_id bigint, url string, fetched_at timestamp_ntz, content binary",
    "digest_texts": "artifact_id bigint, fetched_at timestamp_ntz, digest_text string",
    "installer_runs": """
        run_id bigint, host_id bigint, project string, started_at timestamp_ntz, ended_at timestamp_ntz,
        uid int, args array<string>, exit_code int, received_at timestamp_ntz""",
    "run_lines": """
        run_id bigint, line_no int, host_id bigint, logged_at timestamp_ntz, line string,
        received_at timestamp_ntz""",
    "transfers": """
        run_id bigint, url string, attempt_no int, proxy string, started_at timestamp_ntz,
        duration_ms bigint, http_status int, n_bytes bigint""",
    "version_reports": """
        report_id bigint, host_id bigint, project string, reported_at timestamp_ntz,
        old_output string, new_output string, received_at timestamp_ntz""",
}


class SchemaMismatch(ValueError):
    """Raised when a declared column is missing from a stored table or has the wrong type."""


def get_column_types(table: str) -> dict[str, str]:
    """Return a mapping of the table's column names to Spark types, in schema order."""
    return dict(column.split() for column in SCHEMAS[table].split(","))


def validate_schema(table: str, actual_types: dict[str, str]) -> None:
    """Raise :class:`SchemaMismatch` listing any declared columns that are missing or have the wrong type."""
    mismatches = [
        f"{name} is {actual_types.get(name, 'missing')}, expected {expected_type}"
        for name, expected_type in get_column_types(table).items()
        if actual_types.get(name) != expected_type
    ]
    if mismatches:
        raise SchemaMismatch(f"table {table}: {'; '.join(mismatches)}")
