"""Row-by-row Python reference implementations of all jobs with exact results. No logic is shared with the library."""

from __future__ import annotations

from tests.brute_force import (
    activity,
    artifacts,
    feeds,
    files,
    hosts,
    installs,
    versions,
)
from tests.brute_force.base import JOBS, Tables

MODULES = (activity, artifacts, feeds, files, hosts, installs, versions)

__all__ = ["JOBS", "MODULES", "Tables"]
