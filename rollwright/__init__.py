"""Spark jobs for managing releases across a fleet of hosts."""

__version__ = "0.1.0"
