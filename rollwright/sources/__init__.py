"""Readers for the fleet's input tables and storage for job outputs."""
