"""Structured Streaming jobs that incrementally update stored tables.

Rows may be duplicated, out of order or arbitrarily late, and none may be lost, so these jobs use no watermark.
State bounded by fleet size, such as the latest report per host, is kept in Spark's state store. State that
grows over time is kept in stored tables, from which each micro-batch reads only the time range it affects.
"""
