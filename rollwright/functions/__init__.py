"""Row-level rules implemented as Spark SQL expression builders.

Every function takes column names or SQL expressions and returns a SQL string, so the same rule works with
``selectExpr``, ``where``, ``expr`` and ``spark.sql``, in both batch and streaming, and runs entirely in the JVM.
"""
