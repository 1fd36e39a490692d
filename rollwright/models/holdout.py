"""Time-based train/holdout split for training and evaluating the predictive models."""

from __future__ import annotations

from pyspark.sql import DataFrame

HOLDOUT_DAYS = 21


def with_holdout(
    df: DataFrame, timestamp_col: str, days: int = HOLDOUT_DAYS
) -> DataFrame:
    """Add ``held_out``, which flags rows within ``days`` of the latest row. These must be excluded from training."""
    with_latest = df.withColumn(
        "_latest", df.selectExpr(f"max({timestamp_col})").scalar()
    )
    return with_latest.selectExpr(
        *df.columns, f"{timestamp_col} >= _latest - INTERVAL {days} DAYS AS held_out"
    )
