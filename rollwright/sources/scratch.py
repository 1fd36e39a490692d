"""Scratch space on shared storage that is accessible to all executors and survives executor loss."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

from rollwright.sources.folders import Folder

CHECKPOINT_SETTING = "spark.checkpoint.dir"

_scoped_scratch_dir: ContextVar[str | None] = ContextVar("passing_dir", default=None)


def create_scratch_dir(spark: SparkSession, prefix: str) -> str:
    """Create a subdirectory of the checkpoint directory that is deleted on application exit."""
    return Folder(spark, get_checkpoint_dir(spark)).create_for_session(prefix)


def materialize(df: DataFrame) -> DataFrame:
    """Write the DataFrame to shared storage and read it back.

    This truncates the lineage, freezes partition-dependent values, survives executor loss and gives
    the planner accurate size statistics.
    """
    spark = df.sparkSession
    path = f"{_scoped_scratch_dir.get() or create_scratch_dir(spark, 'step')}/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


@contextmanager
def passing_steps(spark: SparkSession) -> Iterator[None]:
    """Delete data that :func:`materialize` writes in this context on context exit instead of application exit."""
    with Folder(spark, get_checkpoint_dir(spark)).create_for_block(
        "steps"
    ) as scratch_dir:
        token = _scoped_scratch_dir.set(scratch_dir)
        try:
            yield
        finally:
            _scoped_scratch_dir.reset(token)


def get_checkpoint_dir(spark: SparkSession) -> str:
    """Return the configured checkpoint directory, falling back to a temporary directory in local mode only."""
    sc = spark.sparkContext
    configured_dir = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if configured_dir:
        return configured_dir
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"set {CHECKPOINT_SETTING} to a folder that all executors share"
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="rollwright-"))
    return sc.getCheckpointDir()
