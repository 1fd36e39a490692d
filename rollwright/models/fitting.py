"""Fit and save ML pipelines for publishing."""

from __future__ import annotations

from pyspark.ml import Pipeline, PipelineModel
from pyspark.sql import DataFrame

from rollwright.sources.scratch import materialize


def fit_and_save(stages: list, train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a pipeline, save it to the new directory ``path`` and reload it, so that scoring uses the published model.

    A freshly trained model also holds a reference to the session, which can stop Spark from serializing it for tasks.
    """
    Pipeline(stages=stages).fit(materialize(train_df)).save(path)
    return PipelineModel.load(path)
