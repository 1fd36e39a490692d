"""Predict archive download time from site, proxy and size.

The model is linear in the logarithm of milliseconds per byte, so a slow site or proxy has a multiplicative
effect on the duration.
"""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.feature import CountVectorizer, VectorAssembler
from pyspark.ml.regression import LinearRegression
from pyspark.sql import DataFrame

from rollwright.functions.sql import exprs
from rollwright.functions.urls import ARCHIVE_SUFFIX
from rollwright.models.fitting import fit_and_save
from rollwright.models.holdout import with_holdout
from rollwright.operators.transfers import ROUTE_SQL
from rollwright.scale.joins import skew_safe_join

# Fallback when there is no training data: one megabyte per second.
DEFAULT_MS_PER_BYTE = 0.001


def examples(transfers: DataFrame, runs: DataFrame, hosts: DataFrame) -> DataFrame:
    """Return one example per completed archive download, with ``traits``, ``log_size`` and the ``held_out`` flag."""
    completed = transfers.where(
        f"endswith(url, '{ARCHIVE_SUFFIX}') AND http_status = 200 AND n_bytes > 0 AND duration_ms > 0"
    )
    attempts = with_holdout(completed, "started_at").selectExpr(
        "run_id",
        "url",
        "attempt_no",
        "duration_ms",
        "n_bytes",
        "held_out",
        f"{ROUTE_SQL} AS route",
    )
    sites = skew_safe_join(
        runs.selectExpr("run_id", "host_id").distinct(),
        hosts.selectExpr("host_id", "site"),
        "host_id",
    )
    return skew_safe_join(
        attempts.distinct(), sites.drop("host_id"), "run_id"
    ).selectExpr(
        "*",
        "array_compact(array('site=' || site, 'route=' || route)) AS traits",
        "ln(n_bytes) AS log_size",
    )


def train(train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a ridge regression to the median log milliseconds per byte for each site, route and size bucket.

    Medians make the fit robust to stalled downloads, and the solver never iterates over the full table.
    """
    grouped = train_df.selectExpr("*", "floor(log_size) AS size_class").groupBy(
        "traits", "size_class"
    )
    group_medians = grouped.agg(
        *exprs(
            "approx_percentile(ln(duration_ms) - log_size, 0.5) AS label",
            "avg(log_size) AS log_size",
            "double(count(*)) AS weight",
        )
    )
    prior = train_df.sparkSession.sql(
        f"SELECT array('none'), 0, ln({DEFAULT_MS_PER_BYTE}), 0, 1e-6"
    )
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="flags", vocabSize=2**31 - 1, binary=True
        ),
        VectorAssembler(inputCols=["flags", "log_size"], outputCol="features"),
        LinearRegression(
            weightCol="weight", regParam=0.01, maxIter=15, solver="l-bfgs"
        ),
    ]
    return fit_and_save(stages, group_medians.union(prior), path)


def score(model: PipelineModel, attempts: DataFrame) -> DataFrame:
    """Compute ``predicted_ms`` for each row from :func:`examples`."""
    return model.transform(attempts).selectExpr(
        "run_id",
        "url",
        "attempt_no",
        "duration_ms",
        "n_bytes * exp(prediction) AS predicted_ms",
    )


def quality(predictions: DataFrame, train_df: DataFrame) -> DataFrame:
    """Return one row with the median absolute error of the model and of a baseline (the median training duration)."""
    with_baseline = predictions.withColumn(
        "guess_ms", train_df.selectExpr("approx_percentile(duration_ms, 0.5)").scalar()
    )
    return with_baseline.selectExpr(
        "count(*) AS n_attempts",
        "approx_percentile(abs(predicted_ms - duration_ms), 0.5) AS median_error_ms",
        "approx_percentile(double(abs(guess_ms - duration_ms)), 0.5) AS baseline_error_ms",
    )
