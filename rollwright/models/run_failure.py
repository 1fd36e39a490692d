"""Predict the probability that an installer run fails, from features known before it starts."""

from __future__ import annotations

from pyspark.ml import PipelineModel
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.evaluation import BinaryClassificationEvaluator
from pyspark.ml.feature import CountVectorizer
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame

from rollwright.models.fitting import fit_and_save
from rollwright.models.holdout import with_holdout
from rollwright.operators.runs import IS_FAILED, with_action
from rollwright.scale.joins import skew_safe_join

# Categorical features as SQL over a run and its host. Feature crosses restrict the effect of a feed, an archive
# or a network to the runs that use it.
FEATURES = {
    "gate": "if(host_known, coalesce(gate_reason, 'passed'), 'unknown_host')",
    "request": "coalesce(problem, action)",
    "rights": "CASE WHEN uid = 0 THEN 'root' WHEN uid != 0 THEN 'user' END",
    "project_action": "project || ' ' || action",
    "feed": "if(action IN ('update', 'force', 'check'), project, NULL)",
    "archive": "if(action IN ('update', 'force', 'pinned'), project || ' ' || build, NULL)",
    "network": "if(action IN ('update', 'force', 'check', 'pinned'), concat_ws(' ', site, proxy), NULL)",
    "platform": "build || ' ' || manager",
    "tools": "concat_ws(' ', manager, string(has_curl), string(has_unzip), string(has_tput))",
}


def build_examples(runs: DataFrame, gated_hosts: DataFrame) -> DataFrame:
    """Return one example per run, with its ``FEATURES`` as ``traits``, its ``label`` and the ``held_out`` flag."""
    labelled_runs = with_action(with_holdout(runs, "started_at")).selectExpr(
        "run_id",
        "host_id",
        "project",
        "uid",
        "action",
        "problem",
        "proxy",
        "held_out",
        f"int({IS_FAILED}) AS label",
    )
    hosts = gated_hosts.selectExpr(
        "host_id",
        "true AS host_known",
        "gate_reason",
        "site",
        "build",
        "manager",
        "has_curl",
        "has_unzip",
        "has_tput",
    )
    feature_exprs = ", ".join(
        f"'{name}=' || ({feature})" for name, feature in FEATURES.items()
    )
    return skew_safe_join(labelled_runs.distinct(), hosts, "host_id").selectExpr(
        "run_id",
        "label",
        "held_out",
        f"array_compact(array({feature_exprs})) AS traits",
    )


def train(train_df: DataFrame, path: str) -> PipelineModel:
    """Fit a logistic regression with one coefficient per feature value, regardless of the number of projects.

    Identical examples are aggregated into weighted rows first, so the solver never iterates over the full table.
    """
    weighted_examples = train_df.groupBy("label", "traits").count()
    # One featureless example per label keeps the fit defined when the training set is empty or has only one class.
    prior = train_df.sparkSession.range(2, numPartitions=1).selectExpr(
        "int(id)", "array('none')", "1L"
    )
    stages = [
        CountVectorizer(
            inputCol="traits", outputCol="features", vocabSize=2**31 - 1, binary=True
        ),
        LogisticRegression(
            weightCol="count", regParam=0.0003, standardization=False, maxIter=15
        ),
    ]
    return fit_and_save(stages, weighted_examples.union(prior), path)


def score(model: PipelineModel, runs: DataFrame) -> DataFrame:
    """Predict the failure ``risk`` for each row from :func:`build_examples`."""
    return model.transform(runs).select(
        "run_id", "label", vector_to_array("probability")[1].alias("risk")
    )


def quality(predictions: DataFrame) -> DataFrame:
    """Return one row with the ROC AUC (null unless both labels occur) and the Brier score."""
    auc = BinaryClassificationEvaluator(rawPredictionCol="risk").evaluate(predictions)
    return predictions.selectExpr(
        "count(*) AS n_runs",
        "count_if(label = 1) AS n_failed",
        f"if(min(label) < max(label), double('{auc}'), NULL) AS auc",
        "avg(pow(risk - label, 2)) AS brier",
    )
