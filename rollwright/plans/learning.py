"""Machine learning jobs built on historical fleet data."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollwright.models import (
    adoption_forecast,
    host_profiles,
    log_templates,
    run_failure,
    transfer_time,
)
from rollwright.operators import feed, reports
from rollwright.plans import views
from rollwright.sources.fleet import Fleet
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Store


def predict_run_failure(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict the failure probability of the last three weeks' installer runs with a model trained on earlier runs.

    Writes ``model``, ``scores`` and the evaluation metrics in ``quality``.
    """
    fleet = Fleet(spark, data_dir)
    examples = materialize(
        run_failure.build_examples(
            fleet.installer_runs, views.get_host_eligibility(fleet, fleet.hosts)
        )
    )
    with Store(spark, out_dir, "predict_run_failure").rewrite() as txn:
        model = run_failure.train(examples.where("NOT held_out"), txn.reserve("model"))
        scores = txn.replace(
            "scores", run_failure.score(model, examples.where("held_out"))
        )
        txn.replace("quality", run_failure.quality(scores))
        return scores


def predict_transfer_time(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Predict archive download times for the last three weeks with a model trained on earlier downloads.

    Writes ``model``, ``scores`` and the evaluation metrics in ``quality``.
    """
    fleet = Fleet(spark, data_dir)
    examples = materialize(
        transfer_time.examples(fleet.transfers, fleet.installer_runs, fleet.hosts)
    )
    train_df = examples.where("NOT held_out")
    with Store(spark, out_dir, "predict_transfer_time").rewrite() as txn:
        model = transfer_time.train(train_df, txn.reserve("model"))
        scores = txn.replace(
            "scores", transfer_time.score(model, examples.where("held_out"))
        )
        txn.replace("quality", transfer_time.quality(scores, train_df))
        return scores


def cluster_host_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster hosts by their available commands and select one representative per cluster as a small test bed."""
    fleet = Fleet(spark, data_dir)
    return host_profiles.cluster_hosts(fleet.hosts, fleet.host_commands)


def mine_log_templates(
    spark: SparkSession, data_dir: str, out_dir: str | None = None
) -> DataFrame:
    """Mine log templates from console output, match them to each run, and flag rare and new templates.

    Writes the learned ``shapes``, the ``templates`` with usage statistics, and each run's ``matches``.
    """
    normalized_lines = materialize(
        log_templates.normalize_lines(Fleet(spark, data_dir).run_lines)
    )
    with Store(spark, out_dir, "mine_log_templates").rewrite() as txn:
        shapes = txn.replace("shapes", log_templates.learn_templates(normalized_lines))
        matches = txn.replace(
            "matches", log_templates.match_runs(normalized_lines, shapes)
        )
        templates = txn.replace(
            "templates", log_templates.build_template_catalog(matches, shapes)
        )
        return log_templates.flag_runs(matches, templates)


def forecast_rollout_completion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Forecast whether and when each project's current release will reach most of its hosts before it is superseded."""
    fleet = Fleet(spark, data_dir)
    adoption = reports.compute_daily_adoption(
        views.get_version_history(fleet), fleet.version_reports
    )
    return adoption_forecast.forecast_adoption(
        feed.filter_accepted_responses(views.get_validated_responses(fleet)), adoption
    )
