"""Test model accuracy on held-out data and check for label leakage."""

from __future__ import annotations

import math
import random
from datetime import date, timedelta
from statistics import mean, median

import numpy as np
import pytest

from rollwright.models import adoption_forecast, host_profiles, run_failure
from rollwright.operators import feed, reports
from rollwright.plans import learning, views
from rollwright.sources.fleet import Fleet
from rollwright.sources.scratch import materialize
from rollwright.sources.store import Store
from tests import brute_force
from tests.support.odd_fleet import generate_edge_case_fleet
from tests.support.tables import (
    assert_same_rows,
    timestamp_at,
    collect_rows,
    write_fleet,
)


def held_out(rows, get_timestamp=lambda row: row.started_at):
    cutoff = max(map(get_timestamp, rows)) - timedelta(days=21)
    return [row for row in rows if get_timestamp(row) >= cutoff], [
        row for row in rows if get_timestamp(row) < cutoff
    ]


def is_archive_download(row: dict) -> bool:
    return bool(
        row["url"].endswith(".zip")
        and row["http_status"] == 200
        and row["n_bytes"]
        and row["duration_ms"]
    )


def test_run_failure_ranks_held_out_runs(spark, sample, tmp_path):
    predictions = collect_rows(
        learning.predict_run_failure(spark, sample.data_dir, tmp_path)
    )
    holdout, _ = held_out(sample.installer_runs)
    assert_same_rows(
        [row[:2] for row in predictions],
        [(run.run_id, int(run.exit_code != 0)) for run in holdout],
    )
    failed, passed = (
        np.array([risk for _, label, risk in predictions if label == target])
        for target in (1, 0)
    )
    auc = (np.sign(failed[:, None] - passed).mean() + 1) / 2
    assert auc >= 0.8 and all(0 <= risk <= 1 for *_, risk in predictions)
    assert Store(spark, tmp_path, "predict_run_failure").read(
        "quality"
    ).first().auc == pytest.approx(auc, abs=1e-3)


def test_run_failure_does_not_leak_holdout_labels(spark, odd, tmp_path):
    tables = generate_edge_case_fleet(seed=1)
    for run in held_out(tables["installer_runs"], lambda row: row["started_at"])[0]:
        run.update(
            exit_code=1,
            ended_at=timestamp_at(days=99),
            received_at=timestamp_at(days=99),
        )
    before, after = (
        {
            run_id: risk
            for run_id, _, risk in collect_rows(
                learning.predict_run_failure(spark, data_dir)
            )
        }
        for data_dir in (odd.data_dir, write_fleet(tmp_path, **tables))
    )
    assert after == pytest.approx(before)


def test_run_failure_learns_separate_weight_per_project(spark, tmp_path):
    train_df = spark.range(20_000).selectExpr(
        "id AS run_id", "int(id % 2) AS label", "array('feed=' || id) AS traits"
    )
    model = run_failure.train(train_df, f"{tmp_path}/model")
    assert model.stages[-1].numFeatures > 20_000
    assert run_failure.score(model, train_df).where("round(risk) != label").isEmpty()


def test_transfer_time_beats_median_baseline(spark, sample, tmp_path):
    predictions = collect_rows(
        learning.predict_transfer_time(spark, sample.data_dir, tmp_path)
    )
    holdout, train = held_out(
        [row for row in sample.transfers if is_archive_download(vars(row))]
    )
    assert_same_rows(
        [row[:4] for row in predictions],
        [(r.run_id, r.url, r.attempt_no, r.duration_ms) for r in holdout],
    )
    baseline = median(row.duration_ms for row in train)
    error = median(abs(predicted - actual) for *_, actual, predicted in predictions)
    assert error <= 0.4 * median(abs(baseline - row.duration_ms) for row in holdout)
    quality = Store(spark, tmp_path, "predict_transfer_time").read("quality").first()
    assert quality.median_error_ms == pytest.approx(error, rel=0.05)


def test_transfer_time_does_not_leak_holdout_durations(spark, odd, tmp_path):
    tables = generate_edge_case_fleet(seed=1)
    for attempt in held_out(
        list(filter(is_archive_download, tables["transfers"])),
        lambda row: row["started_at"],
    )[0]:
        attempt["duration_ms"] = 999_999
    before, after = (
        {
            row[:3]: row[4]
            for row in collect_rows(learning.predict_transfer_time(spark, data_dir))
        }
        for data_dir in (odd.data_dir, write_fleet(tmp_path, **tables))
    )
    assert min(before.values()) > 0 and after == pytest.approx(before)


def check_clusters(tables, rows):
    """Assert the clustering invariants and return the ratio of within-cluster to total sum of squares."""
    host_ids, clusters, distances, is_representative = map(np.array, zip(*sorted(rows)))
    assert list(host_ids) == sorted(host.host_id for host in tables.hosts)
    known_ids = set(host_ids.tolist())
    host_commands = {
        (row.host_id, row.command)
        for row in tables.host_commands
        if row.host_id in known_ids
    }
    commands = {command for _, command in host_commands} - {None}
    vectors = np.array(
        [
            [(host_id, command) in host_commands for command in commands]
            for host_id in host_ids
        ],
        float,
    )
    profiles = {vector.tobytes() for vector in vectors}
    assert set(clusters) == set(range(min(8, len(profiles))))
    assert len(
        {(vector.tobytes(), cluster) for vector, cluster in zip(vectors, clusters)}
    ) == len(profiles)
    for cluster in set(clusters):
        in_cluster = clusters == cluster
        assert distances[in_cluster] == pytest.approx(
            ((vectors[in_cluster] - vectors[in_cluster].mean(0)) ** 2).sum(1)
        )
        assert list(distances[in_cluster & is_representative]) == [
            distances[in_cluster].min()
        ]
    return distances.sum() / max(((vectors - vectors.mean(0)) ** 2).sum(), 1e-9)


def test_clusters_meet_explained_variance_threshold(spark, sample):
    assert (
        check_clusters(
            sample, collect_rows(learning.cluster_host_profiles(spark, sample.data_dir))
        )
        <= 0.6
    )


def test_clusters_are_independent_of_row_order_and_partition_count(
    spark, odd, tmp_path, configure
):
    rows = collect_rows(learning.cluster_host_profiles(spark, odd.data_dir))
    check_clusters(odd, rows)
    configure(
        {
            "spark.sql.shuffle.partitions": "5",
            "spark.sql.adaptive.coalescePartitions.enabled": "false",
        }
    )
    reversed_tables = {
        table: table_rows[::-1]
        for table, table_rows in generate_edge_case_fleet(seed=1).items()
    }
    assert_same_rows(
        learning.cluster_host_profiles(
            spark, write_fleet(tmp_path, n_files=5, **reversed_tables)
        ),
        rows,
    )


def test_large_command_vocabulary_has_no_feature_collisions(spark):
    """Each of eight host types has 625 commands unique to that type, and each host is missing one of them."""
    hosts = spark.range(32).selectExpr("id AS host_id")
    commands = hosts.selectExpr("*", "explode(sequence(0, 624)) AS n").where(
        "n != host_id"
    )
    commands = commands.selectExpr("host_id", "host_id % 8 || '-' || n AS command")
    result = host_profiles.cluster_hosts(hosts, commands).collect()
    assert (
        len({(row.host_id % 8, row.cluster) for row in result})
        == len({row.cluster for row in result})
        == 8
    )
    assert {row.distance for row in result} == {0.75}


@pytest.mark.parametrize("n_profiles", [3, 9])
def test_single_seed_host_produces_no_empty_clusters(
    spark, tmp_path, monkeypatch, n_profiles
):
    monkeypatch.setattr(host_profiles, "SEED_HOSTS", 1)
    data_dir = write_fleet(
        tmp_path,
        hosts=[{"host_id": n, "project": "agent"} for n in range(20)],
        host_commands=[
            {"host_id": n, "command": f"tool{n % n_profiles}"}
            for n in range(20)
            if n % n_profiles
        ],
    )
    check_clusters(
        brute_force.Tables(data_dir),
        collect_rows(learning.cluster_host_profiles(spark, data_dir)),
    )


def test_log_mining_extracts_templates_and_flags_anomalous_runs(spark, tmp_path):
    # Synthetic console output: 400 runs over 40 days, a few of which log anomalous lines.
    logs_by_run = {
        run: [
            f"info: target v5.{run} on {['x86_64', 'mips'][run % 2]}",
            f"error: {'abc'[run % 3]} is absent",
        ]
        + [
            "\x1b[31mwarning: \x1b[32mreview  this\x1b[0m",
            "info: service stopped",
            "info: service started",
            None,
            " ",
        ]
        for run in range(400)
    }
    logs_by_run[7] += [
        "unpacker:" + " bad block;" * 3,
        "unpacker:" + " bad block;" * 4000,
    ]
    for run in range(390, 400):
        logs_by_run[run].append("info: cache warmed")
    lines = [
        {
            "run_id": run,
            "line_no": line_no,
            "logged_at": timestamp_at(days=run // 10),
            "line": line,
        }
        for run, messages in logs_by_run.items()
        for line_no, line in enumerate(messages, start=1)
    ]
    result = learning.mine_log_templates(
        spark, write_fleet(tmp_path, run_lines=lines + lines[:50]), tmp_path
    )
    common_templates = [
        "info: target <*> on <*>",
        "error: <*> is absent",
        "warning: review this",
    ]
    common_templates += ["info: service stopped", "info: service started"]
    templates = Store(spark, tmp_path, "mine_log_templates").read("templates")
    assert_same_rows(
        templates.select("template", "n_runs", "is_rare", "is_new"),
        [(template, 400, False, False) for template in common_templates]
        + [
            ("unpacker: bad block; <...>", 1, True, False),
            ("info: cache warmed", 10, False, True),
        ],
    )
    assert_same_rows(
        result.where("flagged").select("run_id"),
        [(run,) for run in (7, *range(390, 400))],
    )
    assert_same_rows(
        result.where("run_id = 1 AND line_no < 3").select("variables"),
        [(["v5.1", "mips"],), (["b"],)],
    )


def test_forecast_predicts_majority_date_on_known_curve(spark, tmp_path):
    """Simulate a release every 30 days, with hosts upgrading to the latest at a per-project daily probability."""
    rng = random.Random(1)
    upgrade_probs = {"quick": 0.1, "slow": 0.03}
    version_reports = []
    responses = []
    for project, upgrade_prob in upgrade_probs.items():
        for release in range(4):
            raw = f'HTTP/2 200\n\n{{"tag_name":"v{release + 1}"}}'
            response = {
                "project": project,
                "fetched_at": timestamp_at(days=30 * release),
                "raw": raw,
            }
            responses.append({**response, "response_id": len(responses)})
        for host_id in range(1500):
            for day in (-1, *(day for day in range(93) if rng.random() < upgrade_prob)):
                report = {
                    "host_id": host_id,
                    "project": project,
                    "old_output": f"Agent {day // 30 + 1}",
                }
                version_reports.append(
                    {
                        **report,
                        "report_id": len(version_reports),
                        "reported_at": timestamp_at(days=day, hours=1),
                    }
                )
    data_dir = write_fleet(
        tmp_path, responses=responses, version_reports=version_reports
    )
    forecasts = learning.forecast_rollout_completion(spark, data_dir).collect()
    assert {(row.project, row.release_version, row.status) for row in forecasts} == {
        (project, "v4", "expected") for project in upgrade_probs
    }
    for row in forecasts:
        expected_days = (
            math.ceil(math.log(0.5) / math.log(1 - upgrade_probs[row.project])) - 1
        )
        assert (row.expected_on - row.released_on).days == pytest.approx(
            expected_days, abs=2
        )
        assert row.earliest_on <= row.expected_on <= row.latest_on


def test_forecast_extends_beyond_one_year_for_infrequent_releases(spark):
    """Simulate projects whose latest release is 500 days old, with a daily upgrade probability of 1 in 1,500."""
    projects = spark.range(200).selectExpr("string(id) AS project")
    accepted = projects.selectExpr(
        "*", "explode(array(0, 1)) AS response_id"
    ).selectExpr(
        "*",
        "'v' || response_id AS release_version",
        "to_timestamp_ntz(date'2025-01-01' + response_id) AS fetched_at",
    )
    days = projects.selectExpr("*", "explode(sequence(1, 500)) AS n").selectExpr(
        "*", "date'2025-01-01' + n AS day"
    )
    adoption = days.selectExpr(
        "*",
        "stack(2, 'v0', exp(-n / 1500), 'v1', 1 - exp(-n / 1500)) AS (version, share)",
    )
    row = adoption_forecast.forecast_adoption(
        accepted, adoption.selectExpr("*", "100000 * share AS n_hosts")
    ).first()
    assert row.status == "expected" and (row.expected_on - row.as_of).days > 365
    assert (row.expected_on - row.released_on).days == pytest.approx(
        1500 * math.log(2), abs=5
    )


@pytest.mark.parametrize("today", [date(2025, 4, 15), date(2025, 5, 1)])
def test_forecast_is_accurate_in_backtest(spark, samples_dir, today):
    fleet = Fleet(spark, samples_dir / "sf0.1")
    accepted = feed.filter_accepted_responses(views.get_validated_responses(fleet))
    adoption = materialize(
        reports.compute_daily_adoption(
            views.get_version_history(fleet), fleet.version_reports
        )
    )
    first_majority = (
        adoption.where("share > 0.5").groupBy("project", "version").agg({"day": "min"})
    )
    majority_dates = {
        (project, version): day for project, version, day in first_majority.collect()
    }
    history = accepted.where(f"date(fetched_at) <= '{today}'"), adoption.where(
        f"day <= '{today}'"
    )
    pending = (
        adoption_forecast.forecast_adoption(*history)
        .where("status IN ('expected', 'replaced_first')")
        .collect()
    )
    assert len(pending) > 50
    assert (
        mean(
            (row.status == "expected") == (row[:2] in majority_dates) for row in pending
        )
        >= 0.95
    )
    assert (
        mean((row.chance - (row[:2] in majority_dates)) ** 2 for row in pending) < 0.05
    )
    for row in pending:
        assert (
            row.expected_on is None
            or row.earliest_on <= majority_dates[row[:2]] <= row.latest_on
        )


def test_forecast_beats_persistence_baseline_on_held_out_week(spark, sample, tmp_path):
    today = date(2025, 5, 20)
    data_dir = write_fleet(
        tmp_path,
        responses=[
            vars(row) for row in sample.responses if row.fetched_at.date() <= today
        ],
        version_reports=[
            vars(row)
            for row in sample.version_reports
            if row.reported_at.date() <= today
        ],
    )
    adoption = brute_force.JOBS["daily_version_adoption"](sample)
    actual_shares = {
        row[1:3]: row.share for row in adoption if row.day == today + timedelta(7)
    }
    forecasts = learning.forecast_rollout_completion(spark, data_dir).collect()
    error = mean(
        abs(row.share_in_a_week - actual_shares.get(row[:2], 0)) for row in forecasts
    )
    assert error < 0.7 * mean(
        abs(row.share - actual_shares.get(row[:2], 0)) for row in forecasts
    )
