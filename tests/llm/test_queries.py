"""Test the corpus jobs on empty tables, and on sample data against reference SQL or held-out labels."""

from __future__ import annotations

import html
import re
from importlib.resources import files

import duckdb
import pytest
from pyspark.sql import DataFrameWriter

from rollwright.llm import queries
from rollwright.scale.parallel import run_concurrently
from tests.support.tables import (
    assert_same_rows,
    collect_columns_and_rows,
    read_rows,
    collect_rows,
)


@pytest.fixture(scope="module")
def on_empty_tables(spark, run_ahead, empty_corpus):
    return run_ahead(lambda name: queries.JOBS[name](spark, empty_corpus).collect())


@pytest.mark.parametrize("name", queries.JOBS)
def test_empty_input_produces_empty_output(on_empty_tables, name):
    assert on_empty_tables[name].result() == []


@pytest.mark.parametrize("text", ["NULL", "X'61FF62'"])
def test_jobs_handle_all_null_or_invalid_utf8_text(spark, tmp_path, text):
    # The second test case is deliberately invalid UTF-8.
    docs_df = spark.range(3).selectExpr("id AS doc_id", f"string({text}) AS text")
    docs_df.write.parquet(f"{tmp_path}/documents.parquet")
    docs_df.selectExpr("doc_id AS page_id", "'u' AS url", "text AS html").write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    docs_df.selectExpr("doc_id", "1 AS toxic").write.parquet(
        f"{tmp_path}/labels.parquet"
    )
    docs_df.selectExpr("doc_id AS item_id", "text").write.parquet(
        f"{tmp_path}/benchmark.parquet"
    )
    jobs = [
        job for job in queries.JOBS.values() if job is not queries.nearest_embeddings
    ]
    results = run_concurrently(
        spark,
        *(lambda job=job: job(spark, tmp_path).drop("text").collect() for job in jobs),
    )
    assert {len(result) for result in results} == {3}


@pytest.mark.parametrize(
    "job", ["benchmark_contamination", "near_duplicates", "repeated_lines"]
)
def test_job_matches_reference_sql(spark, sample, job):
    with duckdb.connect() as connection:
        for table in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {table} AS SELECT * FROM '{sample.data_dir}/{table}.parquet'"
            )
        expected = connection.sql(
            files("rollwright.llm").joinpath(f"{job}.sql").read_text()
        )
        columns, rows = collect_columns_and_rows(
            queries.JOBS[job](spark, sample.data_dir)
        )
        assert columns == expected.columns
        assert_same_rows(rows, expected.fetchall())


@pytest.mark.parametrize("job", ["benchmark_contamination", "repeated_lines"])
def test_job_plan_has_no_python_udfs_or_cartesian_products(
    spark, empty_corpus, monkeypatch, job
):
    plans = []
    original_write = DataFrameWriter.parquet

    def capture_plan_and_write(writer, *args, **kwargs):
        plans.append(writer._df._jdf.queryExecution().executedPlan().toString())
        original_write(writer, *args, **kwargs)

    monkeypatch.setattr(DataFrameWriter, "parquet", capture_plan_and_write)
    plans.append(
        queries.JOBS[job](spark, empty_corpus)
        ._jdf.queryExecution()
        .executedPlan()
        .toString()
    )
    assert len(plans) > 1 and not re.search(
        "Python|Pandas|Arrow|RDD|Cartesian|NestedLoop", "".join(plans)
    )


def test_quality_predictions_match_held_out_labels(spark, sample):
    keep_by_doc_id = dict(
        collect_rows(
            queries.document_quality(spark, sample.data_dir).select("doc_id", "keep")
        )
    )
    for quality in (0, 1):
        predictions = [
            keep_by_doc_id[row.doc_id]
            for row in read_rows(sample.data_dir, "labels")
            if row.quality == quality
        ]
        assert predictions.count(bool(quality)) >= 0.97 * len(predictions)


def test_toxicity_predictions_match_held_out_labels(spark, samples_dir):
    scored_df = queries.document_toxicity(spark, samples_dir / "sf0.1").where(
        "held_out"
    )
    labelled_df = scored_df.join(
        queries.read_table(spark, samples_dir / "sf0.1", "labels"), "doc_id"
    )
    assert (
        labelled_df.selectExpr(
            "2 * sum(predicted * toxic) / sum(predicted + toxic)"
        ).first()[0]
        >= 0.9
    )


def test_page_texts_match_article_content(spark, sample):
    expected = []
    for page in read_rows(sample.data_dir, "pages"):
        article = re.search("<article>(.*)</article>", page.html, re.S)[1]
        text = " ".join(html.unescape(re.sub("<[^>]*>", " ", article)).split())
        expected.append((page.page_id, page.url, text, len(text)))
    assert_same_rows(queries.page_texts(spark, sample.data_dir), expected)


def test_sequence_packing_has_high_utilization(spark, sample):
    packed_df = queries.sequence_packing(spark, sample.data_dir)
    assert (
        packed_df.selectExpr(
            "sum(length) / 2048 / count(DISTINCT sequence_id)"
        ).first()[0]
        > 0.995
    )
