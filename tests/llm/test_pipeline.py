"""Test the pipeline on a synthetic corpus with one test case per stage, and on an empty corpus."""

from __future__ import annotations

import random

import pyarrow as pa
import pytest

import corpus_pipeline
from rollwright.llm.frames import checkpoint
from tests.llm.support import (
    create_documents_df,
    make_edge_case_rows,
    generate_text,
    create_test_df,
)
from tests.support.tables import assert_same_rows, collect_rows


@pytest.fixture(scope="module")
def corpus(spark, tmp_path_factory):
    rng = random.Random(1)
    data_dir = tmp_path_factory.mktemp("corpus")
    texts = {n: "\n".join(generate_text(rng, 25) for _ in range(4)) for n in range(200)}
    benchmark_text = generate_text(rng, 30)
    texts |= {n: f"{texts[n]} zorbling." for n in range(0, 200, 5)}
    texts |= {
        201: texts[1],
        202: f"{texts[2]}\nnew",
        203: texts[3].replace("\n", " ") + " more",
        204: f"So {benchmark_text}",
    }
    docs_df = create_documents_df(
        spark, [*texts.items(), *make_edge_case_rows("said twice")]
    )
    docs_df.selectExpr("*", "bigint(length(text)) AS n_chars").write.parquet(
        f"{data_dir}/documents.parquet"
    )
    labels_df = create_test_df(
        spark,
        [(n, int(n % 5 == 0)) for n in range(150)],
        doc_id=pa.int64(),
        toxic=pa.int32(),
    )
    labels_df.write.parquet(f"{data_dir}/labels.parquet")
    create_test_df(
        spark, [(1, benchmark_text)], item_id=pa.int64(), text=pa.string()
    ).write.parquet(f"{data_dir}/benchmark.parquet")
    return str(data_dir)


def test_each_stage_drops_only_expected_documents(spark, corpus):
    dropped_ids = {
        "toxicity": range(0, 200, 5),
        "line_dedup": [201],
        "near_duplicates": [203, -4, -4, None],
        "decontamination": [204],
    }
    docs_df = spark.read.parquet(f"{corpus}/documents.parquet")
    docs_df = docs_df.union(docs_df.where("doc_id = 6"))
    dropped_ids["near_duplicates"].append(6)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        filtered_df = checkpoint(stage(spark, docs_df, corpus))
        assert filtered_df.dtypes == docs_df.dtypes
        all_ids = collect_rows(filtered_df.select("doc_id")) + [
            (doc_id,) for doc_id in dropped_ids[name]
        ]
        assert_same_rows(docs_df.select("doc_id"), all_ids)
        docs_df = filtered_df
    assert_same_rows(
        docs_df.where("doc_id = 202").select("text", "n_chars", "_row"),
        [("new", 3, "extra")],
    )
    chunks_df = corpus_pipeline.STAGES[-1][1](spark, docs_df, corpus)
    assert_same_rows(
        chunks_df.where("piece = 0").select("doc_id"),
        collect_rows(docs_df.select("doc_id")),
    )


def test_empty_corpus_produces_empty_output(spark, empty_corpus):
    assert corpus_pipeline.run(spark, empty_corpus).collect() == []
