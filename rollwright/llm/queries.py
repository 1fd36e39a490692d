"""Jobs that run each corpus operator with its production settings on the full tables in a data directory."""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import crc32

from rollwright.llm import (
    decontamination,
    jaccard_join,
    line_dedup,
    main_text,
    neighbours,
    packing,
    pii,
    pii_candidates,
    quality,
    secret_scan,
    spans,
    tokens,
    toxicity,
)

TOKENIZER_FILE = "byte_bpe_50k.json"
# Labels for these documents are held out from training so they can be used to evaluate the toxicity model.
HOLDOUT_PREDICATE = "coalesce(crc32(binary(string(doc_id))) % 4 = 2, false)"


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read ``<name>.parquet`` from ``data_dir``."""
    return spark.read.parquet(f"{str(data_dir).rstrip('/')}/{name}.parquet")


def build_packing_plan(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """Assign each piece of ``docs`` a position in a 2,048-token sequence, replacing its token ids with a checksum."""
    tokenizer_path = os.path.join(
        tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE
    )
    pieces = tokens.tokenize_and_split(docs, tokenizer_path)
    return packing.pack_sequences(
        pieces.withColumn("ids_crc32", crc32("ids")).drop("ids")
    )


def train_toxicity_model(
    spark: SparkSession, docs: DataFrame, data_dir: str
) -> toxicity.ToxicityModel:
    """Train the toxicity model on ``docs`` using the labels in ``data_dir``, excluding the holdout set."""
    return toxicity.train_toxicity(
        docs, read_table(spark, data_dir, "labels").where(f"NOT {HOLDOUT_PREDICATE}")
    )


def sequence_packing(spark: SparkSession, data_dir: str) -> DataFrame:
    """Bin-pack all documents into training sequences and return the position of each piece."""
    return build_packing_plan(read_table(spark, data_dir, "documents"))


def personal_data(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the PII in every document."""
    detections = pii.find_pii(read_table(spark, data_dir, "documents"))
    return spans.summarise_spans(detections, pii_candidates.CERTAIN_KINDS, by_kind=True)


def nearest_embeddings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Index all embeddings and find the 20 nearest neighbours of each vector whose id is divisible by 20."""
    embeddings = read_table(spark, data_dir, "embeddings")
    return neighbours.nearest_neighbours(
        neighbours.build_vector_index(embeddings), embeddings.where("vec_id % 20 = 0")
    )


def document_quality(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a quality model on the unlabelled documents and score each one."""
    docs = read_table(spark, data_dir, "documents")
    return quality.score_quality(docs, quality.train_quality(docs))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster near-duplicates into connected components at a Jaccard threshold of 0.75 on five-word shingles."""
    return jaccard_join.similarity_components(read_table(spark, data_dir, "documents"))


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of every web page."""
    texts = main_text.extract_main_text(read_table(spark, data_dir, "pages"))
    return texts.selectExpr("*", "bigint(length(text)) AS n_chars")


def document_toxicity(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a toxicity model on 75% of the labels and score every document."""
    docs = read_table(spark, data_dir, "documents")
    return toxicity.score_toxicity(
        docs, train_toxicity_model(spark, docs, data_dir)
    ).selectExpr(
        "doc_id",
        f"{HOLDOUT_PREDICATE} AS held_out",
        "score",
        f"int(score >= {toxicity.THRESHOLD}D) AS predicted",
    )


def leaked_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count and locate the passwords, keys and tokens in every document."""
    detections = secret_scan.find_secrets(read_table(spark, data_dir, "documents"))
    return spans.summarise_spans(detections, secret_scan.CERTAIN_KINDS, by_kind=False)


def repeated_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate lines by removing from each document any three-line sequence that occurs earlier in the corpus."""
    return line_dedup.dedup_lines(read_table(spark, data_dir, "documents"))


def benchmark_contamination(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report how many words in each document overlap with benchmark items, and which items they match."""
    docs = read_table(spark, data_dir, "documents")
    benchmark = read_table(spark, data_dir, "benchmark")
    return decontamination.find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "aggregate(hits, 0L, (n, hit) -> n + hit.end - hit.start) AS n_hit",
        "bigint(size(item_ids)) AS n_items",
        "sha2(array_join(sort_array(cast(item_ids AS array<string>)), ','), 256) AS items_sha256",
        "size(hits) > 0 AS contaminated",
    )


JOBS = {
    job.__name__: job
    for job in (
        page_texts,
        document_quality,
        document_toxicity,
        personal_data,
        leaked_secrets,
        repeated_lines,
        near_duplicates,
        benchmark_contamination,
        nearest_embeddings,
        sequence_packing,
    )
}
