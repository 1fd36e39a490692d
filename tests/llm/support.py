"""Synthetic test corpora, including the edge-case rows that every operator must handle."""

from __future__ import annotations

import random
from functools import cache

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMN_NAMES = "_id _version _row _key_hash count n start end score spans cuts item length offset node label toxic".split()


def generate_text(rng: random.Random, n_words: int) -> str:
    """Generate random pseudo-words with occasional commas and periods."""
    words = (
        "".join(rng.choices("aeioulmnrst", k=rng.randint(2, 7))) for _ in range(n_words)
    )
    return " ".join(
        word + rng.choice(["", "", "", "", "", "", "", "", ",", "."]) for word in words
    )


def make_edge_case_rows(text: str) -> list[tuple]:
    """Return rows covering null and blank texts, null IDs, a duplicate row, an ID with two texts and a text over 2 MB."""
    return [
        (-1, None),
        (-2, ""),
        (-3, " \n\t"),
        (None, None),
        (None, text),
        (-4, text),
        (-4, text),
        (-5, text),
        (-5, _make_filler_text(30)),
        (-6, f"{_make_filler_text(400_000)}\n{text}"),
    ]


@cache
def _make_filler_text(n_words: int) -> str:
    return generate_text(random.Random(n_words), n_words)


def create_test_df(spark, rows, **column_types):
    """Create a three-partition DataFrame with extra columns whose names collide with the operators' internal columns."""
    schema = pa.schema(column_types.items())
    df = spark.createDataFrame(
        pa.Table.from_pylist([dict(zip(column_types, row)) for row in rows], schema)
    )
    return df.repartition(3).withColumns(
        {
            name: lit("extra")
            for name in CONFLICTING_COLUMN_NAMES
            if name not in column_types
        }
    )


def create_documents_df(spark, rows):
    return create_test_df(spark, rows, doc_id=pa.int64(), text=pa.string())
