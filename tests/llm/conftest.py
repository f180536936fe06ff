"""Small document tables that the tests build, odd rows included."""

from __future__ import annotations

import pytest


def make_docs(spark, rows):
    """Documents with columns whose names clash with those of results."""
    return spark.createDataFrame(
        [(i, t, "en", f"src{k % 3}", -1, "x", 0.5) for k, (i, t) in enumerate(rows)],
        "doc_id long, text string, lang string, source string, n_words long, component_id string, score double")


@pytest.fixture(scope="session")
def docs_of(spark):
    return lambda rows: make_docs(spark, rows)


@pytest.fixture(scope="session")
def odd_docs(spark, odd_dir):
    """(doc_id, text, source) rows of the table with nulls and repeated rows."""
    return spark.read.parquet(f"{odd_dir}/documents.parquet")
