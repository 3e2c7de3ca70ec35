"""Small tables for the tests of the text operators."""

from __future__ import annotations

import os

import pytest


@pytest.fixture(scope="session")
def tokenizers():
    """Folder of the public vocabularies."""
    folder = os.environ.get("TOKENIZER_DIR")
    if not folder:
        pytest.skip("TOKENIZER_DIR is not set")
    return folder


@pytest.fixture
def make_docs(spark):
    """Documents from (doc_id, text) pairs, with a column whose name clashes with inner ones."""

    def make(rows: list[tuple], more: str = "id string, key int"):
        return spark.createDataFrame([(*r, "x", 1) for r in rows], f"doc_id long, text string, {more}")

    return make
