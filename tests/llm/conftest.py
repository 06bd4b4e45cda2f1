"""Shared document fixtures for the corpus operator tests."""

from __future__ import annotations

from pathlib import Path

import pytest

from tests.llm.corpus import EDGE_CASE_TEXTS, read_rows, write_table


@pytest.fixture(scope="session")
def documents(data_folder) -> list[tuple]:
    """Return the (doc_id, text) rows of the smallest dataset, plus the edge-case rows."""
    return (
        read_rows(data_folder / "sf0.001", "documents", "doc_id", "text")
        + EDGE_CASE_TEXTS
    )


@pytest.fixture(scope="session")
def corpus(spark, documents, tmp_path_factory) -> Path:
    return Path(write_table(tmp_path_factory.mktemp("corpus"), "documents", documents))
