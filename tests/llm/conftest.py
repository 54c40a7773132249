"""Fixture overrides that provide corpus tables instead of listing tables."""

import pytest

from tests.llm import corpus


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory):
    """Small edge-case tables with nulls, ties, duplicates, and empty, unusual or very long text."""
    return corpus.write_edge_case_tables(tmp_path_factory.mktemp("odd-corpus"))


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory):
    return corpus.write_tables(tmp_path_factory.mktemp("empty-corpus"))
