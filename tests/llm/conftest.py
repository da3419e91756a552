"""Shared fixture for the sample corpus."""

import pytest


@pytest.fixture(scope="session")
def corpus(sample_tables) -> str:
    """Return the directory containing 1,000 sample documents and their related tables."""
    return str(sample_tables / "sf0.01")
