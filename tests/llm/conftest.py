"""Fixture for the larger dataset, for models whose held-out accuracy needs more than a few hundred labels."""

from pathlib import Path

import pytest


@pytest.fixture(scope="session")
def large_dir(sample_dir) -> str:
    return str(Path(sample_dir).with_name("sf0.1"))
