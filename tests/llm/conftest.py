import os

import pytest


@pytest.fixture(scope="session")
def scales() -> str:
    """Return the root directory of the sample tables for all scale factors."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def corpus(scales) -> str:
    return f"{scales}/sf0.01"
