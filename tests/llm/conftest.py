import os

import pytest


@pytest.fixture(scope="session")
def tables() -> str:
    """The folder that holds the stored tables in several sizes."""
    return os.environ["TEST_DATA_DIR"]
