import os

import pytest


@pytest.fixture(scope="session")
def corpus_dir():
    """Return the path of the external 1,000-document test corpus."""
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")
