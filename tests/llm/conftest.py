import os

import pytest


@pytest.fixture(scope="session")
def data_folder():
    return os.environ["TEST_DATA_DIR"]
