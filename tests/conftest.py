import os
import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))

from ordermart.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="ordermart-tests", shuffle_partitions=8)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf01(data_root):
    return f"{data_root}/sf0.01"


@pytest.fixture(scope="session")
def sf1(data_root):
    return f"{data_root}/sf0.1"


@pytest.fixture(scope="session")
def odd(data_root):
    return f"{data_root}/odd"
