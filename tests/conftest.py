import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(__file__))

from support import local_spark


@pytest.fixture(scope="session")
def spark():
    session = local_spark()
    yield session
    session.stop()
