import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.join(os.path.dirname(os.path.abspath(__file__)), ".."))


@pytest.fixture(scope="session")
def data_root():
    root = os.environ.get("TEST_DATA_DIR")
    if not root:
        pytest.skip("TEST_DATA_DIR is not set")
    return root


@pytest.fixture(scope="session")
def spark():
    from tastebud.session import build_session
    s = build_session("local[4]", 4, "tastebud-tests",
                      {"spark.checkpoint.dir": tempfile.mkdtemp(prefix="tastebud-test-ckpt-")})
    yield s
    s.stop()
