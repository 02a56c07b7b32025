import tempfile

import pytest

from chartflow.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", app_name="chartflow-tests", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="chartflow-tests-")
        session.conf.set("spark.checkpoint.dir", folder)
    yield session
    session.stop()
