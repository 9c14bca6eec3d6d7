import os
import sys
import tempfile

import pytest

ROOT = os.path.dirname(os.path.dirname(os.path.abspath(__file__)))
sys.path.insert(0, ROOT)
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from ratebook.session import local_session

    s = local_session(cores=4, shuffle_partitions=4, app="ratebook-tests")
    s.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="ratebook-test-ckpt-"))
    yield s
    s.stop()


@pytest.fixture(scope="session")
def data_dir():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_dir):
    return os.path.join(data_dir, "sf0.01")


def members_df(spark, files: dict[str, dict[str, str]]):
    """Members from {package_id: {member_path: text}}, classified."""
    from ratebook.sources.members import classify_members

    rows = [(p, m, t) for p, ms in files.items() for m, t in ms.items()]
    return classify_members(spark.createDataFrame(rows, "package_id string, member_path string, text string"))
