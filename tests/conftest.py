import os
import sys

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))
sys.path.insert(0, os.path.dirname(os.path.abspath(__file__)))


@pytest.fixture(scope="session")
def spark():
    from thermoflow.session import build_session

    session = build_session("local[4]", shuffle_partitions=4)
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root():
    """Folder holding sf0.001, sf0.01, sf0.1 and odd; required, no default."""
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def odd_dir(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture(scope="session")
def small_dir(data_root):
    return os.path.join(data_root, "sf0.001")


# The seven readings of the classic sensor sample, in arrival order (seq 1..7).
SAMPLE = [
    (1, "sensor_1", 1547718199, 35.8),
    (2, "sensor_6", 1547718201, 15.4),
    (3, "sensor_7", 1547718202, 6.7),
    (4, "sensor_10", 1547718205, 38.1),
    (5, "sensor_1", 1547718207, 36.3),
    (6, "sensor_1", 1547718209, 32.8),
    (7, "sensor_1", 1547718212, 37.1),
]
READINGS_DDL = "seq long, id string, timestamp long, temperature double"


@pytest.fixture()
def sample(spark):
    return spark.createDataFrame(SAMPLE, READINGS_DDL)


def replay_last(folder):
    """Make the checkpoint forget that its last micro-batch was completed, as after a crash."""
    commits = f"{folder}/checkpoint/commits"
    last = max(int(name) for name in os.listdir(commits) if name.isdigit())
    os.remove(f"{commits}/{last}")
    if os.path.exists(f"{commits}/.{last}.crc"):
        os.remove(f"{commits}/.{last}.crc")
