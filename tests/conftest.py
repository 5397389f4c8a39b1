import os
import tempfile

import pytest


from ledgerloom.session import local_session
from ledgerloom.sources.topic import RECORD_SCHEMA


@pytest.fixture(scope="session")
def spark():
    session = local_session(cores=4, shuffle_partitions=4)
    if not session.conf.get("spark.checkpoint.dir", None):
        folder = tempfile.mkdtemp(prefix="ledgerloom-test-", dir="/tmp")
        session.conf.set("spark.checkpoint.dir", folder)
        session.sparkContext.setCheckpointDir(folder)
    yield session


@pytest.fixture(scope="session")
def data_root():
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def sf001(data_root):
    return os.path.join(data_root, "sf0.01")


@pytest.fixture(scope="session")
def odd(data_root):
    return os.path.join(data_root, "odd")


@pytest.fixture()
def scratch():
    return tempfile.mkdtemp(prefix="ledgerloom-run-", dir="/tmp")


def make_records(spark, values, topic="exch.me.history", partition=0, start_offset=0):
    """Topic records with the given payloads (str or bytes), one offset each."""
    from datetime import datetime, timezone

    rows = []
    for i, v in enumerate(values):
        payload = v.encode("utf-8") if isinstance(v, str) else v
        ts = datetime(2026, 11, 2, 0, 0, i % 60, tzinfo=timezone.utc)
        rows.append((None, payload, topic, partition, start_offset + i, ts, 0))
    return spark.createDataFrame(rows, RECORD_SCHEMA)


