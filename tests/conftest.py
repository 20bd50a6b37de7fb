import sys
import tempfile
from pathlib import Path

import pytest
from frames import tables_dir

sys.path.insert(0, str(Path(__file__).resolve().parents[1]))


@pytest.fixture(scope="session")
def spark():
    from roadlens.session import build_session

    ckpt = tempfile.mkdtemp(prefix="roadlens-tests-")
    session = build_session(
        "roadlens-tests",
        master="local[4]",
        extra_conf={"spark.sql.shuffle.partitions": "8", "spark.checkpoint.dir": ckpt,
                    "spark.driver.memory": "4g"},
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def sf():
    return tables_dir("sf0.01")


@pytest.fixture(scope="session")
def sf_small():
    return tables_dir("sf0.001")
