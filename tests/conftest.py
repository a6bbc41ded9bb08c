import os
from pathlib import Path

import pytest

from gavel.session import local_session

DATA_DIR = Path(os.environ["TEST_DATA_DIR"])


def folder(name: str) -> str:
    return str(DATA_DIR / name)


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    root = tmp_path_factory.mktemp("spark")
    session = local_session(cores=8, shuffle_partitions=8,
                            extra={"spark.sql.warehouse.dir": str(root / "warehouse")})
    session.sparkContext.setCheckpointDir(str(root / "checkpoints"))
    yield session
    session.stop()
