import sys
from pathlib import Path

import pytest

sys.path.insert(0, str(Path(__file__).resolve().parent.parent))
sys.path.insert(0, str(Path(__file__).resolve().parent))


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    from cantus.session import local_session

    session = local_session(4, shuffle_partitions=4, app="cantus-tests")
    if not session.sparkContext.getConf().get("spark.checkpoint.dir"):
        session.sparkContext.setCheckpointDir(str(tmp_path_factory.mktemp("shared")))
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.001", "odd"])
def folder(request):
    from helpers import data_dir

    return f"{data_dir()}/{request.param}"


_models = {}


@pytest.fixture(scope="session")
def model(folder):
    from model import Model

    if folder not in _models:
        _models[folder] = Model(folder)
    return _models[folder]
