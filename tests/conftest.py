import pytest
from table_helpers import tables_dir

from sessionrank.session import build_session


@pytest.fixture(scope="session")
def spark():
    session = build_session("local[4]", shuffle_partitions=8)
    session.sparkContext.setLogLevel("ERROR")
    yield session


@pytest.fixture(scope="session", params=["sf0.01", "odd"])
def data_dir(request):
    return tables_dir(request.param)


@pytest.fixture(scope="session")
def small_dir():
    return tables_dir("sf0.001")
