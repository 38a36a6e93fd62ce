import pytest

from cabgrid.session import default_settings
from tests.odd_data import make_edge_case_tables, write_edge_case_data
from tests.support import NO_COALESCE_CONF, sample_dir, start_session, write_data


def pytest_addoption(parser):
    parser.addoption(
        "--data-dir", help="check the jobs on this data folder instead of the samples"
    )


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = start_session(tmp_path_factory.mktemp("shared"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data(request, tmp_path_factory) -> str:
    """Return `--data-dir` if set, otherwise the smallest sample with edge-case rows added."""
    data_dir = request.config.getoption("--data-dir")
    return data_dir or write_edge_case_data(
        tmp_path_factory.mktemp("odd"), sample_dir("sf0.001")
    )


@pytest.fixture(scope="session")
def odd(tmp_path_factory) -> str:
    """Return a data directory containing only the edge-case rows."""
    return write_data(tmp_path_factory.mktemp("odd"), **make_edge_case_tables())


@pytest.fixture(scope="session")
def city(request) -> str:
    """Return `--data-dir` if set, otherwise a sample with enough rides for model training."""
    return request.config.getoption("--data-dir") or sample_dir("sf0.01")


@pytest.fixture
def many_tasks(spark):
    with default_settings(spark, NO_COALESCE_CONF):
        yield
