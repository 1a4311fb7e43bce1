import os

import pytest

from foldcast.session import build_session
from tests import tables
from tests.sessions import TEST_SPARK_CONF, thinly_sliced


@pytest.fixture(scope="session")
def spark():
    # The 2 sets maxFailures so that a failed task is retried, as on a cluster.
    session = build_session("local[*, 2]", TEST_SPARK_CONF)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> str:
    """Return the path to the shared dataset of 15,000 observations."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return tables.write_tables(
        tmp_path_factory.mktemp("awkward"), tables.make_edge_case_tables()
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    empty_tables = {
        name: table.slice(0, 0)
        for name, table in tables.make_edge_case_tables().items()
    }
    return tables.write_tables(tmp_path_factory.mktemp("empty"), empty_tables)


@pytest.fixture(scope="session")
def learnable_dir(tmp_path_factory) -> str:
    history = tables.make_learnable_history()
    dataset = {
        "observations": tables.make_observations_table(history),
        "live_ticks": tables.live_ticks(history),
    }
    return tables.write_tables(
        tmp_path_factory.mktemp("learnable"),
        dataset | {"csv_lines": tables.csv_lines()},
    )


@pytest.fixture
def thin_slices(spark):
    with thinly_sliced(spark):
        yield
