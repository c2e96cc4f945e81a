import pytest

from tests.support import get_data_folder, start_session, write_tables


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    return start_session(tmp_path_factory.mktemp("spark"))


@pytest.fixture(scope="session")
def small_data():
    return get_data_folder("sf0.001")


@pytest.fixture(scope="session")
def medium_data():
    return get_data_folder("sf0.01")


@pytest.fixture
def out_dir(tmp_path):
    return str(tmp_path / "out")


@pytest.fixture
def made_up(tmp_path_factory):
    """Return a factory that writes test rows, given as lists of dicts keyed by table name, to a new data folder."""
    return lambda **tables: write_tables(tmp_path_factory.mktemp("data"), **tables)
