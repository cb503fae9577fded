import pytest

from tastemill.sources.store import Store
from tests.shops import EdgeCaseRowGenerator, write_input_tables
from tests.support import local_session, sample_dir


@pytest.fixture(scope="session")
def spark():
    return local_session()


@pytest.fixture(scope="session")
def shop_dir():
    return sample_dir("sf0.01")


@pytest.fixture(scope="session")
def small_shop_dir():
    return sample_dir("sf0.001")


@pytest.fixture(scope="session")
def large_shop_dir():
    return sample_dir("sf0.1")


@pytest.fixture
def store(spark, tmp_path):
    return Store(spark, tmp_path / "store")


@pytest.fixture(scope="session")
def odd_shop_dir(spark, tmp_path_factory):
    return write_input_tables(
        tmp_path_factory.mktemp("odd_shop"), EdgeCaseRowGenerator(seed=1).tables()
    )


@pytest.fixture(scope="session")
def empty_shop_dir(spark, tmp_path_factory):
    return write_input_tables(tmp_path_factory.mktemp("empty_shop"), {})


@pytest.fixture(scope="session", params=["shop_dir", "odd_shop_dir"])
def any_shop_dir(request):
    return request.getfixturevalue(request.param)
