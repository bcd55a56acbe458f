"""Shared fixtures and the ``background`` marker.

Small Spark queries spend most of their time waiting, so marked tests are submitted to a thread pool at
session start and report their results when pytest reaches them. Each gets its own Spark session and may
request its parametrized arguments, ``spark``, ``tmp_path`` and the data directory fixtures below.
"""

import inspect
import os
from concurrent.futures import Future, ThreadPoolExecutor
from pathlib import Path

import hypothesis
import pytest

from eventlens.operators.skew import SAMPLE_EVERY
from eventlens.session import session_builder
from eventlens.sources.tables import SCHEMAS
from tests.awkward import generate_edge_case_tables, write_tables
from tests.helpers import recording_writer, settings

# Every example runs Spark jobs, so use a few deterministic examples and disable shrinking.
hypothesis.settings.register_profile(
    "spark",
    max_examples=8,
    deadline=None,
    derandomize=True,
    phases=[hypothesis.Phase.explicit, hypothesis.Phase.generate],
    suppress_health_check=list(hypothesis.HealthCheck),
)
hypothesis.settings.load_profile("spark")

_OUTCOME = pytest.StashKey[Future]()


@pytest.fixture(scope="session")
def spark():
    session = (
        session_builder("eventlens-tests")
        .master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    with pytest.MonkeyPatch.context() as patch:
        patch.setattr(type(session.range(0)), "write", property(recording_writer))
        yield session
    session.stop()


@pytest.fixture(scope="session")
def data_root() -> Path:
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_data(spark, tmp_path_factory) -> Path:
    return write_tables(tmp_path_factory.mktemp("awkward"), generate_edge_case_tables())


@pytest.fixture(scope="session")
def empty_data(spark, tmp_path_factory) -> Path:
    return write_tables(
        tmp_path_factory.mktemp("empty"), {name: [] for name in SCHEMAS}
    )


@pytest.fixture
def split_keys(spark):
    """Sample every row so that hot keys are detected and split even in small test inputs."""
    with settings(spark, {SAMPLE_EVERY: "1"}):
        yield


@pytest.fixture(params=["whole keys", "split keys"])
def whole_or_split_keys(request):
    if request.param == "split keys":
        request.getfixturevalue("split_keys")


@pytest.fixture(scope="session", autouse=True)
def background_tests(request, spark, tmp_path_factory):
    def resolve_argument(item: pytest.Function, name: str):
        if name == "spark":
            return spark.newSession()
        if name == "tmp_path":
            return tmp_path_factory.mktemp("background")
        params = item.callspec.params if hasattr(item, "callspec") else {}
        return params[name] if name in params else request.getfixturevalue(name)

    pool = ThreadPoolExecutor(max_workers=max(os.cpu_count() // 2, 1))
    for item in request.session.items:
        if item.get_closest_marker("background"):
            kwargs = {
                name: resolve_argument(item, name)
                for name in inspect.signature(item.function).parameters
            }
            item.stash[_OUTCOME] = pool.submit(item.function, **kwargs)
    yield
    pool.shutdown(cancel_futures=True)


def pytest_collection_modifyitems(items):
    items.sort(key=lambda item: item.get_closest_marker("background") is not None)


def pytest_pyfunc_call(pyfuncitem):
    if _OUTCOME not in pyfuncitem.stash:
        return None
    pyfuncitem.stash[_OUTCOME].result()
    return True
