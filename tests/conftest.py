import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest

from barflow.session import build_session
from tests import made_up


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """Create a session in a time zone with daylight saving. Results must not depend on the session time zone."""
    spark_conf = {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        "spark.driver.memory": "6g",
    }
    session = build_session("tests", local_cores=8, settings=spark_conf)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"]) / "sf0.01")


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return made_up.write_edge_case_tables(tmp_path_factory.mktemp("odd"))


@pytest.fixture(params=["tables", "odd_tables"])
def any_tables(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture(scope="session")
def odd_lake(odd_tables, tmp_path_factory) -> str:
    return made_up.write_lake_files(odd_tables, tmp_path_factory.mktemp("lake"))


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return made_up.write_empty_tables(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def tiny_blocks(monkeypatch):
    made_up.shrink_blocks(monkeypatch)


@pytest.fixture
def fail_once(monkeypatch):
    """Return a context manager that patches a method to fail once after `after` calls and asserts that it raises."""

    @contextmanager
    def inject_failure(owner: type, name: str, after: int = 0):
        original_method = getattr(owner, name)
        call_counter = itertools.count()

        def failing_method(*args, **kwargs):
            if next(call_counter) == after:
                raise RuntimeError("made-up crash")
            return original_method(*args, **kwargs)

        with monkeypatch.context() as patch, pytest.raises(
            RuntimeError, match="made-up crash"
        ):
            patch.setattr(owner, name, failing_method)
            yield

    return inject_failure
