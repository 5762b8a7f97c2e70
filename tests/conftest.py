import itertools
import os
from contextlib import contextmanager
from pathlib import Path

import pytest
from wipeledger.session import build_session
from wipeledger.sinks.versions import VersionedFolder


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        help="compare the queries on this folder of tables, not on the small mixed ones",
    )


@pytest.fixture(scope="session")
def spark():
    """Create a Spark session that keeps even small data in multiple partitions.

    Uses a time zone with daylight saving time, since results must not depend on the session time zone.
    """
    spark_conf = {
        "spark.sql.shuffle.partitions": "4",
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
        "spark.driver.memory": "6g",
    }
    session = build_session("local[4]", spark_conf)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def samples() -> Path:
    """Return the directory containing the sample tables at several scale factors."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def learning_dir(request, samples) -> str:
    """Return a directory of tables large enough for model training."""
    return request.config.getoption("--tables", None) or f"{samples}/sf0.01"


@pytest.fixture
def output(tmp_path) -> str:
    return str(tmp_path / "output")


@pytest.fixture
def setting(spark):
    """Yield a function that overrides Spark config values for the duration of one test."""
    original_conf = {}

    def set_conf(name: str, value: object) -> None:
        original_conf.setdefault(name, spark.conf.get(name, None))
        spark.conf.set(name, str(value))

    yield set_conf
    for name, value in original_conf.items():
        if value is None:
            spark.conf.unset(name)
        else:
            spark.conf.set(name, value)


@pytest.fixture
def stop_at(monkeypatch):
    """Return a context manager that injects and expects a failure when publishing to a path containing `marker`.

    The first `after` matching writes succeed. The failure occurs after the files are written but before they are
    committed, or immediately after the commit if `written` is true.
    """
    original_publish = VersionedFolder.publish

    @contextmanager
    def inject_failure(marker: str, after: int = 0, written: bool = False):
        write_counter = itertools.count()

        def publish_or_fail(folder: VersionedFolder, write, **kwargs) -> None:
            should_fail = marker in folder.path and next(write_counter) >= after

            def write_files(path: str) -> None:
                write(path)
                assert written or not should_fail, "stopped by the test"

            original_publish(folder, write_files, **kwargs)
            assert not should_fail, "stopped by the test"

        with monkeypatch.context() as patch, pytest.raises(
            Exception, match="stopped by the test"
        ):
            patch.setattr(VersionedFolder, "publish", publish_or_fail)
            yield

    return inject_failure
