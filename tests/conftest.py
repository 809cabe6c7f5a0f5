from __future__ import annotations

import os
from pathlib import Path

import pytest

from beaconlake.plans.common import NOW_VARIABLE
from beaconlake.session import build_session
from beaconlake.sources.files import scratch_scope
from beaconlake.sources.lake import Lake
from tests import odd_rows
from tests.tables import NOW, write_tables

JVM_OPTIONS = "-XX:+UseParallelGC -XX:ReservedCodeCacheSize=512m"


@pytest.fixture(scope="session")
def spark():
    session = build_session(
        {
            "spark.master": "local[*]",
            "spark.sql.shuffle.partitions": "8",
            "spark.ui.showConsoleProgress": "false",
            "spark.driver.memory": "6g",
            "spark.driver.extraJavaOptions": JVM_OPTIONS,
        }
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session", autouse=True)
def fixed_clock():
    with pytest.MonkeyPatch.context() as patch:
        patch.setenv(NOW_VARIABLE, NOW.isoformat())
        yield


@pytest.fixture(autouse=True)
def scratch(spark):
    with scratch_scope(spark):
        yield


@pytest.fixture
def lake(spark, tmp_path) -> Lake:
    return Lake(spark, str(tmp_path / "lake"))


@pytest.fixture(scope="session")
def sample_root() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder with sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def odd_dir(tmp_path_factory) -> str:
    return write_tables(tmp_path_factory.mktemp("odd"), **odd_rows.generate_tables())


@pytest.fixture
def with_settings(spark):
    """Yield a function that overrides Spark session settings until the test ends."""
    original_settings = {}

    def apply_settings(settings: dict[str, str]) -> None:
        for name, value in settings.items():
            original_settings.setdefault(name, spark.conf.get(name))
            spark.conf.set(name, value)

    yield apply_settings
    apply_settings(original_settings)
