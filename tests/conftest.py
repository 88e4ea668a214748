from __future__ import annotations

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from chatsteward.operators import sieve
from chatsteward.session import build_session
from tests.messy import generate_messy_tables
from tests.support import NO_BROADCASTS, configured, write_export


def pytest_addoption(parser: pytest.Parser) -> None:
    parser.addoption(
        "--thorough",
        action="store_true",
        help="repeat the comparisons on further workspaces",
    )


def pytest_collection_modifyitems(
    config: pytest.Config, items: list[pytest.Item]
) -> None:
    if not config.getoption("--thorough"):
        config.hook.pytest_deselected(
            items=[item for item in items if item.get_closest_marker("thorough")]
        )
        items[:] = [item for item in items if not item.get_closest_marker("thorough")]


@pytest.fixture(scope="session")
def spark(tmp_path_factory: pytest.TempPathFactory) -> SparkSession:
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
            "spark.driver.memory": "4g",
            "spark.sql.sources.parallelPartitionDiscovery.parallelism": "8",
            "spark.buffer.pageSize": "1m",
            "spark.ui.showConsoleProgress": "false",
            # Results must not depend on the session time zone, so test with a large UTC offset.
            "spark.sql.session.timeZone": "Pacific/Auckland",
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small(data_dir: Path) -> str:
    return str(data_dir / "sf0.01")


@pytest.fixture(scope="session")
def large(data_dir: Path) -> str:
    return str(data_dir / "sf0.1")


@pytest.fixture(scope="session")
def messy(tmp_path_factory: pytest.TempPathFactory) -> str:
    return write_export(tmp_path_factory.mktemp("messy"), **generate_messy_tables())


@pytest.fixture(scope="session")
def bare(tmp_path_factory: pytest.TempPathFactory) -> str:
    """Write a minimal export of a new site, with only the placeholder account and three orphaned files."""
    return write_export(tmp_path_factory.mktemp("bare"))


@pytest.fixture
def export(tmp_path: Path):
    """Return a factory that writes the given tables as a raw export and returns its path."""
    return lambda **tables: write_export(tmp_path / "export", **tables)


@pytest.fixture
def target(tmp_path: Path) -> str:
    return str(tmp_path / "target")


@pytest.fixture
def as_if_large(spark: SparkSession, monkeypatch: pytest.MonkeyPatch):
    """Force the large-table code paths and disable broadcast joins."""
    monkeypatch.setattr(sieve, "MIN_TABLE_BYTES", 0)
    with configured(spark, NO_BROADCASTS):
        yield
