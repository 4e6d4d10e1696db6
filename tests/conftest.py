"""Shared fixtures for the Spark session and the test table directories."""

import os
from pathlib import Path

import pytest
from latecast.schemas import TABLES
from latecast.session import get_session
from latecast.sources.tables import get_table_path
from tests import samples
from tests.support import write_parquet


@pytest.fixture(scope="session")
def spark():
    settings = {
        "spark.master": "local[*]",
        "spark.driver.memory": "4g",
        "spark.sql.shuffle.partitions": "8",
        # A time zone with DST exposes unintended conversions through the session time zone.
        "spark.sql.session.timeZone": "America/New_York",
        "spark.ui.showConsoleProgress": "false",
    }
    session = get_session("latecast tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def generated_tables() -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail("Set TEST_DATA_DIR to the folder that holds sf0.01.", pytrace=False)
    return str(Path(os.environ["TEST_DATA_DIR"], "sf0.01"))


def _write_tables(data_dir: Path, rows_by_table: dict[str, list[dict]]) -> str:
    for name, schema in TABLES.items():
        write_parquet(data_dir / f"{name}.parquet", schema, rows_by_table.get(name, []))
    return str(data_dir)


@pytest.fixture(scope="session")
def odd_tables(tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("odd"), samples.odd_tables())


@pytest.fixture(scope="session")
def empty_tables(tmp_path_factory) -> str:
    return _write_tables(tmp_path_factory.mktemp("empty"), {})


@pytest.fixture(scope="session")
def planted_tables(tmp_path_factory) -> str:
    """Write the edge-case tables with synthetic order lines whose lateness follows a known rule."""
    rows_by_table = samples.odd_tables() | {
        "order_lines": samples.make_synthetic_lines()
    }
    return _write_tables(tmp_path_factory.mktemp("planted"), rows_by_table)


@pytest.fixture(scope="session")
def planted_history(planted_tables) -> str:
    return get_table_path(planted_tables, "order_lines")
