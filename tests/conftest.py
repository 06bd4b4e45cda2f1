"""Shared fixtures for the Spark session and input tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from linkloom.plans.iteration import session_settings
from linkloom.plans.skew import HOT_KEY_ROWS_SETTING
from linkloom.session import build_session
from tests import odd_rows
from tests.support import InputTables

# Force small inputs through the large-scale code paths: no broadcast joins, and salted keys.
LARGE_SCALE_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": -1,
    HOT_KEY_ROWS_SETTING: 12,
}


def pytest_addoption(parser):
    parser.addoption(
        "--tables",
        default="mixed",
        help="input of the query tests: mixed (sf0.001 plus odd rows), handmade, empty, or a folder in TEST_DATA_DIR",
    )
    parser.addoption(
        "--large-scale-plans",
        action="store_true",
        help="run every test without broadcast joins",
    )


@pytest.fixture(scope="session")
def spark(request, tmp_path_factory):
    settings = {
        "spark.driver.memory": "4g",
        "spark.buffer.pageSize": "1m",
        "spark.sql.shuffle.partitions": "4",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        # Results must not depend on the session time zone, so use one with an unusual UTC offset.
        "spark.sql.session.timeZone": "Asia/Kathmandu",
        "spark.log.level": "ERROR",
    }
    if request.config.getoption("--large-scale-plans"):
        settings |= LARGE_SCALE_SETTINGS
    session = build_session("linkloom-tests", "local[4]", settings)
    yield session
    session.stop()


@pytest.fixture
def large_scale_plans(spark):
    with session_settings(
        spark,
        LARGE_SCALE_SETTINGS | {"spark.sql.adaptive.coalescePartitions.enabled": False},
    ):
        yield


@pytest.fixture(scope="session")
def data_folder() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds sf0.001, sf0.01 and sf0.1.",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def tables(request, tmp_path_factory) -> InputTables:
    dataset = request.config.getoption("--tables")
    output_dir = tmp_path_factory.mktemp("tables")
    if dataset == "empty":
        return InputTables.write(output_dir)
    if dataset == "handmade":
        return InputTables.write(output_dir, **odd_rows.TABLES)
    data_folder = request.getfixturevalue("data_folder")
    if dataset != "mixed":
        return InputTables(data_folder / dataset)
    base_tables = InputTables(data_folder / "sf0.001")
    return InputTables.write(
        output_dir,
        **{
            name: base_tables.rows(name) + rows
            for name, rows in odd_rows.TABLES.items()
        },
    )
