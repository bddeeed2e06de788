from __future__ import annotations

import os
from pathlib import Path

import pytest

from tallyhouse.operators.salting import HOT_KEY_ROWS_SETTING
from tallyhouse.session import build_session
from tallyhouse.sources.tables import Warehouse
from tests.awkward_tables import generate_edge_case_tables
from tests.support import write_inputs


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = build_session(
        "local[*]",
        {
            "spark.sql.shuffle.partitions": "8",
            "spark.driver.memory": "6g",
            "spark.ui.showConsoleProgress": "false",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("catalog")),
        },
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def cluster_like_spark(spark):
    """Return a non-UTC session that forces shuffle joins and hot-key salting on small tables."""
    session = spark.newSession()
    for name, value in {
        "spark.sql.session.timeZone": "America/New_York",
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.forceOptimizeSkewedJoin": "false",
        HOT_KEY_ROWS_SETTING: "8",
    }.items():
        session.conf.set(name, value)
    return session


@pytest.fixture(scope="session")
def test_data() -> Path:
    """Return the directory containing the sample tables at each scale factor."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "set TEST_DATA_DIR to the folder of sf0.001, sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> str:
    return write_inputs(
        tmp_path_factory.mktemp("awkward"), **generate_edge_case_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> str:
    return write_inputs(tmp_path_factory.mktemp("empty"))


@pytest.fixture
def warehouse(spark, tmp_path) -> Warehouse:
    return Warehouse(spark, str(tmp_path / "warehouse"))
