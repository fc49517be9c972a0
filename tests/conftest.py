"""Shared fixtures for the Spark session and the three dataset directories."""

import os
from pathlib import Path

import pytest
from pyspark.sql import SparkSession

from tests import awkward
from titlemill.session import create_session


@pytest.fixture(scope="session")
def spark(tmp_path_factory) -> SparkSession:
    session = create_session(
        {
            "spark.master": "local[*]",
            "spark.driver.memory": "4g",
            "spark.sql.shuffle.partitions": "8",
            "spark.checkpoint.dir": str(tmp_path_factory.mktemp("checkpoints")),
            "spark.sql.warehouse.dir": str(tmp_path_factory.mktemp("warehouse")),
        }
    )
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture(scope="session")
def supplied_dir() -> Path:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the datasets in sf0.01 and sf0.1",
            pytrace=False,
        )
    return Path(os.environ["TEST_DATA_DIR"]) / "sf0.01"


@pytest.fixture(scope="session")
def awkward_dir(tmp_path_factory) -> Path:
    return awkward.write_datasets(
        tmp_path_factory.mktemp("awkward"),
        awkward.generate_edge_case_datasets(),
        files=3,
    )


@pytest.fixture(scope="session")
def empty_dir(tmp_path_factory) -> Path:
    return awkward.write_datasets(tmp_path_factory.mktemp("empty"), {})
