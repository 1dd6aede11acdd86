"""Shared fixtures for the Spark session and the school datasets."""

import os
from pathlib import Path

import pytest

from gradehouse.session import build_session
from gradehouse.sinks.warehouse import Warehouse
from tests import schools


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    tmp_dir = tmp_path_factory.mktemp("spark")
    # Test jobs are small, so the JVM's optimizing JIT compiler would cost more time than it saves.
    java_options = f"-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=512m -Dderby.system.home={tmp_dir}"
    settings = {
        "spark.master": "local[*,2]",
        "spark.driver.memory": "4g",
        "spark.driver.extraJavaOptions": java_options,
        "spark.checkpoint.dir": str(tmp_dir / "checkpoints"),
        "spark.sql.warehouse.dir": str(tmp_dir / "catalog"),
        "spark.sql.shuffle.partitions": "8",
        "spark.ui.showConsoleProgress": "false",
    }
    session = build_session("tests", settings)
    session.sparkContext.setLogLevel("OFF")
    return session


@pytest.fixture
def warehouse(spark, tmp_path):
    return Warehouse(spark, tmp_path / "warehouse")


@pytest.fixture(scope="session")
def sample_folders():
    if "TEST_DATA_DIR" not in os.environ:
        pytest.exit(
            "set TEST_DATA_DIR to the folder that holds sf0.001 and sf0.01",
            returncode=4,
        )
    return Path(os.environ["TEST_DATA_DIR"])


@pytest.fixture(scope="session")
def small_school(sample_folders):
    return sample_folders / "sf0.001"


@pytest.fixture(scope="session")
def medium_school(sample_folders):
    return sample_folders / "sf0.01"


@pytest.fixture(scope="session")
def empty_school(tmp_path_factory):
    return schools.write_school(tmp_path_factory.mktemp("empty"))


@pytest.fixture(scope="session")
def worked_school(tmp_path_factory):
    return schools.write_school(
        tmp_path_factory.mktemp("worked"), **schools.WORKED_EXAMPLE
    )


@pytest.fixture(scope="session")
def odd_school(tmp_path_factory):
    return schools.write_school(
        tmp_path_factory.mktemp("odd"), **schools.build_edge_case_tables()
    )


@pytest.fixture(scope="session")
def crowded_school(tmp_path_factory):
    return schools.write_school(
        tmp_path_factory.mktemp("crowded"), **schools.build_skewed_tables()
    )
