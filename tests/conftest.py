"""Shared fixtures: a local Spark session and the input datasets."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import SparkSession

from milepost.tables.warehouse import Warehouse
from tests import odd_tables
from tests.support import SPLIT_GROUPS_CONF, settings


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    """A local session, deliberately not in UTC: results must not depend on the time zone."""
    temp_dir = tmp_path_factory.mktemp("spark")
    session = (
        SparkSession.builder.master("local[*]")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "6g")
        .config("spark.driver.extraJavaOptions", f"-Dderby.system.home={temp_dir}")
        .config("spark.sql.session.timeZone", "America/St_Johns")
        .config("spark.sql.warehouse.dir", str(temp_dir / "warehouse"))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture
def warehouse(spark):
    """An isolated namespace with empty incident and speed-limit tables."""
    return Warehouse.scratch(spark).create()


@pytest.fixture
def split_groups(spark):
    """Force small inputs through the skew-handling code path."""
    with settings(spark, SPLIT_GROUPS_CONF):
        yield


@pytest.fixture(params=["whole groups", "split groups"])
def any_group_size(request):
    """Run a test on both the default and the skew-handling code paths."""
    if request.param == "split groups":
        request.getfixturevalue("split_groups")


@pytest.fixture(scope="session")
def sample_folder():
    """Path to landing-zone tables with realistic sample data."""
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(
            "Set TEST_DATA_DIR to the folder that holds the sample tables in sf0.01."
        )
    return os.path.join(os.environ["TEST_DATA_DIR"], "sf0.01")


@pytest.fixture(scope="session")
def odd_folder(tmp_path_factory):
    """Path to small edge-case tables with many nulls, ties, duplicates and invalid values."""
    return odd_tables.write(
        tmp_path_factory.mktemp("odd"), odd_tables.generate_tables(seed=1)
    )


@pytest.fixture(scope="session")
def empty_folder(tmp_path_factory):
    """Path to empty tables with the same schemas."""
    return odd_tables.write(tmp_path_factory.mktemp("empty"), {})
