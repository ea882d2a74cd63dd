"""Shared fixtures: one local Spark session and the folder of test datasets.

TEST_DATA_DIR names the folder holding the sf0.001, sf0.01 and sf0.1 datasets and the small
``odd`` dataset (nulls, repeated rows, repeated keys).
"""

from __future__ import annotations

import os
import sys
import tempfile

import pytest

sys.path.insert(0, os.path.dirname(os.path.dirname(os.path.abspath(__file__))))

from pyspark.sql import SparkSession

from ledgerline.plans.jobs import CustomerJobs
from ledgerline.plans.params import RunParams

AS_OF = "2025-06-30"


@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="ledgerline-tests-")
    session = (
        SparkSession.builder.master("local[*]")
        .appName("ledgerline-tests")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.driver.memory", "8g")
        .config("spark.checkpoint.dir", f"{scratch}/checkpoints")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def data_dir() -> str:
    return os.environ["TEST_DATA_DIR"]


@pytest.fixture(scope="session")
def jobs() -> CustomerJobs:
    return CustomerJobs(RunParams.of(AS_OF))


@pytest.fixture(scope="session")
def params() -> RunParams:
    return RunParams.of(AS_OF)
