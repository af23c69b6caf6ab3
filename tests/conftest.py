"""Shared fixtures: one local Spark session and the folders of the test tables."""

from __future__ import annotations

import os
import tempfile

import pytest
from claim_tables import data_dir
from pyspark.sql import SparkSession

@pytest.fixture(scope="session")
def spark():
    scratch = tempfile.mkdtemp(prefix="claimlens-test-")
    session = (SparkSession.builder.master("local[*]")
               .appName("claimlens-tests")
               .config("spark.sql.shuffle.partitions", "8")
               .config("spark.sql.adaptive.enabled", "true")
               .config("spark.sql.session.timeZone", "UTC")
               .config("spark.ui.enabled", "false")
               .config("spark.checkpoint.dir", os.path.join(scratch, "shared"))
               .config("spark.driver.memory", "8g")
               .getOrCreate())
    session.sparkContext.setLogLevel("ERROR")
    yield session
    session.stop()


@pytest.fixture(scope="session")
def scratch_dir():
    return tempfile.mkdtemp(prefix="claimlens-scratch-")


@pytest.fixture(scope="session")
def sf001():
    return data_dir("sf0.01")


@pytest.fixture(scope="session")
def odd():
    return data_dir("odd")
