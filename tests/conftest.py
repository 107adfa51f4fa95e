"""Shared fixtures: one local Spark session and the folder of test tables.

The folder holding ``sf0.001``, ``sf0.01`` and ``sf0.1`` comes from the
``TEST_DATA_DIR`` environment variable.
"""

from __future__ import annotations

import os
import tempfile

import pytest
from pyspark.sql import SparkSession

from trialframe.session import RECOMMENDED_CONF

TABLES = (
    "plot_records", "weather_lines", "soil_tests", "trial_rain", "class_palette",
    "field_images", "field_masks", "mask_logits", "training_logs",
)


def data_root(scale: str = "sf0.01") -> str:
    base = os.environ.get("TEST_DATA_DIR")
    if not base:
        pytest.skip("TEST_DATA_DIR is not set")
    return os.path.join(base, scale)


@pytest.fixture(scope="session")
def spark():
    builder = SparkSession.builder.master("local[8]").appName("trialframe-tests")
    for key, value in RECOMMENDED_CONF.items():
        builder = builder.config(key, value)
    session = (
        builder.config("spark.sql.shuffle.partitions", "8")
        .config("spark.driver.memory", "8g")
        .getOrCreate()
    )
    session.sparkContext.setLogLevel("ERROR")
    if not session.sparkContext.getCheckpointDir():
        session.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="trialframe-test-ckpt-"))
    yield session
    session.stop()


@pytest.fixture(scope="session")
def root():
    return data_root("sf0.01")
