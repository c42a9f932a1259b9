"""Shared fixtures for the Spark session and test data folders."""

from __future__ import annotations

import os

import pytest

from shiftgauge.operators import lookup
from shiftgauge.session import local_session
from tests.building import make_messy_tables, write_folder


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    session = local_session("8g", settings={"spark.sql.shuffle.partitions": "8"})
    if not session.conf.get("spark.checkpoint.dir", None):
        session.sparkContext.setCheckpointDir(
            str(tmp_path_factory.mktemp("checkpoints"))
        )
    session.sparkContext.setLogLevel("OFF")
    return session


def data_folder(name: str) -> str:
    if "TEST_DATA_DIR" not in os.environ:
        pytest.fail(f"set TEST_DATA_DIR to the folder that holds {name}", pytrace=False)
    return f"{os.environ['TEST_DATA_DIR']}/{name}"


@pytest.fixture(scope="session")
def tiny() -> str:
    return data_folder("sf0.001")


@pytest.fixture(scope="session")
def small() -> str:
    return data_folder("sf0.01")


@pytest.fixture(scope="session")
def messy(tmp_path_factory) -> str:
    """Create a data folder with many invalid values and duplicate keys."""
    return write_folder(tmp_path_factory.mktemp("messy"), make_messy_tables(seed=7))


@pytest.fixture
def as_if_huge(spark, monkeypatch):
    """Force the large-data code paths: no broadcast lookups and many range partitions."""
    monkeypatch.setattr(lookup, "BROADCAST_BYTES", -1)
    settings = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.coalescePartitions.enabled": "false",
    }
    for name, value in settings.items():
        spark.conf.set(name, value)
    yield
    for name in settings:
        spark.conf.unset(name)
