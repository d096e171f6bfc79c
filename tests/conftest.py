from __future__ import annotations

import os
from pathlib import Path

import pytest

from afluente import build_session
from tests.odd_rows import write_with_edge_case_rows


@pytest.fixture(scope="session")
def spark(tmp_path_factory):
    settings = {
        "spark.master": "local[8]",
        "spark.default.parallelism": "3",
        "spark.sql.shuffle.partitions": "3",
        "spark.checkpoint.dir": str(tmp_path_factory.mktemp("shared")),
        "spark.buffer.pageSize": "1m",
        "spark.driver.memory": "4g",
        # Test inputs are too small to benefit from the optimizing JIT compiler.
        "spark.driver.extraJavaOptions": "-XX:TieredStopAtLevel=1 -XX:ReservedCodeCacheSize=400m",
    }
    session = build_session("afluente-tests", settings)
    session.sparkContext.setLogLevel("ERROR")
    return session


@pytest.fixture(scope="session")
def data_dir(tmp_path_factory) -> str:
    """Write the sample tables with edge-case rows added. ``TEST_TABLES`` overrides the default (smallest) dataset."""
    folder = tmp_path_factory.mktemp("tables")
    write_with_edge_case_rows(
        Path(os.environ["TEST_DATA_DIR"], os.environ.get("TEST_TABLES", "sf0.001")),
        folder,
    )
    return str(folder)


@pytest.fixture
def small_tasks(spark):
    """Lower ``maxPartitionBytes`` so that kilobyte-sized files are split across tasks."""
    spark.conf.set("spark.sql.files.maxPartitionBytes", "16k")
    yield
    spark.conf.unset("spark.sql.files.maxPartitionBytes")
