from __future__ import annotations

import os
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from tests.llm.samples import build_edge_case_corpus


@pytest.fixture(scope="session")
def corpus_dir(tmp_path_factory) -> str:
    """Write the sample documents plus the edge cases under new IDs. Set ``TEST_TABLES`` to use another sample."""
    sample_path = Path(
        os.environ["TEST_DATA_DIR"],
        os.environ.get("TEST_TABLES", "sf0.001"),
        "documents.parquet",
    )
    table = pq.read_table(sample_path)
    edge_cases = [
        doc._asdict() | {"doc_id": 10**12 + i}
        for i, doc in enumerate(build_edge_case_corpus())
    ]
    output_dir = tmp_path_factory.mktemp("corpus")
    pq.write_table(
        pa.concat_tables([table, pa.Table.from_pylist(edge_cases, table.schema)]),
        output_dir / "documents.parquet",
    )
    return str(output_dir)


@pytest.fixture
def no_broadcast(spark):
    """Disable automatic broadcast joins so that joins are planned as they would be for large tables."""
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
