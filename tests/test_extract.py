from __future__ import annotations

from collections import Counter

import pyarrow.parquet as pq

from afluente.plans.extract import extract_by_operator

COLUMN_NAMES = ["id_operadora", "id_plano", "id_evento"]
ROWS_SCHEMA = """dataset string, merge_slug string, arquivo_origem string, grupo_mescla string,
    names array<string>, cells array<string>"""


def test_duplicate_rows_and_null_ids_are_spread_across_small_sorted_partitions(
    spark, small_tasks, tmp_path
):
    cells = [
        ["7", "1", None],
        *([str(operator_id), None, None] for operator_id in range(60, 10, -1)),
    ]
    cells += [[None, "1", "5"], [None, None, "5"], [None, None, None]] * 400
    rows_df = spark.createDataFrame(
        [("stays", "ALL", "a.csv", "all", COLUMN_NAMES, row) for row in cells],
        ROWS_SCHEMA,
    )
    store = extract_by_operator(rows_df, tmp_path)

    expected = {(operator_id, "direct"): 1 for operator_id in (7, *range(11, 61))}
    expected |= {(7, "plan"): 400, (7, "event"): 400, (None, "none"): 400}
    assert (
        Counter((row.operator_id, row.link) for row in store.rows().collect())
        == expected
    )
    ids_per_file = [
        pq.ParquetFile(path).read()["operator_id"]
        for path in tmp_path.glob("rows/*/*.parquet")
    ]
    assert max(map(len, ids_per_file)) < 200
    assert all(ids.equals(ids.sort()) for ids in ids_per_file)


def test_empty_input_produces_empty_store(spark, tmp_path):
    assert (
        extract_by_operator(spark.createDataFrame([], ROWS_SCHEMA), tmp_path)
        .rows()
        .collect()
        == []
    )
