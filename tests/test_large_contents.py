"""Tests that files in a ``content`` column are passed to Python in bounded chunks. All contents are synthetic."""

from __future__ import annotations

import hashlib
import tracemalloc

import pyarrow as pa

from afluente import storage
from afluente.sources.files import map_files, spool_contents
from afluente.sources.tabular import scan_rows

MB = 1 << 20


def create_contents_df(spark, contents: dict[str, bytes | None]):
    table = pa.table(
        {"path": list(contents), "content": pa.array(contents.values(), pa.binary())}
    )
    return spark.createDataFrame(table).coalesce(1)


def test_readers_receive_full_content_without_holding_large_files_in_memory(spark):
    def describe_file(file):
        stats = {"n_held": len(file.content) if isinstance(file.content, bytes) else 0}
        if file.exists():
            with file.open() as stream:
                stats["sha256"] = hashlib.sha256(stream.read()).hexdigest()
        yield stats

    pattern = bytes(range(251)) * (6 * MB // 251)
    contents = {
        f"{size}.csv": pattern[:size] for size in (5 * MB + 3, 0, MB + 1, 2 * MB, 1, MB)
    }
    rows = map_files(
        create_contents_df(spark, contents | {"lost.csv": None}),
        describe_file,
        "n_held long, sha256 string",
    ).collect()
    expected = [
        (path, hashlib.sha256(content).hexdigest())
        for path, content in contents.items()
    ]
    assert [(row.path, row.sha256) for row in rows] == [*expected, ("lost.csv", None)]
    assert max(row.n_held for row in rows) <= MB


def test_chunking_preserves_records_and_arrow_batch_size_is_bounded(spark):
    def measure_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    records = [[str(number), "é\n" * 500] for number in range(2_000)]
    content = (
        "a;b\n" + "".join(f'{number};"{text}"\n' for number, text in records)
    ).encode()
    assert [
        row.cells
        for row in scan_rows(
            create_contents_df(spark, {"large.csv": content})
        ).collect()
    ] == records
    many_files_df = spark.range(200, numPartitions=1).selectExpr(
        "binary(repeat(string(id % 10), 100000)) AS content"
    )
    assert (
        max(
            row.n_bytes
            for row in many_files_df.mapInArrow(
                measure_batch_sizes, "n_bytes long"
            ).collect()
        )
        < 4 * MB
    )


def test_spooled_copies_are_complete_and_use_bounded_memory(spark, tmp_path):
    contents = {
        "large.csv": bytes(range(251)) * (12 * MB // 251),
        "small.csv": b"a\n1\n",
        "empty.csv": b"",
    }
    contents_df = create_contents_df(spark, contents | {"lost.csv": None})
    spooled_paths = dict(
        spool_contents(contents_df, contents_df.select("path"), str(tmp_path)).collect()
    )
    assert spooled_paths.keys() == contents.keys()
    for path, spooled_path in spooled_paths.items():
        with storage.open_file(spooled_path) as stream:
            assert stream.read() == contents[path]

    tracemalloc.start()
    try:
        with storage.create_pack(str(tmp_path)) as add_to_pack:
            packed_path = add_to_pack(tmp_path / spooled_paths["large.csv"], "csv")
        assert tracemalloc.get_traced_memory()[1] < 4 * MB
    finally:
        tracemalloc.stop()
    assert storage.read_file(packed_path) == contents["large.csv"]
