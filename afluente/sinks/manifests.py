"""Write manifest files in the existing manifest CSV format."""

from __future__ import annotations

import codecs
from collections.abc import Iterator

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente import storage
from afluente.sources.manifests import MANIFEST_COLUMNS
from afluente.tasks import map_runs

_HEADER = codecs.BOM_UTF8 + ",".join(MANIFEST_COLUMNS).encode() + b"\r\n"
_LINES_PER_CHUNK = 4_096


def write_manifests(
    lines_df: DataFrame, manifests_df: DataFrame | None = None
) -> DataFrame:
    """Write each line to the file at its ``manifest_path``, ordered by the unique ``line_id``.

    A manifest is a single comma-separated UTF-8 file with a byte order mark and a header, and it
    atomically replaces any existing file. Paths in ``manifests_df`` get a file even if they have no
    lines. Lines are formatted and sorted in bounded chunks across the cluster, so each file's
    single writer only has to concatenate the chunks.

    The write is lazy: it runs when the result (``manifest_path``, ``n_lines``, ``size``) is evaluated.
    """
    field_exprs = (
        f"""IF({name} RLIKE '[,"\\r\\n]', concat('"', replace({name}, '"', '""'), '"'), nvl({name}, ''))"""
        for name in MANIFEST_COLUMNS
    )
    records_df = lines_df.selectExpr(
        "manifest_path",
        "line_id",
        f"concat_ws(',', {', '.join(field_exprs)}) || '\\r\\n' AS record",
    )
    chunks_df = records_df.groupBy(
        "manifest_path", F.expr(f"line_id DIV {_LINES_PER_CHUNK} AS chunk")
    ).agg(
        F.expr(
            "array_join(sort_array(collect_list(struct(line_id, record))).record, '') AS text"
        ),
        F.expr("count(*) AS n_lines"),
    )
    if manifests_df is not None:
        chunks_df = chunks_df.union(
            manifests_df.selectExpr("manifest_path", "0L", "''", "0L")
        )
    partitioned_df = chunks_df.repartition(
        lines_df.sparkSession.sparkContext.defaultParallelism, "manifest_path"
    )
    sorted_df = partitioned_df.sortWithinPartitions("manifest_path", "chunk")
    return map_runs(
        sorted_df, ["manifest_path"], _write_manifest, "n_lines long, size long"
    )


def _write_manifest(manifest: dict, chunks: Iterator[dict]) -> dict:
    n_lines = 0
    with storage.create_file(manifest["manifest_path"]) as stream:
        stream.write(_HEADER)
        for chunk in chunks:
            stream.write(chunk["text"].encode())
            n_lines += chunk["n_lines"]
        return {"n_lines": n_lines, "size": stream.tell()}
