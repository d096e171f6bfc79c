"""Detect defects hidden by permissive CSV parsing: ragged records, unclosed quotes and undecodable bytes."""

from __future__ import annotations

from collections.abc import Iterator
from contextlib import suppress

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.operators.joins import broadcast_if_small
from afluente.sources import delimited
from afluente.sources.errors import UnreadableFile
from afluente.sources.files import (
    TableFile,
    map_files,
    split_and_repartition_files,
    with_format,
)
from afluente.stages import materialize, save_table

_BLOCK_AUDIT_SCHEMA = "n_columns int, n_rows long, ragged array<array<string>>, open_quote boolean, bad_bytes boolean"


def audit_csv_files(files: DataFrame, quarantine_path: str) -> DataFrame:
    """Count the defects of each existing CSV file in a file table, returning one row per ``path``.

    Records whose field count differs from the header's are copied in full to a table at ``quarantine_path``.
    """
    blocks = materialize(
        map_files(split_and_repartition_files(files), _audit_file, _BLOCK_AUDIT_SCHEMA)
    )
    save_table(
        blocks.selectExpr("path", "n_columns", "explode(ragged) AS fields"),
        quarantine_path,
    )
    return blocks.groupBy("path", "n_columns").agg(
        F.expr("sum(n_rows) AS n_rows"),
        F.expr(
            "sum(size(filter(ragged, fields -> size(fields) < n_columns))) AS n_short"
        ),
        F.expr(
            "sum(size(filter(ragged, fields -> size(fields) > n_columns))) AS n_long"
        ),
        F.expr("bool_or(open_quote) AS open_quote"),
        F.expr("bool_or(bad_bytes) AS bad_bytes"),
    )


def with_verified_encoding(files: DataFrame) -> DataFrame:
    """Set ``encoding`` to Latin-1 for CSV files that start as valid UTF-8 but contain invalid bytes later.

    This costs an extra pass, but prevents accented characters later in a file from decoding as U+FFFD.
    """
    csv_files = with_format(files).filter("format = 'csv'")
    bad_blocks = map_files(
        split_and_repartition_files(csv_files), _audit_file, _BLOCK_AUDIT_SCHEMA
    ).filter("bad_bytes")
    overrides = broadcast_if_small(
        bad_blocks.selectExpr("path", "'latin1' AS encoding").distinct(), 200_000
    )
    return files.join(overrides, "path", "left")


def _audit_file(file: TableFile) -> Iterator[dict]:
    with suppress(UnreadableFile), file.open() as stream:
        head = file.head(stream)

        def audit_block(block: bytes, n_rows: int, ragged: list[list[str]]) -> dict:
            return {
                "n_columns": len(head.header),
                "n_rows": n_rows,
                "ragged": ragged,
                "open_quote": delimited.ends_quoted(block, head.sep),
                "bad_bytes": head.encoding == "utf-8" and not delimited.is_utf8(block),
            }

        yield audit_block(head.record, 0, [])
        for block in file.record_blocks(stream, head):
            if parsed := delimited.parse_with_arrow(block, head, positions=[]):
                rows, ragged = parsed
                yield audit_block(block, len(rows), ragged)
            else:
                records = list(delimited.split_records(block, head.encoding, head.sep))
                yield audit_block(
                    block,
                    len(records),
                    [fields for fields in records if len(fields) != len(head.header)],
                )
