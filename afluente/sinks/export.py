"""Export any DataFrame as standard CSV."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from afluente.sources.files import as_standard_csv, list_files
from afluente.sources.tabular import scan_named
from afluente.stages import move_to_backup

# RFC 4180 quoting. By default Spark escapes quotes with a backslash and trims values.
_CSV_OPTIONS = {
    "header": True,
    "encoding": "UTF-8",
    "lineSep": "\n",
    "escape": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}


def write_csv(df: DataFrame, path: str, append: bool = False) -> None:
    """Write a folder of comma-separated UTF-8 part files, each with a header and no byte order mark.

    Unless ``append`` is set, any existing folder is first moved to a backup location rather than deleted.
    """
    if not append:
        move_to_backup(df.sparkSession, path)
    df.write.mode("append").options(**_CSV_OPTIONS).csv(path)


def read_csv(spark: SparkSession, path: str, columns: Sequence[str]) -> DataFrame:
    """Read ``columns`` from ``write_csv`` output as raw strings. Empty strings are read as null."""
    rows_df = scan_named(
        as_standard_csv(list_files(spark, path)), [name.lower() for name in columns]
    )
    return rows_df.select(
        *(rows_df["row"][name.lower()].alias(name) for name in columns)
    )
