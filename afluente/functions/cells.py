"""Column expressions for text rows, which store their header in ``names`` and their values in ``cells``."""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column
from pyspark.sql import functions as F

# Lineage columns of a merged row: its source file and its merge group.
LINEAGE_COLUMNS = ("arquivo_origem", "grupo_mescla")


def get_cell(name: str) -> Column:
    """Return the value of column ``name``, or null if it is empty or the file has no such column."""
    return F.get("cells", (F.array_position("names", name) - 1).cast("int"))


def expand_row_columns(names: Iterable[str]) -> list[Column]:
    """Expand the ``row`` struct from ``scan_named`` into columns. Field names may contain any character."""
    row = F.col("row")
    return [row[name].alias(name) for name in names]


def fields() -> Column:
    """Return the row's non-null cells as sorted ``name=value`` entries.

    Rows with the same data produce the same result, regardless of their source files' column layouts.
    """
    return F.expr(
        "sort_array(array_compact(zip_with(names, cells, (n, c) -> concat(n, '=', c))))"
    )
