"""Column expressions for line-level text processing."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from afluente.llm.corpus import evaluate_once


def split_lines(text: Column) -> Column:
    """Split ``text`` on line feeds, keeping empty lines."""
    return F.split(text, "\n")


def remove_lines(text: Column, line_numbers: Column) -> Column:
    """Remove the lines at the 0-based ``line_numbers`` from ``text``, in time linear in its length."""

    def join_remaining_lines(lines: Column) -> Column:
        remaining_indices = F.array_except(
            F.sequence(F.lit(0), F.size(lines) - 1), line_numbers
        )
        return F.array_join(F.transform(remaining_indices, lambda i: lines[i]), "\n")

    return F.when(
        F.size(line_numbers) > 0, evaluate_once(split_lines(text), join_remaining_lines)
    ).otherwise(text)
