"""Clean merged text data and convert it to typed tables."""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from afluente.functions.cells import LINEAGE_COLUMNS
from afluente.functions.text import (
    fold_accents,
    fold_accents_array,
    join_with_underscores,
)
from afluente.operators.merge import OUTPUT_KEY, is_data_column
from afluente.sources.tabular import scan_blocks, scan_named
from afluente.stages import save_partitioned, save_table

Parser = Callable[[Column], Column]

# Null placeholders used by publishers, and the fallback for column names with no alphanumeric characters.
MISSING_MARKERS = ("-", "N/D", "NULL")
UNNAMED_COLUMN = "coluna"


def standardize_column_name(name: Column) -> Column:
    """Normalize a column name to unaccented snake case: ``Razão Social`` becomes ``razao_social``."""
    return _to_snake_case(fold_accents(name))


def _to_snake_case(folded_name: Column) -> Column:
    return F.coalesce(
        F.lower(join_with_underscores(folded_name)), F.lit(UNNAMED_COLUMN)
    )


def build_column_mapping(layouts: DataFrame) -> DataFrame:
    """Return the ``old_name`` and ``new_name`` of every data column in each output's ``names``."""
    old_names = layouts.selectExpr(*OUTPUT_KEY, "explode(names) AS old_name").filter(
        f"old_name NOT IN {LINEAGE_COLUMNS}"
    )
    return old_names.distinct().withColumn(
        "new_name", standardize_column_name(F.col("old_name"))
    )


def standardize(
    files: DataFrame, missing_markers: Sequence[str] = MISSING_MARKERS
) -> DataFrame:
    """Read ``files`` (see ``build_data_file_table``) and return each row as cleaned ``fields``.

    Column names are normalized, values are trimmed and missing values are dropped. If several columns
    normalize to the same name, the non-missing value whose original name sorts first is kept.
    The column mapping is computed once per block and ordered so that each row's fields are sorted.
    """

    def build_mapping_entry(name: Column, index: Column) -> Column:
        label = F.concat(_to_snake_case(F.get("folded", index)), F.lit("="))
        return F.struct(label.alias("label"), name, index.alias("at"))

    sources_sql = """transform(array_distinct(renamed.label),
        label -> named_struct('label', label, 'from', filter(renamed, old -> old.label = label).at)) AS sources"""
    blocks = scan_blocks(files, is_data_column).withColumn(
        "folded", fold_accents_array("names")
    )
    rows = blocks.withColumn(
        "renamed", F.sort_array(F.transform("names", build_mapping_entry))
    ).selectExpr("*", sources_sql)
    rows = rows.selectExpr(
        *OUTPUT_KEY, "arquivo_origem", "sources", "explode(rows) AS cells"
    )

    def clean_cell(index: Column) -> Column:
        value = F.trim(F.get("cells", index))
        return F.when(~value.isin("", *missing_markers), value)

    def build_field(source: Column) -> Column:
        first_non_null = F.get(
            F.array_compact(F.transform(source["from"], clean_cell)), 0
        )
        value = F.when(F.size(source["from"]) > 1, first_non_null).otherwise(
            clean_cell(source["from"][0])
        )
        return F.concat(source["label"], value)

    return rows.select(
        *OUTPUT_KEY,
        "arquivo_origem",
        F.array_compact(F.transform("sources", build_field)).alias("fields"),
    )


def apply_schema(
    files: DataFrame, schema: Mapping[str, Parser], folder: str
) -> DataFrame:
    """Parse ``files`` (see ``build_data_file_table``) with ``schema``, which maps column names to parsers.

    A value that fails to parse becomes null and its column is listed in ``misfits``; the row is kept.
    Typed rows are written to ``<folder>/typed``, partitioned by dataset. Rows with parse failures are
    also copied, with their ``original`` text, to ``<folder>/quarantine``.
    """
    names = list(schema)
    raw_rows = scan_named(files, names).selectExpr(
        "dataset", "arquivo_origem", "row AS original"
    )
    trimmed = {name: F.trim(F.col("original")[name]) for name in names}
    parsed = raw_rows.withColumn(
        "typed", F.struct(*(schema[name](trimmed[name]).alias(name) for name in names))
    )
    failures = F.array(
        *(
            F.when(F.col("typed")[name].isNull() & (trimmed[name] != ""), name)
            for name in sorted(names)
        )
    )
    validated = parsed.withColumn("misfits", F.array_compact(failures)).selectExpr(
        "dataset",
        "arquivo_origem",
        "typed.*",
        "misfits",
        "IF(size(misfits) > 0, original, NULL) AS original",
    )
    saved = save_partitioned(validated, f"{folder}/typed", by=["dataset"])
    save_table(saved.filter("original IS NOT NULL"), f"{folder}/quarantine")
    return saved.drop("original")
