"""Infer lossless types for string columns and union a dataset's outputs into one table."""

from __future__ import annotations

from collections.abc import Sequence
from functools import partial, reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DataType,
    DoubleType,
    IntegralType,
    LongType,
    NumericType,
    StringType,
)

from afluente.functions.cells import LINEAGE_COLUMNS
from afluente.operators.merge import OUTPUT_KEY, is_data_column
from afluente.sinks.outputs import GroupOutputs
from afluente.sources.tabular import scan_columns, scan_named
from afluente.stages import run_concurrently

# Values with a leading zero are treated as codes, since a numeric cast would drop the zero.
_INTEGER_PATTERN = "-?(?:0|[1-9][0-9]*)"
_NUMBER_PATTERN = f"{_INTEGER_PATTERN}(?:[.][0-9]+)?(?:[eE][+-]?[0-9]+)?"


def infer_column_types(columns: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Infer the type of each ``column_name`` per ``keys`` from all values in a ``scan_columns`` result.

    Returns the narrowest lossless ``data_type`` (boolean, bigint, double or string), the non-null
    count ``n_values`` and, for numeric columns, their ``total``. Values are checked per block and
    each check short-circuits on the first mismatch, so string columns are cheap to classify.
    """
    classified_blocks = columns.selectExpr(
        "*",
        rf"""CASE WHEN size(values) = 0 THEN NULL
            WHEN forall(values, v -> v RLIKE r'\A{_INTEGER_PATTERN}\z') THEN
                IF(forall(values, v -> octet_length(v) < 19 OR try_cast(v AS BIGINT) IS NOT NULL), 'bigint', 'huge')
            WHEN forall(values, v -> v RLIKE r'\A{_NUMBER_PATTERN}\z') THEN 'double'
            WHEN forall(values, v -> v RLIKE r'(?i)\A(?:true|false)\z') THEN 'boolean'
            ELSE 'string' END AS kind""",
    )
    block_total = """IF(kind IN ('bigint', 'huge', 'double'),
        aggregate(arrays_zip(values, counts), 0D, (sum, v) -> sum + double(v.values) * v.counts), NULL)"""
    column_stats = classified_blocks.groupBy(*keys, "column_name").agg(
        F.expr("min(position) AS position"),
        F.expr("sort_array(collect_set(kind)) AS kinds"),
        F.expr("sum(n_values) AS n_values"),
        F.expr(f"sum({block_total}) AS total"),
    )
    return column_stats.filter("column_name IS NOT NULL").selectExpr(
        *keys,
        "position",
        "column_name",
        """CASE WHEN kinds IN (array('boolean'), array('bigint')) THEN kinds[0]
            WHEN array_except(kinds, array('bigint', 'huge')) = array('double') THEN 'double'
            ELSE 'string' END AS data_type""",
        "n_values",
        "IF(data_type IN ('bigint', 'double'), total, NULL) AS total",
    )


def infer_unified_columns(
    outputs: GroupOutputs,
    dataset: str | None = None,
    lone_files: DataFrame | None = None,
) -> DataFrame:
    """Infer the data columns of the unified table for one ``dataset``, or for all, in a single scan.

    Types are inferred per merge group from its output and its unmerged ``lone_files`` (a file table
    with output and lineage columns), then widened across groups: matching types are kept, bigint and
    double become double, and any other mix becomes string. ``position`` follows first appearance,
    with groups ordered by slug. ``n_rows`` is the row count of the dataset's outputs.
    """
    dataset_filter = F.lit(True) if dataset is None else F.col("dataset") == dataset
    scanned = scan_columns(outputs.files(dataset_filter), is_data_column)
    if lone_files is not None:
        scanned = scanned.unionByName(
            scan_columns(lone_files.filter(dataset_filter), is_data_column),
            allowMissingColumns=True,
        )
    # Appends only add trailing columns, so a column has the same position in every part of an output.
    unified_columns = (
        infer_column_types(scanned, OUTPUT_KEY)
        .groupBy("dataset", "column_name")
        .agg(
            F.expr("min(struct(merge_slug, position, column_name)) AS first_seen"),
            F.expr(
                """CASE WHEN min(data_type) = max(data_type) THEN min(data_type)
            WHEN bool_and(data_type IN ('bigint', 'double')) THEN 'double' ELSE 'string' END AS data_type"""
            ),
            F.expr("sum(n_values) AS n_values"),
            F.expr("sum(total) AS total"),
        )
    )
    row_counts = outputs.parts().groupBy("dataset").agg(F.expr("sum(n_rows) AS n_rows"))
    return (
        unified_columns.join(row_counts, "dataset", "left")
        .withColumn(
            "position",
            F.row_number().over(Window.partitionBy("dataset").orderBy("first_seen")),
        )
        .selectExpr(
            "dataset",
            "column_name",
            "position",
            "data_type",
            "nvl(n_rows, 0) AS n_rows",
            "n_values",
            "IF(data_type IN ('bigint', 'double'), total, NULL) AS total",
        )
    )


def unified_table(
    outputs: GroupOutputs,
    dataset: str = "",
    columns: DataFrame | None = None,
    lone_files: DataFrame | None = None,
) -> DataFrame:
    """Return a dataset's merged rows as one typed table, with the lineage columns last.

    Pass a saved ``infer_unified_columns`` result as ``columns`` to skip the type inference scan.
    ``lone_files`` has the same format as in that function; rows from those unmerged files are included.
    Casts are applied only after type widening, so values in string columns keep their original text.
    """
    dataset_filter = F.col("dataset") == dataset
    column_metadata = (
        infer_unified_columns(outputs, dataset, lone_files)
        if columns is None
        else columns
    )
    types = _collect_schemas(column_metadata.filter(dataset_filter)).get(dataset, {})
    merged = _read_typed_rows(outputs, dataset, types)
    if lone_files is None:
        return merged
    return merged.union(
        _select_typed(
            scan_named(lone_files.filter(dataset_filter), [*types, *LINEAGE_COLUMNS]),
            types,
        )
    )


def unified_tables(outputs: GroupOutputs) -> dict[str, DataFrame]:
    """Return the ``unified_table`` of every dataset with a data column, inferring all types in one scan."""
    schemas = _collect_schemas(infer_unified_columns(outputs))
    readers = (
        partial(_read_typed_rows, outputs, dataset, types)
        for dataset, types in schemas.items()
    )
    return dict(zip(schemas, run_concurrently(outputs.spark, *readers), strict=True))


def describe_columns(table: DataFrame) -> DataFrame:
    """Profile each data column of a unified table, like ``infer_unified_columns`` but on the typed values."""
    columns = table.dtypes[: -len(LINEAGE_COLUMNS)]
    stats_sql = ", ".join(
        f"struct('{data_type}' AS data_type, count(*) AS n_rows, count(_{index}) AS n_values, "
        f"{f'sum(double(_{index}))' if data_type in ('bigint', 'double') else 'double(NULL)'} AS total)"
        for index, (_, data_type) in enumerate(columns)
    )
    stats = (
        _with_positional_names(table)
        .selectExpr(f"array({stats_sql}) AS measures")
        .select(F.posexplode("measures"))
    )
    name = F.lit([name for name, _ in columns])[F.col("pos")]
    return stats.select(
        name.alias("column_name"), F.expr("pos + 1 AS position"), "col.*"
    )


def describe_rows(table: DataFrame) -> DataFrame:
    """Convert a unified table to a dataset-independent schema: lineage, ``fields`` and ``doubles``.

    ``fields`` lists the non-null data cells as sorted ``name:type=value`` strings. Double values are
    omitted from those strings and stored in ``doubles`` instead, in the same order.
    """
    positional_df = _with_positional_names(table)

    def build_entry(value: Column, name: str, data_type: str) -> Column:
        label = F.lit(f"{name}:{data_type}=")
        is_double = data_type == "double"
        field = (
            F.when(value.isNotNull(), label)
            if is_double
            else F.concat(label, value.cast("string"))
        )
        return F.struct(
            field.alias("field"),
            (value if is_double else F.lit(None).cast("double")).alias("number"),
        )

    entries = [
        build_entry(positional_df[index], *column)
        for index, column in enumerate(table.dtypes[: -len(LINEAGE_COLUMNS)])
    ]
    entry_array = F.array(entries).cast("array<struct<field:string,number:double>>")
    non_null_entries = F.filter(entry_array, lambda cell: cell.field.isNotNull())
    entries_df = positional_df.select(
        *LINEAGE_COLUMNS, F.sort_array(non_null_entries).alias("entries")
    )
    return entries_df.selectExpr(
        *LINEAGE_COLUMNS,
        "entries.field AS fields",
        "array_compact(entries.number) AS doubles",
    )


def union_relaxed(tables: Sequence[DataFrame]) -> DataFrame:
    """UNION ALL by name, widening conflicting types instead of failing or parsing strings as numbers."""
    types: dict[str, DataType] = {}
    for field in (field for table in tables for field in table.schema):
        key = field.name.lower()
        types[key] = _widen_type(types.get(key, field.dataType), field.dataType)

    def cast_to_common_types(table: DataFrame) -> DataFrame:
        quoted = {name: "`" + name.replace("`", "``") + "`" for name in table.columns}
        return table.select(
            *(
                F.col(quoted[name]).cast(types[name.lower()]).alias(name)
                for name in table.columns
            )
        )

    return reduce(
        lambda left, right: left.unionByName(right, allowMissingColumns=True),
        map(cast_to_common_types, tables),
    )


def _collect_schemas(columns: DataFrame) -> dict[str, dict[str, str]]:
    """Collect each dataset's mapping of column name to type, in column order."""
    schemas = {}
    for column in sorted(
        columns.select("dataset", "position", "column_name", "data_type").collect()
    ):
        schemas.setdefault(column.dataset, {})[column.column_name] = column.data_type
    return schemas


def _with_positional_names(table: DataFrame) -> DataFrame:
    """Rename a unified table's data columns to ``_0``, ``_1``, etc. so they need no quoting."""
    return table.toDF(
        *(f"_{index}" for index in range(len(table.columns) - len(LINEAGE_COLUMNS))),
        *LINEAGE_COLUMNS,
    )


def _read_typed_rows(
    outputs: GroupOutputs, dataset: str, types: dict[str, str]
) -> DataFrame:
    return _select_typed(outputs.named(list(types), F.col("dataset") == dataset), types)


def _select_typed(df: DataFrame, types: dict[str, str]) -> DataFrame:
    return df.select(
        *(
            df["row"][name].cast(data_type).alias(name)
            for name, data_type in types.items()
        ),
        *LINEAGE_COLUMNS,
    )


def _widen_type(first: DataType, second: DataType) -> DataType:
    if first == second:
        return first
    for base_type, widest_type in (
        (IntegralType, LongType()),
        (NumericType, DoubleType()),
    ):
        if isinstance(first, base_type) and isinstance(second, base_type):
            return widest_type
    return StringType()
