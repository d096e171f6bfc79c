"""Detect columns that were renamed between the layouts of a merge group."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from afluente.operators.joins import salted_join
from afluente.operators.merge import OUTPUT_KEY
from afluente.quality.cleaning import standardize_column_name
from afluente.quality.profile import COLUMN_KEY, scan_data_columns
from afluente.stages import materialize

_VALUE_BINS = 256
_SHAPE_BINS = 1_024

_NAME_SIMILARITY = """greatest(
    1 - levenshtein(old.spelling, new.spelling) / greatest(length(old.spelling), length(new.spelling)),
    length(array_join(array_intersect(old.words, new.words), '_'))
        / least(length(old.spelling), length(new.spelling)))"""
_SHAPE_SIMILARITY = """aggregate(
    map_values(map_zip_with(old.shapes, new.shapes, (shape, a, b) -> least(nvl(a, 0), nvl(b, 0)))),
    0D, (sum, share) -> sum + share)"""
# Unrelated boolean columns can share two values, so only overlap beyond two counts as evidence.
_VALUE_SIMILARITY = """n_shared / greatest(least(size(old.sample), size(new.sample)), 1)
    * greatest(1 - pow(2, 2 - n_shared), 0)"""


def match_renamed_columns(files: DataFrame, min_score: float = 0.6) -> DataFrame:
    """Return likely column renames (``old_name``, ``new_name``) in the files from ``build_data_file_table``.

    Two columns are candidates if they never occur in the same file and share a name token or a sampled
    value. The ``score``, from 0 to 1, increases with name similarity (edit distance or shared tokens) and
    value overlap, and is penalized when the value patterns (``99/99/9999``, ``a99``) differ.
    Only mutual best matches are returned. ``old_name`` is the name that appeared first, and
    ``first_line_id`` is the manifest line where ``new_name`` first appeared.
    """
    column_summaries = _summarize_columns(files)
    pairs = _find_rename_candidates(column_summaries)
    for side in ("old", "new"):
        summary_expr = f"struct(spelling, words, layouts, shapes, sample) AS {side}"
        side_summaries = column_summaries.selectExpr(
            *OUTPUT_KEY, f"column_name AS {side}_name", summary_expr
        )
        pairs = pairs.join(side_summaries, [*OUTPUT_KEY, f"{side}_name"])
    return (
        pairs.filter("NOT arrays_overlap(old.layouts, new.layouts)")
        .withColumn("n_shared", F.expr("size(array_intersect(old.sample, new.sample))"))
        .selectExpr(
            *OUTPUT_KEY,
            "old_name",
            "new_name",
            "first_line_id",
            f"{_NAME_SIMILARITY} AS name_similarity",
            f"{_SHAPE_SIMILARITY} AS shape_similarity",
            f"{_VALUE_SIMILARITY} AS value_similarity",
            "(1 - (1 - name_similarity) * (1 - value_similarity)) * (1 + 2 * shape_similarity) / 3 AS score",
        )
        .filter(f"score >= {min_score}")
        .withColumn(
            "mutual",
            _is_best_match("old_name", "new_name")
            & _is_best_match("new_name", "old_name"),
        )
        .filter("mutual")
        .drop("mutual")
    )


def _summarize_columns(files: DataFrame) -> DataFrame:
    """Return one row per column missing from some layout of its output, with hash-binned sketches of its values."""
    pattern_expr = (
        r"translate(regexp_replace(value, r'[\p{L} ]+', 'a'), '012345678', '999999999')"
    )
    values = scan_data_columns(files).selectExpr(
        "*", "posexplode_outer(values) AS (rank, value)"
    )
    features = values.selectExpr(
        *COLUMN_KEY,
        f"""stack(3,
            'layout', IF(nvl(rank, 0) = 0, layout, NULL), line_id,
            'shape', IF(value IS NULL, NULL, pmod(xxhash64({pattern_expr}), {_SHAPE_BINS})), 0L,
            'value', IF(value IS NULL, NULL, pmod(xxhash64(value), {_VALUE_BINS})), xxhash64(value)
        ) AS (kind, bin, number)""",
    )
    summaries = materialize(
        features.filter("bin IS NOT NULL")
        .groupBy(*COLUMN_KEY, "kind", "bin")
        .agg(F.expr("min(number) AS smallest"), F.expr("count(*) AS n"))
        .groupBy(*COLUMN_KEY)
        .agg(
            F.expr("min(smallest) FILTER (WHERE kind = 'layout') AS first_line_id"),
            F.expr("collect_list(bin) FILTER (WHERE kind = 'layout') AS layouts"),
            F.expr("collect_list(smallest) FILTER (WHERE kind = 'value') AS sample"),
            F.expr(
                "map_from_entries(collect_list(struct(bin, n)) FILTER (WHERE kind = 'shape')) AS shapes"
            ),
            F.expr("sum(n) FILTER (WHERE kind = 'shape') AS n_values"),
        )
        .withColumn(
            "shapes", F.expr("transform_values(shapes, (shape, n) -> n / n_values)")
        )
        .withColumn("spelling", standardize_column_name(F.col("column_name")))
        .withColumn("words", F.expr("array_distinct(split(spelling, '_'))"))
    )
    layouts = summaries.selectExpr(*OUTPUT_KEY, "explode(layouts) AS layout").groupBy(
        *OUTPUT_KEY
    )
    return summaries.join(
        layouts.agg(F.expr("count(DISTINCT layout) AS n")), OUTPUT_KEY
    ).filter("size(layouts) < n")


def _find_rename_candidates(column_summaries: DataFrame) -> DataFrame:
    tokens = column_summaries.selectExpr(
        *COLUMN_KEY,
        "first_line_id",
        "explode(concat(words, CAST(sample AS ARRAY<STRING>))) AS clue",
    )
    old_tokens = tokens.withColumnsRenamed(
        {"column_name": "old_name", "first_line_id": "since"}
    )
    pairs = salted_join(
        old_tokens,
        tokens.withColumnRenamed("column_name", "new_name"),
        [*OUTPUT_KEY, "clue"],
    )
    return (
        pairs.filter("since < first_line_id")
        .select(*OUTPUT_KEY, "old_name", "new_name", "first_line_id")
        .distinct()
    )


def _is_best_match(key_col: str, match_col: str) -> Column:
    return (
        F.row_number().over(
            Window.partitionBy(*OUTPUT_KEY, key_col).orderBy(F.desc("score"), match_col)
        )
        == 1
    )
