"""Discover candidate join keys and measure the coverage of known ones."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from afluente.operators.joins import salted_join
from afluente.quality.profile import COLUMN_KEY, scan_data_columns
from afluente.stages import materialize

# 4,096 bins estimate Jaccard similarity with a standard error below 0.008.
_MINHASH_BINS = 4_096
# Columns with a similarity of 0.3 have a 1 in 27 million chance of sharing none of their 48 smallest hashes.
_NUM_PROBES = 48


def suggest_join_keys(
    files: DataFrame, min_overlap: float = 0.2, min_distinct: int = 10
) -> DataFrame:
    """Find column pairs across outputs whose estimated Jaccard ``overlap`` is at least ``min_overlap``.

    A single pass builds a MinHash sketch of each column (one permutation hashing; Li, Owen and
    Zhang, NIPS 2012). Only columns that share one of their smallest hashes are compared.
    Columns are labelled ``dataset/slug/name``.
    """
    values = scan_data_columns(files).selectExpr(
        *COLUMN_KEY, "explode(values) AS value"
    )
    bins = values.groupBy(
        *COLUMN_KEY, F.expr(f"int(pmod(xxhash64(value), {_MINHASH_BINS})) AS bin")
    ).agg(F.expr("min(xxhash64(value)) AS low"), F.expr("max(xxhash64(value)) AS high"))
    columns = bins.groupBy(F.struct(*COLUMN_KEY).alias("id")).agg(
        F.expr("sort_array(collect_list(low)) AS lows"),
        F.expr("collect_list(bin) AS bins"),
        # Counts up to two distinct values per bin, which is nearly exact at the low cardinalities that matter.
        F.expr("count(*) + count_if(low != high) AS n_seen"),
    )
    sketches = materialize(columns.filter(f"n_seen >= {min_distinct}"))

    probes = sketches.selectExpr(
        "id", f"explode(slice(lows, 1, {_NUM_PROBES})) AS probe"
    )
    matches = salted_join(
        probes.withColumnRenamed("id", "a"),
        probes.withColumnRenamed("id", "b"),
        ["probe"],
    )
    pairs = (
        matches.filter(
            "struct(a.dataset, a.merge_slug) < struct(b.dataset, b.merge_slug)"
        )
        .select("a", "b")
        .distinct()
    )

    label_sql = "concat_ws('/', id.dataset, id.merge_slug, id.column_name)"
    for side in ("a", "b"):
        sketch_sql = f"named_struct('label', {label_sql}, 'lows', lows, 'bins', bins) AS of_{side}"
        pairs = pairs.join(sketches.selectExpr(f"id AS {side}", sketch_sql), side)
    return pairs.selectExpr(
        "least(of_a.label, of_b.label) AS left_column",
        "greatest(of_a.label, of_b.label) AS right_column",
        "size(array_intersect(of_a.lows, of_b.lows)) / size(array_union(of_a.bins, of_b.bins)) AS overlap",
    ).filter(f"overlap >= {min_overlap}")


def compute_join_coverage(
    child: DataFrame, parent: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return one row counting the ``child`` rows that have a null key, match ``parent``, or are orphans.

    Both sides are reduced to distinct keys before the join, so duplicate keys cause neither skew
    nor fan-out.
    """
    parent_keys = parent.select(*keys).distinct().withColumn("known", F.lit(True))
    has_null_sql = " OR ".join(f"{key} IS NULL" for key in keys)
    joined = child.groupBy(*keys).count().join(parent_keys, list(keys), "left")
    return joined.selectExpr(
        "count", f"({has_null_sql}) AS has_null", "nvl(known, false) AS known"
    ).selectExpr(
        "nvl(sum(count), 0) AS n_rows",
        "nvl(sum(IF(has_null, count, 0)), 0) AS n_null",
        "nvl(sum(IF(known, count, 0)), 0) AS n_matched",
        "nvl(sum(IF(known OR has_null, 0, count)), 0) AS n_orphans",
        "count_if(NOT known AND NOT has_null) AS n_orphan_keys",
    )
