"""Tests comparing the skew-resistant operators with their naive equivalents on data with a hot key."""

from __future__ import annotations

import random
import statistics
from fractions import Fraction
from itertools import combinations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from afluente.operators.joins import join_contents, salted_join
from afluente.operators.ordered import (
    exact_median,
    magnitude_bucket,
    with_lag,
    with_running_total,
)
from afluente.operators.similarity import connected_components, find_similarity_edges
from afluente.sinks.keyed import KeyedTable
from tests.compare import assert_same_rows
from tests.naive import group_by


@pytest.fixture(scope="module")
def skewed(spark):
    rng = random.Random(4)
    rows = [
        (rng.choice(["hot"] * 5 + [None, "a", str(n)]), n, rng.randint(-500, 5_000))
        for n in range(-300, 1_500)
    ]
    return spark.createDataFrame(rows, "key string, n long, value int")


def test_lag_crosses_bucket_boundaries(skewed):
    expected_df = skewed.withColumn(
        "previous", F.lag("value").over(Window.partitionBy("key").orderBy("n"))
    )
    assert_same_rows(
        with_lag(skewed, ["key"], ["n"], "n DIV 7", "value").collect(),
        expected_df.collect(),
    )


def test_running_total_includes_ties(skewed):
    key_window = Window.partitionBy("key")
    expected_df = skewed.select(
        "*", F.sum("n").over(key_window.orderBy("value")), F.sum("n").over(key_window)
    )
    assert_same_rows(
        with_running_total(
            skewed, ["key"], ["value"], magnitude_bucket("value"), "n"
        ).collect(),
        expected_df.collect(),
    )


def test_median_is_exact(skewed):
    groups = group_by(skewed.collect(), lambda row: row.key)
    expected = [
        (key, float(statistics.median(row.value for row in rows)))
        for key, rows in groups.items()
    ]
    assert_same_rows(
        exact_median(
            skewed.groupBy("key", "value").count(), ["key"], "value", "count"
        ).collect(),
        expected,
    )


def test_salted_join_matches_regular_join(skewed):
    left_df = skewed.filter("n < -270").select("key", "n")
    right_df = skewed.selectExpr("key", "value")
    assert_same_rows(
        salted_join(left_df, right_df, ["key"]).collect(),
        left_df.join(right_df, "key").collect(),
    )


def test_join_contents_spreads_hot_key_across_partitions(spark):
    df = spark.range(3_000).selectExpr(
        "id", "CASE WHEN id % 2 = 0 THEN 'hot' WHEN id > 9 THEN string(id) END AS key"
    )
    contents_df = spark.range(0, 2_000, 1, 3).selectExpr(
        "IF(id = 0, 'hot', string(id)) AS key", "id AS content"
    )
    joined_rows = (
        join_contents(df, contents_df, "key")
        .withColumn("task", F.spark_partition_id())
        .collect()
    )
    assert_same_rows(
        [row[:-1] for row in joined_rows], df.join(contents_df, "key").collect()
    )
    assert (
        max(
            map(
                len,
                group_by(
                    (row for row in joined_rows if row.key == "hot"),
                    lambda row: row.task,
                ).values(),
            )
        )
        < 750
    )


def compute_connected_components(ids, edges):
    components = {id_: {id_} for id_ in ids}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {
        id_: min(component)
        for id_, component in components.items()
        if id_ != min(component)
    }


@pytest.mark.parametrize("threshold", [Fraction(7, 10), Fraction(1, 2)])
def test_similarity_edges_yield_same_components_as_all_pairs_comparison(
    spark, threshold
):
    rng, sets = random.Random(5), []
    for _ in range(700):
        base_set = (
            rng.choice(sets)
            if sets and rng.random() < 0.8
            else set(rng.sample(range(60), rng.randint(0, 12)))
        )
        sets.append(base_set ^ set(rng.sample(range(60), rng.randint(1, 5))) or {0})
    similar_pairs = {
        (a, b)
        for a, b in combinations(range(700), 2)
        if len(sets[a] & sets[b]) >= threshold * len(sets[a] | sets[b])
    }
    sets_df = spark.createDataFrame(
        enumerate(map(list, sets)), "id int, items array<int>"
    )
    edges = {
        tuple(sorted(edge))
        for edge in find_similarity_edges(sets_df, threshold).collect()
    }
    assert edges <= similar_pairs
    assert compute_connected_components(
        range(700), edges
    ) == compute_connected_components(range(700), similar_pairs)


def test_edge_count_is_linear_for_large_cluster_of_similar_sets(spark):
    cluster_df = spark.range(20_000).selectExpr(
        "id", "array_append(sequence(-10L, -1L), id) AS items"
    )
    assert (
        19_999
        <= find_similarity_edges(cluster_df, Fraction(7, 10)).count()
        <= 4 * 20_000
    )


def test_connected_components_on_chain_and_star_graphs(spark):
    ids = random.Random(6).sample(range(400), 400)
    edges = [
        *zip(ids[:199], ids[1:200], strict=True),
        *((ids[200], leaf) for leaf in ids[201:390]),
    ]
    assert dict(
        connected_components(spark.createDataFrame(edges, "a int, b int")).collect()
    ) == compute_connected_components(ids, edges)


def test_upsert_handles_replays_late_rows_failures_and_compaction(spark, tmp_path):
    def create_batch(*rows):
        return spark.createDataFrame(rows, "key string, version int, value string")

    table = KeyedTable(spark, tmp_path, ["key"], max_changes=3)
    table.upsert(
        create_batch(("a", 2, "kept"), ("b", 1, "old"), (None, 1, "old")), "version"
    )
    for _ in range(2):
        table.upsert(
            create_batch(
                ("a", 1, "late"), ("b", 3, None), ("b", 2, "between"), (None, 2, "new")
            ),
            "version",
        )
    expected = [("a", 2, "kept"), ("b", 3, None), (None, 2, "new")]

    failing_df = create_batch(("a", 9, "lost")).withColumn(
        "value", F.expr("IF(version = 9, raise_error('stopped'), value)")
    )
    with pytest.raises(Exception, match="stopped"):
        table.upsert(failing_df, "version")
    assert_same_rows(KeyedTable(spark, tmp_path, ["key"]).read().collect(), expected)

    table.upsert(create_batch(("c", 1, "added")), "version")
    assert_same_rows(table.read().collect(), [*expected, ("c", 1, "added")])
    assert all("-base/" in path for path in table.read().inputFiles())
    table.replace(create_batch(), keys=create_batch(("c", None, None)))
    assert_same_rows(table.read().collect(), expected)
