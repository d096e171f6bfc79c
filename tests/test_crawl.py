"""Tests for recorded and breadth-first crawls on graphs with cycles, shortcuts, broken links and unreachable pages."""

from __future__ import annotations

import random
import re
from itertools import product

from pyspark.sql import functions as F

from afluente.operators.crawl import (
    match_pages_to_roots,
    walk_breadth_first,
    walk_recorded,
)
from tests.compare import assert_same_rows
from tests.naive import classify_link

BASE_URL = "https://data.example/"
ENTRIES_SCHEMA = (
    "url string, name string, entry_type string, can_enter boolean, error string"
)


def test_recorded_and_breadth_first_crawls_match_reference_search(spark):
    rng = random.Random(8)
    folders = [
        BASE_URL + "".join(segments)
        for depth in range(5)
        for segments in product(["a/", "ab/", "c/"], repeat=depth)
    ]
    links = {
        folder: [f"{folder}t.csv", rng.choice(folders)]
        + [folder + segment for segment in ("a/", "ab/", "c/") if rng.random() < 0.75]
        for folder in folders
        if folder == BASE_URL or rng.random() < 0.9
    }
    root_urls = [BASE_URL, f"{BASE_URL}a/", f"{BASE_URL}ab/c/", f"{BASE_URL}none/"]

    expected = []
    for root in root_urls:
        queue = [root]
        for folder in queue:
            expected.append(
                (root, f"{folder}t.csv", None)
                if folder in links
                else (root, folder, "not found")
            )
            targets = {
                url
                for url in links.get(folder, [])
                if classify_link(root, url, url)[0] == "folder"
            }
            queue += targets - set(queue)
    assert (
        40
        < sum(root == BASE_URL and error is None for root, _, error in expected)
        < len(links)
    )

    page_rows = [
        (url, "".join(f'<a href="{target}">' for target in targets), None)
        for url, targets in links.items()
    ]
    pages_df = spark.createDataFrame(page_rows, "url string, html string, error string")
    roots_df = spark.createDataFrame(
        [("http_pagina", url) for url in root_urls], "kind string, root string"
    )

    def get_pages(requests_df):
        responses_df = requests_df.join(pages_df.drop("error"), "url", "left")
        return responses_df.selectExpr(
            "*", "IF(html IS NULL, 'not found', NULL) AS error"
        )

    assert_same_rows(
        walk_recorded(
            roots_df, pages_df, spark.createDataFrame([], ENTRIES_SCHEMA)
        ).collect(),
        expected,
    )
    assert_same_rows(
        walk_breadth_first(roots_df, get_pages, get_folders=None).collect(), expected
    )


def test_single_root_avoids_skew_and_shuffles_html_by_url_only(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    pages_df = session.range(0, 600, 1, 12).selectExpr(
        f"concat('{BASE_URL}', id, '/') AS url", "string(id) AS html"
    )
    matched_df = match_pages_to_roots(
        session.createDataFrame(
            [("http_pagina", BASE_URL)], "kind string, root string"
        ),
        pages_df,
    )
    partition_ids = [
        row.task
        for row in matched_df.withColumn("task", F.spark_partition_id()).collect()
    ]
    assert (
        len(partition_ids) == 600 and max(map(partition_ids.count, partition_ids)) < 100
    )

    plan = spark._jvm.PythonSQLUtils.explainString(
        matched_df._jdf.queryExecution(), "formatted"
    )
    exchanges = re.findall(
        r"\) Exchange\nInput (.*)\nArguments: hashpartitioning\((.*)", plan
    )
    assert [keys[:4] for columns, keys in exchanges if "html#" in columns] == ["url#"]
    assert (
        all("_salt" in keys for _, keys in exchanges if "scope#" in keys)
        and len(exchanges) == 4
    )
